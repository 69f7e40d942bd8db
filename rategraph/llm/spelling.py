"""Groups of spelling variants: words that are one edit away from a much more frequent word.

A word becomes the vector of how often it has each letter. One edit raises at most one count by one and lowers at
most one other by one, so near words lie within an L1 distance of two. The words of a length are searched through
k-d trees over these vectors: a branch is skipped if reaching it takes more changed counts than one edit makes.
Of the few words left, those count whose letters also agree in order.

A coarse tree, grown on a sample, deals the words into cells. Each word is stored in one cell and sent as a query to
the cells in its reach, and each cell grows a fine tree of its own.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rategraph.session import ensure_checkpoint_dir

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 6
MIN_COUNT = 5
# how much more frequent a word must be to count as the form of another
FORM_RATIO = 5
# one word occurrence in so many loses a letter, which stands for typing errors
ERROR_STEP = 199
# distinct words that a task counts before it passes them on
COUNTED_WORDS = 500_000
# words that grow the coarse tree, about; words in a cell, about; words in a leaf of a cell's tree, at most
SAMPLE_WORDS = 50_000
CELL_WORDS = 16_384
LEAF_WORDS = 128
# queries that are compared with a leaf at a time
STRIP_QUERIES = 20_000


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: the words of all texts, with some errors put in, that are long and frequent enough.

    Words are runs of letters with A-Z in lower case. Where the CRC-32 of document id and word is a multiple of
    ``ERROR_STEP``, the letter that it points at is left out. Null texts have no words; a null id counts as empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        runs = re.compile(LETTERS).findall
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                # lower() of bytes changes A-Z only
                for word, n in Counter(runs((text or "").encode().lower().decode())).items():
                    at = zlib.crc32(word.encode(), start)
                    if at % ERROR_STEP == 0:
                        at %= len(word)
                        word = word[:at] + word[at + 1 :]
                    if len(word) >= MIN_LETTERS:
                        total[word] += n
                if len(total) > COUNTED_WORDS:
                    yield pack()
                    total.clear()
        yield pack()

    rows = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """The letter counts of Latin-1 words in unary: bit 32 t + k says that letter k stands more than t times.

    Letters share 32 counts and each counts up to four, which never makes two words look further apart.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer(b"".join(words), np.uint8) % 32
    counts = np.bincount(np.repeat(np.arange(len(words)) * 32, sizes) + letters, minlength=32 * len(words)).reshape(-1, 32)
    return np.packbits(np.concatenate([counts > t for t in range(4)], axis=1), axis=1, bitorder="little").view(np.uint64)


class CountTree:
    """A k-d tree over letter counts; each inner node asks whether a word has a letter more than t times."""

    def __init__(self, counts: np.ndarray, leaf_size: float):
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(counts, np.arange(len(counts)), leaf_size)

    def _grow(self, counts: np.ndarray, rows: np.ndarray, leaf_size: float):
        if len(rows) > leaf_size:
            share = np.unpackbits(counts[rows].view(np.uint8), axis=1, bitorder="little").mean(axis=0)
            bit = int(np.argmin(np.abs(share - 0.5)))
            if 0 < share[bit] < 1:
                has = self._has(counts[rows], bit)
                return bit, self._grow(counts, rows[~has], leaf_size), self._grow(counts, rows[has], leaf_size)
        self.leaves.append(rows)
        return len(self.leaves) - 1

    @staticmethod
    def _has(counts: np.ndarray, bit: int) -> np.ndarray:
        return (counts[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1) == 1

    def reach(self, counts: np.ndarray, more: int, less: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the queries that get there by raising ``more`` and lowering ``less`` counts at most."""
        everything = np.arange(len(counts))
        stack = [(self.root, everything, np.full(len(counts), more), np.full(len(counts), less))]
        while stack:
            node, rows, up, down = stack.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            bit, without, having = node
            has = self._has(counts[rows], bit)
            for child, spent_up, spent_down in ((without, 0, has), (having, ~has, 0)):
                own_up, own_down = up - spent_up, down - spent_down
                near = (own_up >= 0) & (own_down >= 0)
                stack.append((child, rows[near], own_up[near], own_down[near]))


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each pair of rows of letters differs by one replaced letter, or by one that only ``long`` has."""
    size = short.shape[1]
    if size == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    ahead, behind = short != long[:, :size], short != long[:, 1:]
    first = np.where(ahead.any(axis=1), ahead.argmax(axis=1), size)
    last = np.where(behind.any(axis=1), size - 1 - behind[:, ::-1].argmax(axis=1), -1)
    return last < first


def near_pairs(queries: list[bytes], words: list[bytes], tree: CountTree, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``queries`` and ``words`` that are one edit apart; all words have one length, the queries that or one less."""
    longer = len(words[0]) - len(queries[0])
    found = [(np.zeros(0, np.int64),) * 2]
    asked, own = letter_counts(queries), (np.frombuffer(b"".join(queries), np.uint8).reshape(len(queries), -1))
    letters = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)
    for leaf, reached in tree.reach(asked, 1, 1 - longer):
        rows = tree.leaves[leaf]
        for start in range(0, len(reached), STRIP_QUERIES):
            strip = reached[start : start + STRIP_QUERIES]
            apart = sum(np.bitwise_count(asked[strip, half][:, None] ^ counts[rows, half]) for half in (0, 1))
            i, j = np.nonzero(apart <= 2 - longer)
            i, j = strip[i], rows[j]
            same = one_edit(own[i], letters[j])
            found.append((i[same], j[same]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def near_words(words: DataFrame, cell_words: int = CELL_WORDS, sample_words: int = SAMPLE_WORDS) -> DataFrame:
    """``word, n_near, near, near_n`` of each of the distinct Latin-1 ``words`` (``word, n``) that has a near word.

    Two words are near if one inserted, deleted or replaced letter tells them apart. ``near`` is the most
    frequent near word, the smallest in code-point order among equals.
    """
    share = min(1.0, sample_words / max(1, words.count()))
    chosen = words.filter(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))).select("word").collect()
    by_length: dict[int, list[bytes]] = {}
    for row in sorted(chosen):
        by_length.setdefault(len(row["word"]), []).append(row["word"].encode("latin-1"))
    trees = {size: CountTree(letter_counts(own), cell_words * share) for size, own in by_length.items()}
    shared = words.sparkSession.sparkContext.broadcast(trees)  # about ``sample_words`` numbers

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        whole = CountTree(np.zeros((1, 2), np.uint64), 1)  # lengths that the sample lacks have one cell
        for batch in batches:
            sizes = np.array([len(word) for word in batch.column(0).to_pylist()])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                part = batch.take(pa.array(rows))
                counts = letter_counts([word.encode("latin-1") for word in part.column(0).to_pylist()])
                # stored where it lies, and asked for among words of its length and of the next
                for role, target, more, less in ((0, size, 0, 0), (1, size, 1, 1), (2, size + 1, 1, 0)):
                    for cell, reached in own.get(target, whole).reach(counts, more, less):
                        sent = part.take(pa.array(reached))
                        keys = [pa.array(np.full(len(reached), key, np.int32)) for key in (target, cell, role)]
                        yield pa.RecordBatch.from_arrays([*sent.columns, *keys], ["word", "n", "size", "cell", "role"])

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("word")  # so that the first of equals is the smallest
        role, n = table.column("role").to_numpy(), table.column("n").to_numpy()
        text = [word.encode("latin-1") for word in table.column("word").to_pylist()]
        stored = np.flatnonzero(role == 0)
        words = [text[i] for i in stored]
        pairs = [(np.zeros(0, np.int64),) * 2]
        if words:
            counts = letter_counts(words)
            tree = CountTree(counts, LEAF_WORDS)
            for kind in (1, 2):
                asking = np.flatnonzero(role == kind)
                if len(asking):
                    i, j = near_pairs([text[i] for i in asking], words, tree, counts)
                    pairs.append((asking[i], stored[j]))
                    if kind == 2:  # the longer word does not ask for the shorter one
                        pairs.append((stored[j], asking[i]))
        word, near = (np.concatenate(part) for part in zip(*pairs, strict=True))
        order = np.lexsort((near, -n[near], word))
        word, near = word[order], near[order]
        first = np.flatnonzero(np.diff(word, prepend=-1))
        names = table.column("word")
        return pa.table({
            "word": names.take(pa.array(word[first])), "n_near": np.diff(np.append(first, len(word))),
            "near": names.take(pa.array(near[first])), "near_n": n[near[first]],
        })

    cells = words.select("word", "n").mapInArrow(deal, "word string, n long, size int, cell int, role int").groupBy("size", "cell")
    found = cells.applyInArrow(search, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.near", (-F.col("best.n")).alias("near_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for each row of ``word, form``: the end of the chain of forms, which must have no cycle."""
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        # each round doubles the number of steps that a link spans
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        links = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, cell_words: int = CELL_WORDS, sample_words: int = SAMPLE_WORDS) -> DataFrame:
    """Group the words of all texts by spelling: ``word, form, root, n, n_near, form_n``, one row per word.

    ``n`` counts the word's occurrences and ``n_near`` the words one edit away. ``form`` is the most frequent of
    these if it is at least ``FORM_RATIO`` times as frequent as the word, else null, and ``root`` the end of the
    chain of forms, or the word itself. Which words count, and the errors put in, ``count_words`` tells. Columns
    other than ``doc_id`` and ``text`` are ignored; repeated rows count each time.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = count_words(docs).checkpoint()
    near = near_words(words, cell_words, sample_words)
    is_form = F.col("near_n") >= FORM_RATIO * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")
    ).checkpoint()
    roots = follow_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
