"""Best-fit packing of token pieces into fixed-length sequences, by length patterns.

A pattern is a set of few piece lengths that fill a sequence exactly. How often each pattern is used is
fitted to the histogram of piece lengths by non-negative least squares and rounded; the pieces left over
are packed by best fit. All of this works on the histogram, which has one bin per length whatever the
corpus holds. The pieces then find their places in parallel, by their rank among pieces of their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rategraph.llm.bpe import replay_merges
from rategraph.llm.secrets import make_encoding
from rategraph.llm.texts import map_texts
from rategraph.session import ensure_checkpoint_dir

SEQUENCE_TOKENS = 1024
END_ID = 2
FIT_STEPS = 400
# pieces of one length that are ranked together in one task
RANKED_ROWS = 1000

# tiktoken's pattern matcher runs out of stack within about a million blanks in a row
LONG_BLANKS = 200_000
_LONG_BLANKS = regex.compile(r"(?<!\p{White_Space})\p{White_Space}{%d,}" % LONG_BLANKS)


def encode_text(text: str, encoding: tiktoken.Encoding, ranks: dict[bytes, int]) -> list[int]:
    """The text's token ids. Very long runs of blanks are merged apart, cut where the pattern cuts them."""
    ids, at = [], 0
    for run in _LONG_BLANKS.finditer(text) if len(text) >= LONG_BLANKS else ():
        end = run.end() - (run.end() < len(text))  # the last blank belongs to the word that follows
        ids += encoding.encode_ordinary(text[at : run.start()]) + replay_merges([text[run.start() : end].encode()], ranks)[0]
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def cut_pieces(n_tokens: int, limit: int) -> list[tuple[int, int]]:
    """The (start, length) of a document's pieces: full ones, but for the first if the length leaves a rest."""
    first = n_tokens % limit or min(n_tokens, limit)
    return [(0, first)] + [(start, limit) for start in range(first, n_tokens, limit)]


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], limit: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Encode every text, add the end id and cut it: ``doc_id, piece, start, length, ids_crc32``.

    A null or empty text has one piece, the end id. The checksum covers the piece's ids as little-endian
    unsigned 32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # as large as the vocabulary

    def prepare():
        own = shared.value
        encoding = make_encoding(own)

        def compute(ids: list, texts: list[str]) -> dict:
            rows = []
            for doc_id, text in zip(ids, texts, strict=True):
                tokens = np.array([*encode_text(text, encoding, own), end_id], "<u4")
                for piece, (start, length) in enumerate(cut_pieces(len(tokens), limit)):
                    rows.append((doc_id, piece, start, length, zlib.crc32(tokens[start : start + length].tobytes())))
            return dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), zip(*rows, strict=True), strict=True))

        return compute

    return map_texts(docs, prepare, "piece int, start long, length long, ids_crc32 long")


def few_piece_patterns(counts: np.ndarray) -> np.ndarray:
    """Patterns of one to three lengths that fill a sequence, as rows of lengths padded with 0.

    For every length in use: its complement, and triples with lengths at the quartiles of what still fits.
    """
    limit, mass = len(counts) - 1, counts.cumsum()
    patterns = {(limit, 0, 0)}
    for a in np.flatnonzero(counts[:limit]).tolist():
        rest = limit - a
        patterns.add(tuple(sorted((a, rest, 0), reverse=True)))
        for share in (0.25, 0.5, 0.75):
            b = int(np.searchsorted(mass, share * mass[rest - 1])) if rest > 1 else 0
            if 0 < b < rest:
                patterns.add(tuple(sorted((a, b, rest - b), reverse=True)))
    kept = [pattern for pattern in sorted(patterns) if all(counts[n] for n in pattern if n)]
    return np.array(kept, int).reshape(-1, 3)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """How often to use each pattern: non-negative least squares by multiplicative updates."""
    used = patterns > 0
    sums = lambda per_length: (per_length[patterns] * used).sum(axis=1)
    repeats = np.full(len(patterns), counts.sum() / max(len(patterns), 1) / 2)
    for _ in range(steps):
        fitted = np.bincount(patterns[used], np.broadcast_to(repeats[:, None], patterns.shape)[used], len(counts))
        repeats = repeats * sums(counts) / np.maximum(sums(fitted), 1e-12)
    return repeats


def plan_sequences(histogram: dict[int, int], limit: int = SEQUENCE_TOKENS) -> list[tuple[int, tuple[int, ...]]]:
    """Groups (number of sequences, their piece lengths in order) that hold exactly the counted pieces."""
    counts = np.zeros(limit + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    patterns = few_piece_patterns(counts)
    repeats = fit_repeats(patterns, counts.astype(float))
    groups, left = [], counts.copy()
    for i in np.argsort(-repeats, kind="stable"):
        lengths = Counter(n for n in patterns[i].tolist() if n)
        times = min(int(round(repeats[i])), *(int(left[n]) // k for n, k in lengths.items()))
        if times:
            groups.append((times, tuple(lengths.elements())))
            for n, k in lengths.items():
                left[n] -= times * k
    # best fit, longest first; equal sequences stay together, so the work depends on lengths, not counts
    spaces: list[int] = []
    by_space: dict[int, list] = defaultdict(list)

    def put(times: int, lengths: tuple[int, ...]) -> None:
        if times:
            space = limit - sum(lengths)
            if not by_space[space]:
                insort(spaces, space)
            by_space[space].append((times, lengths))

    for n in range(limit, 0, -1):
        waiting = int(left[n])
        while waiting:
            at = bisect_left(spaces, n)
            if at == len(spaces):
                full, rest = divmod(waiting, limit // n)
                put(full, (n,) * (limit // n))
                put(int(rest > 0), (n,) * rest)
                break
            times, lengths = by_space[spaces[at]].pop()
            if not by_space[spaces[at]]:
                spaces.pop(at)
            moved = min(times, waiting)
            put(moved, (*lengths, n))
            put(times - moved, lengths)
            waiting -= moved
    return groups + [group for space in spaces for group in by_space[space]]


def pack_pieces(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with their places: ``sequence_id`` and ``offset``. Reads its input more than once.

    ``pieces`` has ``doc_id, piece, length``, with lengths from 1 to ``limit``. Equal rows get places of
    their own.
    """
    histogram = {int(n): int(count) for n, count in pieces.groupBy("length").count().collect()}  # ``limit`` rows at most
    starts, sequence, offsets = [], [], []  # runs of ranks of a length that fill consecutive sequences
    taken, first = Counter(), 0
    for times, lengths in plan_sequences(histogram, limit):
        at = 0
        for n in lengths:
            starts.append((n << 44) + taken[n])
            sequence.append(first)
            offsets.append(at)
            taken[n] += times
            at += n
        first += times
    order = np.argsort(np.array(starts, np.int64))
    starts, sequence, offsets = (np.array(x, np.int64)[order] for x in (starts, sequence, offsets))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy() << 44) + rank.to_numpy()
        run = np.searchsorted(starts, key, side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[run] + key - starts[run], "offset": offsets[run]})

    blocks = -(-sum(histogram.values()) // RANKED_ROWS) or 1
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "block").count()
    sizes = sizes.select("length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("length", "block").orderBy("doc_id", "piece")) - 1
    ranked = dealt.withColumn("within", within).join(sizes, ["length", "block"])
    placed = ranked.withColumn("place", place("length", F.col("within") + F.col("earlier")))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], limit: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Cut all texts into token pieces and pack them: ``token_pieces`` with ``sequence_id`` and ``offset``."""
    ensure_checkpoint_dir(docs.sparkSession)
    return pack_pieces(token_pieces(docs, ranks, limit, end_id).checkpoint(), limit)  # texts are encoded once
