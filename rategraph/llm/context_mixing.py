"""Logistic context mixing: the probability of a text, predicted bit by bit as it runs on.

A text is its words with one blank between them and an end. Each byte is spelled by a binary code that is shorter for
frequent bytes. Several predictors look up how often a bit was 0 or 1 in hashed contexts: after the last one, two,
three, four and six bytes, which reach into the words before, and after the word's own beginning. All training texts
are counted. The predictions are combined in the logistic domain with weights that a gate picks by how many
predictors know their context. Weights are learned online in every partition and averaged. What comes out is refined by
how often such predictions came true.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rategraph.llm.texts import slices
from rategraph.session import ensure_checkpoint_dir

ORDERS = (1, 2, 3, 4, 6)
PREDICTORS = len(ORDERS) + 1  # the last one sees the beginning of the word
REACH = 12  # bytes that a context looks back
# a predictor's table has one slot for about this many bytes of training text, between the two sizes (as powers of 2);
# at the upper one a task holds 200 MB of counts
BYTES_PER_SLOT = 256
TABLE_BITS = (18, 22)
BLOCKS = 64  # parts of the tables that are summed apart
PIECE = 1 << 17  # bytes that are predicted at once
# the mixing weights learn from so many texts at once at most, and from fewer where that leaves under LEAST_LESSONS lessons
LESSON_TEXTS = 64
LEAST_LESSONS = 500
STEP_BITS = 256  # bits of a text that change the weights together
# words that every task knows by heart; the others are looked up by a join, with the same result
FREQUENT_WORDS = 1 << 16
END, PADDING = b"\n", b"\t"  # no word holds white space
STEP = 16  # predictions are kept in sixteenths, in the logistic domain
EDGES = np.arange(-8 * STEP, 8 * STEP + 1)


def byte_code(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A Huffman code of the 256 bytes: the node and the bit of each byte at each depth, and the lengths."""
    heap = [(float(n) + 0.01, byte, [byte]) for byte, n in enumerate(counts)]
    heapq.heapify(heap)
    paths: list[list[tuple[int, int]]] = [[] for _ in counts]
    for node in range(len(counts), 2 * len(counts) - 1):
        pair = heapq.heappop(heap), heapq.heappop(heap)
        for bit, (_, _, members) in enumerate(pair):
            for byte in members:
                paths[byte].append((node, bit))
        heapq.heappush(heap, (pair[0][0] + pair[1][0], node, pair[0][2] + pair[1][2]))
    lengths = np.array([len(path) for path in paths])
    nodes, bits = np.zeros((2, lengths.max(), len(counts)), np.uint32)
    for byte, path in enumerate(paths):
        nodes[: len(path), byte], bits[: len(path), byte] = np.array(path[::-1]).T
    return nodes * np.uint32(0x9E3779B1), bits.astype(np.uint8), lengths


def running_text(words: list[bytes]) -> bytes:
    """A text as it is predicted, from what ``text_words`` returns; the padding keeps contexts out of the text before."""
    return PADDING * REACH + b" ".join(words[:-1]) + END


def bit_steps(data: bytes, code: tuple, table_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The bits of running texts, in steps of many at once: places of their bytes, slots by predictor, and values."""
    nodes, bits, lengths = code
    whole = np.frombuffer(data, np.uint8)
    for start in range(0, len(whole), PIECE):
        reach = min(start, REACH)
        part = whole[start - reach : start + PIECE]
        part = np.concatenate([np.full(REACH - reach, PADDING[0], np.uint8), part])
        size = len(part) - REACH
        contexts = np.empty((PREDICTORS, size), np.uint32)
        context, word, inside = np.zeros(size, np.uint32), np.full(size, 77, np.uint32), np.ones(size, bool)
        for back in range(1, REACH + 1):
            earlier = part[REACH - back : len(part) - back]
            term = (earlier + np.uint32(1)) * np.uint32(pow(0x2C1B3C6D, back, 1 << 32))
            if back <= max(ORDERS):
                context += term
                if back in ORDERS:
                    contexts[ORDERS.index(back)] = context
            inside &= earlier > 32
            word += term * inside
        contexts[-1] = word
        symbols = part[REACH:]
        own = np.where(symbols == PADDING[0], 0, lengths[symbols]).astype(np.uint8)
        # bytes with long codes come first, so those that still have bits left at a depth lie together
        at = np.argsort(255 - own, kind="stable")
        symbols, contexts = symbols[at], contexts.take(at, axis=1)
        left = len(at) - np.cumsum(np.bincount(own, minlength=len(nodes) + 1))
        at += start
        for depth, n in enumerate(left[:-1]):
            if not n:
                break
            mixed = contexts[:, :n] + nodes[depth].take(symbols[:n])
            mixed *= np.uint32(0x85EBCA6B)
            mixed >>= np.uint32(32 - table_bits)
            yield at[:n], mixed.astype(np.intp), bits[depth].take(symbols[:n])


def count_bits(texts: DataFrame, code: tuple, table_bits: int) -> np.ndarray:
    """Zeros and ones seen in each slot of each predictor's table, over all rows of ``text``: [predictor, slot, bit]."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.zeros((PREDICTORS, 2 << table_bits), np.uint32)
        for batch in batches:
            own = [text or "" for text in batch.column(0).to_pylist()]
            for start, end in slices(own):
                data = b"".join(running_text(text_words(text)) for text in own[start:end])
                for _, slots, bits in bit_steps(data, code, table_bits):
                    for table, slot in zip(tables, slots, strict=True):
                        np.add.at(table, 2 * slot + bits, np.uint32(1))
        if tables.any():
            packed = [pa.compress(part.tobytes(), "zstd", asbytes=True) for part in np.split(tables.reshape(-1), BLOCKS)]
            yield pa.RecordBatch.from_pydict({"block": pa.array(range(BLOCKS), pa.int32()), "counts": pa.array(packed, pa.binary())})

    size = (PREDICTORS * 2 << table_bits) // BLOCKS

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                totals.setdefault(block, np.zeros(size, np.int64))[:] += np.frombuffer(pa.decompress(counts, 4 * size, "zstd", asbytes=True), np.uint32)
        for block, total in totals.items():
            # where a count outgrows 16 bits, both are scaled down together
            pairs = total.reshape(-1, 2)
            pairs = np.ceil(pairs / np.maximum(pairs.max(axis=1, keepdims=True) / 65535, 1)).astype(np.uint16)
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "counts": pa.array([pairs.tobytes()], pa.binary())})

    schema = "block int, counts binary"
    tables = np.zeros((BLOCKS, size), np.uint16)
    for row in texts.select("text").mapInArrow(count, schema).repartition(BLOCKS, "block").mapInArrow(add, schema).collect():
        tables[row["block"]] = np.frombuffer(row["counts"], np.uint16)
    return tables.reshape(PREDICTORS, -1, 2)


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def learn_mixer(texts: DataFrame, tables: np.ndarray, code: tuple, table_bits: int, lesson: int = 1, rate: float = 0.02) -> tuple[np.ndarray, np.ndarray]:
    """The gated weights and the refinement, learned from rows of ``text`` that the tables have counted.

    Each bit is predicted as if the tables had not counted it. Every partition learns online from its own texts,
    ``lesson`` of them at once, and what they learn is averaged by their number of bits.
    """
    shared = texts.sparkSession.sparkContext.broadcast((tables, code))  # at most 100 MB, see TABLE_BITS
    gates = PREDICTORS + 1

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, code = shared.value
        weights, total = np.full((gates, PREDICTORS), 0.3), np.zeros(gates)
        hits, seen = np.zeros((2, len(EDGES)))
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for first in range(0, len(texts), lesson):
                data = b"".join(running_text(text_words(text or "")) for text in texts[first : first + lesson])
                for _, slots, bits in bit_steps(data, code, table_bits):
                    counts = np.stack([table[slot] for table, slot in zip(tables, slots, strict=True)]).astype(np.float32)
                    counts[:, np.arange(len(bits)), bits] -= 1
                    counts = np.maximum(counts, 0)
                    x, gate = np.log((counts[..., 1] + 0.4) / (counts[..., 0] + 0.4)), (counts.sum(axis=2) >= 2).sum(axis=0)
                    for start in range(0, len(bits), STEP_BITS * lesson):
                        now = slice(start, start + STEP_BITS * lesson)
                        mixed = np.clip((weights[gate[now]].T * x[:, now]).sum(axis=0), -8, 8)
                        error = bits[now] - _probability(mixed)
                        change = np.stack([np.bincount(gate[now], own * error, gates) for own in x[:, now]], axis=1)
                        weights += rate * change / np.maximum(np.bincount(gate[now], minlength=gates), 16)[:, None]
                        bins = np.round(mixed * STEP).astype(int) + 8 * STEP
                        hits += np.bincount(bins, bits[now], len(EDGES))
                        seen += np.bincount(bins, minlength=len(EDGES))
                    total += np.bincount(gate, minlength=gates)
        learned = np.concatenate([(weights * total[:, None]).reshape(-1), total, hits, seen])
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(len(learned)), pa.int32()), "value": learned})

    rows = texts.select("text").mapInArrow(learn, "at int, value double").groupBy("at").agg(F.sum("value")).collect()
    values = np.zeros(gates * (PREDICTORS + 1) + 2 * len(EDGES))
    for at, value in rows:
        values[at] = value
    weights, total, hits, seen = np.split(values, np.cumsum([gates * PREDICTORS, gates, len(EDGES)]))
    weights = np.where(total[:, None] > 0, weights.reshape(gates, -1) / np.maximum(total, 1)[:, None], 0.3)
    # an empty bin keeps the mixed prediction, which counts as much as 20 bits elsewhere
    return weights.astype(np.float32), (hits + 20 * _probability(EDGES / STEP)) / (seen + 20)


def prediction_tables(tables: np.ndarray) -> np.ndarray:
    """Each slot's prediction in sixteenths, as an even number, plus 1 if the slot has seen two bits or more."""
    found = np.empty(tables.shape[:2], np.int8)
    for table, own in zip(tables, found, strict=True):
        zeros, ones = table.T.astype(np.float32)
        own[:] = np.clip(np.round(np.log((ones + 0.4) / (zeros + 0.4)) * STEP / 2), -63, 63) * 2 + (zeros + ones >= 2)
    return found


def text_bits(model: dict, texts: list[bytes]) -> np.ndarray:
    """The bits that each running text takes."""
    tables, weights = model["predictions"], model["weights"]
    sizes = np.array([len(text) for text in texts])
    total = np.zeros(sizes.sum(), np.float32)  # by byte
    for at, slots, bits in bit_steps(b"".join(texts), model["code"], model["table_bits"]):
        inputs = [table.take(slot) for table, slot in zip(tables, slots, strict=True)]
        gate = (inputs[0] & 1).astype(np.intp)
        for x in inputs[1:]:
            gate += x & 1
        mixed = np.full(len(at), 0.5 - EDGES[0], np.float32)
        for order, x in enumerate(inputs):
            mixed += weights[order].take(gate) * x
        place = np.clip(mixed, 0, len(EDGES) - 1).astype(np.intp)
        total[at] += model["costs"].take(2 * place + bits)
    return np.add.reduceat(total, np.cumsum(sizes) - sizes, dtype=np.float64)


def text_words(text: str) -> list[bytes]:
    """The runs of characters other than ASCII white space, with A-Z in lower case, and the end."""
    return [*text.encode().lower().split(), END]


def count_words(docs: DataFrame, training: Column) -> DataFrame:
    """``word, n`` over all documents, where ``n`` only counts the training documents' tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            used, texts = (column.to_pylist() for column in batch.columns)
            texts = [text or "" for text in texts]
            for start, end in slices(texts):
                found = {True: Counter(), False: Counter()}
                for i in range(start, end):
                    found[used[i]].update(text_words(texts[i]))
                words = found[True] | dict.fromkeys(found[False].keys() - found[True].keys(), 0)
                yield pa.RecordBatch.from_pydict({"word": pa.array(words.keys(), pa.binary()), "n": pa.array(words.values(), pa.int64())})

    rows = docs.select(F.coalesce(training, F.lit(False)), F.col("text")).mapInArrow(count, "word binary, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def count_bytes(counts: DataFrame) -> np.ndarray:
    """How often each byte occurs in running texts with the words ``word, n``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(256)
        for batch in batches:
            data = np.frombuffer(b" ".join(batch["word"]) + b" ", np.uint8)
            total += np.bincount(data, np.repeat(batch["n"], batch["word"].str.len() + 1), 256)
        yield pd.DataFrame({"byte": range(256), "n": total})

    found = np.zeros(256)
    for byte, n in counts.select("word", "n").mapInPandas(count, "byte int, n double").groupBy("byte").agg(F.sum("n")).collect():
        found[byte] = n
    return found


def most_frequent(counts: DataFrame, size: int) -> DataFrame:
    """The ``size`` rows of ``word, n`` with the largest counts, sorted from hardly more rows than that."""
    # eight steps for each doubling of the count, from the top
    steps = counts.groupBy(F.floor(8 * F.log2(F.col("n") + 1)).alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least"))
    least, total = 0, 0
    for row in sorted(steps.collect(), reverse=True):
        least, total = row["least"], total + row["words"]
        if total >= size:
            break
    return counts.filter(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(size)


def train(docs: DataFrame, training: Column, counts: DataFrame) -> dict:
    """The model of the training documents, whose words are ``word, n``."""
    frequency = count_bytes(counts)
    code = byte_code(frequency)
    table_bits = int(np.clip(np.log2(frequency.sum() / BYTES_PER_SLOT + 1), *TABLE_BITS))
    texts = docs.filter(training).select("text")
    tables = count_bits(texts, code, table_bits)
    n_texts = counts.filter(F.col("word") == F.lit(END)).agg(F.sum("n")).first()[0] or 0
    lesson = int(np.clip(n_texts // LEAST_LESSONS, 1, LESSON_TEXTS))
    weights, refined = learn_mixer(texts, tables, code, table_bits, lesson)
    p = np.clip((_probability(EDGES / STEP) + refined) / 2, 1e-5, 1 - 1e-5)
    costs = -np.log2(np.stack([1 - p, p], axis=1)).reshape(-1)
    return {"code": code, "table_bits": table_bits, "predictions": prediction_tables(tables), "weights": np.ascontiguousarray(weights.T), "costs": costs.astype(np.float32)}


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text by a model of the training texts, one row per row of ``docs``.

    ``training`` is a condition on ``docs``. Returns ``doc_id, n_tokens, n_known, train_tokens, base_score,
    score, bits_per_byte``. Tokens are words and one end per text, so that a null or empty text has one.
    ``base_score`` is the sum of log10((c + 0.5) / (N + 0.5 (V + 1))), where a token has c of the N training
    tokens and V of them are distinct; ``score`` is the mixed model's log10 probability of the text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    counts = count_words(docs, training).checkpoint()  # one row per distinct word
    n_tokens, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    model = context.broadcast(train(docs, training, counts))  # at most 25 MB, see TABLE_BITS
    base = F.log10((F.col("n") + 0.5) / (n_tokens + 0.5 * (n_distinct + 1)))
    lexicon = counts.select("word", (F.col("n") > 0).cast("long").alias("known"), base.alias("base"))
    top = most_frequent(counts, FREQUENT_WORDS).toPandas()
    logs = np.log10((top["n"].to_numpy(float) + 0.5) / (n_tokens + 0.5 * (n_distinct + 1)))
    by_heart = context.broadcast({bytes(word): (int(n > 0), value) for word, n, value in zip(top["word"], top["n"], logs, strict=True)})

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = by_heart.value
        for batch in batches:
            texts = [text or "" for text in batch.column(2).to_pylist()]
            for start, end in slices(texts):
                totals, words, times, ends, running = [], [], [], [0], []
                for text in texts[start:end]:
                    tokens = text_words(text)
                    running.append(running_text(tokens))
                    known, base = 0, 0.0
                    for word, n in Counter(tokens).items():
                        if found := frequent.get(word):
                            known, base = known + n * found[0], base + n * found[1]
                        else:
                            words.append(word)
                            times.append(n)
                    totals.append((len(tokens), len(running[-1]) - REACH, known, base))
                    ends.append(len(words))
                rare = pa.StructArray.from_arrays([pa.array(words, pa.binary()), pa.array(times, pa.int64())], ["word", "times"])
                columns = [batch.column(0)[start:end], batch.column(1)[start:end], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare)]
                columns += [pa.array(column) for column in zip(*totals, strict=True)] + [pa.array(text_bits(model.value, running))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "rare", "tokens", "bytes", "known", "base", "bits"])

    numbered = docs.select(F.monotonically_increasing_id(), F.col("doc_id").cast("long"), F.col("text"))
    sums = "tokens long, bytes long, known long, base double, bits double"
    texts = numbered.mapInArrow(look_up, f"row long, doc_id long, rare array<struct<word: binary, times: long>>, {sums}")
    # the first row of a text carries its totals; the others each look up a rare word
    totals = F.struct("doc_id", "tokens", "bytes", "known", "base", "bits")
    none = F.struct(F.concat(F.lit("\n").cast("binary"), F.col("row").cast("string").cast("binary")).alias("word"), F.lit(0).cast("long").alias("times"))
    rows = texts.select("row", totals.alias("totals"), F.posexplode(F.concat(F.array(none), "rare")).alias("at", "entry"))
    rows = rows.select("row", F.when(F.col("at") == 0, F.col("totals")).alias("totals"), "entry.*")
    found = rows.join(lexicon, "word", "left").groupBy("row").agg(
        F.max("totals").alias("totals"), *[F.coalesce(F.sum(F.col(name) * F.col("times")), F.lit(0)).alias(name) for name in ("known", "base")]
    )
    return found.select(
        "totals.doc_id", F.col("totals.tokens").alias("n_tokens"), (F.col("totals.known") + F.col("known")).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"), (F.col("totals.base") + F.col("base")).alias("base_score"),
        (F.col("totals.bits") * -float(np.log10(2))).alias("score"), (F.col("totals.bits") / F.col("totals.bytes")).alias("bits_per_byte"),
    )
