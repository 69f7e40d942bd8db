"""Shared plumbing: stream whole texts through a Python function in pieces of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# characters of text that one call of the Python function receives, unless one text alone has more
SLICE_CHARS = 4_000_000


def slices(texts: list[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive [start, end) ranges of ``texts`` with at most ``limit`` characters or one text."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def map_texts(
    docs: DataFrame, prepare: Callable[[], Callable[[list, list[str]], dict]], columns: str, text_col: str = "text"
) -> DataFrame:
    """Apply a function of (ids, texts) to every document and return ``doc_id`` and ``columns``.

    ``prepare`` runs once per task and returns the function, which maps a list of ids and a list of
    texts to a dict of output columns; it may return any number of rows. A null text arrives as an
    empty one. Other columns of ``docs`` are ignored, whatever their names.
    """
    schema = T.StructType([T.StructField("doc_id", T.LongType())] + T._parse_datatype_string(columns).fields)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            ids = batch.column(0).to_pylist()
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for start, end in slices(texts):
                found = compute(ids[start:end], texts[start:end])
                yield pa.RecordBatch.from_pydict({"doc_id": ids[start:end]} | found, schema=arrow_schema)

    return docs.select(F.col("doc_id").cast("long"), F.col(text_col).cast("string")).mapInArrow(run, schema)


def fold(doc_id: Column, n_folds: int = 5) -> Column:
    """The document's fold, 0 to ``n_folds`` - 1: the CRC-32 of its id as text, modulo the count."""
    return F.crc32(doc_id.cast("string").cast("binary")) % n_folds


def hash_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, those whose ``key`` has the smallest hashes.

    Rows beyond a hash that about ``size`` rows stay below are dropped first, so that what partitions send to be
    sorted does not grow with their number.
    """
    share = (size + 6 * math.sqrt(size)) / max(1, rows.count())
    hashed = F.xxhash64(key)
    few = rows.filter(hashed < int(share * 2**64) - 2**63) if share < 1 else rows
    return few.orderBy(hashed, key).limit(size)


def rewrite_texts(docs: DataFrame, prepare: Callable[[], Callable[[list[str]], list[str]]], text_col: str = "text") -> DataFrame:
    """``docs`` with each text replaced by what the function from ``prepare`` makes of it; a null text stays null."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rewrite = prepare()
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for start, end in slices([text or "" for text in texts]):
                own = texts[start:end]
                new = iter(rewrite([text for text in own if text is not None]))
                part, field = batch.slice(start, end - start), batch.schema.field(at)
                yield part.set_column(at, field, pa.array([None if text is None else next(new) for text in own], field.type))

    return docs.mapInArrow(run, docs.schema)
