"""Order-dependent work that must not put a whole key (or client) into one task.

A window partitioned only by key sends every row of a hot key to one task. Instead, the log is cut
into ``chunks``: contiguous ranges of the ordering column chosen from approximate quantiles, so each
chunk holds about ``rows_per_chunk`` rows. Windows then run per (key, chunk), and the little that
crosses a chunk boundary (the last value of a key in earlier chunks, the first row of a later
chunk) is carried by a per-(key, chunk) summary, which has at most one row per chunk and key.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROWS_PER_CHUNK = 4_000_000


def with_order_chunks(
    df: DataFrame, order_col: str, rows_per_chunk: int = ROWS_PER_CHUNK, n_rows: int | None = None
) -> tuple[DataFrame, int]:
    """Add ``chunk`` (INT, non-decreasing in ``order_col``); also return the number of chunks.

    Chunk boundaries are approximate quantiles of the ordering column, so chunks stay balanced
    whatever the distribution of its values. Rows with equal order values share a chunk.
    ``n_rows`` (an upper bound of the row count) saves counting ``df``.
    """
    n = df.count() if n_rows is None else n_rows
    n_chunks = max(1, math.ceil(n / max(1, rows_per_chunk)))
    if n_chunks == 1:
        return df.withColumn("chunk", F.lit(0)), 1
    probs = [i / n_chunks for i in range(1, n_chunks)]
    cuts = sorted(set(df.approxQuantile(order_col, probs, 1.0 / (4 * n_chunks))))
    splits = [-float("inf")] + [float(c) for c in cuts] + [float("inf")]
    if len(splits) < 3:
        return df.withColumn("chunk", F.lit(0)), 1
    bucketizer = Bucketizer(splits=splits, inputCol="_order_d", outputCol="_chunk_d")
    chunked = bucketizer.transform(df.withColumn("_order_d", F.col(order_col).cast("double")))
    return chunked.withColumn("chunk", F.col("_chunk_d").cast("int")).drop("_order_d", "_chunk_d"), len(splits) - 1


def next_in_order(
    df: DataFrame,
    partition_cols: list[str],
    order_col: str,
    out_col: str,
    rows_per_chunk: int = ROWS_PER_CHUNK,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = the ``order_col`` value of the next row in the same partition, or NULL.

    Equivalent to ``lead(order_col)`` over ``partitionBy(partition_cols).orderBy(order_col)`` for a
    unique ordering column, computed per chunk with a boundary fix-up so that no partition value
    lands in one task whole.
    """
    chunked, _ = with_order_chunks(df, order_col, rows_per_chunk, n_rows)
    w = Window.partitionBy(*partition_cols, "chunk").orderBy(order_col)
    local = chunked.withColumn("_next_local", F.lead(order_col).over(w))
    firsts = chunked.groupBy(*partition_cols, "chunk").agg(F.min(order_col).alias("_first"))
    w_chunks = Window.partitionBy(*partition_cols).orderBy("chunk")
    carry = firsts.withColumn("_next_chunk_first", F.lead("_first").over(w_chunks)).drop("_first")
    return (
        local.join(carry, [*partition_cols, "chunk"], "left")
        .withColumn(out_col, F.coalesce("_next_local", "_next_chunk_first"))
        .drop("_next_local", "_next_chunk_first", "chunk")
    )
