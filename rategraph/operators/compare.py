"""Multiset reconciliation of two result sets, ignoring order and counting duplicates.

Rows of the left side count +1 and rows of the right side -1; one aggregation over all columns
then leaves the surplus of each distinct row. This is ``exceptAll`` in both directions computed in
a single shuffle, with partial aggregation collapsing repeated rows map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_multisets(
    left: DataFrame,
    right: DataFrame,
    columns: list[str] | None = None,
    left_label: str = "left",
    right_label: str = "right",
) -> DataFrame:
    """Rows whose multiplicity differs: ``*columns, side, copies`` (copies = surplus >= 1).

    No rows means the two sides hold the same multiset. NULLs compare equal, as in a GROUP BY.
    """
    cols = columns or left.columns
    tagged = left.select(*cols, F.lit(1).cast("bigint").alias("_w")).unionByName(
        right.select(*cols, F.lit(-1).cast("bigint").alias("_w"))
    )
    net = tagged.groupBy(*cols).agg(F.sum("_w").alias("_net")).filter(F.col("_net") != 0)
    return net.select(
        *cols,
        F.when(F.col("_net") > 0, F.lit(left_label)).otherwise(F.lit(right_label)).alias("side"),
        F.abs("_net").alias("copies"),
    )
