"""Plain text input and output: one record per line, no header, no quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines of a file, or of every file in a folder, as ``line_id, file, line``.

    ``line_id`` follows the order of the input splits: it is the same whenever the same files are
    read with the same split settings (so a recomputed partition gets the same ids), but it is not
    a line number. Use the stored line tables where a stable load order matters.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.input_file_name().alias("file"),
        F.col("value").alias("line"),
    )


def write_lines(df: DataFrame, path: str, text_col: str = "text", single_file: bool = False) -> None:
    """Write one text column as headerless, unquoted lines; a new folder per call.

    ``single_file`` funnels the output through one task and is meant for small reports only.
    """
    out = df.select(F.col(text_col).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a DataFrame as a new Parquet table version (never over an existing folder)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
