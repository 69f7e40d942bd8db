"""Declared schemas of the stored input tables and a reader that never infers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATING_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

EDGE_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("batch", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

KV_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("client", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("keys", T.ArrayType(T.StringType())),
        T.StructField("vals", T.ArrayType(T.BinaryType())),
        T.StructField("sent_at", T.TimestampType()),
    ]
)

KV_SNAPSHOT = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)

LABELINGS = T.StructType(
    [
        T.StructField("run", T.StringType()),
        T.StructField("vertex", T.LongType()),
        T.StructField("component", T.LongType()),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

SCHEMAS = {
    "rating_lines": RATING_LINES,
    "edge_lines": EDGE_LINES,
    "kv_requests": KV_REQUESTS,
    "kv_snapshot": KV_SNAPSHOT,
    "labelings": LABELINGS,
    "documents": DOCUMENTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
