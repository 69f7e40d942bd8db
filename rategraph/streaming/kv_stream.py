"""The key-value store on a streaming request log, with its contents in Structured Streaming's own keyed state.

Three queries read the log. Each keeps its progress under its own folder and goes on there after a stop.

- ``run_state_stream`` keeps the latest put of each key, by ``(request_id, pos)``. It is an aggregation, so a hot
  key's puts are reduced inside each task, a late put never overrides a newer one, and a redelivered request changes
  nothing. ``current_state`` reads the state and fills in the snapshot for keys without a put.
- ``run_rejection_stream`` writes the requests that the store refuses, each once.
- ``run_reply_stream`` answers every position of every accepted request once, however late it arrives. The ids of
  answered requests and each key's latest put are state. A micro-batch's requests for a key are answered by one task,
  so the number of files in a micro-batch bounds what a hot key brings.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from rategraph.sources.kv import classify_requests, explode_accepted, valid_requests
from rategraph.sources.tables import KV_REQUESTS
from rategraph.streaming.state import read_state, state_on_disk

# the reply function runs in Python workers; ship its code with the task so executors need not have this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VERSION = "request_id BIGINT, pos INT, value BINARY"
REPLY_SCHEMA = "request_id BIGINT, pos INT, op STRING, key STRING, result BINARY"
REJECTION_SCHEMA = "request_id BIGINT, op STRING, reason STRING"


def request_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet", max_files_per_trigger: int = 1) -> DataFrame:
    """The request log read as a stream of Parquet files, oldest file first."""
    return (
        spark.readStream.schema(KV_REQUESTS)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def start(rows: DataFrame, state_dir: str, sink: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    """Start a query with its checkpoint under ``state_dir``; a Parquet sink writes to ``state_dir/rows``."""
    writer = rows.writeStream.format(sink).outputMode(mode).option("checkpointLocation", f"{state_dir}/checkpoint")
    if sink == "parquet":
        writer = writer.option("path", f"{state_dir}/rows")
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(rows.sparkSession):
        return writer.start()


def written_rows(spark: SparkSession, state_dir: str, schema: str) -> DataFrame:
    """What a query with a Parquet sink has written so far; unfinished micro-batches do not show."""
    empty = spark.createDataFrame([], schema)
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{state_dir}/rows/_spark_metadata")
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return empty
    return spark.read.schema(empty.schema).parquet(f"{state_dir}/rows")


def run_state_stream(requests: DataFrame, state_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping the latest put of each key."""
    puts = explode_accepted(valid_requests(requests)).filter(F.col("op") == "put")
    latest = puts.groupBy("key").agg(F.max(F.struct("request_id", "pos", "value")).alias("latest"))
    return start(latest, state_dir, "noop", available_now, "update")


def current_state(spark: SparkSession, snapshot: DataFrame, state_dir: str) -> DataFrame:
    """The store's contents after the last finished micro-batch: ``key, value``."""
    written = read_state(spark, f"{state_dir}/checkpoint", f"key STRING, value STRUCT<{VERSION}>")
    stored = snapshot.select("key", F.col("value").alias("stored"))
    latest = F.when(F.col("value").isNotNull(), F.col("value.value")).otherwise(F.col("stored"))
    return written.join(stored, "key", "full").select("key", latest.alias("value"))


def run_rejection_stream(requests: DataFrame, state_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start writing refused requests."""
    refused = classify_requests(requests).filter(F.col("reason").isNotNull()).select("request_id", "op", "reason")
    return start(refused.dropDuplicates(["request_id"]), state_dir, "parquet", available_now)


def rejected_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """The refused requests so far, one row each: ``request_id, op, reason``."""
    return written_rows(spark, state_dir, REJECTION_SCHEMA)


class Replies(StatefulProcessor):
    """Answers one key's requests in log order; the key's latest put is its state.

    A put that arrives after a newer put of its key is answered but changes nothing.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", VERSION)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        latest = before = self.latest.get() if self.latest.exists() else None
        # a hot key has very many rows, so they are held without the key, which each of them repeats
        held = [(row["request_id"], row["pos"], row["op"], row["value"]) for row in rows]
        held.sort(key=lambda position: position[:2])
        for request_id, pos, op, value in held:
            result = latest[2] if latest else b""
            yield Row(request_id=request_id, pos=pos, op=op, key=key[0], result=bytes(result))
            if op == "put" and (latest is None or tuple(latest[:2]) < (request_id, pos)):
                latest = (request_id, pos, bytes(value))
        if latest is not before:
            self.latest.update(latest)

    def handleInitialState(self, key: tuple, initialState: Row, timerValues) -> None:
        self.latest.update((-1, -1, bytes(initialState["value"])))  # older than every request

    def close(self) -> None:
        pass


def run_reply_stream(requests: DataFrame, snapshot: DataFrame, state_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start answering requests; ``replies_log`` reads the answers. The snapshot is read by the first micro-batch only."""
    ops = explode_accepted(valid_requests(requests).dropDuplicates(["request_id"]))
    stored = snapshot.select("key", "value").groupBy("key")
    replies = ops.groupBy("key").transformWithState(Replies(), REPLY_SCHEMA, "append", "none", stored)
    return start(replies, state_dir, "parquet", available_now)


def replies_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """All answers so far: ``request_id, pos, op, key, result``."""
    return written_rows(spark, state_dir, REPLY_SCHEMA)
