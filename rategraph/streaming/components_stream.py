"""Component labels maintained over a stream of edge-list lines.

Each micro-batch is parsed like the batch load; malformed lines are written to a quarantine and
valid edges are folded into the latest stored labeling with ``merge_components``, which never
rereads earlier edges. The result is written as a new labeling version under ``batch_id=N``.
A micro-batch replayed after a restart reads the latest version before it and writes an
identical version beside the first, so nothing is lost, repeated or overwritten. Structured
Streaming checkpoints the source progress under the state folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rategraph.operators.graph import merge_components
from rategraph.sources.edges import parse_edge_lines
from rategraph.sources.tables import EDGE_LINES
from rategraph.streaming.versions import committed_runs, read_runs

LABELING_SCHEMA = "vertex BIGINT, component BIGINT"


def edge_line_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet", max_files_per_trigger: int = 1) -> DataFrame:
    """Edge-list lines read as a stream of Parquet files, oldest file first."""
    return (
        spark.readStream.schema(EDGE_LINES)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def latest_labeling(spark: SparkSession, state_dir: str, before_batch: int | None = None) -> DataFrame:
    """The newest committed labeling (of micro-batches before ``before_batch``); empty when there is none."""
    runs = committed_runs(spark, f"{state_dir}/labeling")
    known = [batch_id for batch_id in runs if before_batch is None or batch_id < before_batch]
    if not known:
        return spark.createDataFrame([], LABELING_SCHEMA)
    return spark.read.schema(LABELING_SCHEMA).parquet(runs[max(known)])


def _labeling_writer(state_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_edge_lines(batch).persist()
        attempt = uuid.uuid4().hex[:12]
        parsed.filter(F.col("status") == "malformed").select("line_id", "batch", "line").write.parquet(
            f"{state_dir}/quarantine/batch_id={batch_id}/run={attempt}"
        )
        edges = parsed.filter(F.col("status") == "valid").select("src", "dst")
        previous = latest_labeling(spark, state_dir, before_batch=batch_id)
        merge_components(previous, edges).write.parquet(f"{state_dir}/labeling/batch_id={batch_id}/run={attempt}")
        parsed.unpersist()

    return write


def run_components_stream(lines: DataFrame, state_dir: str, available_now: bool = True):
    """Start the labeling stream; returns the StreamingQuery (checkpoint under ``state_dir``)."""
    writer = lines.writeStream.foreachBatch(_labeling_writer(state_dir)).option("checkpointLocation", f"{state_dir}/_checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def quarantined_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """The malformed lines of all finished micro-batches: line_id, batch, line."""
    return read_runs(spark, f"{state_dir}/quarantine", "line_id BIGINT, batch INT, line STRING")
