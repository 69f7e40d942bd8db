"""Streaming jobs run to completion over the stored tables, returning their final results.

Each job reads its table as a file stream (``availableNow``), keeps its state and progress under a
fresh folder in the shared checkpoint root, and returns the state it reached. A table may be one file or a
folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rategraph.session import fresh_path
from rategraph.sources.tables import KV_REQUESTS, read_table, table_path
from rategraph.streaming import components_stream as C
from rategraph.streaming import kv_stream as S
from rategraph.streaming.client_sessions import current_sessions, run_session_stream
from rategraph.streaming.versions import table_stream

# files of the request log in a micro-batch
LOG_FILES = 64


def _request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, table_path(data_dir, "kv_requests"), KV_REQUESTS, LOG_FILES)


def kv_stream_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's contents after streaming the whole request log: key, value. Refused requests are written apart."""
    state_dir, requests = fresh_path(spark, "kv_stream_state"), _request_log(spark, data_dir)
    for query in (S.run_state_stream(requests, f"{state_dir}/latest"), S.run_rejection_stream(requests, f"{state_dir}/rejected")):
        query.awaitTermination()
    return S.current_state(spark, read_table(spark, data_dir, "kv_snapshot"), f"{state_dir}/latest")


def kv_rejected_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requests the streaming store refused, one row per request: request_id, op, reason."""
    state_dir = fresh_path(spark, "kv_rejected_stream")
    S.run_rejection_stream(_request_log(spark, data_dir), state_dir).awaitTermination()
    return S.rejected_log(spark, state_dir)


def kv_stream_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies emitted by the streaming store: request_id, pos, op, key, result."""
    state_dir = fresh_path(spark, "kv_stream_replies")
    S.run_reply_stream(_request_log(spark, data_dir), read_table(spark, data_dir, "kv_snapshot"), state_dir).awaitTermination()
    return S.replies_log(spark, state_dir)


def kv_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's sessions after streaming the whole request log.

    Returns client, first_request_id, last_request_id, duration_us, n_requests.
    """
    state_dir = fresh_path(spark, "kv_client_sessions")
    run_session_stream(_request_log(spark, data_dir), state_dir).awaitTermination()
    return current_sessions(spark, state_dir)


def _labelled_batches(spark: SparkSession, data_dir: str) -> str:
    """Label the initial load, stop, resume with the later loads, and return the state folder.

    Loads arrive in ascending order: each is written as files of its own, and the stream reads files in the order
    in which they were written.
    """
    state_dir, arrivals = fresh_path(spark, "components_stream"), fresh_path(spark, "arriving_edges")
    lines = read_table(spark, data_dir, "edge_lines")
    loads = [row["batch"] for row in lines.select("batch").distinct().orderBy("batch").collect()]  # a row per load
    for arriving in (loads[:1], loads[1:]):
        for load in arriving:
            lines.filter(F.col("batch").eqNullSafe(load)).write.parquet(f"{arrivals}/load-{load}")
        if arriving:
            edges = C.edge_line_stream(spark, f"{arrivals}/load-*", max_files_per_trigger=LOG_FILES)
            C.run_components_stream(edges, state_dir).awaitTermination()
    return state_dir


def components_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component labels after streaming all edge lines: vertex, component."""
    return C.latest_labeling(spark, _labelled_batches(spark, data_dir))


def components_stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The malformed edge lines the labeling stream set aside: line_id, batch, line."""
    return C.quarantined_lines(spark, _labelled_batches(spark, data_dir))


# expected-result SQL (DuckDB dialect)
CLIENT_SESSIONS_SQL = """
WITH sent AS (SELECT DISTINCT request_id, client, epoch_us(sent_at) AS us FROM kv_requests),
marked AS (
  SELECT *, coalesce(us - lag(us) OVER own > 300000000, true) AS starts
  FROM sent WINDOW own AS (PARTITION BY client ORDER BY us, request_id)),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY client ORDER BY us, request_id ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT client, arg_min(request_id, (us, request_id)) AS first_request_id, arg_max(request_id, (us, request_id)) AS last_request_id,
       max(us) - min(us) AS duration_us, count(*) AS n_requests
FROM numbered GROUP BY client, session"""
