"""Streaming jobs over several files, with a stop and restart between them."""

from __future__ import annotations

import os

from support import assert_same_rows, data_root, duckdb_frame

from rategraph.operators.graph import connected_components
from rategraph.plans import kv as kv_jobs
from rategraph.plans.streams import CLIENT_SESSIONS_SQL
from rategraph.sources.edges import load_edges
from rategraph.streaming import components_stream as C
from rategraph.streaming import kv_stream as S
from rategraph.streaming.client_sessions import add_requests, current_sessions, run_session_stream


def _split_into_files(df, order_col, n_parts, target):
    """Write ``df`` as ``n_parts`` Parquet files of consecutive ``order_col`` ranges, oldest first."""
    bounds = df.approxQuantile(order_col, [i / n_parts for i in range(1, n_parts)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(n_parts):
        part = df
        if edges[i] is not None:
            part = part.filter(part[order_col] > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(part[order_col] <= edges[i + 1])
        path = os.path.join(target, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(paths, source_dir, upto):
    for p in paths[:upto]:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                dest = os.path.join(source_dir, f"{os.path.basename(p)}.parquet")
                if not os.path.exists(dest):
                    os.link(os.path.join(p, name), dest)


def test_kv_state_stream_survives_restart(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.01")
    requests = spark.read.parquet(os.path.join(data_dir, "kv_requests.parquet"))
    snapshot = spark.read.parquet(os.path.join(data_dir, "kv_snapshot.parquet"))
    parts = _split_into_files(requests, "request_id", 4, os.path.join(scratch, "parts"))
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    state_dir = os.path.join(scratch, "state")
    _feed(parts, source, 2)
    rejected_dir = os.path.join(scratch, "rejected")
    for upto in (2, 4):
        _feed(parts, source, upto)
        S.run_state_stream(S.request_stream(spark, source), state_dir).awaitTermination()
        S.run_rejection_stream(S.request_stream(spark, source), rejected_dir).awaitTermination()
    got = S.current_state(spark, snapshot, state_dir)
    assert_same_rows(got.toPandas(), duckdb_frame(data_dir, kv_jobs.NEXT_STATE_SQL))
    assert_same_rows(S.rejected_log(spark, rejected_dir).toPandas(), duckdb_frame(data_dir, kv_jobs.REJECTED_REQUESTS_SQL))


def test_sessions_survive_restart_and_any_order_of_arrival(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.01")
    requests = spark.read.parquet(os.path.join(data_dir, "kv_requests.parquet"))
    parts = _split_into_files(requests, "request_id", 4, os.path.join(scratch, "parts"))
    parts = [parts[i] for i in (2, 0, 3, 1)]
    source, state_dir = os.path.join(scratch, "source"), os.path.join(scratch, "state")
    os.makedirs(source)
    for upto in (1, 4):
        _feed(parts, source, upto)
        run_session_stream(S.request_stream(spark, source), state_dir).awaitTermination()
    assert_same_rows(current_sessions(spark, state_dir).toPandas(), duckdb_frame(data_dir, CLIENT_SESSIONS_SQL))


def test_requests_extend_and_join_sessions():
    sessions = add_requests([], [(0, 1), (10, 2), (21, 3), (40, 4)], pause=10)
    assert sessions == [(0, 1, 10, 2, 2), (21, 3, 21, 3, 1), (40, 4, 40, 4, 1)]
    assert add_requests(sessions, [(30, 9)], pause=10) == [(0, 1, 10, 2, 2), (21, 3, 40, 4, 3)]
    assert add_requests(sessions, [(30, 9), (11, 8), (0, 0)], pause=10) == [(0, 0, 40, 4, 7)]


def test_streams_without_input_have_empty_state(spark, scratch):
    snapshot = spark.createDataFrame([("x", b"stored")], "key string, value binary")
    assert [tuple(row) for row in S.current_state(spark, snapshot, scratch).collect()] == [("x", b"stored")]
    assert S.replies_log(spark, scratch).collect() == S.rejected_log(spark, scratch).collect() == []
    assert current_sessions(spark, scratch).collect() == []


def test_kv_reply_stream_in_log_order_equals_replay(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.01")
    requests = spark.read.parquet(os.path.join(data_dir, "kv_requests.parquet"))
    snapshot = spark.read.parquet(os.path.join(data_dir, "kv_snapshot.parquet"))
    parts = _split_into_files(requests, "request_id", 3, os.path.join(scratch, "parts"))
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    out = os.path.join(scratch, "out")
    _feed(parts, source, 1)
    S.run_reply_stream(S.request_stream(spark, source), snapshot, out).awaitTermination()
    _feed(parts, source, 3)
    S.run_reply_stream(S.request_stream(spark, source), snapshot, out).awaitTermination()
    got = S.replies_log(spark, out)
    assert_same_rows(got.toPandas(), duckdb_frame(data_dir, kv_jobs.SERIAL_REPLAY_SQL))


def test_components_stream_survives_restart(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.01")
    lines = spark.read.parquet(os.path.join(data_dir, "edge_lines.parquet"))
    parts = _split_into_files(lines, "batch", 3, os.path.join(scratch, "parts"))
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    state_dir = os.path.join(scratch, "state")
    _feed(parts, source, 1)
    C.run_components_stream(C.edge_line_stream(spark, source), state_dir).awaitTermination()
    _feed(parts, source, 3)
    C.run_components_stream(C.edge_line_stream(spark, source), state_dir).awaitTermination()
    got = C.latest_labeling(spark, state_dir)
    expected = connected_components(load_edges(lines))
    assert_same_rows(got.toPandas(), expected.toPandas())
    from rategraph.plans import graph as graph_jobs

    malformed = duckdb_frame(data_dir, graph_jobs.MALFORMED_EDGE_LINES_SQL)
    assert C.quarantined_lines(spark, state_dir).count() == malformed.shape[0]


def test_stream_quarantine_and_rejections_equal_the_batch_ones(spark):
    from rategraph.plans import graph as graph_jobs
    from rategraph.plans import streams

    data_dir = os.path.join(data_root(), "sf0.01")
    assert_same_rows(
        streams.components_stream_quarantine(spark, data_dir).toPandas(),
        duckdb_frame(data_dir, graph_jobs.MALFORMED_EDGE_LINES_SQL),
    )
    assert_same_rows(
        streams.kv_rejected_stream(spark, data_dir).toPandas(), duckdb_frame(data_dir, kv_jobs.REJECTED_REQUESTS_SQL)
    )


def test_late_requests_are_answered_and_old_puts_do_not_win(spark, scratch):
    # made-up requests: the second file holds an earlier put, a late get from days before and a redelivery
    schema = "request_id long, client string, op string, keys array<string>, vals array<binary>, sent_at timestamp"
    new = [(10, "c", "put", ["k"], [b"new"], "2026-11-09"), (11, "c", "get", ["k"], None, "2026-11-09")]
    old = [(3, "c", "put", ["k"], [b"old"], "2026-11-02"), (12, "c", "get", ["k", "x"], None, "2026-11-02"), new[0]]
    snapshot = spark.createDataFrame([("x", b"stored")], "key string, value binary")
    source, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    for rows in (new, old):
        table = spark.createDataFrame([(*row[:5], None) for row in rows], schema)
        table.coalesce(1).write.mode("append").parquet(source)
        S.run_reply_stream(S.request_stream(spark, source), snapshot, state).awaitTermination()
        S.run_state_stream(S.request_stream(spark, source), f"{scratch}/latest").awaitTermination()
    got = {(r["request_id"], r["pos"]): bytes(r["result"]) for r in S.replies_log(spark, state).collect()}
    assert len(got) == S.replies_log(spark, state).count() == 5
    assert got[(10, min(p for i, p in got if i == 10))] == b""
    assert [value for key, value in sorted(got.items())] == [b"new", b"", b"new", b"new", b"stored"]
    assert {r["key"]: bytes(r["value"]) for r in S.current_state(spark, snapshot, f"{scratch}/latest").collect()} == {"k": b"new", "x": b"stored"}


def test_half_written_runs_do_not_count(spark, scratch):
    labels = spark.createDataFrame([(v, 1) for v in range(1, 11)], "vertex long, component long")
    labels.write.parquet(f"{scratch}/labeling/batch_id=0/run=b")
    labels.limit(3).write.parquet(f"{scratch}/labeling/batch_id=0/run=a")
    os.rename(f"{scratch}/labeling/batch_id=0/run=a/_SUCCESS", f"{scratch}/marker")  # as an interrupted write leaves it
    assert C.latest_labeling(spark, scratch).count() == 10


def test_stream_queries_read_tables_that_are_folders(spark, scratch):
    from rategraph.plans import streams

    data_dir = os.path.join(data_root(), "sf0.001")
    for name in ("kv_requests", "kv_snapshot", "edge_lines"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    assert_same_rows(streams.kv_stream_state(spark, scratch).toPandas(), duckdb_frame(data_dir, kv_jobs.NEXT_STATE_SQL))
    assert_same_rows(streams.kv_stream_replies(spark, scratch).toPandas(), duckdb_frame(data_dir, kv_jobs.SERIAL_REPLAY_SQL))
    expected = connected_components(load_edges(spark.read.parquet(f"{data_dir}/edge_lines.parquet")))
    assert_same_rows(streams.components_stream(spark, scratch).toPandas(), expected.toPandas())
