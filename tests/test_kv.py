"""Key-value log operators on a hand-built log, plus the chunked and salted paths."""

from __future__ import annotations

import os
import random

from support import assert_same_rows, data_root, duckdb_frame
from rategraph.operators import kv as K
from rategraph.plans import kv as kv_jobs
from rategraph.sources.kv import accepted_requests, explode_accepted, rejected_requests
from rategraph.sources.tables import KV_REQUESTS, KV_SNAPSHOT


def requests_df(spark, rows):
    full = [(rid, "node0/client-00", op, keys, vals, None) for rid, op, keys, vals in rows]
    return spark.createDataFrame(full, KV_REQUESTS)


# a made-up request log for the test; request 3 is deliberately malformed
LOG = [
    (1, "put", ["a", "b", "a", "c"], [b"1", b"2", b"3", b""]),
    (2, "get", ["a", "z", "a", "c"], None),
    (3, "put", ["a", "b"], [b"9"]),
    (4, "get", [], None),
    (5, "put", ["b"], [b"4"]),
    (5, "put", ["b"], [b"4"]),
]


def test_small_log(spark):
    requests = requests_df(spark, LOG)
    state = spark.createDataFrame([("a", b"0")], KV_SNAPSHOT)
    accepted = accepted_requests(requests)
    replayed = K.replay(explode_accepted(accepted), state)
    replies = {r["request_id"]: [bytes(v) for v in r["vals"]] for r in K.request_replies(accepted, replayed).collect()}
    assert replies == {1: [b"0", b"", b"1", b""], 2: [b"3", b"", b"3", b""], 4: [], 5: [b"2"]}
    assert [(r["request_id"], r["reason"]) for r in rejected_requests(requests).collect()] == [(3, "length_mismatch")]
    final = {r["key"]: bytes(r["value"]) for r in K.apply_log(explode_accepted(accepted), state).collect()}
    assert final == {"a": b"3", "b": b"4", "c": b""}
    gets = {(r["request_id"], r["pos"]): bytes(r["value"]) for r in K.multi_get(explode_accepted(accepted), state).collect()}
    assert gets == {(2, 0): b"0", (2, 1): b"", (2, 2): b"0", (2, 3): b""}


def test_rejection_reasons(spark):
    # made-up requests for the test, each deliberately malformed in one way
    rows = [(1, "get", ["a", None], None), (2, "put", ["a"], None), (3, "put", ["a"], [None]), (4, "get", ["a"], [b"x", b"y"])]
    got = {r["request_id"]: r["reason"] for r in rejected_requests(requests_df(spark, rows)).collect()}
    assert got == {1: "null_key", 2: "missing_vals", 3: "null_value"}


def test_chunked_replay_matches_single_chunk(spark):
    rng = random.Random(7)
    rows = []
    for rid in range(1, 400):
        keys = [rng.choice(["hot", "hot", "hot", "k1", "k2", "k3"]) for _ in range(rng.randrange(0, 4))]
        op = rng.choice(["put", "get"])
        rows.append((rid * 1000 + rng.randrange(5), op, keys, [bytes([rid % 251]) for _ in keys] if op == "put" else None))
    rng.shuffle(rows)
    accepted = accepted_requests(requests_df(spark, rows))
    ops = explode_accepted(accepted)
    state = spark.createDataFrame([("hot", b"s"), ("k9", b"t")], KV_SNAPSHOT)
    whole = K.replay(ops, state)
    chunked = K.replay(ops, state, rows_per_chunk=17)
    assert_same_rows(chunked.toPandas(), whole.toPandas())
    assert_same_rows(K.replay(ops, state, rows_per_chunk=40, rows_per_salt=50).toPandas(), whole.toPandas())
    trips_whole = K.round_trip_check(accepted, whole)
    trips_chunked = K.round_trip_check(accepted, chunked, rows_per_chunk=13)
    assert_same_rows(trips_chunked.toPandas(), trips_whole.toPandas())
    salted = K.multi_get(ops, state, rows_per_salt=5)
    assert_same_rows(salted.toPandas(), K.multi_get(ops, state).toPandas())


def test_replay_answers_redelivered_requests_once(spark):
    # made-up requests for the test; 2 and 3 were delivered twice
    rows = [(1, "get", ["a", "b"], None), (2, "put", ["a", "a"], [b"x", b"y"]), (3, "get", ["a"], None), (4, "put", ["a"], [b"z"])]
    ops = explode_accepted(requests_df(spark, rows + rows[1:3]))
    state = spark.createDataFrame([("a", b"s")], KV_SNAPSHOT)
    expected = [(1, 0, b"s"), (1, 1, b""), (2, 0, b"s"), (2, 1, b"x"), (3, 0, b"y"), (4, 0, b"y")]
    for rows_per_chunk in (100, 2):
        found = K.replay(ops, state, rows_per_chunk=rows_per_chunk).collect()
        assert sorted((r["request_id"], r["pos"], bytes(r["result"])) for r in found) == expected


def test_chunked_replay_on_stored_log(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    requests = spark.read.parquet(os.path.join(data_dir, "kv_requests.parquet"))
    state = spark.read.parquet(os.path.join(data_dir, "kv_snapshot.parquet"))
    got = K.replay(explode_accepted(accepted_requests(requests)), state, rows_per_chunk=1500)
    assert_same_rows(got.toPandas(), duckdb_frame(data_dir, kv_jobs.SERIAL_REPLAY_SQL))
