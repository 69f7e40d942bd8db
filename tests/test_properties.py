"""Property checks: the key-value replay against a dictionary model, and results that must not
depend on how the input is partitioned."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rategraph.operators import kv as K
from rategraph.sources.kv import accepted_requests, explode_accepted
from rategraph.sources.tables import KV_REQUESTS, KV_SNAPSHOT

KEYS = ["a", "b", "A", "a ", "é", "é", "hot"]

requests_strategy = st.lists(
    st.tuples(
        st.sampled_from(["get", "put"]),
        st.lists(st.sampled_from(KEYS), max_size=4),
        st.lists(st.binary(max_size=3), min_size=4, max_size=4),
    ),
    min_size=1,
    max_size=25,
)


def model_replay(requests, snapshot):
    """Serial execution with a dictionary: what each position read or replaced."""
    store = dict(snapshot)
    out = {}
    for rid, op, keys, vals in sorted(requests):
        for pos, key in enumerate(keys):
            out[(rid, pos)] = store.get(key, b"")
            if op == "put":
                store[key] = vals[pos]
    return out, store


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(requests_strategy, st.dictionaries(st.sampled_from(KEYS), st.binary(max_size=2), max_size=3))
def test_replay_and_upsert_match_a_dictionary(spark, drawn, snapshot):
    requests = []
    for i, (op, keys, vals) in enumerate(drawn):
        rid = 1000 - 7 * i  # ids out of arrival order on purpose
        requests.append((rid, op, keys, vals[: len(keys)] if op == "put" else None))
    rows = [(rid, "c", op, keys, vals, None) for rid, op, keys, vals in requests]
    df = spark.createDataFrame(rows + rows[:2], KV_REQUESTS)  # two redelivered copies
    state = spark.createDataFrame(list(snapshot.items()), KV_SNAPSHOT)
    ops = explode_accepted(accepted_requests(df))
    expected, final = model_replay(requests, snapshot)
    for chunk_rows in (10**6, 3):
        got = {(r["request_id"], r["pos"]): bytes(r["result"]) for r in K.replay(ops, state, rows_per_chunk=chunk_rows).collect()}
        assert got == expected
    assert {r["key"]: bytes(r["value"]) for r in K.apply_log(ops, state).collect()} == final
