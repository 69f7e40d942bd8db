"""Key-value store semantics as table operators over a log of positions.

Input ``ops``: ``request_id, pos, op, key, value`` (accepted positions, see ``sources.kv``), and a
``state`` snapshot ``key, value`` unique by key. Execution is serial in (request_id, pos). Absent
keys read as empty bytes, as the store answers them.

- ``replay``: what every position read (get) or replaced (put): an as-of lookup of the latest
  earlier put of its key. A hot key's log is cut into chunks with the last put of earlier
  chunks carried over, so it is spread over many tasks (see ``ordering``).
- ``apply_log``: the next state. One partial aggregation: the maximum of (from_log, request_id,
  pos, value) per key, so the latest write wins and a snapshot value survives only if never written.
- ``multi_get``: lookups against the snapshot, with hot keys spread over salts.
- ``version_history``: all values of each key with their lifetimes and reads.
- shard hashing, per-shard batching for loading a sharded store, and what moves when it grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rategraph.functions.text import string_hash
from rategraph.operators.ordering import ROWS_PER_CHUNK, next_in_order, with_order_chunks
from rategraph.operators.skew import ROWS_PER_SALT, lookup_join, salts_for


def _empty() -> F.Column:
    """Empty bytes: what the store answers for an absent key."""
    return F.lit(b"").cast("binary")


def _log_parts(log: DataFrame, rows_per_chunk: int, n_rows: int) -> tuple[DataFrame, F.Column | None]:
    """Add ``part``, a key and a chunk of the log; also return which keys have several chunks, as a condition.

    Only keys with more than ``rows_per_chunk`` positions are cut, of which there are ``n_rows / rows_per_chunk`` at most.
    """
    key_hash = F.xxhash64("key")
    hot = []
    if n_rows > rows_per_chunk:
        hot = [row["h"] for row in log.groupBy(key_hash.alias("h")).count().filter(F.col("count") > rows_per_chunk).collect()]
    if not hot:
        return log.withColumn("part", F.struct("key", F.lit(0).alias("chunk"))), None
    is_hot = key_hash.isin(hot)
    chunked, _ = with_order_chunks(log, "request_id", rows_per_chunk, n_rows)
    return chunked.withColumn("part", F.struct("key", F.when(is_hot, F.col("chunk")).otherwise(0).alias("chunk"))).drop("chunk"), is_hot


def _after_stored(parts: DataFrame, state: DataFrame) -> DataFrame:
    """The log with the stored values as first puts: they have no request, and no position of the log is -1."""
    nowhere = [F.lit(None).cast("bigint").alias("request_id"), F.lit(-1).alias("pos"), F.lit("put").alias("op")]
    return parts.unionByName(state.select(*nowhere, "key", "value", F.struct("key", F.lit(0).alias("chunk")).alias("part")))


def replay(
    ops: DataFrame, state: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK, n_rows: int | None = None, rows_per_salt: int | None = ROWS_PER_SALT
) -> DataFrame:
    """Every position's result: request_id, pos, op, key, result (the value just before it).

    Copies of a position, which stand next to each other in the order of the log, give one row, so ``ops`` may come from a
    log with redelivered requests. Keys and values are shuffled once, with the stored values as the first puts.
    ``n_rows``, an upper bound of the number of positions, saves counting them to size chunks and salts.
    """
    log = ops.select("request_id", "pos", "op", "key", "value")
    n_rows = log.count() if n_rows is None else n_rows
    parts, is_hot = _log_parts(log, rows_per_chunk, n_rows)
    parts = _after_stored(parts, state)
    in_order = Window.partitionBy("part").orderBy("request_id", "pos")
    place, written = F.struct("request_id", "pos"), F.when(F.col("op") == "put", F.col("value"))
    own = F.last(written, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    seen = parts.select("*", own.alias("own"), F.lag(place).over(in_order).eqNullSafe(place).alias("copy")).filter("pos >= 0 and not copy")
    result = F.col("own")
    if is_hot is not None:
        earlier = Window.partitionBy("part.key").orderBy("part.chunk").rowsBetween(Window.unboundedPreceding, -1)
        latest = F.max(F.when(F.col("op") == "put", F.struct("request_id", "pos", "value"))).alias("latest")
        carried = parts.filter(is_hot).groupBy("part").agg(latest).select("part", F.last("latest.value", ignorenulls=True).over(earlier).alias("carry"))
        seen = lookup_join(seen, carried, "part", ["request_id", "pos"], salts_for(n_rows, rows_per_salt))
        result = F.coalesce("own", "carry")
    return seen.select("request_id", "pos", "op", "key", F.coalesce(result, _empty()).alias("result"))


def multi_put(replayed: DataFrame) -> DataFrame:
    """The reply to each put position: request_id, pos, key, old_value."""
    return replayed.filter(F.col("op") == "put").select("request_id", "pos", "key", F.col("result").alias("old_value"))


def multi_get(ops: DataFrame, state: DataFrame, rows_per_salt: int | None = ROWS_PER_SALT, n_rows: int | None = None) -> DataFrame:
    """Each get position answered from ``state`` alone: request_id, pos, key, value (empty if absent).

    ``n_rows``, an upper bound of the number of get positions, saves counting them to size the salts.
    """
    gets = ops.filter(F.col("op") == "get").select("request_id", "pos", "key")
    n_salts = salts_for(gets.count() if n_rows is None else n_rows, rows_per_salt)
    joined = lookup_join(
        gets, state.select("key", F.col("value").alias("stored")), on="key", salt_cols=["request_id", "pos"], n_salts=n_salts
    )
    return joined.select("request_id", "pos", "key", F.coalesce("stored", _empty()).alias("value"))


def request_replies(accepted: DataFrame, replayed: DataFrame) -> DataFrame:
    """One reply per accepted request: request_id, op, vals (results in position order).

    A request's list has the length of its own key list; an empty request gets an empty list.
    """
    lists = replayed.groupBy("request_id").agg(F.sort_array(F.collect_list(F.struct("pos", "result"))).alias("items"))
    return (
        accepted.select("request_id", "op")
        .join(lists, "request_id", "left")
        .select(
            "request_id",
            "op",
            F.coalesce(F.transform("items", lambda x: x["result"]), F.array().cast("array<binary>")).alias("vals"),
        )
    )


def apply_log(ops: DataFrame, state: DataFrame) -> DataFrame:
    """The state after all puts: key, value. Last write wins; unwritten keys keep their value."""
    writes = ops.filter(F.col("op") == "put").select(
        "key", F.struct(F.lit(1).alias("from_log"), "request_id", "pos", "value").alias("v")
    )
    stored = state.select(
        "key",
        F.struct(
            F.lit(0).alias("from_log"),
            F.lit(None).cast("bigint").alias("request_id"),
            F.lit(None).cast("int").alias("pos"),
            "value",
        ).alias("v"),
    )
    latest = writes.unionByName(stored).groupBy("key").agg(F.max("v").alias("v"))
    return latest.select("key", F.col("v.value").alias("value"))


def shard_of(hash_col: F.Column, n_shards: int) -> F.Column:
    return F.pmod(hash_col, F.lit(n_shards)).cast("int")


def snapshot_shards(state: DataFrame, n_shards: int = 2) -> DataFrame:
    """Every stored key with its 32-bit string hash and shard: key, hash, shard."""
    hashed = state.select("key", string_hash(F.col("key")).alias("hash"))
    return hashed.select("key", "hash", shard_of(F.col("hash"), n_shards).alias("shard"))


def moved_entries(state: DataFrame, n_before: int, n_after: int) -> DataFrame:
    """What must move when a store grows or shrinks: ``key, value, from_shard, to_shard``.

    Entries whose shard is the same among ``n_before`` and ``n_after`` nodes stay and have no row.
    """
    hashed = state.select("key", "value", string_hash(F.col("key")).alias("hash"))
    placed = hashed.select("key", "value", shard_of(F.col("hash"), n_before).alias("from_shard"), shard_of(F.col("hash"), n_after).alias("to_shard"))
    return placed.filter(F.col("from_shard") != F.col("to_shard"))


def version_history(ops: DataFrame, state: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK, n_rows: int | None = None) -> DataFrame:
    """Every value a key has had, with the puts that wrote and replaced it and the gets that read it.

    Returns ``key, version, value, from_request_id, from_pos, to_request_id, to_pos, n_reads``. Version 0 is
    the value in ``state``, if there is one; the puts count from 1. Reads of a key without a version count
    nowhere. Copies of a position count once. Keys and values are shuffled once; what crosses the chunks of a hot
    key is a row per chunk.
    """
    log = ops.select("request_id", "pos", "op", "key", "value")
    parts, is_hot = _log_parts(log, rows_per_chunk, log.count() if n_rows is None else n_rows)
    in_order, place = Window.partitionBy("part").orderBy("request_id", "pos"), F.struct("request_id", "pos")
    once = _after_stored(parts, state).withColumn("copy", F.lag(place).over(in_order).eqNullSafe(place)).filter("not copy")
    is_put, is_get = F.expr("cast(op = 'put' and pos >= 0 as bigint)"), F.expr("cast(op = 'get' as bigint)")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    counted = once.select("*", F.sum(is_put).over(so_far).alias("version"), F.sum(is_get).over(so_far).alias("gets"), F.sum(is_get).over(Window.partitionBy("part")).alias("all_gets"))
    # a version's reads are the gets between its put and the next one
    mark = F.struct("request_id", "pos", "gets")
    spans = counted.filter("op = 'put'").withColumn("next", F.lead(mark).over(in_order))
    to, until, gets = F.col("next"), F.coalesce("next.gets", "all_gets"), F.col("gets")
    if is_hot is not None:
        by_chunk = Window.partitionBy("part.key").orderBy("part.chunk")
        earlier, later = by_chunk.rowsBetween(Window.unboundedPreceding, -1), by_chunk.rowsBetween(1, Window.unboundedFollowing)
        chunks = counted.filter(is_hot).groupBy("part").agg(
            F.sum(is_put).alias("n_puts"), F.sum(is_get).alias("n_gets"), F.min(F.when(F.col("op") == "put", mark)).alias("first")
        )
        chunks = chunks.select("*", F.coalesce(F.sum("n_puts").over(earlier), F.lit(0)).alias("puts_before"), F.coalesce(F.sum("n_gets").over(earlier), F.lit(0)).alias("gets_before"))
        first = F.when(F.col("first").isNotNull(), F.struct("first.request_id", "first.pos", (F.col("first.gets") + F.col("gets_before")).alias("gets")))
        chunks = chunks.withColumn("first", first).select(
            "part", "puts_before", "gets_before", F.first("first", ignorenulls=True).over(later).alias("following"),
            F.sum("n_gets").over(Window.partitionBy("part.key")).alias("key_gets"),
        )
        spans = spans.join(chunks, "part", "left").withColumn("version", F.col("version") + F.coalesce("puts_before", F.lit(0)))
        before = F.coalesce("gets_before", F.lit(0))
        to, gets = F.coalesce("next", "following"), F.col("gets") + before
        until = F.coalesce(F.col("next.gets") + before, "following.gets", "key_gets", "all_gets")
    return spans.select(
        "key",
        "version",
        "value",
        F.col("request_id").alias("from_request_id"),
        F.when(F.col("pos") >= 0, F.col("pos")).alias("from_pos"),
        to["request_id"].alias("to_request_id"),
        to["pos"].alias("to_pos"),
        (until - gets).alias("n_reads"),
    )


def _in_shard(shard: int):
    return lambda x: x["shard"] == shard


def shard_batches(accepted: DataFrame, n_shards: int = 2) -> DataFrame:
    """Per accepted request and shard: request_id, shard, positions, keys, vals (NULL for gets).

    Positions keep ascending order. The request's positions are regrouped by request_id, which the
    deduplication already partitioned the log by, so no further shuffle is needed.
    """
    positions = accepted.select(
        "request_id", "op", "vals", F.posexplode("keys").alias("pos", "key")
    ).select(
        "request_id",
        "op",
        shard_of(string_hash(F.col("key")), n_shards).alias("shard"),
        F.col("pos").cast("int").alias("pos"),
        "key",
        F.get(F.col("vals"), F.col("pos")).alias("value"),
    )
    grouped = positions.groupBy("request_id", "op").agg(F.sort_array(F.collect_list(F.struct("pos", "shard", "key", "value"))).alias("items"))
    per_shard = grouped.select(
        "request_id",
        "op",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("shard"), F.filter("items", _in_shard(s)).alias("items"))
                    for s in range(n_shards)
                ]
            )
        ).alias("part"),
    ).filter(F.size("part.items") > 0)
    return per_shard.select(
        "request_id",
        F.col("part.shard").alias("shard"),
        F.transform("part.items", lambda x: x["pos"]).alias("positions"),
        F.transform("part.items", lambda x: x["key"]).alias("keys"),
        F.when(F.col("op") == "put", F.transform("part.items", lambda x: x["value"])).alias("vals"),
    )


def round_trip_check(
    requests: DataFrame, replayed: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK, n_rows: int | None = None
) -> DataFrame:
    """Read-your-writes failures: client, put_request_id, get_request_id, pos, key.

    A round trip is an accepted put followed, as the client's next accepted request, by a get of
    the same key list. A position fails when the get's replayed result differs from the value the
    put wrote there. ``requests`` are accepted ones; copies of a request count once.
    """
    # key lists are compared by a digest of their lengths and bytes, so that keys travel only with the results
    keys = F.concat_ws("", F.transform("keys", lambda key: F.concat(F.octet_length(key).cast("string"), F.lit(":"), key)))
    heads = requests.select("request_id", "client", "op", F.unhex(F.sha2(keys, 256)).alias("digest")).dropDuplicates(["request_id"])
    order = next_in_order(heads, ["client"], "request_id", "get_request_id", rows_per_chunk, n_rows)
    followed = order.filter(F.col("op") == "put").select("client", F.col("request_id").alias("put_request_id"), "get_request_id", "digest")
    gets = heads.filter(F.col("op") == "get").select(F.col("request_id").alias("get_request_id"), "digest")
    puts = requests.filter(F.col("op") == "put").select(F.col("request_id").alias("put_request_id"), "vals").dropDuplicates(["put_request_id"])
    trips = followed.join(gets, ["get_request_id", "digest"]).join(puts, "put_request_id")
    expected = trips.select("client", "put_request_id", "get_request_id", F.posexplode("vals").alias("pos", "written"))
    got = replayed.filter(F.col("op") == "get").select(F.col("request_id").alias("get_request_id"), "pos", "key", "result")
    return (
        expected.join(got, ["get_request_id", "pos"], "inner")
        .filter(~F.col("result").eqNullSafe(F.col("written")))
        .select("client", "put_request_id", "get_request_id", "pos", "key")
    )
