"""Key-value jobs over the stored request log ``kv_requests`` and the prior state ``kv_snapshot``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rategraph.operators import kv as K
from rategraph.session import fresh_path
from rategraph.sources.kv import accepted_requests, explode_accepted, rejected_requests, valid_requests
from rategraph.sources.tables import read_table
from rategraph.sources.text import write_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_requests")


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_snapshot")


def _next_state(spark: SparkSession, data_dir: str) -> DataFrame:
    # copies of a request write the same values at the same place, so the latest write per key ignores them
    return K.apply_log(explode_accepted(valid_requests(_requests(spark, data_dir))), _snapshot(spark, data_dir))


def position_bound(requests: DataFrame) -> int:
    """An upper bound of the accepted positions (all key-list sizes, copies included), from one
    scan of the raw log without deduplicating it: enough to size chunks and salts."""
    return int(requests.agg(F.coalesce(F.sum(F.size("keys")), F.lit(0))).first()[0])


def kv_explode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of accepted requests: request_id, pos, op, key, value."""
    return explode_accepted(accepted_requests(_requests(spark, data_dir)))


def kv_rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused requests: request_id, op, reason."""
    return rejected_requests(_requests(spark, data_dir))


def kv_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = _requests(spark, data_dir)
    return K.replay(explode_accepted(valid_requests(requests)), _snapshot(spark, data_dir), n_rows=position_bound(requests))


def kv_multi_put(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.multi_put(kv_replay(spark, data_dir))


def kv_multi_get(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = _requests(spark, data_dir).filter("op = 'get'")
    return K.multi_get(explode_accepted(accepted_requests(requests)), _snapshot(spark, data_dir), n_rows=position_bound(requests))


def kv_request_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = _requests(spark, data_dir)
    return K.request_replies(accepted_requests(requests), kv_replay(spark, data_dir))


def kv_apply_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next state, written as a new table version beside the shared folder; the snapshot is untouched."""
    path = f"{fresh_path(spark, 'kv_state')}/v1"
    write_table(_next_state(spark, data_dir), path)
    return spark.read.parquet(path)


def kv_shard_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.shard_batches(accepted_requests(_requests(spark, data_dir)), 2)


def kv_snapshot_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.snapshot_shards(_snapshot(spark, data_dir), 2)


def kv_round_trip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = _requests(spark, data_dir)
    return K.round_trip_check(valid_requests(requests), kv_replay(spark, data_dir), n_rows=position_bound(requests))


def kv_reshard(spark: SparkSession, data_dir: str) -> DataFrame:
    """What must move when the store grows from two nodes to three: key, value, from_shard, to_shard.

    The entries are written apart for each receiving node; the snapshot is untouched.
    """
    path = fresh_path(spark, "kv_moves")
    moves = K.moved_entries(_next_state(spark, data_dir), 2, 3)
    write_table(moves, path, partition_by=["to_shard"])
    return spark.read.schema(moves.schema).parquet(path).select(moves.columns)


def kv_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every key, from which the store can be restored as of any request."""
    path = fresh_path(spark, "kv_history")
    requests = _requests(spark, data_dir)
    ops = explode_accepted(valid_requests(requests))
    write_table(K.version_history(ops, _snapshot(spark, data_dir), n_rows=position_bound(requests)), path)
    return spark.read.parquet(path)


# Expected-result SQL (DuckDB dialect) for the key-value jobs. The as-of lookup is stated with an ASOF
# join on a combined (request_id, pos) sequence number.

_ACCEPTED = """
req AS (SELECT DISTINCT ON (request_id) request_id, client, op, keys, vals FROM kv_requests),
classified AS (
  SELECT *, CASE
      WHEN len(list_filter(keys, lambda k: k IS NULL)) > 0 THEN 'null_key'
      WHEN op = 'put' AND vals IS NULL THEN 'missing_vals'
      WHEN op = 'put' AND len(vals) <> len(keys) THEN 'length_mismatch'
      WHEN op = 'put' AND len(list_filter(vals, lambda v: v IS NULL)) > 0 THEN 'null_value'
    END AS reason
  FROM req),
accepted AS (SELECT request_id, client, op, keys, vals FROM classified WHERE reason IS NULL),
ops AS (
  SELECT request_id, CAST(i - 1 AS INTEGER) AS pos, op, keys[i] AS key,
         CASE WHEN op = 'put' THEN vals[i] END AS value,
         request_id::HUGEINT * 1000000 + (i - 1) AS seq
  FROM (SELECT request_id, op, keys, vals, unnest(generate_series(1, len(keys))) AS i FROM accepted))
"""

_REPLAY = """
replayed AS (
  SELECT o.request_id, o.pos, o.op, o.key, coalesce(p.value, s.value, ''::BLOB) AS result
  FROM ops o
  ASOF LEFT JOIN (SELECT key, seq, value FROM ops WHERE op = 'put') p ON o.key = p.key AND o.seq > p.seq
  LEFT JOIN kv_snapshot s ON s.key = o.key)
"""

ACCEPTED_POSITIONS_SQL = f"WITH {_ACCEPTED} SELECT request_id, pos, op, key, value FROM ops"

REJECTED_REQUESTS_SQL = f"WITH {_ACCEPTED} SELECT request_id, op, reason FROM classified WHERE reason IS NOT NULL"

SERIAL_REPLAY_SQL = f"WITH {_ACCEPTED}, {_REPLAY} SELECT request_id, pos, op, key, result FROM replayed"

PUT_REPLIES_SQL = f"""WITH {_ACCEPTED}, {_REPLAY}
SELECT request_id, pos, key, result AS old_value FROM replayed WHERE op = 'put'"""

SNAPSHOT_GETS_SQL = f"""WITH {_ACCEPTED}
SELECT o.request_id, o.pos, o.key, coalesce(s.value, ''::BLOB) AS value
FROM ops o LEFT JOIN kv_snapshot s ON s.key = o.key WHERE o.op = 'get'"""

REQUEST_REPLIES_SQL = f"""WITH {_ACCEPTED}, {_REPLAY},
lists AS (SELECT request_id, list(result ORDER BY pos) AS vals FROM replayed GROUP BY request_id)
SELECT a.request_id, a.op, coalesce(l.vals, []::BLOB[]) AS vals
FROM accepted a LEFT JOIN lists l ON l.request_id = a.request_id"""

NEXT_STATE_SQL = f"""WITH {_ACCEPTED},
latest AS (SELECT key, arg_max(value, seq) AS value FROM ops WHERE op = 'put' GROUP BY key)
SELECT coalesce(l.key, s.key) AS key, coalesce(l.value, s.value) AS value
FROM latest l FULL OUTER JOIN kv_snapshot s ON s.key = l.key"""

_STRING_HASH = """
list_reduce(
  flatten(list_transform(regexp_extract_all({key}, '(?s).'), lambda ch:
    CASE WHEN unicode(ch) > 65535
         THEN [55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)]
         ELSE [unicode(ch)] END)),
  lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT)
"""


def _signed_hash(key: str) -> str:
    h = _STRING_HASH.format(key=key)
    return f"CAST(CASE WHEN {h} >= 2147483648 THEN {h} - 4294967296 ELSE {h} END AS INTEGER)"


SNAPSHOT_SHARDS_SQL = f"""
SELECT key, hash, CAST(((hash % 2) + 2) % 2 AS INTEGER) AS shard
FROM (SELECT key, {_signed_hash('key')} AS hash FROM kv_snapshot)"""

SHARD_BATCHES_SQL = f"""WITH {_ACCEPTED},
sharded AS (SELECT request_id, op, pos, key, value, ((h % 2) + 2) % 2 AS shard
            FROM (SELECT *, {_signed_hash('key')} AS h FROM ops))
SELECT request_id, CAST(shard AS INTEGER) AS shard,
       list(pos ORDER BY pos) AS positions, list(key ORDER BY pos) AS keys,
       CASE WHEN any_value(op) = 'put' THEN list(value ORDER BY pos) END AS vals
FROM sharded GROUP BY request_id, shard"""

ROUND_TRIP_FAILURES_SQL = f"""WITH {_ACCEPTED}, {_REPLAY},
nexts AS (SELECT *, lead(request_id) OVER (PARTITION BY client ORDER BY request_id) AS next_id FROM accepted),
trips AS (
  SELECT p.client, p.request_id AS put_request_id, g.request_id AS get_request_id, p.vals, g.keys
  FROM nexts p JOIN accepted g ON g.request_id = p.next_id
  WHERE p.op = 'put' AND g.op = 'get' AND p.keys = g.keys),
positions AS (
  SELECT client, put_request_id, get_request_id, i - 1 AS pos, keys[i] AS key, vals[i] AS written
  FROM (SELECT *, unnest(generate_series(1, len(keys))) AS i FROM trips))
SELECT t.client, t.put_request_id, t.get_request_id, CAST(t.pos AS INTEGER) AS pos, t.key
FROM positions t JOIN replayed r ON r.request_id = t.get_request_id AND r.pos = t.pos
WHERE r.result IS DISTINCT FROM t.written"""

MOVED_ENTRIES_SQL = f"""WITH state AS ({NEXT_STATE_SQL}),
placed AS (SELECT key, value, ((h % 2) + 2) % 2 AS from_shard, ((h % 3) + 3) % 3 AS to_shard
           FROM (SELECT *, {_signed_hash('key')} AS h FROM state))
SELECT key, value, CAST(from_shard AS INTEGER) AS from_shard, CAST(to_shard AS INTEGER) AS to_shard
FROM placed WHERE from_shard <> to_shard"""

VERSION_HISTORY_SQL = f"""WITH {_ACCEPTED},
versions AS (
  SELECT key, 0 AS version, value, NULL::BIGINT AS request_id, NULL::INTEGER AS pos, -1::HUGEINT AS seq FROM kv_snapshot
  UNION ALL SELECT key, row_number() OVER (PARTITION BY key ORDER BY seq), value, request_id, pos, seq FROM ops WHERE op = 'put'),
spans AS (
  SELECT *, lead(request_id) OVER later AS to_request_id, lead(pos) OVER later AS to_pos
  FROM versions WINDOW later AS (PARTITION BY key ORDER BY seq)),
reads AS (
  SELECT o.key, v.version, count(*) AS n
  FROM (FROM ops WHERE op = 'get') o ASOF JOIN versions v ON o.key = v.key AND o.seq > v.seq GROUP BY ALL)
SELECT s.key, s.version, s.value, s.request_id AS from_request_id, s.pos AS from_pos, s.to_request_id, s.to_pos, coalesce(r.n, 0) AS n_reads
FROM spans s LEFT JOIN reads r ON r.key = s.key AND r.version = s.version"""
