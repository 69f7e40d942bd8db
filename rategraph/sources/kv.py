"""Key-value request log: deduplicate redelivered requests, reject bad ones, explode positions.

A request is a row ``(request_id, op, keys, vals)``. Rows that share a request_id are copies of one
request and count once. A request is rejected whole, before any write, for the first reason that
applies: ``null_key`` (a NULL element in keys), and for a put ``missing_vals`` (vals is NULL),
``length_mismatch`` (vals differs in length from keys) or ``null_value`` (a NULL element in vals).
Execution order is ascending (request_id, pos), taken from columns, never from arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id. Copies are identical, so any one of them stands for the request."""
    return requests.dropDuplicates(["request_id"])


def rejection_reason(op: Column, keys: Column, vals: Column) -> Column:
    """The first reason a request is refused, or NULL when it is accepted."""
    is_put = op == "put"
    return (
        F.when(F.exists(keys, lambda k: k.isNull()), F.lit("null_key"))
        .when(is_put & vals.isNull(), F.lit("missing_vals"))
        .when(is_put & (F.size(vals) != F.size(keys)), F.lit("length_mismatch"))
        .when(is_put & F.exists(vals, lambda v: v.isNull()), F.lit("null_value"))
    )


def classify_requests(requests: DataFrame) -> DataFrame:
    """Requests, copies included, with a ``reason`` column (NULL when accepted)."""
    return requests.withColumn("reason", rejection_reason(F.col("op"), F.col("keys"), F.col("vals")))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Accepted requests with their copies: request_id, client, op, keys, vals (vals NULL for gets)."""
    return classify_requests(requests).filter(F.col("reason").isNull()).select(
        "request_id", "client", "op", "keys", F.when(F.col("op") == "put", F.col("vals")).alias("vals")
    )


def accepted_requests(requests: DataFrame) -> DataFrame:
    """Accepted requests, each once: ``valid_requests`` without copies.

    The requests are judged before copies are dropped, so that only the columns in use are shuffled.
    """
    return dedupe_requests(valid_requests(requests))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Refused requests with their reason, each once: request_id, op, reason."""
    return dedupe_requests(classify_requests(requests).filter(F.col("reason").isNotNull()).select("request_id", "op", "reason"))


def explode_accepted(accepted: DataFrame) -> DataFrame:
    """One row per position of accepted requests: request_id, pos, op, key, value.

    ``pos`` is the 0-based index into keys; ``value`` is vals[pos] for a put and NULL for a get.
    Empty requests give no row.
    """
    return accepted.select(
        "request_id",
        "op",
        "vals",
        F.posexplode("keys").alias("pos", "key"),
    ).select(
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        "op",
        "key",
        F.when(F.col("op") == "put", F.get(F.col("vals"), F.col("pos"))).alias("value"),
    )


def explode_requests(requests: DataFrame) -> DataFrame:
    """The request log as positions of accepted requests (copies once, rejected requests dropped)."""
    return explode_accepted(accepted_requests(requests))
