"""Sessions of the store's clients, kept up to date while the request log streams in.

A session is a run of one client's requests, by the client's clock, without a pause of more than five minutes. The
state of a client is its list of sessions, of which a day has at most 288, and the ids of its requests. A late request
extends the session it is near to, or joins two, so the sessions do not depend on the order of arrival.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections.abc import Iterable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from rategraph.streaming.kv_stream import start
from rategraph.streaming.state import read_state

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAUSE_US = 5 * 60 * 1_000_000
SESSION = "from_us BIGINT, first_id BIGINT, to_us BIGINT, last_id BIGINT, n BIGINT"


def add_requests(sessions: list[tuple], requests: Iterable[tuple[int, int]], pause: int = PAUSE_US) -> list[tuple]:
    """The sessions ``(from, first id, to, last id, n)``, in order, after requests given as time and id."""
    found = [((a, first), (b, last), n) for a, first, b, last, n in sessions]
    for request in requests:
        new = (request, request, 1)
        at = bisect_left(found, new)
        # sessions are further apart than a pause, so at most one on each side is near
        low = at - 1 if at and request[0] - found[at - 1][1][0] <= pause else at
        high = at + 1 if at < len(found) and found[at][0][0] - request[0] <= pause else at
        near = [*found[low:high], new]
        found[low:high] = [(min(x[0] for x in near), max(x[1] for x in near), sum(x[2] for x in near))]
    return [(*first, *last, n) for first, last, n in found]


class Sessions(StatefulProcessor):
    """Keeps one client's sessions."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.sessions = handle.getValueState("sessions", f"sessions ARRAY<STRUCT<{SESSION}>>")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        known = [tuple(session) for session in self.sessions.get()[0]] if self.sessions.exists() else []
        self.sessions.update((add_requests(known, ((row["sent_us"], row["request_id"]) for row in rows)),))
        return iter(())

    def close(self) -> None:
        pass


def run_session_stream(requests: DataFrame, state_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping the sessions of ``requests`` (``request_id, client, sent_at``); copies of a request count once."""
    sent = requests.select("request_id", "client", F.unix_micros("sent_at").alias("sent_us")).dropDuplicates(["request_id"])
    kept = sent.groupBy("client").transformWithState(Sessions(), "client STRING", "append", "none")
    return start(kept, state_dir, "noop", available_now)


def current_sessions(spark: SparkSession, state_dir: str) -> DataFrame:
    """All sessions so far: ``client, first_request_id, last_request_id, duration_us, n_requests``."""
    kept = read_state(spark, f"{state_dir}/checkpoint", f"key STRING, value STRUCT<sessions: ARRAY<STRUCT<{SESSION}>>>", "sessions")
    rows = kept.select(F.col("key").alias("client"), F.explode("value.sessions").alias("s"))
    return rows.select(
        "client", F.col("s.first_id").alias("first_request_id"), F.col("s.last_id").alias("last_request_id"),
        (F.col("s.to_us") - F.col("s.from_us")).alias("duration_us"), F.col("s.n").alias("n_requests"),
    )
