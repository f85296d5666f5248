"""Streaming sessionization in which late events can extend or merge existing sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import DAY_MS, period_index
from clicktide.operators.sessions import (
    IDLE_GAP_MS,
    activity_spans,
    with_session_number,
)
from clicktide.operators.tallies import enrich_events
from clicktide.runtime import cached
from clicktide.sources.filesystem import Folder
from clicktide.sources.ledger import StateStore, StateTable
from clicktide.sources.stamps import compute_checksum

_SESSION_COLUMNS = ("start_ms", "end_ms", "events", "purchases")
# Sessions are partitioned by start period, using the shortest of these lengths that covers their
# duration. A lookup by time therefore reads only a few periods, however long the sessions are.
_PERIOD_LENGTHS_MS = (DAY_MS, 32 * DAY_MS, 1024 * DAY_MS, 2**22 * DAY_MS)


def _net_changes(changes: DataFrame) -> DataFrame:
    net = changes.groupBy("period", "user_id", *_SESSION_COLUMNS).agg(
        F.sum("change").alias("change")
    )
    return net.filter("change != 0")


SESSIONS = StateTable(
    "sessions",
    "period bigint, user_id string, start_ms bigint, end_ms bigint, events bigint,"
    " purchases bigint, change bigint",
    lookup=("period", "user_id"),
    merge=_net_changes,
    shelf="period",
)


class StreamingSessionizer:
    """Incrementally maintains the session table from a stream of events.

    Each batch is merged with nearby stored sessions for the same users. The resulting sessions are
    inserted and those they supersede are retracted; other sessions are neither read nor rewritten.
    """

    def __init__(self, output: Folder, gap_ms: int = IDLE_GAP_MS) -> None:
        if not 0 < gap_ms <= DAY_MS // 2:
            raise ValueError("the idle gap must be above zero and at most twelve hours")
        self._gap_ms = gap_ms
        self._folder = output / "ledgers" / "sessions"
        self._folder.pin("gap", str(gap_ms))

    def apply(self, events: DataFrame, load: int) -> None:
        """Process a micro-batch of events."""
        counts = [
            F.count("*").alias("events"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        ]
        spans = activity_spans(enrich_events(events), *counts, gap_ms=self._gap_ms)
        state_store = StateStore(self._folder)
        with cached(spans.select("user_id", *_SESSION_COLUMNS)) as new_spans:
            if state_store.is_new(load, compute_checksum(new_spans)):
                lookup_keys = new_spans.select("user_id", self._periods_in_reach())
                existing = _net_changes(
                    state_store.matching(SESSIONS, lookup_keys)
                ).select(new_spans.columns)
                state_store.record(load, {SESSIONS: self._merge(existing, new_spans)})

    def read(self) -> DataFrame:
        """Read all sessions, including those that may still be open."""
        return (
            StateStore(self._folder).read(SESSIONS).select("user_id", *_SESSION_COLUMNS)
        )

    def _periods_in_reach(self) -> Column:
        """Explode each span into the periods that may hold a session within its idle gap."""
        lower = F.col("start_ms") - self._gap_ms
        upper = F.col("end_ms") + self._gap_ms
        step = F.lit(len(_PERIOD_LENGTHS_MS)).cast("bigint")
        ranges = [
            F.sequence(_period_id(lower - ms, ms), _period_id(upper, ms), step)
            for ms in _PERIOD_LENGTHS_MS
        ]
        return F.explode(F.concat(*ranges)).alias("period")

    def _merge(self, existing: DataFrame, new_spans: DataFrame) -> DataFrame:
        is_fresh = F.col("is_fresh")
        all_spans = new_spans.withColumn("is_fresh", F.lit(True)).unionByName(
            existing.withColumn("is_fresh", F.lit(False))
        )
        return (
            with_session_number(all_spans, self._gap_ms)
            .groupBy("user_id", "session_no")
            .agg(
                F.min("start_ms").alias("start_ms"),
                F.max("end_ms").alias("end_ms"),
                F.sum("events").alias("events"),
                F.sum("purchases").alias("purchases"),
                F.bool_or(is_fresh).alias("is_fresh"),
                F.collect_list(F.when(~is_fresh, _change_record(-1))).alias(
                    "superseded"
                ),
            )
            .filter(is_fresh)
            .select(
                "user_id", F.inline(F.concat(F.array(_change_record(+1)), "superseded"))
            )
            .select("*", _session_period())
        )


def _change_record(sign: int) -> Column:
    return F.struct(*_SESSION_COLUMNS, F.lit(sign).alias("change"))


def _period_id(ts_ms: Column, length_ms: int) -> Column:
    """Return the ID of the period containing a timestamp. IDs are unique across period lengths."""
    return period_index(ts_ms, length_ms) * len(
        _PERIOD_LENGTHS_MS
    ) + _PERIOD_LENGTHS_MS.index(length_ms)


def _session_period() -> Column:
    start = F.col("start_ms")
    duration = F.col("end_ms") - F.col("start_ms")
    candidates = [
        F.when(duration <= ms, _period_id(start, ms)) for ms in _PERIOD_LENGTHS_MS
    ]
    return F.coalesce(*candidates).alias("period")
