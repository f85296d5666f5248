"""Deduplicate events that clients resend when they retry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.event_json import EVENT_COLUMNS, EVENT_SCHEMA, serialize_event
from clicktide.functions.times import (
    DAY_MS,
    is_supported_timestamp,
    period_index,
    utc_day_key,
)
from clicktide.operators.tallies import filter_user_events
from clicktide.runtime import cached
from clicktide.sources.day_tables import AppendOnlyDayTable, TableLayout
from clicktide.sources.filesystem import Folder
from clicktide.sources.ledger import NUM_BUCKETS, StateStore, StateTable
from clicktide.sources.stamps import compute_checksum

FIRST_ARRIVALS = TableLayout("first_arrivals", f"day string, {EVENT_SCHEMA}")

# Duplicates share the original's timestamp, so a lookup only searches one period of a few minutes.
_FINGERPRINTS = StateTable(
    "fingerprints",
    "period bigint, fingerprint binary",
    lookup=("period", "fingerprint"),
    merge=lambda df: df,
    shelf=f"floor(period / {NUM_BUCKETS})",
    cell=f"pmod(period, {NUM_BUCKETS})",
)


class EventDeduplicator:
    """Writes each distinct event once, no matter how late its duplicates arrive.

    Events are duplicates if all eight columns match, as determined by a SHA-256 fingerprint.
    """

    def __init__(self, output: Folder) -> None:
        self._log = AppendOnlyDayTable(output, FIRST_ARRIVALS)
        self._ledger_folder = output / "ledgers" / "resends"

    def apply(self, events: DataFrame, load: int) -> None:
        """Process a micro-batch, dropping events without a user or a supported timestamp."""
        ts_ms = F.col("ts_ms")
        state_store = StateStore(self._ledger_folder)
        fingerprinted = filter_user_events(
            events.filter(is_supported_timestamp(ts_ms))
        ).select(
            *EVENT_COLUMNS,
            utc_day_key(ts_ms).alias("day"),
            period_index(ts_ms, DAY_MS // NUM_BUCKETS).alias("period"),
            F.unhex(F.sha2(serialize_event(), 256)).alias("fingerprint"),
        )
        with cached(fingerprinted.distinct()) as distinct_events:
            checksum = compute_checksum(distinct_events.select("fingerprint"))
            if state_store.is_new(load, checksum):
                seen_fingerprints = state_store.matching(_FINGERPRINTS, distinct_events)
                new_events = distinct_events.join(
                    seen_fingerprints, "fingerprint", "left_anti"
                )
                self._log.append(new_events, load, checksum)
                state_store.record(load, {_FINGERPRINTS: new_events})

    def read(self) -> DataFrame:
        """Read the deduplicated events, each with its UTC day."""
        return self._log.read()
