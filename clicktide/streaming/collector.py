"""Streaming collectors that ingest posted requests into a day-partitioned log and write receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.event_json import EVENT_SCHEMA
from clicktide.functions.times import utc_day_key
from clicktide.plans.collector import collect_requests, ingest_requests
from clicktide.sources.day_tables import AppendOnlyDayTable, TableLayout
from clicktide.sources.filesystem import Folder

COLLECTED_EVENTS = TableLayout(
    "collected_events",
    f"request_id bigint, event_index int, day string, {EVENT_SCHEMA}",
)


class StreamingLogCollector:
    """Appends valid events from a request stream to the raw log read by the nightly run.

    Receipts and rejects are written to ``output``. Collectors that share a log need unique names.
    """

    def __init__(self, logs: Folder, output: Folder, name: str = "live") -> None:
        self._logs = logs
        self._output = output
        self._name = name

    def apply(self, requests: DataFrame, load: int) -> None:
        """Process a micro-batch of requests. Empty batches are skipped."""
        if not requests.isEmpty():
            collect_requests(requests, self._logs, self._output, f"{self._name}-{load}")


class StreamingTableCollector:
    """Like :class:`StreamingLogCollector`, but writes to a typed table that includes request IDs."""

    def __init__(self, output: Folder) -> None:
        self._output = output
        self._log = AppendOnlyDayTable(output, COLLECTED_EVENTS)

    def apply(self, requests: DataFrame, load: int) -> None:
        """Process a micro-batch of requests. Empty batches are skipped."""

        def write_events(events: DataFrame, checksum: str) -> None:
            self._log.append(
                events.withColumn("day", utc_day_key(F.col("ts_ms"))), load, checksum
            )

        if not requests.isEmpty():
            ingest_requests(requests, write_events, self._output, f"typed-{load}")

    def read(self) -> DataFrame:
        """Read all collected events, each with its request ID and index within the request."""
        return self._log.read()
