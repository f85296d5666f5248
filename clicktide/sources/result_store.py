"""The five result tables, written by the jobs and read by the lookups."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.settings import Settings
from clicktide.sources.day_tables import DayTable, TableLayout
from clicktide.sources.filesystem import Folder

DAILY_STATS = TableLayout(
    "daily_stats",
    "day string, pv bigint, uv bigint, avg_duration bigint, total_events bigint",
    key=("day",),
    grows=False,
)
PAGE_STATS = TableLayout(
    "page_stats",
    "day string, url string, pv bigint, avg_duration bigint, unique_users bigint",
    key=("day", "url"),
)
HOURLY_STATS = TableLayout(
    "hourly_stats",
    "hour string, day string, pv bigint, uv bigint, total_events bigint",
    key=("hour",),
    grows=False,
)
USER_RETENTION = TableLayout(
    "user_retention",
    "base_day string, active_day string, users bigint",
    key=("base_day", "active_day"),
    day="base_day",
    grows=False,
)
FUNNEL_STATS = TableLayout(
    "funnel_stats",
    "day string, step int, url string, users bigint",
    key=("day", "step"),
    grows=False,
)
RESULT_LAYOUTS = (DAILY_STATS, PAGE_STATS, HOURLY_STATS, USER_RETENTION, FUNNEL_STATS)

# The two load methods. Each aggregates a day from its own events, which the other cannot see.
BY_RUNS = "runs over whole days"
BY_LOADS = "incremental loads"


def filter_valid_row_keys(df: DataFrame, layout: TableLayout) -> DataFrame:
    """Keep rows whose ``row_key`` matches their non-null key columns, then drop ``row_key``."""
    expected_key = F.concat_ws("_", *layout.key)
    return (
        df.dropna(subset=layout.key)
        .filter(F.col("row_key") == expected_key)
        .drop("row_key")
    )


class ResultTable(DayTable):
    """A day-partitioned table that supports row-level upserts.

    Each row also stores ``row_key``, its key columns joined by underscores. Imported history
    supplies its own row keys, so a row is retained even if its key cannot be split into columns.
    """

    def __init__(self, parent: Folder, layout: TableLayout) -> None:
        super().__init__(parent, layout)
        self.schema.add("row_key", "string")

    def keyed(self, df: DataFrame) -> DataFrame:
        """Add the ``row_key`` column if it is missing."""
        if "row_key" in df.columns:
            return df
        return df.withColumn("row_key", F.concat_ws("_", *self.layout.key))

    def figures(self, days: list[str] | None = None) -> DataFrame:
        """Read rows for reporting, filtered by :func:`filter_valid_row_keys`."""
        return filter_valid_row_keys(self.read(days), self.layout)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the day partitions present in ``df``."""
        self.finish_stopped_upserts()
        super().replace_days(self.keyed(df))

    def claim(self, load_method: str) -> None:
        """Create the table if missing and record its load method; raise if the method changed."""
        self.create()
        self.folder.pin("method", load_method)

    def upsert(self, df: DataFrame, days: Collection[str] = ()) -> None:
        """Update rows with matching keys, insert new rows and leave the rest unchanged."""
        with self.prepared_upsert(df, days) as publish:
            publish()

    def insert_missing(self, df: DataFrame) -> None:
        """Insert rows with new keys, leaving existing rows unchanged."""
        self.finish_stopped_upserts()
        self.upsert(self.keyed(df).join(self.read(), "row_key", "left_anti"))

    @contextmanager
    def prepared_upsert(
        self, df: DataFrame, days: Collection[str] = ()
    ) -> Iterator[Callable[[], None]]:
        """Stage an upsert and yield a function that publishes it.

        ``df`` is evaluated twice unless ``days`` lists every day it may contain. The merged
        partitions are fully staged before any existing partition is overwritten, so an interrupted
        publish loses no existing rows.
        """
        self.finish_stopped_upserts()
        updates = self.keyed(df).select(self.schema.names)
        existing_days = set(self.days())
        overlapping_days = existing_days and existing_days & set(
            days or self.days_of(updates)
        )
        with self.folder.staging(unless_it_has="saved") as staging:
            if overlapping_days:
                unchanged = self.read(overlapping_days).join(
                    updates, "row_key", "left_anti"
                )
                updates.unionByName(unchanged).to(self.schema).write.parquet(
                    (staging / "merged").path
                )
                yield partial(self._publish, staging)
            else:
                self._writer(updates).parquet((staging / "new").path)
                yield partial(self._adopt_days, staging / "new")

    def finish_stopped_upserts(self) -> None:
        """Complete any upsert that was interrupted while publishing. Runs before every write."""
        for staging in self.folder.abandoned_stagings():
            if (staging / "saved").exists():
                self._publish(staging)

    def _adopt_days(self, staged: Folder) -> None:
        staged.move_each(
            f"{self.layout.day}=*", lambda partition: self.folder / partition
        )

    def _publish(self, staging: Folder) -> None:
        (staging / "saved").create()
        super().replace_days(
            self.spark.read.schema(self.schema).parquet((staging / "merged").path)
        )
        (staging / "saved").move_to(staging / "published")


class ResultStore:
    """The result tables stored under ``tables`` in an output folder."""

    def __init__(self, output: Folder) -> None:
        self.folder = output / "tables"

    def table(self, layout: TableLayout) -> ResultTable:
        """Return the result table for a layout."""
        return ResultTable(self.folder, layout)

    def read(
        self, layout: TableLayout, requested_days: DataFrame | None = None
    ) -> DataFrame:
        """Read a table, optionally limited to the days in the ``day`` column of ``requested_days``."""
        table = self.table(layout)
        if requested_days is None:
            return table.read()
        return table.read(
            table.days_of(requested_days.select(F.col("day").alias(layout.day)))
        )

    def pin_settings(self, settings: Settings) -> None:
        """Record the settings, or raise if the stored results were computed with different ones."""
        self.folder.pin("settings", json.dumps(asdict(settings)))

    def create(self) -> None:
        """Create any missing tables."""
        for layout in RESULT_LAYOUTS:
            self.table(layout).create()
