"""Queries that initialize, upsert, refresh and back up the result tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.times import start_of_day_ms, utc_timestamp_literal
from clicktide.operators.tallies import filter_user_events
from clicktide.plans.analyses import (
    DAILY,
    FUNNEL,
    HOURLY,
    PAGE,
    RETENTION,
    USER_ACTIVITY,
)
from clicktide.plans.exports import export_backups
from clicktide.plans.history import import_history, list_result_rows, merge_events
from clicktide.plans.incremental import IncrementalTables
from clicktide.queries.shared import LATEST_WEEK_START
from clicktide.runtime import checkpoint, create_work_folder
from clicktide.settings import FUNNEL_STEPS
from clicktide.sources.dataset import read_cells, read_table
from clicktide.sources.result_store import ResultStore

_VIEW_ANALYSES = (DAILY, HOURLY, PAGE)


def init_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the five typed result tables, import the stored history and return their rows."""
    store = ResultStore(create_work_folder(spark, "init-tables"))
    import_history(store, read_cells(spark, data_dir))
    return list_result_rows(store)


def upsert_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new daily, hourly and page metrics into the stored history and report the changes."""
    store = ResultStore(create_work_folder(spark, "upsert"))
    layouts = [analysis.layout for analysis in _VIEW_ANALYSES]
    import_history(store, read_cells(spark, data_dir), layouts)
    return merge_events(
        store, read_table(spark, data_dir, "log_events"), _VIEW_ANALYSES
    )


def write_stats_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily, hourly and page metrics as sorted TSV files and return the records."""
    events = read_table(spark, data_dir, "log_events")
    return export_backups(events, create_work_folder(spark, "backups"), _VIEW_ANALYSES)


def refresh_late_days(
    spark: SparkSession, data_dir: str, cutoff: date = LATEST_WEEK_START
) -> DataFrame:
    """Load events received before ``cutoff``, then the rest, and compare the daily metrics."""
    tables = IncrementalTables(create_work_folder(spark, "refresh"))
    initial_batch, incremental_batch = _loads(spark, data_dir, cutoff)
    tables.apply(initial_batch, load=0)
    daily_before = checkpoint(
        tables.read(DAILY).select(
            "day", F.col("pv").alias("pv_before"), F.col("uv").alias("uv_before")
        )
    )
    affected_days = tables.apply(incremental_batch, load=1)

    checkouts = (
        tables.read(FUNNEL)
        .filter(F.col("url") == FUNNEL_STEPS[-1])
        .select("day", F.col("users").alias("checkout_users"))
    )
    return_days = (
        tables.read(RETENTION)
        .filter(F.col("active_day") > F.col("base_day"))
        .groupBy(F.col("base_day").alias("day"))
        .agg(F.sum("users").alias("return_days"))
    )
    return (
        tables.read(DAILY)
        .join(daily_before, "day", "left")
        .join(checkouts, "day", "left")
        .join(return_days, "day", "left")
        .fillna(0, ["checkout_users", "return_days"])
        .select(
            "day",
            F.col("day").isin(affected_days).alias("touched"),
            "pv_before",
            "uv_before",
            "pv",
            "uv",
            "checkout_users",
            "return_days",
        )
    )


def user_activity_table(
    spark: SparkSession, data_dir: str, cutoff: date = LATEST_WEEK_START
) -> DataFrame:
    """Return activity and funnel depth per user and day, from two batches split at ``cutoff``."""
    tables = IncrementalTables(
        create_work_folder(spark, "user-activity"), [USER_ACTIVITY]
    )
    for batch_id, events in enumerate(_loads(spark, data_dir, cutoff)):
        tables.apply(events, batch_id)
    return tables.read(USER_ACTIVITY)


def _loads(
    spark: SparkSession, data_dir: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split user events into those received before ``cutoff`` and those received on or after it."""
    events = filter_user_events(read_table(spark, data_dir, "log_events"))
    is_before_cutoff = F.col("received_at") < utc_timestamp_literal(
        start_of_day_ms(cutoff)
    )
    return events.filter(is_before_cutoff), events.filter(~is_before_cutoff)
