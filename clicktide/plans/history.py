"""Bootstrap the result tables from exported history and merge new metrics into them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.operators.tallies import enrich_events
from clicktide.plans.analyses import DAILY, HOURLY, PAGE, Analysis
from clicktide.runtime import run_in_parallel, materialize
from clicktide.settings import DEFAULTS, Settings
from clicktide.sources.cell_dump import decode_cells
from clicktide.sources.day_tables import TableLayout
from clicktide.sources.result_store import BY_RUNS, RESULT_LAYOUTS, ResultStore


def import_history(
    store: ResultStore,
    cells_df: DataFrame,
    layouts: Sequence[TableLayout] = RESULT_LAYOUTS,
) -> None:
    """Create any missing tables and insert the cell dump rows that are not already present.

    Existing rows are never overwritten because they may be newer than the dump.
    """

    def import_table(layout: TableLayout) -> None:
        store.table(layout).insert_missing(decode_cells(cells_df, layout))

    store.create()
    run_in_parallel(
        cells_df.sparkSession, [partial(import_table, layout) for layout in layouts]
    )


def list_result_rows(store: ResultStore) -> DataFrame:
    """Union all five result tables as (result_table, row_key, day, detail, pv, users) rows."""

    def read_normalized(layout: TableLayout) -> DataFrame:
        table_df = store.table(layout).read()
        return table_df.select(
            F.lit(layout.name).alias("result_table"),
            "row_key",
            F.substring("row_key", 1, 8).alias("day"),
            F.regexp_replace(F.substr("row_key", F.lit(9)), r"\A_", "").alias("detail"),
            _first_existing_column(table_df, "pv").alias("pv"),
            _first_existing_column(table_df, "uv", "users", "unique_users").alias(
                "users"
            ),
        )

    read_tasks = [partial(read_normalized, layout) for layout in RESULT_LAYOUTS]
    return reduce(DataFrame.union, run_in_parallel(store.folder.spark, read_tasks))


def merge_events(
    store: ResultStore,
    events_df: DataFrame,
    analyses: Sequence[Analysis] = (DAILY, HOURLY, PAGE),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the metrics computed from ``events_df`` and return the merge action for each row.

    The result covers every stored row. ``action`` is ``inserted``, ``replaced`` or ``kept``.
    ``old_pv`` is the view count before the merge; ``pv`` and ``uv`` are the values after it. New
    values overwrite old ones rather than being added to them.
    """
    store.pin_settings(settings)
    enriched_df = enrich_events(events_df, settings)

    def merge_analysis(analysis: Analysis) -> DataFrame:
        table = store.table(analysis.layout)
        table.claim(BY_RUNS)
        updates_df = materialize(table.keyed(analysis.rows(enriched_df, settings)))
        existing_df = table.read(table.days_of(updates_df))
        before_df = existing_df.select(
            "row_key",
            _first_existing_column(existing_df, "pv").alias("old_pv"),
            F.lit("replaced").alias("action"),
        )
        changes_df = materialize(
            updates_df.select("row_key")
            .join(before_df, "row_key", "left")
            .fillna({"action": "inserted"})
        )
        table.upsert(updates_df)
        after_df = table.read()
        is_unchanged = F.col("action").isNull()
        return after_df.join(changes_df, "row_key", "left").select(
            F.lit(analysis.layout.name).alias("result_table"),
            "row_key",
            F.when(is_unchanged, "kept").otherwise(F.col("action")).alias("action"),
            F.when(is_unchanged, _first_existing_column(after_df, "pv"))
            .otherwise(F.col("old_pv"))
            .alias("old_pv"),
            _first_existing_column(after_df, "pv").alias("pv"),
            _first_existing_column(after_df, "uv").alias("uv"),
        )

    merge_tasks = [partial(merge_analysis, analysis) for analysis in analyses]
    return reduce(DataFrame.union, run_in_parallel(events_df.sparkSession, merge_tasks))


def _first_existing_column(df: DataFrame, *names: str) -> Column:
    existing_names = [name for name in names if name in df.columns]
    return F.col(existing_names[0]) if existing_names else F.lit(None).cast("bigint")
