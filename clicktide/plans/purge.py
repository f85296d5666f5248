"""Purge users from the raw log and recompute the affected days in the result tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.event_json import extract_user_id
from clicktide.functions.text import trim_start
from clicktide.functions.times import day_key, to_epoch_day, expand_day_keys, parse_day
from clicktide.operators.parsing import parse_lines
from clicktide.operators.tallies import enrichment_columns
from clicktide.plans.analyses import CORE_ANALYSES, Analysis
from clicktide.plans.log_input import AggregatedLog, condensed_log
from clicktide.runtime import checkpoint, run_in_parallel, materialize
from clicktide.settings import DEFAULTS, Settings
from clicktide.sources.filesystem import Folder
from clicktide.sources.log_files import read_lines_with_position, rewrite_files
from clicktide.sources.result_store import BY_RUNS, ResultStore

_SOURCE_FILE_COLUMNS = ("log_dir", "path")


def purge_users(
    logs: Folder, output: Folder, users: DataFrame, settings: Settings = DEFAULTS
) -> list[str]:
    """Delete every log line whose parsed ``user_id`` is in ``users``; return the affected days.

    Those days, and the retention base days before them, are recomputed to match a full run over
    the remaining log. Only files containing such lines are rewritten. The tables are updated
    before the files, so a retry can find the affected days from the lines not yet deleted.
    """
    store = ResultStore(output)
    parsed = parse_lines(read_lines_with_position(logs))
    store.pin_settings(settings)
    for analysis in CORE_ANALYSES:
        store.table(analysis.layout).claim(BY_RUNS)
    listed = materialize(
        users.select("user_id", F.lit(True).alias("is_listed")).distinct()
    )

    # Keep the source file columns only for listed users, so a single pass both locates their
    # lines and aggregates all other lines.
    is_listed = F.col("is_listed")
    lines = (
        parsed.join(listed, "user_id", "left")
        .filter(is_listed | enrichment_columns(settings)["day_no"].isNotNull())
        .withColumns(
            {name: F.when(is_listed, F.col(name)) for name in _SOURCE_FILE_COLUMNS}
        )
    )
    with condensed_log(
        lines, F.lit(True), CORE_ANALYSES, settings, keys=["path"]
    ) as log:
        matched = log.rows.filter("path IS NOT NULL").withColumn(
            "day", day_key(F.col("day_no"))
        )
        affected_files = materialize(
            matched.select(*_SOURCE_FILE_COLUMNS, "day").distinct()
        )
        days = sorted(
            day for (day,) in affected_files.select("day").dropna().distinct().collect()
        )
        if days:
            _recompute_days(store, log.rows.filter("path IS NULL"), days, settings)

    rewrite_files(
        logs,
        affected_files.select(*_SOURCE_FILE_COLUMNS),
        partial(_flag_lines_to_keep, listed=listed),
    )
    return days


def _recompute_days(
    store: ResultStore, remaining: DataFrame, days: Sequence[str], settings: Settings
) -> None:
    horizon = settings.retention_days
    input_days = [
        to_epoch_day(parse_day(day)) for day in expand_day_keys(days, horizon, horizon)
    ]
    input_log = AggregatedLog(remaining.filter(F.col("day_no").isin(input_days)))

    def recompute_table(analysis: Analysis) -> None:
        table = store.table(analysis.layout)
        affected_days = expand_day_keys(
            days, before=horizon if analysis.looks_ahead else 0
        )
        rows = analysis.rows(input_log.tallies(analysis), settings)
        rows = checkpoint(rows.filter(F.col(analysis.layout.day).isin(affected_days)))
        table.replace_days(rows)
        for day in set(affected_days).intersection(table.days()) - set(
            table.days_of(rows)
        ):
            table.clear_day(day)

    run_in_parallel(
        store.folder.spark,
        [partial(recompute_table, analysis) for analysis in CORE_ANALYSES],
    )


def _flag_lines_to_keep(lines: DataFrame, listed: DataFrame) -> DataFrame:
    """Add a ``stays`` column that is true for the lines to keep.

    Only lines that reference a listed user are fully parsed. Malformed lines are kept.
    """
    line = F.col("line")
    candidates = (
        lines.withColumn("user_id", extract_user_id(trim_start(line)))
        .join(listed, "user_id", "left")
        .drop("user_id")
        .withColumns({"original": line, "line": F.when(F.col("is_listed"), line)})
    )
    output_columns = {"line": F.col("original"), "stays": F.isnull("user_id")}
    return parse_lines(candidates).withColumns(output_columns)
