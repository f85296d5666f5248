"""Export metrics computed from decoded events as text backups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.ranking import add_sorted_row_numbers, sort_into_partitions
from clicktide.operators.tallies import enrich_events
from clicktide.plans.analyses import Analysis
from clicktide.runtime import run_in_parallel
from clicktide.settings import DEFAULTS, Settings
from clicktide.sources.backups import format_backup_records, write_sorted_backup
from clicktide.sources.filesystem import Folder


def export_backups(
    events_df: DataFrame,
    backups: Folder,
    analyses: Sequence[Analysis],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite each analysis's backup under ``backups`` and return (job, line_no, line) rows.

    The returned records are built from the computed results rather than read back from the files,
    where a URL containing a line break spans two lines.
    """
    enriched_df = enrich_events(events_df, settings)

    def export_analysis(analysis: Analysis) -> DataFrame:
        result_df = analysis.rows(enriched_df, settings)
        records_df = format_backup_records(
            result_df, analysis.layout.key, analysis.backup_values
        )
        sorted_df = sort_into_partitions(
            records_df.withColumn("job", F.lit(analysis.name)), "key"
        )
        write_sorted_backup(sorted_df, backups, analysis.name)
        return add_sorted_row_numbers(sorted_df, ["job"], "line_no")

    export_dfs = run_in_parallel(
        backups.spark, [partial(export_analysis, analysis) for analysis in analyses]
    )
    return reduce(DataFrame.union, export_dfs).select("job", "line_no", "line")
