"""Maintenance jobs for the raw log. Each job takes (log_dir, file_name, line) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.event_json import EVENT_SCHEMA
from clicktide.functions.times import utc_day_key
from clicktide.operators.parsing import (
    add_audit_flags,
    classify_lines,
    summarize_folder_audit,
    parse_lines,
)
from clicktide.runtime import cached, checkpoint
from clicktide.sources.day_tables import DayTable, TableLayout
from clicktide.sources.filesystem import Folder
from clicktide.sources.rejects import keep_rejects

EVENT_TABLE = TableLayout(
    "events", f"{EVENT_SCHEMA}, log_dir string, file_name string, day string"
)


def decode_lines(lines_df: DataFrame, output: Folder) -> DataFrame:
    """Write each line's parse status and event to ``decoded``, and quarantine unparsable lines."""
    path = (output / "decoded").path
    parsed_df = _keep_rejected_text_only(parse_lines(lines_df))
    parsed_df.write.mode("overwrite").parquet(path)
    decoded_df = output.spark.read.schema(parsed_df.schema).parquet(path)
    keep_rejects(decoded_df.select(*lines_df.columns, "reason"), output, "decode")
    return decoded_df


def audit_folders(lines_df: DataFrame, output: Folder) -> DataFrame:
    """Return a data quality report per log folder, and quarantine invalid lines."""
    with cached(add_audit_flags(classify_lines(lines_df))) as flagged_df:
        report_df = checkpoint(summarize_folder_audit(flagged_df))
        keep_rejects(
            flagged_df.select("log_dir", "file_name", "line", "reason"), output, "audit"
        )
    return report_df


def compact_archive(lines_df: DataFrame, output: Folder) -> DayTable:
    """Compact the full log's small files into a typed table with a few large files per day.

    Events are partitioned by the UTC day of their timestamp and retain their source folder and
    file name. Lines that are unparsable or have no valid timestamp are quarantined.
    """
    table = DayTable(output, EVENT_TABLE)
    table.create()
    classified_df = classify_lines(lines_df).withColumns(
        {
            "day": utc_day_key(F.col("ts_ms")),
            "reason": F.when(F.col("kind") != "no_user", F.col("reason")),
        }
    )
    with cached(_keep_rejected_text_only(classified_df)) as cached_df:
        keep_rejects(cached_df.select(*lines_df.columns, "reason"), output, "compact")
        table.replace_days(cached_df.filter(F.col("day").isNotNull()))
    return table


def archive_summary(events_df: DataFrame) -> DataFrame:
    """Summarize a compacted table by day: event and user counts, lineage and timestamp range."""
    is_moved = utc_day_key(F.col("ts_ms"), "/") != F.col("log_dir")
    return events_df.groupBy("day").agg(
        F.count("*").alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("log_dir", "file_name").alias("source_files"),
        F.count_if(is_moved).alias("moved"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
    )


def _keep_rejected_text_only(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line"))
    )
