"""Queries that audit and compact the archived raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.functions.event_json import EVENT_COLUMNS
from clicktide.plans.archive import (
    archive_summary,
    audit_folders,
    compact_archive,
    decode_lines,
)
from clicktide.runtime import create_work_folder
from clicktide.sources.dataset import read_table


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every raw line into the eight event fields, and quarantine the unparsable ones."""
    decoded = decode_lines(
        read_table(spark, data_dir, "log_lines"), create_work_folder(spark, "decode")
    )
    return decoded.select("line_id", "status", *EVENT_COLUMNS)


def log_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, unparsable, incomplete, usable and misfiled lines in each log folder."""
    return audit_folders(
        read_table(spark, data_dir, "log_lines"), create_work_folder(spark, "audit")
    )


def compact_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archive as a typed table partitioned by event day, and summarize each day."""
    table = compact_archive(
        read_table(spark, data_dir, "log_lines"), create_work_folder(spark, "compact")
    )
    return archive_summary(table.read())
