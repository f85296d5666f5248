"""Tab-separated backups of results, for tools that read plain text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.sources.filesystem import Folder


def format_backup_records(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Format rows as (key, line). A line is the ``|``-joined key and the values as unquoted TSV."""
    record_key = F.concat_ws("|", *key_cols)
    line = F.concat_ws("\t", record_key, *value_cols)
    return df.select(record_key.alias("key"), line.alias("line"))


def write_backup(records: DataFrame, backup_dir: Folder, job_name: str) -> None:
    """Overwrite a job's backup. Records are globally sorted by key, in file name order."""
    write_sorted_backup(records.orderBy("key"), backup_dir, job_name)


def write_sorted_backup(records: DataFrame, backup_dir: Folder, job_name: str) -> None:
    """Like :func:`write_backup`, but for records that are already sorted by key."""
    records.select("line").write.mode("overwrite").text(backup_dir.child(job_name).path)
