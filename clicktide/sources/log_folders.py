"""Read and write the raw event log: UTF-8 JSON Lines files at any depth under ``yyyy/MM/dd``."""

from __future__ import annotations

import json
from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.event_json import serialize_event
from clicktide.functions.times import format_day, utc_day_key
from clicktide.sources.filesystem import Folder
from clicktide.sources.stamps import register_checksum, compute_checksum

LINE_SCHEMA = "log_dir string, file_name string, line string"
# Split on line feeds only; a carriage return is treated as whitespace within a line.
TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
BYTE_ORDER_MARK = "\ufeff"

_DATE_FOLDER_PATTERN = "[0-9]{4}/[0-9]{2}/[0-9]{2}"
_UNDATED_FOLDER = "undated"
_ARCHIVE = "archive"


class MissingInputError(FileNotFoundError):
    """Raised when a job's input folder does not exist."""


def date_folder(logs: Folder, day: date) -> Folder:
    """Return the log folder for a date."""
    return logs / format_day(day, "/")


def list_log_dates(logs: Folder) -> list[date]:
    """Return the dates that have a log folder, in ascending order."""
    dates = []
    for name in logs.find("[0-9]*/[0-9]*/[0-9]*"):
        with suppress(ValueError):
            dates.append(date.fromisoformat(name.replace("/", "-")))
    return dates


def read_log_lines(logs: Folder, days: Sequence[date] | None = None) -> DataFrame:
    """Read (log_dir, file_name, line) rows from the whole log, or from the folders for ``days``."""
    folders = [logs] if days is None else [date_folder(logs, day) for day in days]
    for folder in folders:
        if not folder.exists():
            raise MissingInputError(f"there is no log folder {folder.path}")
    text_df = logs.spark.read.options(**TEXT_OPTIONS).text(
        [folder.path for folder in folders]
    )
    return with_source_file(text_df)


def with_source_file(text_df: DataFrame) -> DataFrame:
    """Add the source date folder and file name to each line from a text reader."""
    log_dir = F.regexp_extract(
        "_metadata.file_path", f".*/({_DATE_FOLDER_PATTERN})/", 1
    )
    return text_df.select(
        log_dir.alias("log_dir"),
        F.col("_metadata.file_name"),
        F.col("value").alias("line"),
    )


def append_events(
    events: DataFrame, logs: Folder, batch_name: str, checksum: str | None = None
) -> None:
    """Append events to the log, partitioned by UTC event date. See :func:`append_lines`."""
    log_dir = utc_day_key(F.col("ts_ms"), "/")
    lines = events.select(log_dir.alias("log_dir"), serialize_event().alias("line"))
    append_lines(lines, logs, batch_name, checksum)


def append_lines(
    lines: DataFrame, logs: Folder, batch_name: str, checksum: str | None = None
) -> None:
    """Append (log_dir, line) rows to the log, in a ``batch_name`` subfolder of each date.

    Files are staged and then published with one rename per date. Dates that already have this
    batch are skipped, so retrying an interrupted call completes it without creating duplicates.
    Reusing a batch name for different lines raises an error. Pass a ``checksum`` of the source
    data to avoid an extra scan of the lines.
    """
    register_checksum(
        logs, batch_name, checksum or compute_checksum(lines.select("log_dir", "line"))
    )
    _write_lines(_to_file_rows(lines).hint("rebalance", "target"), logs, batch_name)


def restore_archive(
    archive_path: str, logs: Folder, date_range: tuple[date, date] | None = None
) -> None:
    """Restore a log from a Parquet table of (log_dir, file_name, line), optionally by date range.

    The restored log is meant to be read once, so it is written without a shuffle. The archive path
    is stored with the log so that :func:`resolve_reject_sources` can find the original files.
    """
    folder_range = date_range and [format_day(day, "/") for day in date_range]
    logs.pin(_ARCHIVE, json.dumps({"path": archive_path, "folders": folder_range}))
    _write_lines(_to_file_rows(_read_archived_lines(logs)), logs, _ARCHIVE)


def resolve_reject_sources(rejects: DataFrame, logs: Folder) -> DataFrame:
    """Map a restored log's (log_dir, file_name, line, reason) rejects to their original files.

    Archived lines are joined by hash; identical lines have the same reject reason in any file.
    """
    if not logs.has_fact(_ARCHIVE):
        return rejects
    reasons = rejects.select(
        F.xxhash64("line").alias("hash"), "line", "reason"
    ).distinct()
    sources = (
        _read_archived_lines(logs)
        .withColumn("hash", F.xxhash64(_sanitized_line()))
        .drop("line")
    )
    return sources.join(reasons, "hash").select(rejects.columns)


def _read_archived_lines(logs: Folder) -> DataFrame:
    archive = json.loads(logs.fact(_ARCHIVE))
    lines = logs.spark.read.schema(LINE_SCHEMA).parquet(archive["path"])
    folder_range = archive["folders"]
    return (
        lines.filter(F.col("log_dir").between(*folder_range)) if folder_range else lines
    )


def _sanitized_line() -> Column:
    """Sanitize ``line`` so that it round-trips through a text file and still parses the same.

    An embedded line feed would split the line, and a BOM would be stripped from a file's first line.
    """
    line = F.replace("line", F.lit("\n"), F.lit("\r"))
    has_bom = F.col("line").startswith(BYTE_ORDER_MARK)
    return F.when(has_bom, F.concat(F.lit(" "), line)).otherwise(line)


def _to_file_rows(lines: DataFrame) -> DataFrame:
    log_dir = F.col("log_dir")
    # Only date-formatted values are allowed in the output path.
    target = F.when(
        log_dir.rlike(rf"\A{_DATE_FOLDER_PATTERN}\z"), F.translate(log_dir, "/", "-")
    )
    target = target.otherwise(_UNDATED_FOLDER)
    return lines.select(target.alias("target"), _sanitized_line().alias("line"))


def _write_lines(df: DataFrame, logs: Folder, batch_name: str) -> None:
    def get_target_folder(partition: str) -> Folder:
        return (logs / partition.removeprefix("target=").replace("-", "/")).child(
            batch_name
        )

    with logs.staging() as staging:
        staged = staging / "lines"
        df.write.partitionBy("target").text(staged.path)
        staged.move_each("target=*", get_target_folder, unless_present=True)
