"""Replay historical data through a streaming job to backfill its tables.

The data is split into batches in its original arrival order. The query is restarted for each
batch, as it would be under a scheduler.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import to_epoch_ms, utc_timestamp_literal
from clicktide.sources.filesystem import Folder
from clicktide.sources.log_folders import append_lines
from clicktide.streaming.feeds import (
    StreamJob,
    read_log_stream,
    start,
    read_table_stream,
)


def replay_table(
    df: DataFrame, job: StreamJob, work_dir: Folder, num_batches: int = 2
) -> None:
    """Replay rows in batches ordered by ``received_at``, writing source files under ``work_dir``."""
    source_dir = (work_dir / "feed").create()
    boundaries = _equal_width_boundaries(
        df, to_epoch_ms(F.col("received_at")), num_batches
    )
    for batch in _split_at_boundaries(
        df, "received_at", [utc_timestamp_literal(ms) for ms in boundaries]
    ):
        batch.write.mode("append").parquet(source_dir.path)
        start(
            read_table_stream(source_dir, df.schema), job, work_dir / "checkpoint"
        ).awaitTermination()


def replay_log(
    lines: DataFrame, job: StreamJob, work_dir: Folder, num_batches: int = 2
) -> None:
    """Replay archived lines in batches ordered by ``line_id``, writing the log under ``work_dir``."""
    logs = (work_dir / "logs").create()
    boundaries = _equal_width_boundaries(lines, F.col("line_id"), num_batches)
    for batch_index, batch in enumerate(
        _split_at_boundaries(lines, "line_id", boundaries)
    ):
        append_lines(batch, logs, f"replay-{batch_index}")
        start(read_log_stream(logs), job, work_dir / "checkpoint").awaitTermination()


def _equal_width_boundaries(
    df: DataFrame, column: Column, num_buckets: int
) -> list[int]:
    """Return the boundaries that split an integer column's range into equal-width buckets."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return []
    return [
        min_value + (max_value - min_value) * i // num_buckets
        for i in range(1, num_buckets)
    ]


def _split_at_boundaries(
    df: DataFrame, column: str, boundaries: Sequence[Column | int]
) -> Iterator[DataFrame]:
    """Split ``df`` into consecutive ranges of a non-null column, given ascending boundaries."""
    for boundary in boundaries:
        yield df.filter(F.col(column) < boundary)
        df = df.filter(F.col(column) >= boundary)
    yield df
