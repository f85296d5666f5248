"""File-based streaming sources and a helper to run jobs on them."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from clicktide.sources.filesystem import Folder
from clicktide.sources.log_folders import TEXT_OPTIONS, with_source_file

# Approximate size limit for each micro-batch when processing a backlog.
MAX_BATCH_BYTES = 256 * 2**30


class StreamJob(Protocol):
    """A ``foreachBatch`` handler that is idempotent when the latest batch is replayed."""

    def apply(self, batch: DataFrame, load: int, /) -> object:
        """Process a micro-batch, where ``load`` is its batch ID."""


def read_table_stream(
    folder: Folder, schema: StructType | str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a folder or its subfolders."""
    return _stream_reader(folder, max_batch_bytes).schema(schema).parquet(folder.path)


def read_log_stream(logs: Folder, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
    """Stream (log_dir, file_name, line) rows from new log files. Each file is read only once."""
    return with_source_file(
        _stream_reader(logs, max_batch_bytes).options(**TEXT_OPTIONS).text(logs.path)
    )


def start(
    stream_df: DataFrame, job: StreamJob, checkpoint: Folder, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that runs ``job`` on each batch, resuming from the checkpoint.

    With a trigger interval such as ``"5 minutes"`` the query keeps running; without one it stops
    after processing the available data. Batch IDs come from the checkpoint, so it must be retained
    as long as the job's tables.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.option(
        "checkpointLocation", checkpoint.path
    ).trigger(**trigger)
    return writer.foreachBatch(job.apply).start()


def _stream_reader(folder: Folder, max_batch_bytes: int) -> DataStreamReader:
    # By default, the file source skips files more than a week older than the newest one it has seen.
    return folder.spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes,
        maxFileAge="36500d",
        recursiveFileLookup=True,
    )
