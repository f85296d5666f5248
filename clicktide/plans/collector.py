"""Batch collector that ingests posted requests into the raw event log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.intake import (
    get_accepted_events,
    event_rejection_reason,
    receipts,
    get_rejects,
    validate_requests,
)
from clicktide.runtime import cached, empty_dataframe
from clicktide.sources.filesystem import Folder
from clicktide.sources.log_folders import append_events
from clicktide.sources.rejects import keep_rejects
from clicktide.sources.stamps import register_checksum, compute_checksum

_RECEIPT_SCHEMA = (
    "request_id bigint, endpoint string, status string, total bigint, success bigint,"
    " failed bigint, user_id string, ts_ms bigint, log_dir string"
)


def collect_requests(
    requests_df: DataFrame, logs: Folder, output: Folder, delivery_id: str
) -> DataFrame:
    """Append valid events from (request_id, endpoint, body) rows to the log and return receipts.

    Rejected requests and events are written to ``rejects`` under ``output``, and one receipt per
    request to ``receipts``. ``delivery_id`` is the idempotency key: retrying the same requests
    does not duplicate events, and reusing the ID for different requests raises an error.
    """

    def write_events(events_df: DataFrame, checksum: str) -> None:
        append_events(events_df, logs, delivery_id, checksum)

    ingest_requests(requests_df, write_events, output, delivery_id)
    return read_receipts(output, delivery_id)


def ingest_requests(
    requests_df: DataFrame,
    write_events: Callable[[DataFrame, str], None],
    output: Folder,
    delivery_id: str,
) -> None:
    """Validate requests, write accepted events with the requests' checksum, then write receipts."""
    checksum = compute_checksum(requests_df.select("request_id", "endpoint", "body"))
    register_checksum(output / "receipts", delivery_id, checksum)
    with cached(validate_requests(requests_df)) as validated_df:
        write_events(get_accepted_events(validated_df), checksum)
        keep_rejects(get_rejects(validated_df), output, f"requests-{delivery_id}")
        # Write receipts last because they acknowledge that the events are in the log.
        receipts(validated_df).write.mode("overwrite").parquet(
            (output / "receipts" / delivery_id).path
        )


def read_receipts(output: Folder, delivery_id: str | None = None) -> DataFrame:
    """Read the receipts for one delivery, or for all deliveries if no ID is given."""
    folder = (
        (output / "receipts").child(delivery_id) if delivery_id else output / "receipts"
    )
    if not folder.exists():
        return empty_dataframe(output.spark, _RECEIPT_SCHEMA)
    return output.spark.read.schema(_RECEIPT_SCHEMA).parquet(
        folder.path, recursiveFileLookup=True
    )


def log_decoded_events(
    events_df: DataFrame, logs: Folder, output: Folder, delivery_id: str
) -> None:
    """Append decoded events to the log, quarantining those without a user ID or timestamp."""
    rejection_reason = event_rejection_reason(
        F.col("user_id"), F.col("ts_ms"), strict=F.lit(False)
    )
    append_events(
        events_df.filter(rejection_reason.isNull()),
        logs,
        delivery_id,
        compute_checksum(events_df),
    )
    keep_rejects(
        events_df.withColumn("reason", rejection_reason),
        output,
        f"events-{delivery_id}",
    )
