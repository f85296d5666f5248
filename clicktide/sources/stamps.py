"""Checksums that distinguish a retried batch from different data written under the same name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.sources.filesystem import Folder, validate_path_segment


class ReusedNameError(ValueError):
    """Raised when a batch name or batch ID was already used for different data."""


def compute_checksum(df: DataFrame) -> str:
    """Return a checksum made of the row count and an order-independent hash of all rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(28,0)"))
    ).first()
    return f"{row_count} rows with the hash {int(hash_sum or 0) % 2**64:016x}"


def register_checksum(folder: Folder, name: str, checksum: str) -> None:
    """Record the checksum for a name in a folder, or raise if a different one is recorded."""
    registry = folder / "_names"
    if (recorded := registry.fact(validate_path_segment(name))) not in (None, checksum):
        raise ReusedNameError(
            f"{name} in {folder.path} stands for {recorded}, not for {checksum}"
        )
    registry.pin(name, checksum)
