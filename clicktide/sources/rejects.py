"""Store rejected input rows with their reject reason so they can be fixed and resubmitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.sources.filesystem import Folder


def keep_rejects(rows: DataFrame, output: Folder, run: str) -> None:
    """Write rows with a non-null ``reason`` to ``rejects``, overwriting this run's earlier output."""
    rejected = rows.filter(F.col("reason").isNotNull()).hint("rebalance")
    rejected.write.mode("overwrite").parquet((output / "rejects").child(run).path)


def read_rejects(output: Folder, run: str) -> DataFrame:
    """Read the rows rejected by a run."""
    return output.spark.read.parquet((output / "rejects").child(run).path)
