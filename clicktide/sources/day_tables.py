"""Parquet tables partitioned by day, so that a run reads and rewrites only the affected partitions.

Concurrent writers are not supported. Lists of days are bounded by the date range, not data volume.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktide.runtime import empty_dataframe
from clicktide.sources.filesystem import Folder
from clicktide.sources.stamps import register_checksum


@dataclass(frozen=True)
class TableLayout:
    """The schema, primary key and partitioning of a table.

    Attributes:
        name: The name of the table's folder.
        schema: The schema as a DDL string.
        key: The primary key columns.
        day: The partition column, in ``yyyyMMdd`` format.
        grows: Whether partition size scales with traffic, so a partition may need many files.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    day: str = "day"
    grows: bool = True

    @property
    def columns(self) -> list[str]:
        """The column names."""
        return [column.split()[0] for column in self.schema.split(",")]


class _DayPartitionedTable:
    """Base class with the shared read and write logic for tables partitioned by day."""

    def __init__(self, parent: Folder, layout: TableLayout) -> None:
        self.spark = parent.spark
        self.folder = parent / layout.name
        self.layout = layout
        self.schema = StructType.fromDDL(layout.schema)

    def create(self) -> None:
        """Create the table and record its schema, or validate the schema if it already exists."""
        self.folder.pin("columns", self.schema.simpleString())

    def days(self) -> list[str]:
        """Return the days that have a partition."""
        return list(self._day_folders())

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or only the given days, without listing other partitions' files."""
        if days is None:
            folders = [self.folder] if self.folder.exists() else []
        else:
            folders = self._folders_of(days)
        return self._scan(folders).select(self.schema.names)

    def days_of(self, df: DataFrame) -> list[str]:
        """Return the distinct values of the partition column in ``df``."""
        return [row[0] for row in df.select(self.layout.day).distinct().collect()]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        day_col = self.layout.day
        typed_df = df.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        if self.layout.grows:
            # Rebalancing writes one file per small day and splits skewed days across tasks.
            partitioned_df = typed_df.hint("rebalance", day_col)
        else:
            partitioned_df = typed_df.repartition(
                self.spark.sparkContext.defaultParallelism, day_col
            )
        # Sort by key so that lookups can skip most rows using Parquet min/max statistics.
        sort_cols = dict.fromkeys([day_col, *self.layout.key])
        return partitioned_df.sortWithinPartitions(*sort_cols).write.partitionBy(
            day_col
        )

    def _scan(self, folders: list[Folder]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*[folder.path for folder in folders])

    def _folders_of(self, days: Collection[str]) -> list[Folder]:
        partitions = self._day_folders()
        return [partitions[day] for day in sorted(partitions.keys() & set(days))]

    def _day_folders(self) -> dict[str, Folder]:
        names = self.folder.find(f"{self.layout.day}=*")
        return {_parse_partition_day(name): self.folder / name for name in names}


class DayTable(_DayPartitionedTable):
    """A table that is updated by overwriting whole day partitions."""

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite only the day partitions present in ``df``."""
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.folder.path)

    def clear_day(self, day: str) -> None:
        """Overwrite a day's partition with an empty one."""
        folder = self.folder / f"{self.layout.day}={day}"
        empty_df = empty_dataframe(self.spark, self.schema).drop(self.layout.day)
        empty_df.write.mode("overwrite").parquet(folder.path)


class AppendOnlyDayTable(_DayPartitionedTable):
    """An append-only table that stores each batch in its own subfolder of each day partition.

    A batch is committed to a partition with a single rename and is never rewritten. Batch and
    streaming readers therefore see it exactly once, however often an interrupted run is retried.
    """

    def append(self, df: DataFrame, batch_id: int, checksum: str) -> None:
        """Append a batch idempotently. Raise if its ID is registered with a different checksum."""
        register_checksum(self.folder, f"load-{batch_id}", checksum)
        with self.folder.staging() as staging_dir:
            staged = staging_dir / "rows"
            self._writer(df).parquet(staged.path)
            day_glob = f"{self.layout.day}=*"
            batch_dir = f"load={batch_id}"
            staged.move_each(
                day_glob, lambda day: self.folder / day / batch_dir, unless_present=True
            )


def _parse_partition_day(folder_name: str) -> str:
    return unquote(folder_name.partition("=")[2])
