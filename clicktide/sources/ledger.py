"""A Parquet-backed state store for incremental jobs, laid out to minimize reads per batch.

A store consists of state tables whose rows can be merged by key. Each table is partitioned by the
``shelf`` column, usually a day, and each partition holds a few segments. A batch adds one segment
to each affected partition and compacts the partition's small segments into it, so the segment count
grows logarithmically with the number of batches. Within a segment, rows are sorted by key bucket
(the ``cell`` column), which lets Parquet skip keys that a batch does not look up.

A batch is committed once its manifest, the list of all live segments, is written. Until then it
writes only to slots that are not live, so a crash at any point leaves the committed state intact.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktide.runtime import cached, run_in_parallel, empty_dataframe
from clicktide.sources.filesystem import Folder
from clicktide.sources.stamps import register_checksum

NUM_BUCKETS = 240

# The number of similarly sized segments that are compacted into one.
_COMPACTION_FACTOR = 4
# Limits on the 64-bit key hashes to broadcast and on the bucket ranges in a scan predicate.
_MAX_BROADCAST_KEYS = 10_000_000
_MAX_SCAN_RANGES = 64


@dataclass(frozen=True)
class StateTable:
    """The definition of a table in a state store.

    Attributes:
        name: The name of the table's folder.
        schema: The schema as a DDL string.
        lookup: The lookup key columns.
        merge: A function that merges rows with the same key.
        shelf: A SQL expression over the lookup columns that gives a row's partition number.
        cell: A SQL expression over the lookup columns that gives a bucket number below
            ``NUM_BUCKETS``. Defaults to hash bucketing.
    """

    name: str
    schema: str
    lookup: tuple[str, ...]
    merge: Callable[[DataFrame], DataFrame]
    shelf: str = "day_no"
    cell: str | None = None

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the partition (``shelf``) and a bucket ID (``cell``) unique across partitions."""
        partition = F.expr(self.shelf).cast("bigint")
        bucket = (
            F.expr(self.cell)
            if self.cell
            else F.pmod(F.xxhash64(*self.lookup), F.lit(NUM_BUCKETS))
        )
        return df.withColumns(
            {"shelf": partition, "cell": partition * NUM_BUCKETS + bucket}
        )

    def shelves_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partitions that the rows of ``df`` belong to."""
        return [
            partition
            for (partition,) in self.placed(df).select("shelf").distinct().collect()
        ]


class _Segment(NamedTuple):
    slot: int
    loads: int


class StateStore:
    """A state store opened at its latest version. Concurrent writers are not supported."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._manifests = folder / "_manifests"
        self._version = self._latest_version()
        manifest = json.loads(self._manifests.fact(str(self._version)) or "{}")
        self._loads: list[list[int]] = manifest.get("loads", [])
        self._segments: dict[str, dict[str, list]] = manifest.get("segments", {})

    def is_new(self, batch_id: int, checksum: str) -> bool:
        """Return whether a batch is uncommitted. Raise if its ID has a different checksum."""
        register_checksum(self.folder, f"load-{batch_id}", checksum)
        return not any(first <= batch_id <= last for first, last in self._loads)

    def shelves(self, table: StateTable) -> set[int]:
        """Return the partitions of a table that have been written."""
        return set(map(int, self._segments.get(table.name, {})))

    def read(self, table: StateTable) -> DataFrame:
        """Read all rows of a table, merged by key."""
        return table.merge(
            self._scan(table, self._live(table, self.shelves(table))).drop("cell")
        )

    def matching(
        self, table: StateTable, keys: DataFrame, join_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return the unmerged rows whose lookup key hash matches that of a row in ``keys``.

        Only the buckets of these keys are read. If the keys are small enough to broadcast,
        non-matching rows are never shuffled. ``keys`` is evaluated twice. If ``join_cols`` is
        given, rows in those buckets are matched on these columns only, and the keys are
        deduplicated on them before the join.
        """
        if not self.shelves(table):
            return empty_dataframe(self.folder.spark, table.schema)
        key_hash = F.xxhash64(*(join_cols or table.lookup))
        bucketed_keys = table.placed(keys).filter(
            F.col("shelf").isin(self.shelves(table))
        )
        partition_stats = (
            bucketed_keys.groupBy("shelf")
            .agg(F.collect_set("cell"), F.count("*"))
            .collect()
        )
        hashes = bucketed_keys.select(key_hash.alias("_asked"))
        if join_cols:
            hashes = hashes.distinct()
        if sum(count for _, _, count in partition_stats) <= _MAX_BROADCAST_KEYS:
            hashes = F.broadcast(hashes)
        return (
            self._scan(
                table,
                self._live(table, {partition for partition, _, _ in partition_stats}),
            )
            .filter(
                _bucket_range_filter(
                    [bucket for _, buckets, _ in partition_stats for bucket in buckets]
                )
            )
            .join(hashes, key_hash == F.col("_asked"), "left_semi")
            .drop("cell")
        )

    def record(
        self,
        batch_id: int,
        updates: Mapping[StateTable, DataFrame],
        known_partitions: Mapping[StateTable, Collection[int]] | None = None,
    ) -> None:
        """Atomically commit a batch of rows to several tables.

        An entry in ``known_partitions`` must list exactly the partitions of that table's new rows.
        It avoids caching and scanning the rows to discover their partitions.
        """
        partitions_by_table = known_partitions or {}
        writes = [
            partial(self._write, table, df, partitions_by_table.get(table))
            for table, df in updates.items()
        ]
        for table, segments in zip(
            updates, run_in_parallel(self.folder.spark, writes), strict=True
        ):
            self._segments.setdefault(table.name, {}).update(segments)
        if self._loads and self._loads[-1][1] == batch_id - 1:
            self._loads[-1][1] = batch_id
        else:
            self._loads.append([batch_id, batch_id])
        self._version += 1
        manifest = json.dumps({"loads": self._loads, "segments": self._segments})
        self._manifests.pin(str(self._version), manifest)

    def _write(
        self, table: StateTable, df: DataFrame, partitions: Collection[int] | None
    ) -> dict[str, list[_Segment]]:
        """Write one segment per partition of ``df`` and return those partitions' live segments."""
        with ExitStack() as stack:
            df = df.to(StructType.fromDDL(table.schema))
            if partitions is None:
                partitions = table.shelves_of(stack.enter_context(cached(df)))
            live_segments = non_empty_partitions = self._live(table, partitions)
            to_compact = {
                partition: _segments_to_compact(segments)
                for partition, segments in live_segments.items()
            }
            if any(to_compact.values()):
                merged = table.merge(
                    df.unionByName(self._scan(table, to_compact).drop("cell"))
                )
                df = stack.enter_context(cached(merged))
                # Merged rows may cancel out, and dynamic overwrite would leave stale data in a slot
                # that receives no new rows.
                non_empty_partitions = table.shelves_of(df)
            slots = {
                partition: _next_free_slot(live_segments[partition])
                for partition in non_empty_partitions
            }
            if slots:
                self._fill_slots(table, df, slots)
        for partition, segments in live_segments.items():
            del segments[len(segments) - len(to_compact[partition]) :]
            if partition in slots:
                segments.append(
                    _Segment(
                        slots[partition],
                        1 + sum(old.loads for old in to_compact[partition]),
                    )
                )
        return {
            str(partition): segments for partition, segments in live_segments.items()
        }

    def _fill_slots(
        self, table: StateTable, df: DataFrame, slots: Mapping[int, int]
    ) -> None:
        map_entries = ", ".join(
            f"{partition}L, {slot}" for partition, slot in slots.items()
        )
        (
            table.placed(df)
            .withColumn("slot", F.expr(f"map({map_entries})[shelf]"))
            .hint("rebalance", "shelf")
            .sortWithinPartitions("shelf", "slot", "cell")
            .write.partitionBy("shelf", "slot")
            .option("partitionOverwriteMode", "dynamic")
            .parquet((self.folder / table.name).path, mode="overwrite")
        )

    def _live(
        self, table: StateTable, partitions: Iterable[int]
    ) -> dict[int, list[_Segment]]:
        entries = self._segments.get(table.name, {})
        return {
            partition: [*map(_Segment._make, entries.get(str(partition), []))]
            for partition in partitions
        }

    def _scan(
        self, table: StateTable, segments: Mapping[int, list[_Segment]]
    ) -> DataFrame:
        spark = self.folder.spark
        schema = f"{table.schema}, cell bigint"
        paths = [
            (self.folder / f"{table.name}/shelf={partition}/slot={segment.slot}").path
            for partition in segments
            for segment in segments[partition]
        ]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, schema)
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, as versions are contiguous from 1."""
        version, step = 0, 1
        while step:
            if self._manifests.has_fact(str(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _segments_to_compact(segments: list[_Segment]) -> list[_Segment]:
    """Return the newest segments to merge with the next batch under size-tiered compaction."""
    start, tier_size = len(segments), 1
    while (
        start >= _COMPACTION_FACTOR - 1
        and segments[start - _COMPACTION_FACTOR + 1].loads == tier_size
    ):
        start = start - _COMPACTION_FACTOR + 1
        tier_size = tier_size * _COMPACTION_FACTOR
    return segments[start:]


def _next_free_slot(segments: list[_Segment]) -> int:
    return min(set(range(len(segments) + 1)) - {segment.slot for segment in segments})


def _bucket_range_filter(buckets: list[int]) -> Column:
    """Build a predicate that covers ``buckets`` with a few ranges, excluding the widest gaps."""
    if not buckets:
        return F.lit(False)
    buckets = sorted(buckets)
    gaps = [(low, high) for low, high in itertools.pairwise(buckets) if high > low + 1]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_SCAN_RANGES - 1]
    bounds = sorted([buckets[0], *itertools.chain(*widest_gaps), buckets[-1]])
    ranges = [
        f"cell BETWEEN {first}L AND {last}L"
        for first, last in zip(bounds[::2], bounds[1::2])
    ]
    return F.expr(" OR ".join(ranges))
