"""Helpers for running Python functions on Arrow batches of bounded size."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import clicktide
from clicktide.runtime import create_work_folder

# Small enough that the arrays derived from a batch of text fit in the CPU cache.
TARGET_BATCH_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]
# One list, NumPy array or Arrow array for each column of a schema.
Columns = Sequence

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()
_step_caches: list = []


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, keeping its name and treating null as empty."""
    return (
        F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary").alias(column)
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of batches."""
    step = _UdfStep(df.sparkSession, schema)

    def process_partition(batches):
        step.enter()
        for columns in func(batches):
            yield from step.table(columns).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to small batches of ``df``, which must have a non-null ``text`` column."""
    return map_batches(df, lambda batches: map(func, rebatch(batches)), schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    step = _UdfStep(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(lambda group: step.apply(func, group), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for two DataFrames cogrouped by ``keys``."""
    step = _UdfStep(left.sparkSession, schema)
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(lambda a, b: step.apply(func, a, b), schema)


def rebatch(
    batches: Batches, target_bytes: int = TARGET_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches, each ending at the row where ``text`` reaches ``target_bytes``."""
    pending, remaining = [], target_bytes
    for batch in batches:
        # Add a fixed per-row overhead so that empty texts cannot accumulate without limit.
        ends = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 64, dtype=np.int64
        )
        start, consumed = 0, 0
        while start < len(batch):
            stop = min(int(np.searchsorted(ends, consumed + remaining)) + 1, len(batch))
            pending.append(batch.slice(start, stop - start))
            remaining -= ends[stop - 1] - consumed
            start, consumed = stop, ends[stop - 1]
            if remaining <= 0:
                yield pa.concat_batches(pending)
                pending, remaining = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def rows_to_columns(rows: Sequence[tuple], num_columns: int) -> Columns:
    """Transpose a possibly empty sequence of rows into columns."""
    return [[row[index] for row in rows] for index in range(num_columns)]


def batch_rows(
    rows: Iterable[tuple], get_row_bytes: Callable[[tuple], int]
) -> Iterator[Columns]:
    """Group a stream of rows into columnar batches of bounded size."""
    pending, pending_bytes = [], 0
    for row in rows:
        pending.append(row)
        pending_bytes += get_row_bytes(row) + 64
        if pending_bytes >= TARGET_BATCH_BYTES:
            yield rows_to_columns(pending, len(row))
            pending, pending_bytes = [], 0
    if pending:
        yield rows_to_columns(pending, len(pending[0]))


def cached_within_step(func: Callable) -> Callable:
    """Cache a function's last result across tasks, until the worker starts a different UDF step."""
    _step_caches.append(lru_cache(maxsize=1)(func))
    return _step_caches[-1]


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so they need not install it."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(clicktide.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for file in package_dir.rglob("*.py"):
                archive.write(file, file.relative_to(package_dir.parent))
        zip_file = create_work_folder(spark, "code").write_bytes(
            "clicktide-tasks.zip", buffer.getvalue()
        )
        sc.addPyFile(zip_file.path)
        _shipped_app_ids.add(sc.applicationId)


class _UdfStep:
    """Task-side context for one Python UDF in a query plan: its unique id and output schema."""

    def __init__(self, spark: SparkSession, schema: str) -> None:
        ship_library(spark)
        self._layout = to_arrow_schema(StructType.fromDDL(schema))
        self._name = uuid.uuid4()

    def enter(self) -> None:
        _activate_step(self._name)

    def table(self, columns: Columns) -> pa.Table:
        return pa.table(list(columns), schema=self._layout)

    def apply(self, func: Callable[..., Columns], *groups: pa.Table) -> pa.Table:
        self.enter()
        return self.table(func(*groups))


@lru_cache(maxsize=1)
def _activate_step(step_id: uuid.UUID) -> None:
    """Release the previous step's caches and memory, since workers are reused across jobs."""
    for cache in _step_caches:
        cache.cache_clear()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
