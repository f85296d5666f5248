"""Intermediate tables materialized on shared storage and deleted once no longer needed."""

from __future__ import annotations

import itertools
import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clicktide.runtime import create_work_folder
from clicktide.sources.filesystem import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_writers: Counter[SparkSession] = Counter()
_previous_settings: dict[SparkSession, str] = {}
_writers_lock = threading.Lock()

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame as a temporary table, deleted on exit."""
    table_ids = itertools.count()
    with create_work_folder(spark, "scratch").staging() as folder:
        yield lambda rows: _materialize(rows, folder / f"table-{next(table_ids)}")


def lasting_table(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a table that persists until the application ends."""
    return _materialize(rows, create_work_folder(rows.sparkSession, "result") / "rows")


def _materialize(rows: DataFrame, folder: Folder) -> DataFrame:
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(folder.path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily let Spark delete shuffle files, which are not needed once a table is written.

    The setting is session-wide, so it is restored when the session's last active writer finishes.
    """
    with _writers_lock:
        _previous_settings.setdefault(spark, spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _writers_lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, _previous_settings.pop(spark))
