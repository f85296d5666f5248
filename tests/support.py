"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import json
import tempfile
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clicktide.functions.event_json import EVENT_SCHEMA, FIELDS
from clicktide.sources.dataset import SCHEMAS
from clicktide.sources.filesystem import Folder

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str) -> int:
    """Convert an ISO 8601 UTC timestamp to epoch milliseconds."""
    since_epoch = datetime.fromisoformat(text).replace(
        tzinfo=UTC
    ) - datetime.fromtimestamp(0, UTC)
    return since_epoch // timedelta(milliseconds=1)


def event(
    user_id: str | None,
    timestamp: str | int | None,
    page_url: str | None = "/home",
    **fields,
):
    """Build an event as a dict keyed by column name."""
    ts_ms = at(timestamp) if isinstance(timestamp, str) else timestamp
    return {"user_id": user_id, "ts_ms": ts_ms, "page_url": page_url, **fields}


def to_json_dict(row: dict) -> dict:
    """Return the event keyed by JSON field name instead of column name."""
    return {key: row[column] for key, column in FIELDS.items() if column in row}


def make_arrow_table(rows: Iterable[dict | Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples and a DDL schema."""
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    records = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(
    spark: SparkSession, rows: Iterable, schema: str = EVENT_SCHEMA
) -> DataFrame:
    """Build a DataFrame from dicts or tuples, using the event schema by default."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def to_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, with floats rounded to nine decimal places."""
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    assert {
        "extra": actual_rows - expected_rows,
        "missing": expected_rows - actual_rows,
    } == {"extra": {}, "missing": {}}


def write_log(logs: Folder, name: str, lines: Iterable[dict | str]) -> None:
    """Write events or literal lines to a file in the raw log folder."""
    file = Path(logs.path, name)
    file.parent.mkdir(parents=True, exist_ok=True)
    raw_lines = [
        line if isinstance(line, str) else json.dumps(to_json_dict(line))
        for line in lines
    ]
    file.write_bytes("".join(f"{line}\n" for line in raw_lines).encode())


def list_data_files(folder: Folder) -> set[str]:
    """List a folder's data files recursively. Every write produces new file names."""
    return {
        str(file.relative_to(folder.path)) for file in Path(folder.path).rglob("part-*")
    }


def read_data_files(folder: Folder) -> str:
    """Concatenate the contents of a folder's data files, sorted by name."""
    files = [Path(folder.path, name) for name in sorted(list_data_files(folder))]
    return "".join(file.read_bytes().decode() for file in files)


def track_shuffled_rows(
    spark: SparkSession, tmp_dir: Path
) -> AbstractContextManager[list[int]]:
    """Track shuffle records written per task. The list is filled from Spark's event log on exit."""
    return _track_task_metric(
        spark, tmp_dir, "Shuffle Write Metrics", "Shuffle Records Written"
    )


def track_scanned_rows(
    spark: SparkSession, tmp_dir: Path
) -> AbstractContextManager[list[int]]:
    """Track records read per task. The list is filled on exit; a cached batch counts as one record."""
    return _track_task_metric(spark, tmp_dir, "Input Metrics", "Records Read")


@contextmanager
def _track_task_metric(
    spark: SparkSession, tmp_dir: Path, group: str, metric: str
) -> Iterator[list[int]]:
    context = spark.sparkContext._jsc.sc()
    event_log_dir = Path(tempfile.mkdtemp(dir=tmp_dir))
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    jvm = spark._jvm
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(event_log_dir.as_uri()),
        conf,
    )
    listener.start()
    context.addSparkListener(listener)
    counts: list[int] = []
    try:
        yield counts
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for entry in map(json.loads, (event_log_dir / "tasks").read_bytes().splitlines()):
        if "Task Metrics" in entry:
            counts.append(entry["Task Metrics"][group][metric])


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a dataset and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _to_multiset(rows: DataFrame | Iterable) -> Counter:
    def normalize(value: object) -> object:
        if isinstance(value, float):
            return round(value, 9)
        return (
            tuple(map(normalize, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(normalize, rows.collect() if isinstance(rows, DataFrame) else rows)
    )
