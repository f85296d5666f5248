"""Shared query helpers: shop constants, event readers and reference SQL loading."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators.tallies import enrich_events
from clicktide.runtime import create_work_folder
from clicktide.sources.dataset import read_table, table_path
from clicktide.sources.filesystem import Folder
from clicktide.sources.log_folders import restore_archive

Query = Callable[[SparkSession, str], DataFrame]

SHOP_HOST = "shop.example"
SHOP_ORIGIN = f"https://{SHOP_HOST}"
# The Monday on which the latest reporting week begins.
LATEST_WEEK_START = date(2025, 11, 10)

# CTEs available to the reference SQL, in dependency order: each may reference earlier ones.
_SUBQUERIES = (
    "main_funnel",
    "dated_events",
    "user_days",
    "numbered_events",
    "page_views",
    "followed_links",
    "line_events",
    "dated_lines",
    "job_rows",
    "purged_job_rows",
    "vetted_events",
    "logged_events",
    "stored_rows",
    "checked_requests",
)


def read_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's decoded events and enrich them using the default settings."""
    return enrich_events(read_table(spark, data_dir, "log_events"))


@contextmanager
def restored_log(
    spark: SparkSession, data_dir: str, dates: tuple[date, date] | None = None
) -> Iterator[tuple[Folder, Folder]]:
    """Restore the archive, or a date range, to temporary log folders; yield ``(logs, output)``."""
    output = create_work_folder(spark, "batch-run")
    with output.staging() as logs:
        restore_archive(table_path(data_dir, "log_lines"), logs, dates)
        yield logs, output


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL as a single DuckDB statement, or None if it has none."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    parts = [f"SELECT * FROM (\n{sql_file.read_text('utf-8')})"]
    for name in reversed(_SUBQUERIES):
        if re.search(rf"\b{name}\b", "".join(parts)):
            parts.insert(0, f"{name} AS (\n{_load_subquery(name)})")
    *ctes, select = parts
    return "WITH " + ",\n".join(ctes) + f"\n{select}" if ctes else select


def _load_subquery(name: str) -> str:
    """Load a shared SQL file, recursively replacing each ``{other}`` with that file's contents."""
    sql = (resources.files(__name__) / f"{name}.sql").read_text("utf-8")
    return re.sub(r"\{([a-z_]+)\}", lambda match: _load_subquery(match[1]), sql)
