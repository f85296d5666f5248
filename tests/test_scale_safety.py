"""Test the query plan and checkpoint properties that jobs need to run reliably on a cluster."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clicktide.operators.pages import daily_leaders
from clicktide.operators.parsing import parse_lines
from clicktide.operators.tallies import enrich_events
from clicktide.operators.traffic import daily_stats
from clicktide.queries import audience, traffic
from clicktide.queries.shared import read_shop_events
from clicktide.runtime import (
    CHECKPOINT_DIR_KEY,
    run_in_parallel,
    materialize,
    get_shared_folder,
)
from clicktide.sources.cell_dump import decode_cells
from clicktide.sources.dataset import read_cells, read_table
from clicktide.sources.day_tables import DayTable, TableLayout
from clicktide.sources.filesystem import Folder
from clicktide.sources.result_store import PAGE_STATS
from tests.support import list_data_files, make_df


@pytest.fixture
def data_dir(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_filters_do_not_reparse_json(spark, data_dir, plan_of):
    plan = plan_of(
        daily_stats(
            enrich_events(parse_lines(read_table(spark, data_dir, "log_lines")))
        )
    )
    assert plan.count("from_json(StructField(userId,StringType") == 1
    assert "ReadSchema: struct<line:string>" in plan


def test_daily_traffic_reads_three_columns_and_shuffles_twice(spark, data_dir, plan_of):
    plan = plan_of(traffic.daily_traffic(spark, data_dir))
    assert "ReadSchema: struct<user_id:string,ts_ms:bigint,duration_ms:bigint>" in plan
    assert plan.count("hashpartitioning(") == 2
    assert "SortAggregate" not in plan


def test_date_range_filter_is_pushed_down_to_scan(spark, data_dir, plan_of):
    assert "GreaterThanOrEqual(ts_ms,1760832000000)" in plan_of(
        audience.user_active_days(spark, data_dir)
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, data_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        daily_leaders(read_shop_events(spark, data_dir))
    )


@pytest.mark.parametrize("columns", [["day"], ["day", "url"]])
def test_page_cells_are_filtered_before_aggregation(spark, data_dir, plan_of, columns):
    keys_df = make_df(
        spark, [("20250920", "/a"), ("20250923", "")], "day string, url string"
    )
    plan = plan_of(
        decode_cells(read_cells(spark, data_dir), PAGE_STATS, keys_df.select(columns))
    )
    assert "GreaterThanOrEqual(row_key,20250920), LessThan(row_key,20250924)" in plan
    plan_parts = plan.split("\n\n")[0].split("LeftSemi")
    assert plan_parts[0].count("Aggregate") == 2 and "Scan parquet" in plan_parts[1]


def test_large_partition_writes_multiple_files_and_small_partition_writes_one(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    day = F.when(F.col("id") < 10, "quiet").otherwise("busy").alias("day")
    table = DayTable(
        Folder(session, str(tmp_path)), TableLayout("rows", "id bigint, day string")
    )
    table.replace_days(session.range(200_000, numPartitions=8).select("id", day))
    assert len(list_data_files(table.folder / "day=busy")) >= 4
    assert len(list_data_files(table.folder / "day=quiet")) == 1


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    get_shared_folder(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    files = materialize(session.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
