"""Tests that query plans scale: shuffles stay small and skewed keys are split across tasks."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    with_read_counter,
    get_executed_plan,
    sum_plan_metric,
    collect_rows,
)
from weekloom.jobs.sales import publish_results
from weekloom.jobs.weekly_run import WeeklyRun
from weekloom.operators import planning
from weekloom.operators.forecast import ForecastWeeks, series_at_origins
from weekloom.operators.gaps import fill_gaps
from weekloom.operators.histories import weekly_histories
from weekloom.operators.joins import join_salted, semi_join_with_pushdown
from weekloom.operators.partitioning import with_row_number
from weekloom.operators.profiles import deseasonalize
from weekloom.plans import forecasting, inputs, result_table
from weekloom.schema import ASSORTMENT_KEY, SERIES_KEY

ROW_COUNT = 240_000


@pytest.fixture
def hot_sales(spark):
    """Return skewed sales for twenty series over two years, with a third of the rows in one series."""
    return spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        *[f"nullif('x', string(id)) AS {name}" for name in SERIES_KEY[:4]],
        "IF(id % 3 = 0, NULL, string(id % 19)) AS region_seg3",
        "'kettle' AS product_seg3",
        "int(201901 + id % 2 * 100 + id % 47) AS yearweek",
        "double(hash(id)) AS qty",
    )


def count_shuffled_rows(df):
    return sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


@pytest.mark.parametrize(
    "operator",
    [
        fill_gaps,
        weekly_histories,
        lambda sales_df: series_at_origins(sales_df, ForecastWeeks((202047,))),
    ],
)
def test_rows_are_partially_aggregated_before_shuffle(hot_sales, operator):
    assert 0 < count_shuffled_rows(operator(hot_sales)) < ROW_COUNT / 20


@pytest.mark.parametrize("operator", [deseasonalize])
def test_skew_join_is_used_when_group_statistics_cannot_be_broadcast(
    hot_sales, configure, operator
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    result_df = operator(
        fill_gaps(
            hot_sales.withColumn(
                "yearweek", F.expr("IF(region_seg3 IS NULL, 202001, yearweek)")
            )
        )
    )
    assert result_df.toArrow().num_rows >= ROW_COUNT
    assert "skew=true" in get_executed_plan(result_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_skewed_key_without_aqe(spark, configure, how):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(20_000).selectExpr(
        "int(nullif(id % 15000, 1)) AS key", "id AS value"
    )
    joined_df = join_salted(skewed_df, lookup_df, "key", ["id"], how)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed_df.join(lookup_df, "key", how))
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 3 * sum(partition_sizes) / 32
    assert (
        join_salted(skewed_df.limit(0), lookup_df, "key", ["id"], how).collect() == []
    )


@pytest.mark.parametrize(("max_literals", "is_pushed"), [(200, True), (2, False)])
def test_semi_join_pushes_down_only_small_key_sets_and_returns_same_rows(
    spark, awkward_dir, configure, max_literals, is_pushed
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    sales_df = inputs.sales(spark, awkward_dir)
    slices_df = inputs.table(spark, awkward_dir, "export_slices")
    filtered_df = semi_join_with_pushdown(
        sales_df, slices_df, ASSORTMENT_KEY, max_literals
    )
    slice_keys = collect_rows(slices_df, *ASSORTMENT_KEY)
    assert_same_rows(
        collect_rows(filtered_df, *ASSORTMENT_KEY),
        [row for row in collect_rows(sales_df, *ASSORTMENT_KEY) if row in slice_keys],
    )
    assert ("In(region_seg3" in get_executed_plan(filtered_df)) == is_pushed


@pytest.mark.parametrize("within", [(), ("key",)])
def test_distributed_row_number_matches_window_row_number(spark, configure, within):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5000).selectExpr(
        "id", "IF(id % 2 = 0, NULL, id % 7) AS key", "hash(id) % 50 AS time"
    )
    expected_df = df.withColumn(
        "number", F.row_number().over(Window.partitionBy(*within).orderBy("time", "id"))
    )
    assert_same_rows(
        collect_rows(with_row_number(df, ["time", "id"], "number", within)),
        collect_rows(expected_df),
    )


def test_projections_and_filters_are_pushed_down(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(result_table.table_scan_columns(spark, sample_dir))
    assert (
        "ReadSchema: struct<idx:bigint,region_seg1:string,product_seg2:string,product_seg3:string>"
        in plan
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(kind,key\)",
        get_executed_plan(result_table.lookup_by_key(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "query", [forecasting.recent_window, forecasting.top_down_forecast]
)
def test_week_filters_are_pushed_down(spark, sample_dir, configure, monkeypatch, query):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    monkeypatch.setattr(planning, "materialize", lambda df: df)
    assert re.search(
        r"PushedFilters: \[[^\]]*In\(yearweek, \[20",
        get_executed_plan(query(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        publish_results,
        lambda raw_df, output_dir: WeeklyRun(raw_df.sparkSession, output_dir).start(
            raw_df
        ),
    ],
)
def test_jobs_scan_raw_sales_at_most_three_times(spark, awkward_dir, tmp_path, job):
    raw_df = inputs.load_raw_sales(spark, awkward_dir)
    instrumented_df, rows_read = with_read_counter(raw_df)
    job(instrumented_df, str(tmp_path))
    assert 0 < rows_read.value <= 3 * raw_df.count()


def test_saved_searches_use_one_scan_and_no_shuffle_with_broadcast_disabled(
    spark, sample_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = result_table.search_like(spark, sample_dir)
    assert (
        sum_plan_metric(result_df, "Scan", "numOutputRows")
        == inputs.table(spark, sample_dir, "plan_records").count()
    )
    assert "Exchange" not in get_executed_plan(result_df)
