"""Scalability tests on synthetic data: broadcast size, shuffle volume and rows per task stay small as tables grow."""

import pytest

from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    sum_plan_metric,
    collect_rows,
)
from weekloom.jobs.history import SalesHistory
from weekloom.jobs.result_table import ResultTable
from weekloom.jobs.sales import export_seasonality
from weekloom.operators.lifecycle import estimate_stockout_losses
from weekloom.operators.partitioning import sort_in_runs
from weekloom.operators.profiles import deseasonalize
from weekloom.operators.reconciliation import compare_plan_to_sales
from weekloom.operators.records import answer_requests, lookup_as_map
from weekloom.operators.repair import repair_sales
from weekloom.operators.sieve import KeyBloomFilter
from weekloom.plans import loading
from weekloom.schema import GROUP_KEY, ITEM_WEEK_KEY, RECORD_SCHEMA, SERIES_KEY
from weekloom.sources.csv_files import export
from weekloom.sources.scratch import materialize
from weekloom.sources.tables import StoredTable, read_table
from weekloom.streaming.forecast import _aggregate_cell_totals


def make_records_df(spark, count):
    field_exprs = [
        f"CAST(id % 1000 AS {field.dataType.simpleString()}) AS {field.name}"
        for field in RECORD_SCHEMA[1:]
    ]
    return spark.range(count).selectExpr("id AS idx", *field_exprs)


def test_lookup_as_map_does_not_broadcast_records_above_threshold(
    spark, tmp_path, configure
):
    make_records_df(spark, 5000).write.parquet(str(tmp_path / "records"))
    size_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    configure({"spark.sql.autoBroadcastJoinThreshold": str(size_bytes // 2)})
    lookups = materialize(
        spark.range(3000).selectExpr(
            "id AS lookup_id", "'key' AS kind", "id * 2 AS idx"
        )
    )
    result = lookup_as_map(spark.read.parquet(str(tmp_path / "records")), lookups)
    assert "BroadcastExchange" not in get_executed_plan(result)
    assert sorted(collect_rows(result, "idx", "entry_count")) == [
        (idx, 16 * (idx < 5000)) for idx in range(0, 6000, 2)
    ]


SALES_ROW_COUNT = 15_000
# Matches one row in 49, covering every week and too many sites for predicate pushdown to prune the scan.
IS_CORRECTED = "qty % 49 = 0"


@pytest.fixture
def sales(spark, configure):
    """Return 50 weeks of sales for 300 sites with a unique quantity per row, and disable automatic broadcast joins."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    segment_exprs = (
        "'N1'",
        "string(NULL)",
        "'G1'",
        "'C1'",
        "string(nullif(id div 50, 0))",
        "'kettle'",
    )
    df = spark.range(SALES_ROW_COUNT, numPartitions=2).selectExpr(
        *segment_exprs, "int(202001 + id % 50)", "double(id)"
    )
    return df.toDF(*SERIES_KEY, "yearweek", "qty")


def make_corrections_df(sales):
    payload_exprs = (
        "string(yearweek) AS yearweek",
        "'' AS iso_year",
        "'' AS iso_week",
        "'-1' AS qty",
    )
    metadata_exprs = (
        "bigint(qty) AS message_id",
        "TIMESTAMP_NTZ '2021-01-04 09:00:00' AS sent_at",
    )
    return sales.filter(IS_CORRECTED).selectExpr(
        *metadata_exprs, *SERIES_KEY, *payload_exprs
    )


def apply_corrections(sales):
    return sales.selectExpr(
        *SERIES_KEY, "yearweek", f"IF({IS_CORRECTED}, -1D, qty) AS qty"
    )


@pytest.fixture
def history(spark, sales, tmp_path):
    history = SalesHistory(spark, str(tmp_path))
    history.load(sales)
    history.merge(make_corrections_df(sales))
    return history


def count_shuffled_rows(df):
    return sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


@pytest.mark.parametrize("count", [0, 1000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, count):
    df = spark.range(20_000).selectExpr(
        "nullif(id, 3) AS number", "string(nullif(id % 5, 3)) AS text", "id"
    )
    keys_df = df.filter(f"id < {count}").selectExpr("int(number) AS number", "text")
    bloom_filter = KeyBloomFilter(keys_df, ["number", "text"], df.schema)
    candidates = collect_rows(bloom_filter.candidates(df))
    non_candidates = collect_rows(bloom_filter.others(df))
    assert_same_rows(candidates + non_candidates, collect_rows(df))
    assert (
        min(row[2] for row in non_candidates) >= count and len(candidates) <= 2 * count
    )


def test_batch_spanning_all_weeks_and_sites_shuffles_few_history_rows(sales, history):
    affected_df = history.touched_by(sales.filter(IS_CORRECTED), ITEM_WEEK_KEY).select(
        sales.columns
    )
    assert count_shuffled_rows(affected_df) < SALES_ROW_COUNT / 4
    assert_same_rows(
        collect_rows(affected_df),
        collect_rows(apply_corrections(sales).filter("qty = -1")),
    )


def test_plan_comparison_ignores_unrequested_item_weeks(sales):
    df = sales.selectExpr("*", "qty AS new_fcst", "1L AS message_id")
    result = compare_plan_to_sales(
        sales.filter("qty = 7").select(*ITEM_WEEK_KEY), df, df
    )
    assert collect_rows(result, "planned_qty", "actual_qty", "status") == [
        (7.0, 7.0, "met")
    ]


def test_large_partition_is_sorted_in_bounded_runs(spark):
    df = spark.range(45_000, numPartitions=1).selectExpr("-id AS number")
    runs = [
        range(1 - min(offset + 20_000, 45_000), 1 - offset)
        for offset in (0, 20_000, 40_000)
    ]
    assert collect_rows(sort_in_runs(df, ["number"], run_bytes=150_000)) == [
        (number,) for run in runs for number in run
    ]
    assert collect_rows(sort_in_runs(df.filter("number > 0"), ["number"])) == []


def count_rows_per_file(directory):
    return sorted(
        file.read_bytes().count(b"\n") - 1 for file in directory.glob("*.csv")
    )


@pytest.mark.parametrize(
    ("single_file", "expected"), [(False, [10_000, 250_000]), (True, [260_000])]
)
def test_export_splits_large_partition_unless_single_file_is_set(
    spark, tmp_path, single_file, expected
):
    exported_df = export(
        spark.range(260_000, numPartitions=1), str(tmp_path / "export"), single_file
    )
    assert count_rows_per_file(tmp_path / "export") == expected
    assert exported_df.distinct().count() == 260_000


def test_groups_are_selected_and_replaced_without_shuffling_their_rows(
    spark, sales, tmp_path
):
    history = SalesHistory(spark, str(tmp_path))
    table = StoredTable(spark, str(tmp_path / "groups"), key=GROUP_KEY)
    history.load(sales)
    table.replace(sales)
    affected_df = history.touched_by(
        sales.filter(f"{IS_CORRECTED} AND qty < 10000"), GROUP_KEY
    )
    assert count_shuffled_rows(affected_df) == 0
    table.patch(apply_corrections(affected_df).coalesce(1))
    table.append(sales.filter("qty = 1"))
    assert count_shuffled_rows(table.read()) < SALES_ROW_COUNT / 10
    expected = apply_corrections(sales.filter("qty < 10000")).union(
        sales.filter("qty >= 10000 OR qty = 1")
    )
    assert_same_rows(collect_rows(table.read()), collect_rows(expected))


def make_raw_partition(spark):
    """Return 260,000 raw sales rows in a single partition."""
    week_exprs = (
        "string(202001 + id % 50) AS yearweek",
        "'' AS iso_year",
        "'' AS iso_week",
    )
    return spark.range(260_000, numPartitions=1).selectExpr(
        *[f"'x' AS {name}" for name in SERIES_KEY], *week_exprs, "'2' AS qty"
    )


def count_rows_per_task(df):
    counts_df = df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    return sorted(row["count"] for row in counts_df.collect())


def test_single_partition_seasonality_export_is_read_back_by_multiple_tasks(
    spark, tmp_path
):
    assert count_rows_per_task(
        export_seasonality(make_raw_partition(spark), str(tmp_path))
    ) == [10_000, 250_000]


def test_corrected_history_is_read_without_shuffling_unchanged_rows(
    spark, sales, history
):
    for df in (
        history.sales(),
        read_table(spark, history.table.path).select(sales.columns),
    ):
        assert count_shuffled_rows(df) < SALES_ROW_COUNT / 4
        assert_same_rows(collect_rows(df), collect_rows(apply_corrections(sales)))


def test_repair_shuffles_only_weeks_with_duplicate_rows(sales):
    duplicates = {1: "1, 1", 52: "5, 6", 103: "5, 5, 6", 104: "2, 2", 155: "1, 2, 3, 4"}
    when_clauses = " ".join(
        f"WHEN {qty} THEN array({values})" for qty, values in duplicates.items()
    )
    week_exprs = "string(yearweek) AS yearweek", "'' AS iso_year", "'' AS iso_week"
    raw_df = sales.selectExpr(
        *SERIES_KEY,
        *week_exprs,
        f"explode(CAST(CASE qty {when_clauses} ELSE array(qty) END AS array<string>)) qty",
    )
    history_df = repair_sales(raw_df).history.select(
        "qty", "source_rows", "has_conflict"
    )
    assert count_shuffled_rows(history_df) < SALES_ROW_COUNT / 4
    merged = [
        (1.0, 2, False),
        (11.0, 2, True),
        (11.0, 3, True),
        (2.0, 2, False),
        (10.0, 4, True),
    ]
    assert_same_rows(
        collect_rows(history_df),
        merged
        + [
            (float(qty), 1, False)
            for qty in range(SALES_ROW_COUNT)
            if qty not in duplicates
        ],
    )


def test_stockouts_are_detected_without_shuffling_weekly_rows(sales):
    single_site_key = (
        *SERIES_KEY[:4],
        "'S1' AS region_seg3",
        "region_seg3 AS product_seg3",
    )
    items_df = sales.selectExpr(*single_site_key, "yearweek", "3D AS qty", "qty AS id")
    losses_df = estimate_stockout_losses(
        items_df.filter("id NOT BETWEEN 20 AND 25 AND id NOT BETWEEN 53 AND 60").drop(
            "id"
        )
    )
    assert count_shuffled_rows(losses_df) < SALES_ROW_COUNT / 10
    actual = collect_rows(
        losses_df,
        "product_seg3",
        "from_yearweek",
        "weeks_missing",
        "weeks_lost",
        "lost_qty",
    )
    assert actual == [(None, 202021, 6, 6, 18.0)]


def test_cell_totals_collect_distinct_years_without_sorting_rows(sales):
    week_expr = (
        "explode(array(190007, 201907, 201907, 202007, 202307, 209907)) AS yearweek"
    )
    cells = _aggregate_cell_totals(
        sales.filter("qty = 2").selectExpr(
            *SERIES_KEY, week_expr, "qty", "1 AS rows", "0D AS took_out"
        )
    )
    assert "ObjectHashAggregate" not in get_executed_plan(
        cells
    ) and "Sort" not in get_executed_plan(cells)
    assert collect_rows(cells, "iso_week", "size", "qty_sum", "years") == [
        (7, 6, 12.0, [1900, 2019, 2020, 2023, 2099])
    ]


RECORD_COUNT = 2_250_000


@pytest.fixture(scope="module")
def large_table(spark, tmp_path_factory):
    table = ResultTable(spark, str(tmp_path_factory.mktemp("large")))
    table.create()
    table.load(
        spark.range(RECORD_COUNT).selectExpr(
            "id AS idx", *[f"NULL AS {name}" for name in RECORD_SCHEMA.names[1:]]
        )
    )
    return table


def test_request_parallelism_scales_with_table_size(spark, large_table, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookups = spark.range(3000).selectExpr(
        "id AS lookup_id", "'key' AS kind", "id * 700 AS idx", "'' AS item_name"
    )
    searches = make_df(
        spark,
        "search_id bigint, field_name string, search_text string, is_literal boolean",
        [],
    )
    partition_sizes = count_rows_per_task(
        answer_requests(large_table.audited_records(), lookups, searches)
    )
    assert (
        sum(partition_sizes) == 3000 and len(partition_sizes) >= RECORD_COUNT / 250_000
    )


def test_deseasonalize_uses_shuffled_hash_join_when_profiles_are_too_large_to_broadcast(
    sales, configure
):
    configure({"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0"})
    result = deseasonalize(sales).select("qty", "adjusted_qty")
    assert all(
        adjusted == pytest.approx(qty // 50 * 50 + 24.5)
        for qty, adjusted in collect_rows(result)
        if qty
    )
    assert "ShuffledHashJoin" in get_executed_plan(
        result
    ) and "Sort" not in get_executed_plan(result)


def test_csv_scan_splits_single_partition_input_across_tasks(spark, tmp_path):
    make_raw_partition(spark).write.parquet(str(tmp_path / "weekly_sellout.parquet"))
    assert count_rows_per_task(loading.csv_scan(spark, str(tmp_path))) == [
        10_000,
        250_000,
    ]
