"""Tests for registering the result table in the catalog and for data skipping in key and name lookups."""

import re
import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.helpers import make_change, make_df, sum_plan_metric, collect_rows
from weekloom.jobs.result_table import ResultTable, read_records
from weekloom.operators import records
from weekloom.schema import CHANGE_SCHEMA, RECORD_SCHEMA
from weekloom.sources.tables import read_table

LARGE_ROW_COUNT = 2_000_000
LOOKUP_SCHEMA = "lookup_id long, kind string, idx long, item_name string"


@pytest.fixture
def name():
    return f"Plans_{uuid.uuid4().hex}"


@pytest.fixture
def table(spark, name, tmp_path):
    table = ResultTable.named(spark, name, f"{tmp_path}/the planners' table")
    table.create()
    table.load(
        make_df(
            spark,
            RECORD_SCHEMA,
            [{"idx": 1, "item_name": "kettle"}, {"idx": 5, "item_name": "fan"}],
        )
    )
    return table


def read_with_sql(session, name):
    return collect_rows(session.sql(f"SELECT idx, item_name FROM {name} ORDER BY idx"))


def make_change_log_df(spark, *changes):
    return make_df(spark, CHANGE_SCHEMA, changes)


def test_sql_returns_current_records_after_writes_by_name_or_path(spark, name, table):
    reader_session = spark.newSession()
    assert reader_session.table(name).schema == RECORD_SCHEMA and read_with_sql(
        reader_session, name
    ) == [(1, "kettle"), (5, "fan")]
    table.append(make_change_log_df(spark, make_change(1, "insert", item_name="urn")))
    assert read_with_sql(reader_session, name) == [
        (1, "kettle"),
        (5, "fan"),
        (6, "urn"),
    ]
    ResultTable.open(spark, name).update(
        make_change_log_df(
            spark, make_change(2, "update", 6, minute=1), make_change(3, "update", 1)
        )
    )
    assert read_with_sql(reader_session, name) == [(1, None), (5, "fan"), (6, None)]
    table_by_path = ResultTable(spark, table.folder.path)
    table_by_path.merge(
        make_change_log_df(
            spark,
            make_change(4, "delete", 1),
            make_change(5, "update", 6, minute=2, item_name="x"),
        )
    )
    assert read_with_sql(reader_session, name) == [(5, "fan"), (6, "x")]


def test_resolves_table_from_warehouse_when_catalog_is_empty(spark, name):
    table = ResultTable.open(spark, name)
    table.create()
    assert read_with_sql(spark, name) == []
    table = ResultTable.open(spark, name)
    table.load(make_df(spark, RECORD_SCHEMA, [{"idx": 1}, {"idx": 2}]))
    table.delete(make_change_log_df(spark, make_change(1, "delete", 1)))
    spark.sql(
        f"DROP TABLE {re.search('weekloom_files_[0-9a-f]+', table.table.query())[0]}"
    )
    spark.sql(f"DROP VIEW {name}")

    assert collect_rows(read_records(spark, name), "idx") == [(2,)]
    ResultTable.named(spark, name)
    assert read_with_sql(spark, name) == [(2, None)]


def test_rejects_conflicting_or_invalid_table_names(spark, name, table, tmp_path):
    spark.sql(f"CREATE VIEW other_{name} AS SELECT 7 AS idx")
    for existing_name in (name, f"other_{name}"):
        with pytest.raises(FileExistsError, match="belongs to another table"):
            ResultTable.named(spark, existing_name, f"{tmp_path}/second")
    with pytest.raises(FileExistsError):
        ResultTable.open(spark, name).create()
    with pytest.raises(ValueError, match="a table name is"):
        ResultTable.named(spark, "plans; DROP TABLE x")
    assert collect_rows(read_records(spark, f"other_{name}")) == [(7,)]


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Load a large table with two records per item name, unsorted by name, then rename 10% and delete one record."""

    def align_to_schema(df, schema):
        return make_df(spark, schema, []).unionByName(df, allowMissingColumns=True)

    table = ResultTable.named(
        spark, "large_plans", str(tmp_path_factory.mktemp("large"))
    )
    table.create()
    table.load(
        align_to_schema(
            spark.range(LARGE_ROW_COUNT).selectExpr(
                "id AS idx", "hex(hash(id div 2)) item_name"
            ),
            RECORD_SCHEMA,
        )
    )
    update_exprs = [
        "id AS change_id",
        "localtimestamp() changed_at",
        "'update' op",
        "id AS idx",
        "hex(hash(-id)) item_name",
    ]
    table.update(
        align_to_schema(
            spark.range(10, LARGE_ROW_COUNT, 10).selectExpr(update_exprs), CHANGE_SCHEMA
        )
    )
    table.delete(make_change_log_df(spark, make_change(-1, "delete", 777)))
    return table


def test_key_lookup_skips_parquet_pages(spark, large):
    keys = [3, 777, 500_010, 1_999_999, LARGE_ROW_COUNT, None]
    lookups_df = make_df(spark, LOOKUP_SCHEMA, [(0, "key", key, None) for key in keys])
    result_df = records.lookup_by_key(read_records(spark, "large_plans"), lookups_df)
    sql_df = spark.sql(
        "SELECT * FROM large_plans WHERE idx IN (3, 777, 500010, 1999999, 2000000)"
    )
    for df in (result_df.filter("found"), sql_df):
        assert sum_plan_metric(df, "Scan", "numOutputRows") < LARGE_ROW_COUNT / 100
        assert sorted(collect_rows(df, "idx")) == [(3,), (500_010,), (1_999_999,)]


def test_lookup_of_more_than_ten_keys_skips_more_pages_than_single_in_filter(
    spark, large
):
    keys = range(1, LARGE_ROW_COUNT, LARGE_ROW_COUNT // 20)
    result_df = large.look_up(
        make_df(spark, LOOKUP_SCHEMA, [(key, "key", key, None) for key in keys])
    )
    in_filter_df = large.records().filter(F.col("idx").isin(*keys))
    lookup_rows_scanned, in_filter_rows_scanned = (
        sum_plan_metric(df, "Scan", "numOutputRows") for df in (result_df, in_filter_df)
    )
    assert (
        lookup_rows_scanned < LARGE_ROW_COUNT / 30
        and lookup_rows_scanned < in_filter_rows_scanned / 5
    )
    assert sorted(collect_rows(result_df, "lookup_id", "idx")) == [
        (key, key) for key in keys
    ]


@pytest.mark.parametrize("size", [0, 10, 11, 200, 201, 2000, 2001])
def test_key_lookup_returns_complete_results_for_any_key_count(spark, large, size):
    lookups_df = spark.range(size).selectExpr(
        "id AS lookup_id", "'key' AS kind", "id * 777 AS idx"
    )
    result_df = records.lookup_by_key(large.records(), lookups_df)
    assert sorted(collect_rows(result_df, "idx", "found")) == [
        (i * 777, i != 1) for i in range(size)
    ]


def test_name_lookup_skips_row_groups(spark, large):
    item_names = [
        *spark.sql(
            "SELECT hex(hash(388L)), hex(hash(400000L)), hex(hash(-30L))"
        ).first(),
        "8 is no hash",
    ]
    lookups_df = make_df(
        spark, LOOKUP_SCHEMA, [(0, "name", None, name) for name in [*item_names, None]]
    )
    all_versions_df = large.table.every_state().filter(
        F.col("item_name").isin(item_names)
    )
    result_df = records.lookup_by_name(
        read_records(spark, "large_plans", lookups_df), lookups_df
    )
    in_filter_df = spark.table("large_plans").filter(
        F.col("item_name").isin(item_names)
    )
    assert (
        sum(
            sum_plan_metric(df, "Scan", "numOutputRows")
            for df in (all_versions_df, result_df)
        )
        < LARGE_ROW_COUNT / 8
    )
    assert sum_plan_metric(in_filter_df, "Scan", "numOutputRows") < LARGE_ROW_COUNT / 4
    assert (
        sorted(collect_rows(result_df, "idx"))
        == sorted(collect_rows(in_filter_df, "idx"))
        == [(30,), (776,), (800_001,)]
    )

    parquet_glob = f"{large.table.current_versions()[0].folder.path}/*.parquet"
    bloom_filter_query = "SELECT DISTINCT path_in_schema FROM parquet_metadata(?) WHERE bloom_filter_offset IS NOT NULL"
    assert sorted(duckdb.execute(bloom_filter_query, [parquet_glob]).fetchall()) == [
        ("idx",),
        ("item_name",),
    ]
