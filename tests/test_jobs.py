"""Check that batch jobs are idempotent and resumable, and that they reject invalid input."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, make_change, make_df, collect_rows, run_sql
from weekloom.jobs.history import SalesHistory, SeasonalityTable
from weekloom.jobs.result_table import ResultTable
from weekloom.jobs.sales import publish_results
from weekloom.operators import records
from weekloom.operators.forecast import future_rows
from weekloom.operators.validation import select_rejected_sales
from weekloom.plans import inputs
from weekloom.schema import CHANGE_SCHEMA, RECORD_SCHEMA, REPORT_SCHEMA, SchemaError
from weekloom.sources.scratch import create_scratch_folder
from weekloom.sources.tables import read_table


def assert_matches_sql(actual_df, data_dir, query_name):
    columns, expected = run_sql(data_dir, query_name)
    assert_same_rows(collect_rows(actual_df, *columns), expected)


@pytest.fixture
def empty_table(spark, tmp_path):
    table = ResultTable(spark, str(tmp_path))
    table.create()
    return table


@pytest.fixture
def table(spark, empty_table):
    empty_table.load(
        make_df(
            spark,
            RECORD_SCHEMA,
            [{"idx": 1, "item_name": "kettle"}, {"idx": 5, "item_name": "fan"}],
        )
    )
    return empty_table


def test_create_makes_empty_table_and_fails_if_it_exists(empty_table):
    assert (empty_table.records().schema, empty_table.records().count()) == (
        RECORD_SCHEMA,
        0,
    )
    with pytest.raises(FileExistsError):
        empty_table.create()


@pytest.mark.parametrize("keys", [[1, None], [1, 2, 2]])
def test_load_rejects_null_or_duplicate_keys(spark, empty_table, keys):
    with pytest.raises(ValueError, match="filled and unique"):
        empty_table.load(make_df(spark, RECORD_SCHEMA, [{"idx": idx} for idx in keys]))
    assert empty_table.is_new()


def test_load_does_not_overwrite_existing_records(table):
    with pytest.raises(ValueError, match="already holds records"):
        table.load(table.records())


def test_append_rejects_batch_with_mismatched_column_types(spark, table):
    with pytest.raises(SchemaError, match="qty as string"):
        table.append(
            make_df(spark, CHANGE_SCHEMA, [make_change(1, "insert")]).withColumn(
                "qty", F.lit("many")
            )
        )


def test_inserts_are_appended_once_and_keys_are_never_reused(spark, table):
    first_batch = [
        make_change(2, "insert", item_name="late", minute=1),
        make_change(3, "insert", 1, item_name="early"),
    ]
    table.append(make_df(spark, CHANGE_SCHEMA, first_batch))
    table.delete(make_df(spark, CHANGE_SCHEMA, [make_change(4, "delete", 7, minute=2)]))
    table.append(
        make_df(
            spark,
            CHANGE_SCHEMA,
            [*first_batch, make_change(5, "insert", item_name="new")],
        )
    )
    assert sorted(collect_rows(table.records(), "idx", "item_name")) == [
        (1, "kettle"),
        (5, "fan"),
        (6, "early"),
        (8, "new"),
    ]


def test_late_arriving_stale_update_is_ignored(spark, table):
    table.update(
        make_df(spark, CHANGE_SCHEMA, [make_change(1, "update", 1, minute=5, qty=2.0)])
    )
    table.update(
        make_df(
            spark,
            CHANGE_SCHEMA,
            [make_change(2, "update", 1, minute=4, item_name="stale")],
        )
    )
    assert sorted(collect_rows(table.records(), "idx", "item_name", "qty")) == [
        (1, None, 2.0),
        (5, "fan", None),
    ]


def test_change_log_merge_is_idempotent(spark, table):
    changes = [
        make_change(1, "insert", item_name="new"),
        make_change(2, "update", 6, minute=1, item_name="aims at the new key"),
        make_change(3, "delete", 1),
        make_change(4, "update", 1, minute=1, item_name="too late"),
        make_change(5, "DELETE", 5),
    ]
    for batch in (changes, changes[::-1] + changes[:2]):
        table.merge(make_df(spark, CHANGE_SCHEMA, batch))
        assert sorted(collect_rows(table.records(), "idx", "item_name")) == [
            (5, "fan"),
            (6, "new"),
        ]
        assert sorted(collect_rows(table.quarantine.read(), "change_id", "reason")) == [
            (2, "unknown_key"),
            (5, "bad_op"),
        ]


def test_replaying_extended_change_log_keeps_new_record_and_does_not_quarantine_twice(
    spark, table
):
    changes = [
        make_change(1, "delete", 6),
        make_change(2, "insert", minute=1, item_name="new"),
        make_change(3, "drop", 5),
    ]
    table.merge(make_df(spark, CHANGE_SCHEMA, changes * 2))
    table.merge(
        make_df(
            spark,
            CHANGE_SCHEMA,
            [*changes, make_change(4, "update", 1, minute=2, item_name="urn")],
        )
    )
    assert sorted(collect_rows(table.records(), "idx", "item_name")) == [
        (1, "urn"),
        (5, "fan"),
        (6, "new"),
    ]
    assert sorted(collect_rows(table.quarantine.read(), "change_id", "reason")) == [
        (1, "unknown_key"),
        (3, "bad_op"),
    ]


def test_delete_applies_only_if_newer_than_insert(spark, table):
    table.merge(make_df(spark, CHANGE_SCHEMA, [make_change(1, "insert", minute=3)]))
    table.merge(
        make_df(
            spark,
            CHANGE_SCHEMA,
            [
                make_change(2, "delete", 6, minute=2),
                make_change(3, "update", 6, 9, qty=4.0),
            ],
        )
    )
    assert collect_rows(table.records().filter("idx = 6"), "qty") == [(4,)]
    table.merge(make_df(spark, CHANGE_SCHEMA, [make_change(4, "delete", 6, minute=5)]))
    assert table.records().filter("idx = 6").isEmpty()


def test_job_cleans_up_scratch_directories(spark, awkward_dir, tmp_path):
    scratch_root = Path(create_scratch_folder(spark).removeprefix("file:")).parent
    paths_before = set(scratch_root.iterdir())
    assert publish_results(
        inputs.load_raw_sales(spark, awkward_dir), str(tmp_path)
    ).count()
    assert set(scratch_root.iterdir()) == paths_before


def test_report_normalizes_database_column_names_and_types(spark):
    df = make_df(spark, REPORT_SCHEMA, [{"region_seg1": "N1"}]).withColumns(
        {"yearweek": F.lit("202007"), "iso_year": F.lit(2020).cast("decimal(38,10)")}
    )
    df = df.toDF(
        *[
            name.removeprefix("iso_").replace("_seg", "seg").upper()
            for name in df.columns
        ]
    )
    report_df = records.select_report_columns(df)
    assert (report_df.columns, collect_rows(report_df)) == (
        REPORT_SCHEMA.names,
        [("N1", *[None] * 4, 202007, 2020, *[0] * 7)],
    )
    with pytest.raises(SchemaError, match="new_fcst"):
        records.select_report_columns(df.drop("NEW_FCST"))
    with pytest.raises(SchemaError, match="colour"):
        records.extract_columns(df, ["QTY", "colour"])


def test_feed_merge_is_idempotent_across_overlapping_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    feed_df = inputs.table(spark, awkward_dir, "sellout_feed")
    for batch_df in (
        feed_df.filter("hour(sent_at) >= 3"),
        feed_df,
        feed_df.filter("hour(sent_at) < 3"),
    ):
        history = SalesHistory(spark, str(tmp_path))
        history.load(inputs.sales(spark, awkward_dir))
        history.merge(batch_df)
    assert_matches_sql(history.table.read(), awkward_dir, "sales_feed_upsert")
    assert_same_rows(
        collect_rows(history.quarantine.read()),
        collect_rows(select_rejected_sales(feed_df.distinct())),
    )


def test_refresh_rewrites_only_affected_groups_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    seasonality = SeasonalityTable(spark, str(tmp_path))
    for _ in range(2):
        seasonality.load(inputs.sales(spark, awkward_dir))
        seasonality.refresh(inputs.table(spark, awkward_dir, "sellout_feed"))
    result = seasonality.table.read()
    assert_matches_sql(result, awkward_dir, "seasonality_incremental_refresh")
    rewritten_df = spark.read.parquet(
        seasonality.table.versions.current()[-1].folder.path
    )
    assert rewritten_df.count() == result.filter("refreshed").count() < result.count()
