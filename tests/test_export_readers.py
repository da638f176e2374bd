"""Tests for external readers of the result table: export snapshots, incremental changes and plain SQL views."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.helpers import make_change, make_df, collect_rows
from weekloom.jobs.result_table import ResultTable
from weekloom.schema import RECORD_SCHEMA
from weekloom.sources import csv_files
from weekloom.sources.csv_files import CsvExport, IncompleteExportError
from weekloom.sources.scratch import materialize
from weekloom.sources.tables import read_table

RECORDS = [
    {"idx": 1, "item_name": ' a "tea"\nurn, ', "qty": float("nan")},
    {"idx": 2, "item_name": "", "qty": 0.1 + 0.2},
    {"idx": 3, "item_name": "kettle", "qty": 3.0},
    {"idx": 4},
    {"idx": 5, "item_name": "mug", "fcst": float("-inf")},
]
CHANGES = [
    make_change(1, "update", 2, qty=0.3),
    make_change(2, "update", 3, item_name="pot"),
    make_change(3, "update", 3, minute=1, item_name="kettle", qty=3.0),
    make_change(4, "delete", 4),
    make_change(5, "insert"),
]


@pytest.fixture
def plans(spark, tmp_path):
    table = ResultTable(spark, f"{tmp_path}/plans")
    table.create()
    table.load(make_df(spark, RECORD_SCHEMA, RECORDS))
    return table


@pytest.fixture
def export(spark, tmp_path):
    csv_export = CsvExport(spark, f"{tmp_path}/export")
    csv_export.replace(spark.range(12, numPartitions=2), label="monday")
    return csv_export


@pytest.fixture
def while_reading(monkeypatch):
    """Patch `materialize` with one stub per call, run after a snapshot's files are listed but before they are opened."""

    def patch_materialize(*stubs):
        remaining_stubs = iter(stubs)
        monkeypatch.setattr(
            csv_files, "materialize", lambda df: next(remaining_stubs, materialize)(df)
        )

    return patch_materialize


def ids(df):
    return sorted(value for (value,) in collect_rows(df))


@pytest.mark.parametrize(
    "single_file",
    [False, True],
    ids=["listed files are too few", "a listed file is gone"],
)
def test_snapshot_returns_complete_new_export_after_concurrent_replace(
    spark, export, while_reading, single_file
):
    new_df = spark.range(100, 112, numPartitions=4)

    def replace_then_materialize(df):
        export.replace(new_df, single_file)
        return materialize(df)

    while_reading(replace_then_materialize)
    snapshot = export.snapshot(new_df.schema)
    export.replace(spark.range(3))
    assert ids(snapshot) == ids(new_df)


def test_snapshot_detects_concurrent_replace_when_label_and_sizes_are_restored(
    spark, export, while_reading
):
    original_df = spark.range(12, numPartitions=2)

    def replace_then_restore(df):
        export.replace(spark.range(100, 112, numPartitions=2), label="tuesday")
        materialized_df = materialize(df)
        export.replace(original_df, label="monday")
        return materialized_df

    while_reading(replace_then_restore, replace_then_restore)
    with pytest.raises(IncompleteExportError, match="each of 1 attempts"):
        export.snapshot(original_df.schema, attempts=1)
    assert ids(export.snapshot(original_df.schema)) == ids(original_df)


def test_snapshot_propagates_missing_export_and_parse_errors(spark, export, tmp_path):
    with pytest.raises(IncompleteExportError, match="no complete export"):
        CsvExport(spark, f"{tmp_path}/nowhere").snapshot(RECORD_SCHEMA)
    export.replace(make_df(spark, "id string", [("no number",)]))
    with pytest.raises((PySparkException, Py4JJavaError)):
        export.snapshot(spark.range(0).schema)
