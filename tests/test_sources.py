import csv
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.awkward_data import ITEMS
from tests.helpers import assert_same_rows, make_df, collect_rows
from weekloom.operators.validation import select_rejected_sales, select_valid_sales
from weekloom.schema import SALES_COLUMNS, SALES_SCHEMA, SchemaError
from weekloom.sources.csv_files import CsvExport
from weekloom.sources.database import DatabaseTable
from weekloom.sources.sales import read_sales
from weekloom.sources.scratch import create_scratch_folder, scratch_scope
from weekloom.sources.tables import StoredTable, read_table

HEADER = ",".join(SALES_COLUMNS)
CSV_LINE = "N1,,G1,C1,S1,kettle,202007,2020,07, 8 "
PARSED_ROW = ("N1", None, "G1", "C1", "S1", "kettle", "202007", "2020", "07", " 8 ")


def make_key_value_df(spark, *rows):
    return make_df(spark, "key string, value int", rows)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    header = "qty;note;week;year;yearweek;productSeg3;regionSeg3;regionSeg2;productSeg2;productSeg1;regionSeg1"
    (tmp_path / "sales.csv").write_text(
        f"{header}\n 8 ;x;07;2020;202007;kettle;S1;C1;G1;;N1\n"
    )
    sales_df = read_sales(spark, str(tmp_path / "sales.csv"), delimiter=";")
    assert (sales_df.schema, collect_rows(sales_df)) == (SALES_SCHEMA, [PARSED_ROW])


@pytest.mark.parametrize("multi_line", [False, True])
def test_reads_csv_with_crlf_line_endings(spark, tmp_path, multi_line):
    (tmp_path / "sales.csv").write_bytes(f"\ufeff{HEADER}\r\n{CSV_LINE}\r\n".encode())
    assert collect_rows(
        read_sales(spark, str(tmp_path), csv=True, multi_line=multi_line)
    ) == [PARSED_ROW]


def test_catalog_table_columns_are_cast_to_sales_schema(spark):
    make_df(spark, SALES_SCHEMA, [PARSED_ROW]).withColumn(
        "yearweek", F.lit(202007)
    ).createOrReplaceTempView("typed_weeks")
    assert collect_rows(read_sales(spark, "typed_weeks")) == [PARSED_ROW]


def test_schema_error_lists_missing_sales_columns(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(
        HEADER.replace("qty", "amount").replace("region_seg2", "channel")
    )
    with pytest.raises(SchemaError, match="region_seg2, qty;"):
        read_sales(spark, str(tmp_path / "sales.csv"))


@pytest.mark.parametrize("multi_line", [False, True])
def test_csv_line_with_extra_field_is_quarantined_not_truncated(
    spark, tmp_path, multi_line
):
    malformed_line = CSV_LINE.replace(" 8 ", "1,250")
    (tmp_path / "sales.csv").write_text(f"{HEADER}\n{malformed_line}\n{CSV_LINE}\n")
    raw_df = read_sales(spark, str(tmp_path / "sales.csv"), multi_line=multi_line)
    assert collect_rows(select_valid_sales(raw_df), "qty") == [(8,)]
    ((qty, reason),) = collect_rows(select_rejected_sales(raw_df), "qty", "reason")
    assert (qty.strip(), reason) == (malformed_line, "malformed_qty")


def test_rejects_csv_files_with_mismatched_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{CSV_LINE}\n")
    (tmp_path / "b.csv").write_text(
        f"{','.join(reversed(SALES_COLUMNS))}\n{CSV_LINE}\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        collect_rows(read_sales(spark, str(tmp_path), csv=True))


def test_export_round_trips_through_spark_and_python_csv_readers(spark, tmp_path):
    texts = [
        *ITEMS,
        "lone\rreturn",
        "\\",
        '\\"',
        "text",
        "NaN",
        "\ufeffmark",
        "nul\0",
        "\t",
        "x" * 100_000,
    ]
    rows = [(text, number, number / 3e7) for number, text in enumerate(texts)]
    original_df = make_df(spark, "text string, number int, share double", rows)
    export = CsvExport(spark, str(tmp_path))
    export.replace(original_df.limit(1))
    export.replace(original_df.repartition(3), single_file=True)

    assert (
        sorted(collect_rows(export.read(original_df.schema)), key=lambda row: row[1])
        == rows
    )
    (file,) = tmp_path.glob("*.csv")
    with file.open(newline="", encoding="utf-8") as lines:
        assert sorted(row["text"] for row in csv.DictReader(lines)) == sorted(
            text or "" for text in texts
        )


def test_readers_see_only_latest_export_and_unrelated_files_are_preserved(
    spark, tmp_path
):
    def read_exported_ids():
        lines_per_file = [
            file.read_text().splitlines() for file in tmp_path.glob("*.csv")
        ]
        ids = sorted(
            int(row["id"]) for lines in lines_per_file for row in csv.DictReader(lines)
        )
        assert (
            sorted(
                int(row[0])
                for row in collect_rows(spark.read.csv(str(tmp_path), header=True))
            )
            == ids
        )
        return ids

    (tmp_path / "_notes.txt").write_text("not ours")
    export = CsvExport(spark, str(tmp_path))
    export.replace(spark.range(0, 9, numPartitions=3))
    export.replace(spark.range(20, 22, numPartitions=1))
    status = (tmp_path / "_STATUS").read_text()
    assert read_exported_ids() == [20, 21] and status.startswith("complete ")
    with pytest.raises(Exception, match="disk full"):
        export.replace(spark.range(9).selectExpr("int(raise_error('disk full')) AS id"))
    assert (
        read_exported_ids() == [20, 21] and (tmp_path / "_STATUS").read_text() == status
    )
    export.replace(spark.range(0))
    assert read_exported_ids() == []
    file_names = [f"weekloom-000000{index}.csv" for index in range(3)]
    assert {file.name for file in tmp_path.glob("[!.]*")} == {
        "_notes.txt",
        "_STATUS",
        *file_names,
    }
    assert [(tmp_path / name).read_text() for name in file_names] == ["id\n"] * 3


def test_export_does_not_overwrite_unmanaged_file_with_same_name(spark, tmp_path):
    (tmp_path / "weekloom-0000000.csv").write_text("not ours")
    with pytest.raises(FileExistsError):
        CsvExport(spark, str(tmp_path)).replace(spark.range(1))
    assert (tmp_path / "weekloom-0000000.csv").read_text() == "not ours"


def test_patch_replaces_all_rows_with_matching_keys(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), key=["key"])
    table.replace(make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4)))
    table.patch(make_key_value_df(spark, ("a", 5), (None, 6), (None, 7)))
    table.append(make_key_value_df(spark, ("a", 8), ("c", 9)))
    table.patch(make_key_value_df(spark, ("c", 10)))
    expected = [("a", 5), ("a", 8), ("b", 3), ("c", 10), (None, 6), (None, 7)]
    assert_same_rows(collect_rows(read_table(spark, str(tmp_path))), expected)


def test_labelled_patches_stay_idempotent_after_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), key=["key"], compact_every=2)
    for value in [0, 1, 2, 3, 1]:
        table.patch(
            make_key_value_df(spark, ("a", value), (str(value), value)),
            label=f"batch-{value}",
        )
    assert sorted(collect_rows(table.read())) == [
        ("0", 0),
        ("1", 1),
        ("2", 2),
        ("3", 3),
        ("a", 3),
    ]
    assert [version.kind for version in table.versions.current()] == ["full", "patch"]
    assert len(table.versions.superseded()) == 3


def test_small_patches_do_not_trigger_compaction_of_large_table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), key=["key"], compact_every=1)
    table.replace(
        spark.range(50_000).selectExpr("string(id) AS key", "hash(id) AS value")
    )
    for value in range(3):
        table.patch(make_key_value_df(spark, ("7", value)))
    assert (collect_rows(table.read("key = '7'")), table.versions.superseded()) == (
        [("7", 2)],
        [],
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(make_key_value_df(spark, ("a", 1)))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(9).selectExpr(
                "'b' AS key", "int(raise_error('disk full')) AS value"
            ),
            label="second",
        )
    assert collect_rows(table.read()) == [("a", 1)]
    table.replace(make_key_value_df(spark, ("b", 2)), label="second")
    assert collect_rows(table.read()) == [("b", 2)]


def test_pointer_file_directs_external_readers_to_latest_version(spark, tmp_path):
    for value in (1, 2):
        StoredTable(spark, str(tmp_path)).replace(
            make_key_value_df(spark, ("a", value))
        )
    assert pq.read_table(tmp_path / (tmp_path / "_LATEST").read_text().strip())[
        "value"
    ].to_pylist() == [2]


@pytest.mark.parametrize("first_rows", [[], [("a", 1), ("b", 2)]])
def test_partitioned_table_can_be_patched_and_read_without_partition_spec(
    spark, tmp_path, first_rows
):
    StoredTable(spark, str(tmp_path), partition_by=["value"]).replace(
        make_key_value_df(spark, *first_rows)
    )
    StoredTable(spark, str(tmp_path), key=["key"]).patch(
        make_key_value_df(spark, ("a", 3))
    )
    assert_same_rows(
        collect_rows(read_table(spark, str(tmp_path))), [("a", 3), *first_rows[1:]]
    )


def test_append_rejects_mismatched_schema(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(make_key_value_df(spark, ("a", 1)))
    with pytest.raises(SchemaError, match="value as double"):
        table.append(make_df(spark, "key string, value double", [("b", 0.5)]))


def test_scratch_folder_is_deleted_on_scope_exit(spark):
    unscoped_dir = Path(create_scratch_folder(spark).removeprefix("file:"))
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark).removeprefix("file:"))
        assert scoped_dir.is_dir()
    assert (unscoped_dir.exists(), scoped_dir.exists(), scoped_dir.parent) == (
        True,
        False,
        unscoped_dir.parent,
    )


@pytest.mark.parametrize("names_checkpoints", [True, False])
def test_scratch_folder_uses_checkpoint_dir_or_falls_back_to_warehouse_dir(
    spark, tmp_path, names_checkpoints
):
    conf = {"spark.sql.warehouse.dir": f"{tmp_path}/warehouse"}
    if names_checkpoints:
        conf["spark.checkpoint.dir"] = f"{tmp_path}/checkpoints"
    session = MagicMock(_jvm=spark._jvm, _jsc=spark._jsc, conf=conf)
    session.sparkContext.getCheckpointDir.return_value = None
    assert create_scratch_folder(session).startswith(
        f"{tmp_path}/{'checkpoints' if names_checkpoints else 'warehouse'}/"
    )
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_scratch_folder_on_cluster_rejects_local_warehouse_dir(spark, tmp_path):
    session = MagicMock(
        _jvm=spark._jvm,
        _jsc=spark._jsc,
        conf={"spark.sql.warehouse.dir": f"{tmp_path}/warehouse"},
    )
    session.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ValueError, match="set spark.checkpoint.dir"):
        create_scratch_folder(session)
    session.conf["spark.checkpoint.dir"] = f"{tmp_path}/mounted"
    assert create_scratch_folder(session).startswith(f"{tmp_path}/mounted/")


def test_jdbc_read_is_partitioned_by_key_range():
    session = MagicMock()
    options = session.read.format.return_value.options
    options.return_value.load.return_value.first.return_value = (3, 900)
    # The URL and password are dummy values.
    table = DatabaseTable(
        "jdbc:example://db",
        "plans",
        "idx",
        partitions=4,
        options={"password": "not-a-secret"},
    )
    table.read(session)
    assert options.call_args.kwargs == {
        "url": "jdbc:example://db",
        "dbtable": "plans",
        "password": "not-a-secret",
        "fetchsize": 10_000,
        "partitionColumn": "idx",
        "lowerBound": 3,
        "upperBound": 900,
        "numPartitions": 4,
    }
    assert "not-a-secret" not in repr(table)
