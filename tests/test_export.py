"""Tests for atomic CSV export: after a failure, readers see one run's rows or an error, and a retry completes it."""

import csv
from itertools import count

import pytest
from pyspark.errors import AnalysisException

from tests.helpers import assert_same_rows, make_change, make_df, collect_rows
from weekloom.jobs.result_table import ResultTable
from weekloom.schema import CHANGE_SCHEMA, RECORD_SCHEMA
from weekloom.sources import csv_files
from weekloom.sources.csv_files import CsvExport, IncompleteExportError, read_plain_csv
from weekloom.sources.folders import Folder

OLD, NEW = list(range(12)), list(range(100, 112))


def make_range_df(spark, values, n_partitions):
    return spark.range(values[0], values[-1] + 1, numPartitions=n_partitions)


def read_with_all_readers(spark, export_dir):
    """Check that the csv module, Spark and CsvExport read the same IDs and return them, or None if there is no export."""
    schema = spark.range(0).schema
    if not export_dir.exists():
        with pytest.raises(IncompleteExportError):
            CsvExport(spark, str(export_dir)).read(schema)
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            read_plain_csv(spark, str(export_dir), schema)
        return None
    lines_per_file = [
        file.read_text().splitlines() for file in export_dir.rglob("*.csv")
    ]
    csv_ids = sorted(
        int(row["id"]) for lines in lines_per_file for row in csv.DictReader(lines)
    )
    combined_df = read_plain_csv(spark, str(export_dir), schema).union(
        CsvExport(spark, str(export_dir)).read(schema)
    )
    assert sorted(value for (value,) in collect_rows(combined_df)) == sorted(
        csv_ids * 2
    )
    return csv_ids


@pytest.fixture
def stop_at(monkeypatch):
    """Return a function that simulates a crash by failing every rename after the next n. Pass None to reset."""
    original_move_to = Folder.move_to
    monkeypatch.setattr(csv_files, "_MOVES_AT_ONCE", 1)

    def inject_failure(step):
        call_counter = count()

        def move_or_fail(*args, **kwargs):
            if next(call_counter) >= step:
                raise OSError("connection lost")
            original_move_to(*args, **kwargs)

        monkeypatch.setattr(
            Folder, "move_to", original_move_to if step is None else move_or_fail
        )

    return inject_failure


@pytest.mark.parametrize(("old_files", "new_files"), [(3, 1), (2, 3)])
def test_export_is_atomic_and_recovers_from_failure_at_any_step(
    spark, tmp_path, stop_at, old_files, new_files
):
    reads_after_failure = []
    for step in count():
        export_dir = tmp_path / str(step) / "export"

        def run_export(values, n_files):
            CsvExport(spark, str(export_dir)).replace(
                make_range_df(spark, values, max(n_files, 2)),
                n_files == 1,
                str(values[0]),
            )

        run_export(OLD, old_files)
        (export_dir / "_notes.txt").write_text("not ours")
        stop_at(step)
        try:
            run_export(NEW, new_files)
            break
        except OSError:
            reads_after_failure.append(read_with_all_readers(spark, export_dir))
        stop_at(None)
        run_export(NEW, new_files)
        assert (
            read_with_all_readers(spark, export_dir) == NEW
            and len(list(export_dir.glob("*.csv"))) == new_files
        )
        assert (export_dir / "_notes.txt").read_text() == "not ours"
    # The previous export stays readable during staging and is unavailable only during the switch.
    assert reads_after_failure == [OLD] * (new_files + 2) + [None] * (
        max(old_files, new_files) + 2
    )


def test_interrupted_retries_make_progress_without_recomputing(
    spark, tmp_path, stop_at
):
    export = CsvExport(spark, f"{tmp_path}/export")
    export.replace(make_range_df(spark, OLD, 3))
    export.stage(make_range_df(spark, NEW, 2), label="new")
    failing_df = spark.range(1).selectExpr(
        "bigint(raise_error('computed again')) AS id"
    )
    for _ in range(5):
        stop_at(1)
        with pytest.raises(OSError, match="connection lost"):
            export.replace(failing_df, label="new")
    stop_at(1)
    export.replace(failing_df, label="new")
    assert read_with_all_readers(spark, tmp_path / "export") == NEW


def test_partially_staged_files_are_excluded_from_later_export(
    spark, tmp_path, stop_at
):
    export = CsvExport(spark, f"{tmp_path}/export")
    stop_at(3)
    with pytest.raises(OSError):
        export.replace(make_range_df(spark, OLD, 3))
    stop_at(None)
    assert read_with_all_readers(spark, tmp_path / "export") is None
    export.replace(make_range_df(spark, NEW, 1))
    assert read_with_all_readers(spark, tmp_path / "export") == NEW


def test_superseded_exports_do_not_accumulate(spark, tmp_path):
    export = CsvExport(spark, f"{tmp_path}/an export")
    listings = []
    for n_files in (3, 1, 2):
        export.replace(make_range_df(spark, OLD, 4))
        export.replace(make_range_df(spark, NEW, n_files))
        listings.append(set(tmp_path.rglob("*")))
    assert (
        listings[0] == listings[1] == listings[2]
        and read_with_all_readers(spark, tmp_path / "an export") == NEW
    )
    assert len(list(tmp_path.rglob("*.csv"))) == 4 and export.leftovers() == []


def test_single_file_export_archives_surplus_files_without_overwriting_them(
    spark, tmp_path
):
    export = CsvExport(spark, f"{tmp_path}/an export")
    for values in (OLD, NEW):
        export.replace(make_range_df(spark, values, 4))
        for _ in range(2):
            export.replace(spark.range(1), single_file=True)
    assert (
        read_with_all_readers(spark, tmp_path / "an export") == [0]
        and len(list(tmp_path.glob("an export/*.csv"))) == 1
    )
    assert export.leftovers() == [f"file:{tmp_path}/_an export.export/surplus"]
    surplus_lines = [
        file.read_text().split()[1:]
        for file in tmp_path.glob("_an export.export/surplus/*/*.csv")
    ]
    assert (
        sorted(int(line) for lines in surplus_lines for line in lines)
        == OLD[3:] + NEW[3:]
    )


def test_tampered_export_is_rejected_on_read_and_rewritten(spark, tmp_path):
    export = CsvExport(spark, f"{tmp_path}/export")
    df = make_range_df(spark, OLD, 2)
    export.replace(df, label="same")
    export.folder.put("weekloom-0000001.csv", "id\n")
    with pytest.raises(IncompleteExportError):
        export.read(df.schema)
    export.replace(df, label="same")
    assert read_with_all_readers(spark, tmp_path / "export") == OLD


def test_does_not_overwrite_unrelated_file_or_directory(spark, tmp_path, stop_at):
    (tmp_path / "file.csv").write_text("not ours")
    with pytest.raises(FileExistsError, match="is a file"):
        CsvExport(spark, f"{tmp_path}/file.csv").replace(spark.range(1))

    export = CsvExport(spark, f"{tmp_path}/export")
    export.stage(spark.range(1))
    stop_at(1)
    with pytest.raises(OSError):
        export.switch()
    stop_at(None)
    (tmp_path / "export").mkdir()
    with pytest.raises(FileExistsError, match="made anew"):
        export.switch()


def test_result_table_export_round_trips_and_reflects_changes(spark, tmp_path):
    item_names = [
        None,
        "",
        " pad ",
        'a,"b"',
        "back\\slash\\",
        "two\nlines\r\nthree\r",
        "e\u0301",
        "#x",
        "x" * 50_000,
    ]
    quantities = [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        -0.0,
        1e-300,
        0.1 + 0.2,
        1e22,
        3.0,
    ]
    records = [
        {"idx": idx, "item_name": name, "qty": qty}
        for idx, (name, qty) in enumerate(zip(item_names, quantities))
    ]
    table = ResultTable(spark, f"{tmp_path}/plans")
    export_dir = tmp_path / "export"
    table.create()
    table.load(make_df(spark, RECORD_SCHEMA, records))

    def read_exported_rows():
        return collect_rows(
            read_plain_csv(spark, str(export_dir), RECORD_SCHEMA),
            "idx",
            "item_name",
            "qty",
        )

    table.export(str(export_dir))
    expected = [
        (record["idx"], record["item_name"] or None, record["qty"])
        for record in records
    ]
    mtimes = {file: file.stat().st_mtime_ns for file in export_dir.glob("*.csv")}
    table.export(str(export_dir))
    assert_same_rows(read_exported_rows(), expected)
    assert len(mtimes) > 1 and mtimes == {
        file: file.stat().st_mtime_ns for file in export_dir.glob("*.csv")
    }

    table.delete(make_df(spark, CHANGE_SCHEMA, [make_change(1, "delete", 0)]))
    for single_file in (False, True):
        table.export(str(export_dir), single_file)
        assert_same_rows(read_exported_rows(), expected[1:])
    assert len(list(export_dir.glob("*.csv"))) == 1
