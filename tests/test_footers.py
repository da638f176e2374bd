"""Check that a stored table's latest week is read from Parquet footer statistics without changing forecasts."""

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    make_sale,
    make_sales_df,
)
from weekloom.functions.weeks import FIRST_YEARWEEK
from weekloom.jobs.sales import forecast_typed_sales, write_clean_sales, write_forecast
from weekloom.plans import inputs
from weekloom.schema import SERIES_KEY, SERIES_WEEK_KEY
from weekloom.sources.footers import read_latest_week, read_week_range
from weekloom.sources.sales import TypedSalesTable
from weekloom.sources.tables import StoredTable, read_table


def test_week_range_uses_aggregate_pushdown_without_reading_rows(spark, tmp_path):
    typed_table = TypedSalesTable(spark, str(tmp_path))
    typed_table.replace(
        make_sales_df(
            spark, [make_sale(week, 1.0) for week in (201907, 202053, 201501)]
        ).repartition(2)
    )
    original_conf = spark.conf.getAll
    assert "PushedAggregation: [MIN(yearweek), MAX(yearweek)]" in get_executed_plan(
        read_week_range(typed_table.table)
    )

    # Corrupt the data pages so that only the footers remain readable.
    for file in tmp_path.glob("*/*.parquet"):
        content = file.read_bytes()
        footer_size = pq.read_metadata(file).serialized_size + 8
        file.write_bytes(
            content[:4]
            + b"x" * (len(content) - footer_size - 4)
            + content[-footer_size:]
        )
        file.with_name(f".{file.name}.crc").unlink()
    assert (
        collect_rows(read_week_range(typed_table.table)),
        typed_table.latest_week(),
    ) == ([(201501, 202053)], 202053)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        collect_rows(typed_table.sales())
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("key", "latest"), [(SERIES_WEEK_KEY, 202010), (SERIES_KEY, 202003)]
)
def test_latest_week_includes_patches_and_ignores_superseded_rows(
    spark, tmp_path, key, latest
):
    table = StoredTable(spark, str(tmp_path), key, partition_by=["qty"])
    table.replace(make_sales_df(spark, []))
    assert read_latest_week(table) == FIRST_YEARWEEK
    table.replace(
        make_sales_df(spark, [make_sale(202010, 1.0), make_sale(202001, 2.0, "fan")])
    )
    table.patch(make_sales_df(spark, [make_sale(202003, 1.0)]))
    assert read_latest_week(table) == latest
    table.patch(make_sales_df(spark, [make_sale(202011, 1.0, "urn")]))
    assert read_latest_week(table) == 202011


def test_typed_table_exists_only_when_all_rows_were_validated(spark, tmp_path):
    typed_table = TypedSalesTable(spark, str(tmp_path))
    sales_df = make_sales_df(spark, [make_sale(202001, 1.0)])
    assert not typed_table.exists()
    typed_table.replace(sales_df)
    assert typed_table.exists()
    typed_table.table.append(make_sales_df(spark, [make_sale(202099, 1.0)]))
    assert not typed_table.exists()


def test_forecast_from_typed_table_matches_forecast_from_raw_sales(
    spark, awkward_dir, tmp_path
):
    raw_df = inputs.load_raw_sales(spark, awkward_dir)
    expected = collect_rows(
        write_forecast(raw_df, f"{tmp_path}/out", recent_weeks=3, horizon=2)
    )
    write_clean_sales(raw_df, f"{tmp_path}/clean")
    forecast_df = forecast_typed_sales(
        TypedSalesTable(spark, f"{tmp_path}/clean/sales"), f"{tmp_path}/out", 3, 2
    )
    assert_same_rows(collect_rows(forecast_df), expected)
    assert expected and read_table(spark, f"{tmp_path}/out/quarantine").isEmpty()
