"""Batch jobs on raw sales. Each writes invalid rows to ``<output>/quarantine`` and returns its output read from storage."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from weekloom.functions.weeks import year_and_week
from weekloom.operators.calendars import latest_week
from weekloom.operators.forecast import ForecastWeeks, seasonal_forecast
from weekloom.operators.gaps import fill_gaps
from weekloom.operators.profiles import profiles_for_slices
from weekloom.operators.publishing import build_result_rows
from weekloom.operators.repair import repair_sales
from weekloom.operators.statistics import fill_and_index
from weekloom.operators.validation import (
    select_rejected_sales,
    select_valid_sales,
    with_calendar_columns,
)
from weekloom.schema import REPORT_SCHEMA, SERIES_WEEK_KEY, conform_to_schema
from weekloom.session import run_concurrently
from weekloom.sources.csv_files import export
from weekloom.sources.sales import TypedSalesTable, select_sales_as_strings
from weekloom.sources.scratch import scratch_scope
from weekloom.sources.tables import StoredTable, overwrite_table


def write_quarantine(raw: DataFrame, output: str) -> DataFrame:
    """Write the invalid rows with their rejection reasons."""
    return overwrite_table(
        select_rejected_sales(select_sales_as_strings(raw)), f"{output}/quarantine"
    )


@scratch_scope()
def _run_on_valid_rows(
    raw: DataFrame, output: str, job: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    sales = select_valid_sales(select_sales_as_strings(raw))
    result, _ = run_concurrently(
        raw.sparkSession, lambda: job(sales), lambda: write_quarantine(raw, output)
    )
    return result


def write_clean_sales(raw: DataFrame, output: str) -> DataFrame:
    """Write the validated, typed rows to the table ``<output>/sales``."""
    table = TypedSalesTable(raw.sparkSession, f"{output}/sales")
    return _run_on_valid_rows(
        raw, output, lambda sales: table.replace(with_calendar_columns(sales))
    )


@scratch_scope()
def store_repaired_sales(raw: DataFrame, output: str) -> DataFrame:
    """Write the repaired history to ``<output>/sales`` for downstream jobs, and the audit log to ``<output>/repairs``."""
    repair_result = repair_sales(select_sales_as_strings(raw))
    history, _, _ = run_concurrently(
        raw.sparkSession,
        lambda: TypedSalesTable(raw.sparkSession, f"{output}/sales").replace(
            repair_result.history.select("*", *year_and_week())
        ),
        lambda: overwrite_table(repair_result.changes, f"{output}/repairs"),
        lambda: overwrite_table(repair_result.left_out, f"{output}/quarantine"),
    )
    return history


def write_filled_sales(sales: DataFrame, output: str) -> DataFrame:
    """Fill the gaps in already validated sales and write the result to the table ``<output>/filled``."""
    filled_df = fill_gaps(sales).select(
        *SERIES_WEEK_KEY, *year_and_week(), "qty", "is_filled"
    )
    return overwrite_table(filled_df, f"{output}/filled")


def export_seasonality(
    raw: DataFrame, output: str, single_file: bool = False
) -> DataFrame:
    """Export every row of the gap-filled history with its seasonality index to ``<output>/seasonality``."""

    def job(sales: DataFrame) -> DataFrame:
        return export(fill_and_index(sales), f"{output}/seasonality", single_file)

    return _run_on_valid_rows(raw, output, job)


def write_forecast(
    raw: DataFrame,
    output: str,
    recent_weeks: int = 4,
    horizon: int = 4,
    origin: int | None = None,
) -> DataFrame:
    """Write the seasonal forecast to ``<output>/forecast``. The forecast `origin` defaults to the latest week."""

    def job(sales: DataFrame) -> DataFrame:
        weeks = ForecastWeeks((origin or latest_week(sales),), recent_weeks, horizon)
        recent_sales = select_valid_sales(
            select_sales_as_strings(raw), weeks=weeks.recent()
        )
        return overwrite_table(
            seasonal_forecast(sales, weeks, recent_sales), f"{output}/forecast"
        )

    return _run_on_valid_rows(raw, output, job)


@scratch_scope()
def forecast_typed_sales(
    history: TypedSalesTable,
    output: str,
    recent_weeks: int = 4,
    horizon: int = 4,
    origin: int | None = None,
) -> DataFrame:
    """Run the equivalent of `write_forecast` on a typed table, with one full scan instead of three.

    The latest week is read from the file footers, and there are no invalid rows to quarantine.
    """
    weeks = ForecastWeeks((origin or history.latest_week(),), recent_weeks, horizon)
    write_quarantine(history.table.read().limit(0), output)
    return overwrite_table(
        seasonal_forecast(history.sales(), weeks, history.sales(weeks.recent())),
        f"{output}/forecast",
    )


def export_profiles(raw: DataFrame, slices: DataFrame, output: str) -> DataFrame:
    """Export the slices' weekly profiles to ``<output>/weekly_profile``, as a single file since each has only 52 rows."""

    def job(sales: DataFrame) -> DataFrame:
        return export(
            profiles_for_slices(sales, slices),
            f"{output}/weekly_profile",
            single_file=True,
        )

    return _run_on_valid_rows(raw, output, job)


def publish_results(raw: DataFrame, output: str) -> DataFrame:
    """Publish the history and forecast to the table ``<output>/result`` using the report schema."""

    def job(sales: DataFrame) -> DataFrame:
        table = StoredTable(sales.sparkSession, f"{output}/result")
        table.create(REPORT_SCHEMA, if_absent=True)
        table.replace(
            conform_to_schema(build_result_rows(sales), REPORT_SCHEMA, "the result")
        )
        return table.read()

    return _run_on_valid_rows(raw, output, job)
