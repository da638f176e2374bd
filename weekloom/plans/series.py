"""Week calendars and gap-filled weekly series."""

from pyspark.sql import DataFrame, SparkSession

from weekloom.jobs.sales import write_filled_sales
from weekloom.models import level_shifts as shifts
from weekloom.operators import calendars, gaps, lifecycle, series
from weekloom.plans import inputs
from weekloom.schema import SERIES_KEY
from weekloom.sources.scratch import create_scratch_folder


def gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the continuous series used by all analyses, with missing weeks zero-filled and week 53 dropped."""
    return write_filled_sales(
        inputs.sales(spark, data_dir), create_scratch_folder(spark)
    )


def gap_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing weeks, for series whose gaps are reporting outages."""
    return series.interpolate_gaps(inputs.sales(spark, data_dir))


def missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing series-weeks, which gap filling sets to zero."""
    return gaps.find_missing_weeks(inputs.sales(spark, data_dir))


def missing_week_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run of consecutive missing weeks, to find outages and stock-outs."""
    return series.missing_week_runs(inputs.sales(spark, data_dir))


def drop_week53(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop week 53 from the valid sales to get 52-week years, without filling gaps."""
    return gaps.drop_week53(inputs.sales(spark, data_dir))


def series_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each series with its first and last week, coverage and idle time."""
    return series.compute_series_spans(inputs.sales(spark, data_dir))


def week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every ISO week of each series' lifetime."""
    return calendars.week_calendar(inputs.sales(spark, data_dir), SERIES_KEY)


def week_shift_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ISO calendar of the sales history, with year lengths and forward and backward week offsets."""
    return calendars.with_week_shifts(
        calendars.week_calendar(inputs.sales(spark, data_dir)), (0, 1, 4, 53, -3)
    )


def series_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the gap-filled rows for the assortments and week ranges that analysts requested."""
    return series.slice_series(
        inputs.sales(spark, data_dir), inputs.table(spark, data_dir, "export_slices")
    )


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each series with a trailing four-week mean."""
    return series.moving_average(inputs.sales(spark, data_dir))


def monthly_sales_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each group's weekly sales to calendar months."""
    return calendars.monthly_totals(inputs.sales(spark, data_dir))


def launch_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how new series of each product group ramp up over their first half year."""
    return lifecycle.launch_curves(inputs.sales(spark, data_dir))


def stockout_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods without sales that are anomalous for their series, and estimate the lost sales."""
    return lifecycle.estimate_stockout_losses(inputs.sales(spark, data_dir))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the week in which a series had a persistent level shift."""
    return shifts.detect_level_shifts(inputs.sales(spark, data_dir))
