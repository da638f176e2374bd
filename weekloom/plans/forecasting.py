"""The seasonal forecast, its variants and its evaluation."""

from pyspark.sql import DataFrame, SparkSession

from weekloom.jobs.sales import forecast_typed_sales, write_clean_sales, write_forecast
from weekloom.jobs.weekly_run import WeeklyRun
from weekloom.operators import (
    evaluation,
    forecast,
    hierarchy,
    nowcast,
    planning,
    replenishment,
)
from weekloom.operators.calendars import latest_week
from weekloom.operators.feed import latest_figures
from weekloom.operators.forecast import ForecastWeeks
from weekloom.plans import inputs
from weekloom.sources.sales import TypedSalesTable
from weekloom.sources.scratch import create_scratch_folder


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' next four weeks as its recent mean, scaled by its assortment's weekly profile."""
    return write_forecast(
        inputs.load_raw_sales(spark, data_dir), create_scratch_folder(spark)
    )


def typed_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean sales table and forecast from it, reading the latest week from its file footers."""
    clean_dir = create_scratch_folder(spark)
    write_clean_sales(inputs.load_raw_sales(spark, data_dir), clean_dir)
    return forecast_typed_sales(
        TypedSalesTable(spark, f"{clean_dir}/sales"), create_scratch_folder(spark)
    )


def weekly_run_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the weekly run after the seasonality output, resume it, and return its manifest."""
    output_dir = create_scratch_folder(spark)
    raw_sales = inputs.load_raw_sales(spark, data_dir)
    WeeklyRun(spark, output_dir).start(raw_sales, stop_after="seasonality")
    resumed_run = WeeklyRun(spark, output_dir)
    resumed_run.start(raw_sales)
    return resumed_run.manifest()


def recent_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows in the forecast's four-week lookback window, with their profile values."""
    sales = inputs.sales(spark, data_dir)
    weeks = ForecastWeeks.at_latest(sales)
    return forecast.recent_rows(
        sales, weeks, inputs.sales(spark, data_dir, weeks.recent())
    )


def recent_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a flat 13-week forecast for each active series."""
    sales = inputs.sales(spark, data_dir)
    return forecast.flat_forecast(sales, ForecastWeeks.at_latest(sales, horizon=13))


def forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the forecasts by site, product group, country and overall, for supply planning."""
    return planning.roll_up(forecast.future_rows(inputs.sales(spark, data_dir)))


def forecast_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series that planners must forecast manually, with the reason."""
    sales = inputs.sales(spark, data_dir)
    return planning.forecast_exceptions(sales, ForecastWeeks.at_latest(sales))


def forecast_profile_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast new or sparse assortments by falling back to their country or product group profile."""
    sales = inputs.sales(spark, data_dir)
    return planning.forecast_with_fallback(sales, ForecastWeeks.at_latest(sales))


def top_down_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each group from last year's sales and disaggregate by each series' share of the last quarter."""
    weeks = ForecastWeeks.at_latest(inputs.sales(spark, data_dir), recent_weeks=13)
    return planning.top_down_forecast(
        inputs.sales(spark, data_dir, planning.top_down_weeks(weeks)), weeks
    )


def reconciled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast series, sites and product groups separately, then reconcile the hierarchy with minimal adjustment."""
    return hierarchy.reconciled_forecast(inputs.sales(spark, data_dir))


def late_report_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast the final totals of the latest weeks, accounting for late reports and corrections."""
    return nowcast.late_report_nowcast(inputs.table(spark, data_dir, "sellout_feed"))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an 80% prediction interval around each series' recent mean from its historical errors."""
    sales = inputs.sales(spark, data_dir)
    return evaluation.forecast_intervals(sales, latest_week(sales))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast as of four weeks ago against actual sales."""
    sales = inputs.sales(spark, data_dir)
    return evaluation.backtest(sales, latest_week(sales))


def rolling_origin_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure flat and seasonal forecast error over a quarter of weekly rolling-origin backtests."""
    sales = inputs.sales(spark, data_dir)
    return evaluation.rolling_origin_accuracy(sales, latest_week(sales))


def forecast_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the series whose forecast has been persistently too high or too low over the last quarter."""
    sales = inputs.sales(spark, data_dir)
    return evaluation.forecast_bias(sales, latest_week(sales))


def forecast_method_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the flat or the seasonal forecast for each assortment based on recent accuracy."""
    sales = inputs.sales(spark, data_dir)
    return evaluation.select_method(sales, latest_week(sales))


def forecast_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late and corrected quantities from the feed change the published forecast."""
    sales = inputs.sales(spark, data_dir)
    feed_updates = latest_figures(inputs.table(spark, data_dir, "sellout_feed"))
    return evaluation.forecast_revision(sales, feed_updates, latest_week(sales))


def replenishment_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate weekly replenishment to two, three and four weeks of cover, and report service and inventory levels."""
    return replenishment.simulate_replenishment(inputs.sales(spark, data_dir))
