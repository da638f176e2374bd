"""Forecast evaluation by backtesting at historical origins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekloom.functions.numbers import (
    ZERO_TOLERANCE,
    array_sum,
    ratio_or_zero,
    snap_to_zero,
)
from weekloom.functions.weeks import add_weeks, slot_to_yearweek
from weekloom.operators.feed import merge_figures
from weekloom.operators.forecast import ForecastWeeks, future_rows, scaled_forecast
from weekloom.operators.gaps import drop_week53
from weekloom.operators.histories import weekly_histories
from weekloom.operators.joins import null_safe_join
from weekloom.schema import ASSORTMENT_KEY, SERIES_KEY, SERIES_WEEK_KEY
from weekloom.session import run_concurrently

_FLAT_ERROR_SQL = "sum(abs(actual_qty - fcst))"
_SEASONAL_ERROR_SQL = "sum(abs(actual_qty - fcst_time_series))"


def backtest(sales: DataFrame, latest: int, horizon: int = 4) -> DataFrame:
    """Return the forecast as of `horizon` weeks before `latest`, together with the actuals.

    Week 53 is excluded because it has no profile and therefore no scaled forecast to evaluate.
    """
    forecasts = scaled_forecast(
        sales, ForecastWeeks((add_weeks(latest, -horizon),), horizon=horizon)
    )
    return drop_week53(forecasts).select(
        *SERIES_KEY, "yearweek", "horizon", "fcst", "fcst_time_series", "actual_qty"
    )


def rolling_origin_accuracy(
    sales: DataFrame, latest: int, origin_count: int = 13, horizon: int = 4
) -> DataFrame:
    """Sum absolute errors by origin, product group and horizon, over the latest origins with complete actuals."""
    origins = tuple(
        add_weeks(latest, -horizon - offset) for offset in range(origin_count)
    )
    forecasts = drop_week53(
        scaled_forecast(sales, ForecastWeeks(origins, horizon=horizon))
    )
    return forecasts.groupBy(
        F.col("origin").alias("origin_yearweek"), "product_seg2", "horizon"
    ).agg(
        F.count("*").alias("series_count"),
        F.sum("actual_qty").alias("actual_qty"),
        F.expr(_FLAT_ERROR_SQL).alias("flat_error"),
        F.expr(_SEASONAL_ERROR_SQL).alias("seasonal_error"),
    )


def forecast_bias(
    sales: DataFrame, latest: int, origin_count: int = 13, threshold: float = 4.0
) -> DataFrame:
    """Detect systematic bias in each series' one-week-ahead scaled forecast.

    Error is actual minus forecast. tracking_signal is the sum of errors divided by the mean absolute
    error; if its magnitude exceeds `threshold`, the verdict is "too_low" (positive) or "too_high" (negative).
    """
    origins = tuple(add_weeks(latest, -1 - offset) for offset in range(origin_count))
    forecasts = drop_week53(scaled_forecast(sales, ForecastWeeks(origins, horizon=1)))
    error = snap_to_zero(F.col("actual_qty") - F.col("fcst_time_series"))
    error_stats = forecasts.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("replay_count"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
        ratio_or_zero(F.sum(error), F.avg(F.abs(error))).alias("tracking_signal"),
    )
    signal = F.col("tracking_signal")
    verdict = (
        F.when(F.abs(signal) <= threshold + ZERO_TOLERANCE, "unbiased")
        .when(signal > 0, "too_low")
        .otherwise("too_high")
    )
    return error_stats.withColumn("verdict", verdict)


def select_method(
    sales: DataFrame, latest: int, horizon: int = 4, margin: float = 1e-6
) -> DataFrame:
    """Select the scaled or flat forecast for each assortment.

    The scaled forecast is used only if its `backtest` error is lower by more than `margin`.
    """
    weeks = ForecastWeeks((add_weeks(latest, -horizon), latest), horizon=horizon)
    forecasts = scaled_forecast(sales, weeks)
    backtest_results = (
        drop_week53(forecasts.filter(F.col("origin") != latest))
        .groupBy(*ASSORTMENT_KEY)
        .agg(
            F.count("*").alias("tested_rows"),
            (F.expr(_FLAT_ERROR_SQL) - F.expr(_SEASONAL_ERROR_SQL) > margin).alias(
                "won"
            ),
        )
    )
    return null_safe_join(
        forecasts.filter(F.col("origin") == latest), backtest_results, ASSORTMENT_KEY
    ).selectExpr(
        *SERIES_KEY,
        "yearweek",
        "coalesce(tested_rows, 0) AS tested_rows",
        "IF(won, 'seasonal', 'flat') AS chosen_method",
        "IF(won, fcst_time_series, fcst) AS chosen_fcst",
    )


def forecast_revision(sales: DataFrame, updates: DataFrame, origin: int) -> DataFrame:
    """Compare the scaled forecast at `origin` before and after merging late-arriving `updates` (one per series-week)."""
    weeks = ForecastWeeks((origin,))
    updated_sales = merge_figures(sales, updates.filter(F.col("yearweek") <= origin))
    old_forecast, new_forecast = run_concurrently(
        sales.sparkSession,
        lambda: future_rows(sales, weeks),
        lambda: future_rows(updated_sales, weeks),
    )
    return null_safe_join(
        old_forecast.selectExpr(*SERIES_WEEK_KEY, "fcst_time_series AS old_fcst"),
        new_forecast.selectExpr(*SERIES_WEEK_KEY, "fcst_time_series AS new_fcst"),
        SERIES_WEEK_KEY,
        "full",
    )


def forecast_intervals(
    sales: DataFrame,
    latest: int,
    window: int = 4,
    horizon: int = 4,
    coverage_percent: int = 80,
    min_errors: int = 10,
) -> DataFrame:
    """Return each active series' `window`-week moving-average forecast with an empirical prediction interval.

    The interval covers the central `coverage_percent` of the series' historical forecast errors at
    the same horizon. The bounds are null if there are fewer than `min_errors` errors.
    """
    is_active = slot_to_yearweek(F.expr("first_slot + week_count - 1")) > add_weeks(
        latest, -window
    )
    histories = weekly_histories(sales).filter(
        (F.col("week_count") >= window) & is_active
    )
    moving_averages = F.transform(
        F.sequence(F.lit(1), F.col("week_count") - window + 1),
        lambda start: array_sum(F.slice("totals", start, window)) / window,
    )
    horizons = histories.withColumn("means", moving_averages).selectExpr(
        "*", f"explode(sequence(1, {horizon:d})) AS horizon"
    )
    error_count = F.greatest(
        F.col("week_count") - window - F.col("horizon") + 1, F.lit(0)
    )
    errors = F.zip_with(
        F.slice("totals", F.col("horizon") + window, error_count),
        F.slice("means", 1, error_count),
        lambda actual, forecast: actual - forecast,
    )
    forecasts_with_errors = horizons.select(
        *SERIES_KEY,
        "horizon",
        F.element_at("means", -1).alias("fcst"),
        error_count.alias("error_count"),
        F.sort_array(errors).alias("errors"),
    )
    bounds = {
        name: F.expr(
            f"IF(error_count >= {min_errors:d}, fcst + errors[ceil(error_count * {quantile_numerator} / 200) - 1], NULL)"
        )
        for name, quantile_numerator in (
            ("lower_qty", 100 - coverage_percent),
            ("upper_qty", 100 + coverage_percent),
        )
    }
    return forecasts_with_errors.withColumns(bounds).drop("errors")
