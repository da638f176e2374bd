"""Build the report's result table from the sales history and forecast.

Sales are aggregated once, to one row of weekly totals per series. The latest week, profiles, group means,
forecast and nearly all result rows are derived from that, so the joins shuffle series rather than sales rows.
Only the rows of weeks that were reported more than once have to be reread from the sales data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekloom.functions.numbers import round_to_hundredths, ratio_or_zero
from weekloom.functions.weeks import iso_week, year_and_week
from weekloom.operators.forecast import ForecastWeeks, future_rows
from weekloom.operators.histories import filled_totals, pack_histories, trailing_mean
from weekloom.operators.joins import null_safe_join
from weekloom.operators.profiles import profile_curves
from weekloom.schema import ASSORTMENT_KEY, GROUP_KEY, PLAN_ITEM_KEY, SERIES_WEEK_KEY
from weekloom.session import run_concurrently
from weekloom.sources.scratch import materialize


def _build_history_rows(
    sales: DataFrame, histories: DataFrame, recent_weeks: int
) -> DataFrame:
    curves = materialize(profile_curves(filled_totals(histories)))
    group_means = curves.groupBy(*GROUP_KEY).agg(
        F.expr("sum(qty_sum) / sum(size) AS qty_mean")
    )
    profiles = null_safe_join(
        curves.select(*ASSORTMENT_KEY, "curve"), group_means, GROUP_KEY
    )
    weekly_metrics = filled_totals(
        null_safe_join(histories, profiles, ASSORTMENT_KEY)
    ).select(
        *SERIES_WEEK_KEY,
        "qty",
        "rows",
        "qty_mean",
        trailing_mean(recent_weeks).alias("ma"),
        (round_to_hundredths(F.get("curve", iso_week("yearweek") - 1)) / 100).alias(
            "new_seasonality"
        ),
    )
    multi_row_weeks = materialize(weekly_metrics.filter("rows > 1").drop("qty"))
    return weekly_metrics.filter("rows = 1").unionByName(
        null_safe_join(sales, multi_row_weeks, SERIES_WEEK_KEY, "inner")
    )


def build_result_rows(
    sales: DataFrame, recent_weeks: int = 4, horizon: int = 4
) -> DataFrame:
    """Return the union of the gap-filled history and the forecast rows, with the report's six metrics.

    `ma` is the trailing mean of the series' weekly totals over the forecast's lookback window; forecast rows
    have no sales to average and use the recent mean. `new_seasonality` is the rounded weekly profile
    and `new_fcst` is the scaled forecast.
    """
    histories = materialize(pack_histories(sales, count_rows=True))
    weeks = ForecastWeeks.at_latest(
        histories.selectExpr("last_yearweek AS yearweek"), recent_weeks, horizon
    )
    histories = histories.filter("week_count > 0")
    history_rows, forecast_rows = run_concurrently(
        sales.sparkSession,
        lambda: _build_history_rows(sales, histories, recent_weeks),
        lambda: future_rows(
            filled_totals(histories).select(*SERIES_WEEK_KEY, "qty", "rows"), weeks
        ),
    )
    key_columns = [*PLAN_ITEM_KEY, "yearweek", *year_and_week()]
    return history_rows.select(
        *key_columns,
        "qty",
        "ma",
        ratio_or_zero("qty", "qty_mean").alias("seasonality"),
        F.lit(0.0).alias("fcst"),
        "new_seasonality",
        F.lit(0.0).alias("new_fcst"),
    ).unionByName(
        forecast_rows.select(
            *key_columns,
            F.lit(0.0).alias("qty"),
            F.col("fcst").alias("ma"),
            F.lit(0.0).alias("seasonality"),
            "fcst",
            F.col("profile_qty").alias("new_seasonality"),
            F.col("fcst_time_series").alias("new_fcst"),
        )
    )
