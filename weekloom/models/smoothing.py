"""Demand classification and exponential smoothing over each series' array of weekly totals.

Spark evaluates array aggregates without codegen, so the two recurrences with large state run as pandas UDFs instead.
"""

from collections.abc import Sequence
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekloom.functions.numbers import ZERO_TOLERANCE, array_sum
from weekloom.functions.weeks import WEEKS_PER_YEAR, slot_until, slot_to_yearweek
from weekloom.operators.calendars import latest_week
from weekloom.operators.gaps import drop_week53
from weekloom.operators.histories import weekly_histories
from weekloom.schema import GROUP_KEY, SERIES_KEY

# The Syntetos-Boylan cut-offs for the mean interval between sales and their squared coefficient of variation.
INTERVAL_CUTOFF = 1.32
CV2_CUTOFF = 0.49

ALPHAS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)

_Value = TypeVar("_Value", Column, float)


def _smooth(previous: _Value, observed: _Value, weight: float) -> _Value:
    return observed * weight + previous * (1 - weight)


def _state_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def classify_demand(sales: DataFrame) -> DataFrame:
    """Classify each series by its mean demand interval and the variability of its positive weekly totals."""
    series = weekly_histories(sales).withColumn(
        "sold", F.filter("totals", lambda qty: qty > 0)
    )
    sums = series.select(
        *SERIES_KEY,
        "week_count",
        F.size("sold").alias("selling_weeks"),
        array_sum("sold").alias("total"),
        array_sum(F.transform("sold", lambda qty: qty * qty)).alias("squares"),
    )
    # Dividing only once keeps cv2 exact for typical quantities, so a series on the cut-off is classified correctly.
    metrics = sums.selectExpr(
        *SERIES_KEY,
        "week_count",
        "selling_weeks",
        "try_divide(week_count, selling_weeks) AS mean_interval",
        "try_divide(greatest(selling_weeks * squares - total * total, 0D), total * total) AS cv2",
    )
    is_sparse = F.col("mean_interval") >= INTERVAL_CUTOFF
    is_volatile = F.col("cv2") >= CV2_CUTOFF
    demand_class = (
        F.when(F.col("selling_weeks") == 0, "no_sales")
        .when(is_sparse & is_volatile, "lumpy")
        .when(is_sparse, "intermittent")
        .when(is_volatile, "erratic")
        .otherwise("smooth")
    )
    return metrics.withColumn("demand_class", demand_class)


def croston_forecast(sales: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Forecast weekly demand with Croston's method: smoothed demand size divided by smoothed demand interval."""

    def update_state(state: Column, qty: Column) -> Column:
        is_sale, interval = qty > 0, state.wait + 1

        def smooth_if_sale(previous: Column, observed: Column) -> Column:
            return F.when(
                is_sale, F.coalesce(_smooth(previous, observed, alpha), observed)
            ).otherwise(previous)

        return _state_struct(
            sale_count=state.sale_count + is_sale.cast("int"),
            sale_size=smooth_if_sale(state.sale_size, qty),
            sale_interval=smooth_if_sale(state.sale_interval, interval),
            wait=F.when(is_sale, 0.0).otherwise(interval),
        )

    null_double = F.lit(None).cast("double")
    initial_state = _state_struct(
        sale_count=F.lit(0),
        sale_size=null_double,
        sale_interval=null_double,
        wait=F.lit(0.0),
    )
    fitted = weekly_histories(sales).select(
        *SERIES_KEY,
        F.inline(F.array(F.aggregate("totals", initial_state, update_state))),
    )
    return fitted.where("sale_count > 0").selectExpr(
        *SERIES_KEY,
        "sale_count",
        "sale_size",
        "sale_interval",
        "sale_size / sale_interval AS fcst",
    )


def _fit_best_alpha(histories: pd.Series, alphas: np.ndarray) -> pd.DataFrame:
    """Grid-search each series' alpha, iterating over weeks and vectorising across series and alphas."""
    lengths = histories.map(len).to_numpy()
    offsets = lengths.cumsum() - lengths
    totals = np.concatenate(histories.to_list())
    levels = np.repeat(totals[offsets, None], len(alphas), axis=1)
    sse = np.zeros_like(levels)
    series_indices = active_indices = np.arange(len(lengths))
    for week in range(1, lengths.max()):
        active_indices = active_indices[lengths[active_indices] > week]
        errors = totals[offsets[active_indices] + week, None] - levels[active_indices]
        sse[active_indices] += errors * errors
        levels[active_indices] += alphas * errors
    best_indices = np.argmax(
        sse <= sse.min(axis=1, keepdims=True) * (1 + ZERO_TOLERANCE), axis=1
    )
    return pd.DataFrame(
        {
            "alpha": alphas[best_indices],
            "mse": sse[series_indices, best_indices] / (lengths - 1),
            "fcst": levels[series_indices, best_indices],
        }
    )


def tuned_smoothing_forecast(
    sales: DataFrame, alphas: Sequence[float] = ALPHAS, min_weeks: int = 3
) -> DataFrame:
    """Forecast with simple exponential smoothing, using the alpha with the lowest one-step-ahead MSE per series.

    Ties are resolved in favour of the smallest alpha.
    """

    @F.pandas_udf("alpha double, mse double, fcst double")
    def tune_alpha(histories: pd.Series) -> pd.DataFrame:
        return _fit_best_alpha(histories, np.sort(alphas))

    series = weekly_histories(sales).where(F.col("week_count") >= max(min_weeks, 2))
    return series.withColumn("best", tune_alpha("totals")).select(
        *SERIES_KEY, "week_count", "best.*"
    )


def _holt_winters(
    totals: list[float], horizon: int, alpha: float, beta: float, gamma: float
) -> list[float]:
    period = WEEKS_PER_YEAR
    level = sum(totals[:period]) / period
    trend = (sum(totals[period : 2 * period]) / period - level) / period
    seasonals = [qty - level for qty in totals[:period]]
    for qty in totals[period:]:
        previous_level = level
        seasonal = seasonals[-period]
        level = _smooth(level + trend, qty - seasonal, alpha)
        trend = _smooth(trend, level - previous_level, beta)
        seasonals.append(_smooth(seasonal, qty - level, gamma))
    return [
        level + (step + 1) * trend + seasonals[step % period - period]
        for step in range(horizon)
    ]


def holt_winters_forecast(
    sales: DataFrame,
    horizon: int = 4,
    alpha: float = 0.3,
    beta: float = 0.05,
    gamma: float = 0.2,
) -> DataFrame:
    """Forecast each group with at least two years of history using additive Holt-Winters.

    Histories that end early are zero-padded to the latest week, and the padding counts towards the two years.
    """

    @F.pandas_udf("array<double>")
    def forecast_batch(histories: pd.Series) -> pd.Series:
        return histories.map(
            lambda totals: _holt_winters(totals.tolist(), horizon, alpha, beta, gamma)
        )

    sales = drop_week53(sales)
    group_histories = (
        weekly_histories(sales, GROUP_KEY)
        .withColumn("last_slot", slot_until(F.lit(latest_week(sales))))
        .where(F.col("last_slot") - F.col("first_slot") + 1 >= 2 * WEEKS_PER_YEAR)
        .withColumn(
            "totals",
            F.expr(
                "concat(totals, array_repeat(0D, last_slot - first_slot - week_count + 1))"
            ),
        )
    )
    return group_histories.select(
        "*", F.posexplode_outer(forecast_batch("totals")).alias("ahead", "fcst")
    ).select(
        *GROUP_KEY,
        F.expr("ahead + 1 AS horizon"),
        slot_to_yearweek(F.expr("last_slot + ahead + 1")).alias("yearweek"),
        "fcst",
    )
