"""Feature engineering for the global models, which are trained across all series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekloom.functions.columns import (
    ColumnOrName,
    array_from_template,
    sum_from_template,
)
from weekloom.functions.weeks import week_index
from weekloom.operators.histories import reported_histories
from weekloom.schema import SERIES_KEY

# Forecast horizon in weeks. Forecast origins use the same spacing, so each week is a target exactly once.
HORIZON = 4

# Approximately the natural log of the largest double.
_MAX_LOG_LEVEL = 709.0


def qty_to_level(qty: ColumnOrName) -> Column:
    """Return ln(1 + qty), treating negative and null quantities as 0. Stays finite even if a total overflowed."""
    return F.least(F.log1p(F.greatest(qty, F.lit(0.0))), F.lit(_MAX_LOG_LEVEL))


def level_to_qty(level: Column) -> Column:
    """Invert `qty_to_level`. The result is finite and non-negative."""
    return F.expm1(F.least(F.greatest(level, F.lit(0.0)), F.lit(_MAX_LOG_LEVEL)))


def _trailing_means(prefix: str, template: str, *window_sizes: int) -> list[Column]:
    """Return the mean of `template` over each window ending at `position`, with windows capped at the series' age."""
    age = F.col("position") + 1
    return [
        (
            sum_from_template(f"coalesce({template}, 0)", range(weeks))
            / F.least(age, F.lit(weeks))
        ).alias(f"{prefix}_{weeks}")
        for weeks in window_sizes
    ]


def build_snapshots(sales: DataFrame, cutoff: int) -> DataFrame:
    """Build point-in-time features for each active series at `cutoff` (periods_back 0) and every four weeks before.

    A series is active if it reported in the last four weeks. level_N is its mean ln(1 + qty) over N weeks,
    and selling_N and reporting_N are the fractions of those weeks with sales and with a report. `outcomes`
    holds the next four weekly totals, which fall after the cutoff only when periods_back is 0.
    """
    histories = reported_histories(sales).withColumns(
        {
            "cutoff_position": week_index(F.lit(cutoff)) - F.col("first_index"),
            "levels": F.transform("totals", lambda qty: qty_to_level(qty)),
        }
    )
    lagged_total = "get(totals, position - {0})"
    lagged_level = "get(levels, position - {0})"
    idle_weeks = F.array_min(
        array_from_template(f"IF({lagged_total} IS NULL, NULL, {{0}})", range(HORIZON))
    )
    active_series = (
        histories.filter("cutoff_position >= 0")
        .selectExpr(
            "*",
            f"posexplode(sequence(cutoff_position, 0, -{HORIZON})) AS (periods_back, position)",
        )
        .withColumn("idle_weeks", idle_weeks)
        .filter("idle_weeks IS NOT NULL")
    )
    return active_series.select(
        *SERIES_KEY,
        "periods_back",
        "idle_weeks",
        F.expr("1 / (position + 1) AS newness"),
        *_trailing_means("level", lagged_level, 1, 2, 4, 13, 26),
        *_trailing_means("selling", f"int({lagged_total} > 0)", 4, 13),
        *_trailing_means("reporting", f"int({lagged_total} IS NOT NULL)", 4, 13),
        (
            sum_from_template(f"coalesce({lagged_total}, 0D)", range(HORIZON)) / HORIZON
        ).alias("baseline_qty"),
        array_from_template(
            "coalesce(get(totals, position + {0}), 0D)", range(1, HORIZON + 1)
        ).alias("outcomes"),
    )
