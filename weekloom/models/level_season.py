"""Fit qty = series level x seasonal index per assortment by alternating updates of the levels and indices.

The updates need only each series' row count and total quantity per week of the year, so sales are
pre-aggregated once to that grain. Each update is then a single aggregation over the series, regardless of
how many an assortment has.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekloom.functions.columns import array_from_template
from weekloom.functions.numbers import array_sum, ratio_or_zero
from weekloom.functions.weeks import WEEKS_PER_YEAR
from weekloom.operators.histories import weekly_histories
from weekloom.operators.joins import null_safe_join
from weekloom.schema import ASSORTMENT_KEY
from weekloom.sources.scratch import materialize

_WEEKS = range(WEEKS_PER_YEAR)


def _aggregate_by_week_of_year(sales: DataFrame) -> DataFrame:
    """Return each series' 52 gap-filled row counts (`rows`), 52 quantity `sums` and overall `total`."""

    def sum_by_week_sql(value_sql: str) -> str:
        first_position = f"pmod(week - first_slot, {WEEKS_PER_YEAR})"
        positions = f"IF({first_position} < week_count, sequence({first_position}, week_count - 1, {WEEKS_PER_YEAR}), array())"
        total = f"aggregate({positions}, 0D, (so_far, place) -> so_far + {value_sql})"
        return f"transform(sequence(0, {WEEKS_PER_YEAR - 1}), week -> {total})"

    return weekly_histories(sales, count_rows=True).select(
        *ASSORTMENT_KEY,
        F.expr(sum_by_week_sql("greatest(row_counts[place], 1D)")).alias("rows"),
        F.expr(sum_by_week_sql("totals[place]")).alias("sums"),
        array_sum("totals").alias("total"),
    )


def _update_season_indices(
    series_with_indices: DataFrame, week_totals: DataFrame
) -> DataFrame:
    """Estimate series levels from the current `indices`, then refit each assortment's indices to those levels."""
    exposure = array_sum(
        F.expr("zip_with(rows, indices, (count, index) -> count * coalesce(index, 0D))")
    )
    levels = series_with_indices.select(
        *ASSORTMENT_KEY, "rows", ratio_or_zero("total", exposure).alias("level")
    )
    divisors = levels.groupBy(*ASSORTMENT_KEY).agg(
        array_from_template("sum(rows[{0}] * level)", _WEEKS).alias("divisors")
    )
    indices_sql = "zip_with(totals, divisors, (total, divisor) -> nvl2(total, nvl(try_divide(total, divisor), 0D), NULL))"
    return null_safe_join(divisors, week_totals, ASSORTMENT_KEY).selectExpr(
        *ASSORTMENT_KEY, f"{indices_sql} AS indices"
    )


def fit_level_season(sales: DataFrame, passes: int = 10) -> DataFrame:
    """Fit each assortment's season_index per week of the year, scaled to mean 1. Negative quantities count as 0."""
    if passes < 1:
        raise ValueError("the fit needs at least one pass")
    series = materialize(
        _aggregate_by_week_of_year(
            sales.withColumn("qty", F.greatest("qty", F.lit(0.0)))
        )
    )
    totals = array_from_template("sum(IF(rows[{0}] > 0, sums[{0}], NULL))", _WEEKS)
    week_totals = materialize(
        series.groupBy(*ASSORTMENT_KEY).agg(totals.alias("totals"))
    )
    series_with_indices = series.withColumn(
        "indices", array_from_template("1D", _WEEKS)
    )
    for _ in range(passes):
        fitted = materialize(_update_season_indices(series_with_indices, week_totals))
        series_with_indices = null_safe_join(series, fitted, ASSORTMENT_KEY)
    non_null_indices = F.array_compact("indices")
    season_index = ratio_or_zero("index", "mean_index").alias("season_index")
    return (
        fitted.withColumn(
            "mean_index",
            F.try_divide(array_sum(non_null_indices), F.size(non_null_indices)),
        )
        .select("*", F.posexplode_outer("indices").alias("place", "index"))
        .filter("index IS NOT NULL")
        .select(*ASSORTMENT_KEY, F.expr("place + 1 AS iso_week"), season_index)
    )
