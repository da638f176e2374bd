"""Seasonal patterns: weekly profiles and indices, peaks, trend and year-over-year comparisons.

Window functions here run on data already aggregated to one row per week, so the calendar range bounds their size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekloom.functions.columns import array_from_template, sum_from_template
from weekloom.functions.numbers import (
    array_sum,
    round_to_hundredths,
    ratio_or_zero,
    snap_to_zero,
)
from weekloom.functions.weeks import (
    WEEK_NUMBERS,
    WEEKS_PER_YEAR,
    iso_week,
    iso_year,
    slot_to_yearweek,
)
from weekloom.operators.gaps import drop_week53, fill_gaps
from weekloom.operators.histories import (
    row_count,
    explode_histories,
    weekly_histories,
    with_prior_year,
)
from weekloom.operators.joins import (
    join_summary,
    null_safe_join,
    semi_join_with_pushdown,
)
from weekloom.schema import ASSORTMENT_KEY, GROUP_KEY, SERIES_KEY


def weekly_profile(filled: DataFrame) -> DataFrame:
    """Compute each assortment's mean qty per week of the year, across all years and items."""
    # The 200 supported years fit in four 64-bit masks, which avoids the extra shuffle of a distinct count.
    year_count = sum_from_template(
        "bit_count(bit_or(IF(year % 4 = {0}, shiftleft(1L, int(year div 4) % 64), 0L)))",
        range(4),
    )
    return (
        filled.withColumn("year", iso_year("yearweek"))
        .groupBy(*ASSORTMENT_KEY, iso_week("yearweek").alias("iso_week"))
        .agg(
            F.count("*").alias("size"),
            year_count.alias("year_count"),
            F.avg("qty").alias("qty_mean"),
        )
    )


def _profile_totals(
    filled: DataFrame, keys: Sequence[str] = ASSORTMENT_KEY
) -> DataFrame:
    """Compute the profile's additive measures: row count and total qty per key and week of the year."""
    return filled.groupBy(*keys, iso_week("yearweek").alias("iso_week")).agg(
        row_count(filled).alias("size"), F.sum("qty").alias("qty")
    )


def profile_curves(
    filled: DataFrame, keys: Sequence[str] = ASSORTMENT_KEY
) -> DataFrame:
    """Return one profile row per key (assortment by default), with its row count (`size`) and `qty_sum`.

    `curve` holds the profile for weeks 1 to 52, with null for weeks without rows. `week_count`, `profile_mean` and
    `profile_stdev` describe the populated weeks.
    """
    weekly_means = (
        _profile_totals(filled, keys)
        .withColumn("mean", F.expr("qty / size"))
        .repartition(*keys)
    )
    return weekly_means.groupBy(*keys).agg(
        F.sum("size").alias("size"),
        F.sum("qty").alias("qty_sum"),
        array_from_template("sum(IF(iso_week = {0}, mean, NULL))", WEEK_NUMBERS).alias(
            "curve"
        ),
        F.count("*").alias("week_count"),
        F.avg("mean").alias("profile_mean"),
        F.stddev_pop("mean").alias("profile_stdev"),
    )


def full_year_curves(
    filled: DataFrame, keys: Sequence[str] = ASSORTMENT_KEY
) -> DataFrame:
    """Return the `profile_curves` that have all 52 weeks."""
    curves = profile_curves(filled, keys).filter(F.col("week_count") == WEEKS_PER_YEAR)
    return curves.select(*keys, "curve", "profile_mean", "profile_stdev")


def profiles_for_slices(sales: DataFrame, slices: DataFrame) -> DataFrame:
    """Return the weekly profile of each slice's assortment, filtering out other assortments before any shuffle."""
    totals = _profile_totals(
        fill_gaps(semi_join_with_pushdown(sales, slices, ASSORTMENT_KEY))
    )
    return null_safe_join(totals, slices, ASSORTMENT_KEY, "inner").selectExpr(
        "slice_id", *ASSORTMENT_KEY, "iso_week", "qty / size AS qty_mean"
    )


def deseasonalize(filled: DataFrame) -> DataFrame:
    """Divide qty by `season_index`, the ratio of the assortment's mean for that week of the year to its overall mean."""
    curves = profile_curves(filled).selectExpr(
        *ASSORTMENT_KEY, "curve", "qty_sum / size AS qty_mean"
    )
    season_index = ratio_or_zero(F.get("curve", iso_week("yearweek") - 1), "qty_mean")
    return join_summary(filled, curves, ASSORTMENT_KEY).select(
        *SERIES_KEY,
        "yearweek",
        "qty",
        season_index.alias("season_index"),
        ratio_or_zero("qty", season_index).alias("adjusted_qty"),
    )


def seasonal_index_by_week(filled: DataFrame) -> DataFrame:
    """Compute the mean, min and max across years of the average seasonal index per group and week of the year."""
    weekly_totals = filled.groupBy(*GROUP_KEY, "yearweek").agg(
        F.count("*").alias("size"), F.sum("qty").alias("qty")
    )
    group_window = Window.partitionBy(*GROUP_KEY)
    group_mean = F.sum("qty").over(group_window) / F.sum("size").over(group_window)
    seasonal_indices = weekly_totals.withColumn(
        "index", ratio_or_zero(F.expr("qty / size"), group_mean)
    )
    return seasonal_indices.groupBy(
        *GROUP_KEY, iso_week("yearweek").alias("iso_week")
    ).agg(
        F.count("*").cast("int").alias("year_count"),
        snap_to_zero(F.avg("index")).alias("mean_index"),
        F.min("index").alias("min_index"),
        F.max("index").alias("max_index"),
    )


def peak_season(filled: DataFrame, window_weeks: int = 4) -> DataFrame:
    """Find the `window_weeks` consecutive weeks with the highest total in each full-year assortment profile.

    Windows wrap around from week 52 to week 1. Ties are broken by the earliest start week.
    """
    curves = full_year_curves(filled).withColumn(
        "curve", F.transform("curve", lambda mean: round_to_hundredths(mean))
    )
    rolling_sums = F.transform(
        "curve",
        lambda _, start: array_sum(
            F.slice(F.concat("curve", "curve"), start + 1, window_weeks)
        ),
    )
    totals = curves.select(
        *ASSORTMENT_KEY,
        rolling_sums.alias("run_sums"),
        array_sum("curve").alias("year_sum"),
    )
    peak_sum = F.array_max("run_sums")
    return totals.select(
        *ASSORTMENT_KEY,
        F.array_position("run_sums", peak_sum).cast("int").alias("start_week"),
        (peak_sum / 100).alias("peak_qty"),
        (F.col("year_sum") / 100).alias("year_qty"),
        ratio_or_zero(peak_sum, "year_sum").alias("peak_share"),
    )


def ratio_to_moving_average(sales: DataFrame) -> DataFrame:
    """Divide each group's weekly total by its centred 2x52 moving average; null where the window is incomplete."""
    half_year = WEEKS_PER_YEAR // 2
    weekly_totals = explode_histories(
        weekly_histories(drop_week53(sales), GROUP_KEY)
    ).select(
        *GROUP_KEY,
        slot_to_yearweek(F.expr("first_slot + position")).alias("yearweek"),
        "qty",
        F.expr(
            f"get(totals, position - {half_year}) + get(totals, position + {half_year}) AS ends"
        ),
    )
    interior_sum = F.sum("qty").over(
        Window.partitionBy(*GROUP_KEY)
        .orderBy("yearweek")
        .rowsBetween(1 - half_year, half_year - 1)
    )
    trends = weekly_totals.withColumn(
        "trend_qty", (interior_sum + F.col("ends") / 2) / WEEKS_PER_YEAR
    ).drop("ends")
    return trends.withColumn("seasonal_ratio", ratio_or_zero("qty", "trend_qty"))


def year_over_year(sales: DataFrame) -> DataFrame:
    """Compare each group's weekly total with the prior year, overall and like-for-like (series active in both weeks)."""
    weekly_totals = (
        with_prior_year(sales)
        .groupBy(*GROUP_KEY, "slot")
        .agg(
            F.sum("qty").alias("qty"),
            F.count("prior").alias("common_series"),
            F.expr("sum(IF(prior IS NULL, 0D, qty))").alias("common_qty"),
            F.expr("sum(coalesce(prior, 0D))").alias("common_prior_qty"),
        )
    )
    prior_year_window = (
        Window.partitionBy(*GROUP_KEY)
        .orderBy("slot")
        .rangeBetween(-WEEKS_PER_YEAR, -WEEKS_PER_YEAR)
    )
    return weekly_totals.select(
        *GROUP_KEY,
        slot_to_yearweek("slot").alias("yearweek"),
        "qty",
        F.sum("qty").over(prior_year_window).alias("prior_qty"),
        "common_series",
        "common_qty",
        "common_prior_qty",
        F.try_divide("common_qty", "common_prior_qty").alias("like_for_like"),
    )


def seasonal_strength(sales: DataFrame, min_pairs: int = 26) -> DataFrame:
    """Compute each series' autocorrelation at a one-year lag; null if the current or lagged values are constant."""
    correlation = F.try_divide(
        F.covar_pop("qty", "prior"), F.stddev_pop("qty") * F.stddev_pop("prior")
    )
    clamped_correlation = F.when(
        F.abs(correlation) > 1, F.signum(correlation)
    ).otherwise(correlation)
    return (
        with_prior_year(sales)
        .filter("prior IS NOT NULL")
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").cast("int").alias("pair_count"),
            snap_to_zero(clamped_correlation).alias("year_correlation"),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )
