"""Per-series summaries and transformations: spans, gaps, interpolation, smoothing and slices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekloom.functions.weeks import (
    iso_year,
    week_index,
    year_and_week,
    index_to_yearweek,
    slot_to_yearweek,
)
from weekloom.operators.gaps import drop_week53, fill_gaps, week_mask
from weekloom.operators.histories import (
    neighbouring_reports,
    trailing_mean,
    explode_histories,
    weekly_histories,
)
from weekloom.operators.joins import null_safe_join, semi_join_with_pushdown
from weekloom.schema import ASSORTMENT_KEY, SERIES_KEY


def compute_series_spans(sales: DataFrame) -> DataFrame:
    """Compute each series' first and last week, reported weeks within that span, and weeks since its last report."""
    yearly_stats = sales.groupBy(*SERIES_KEY, iso_year("yearweek")).agg(
        F.min("yearweek").alias("first"),
        F.max("yearweek").alias("last"),
        F.bit_count(week_mask()).alias("weeks"),
        F.count("*").alias("rows"),
        F.sum("qty").alias("qty"),
    )
    spans = yearly_stats.groupBy(*SERIES_KEY).agg(
        F.min("first").alias("first_yearweek"),
        F.max("last").alias("last_yearweek"),
        (week_index(F.max("last")) - week_index(F.min("first")) + 1).alias(
            "span_weeks"
        ),
        F.sum("weeks").cast("int").alias("reported_weeks"),
        F.sum("rows").alias("row_count"),
        F.sum("qty").alias("qty_sum"),
    )
    latest_index = sales.agg(week_index(F.max("yearweek"))).scalar()
    return spans.withColumn("idle_weeks", latest_index - week_index("last_yearweek"))


def missing_week_runs(sales: DataFrame) -> DataFrame:
    """Find each run of consecutive unreported ISO weeks, with the weekly totals before and after it."""
    gaps = neighbouring_reports(sales).filter("distance > 1")
    return gaps.select(
        *SERIES_KEY,
        index_to_yearweek(F.expr("week_index + 1")).alias("from_yearweek"),
        index_to_yearweek(F.expr("week_index + distance - 1")).alias("to_yearweek"),
        F.expr("distance - 1").alias("weeks_missing"),
        F.col("qty").alias("qty_before"),
        F.col("next_qty").alias("qty_after"),
    )


def interpolate_gaps(sales: DataFrame) -> DataFrame:
    """Return weekly totals with missing weeks linearly interpolated between the adjacent reported weeks."""
    weeks = neighbouring_reports(sales).withColumn(
        "step", F.explode(F.expr("sequence(0, distance - 1)"))
    )
    return drop_week53(
        weeks.select(
            *SERIES_KEY,
            index_to_yearweek(F.expr("week_index + step")).alias("yearweek"),
            F.expr(
                "IF(step = 0, qty, (qty * (distance - step) + next_qty * step) / distance)"
            ).alias("qty"),
            F.expr("step > 0").alias("is_filled"),
        )
    )


def moving_average(sales: DataFrame, window: int = 4) -> DataFrame:
    """Return zero-filled weekly totals with their trailing moving average. The window skips week 53."""
    return explode_histories(weekly_histories(sales)).select(
        *SERIES_KEY,
        slot_to_yearweek(F.expr("first_slot + position")).alias("yearweek"),
        "qty",
        trailing_mean(window).alias("ma"),
        F.least(F.col("position") + 1, F.lit(window)).alias("window_weeks"),
    )


def slice_series(sales: DataFrame, slices: DataFrame) -> DataFrame:
    """Return the gap-filled rows for each slice's assortment within its week bounds. A null bound means no limit.

    Other assortments are filtered out before gap filling. The week bounds are applied only afterwards, because
    reports outside the range determine which weeks inside it are gaps.
    """
    filled = fill_gaps(semi_join_with_pushdown(sales, slices, ASSORTMENT_KEY)).select(
        "*", *year_and_week()
    )
    return (
        null_safe_join(filled, slices, ASSORTMENT_KEY, "inner")
        .filter("from_yearweek IS NULL OR yearweek >= from_yearweek")
        .filter("to_yearweek IS NULL OR yearweek <= to_yearweek")
        .filter("max_week IS NULL OR iso_week <= max_week")
        .select("slice_id", *SERIES_KEY, "yearweek", "iso_year", "iso_week", "qty")
    )
