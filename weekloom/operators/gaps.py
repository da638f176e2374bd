"""Detection and zero-filling of missing weeks in each series.

Only the *presence* of weeks is shuffled, as one 64-bit bitmask per series and year. The sales rows
themselves are never shuffled, so duplicates cannot cause skew: each task emits at most
one row per series and year.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekloom.functions.weeks import (
    WEEKS_PER_YEAR,
    iso_week,
    iso_year,
    slot_from,
    slot_until,
    slot_to_yearweek,
)
from weekloom.schema import SERIES_KEY
from weekloom.sources.scratch import materialize


def week_mask() -> Column:
    """Return an aggregate expression for one year's bitmask, where bit *w* is set if week *w* was reported."""
    return F.bit_or(F.expr("shiftleft(1L, yearweek % 100)"))


def _lowest_set_bit(mask: Column) -> Column:
    return F.bit_count(mask.bitwiseAND(-mask) - 1)


def yearly_masks(sales: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute the `week_mask` and any `extra_aggregates` per series and year_code (yyyy00) in a single pass."""
    grouped = sales.groupBy(
        *SERIES_KEY, (iso_year("yearweek") * 100).alias("year_code")
    )
    return grouped.agg(week_mask().alias("mask"), *extra_aggregates)


def reported_weeks(sales: DataFrame) -> DataFrame:
    """Return one row per series and reported yearweek, with the series' next_yearweek (null for its last week)."""
    return _explode_week_masks(yearly_masks(sales))


def _explode_week_masks(masks: DataFrame) -> DataFrame:
    first_yearweek = F.col("year_code") + _lowest_set_bit(F.col("mask"))
    weeks = (
        masks.withColumn(
            "next_year",
            F.lead(first_yearweek).over(
                Window.partitionBy(*SERIES_KEY).orderBy("year_code")
            ),
        )
        .withColumn("week", F.explode(F.expr("sequence(1, 53)")))
        .filter("bit_get(mask, week) = 1")
        .selectExpr(
            *SERIES_KEY,
            "year_code + week AS yearweek",
            "shiftright(mask, week + 1) AS later",
            "next_year"
        )
    )
    next_in_same_year = F.col("yearweek") + 1 + _lowest_set_bit(F.col("later"))
    next_yearweek = F.when(F.col("later") != 0, next_in_same_year).otherwise(
        F.col("next_year")
    )
    return weeks.select(*SERIES_KEY, "yearweek", next_yearweek.alias("next_yearweek"))


def find_missing_weeks(sales: DataFrame) -> DataFrame:
    """Return the unreported weeks between each series' first and last week, excluding week 53."""
    return missing_weeks_from_masks(yearly_masks(sales))


def missing_weeks_from_masks(masks: DataFrame) -> DataFrame:
    """Return the same result as `find_missing_weeks` from precomputed `yearly_masks`."""
    gaps = _explode_week_masks(masks).select(
        *SERIES_KEY,
        (slot_until("yearweek") + 1).alias("first_slot"),
        (slot_from("next_yearweek") - 1).alias("last_slot")
    )
    missing_slots = gaps.filter("first_slot <= last_slot").withColumn(
        "slot", F.explode(F.sequence("first_slot", "last_slot"))
    )
    return missing_slots.select(*SERIES_KEY, slot_to_yearweek("slot").alias("yearweek"))


def drop_week53(df: DataFrame) -> DataFrame:
    """Drop rows in ISO week 53 so that years can be compared week by week."""
    return df.filter(iso_week("yearweek") <= WEEKS_PER_YEAR)


def fill_gaps(sales: DataFrame, reused: bool = False) -> DataFrame:
    """Add a row with qty 0 for each missing week within a series' own week range, and drop week 53.

    Duplicate rows are preserved. is_filled marks the added rows, not the reported zeros. Set `reused` if
    several actions will read the result: the missing weeks are then computed once and materialized in scratch space.
    """
    reported = drop_week53(sales).selectExpr(
        *SERIES_KEY, "yearweek", "qty", "false AS is_filled"
    )
    missing = (
        materialize(find_missing_weeks(sales)) if reused else find_missing_weeks(sales)
    )
    return reported.unionByName(
        missing.selectExpr("*", "0D AS qty", "true AS is_filled")
    )
