"""ISO week calendars for the sales history, and weekly-to-monthly aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekloom.functions.weeks import (
    FIRST_YEARWEEK,
    iso_year,
    week_start_date,
    week_index,
    shift_weeks_back,
    weeks_in_year,
    shift_weeks_forward,
    year_and_week,
    index_to_yearweek,
)
from weekloom.schema import GROUP_KEY


def latest_week(sales: DataFrame) -> int:
    """Return the latest yearweek in `sales`, or `FIRST_YEARWEEK` if there are no rows.

    The value is collected to the driver so that derived weeks are literals, which `select_valid_sales`
    can use for predicate pushdown.
    """
    return sales.agg(F.max("yearweek")).first()[0] or FIRST_YEARWEEK


def week_calendar(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return every ISO week from the first to the last one with sales, overall or per key."""
    week_ranges = sales.groupBy(*keys).agg(
        F.sequence(week_index(F.min("yearweek")), week_index(F.max("yearweek"))).alias(
            "indices"
        )
    )
    weeks = week_ranges.withColumn("index", F.explode("indices")).withColumn(
        "yearweek", index_to_yearweek("index")
    )
    return weeks.select(
        *keys,
        "yearweek",
        *year_and_week(),
        week_start_date("yearweek").alias("monday"),
        weeks_in_year(iso_year("yearweek")).alias("weeks_in_year"),
    )


def with_week_shifts(calendar: DataFrame, offsets: Sequence[int]) -> DataFrame:
    """Return one row per week and offset, with the yearweek shifted forward and back; the offset's sign is ignored."""
    return calendar.withColumn(
        "gap_weeks", F.explode(F.lit(list(offsets)))
    ).withColumns(
        {
            "forward_yearweek": shift_weeks_forward("yearweek", "gap_weeks"),
            "back_yearweek": shift_weeks_back("yearweek", "gap_weeks"),
        }
    )


def monthly_totals(sales: DataFrame, keys: Sequence[str] = GROUP_KEY) -> DataFrame:
    """Aggregate sales by calendar month, prorating each week's quantity evenly over its seven days."""
    weekly_totals = (
        sales.groupBy(*keys, "yearweek")
        .agg(F.sum("qty").alias("qty"))
        .withColumn("monday", week_start_date("yearweek"))
    )
    month_splits = weekly_totals.selectExpr(
        "*", "least(datediff(last_day(monday), monday) + 1, 7) AS opening_days"
    ).selectExpr(
        *keys,
        "qty",
        "stack(2, trunc(monday, 'month'), opening_days, last_day(monday) + 1, 7 - opening_days) AS (month_start, days)",
    )
    return (
        month_splits.filter("days > 0")
        .groupBy(*keys, "month_start")
        .agg(F.expr("sum(qty * days) / 7").alias("qty"))
    )
