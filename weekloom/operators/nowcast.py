"""Estimate the final totals of recent weeks, accounting for late-arriving reports and corrections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekloom.functions.weeks import week_index, date_to_yearweek
from weekloom.operators.joins import null_safe_join, last_per_key
from weekloom.operators.validation import select_valid_sales
from weekloom.schema import SERIES_WEEK_KEY
from weekloom.sources.scratch import materialize

_RESULT_KEYS = ("region_seg1", "product_seg2", "yearweek", "age_weeks")


def _totals_by_lag(feed: DataFrame) -> DataFrame:
    """Sum qty per result key and validity interval, from `lag` weeks after the sales week until `next_lag` (null if current)."""
    messages = select_valid_sales(feed, keep=("message_id", "sent_at")).withColumns(
        {
            "week": week_index("yearweek"),
            "sent": week_index(date_to_yearweek(F.col("sent_at").cast("date"))),
        }
    )
    first_sent_week, last_sent_week = (
        week or 0 for week in messages.agg(F.min("sent"), F.max("sent")).first()
    )
    # Exclude earlier weeks: their initial reports predate the feed, so their growth cannot be measured.
    messages_with_lag = messages.filter(
        F.col("week") >= first_sent_week - 1
    ).selectExpr(
        *SERIES_WEEK_KEY,
        f"{last_sent_week:d} - week AS age_weeks",
        "sent - week AS lag",
        "qty",
        "sent_at",
        "message_id",
    )
    latest_per_lag = last_per_key(
        messages_with_lag, [*SERIES_WEEK_KEY, "lag"], ["sent_at", "message_id"]
    )
    next_lag = F.lead("lag").over(
        Window.partitionBy(*reversed(SERIES_WEEK_KEY)).orderBy("lag")
    )
    return (
        latest_per_lag.withColumn("next_lag", next_lag)
        .groupBy(*_RESULT_KEYS, "lag", "next_lag")
        .agg(F.sum("qty").alias("qty"))
    )


def _known(lag: int | str) -> Column:
    """Return an aggregate expression for the total qty as of `lag` weeks after the sales week."""
    return F.expr(
        f"sum(IF(lag <= {lag} AND (next_lag IS NULL OR next_lag > {lag}), qty, 0D))"
    )


def late_report_nowcast(feed: DataFrame, settled_weeks: int = 8) -> DataFrame:
    """Return the total after one week, the current total and the expected final total per country, product group and week.

    A week is settled once it is `settled_weeks` old. More recent weeks are scaled by the growth factor of their
    country's settled weeks between the same age and settlement. The factor is 1 unless both totals are positive.
    """
    lag_totals = materialize(_totals_by_lag(feed))
    is_settled = F.col("age_weeks") >= settled_weeks
    settled_totals = (
        lag_totals.filter(is_settled)
        .groupBy("region_seg1", "lag", "next_lag")
        .agg(F.sum("qty").alias("qty"))
    )
    unsettled_ages = (
        lag_totals.filter(~is_settled).select("region_seg1", "age_weeks").distinct()
    )
    final_qty = _known(settled_weeks)
    qty_at_age = _known("age_weeks")
    growth_factors = (
        null_safe_join(unsettled_ages, settled_totals, ["region_seg1"], "inner")
        .groupBy("region_seg1", "age_weeks")
        .agg(
            F.when((final_qty > 0) & (qty_at_age > 0), final_qty / qty_at_age).alias(
                "factor"
            )
        )
    )
    totals = lag_totals.groupBy(*_RESULT_KEYS).agg(
        _known(1).alias("first_qty"), _known("age_weeks").alias("known_qty")
    )
    estimates = null_safe_join(
        totals, growth_factors, ("region_seg1", "age_weeks")
    ).withColumn("factor", F.expr("nvl(factor, 1D)"))
    return estimates.selectExpr("*", "known_qty * factor AS expected_qty")
