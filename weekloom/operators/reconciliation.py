"""Reconcile planning records with actual sales and the computed forecast.

Records have no product_seg1, so series that differ only in that segment are aggregated into one item.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekloom.functions.numbers import finite_or_zero
from weekloom.functions.weeks import is_valid_yearweek, year_and_week
from weekloom.operators.changes import with_free_keys
from weekloom.operators.joins import null_safe_join
from weekloom.operators.sieve import KeyBloomFilter
from weekloom.schema import ITEM_WEEK_KEY
from weekloom.sources.scratch import materialize


def aggregate_sales_for_record_weeks(
    sales: DataFrame, records: DataFrame, *aggregates: str
) -> DataFrame:
    """Compute total sales_qty and any extra SQL `aggregates` per item-week, for the weeks present in `records`."""
    # There are at most 10,436 valid weeks, so broadcast them to filter the sales before the shuffle.
    record_weeks = F.broadcast(
        records.filter(is_valid_yearweek("yearweek")).select("yearweek").distinct()
    )
    by_item_week = sales.join(record_weeks, "yearweek", "semi").groupBy(*ITEM_WEEK_KEY)
    return by_item_week.agg(F.sum("qty").alias("sales_qty"), *map(F.expr, aggregates))


def with_sales_qty(records: DataFrame, sales: DataFrame) -> DataFrame:
    """Add sales_qty, the total sold in the record's item-week, or null for an invalid or future week."""
    totals = aggregate_sales_for_record_weeks(sales, records)
    is_past = is_valid_yearweek("yearweek") & (
        F.col("yearweek") <= sales.agg(F.max("yearweek")).scalar()
    )
    return null_safe_join(records, totals.hint("merge"), ITEM_WEEK_KEY).withColumn(
        "sales_qty", F.when(is_past, F.coalesce("sales_qty", F.lit(0.0)))
    )


def reconcile(
    records: DataFrame, sales: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Check whether each record's stored quantity matches actual sales within `tolerance`."""
    stored_qty = finite_or_zero("qty")
    status = (
        F.when(~is_valid_yearweek("yearweek"), "bad_week")
        .when(F.col("sales_qty").isNull(), "future")
        .when(F.abs(stored_qty - F.col("sales_qty")) <= tolerance, "equal")
        .otherwise("differs")
    )
    compared = with_sales_qty(records, sales)
    return compared.select(
        "idx", stored_qty.alias("stored_qty"), "sales_qty", status.alias("status")
    )


def stored_forecast_accuracy(records: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute the absolute error and WAPE of the stored base and adjusted forecasts per country and product group."""
    with_actuals = with_sales_qty(records, sales).filter("sales_qty IS NOT NULL")
    errors = with_actuals.groupBy("region_seg1", "product_seg2").agg(
        F.count("*").alias("record_count"),
        F.sum(F.abs("sales_qty")).alias("actual_volume"),
        F.sum(F.abs(F.col("sales_qty") - finite_or_zero("fcst"))).alias("base_error"),
        F.sum(F.abs(F.col("sales_qty") - finite_or_zero("new_fcst"))).alias(
            "adjusted_error"
        ),
    )
    return errors.selectExpr(
        "*",
        "try_divide(base_error, actual_volume) AS base_rate",
        "try_divide(adjusted_error, actual_volume) AS adjusted_rate",
    )


def forecast_upserts(forecast: DataFrame, stored: DataFrame) -> DataFrame:
    """Build the upserts for a forecast: update the three forecast measures of matching records and insert the rest."""
    measures = materialize(
        forecast.groupBy(*ITEM_WEEK_KEY).agg(
            F.sum("fcst").alias("fcst"),
            F.max("profile_qty").alias("new_seasonality"),
            F.sum("fcst_time_series").alias("new_fcst"),
        )
    )
    records = KeyBloomFilter(measures, ITEM_WEEK_KEY, stored.schema).candidates(
        stored.filter("last_op <> 'delete'")
    )
    updates = null_safe_join(
        records.drop("fcst", "new_seasonality", "new_fcst"),
        measures,
        ITEM_WEEK_KEY,
        "inner",
    )
    unmatched = null_safe_join(
        measures, updates.select(*ITEM_WEEK_KEY).distinct(), ITEM_WEEK_KEY, "anti"
    )
    inserts = with_free_keys(unmatched, stored, ITEM_WEEK_KEY).select(
        "*", *year_and_week()
    )
    return updates.withColumn("last_op", F.lit("update")).unionByName(
        inserts.withColumn("last_op", F.lit("insert")), allowMissingColumns=True
    )


def weekly_close_upserts(
    forecast: DataFrame, actuals: DataFrame, stored: DataFrame
) -> DataFrame:
    """Build the upserts for a weekly close: `forecast_upserts` plus corrections where qty differs from `actuals`.

    New records start with qty 0. The two sets are disjoint because the forecast begins after the last sale.
    """
    upserts = forecast_upserts(forecast, stored).withColumn(
        "qty", F.expr("IF(last_op = 'insert', 0D, qty)")
    )
    records = stored.filter("last_op <> 'delete'")
    # Shuffle only the compared columns by item-week. Join the other columns back by key, using the table's bucketing.
    compared = null_safe_join(
        records.select("idx", *ITEM_WEEK_KEY, "qty"), actuals, ITEM_WEEK_KEY, "inner"
    )
    stale = records.join(
        compared.filter("NOT qty <=> sales_qty").select("idx", "sales_qty"), "idx"
    )
    restated = stale.withColumns(
        {"qty": F.col("sales_qty"), "last_op": F.lit("update")}
    )
    return restated.select(stored.columns).unionByName(upserts)


def compare_plan_to_sales(
    item_weeks: DataFrame,
    records: DataFrame,
    history: DataFrame,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Compute planned_qty, actual_qty and a status for each of `item_weeks` from its records and history rows.

    planned_qty sums the finite new_fcst values and is null without records ("unplanned"). actual_qty is null without
    sales ("unreported"). Otherwise the status is "over" or "under" plan, or "met" if within `tolerance`.
    An item-week with no remaining records and no sales with a message_id is "withdrawn".
    Records and history rows for other item-weeks are ignored.
    """
    planned = records.select(
        *ITEM_WEEK_KEY, finite_or_zero("new_fcst").alias("planned")
    )
    combined = item_weeks.withColumn("is_wanted", F.lit(True)).unionByName(
        planned, allowMissingColumns=True
    )
    totals = (
        combined.unionByName(
            history.select(*ITEM_WEEK_KEY, "qty", "message_id"),
            allowMissingColumns=True,
        )
        .groupBy(*ITEM_WEEK_KEY)
        .agg(
            F.count("planned").alias("record_count"),
            F.sum("planned").alias("planned_qty"),
            F.sum("qty").alias("actual_qty"),
            F.count("message_id").alias("messages"),
            F.bool_or("is_wanted").alias("is_wanted"),
        )
        .filter("is_wanted")
    )
    qty_diff = F.col("actual_qty") - F.col("planned_qty")
    status = (
        F.when(F.col("record_count") + F.col("messages") == 0, "withdrawn")
        .when(F.col("record_count") == 0, "unplanned")
        .when(F.col("actual_qty").isNull(), "unreported")
        .when(qty_diff > tolerance, "over")
        .when(qty_diff < -tolerance, "under")
        .otherwise("met")
    )
    return totals.withColumn("status", status).drop("messages", "is_wanted")
