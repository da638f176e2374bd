"""What stock a forecast would have called for: weekly restocking, replayed over each series' history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekloom.functions.numbers import ZERO_TOLERANCE, array_sum, snap_to_zero
from weekloom.operators.histories import weekly_histories
from weekloom.schema import SERIES_KEY


def _clamp_to_zero(value: Column) -> Column:
    """The value, or 0 if it is negative or only rounding noise."""
    return F.when(value > ZERO_TOLERANCE, value).otherwise(0.0)


def _state_struct(
    stock: Column, orders: Sequence[Column], served: Column, held: Column
) -> Column:
    """The closing stock, the undelivered orders from the oldest on, and the sums of sales and stock so far."""
    return F.struct(
        stock.alias("stock"),
        F.array(*orders).alias("orders"),
        served.alias("served"),
        held.alias("held"),
    )


def simulate_replenishment(
    sales: DataFrame,
    covers: Sequence[int] = (2, 3, 4),
    delivery_weeks: int = 2,
    recent_weeks: int = 4,
) -> DataFrame:
    """Per series and level of cover: the demand, how much of it the stock served, and the mean closing stock.

    Demand is the filled weekly total, with net returns as 0. The target is `covers` weeks of the mean demand in the
    last `recent_weeks`, and the stock starts there once that many weeks have passed; a series with no week beyond them
    has no row. Each week then receives the order of `delivery_weeks` ago, serves what it can and loses the rest, and
    orders what stock and open orders lack of the target. fill_rate is null where there was no demand.

    A series is replayed from its one array of weekly totals, so all levels of cover share one pass over the sales.
    """
    if not covers or min(covers) < 0 or delivery_weeks < 1 or recent_weeks < 1:
        raise ValueError(
            "a replay needs levels of cover from 0 up, and delivery and recent weeks from 1 up"
        )

    def one_week(state: Column, place: Column) -> Column:
        arriving, *undelivered = (
            state["orders"][order] for order in range(delivery_weeks)
        )
        available = state["stock"] + arriving
        demand = F.col("demand")[place]
        stock = _clamp_to_zero(available - demand)
        order = _clamp_to_zero(target_at(place) - sum(undelivered, stock))
        return _state_struct(
            stock,
            [*undelivered, order],
            state["served"] + F.least(available, demand),
            state["held"] + stock,
        )

    def target_at(place: Column) -> Column:
        recent = sum(
            F.col("demand")[place - back] for back in reversed(range(recent_weeks))
        )
        return F.col("cover_weeks") * recent / recent_weeks

    nothing = F.lit(0.0)
    replayed = F.sequence(F.lit(recent_weeks), F.size("demand") - 1)
    start = _state_struct(
        target_at(F.lit(recent_weeks - 1)), [nothing] * delivery_weeks, nothing, nothing
    )
    return (
        weekly_histories(sales)
        .filter(F.col("week_count") > recent_weeks)
        .withColumns(
            {
                "demand": F.transform("totals", _clamp_to_zero),
                "week_count": F.col("week_count") - recent_weeks,
            }
        )
        .withColumn(
            "demand_qty",
            array_sum(F.slice("demand", recent_weeks + 1, F.col("week_count"))),
        )
        .withColumn("cover_weeks", F.explode(F.lit(sorted(set(covers)))))
        # As a generator's output the replay runs once, not again for each figure taken from it.
        .select("*", F.inline_outer(F.array(F.aggregate(replayed, start, one_week))))
        .select(
            *SERIES_KEY,
            "cover_weeks",
            "week_count",
            "demand_qty",
            snap_to_zero("served").alias("served_qty"),
            snap_to_zero(F.col("held") / F.col("week_count")).alias("mean_stock"),
        )
        .withColumn("fill_rate", F.try_divide("served_qty", "demand_qty"))
    )
