"""Pack weekly totals into one array per series, the input to all time-series operators.

Rows are first aggregated into 13-week blocks, which combines duplicate weeks before the first shuffle and leaves
a thirteenth of the rows for the second one. The supported calendar range limits each array to 10,436 values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekloom.functions.columns import array_from_template, sum_from_template
from weekloom.functions.weeks import (
    WEEKS_PER_YEAR,
    slot_from,
    slot_until,
    week_index,
    slot_to_yearweek,
)
from weekloom.schema import SERIES_KEY

_BLOCK_WEEKS = 13


def _pack_blocks(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], absent: str
) -> DataFrame:
    """Return each key's first and last yearweek, and contiguous `blocks` with each measure summed by position."""
    sum_exprs = [
        array_from_template(
            f"sum(IF(place = {{0}}, {name}, {absent}))", range(_BLOCK_WEEKS)
        ).alias(name)
        for name in measures
    ]
    blocks = (
        df.selectExpr(
            "*",
            f"int(position div {_BLOCK_WEEKS}) AS block",
            f"position % {_BLOCK_WEEKS} AS place",
        )
        .groupBy(*keys, "block")
        .agg(
            F.expr("min(yearweek) AS first"),
            F.expr("max(yearweek) AS last"),
            *sum_exprs,
        )
    )
    # Partial aggregation cannot reduce the blocks further, so shuffle them directly rather than as partial lists.
    series = (
        blocks.repartition(*keys)
        .groupBy(*reversed(keys))
        .agg(
            F.expr("min(first) AS first"),
            F.expr("max(last) AS last"),
            F.expr("sequence(min(block), max(block)) AS span"),
            F.collect_list(F.struct("block", *measures)).alias("blocks"),
        )
    )
    fill_arrays_sql = ", ".join(
        f"array_repeat({absent}, {_BLOCK_WEEKS}) AS {name}" for name in measures
    )
    missing_blocks_sql = f"transform(array_except(span, blocks.block), number -> struct(number AS block, {fill_arrays_sql}))"
    return series.selectExpr(
        *keys,
        "first",
        "last",
        f"sort_array(concat(blocks, {missing_blocks_sql})) AS blocks",
    )


def _trim_to_span(
    measure: str, first_position: Column, last_position: Column
) -> Column:
    start = first_position - F.expr(f"blocks[0].block * {_BLOCK_WEEKS} - 1")
    return F.slice(
        F.flatten(f"blocks.{measure}"), start, last_position - first_position + 1
    ).alias(measure)


def pack_histories(
    sales: DataFrame, keys: Sequence[str] = SERIES_KEY, count_rows: bool = False
) -> DataFrame:
    """Pack each key's sales into a `totals` array of `week_count` weeks starting at `first_slot`.

    Missing weeks are zero-filled and week 53 is excluded. Week 53 still counts towards the span and
    `last_yearweek`, so a key with only a week 53 gets an empty history.
    If `count_rows` is set, the `row_counts` array holds the number of rows reported in each week.
    """
    measures = ["totals", "row_counts"] if count_rows else ["totals"]
    indexed_sales = sales.select(
        *keys,
        "yearweek",
        slot_until("yearweek").alias("position"),
        F.expr("IF(yearweek % 100 = 53, 0D, qty) AS totals"),
        F.expr("IF(yearweek % 100 = 53, 0D, 1D) AS row_counts"),
    )
    first_slot = slot_from("first")
    last_slot = slot_until("last")
    return _pack_blocks(indexed_sales, keys, measures, absent="0D").select(
        *keys,
        F.col("last").alias("last_yearweek"),
        first_slot.alias("first_slot"),
        (last_slot - first_slot + 1).alias("week_count"),
        *[_trim_to_span(measure, first_slot, last_slot) for measure in measures],
    )


def weekly_histories(
    sales: DataFrame, keys: Sequence[str] = SERIES_KEY, count_rows: bool = False
) -> DataFrame:
    """Return the non-empty histories from `pack_histories`."""
    return (
        pack_histories(sales, keys, count_rows)
        .filter("week_count > 0")
        .drop("last_yearweek")
    )


def reported_histories(sales: DataFrame) -> DataFrame:
    """Return each series' `totals` for every ISO week from week index `first_index`, with null for unreported weeks."""
    indexed_sales = sales.withColumns(
        {"position": week_index("yearweek"), "totals": F.col("qty")}
    )
    first_index = week_index("first")
    last_index = week_index("last")
    packed = _pack_blocks(indexed_sales, SERIES_KEY, ["totals"], absent="double(NULL)")
    return packed.select(
        *SERIES_KEY,
        first_index.alias("first_index"),
        _trim_to_span("totals", first_index, last_index),
    )


def explode_histories(histories: DataFrame) -> DataFrame:
    """Explode to one row per week with its 0-based `position` and `qty`, keeping `totals` for lookups of other weeks."""
    # The arrays are never empty. posexplode_outer avoids the optimizer's non-empty filter, which would build each array twice.
    return histories.select("*", F.posexplode_outer("totals").alias("position", "qty"))


def filled_totals(histories: DataFrame) -> DataFrame:
    """Explode histories that have row counts, adding `yearweek` and `rows`, the week's row count after gap filling."""
    return explode_histories(histories).withColumns(
        {
            "yearweek": slot_to_yearweek(F.expr("first_slot + position")),
            "rows": F.expr("greatest(bigint(row_counts[position]), 1)"),
        }
    )


def row_count(sales: DataFrame) -> Column:
    """Return an aggregate expression that counts sales rows in either row-level data or `filled_totals` output."""
    return F.sum("rows") if "rows" in sales.columns else F.count("*")


def with_prior_year(sales: DataFrame) -> DataFrame:
    """Return zero-filled totals per series and `slot`, with the prior-year total as `prior` (null outside the span)."""
    return explode_histories(weekly_histories(sales)).selectExpr(
        *SERIES_KEY,
        "first_slot + position AS slot",
        "qty",
        f"get(totals, position - {WEEKS_PER_YEAR}) AS prior",
    )


def neighbouring_reports(sales: DataFrame) -> DataFrame:
    """Return each reported week's total from `reported_histories`, with the next report's total and distance in weeks.

    The last report has distance 1, so distance - 1 is always the length of the gap that follows.
    """
    indexed_totals = F.transform(
        "totals",
        lambda qty, position: F.struct(position.alias("position"), qty.alias("qty")),
    )
    reports = reported_histories(sales).withColumn(
        "reports", F.filter(indexed_totals, lambda week: week.qty.isNotNull())
    )
    return reports.select(
        "*", F.posexplode_outer("reports").alias("number", "report")
    ).selectExpr(
        *SERIES_KEY,
        "report.*",
        "first_index + report.position AS week_index",
        "get(reports, number + 1).qty AS next_qty",
        "coalesce(get(reports, number + 1).position - report.position, 1) AS distance",
    )


def trailing_mean(window_weeks: int) -> Column:
    """Return the mean of `totals` over the `window_weeks` weeks ending at `position`, allowing partial windows."""
    if window_weeks < 1:
        raise ValueError(f"the window must be at least one week, not {window_weeks}")
    window_sum = sum_from_template(
        "coalesce(get(totals, position - {0}), 0D)", reversed(range(window_weeks))
    )
    return window_sum / F.least(F.col("position") + 1, F.lit(window_weeks))
