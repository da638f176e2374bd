"""Hierarchical reconciliation of series, site and product group forecasts, so that children sum to their parent.

Reconciliation minimises the sum of (reconciled - base)^2 / (1 + |base|) over all nodes. On a tree this has a
closed form: a bottom-up pass takes the inverse-variance weighted mean of each node's forecast and its children's sum;
a top-down pass distributes each node's final adjustment to its children in proportion to their variances.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekloom.functions.numbers import snap_to_zero
from weekloom.operators.forecast import ForecastWeeks, future_rows
from weekloom.operators.joins import null_safe_join
from weekloom.schema import GROUP_KEY, SERIES_KEY, SERIES_WEEK_KEY
from weekloom.session import run_concurrently
from weekloom.sources.scratch import materialize

# Key columns for each grain, ordered from finest to coarsest.
GRAINS = {
    "series": SERIES_KEY,
    "site": GROUP_KEY,
    "product_group": ("region_seg1", "product_seg2"),
}


def _aggregate_to_grain(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up sales to one series per key, setting the remaining segment columns to null."""
    totals = sales.groupBy(*keys, "yearweek").agg(F.sum("qty").alias("qty"))
    return totals.withColumns(
        {name: F.lit(None).cast("string") for name in SERIES_KEY if name not in keys}
    )


def _base_forecast(sales: DataFrame, weeks: ForecastWeeks) -> DataFrame:
    return future_rows(sales, weeks).selectExpr(
        *SERIES_WEEK_KEY, "fcst_time_series AS base_fcst"
    )


def _blend_bottom_up(
    parents: DataFrame, children: DataFrame, keys: Sequence[str]
) -> DataFrame:
    child_totals = children.groupBy(*keys).agg(
        F.expr("sum(estimate) AS below"), F.expr("sum(variance) AS below_variance")
    )
    parent_weight = "below_variance / (below_variance + 1 + abs(base_fcst))"
    blend_exprs = (
        f"below + {parent_weight} * (base_fcst - below) AS estimate",
        f"{parent_weight} * (1 + abs(base_fcst)) AS variance",
    )
    return materialize(
        null_safe_join(child_totals, parents, keys, "inner").selectExpr(
            "*", *blend_exprs
        )
    )


def _adjust_top_down(
    children: DataFrame, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    adjustments = parents.selectExpr(
        *keys, "(reconciled - below) / below_variance AS shift"
    )
    return null_safe_join(children, adjustments, keys).selectExpr(
        "*", "estimate + variance * shift AS reconciled"
    )


def reconcile_levels(
    series: DataFrame, sites: DataFrame, product_groups: DataFrame
) -> DataFrame:
    """Compute reconciled_fcst from each grain's base_fcst per yearweek. Nodes with no series-level forecast are dropped."""
    site_week_key, group_week_key = (
        (*GRAINS[grain], "yearweek") for grain in ("site", "product_group")
    )
    series = series.selectExpr(
        "*", "base_fcst AS estimate", "1 + abs(base_fcst) AS variance"
    )
    sites = _blend_bottom_up(sites, series, site_week_key)
    product_groups = _blend_bottom_up(product_groups, sites, group_week_key).selectExpr(
        "*", "estimate AS reconciled"
    )
    sites = _adjust_top_down(sites, product_groups, group_week_key)
    reconciled_series, reconciled_sites, reconciled_groups = (
        nodes.select(
            F.lit(grain).alias("grain"),
            *SERIES_WEEK_KEY,
            "base_fcst",
            snap_to_zero("reconciled"),
        )
        for grain, nodes in zip(
            GRAINS,
            (_adjust_top_down(series, sites, site_week_key), sites, product_groups),
        )
    )
    return (
        reconciled_series.union(reconciled_sites)
        .union(reconciled_groups)
        .toDF("grain", *SERIES_WEEK_KEY, "base_fcst", "reconciled_fcst")
    )


def reconciled_forecast(
    sales: DataFrame, recent_weeks: int = 4, horizon: int = 4
) -> DataFrame:
    """Compute a scaled forecast per series, site and country-level product group, then apply `reconcile_levels`."""
    site_sales = materialize(_aggregate_to_grain(sales, GRAINS["site"]))
    weeks = ForecastWeeks.at_latest(site_sales, recent_weeks, horizon)
    base_forecasts = run_concurrently(
        sales.sparkSession,
        lambda: materialize(_base_forecast(sales, weeks)),
        lambda: _base_forecast(site_sales, weeks),
        lambda: _base_forecast(
            _aggregate_to_grain(site_sales, GRAINS["product_group"]), weeks
        ),
    )
    return reconcile_levels(*base_forecasts)
