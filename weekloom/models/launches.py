"""Cold-start forecasts of a new series' first four weeks, from prior-year sales of its item, assortment and site."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekloom.functions.numbers import array_sum
from weekloom.functions.weeks import WEEKS_PER_YEAR, week_index, index_to_yearweek
from weekloom.models.features import HORIZON, qty_to_level, level_to_qty
from weekloom.models.linear import LinearModel
from weekloom.operators.histories import reported_histories
from weekloom.operators.joins import null_safe_join
from weekloom.schema import ASSORTMENT_KEY, SERIES_KEY, SITE_KEY
from weekloom.session import run_concurrently
from weekloom.sources.scratch import materialize

# Grouping keys for the peer groups whose prior sales provide a new series' features.
_NEIGHBOURHOODS = {
    "market": ("region_seg1", "product_seg2"),
    "item": ("product_seg2", "product_seg3"),
    "site": SITE_KEY,
    "shelf": ASSORTMENT_KEY,
}

# Shrink each peer group's level toward the market mean with a prior equivalent to this many rows.
_PRIOR_ROWS = 10

_MARKET_MEAN_SQL = "coalesce(try_divide(market_levels, market_rows), 0D)"
FEATURES = {
    "market": _MARKET_MEAN_SQL,
    "new_market": "int(market_rows = 0)",
    "new_shelf": "int(shelf_rows = 0)",
    **{
        name: f"({name}_levels - {name}_rows * {_MARKET_MEAN_SQL}) / ({name}_rows + {_PRIOR_ROWS})"
        for name in ("item", "site", "shelf")
    },
    "season": f"(market_season_levels - market_season_rows * {_MARKET_MEAN_SQL}) / (market_season_rows + {_PRIOR_ROWS})",
}

# Without any launches to train on, predict zero.
_FALLBACK_MODEL = LinearModel(0.0, {})


def find_launches(sales: DataFrame) -> DataFrame:
    """Return each series' first_yearweek and its total actual_qty over the first four ISO weeks."""
    first_weeks = F.array_compact(F.slice("totals", 1, HORIZON))
    return reported_histories(sales).select(
        *SERIES_KEY,
        index_to_yearweek("first_index").alias("first_yearweek"),
        array_sum(first_weeks).alias("actual_qty"),
    )


def _aggregate_prior_sales(
    weeks: DataFrame, name: str, keys: Sequence[str]
) -> DataFrame:
    """For each key and listing week, count rows and sum levels over the trailing year and its first four weeks."""
    totals = weeks.groupBy(*keys, "week").agg(
        F.count("level").alias("rows"),
        F.sum("level").alias("levels"),
        F.bool_or(F.isnull("level")).alias("is_wanted"),
    )
    window = Window.partitionBy(*keys).orderBy("week")
    frames = {
        name: window.rangeBetween(-WEEKS_PER_YEAR, -1),
        f"{name}_season": window.rangeBetween(
            -WEEKS_PER_YEAR, HORIZON - 1 - WEEKS_PER_YEAR
        ),
    }
    sums = {
        f"{prefix}_{metric}": F.coalesce(F.sum(metric).over(frame), F.lit(0))
        for prefix, frame in frames.items()
        for metric in ("rows", "levels")
    }
    return materialize(
        totals.withColumns(sums).filter("is_wanted").select(*keys, "week", *sums)
    )


def with_launch_features(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the columns `FEATURES` needs to listings (segments, first_yearweek), using only pre-launch sales."""
    listings = listings.withColumn("week", week_index("first_yearweek"))
    levels = sales.select(
        *SERIES_KEY,
        week_index("yearweek").alias("week"),
        qty_to_level("qty").alias("level"),
    )
    weeks = levels.unionByName(
        listings.select(*SERIES_KEY, "week"), allowMissingColumns=True
    )
    summaries = run_concurrently(
        sales.sparkSession,
        *[
            partial(_aggregate_prior_sales, weeks, *grouping)
            for grouping in _NEIGHBOURHOODS.items()
        ],
    )
    for summary, keys in zip(summaries, _NEIGHBOURHOODS.values()):
        listings = null_safe_join(listings, summary, (*keys, "week"))
    return listings


def train_launch_model(examples: DataFrame, reg_param: float = 0.02) -> LinearModel:
    """Fit a ridge regression of ln(1 + actual_qty) on the output of `with_launch_features`."""
    if examples.isEmpty():
        return _FALLBACK_MODEL
    estimator = GeneralizedLinearRegression(family="gaussian", regParam=reg_param)
    return LinearModel.fit(
        estimator,
        examples.withColumn("target", qty_to_level("actual_qty")),
        FEATURES,
        "target",
    )


def with_prediction(examples: DataFrame, model: LinearModel) -> DataFrame:
    return examples.withColumn("predicted_qty", level_to_qty(model.score(FEATURES)))
