"""A global demand model: ridge regression of ln(1 + qty) on recent sales levels and seasonal lift."""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekloom.functions.weeks import WEEKS_PER_YEAR, shift_weeks_forward
from weekloom.models.features import (
    HORIZON,
    qty_to_level,
    level_to_qty,
    build_snapshots,
)
from weekloom.models.linear import LinearModel
from weekloom.operators.joins import join_summary
from weekloom.schema import SERIES_KEY
from weekloom.sources.scratch import materialize

FEATURES = {
    **{
        name: name for name in ("level_1", "level_2", "level_4", "level_13", "level_26")
    },
    **{
        name: name
        for name in (
            "selling_13",
            "reporting_4",
            "reporting_13",
            "newness",
            "lift_4",
            "lift_13",
        )
    },
    "quiet": "int(idle_weeks > 0)",
    "long_quiet": "int(idle_weeks > 1)",
    "quiet_level_4": "int(idle_weeks > 0) * level_4",
    "quiet_level_13": "int(idle_weeks > 0) * level_13",
    "long_quiet_level_4": "int(idle_weeks > 1) * level_4",
    "long_quiet_level_13": "int(idle_weeks > 1) * level_13",
    "new_level": "newness * level_4",
    "level_lift_4": "level_4 * lift_4",
    "level_lift_13": "level_4 * lift_13",
}

# Shrink each lift toward zero with a prior equivalent to this many series with no change.
_LIFT_PRIOR_SERIES = 10

# Without training data, carry the recent level forward.
_FALLBACK_MODEL = LinearModel(0.0, {"level_4": 1.0})


def build_demand_examples(sales: DataFrame, cutoff: int) -> DataFrame:
    """Build one example per snapshot and horizon week, with the product group's seasonal lifts from prior years."""
    examples = (
        materialize(build_snapshots(sales, cutoff))
        .selectExpr("*", "posexplode(outcomes) AS (ahead, actual_qty)")
        .withColumn("target", qty_to_level("actual_qty"))
    )
    keys = ("product_seg2", "periods_back", "ahead")
    changes = examples.groupBy(*keys).agg(
        F.count("*").alias("series"),
        *[
            F.expr(f"sum(target - level_{weeks}) AS change_{weeks}")
            for weeks in (4, 13)
        ],
    )
    prior_years_window = (
        Window.partitionBy(
            "product_seg2", "ahead", F.col("periods_back") % (WEEKS_PER_YEAR // HORIZON)
        )
        .orderBy(F.desc("periods_back"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    smoothed_count = F.sum("series").over(prior_years_window) + _LIFT_PRIOR_SERIES
    lifts = [
        F.coalesce(
            F.sum(f"change_{weeks}").over(prior_years_window) / smoothed_count,
            F.lit(0.0),
        ).alias(f"lift_{weeks}")
        for weeks in (4, 13)
    ]
    yearweek = shift_weeks_forward(F.lit(cutoff), F.col("ahead") + 1)
    return join_summary(examples, changes.select(*keys, *lifts), keys).withColumn(
        "yearweek", yearweek
    )


def train_demand_model(examples: DataFrame, reg_param: float = 1e-3) -> LinearModel:
    """Train on the examples whose outcomes fall on or before the cutoff."""
    train_df = examples.filter("periods_back > 0")
    if train_df.isEmpty():
        return _FALLBACK_MODEL
    return LinearModel.fit(
        GeneralizedLinearRegression(family="gaussian", regParam=reg_param),
        train_df,
        FEATURES,
        "target",
    )


def predict_demand(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return actual, baseline (recent mean) and predicted quantities for the four weeks after the cutoff."""
    return examples.filter("periods_back = 0").select(
        *SERIES_KEY,
        "yearweek",
        "actual_qty",
        "baseline_qty",
        level_to_qty(model.score(FEATURES)).alias("predicted_qty"),
    )
