"""Model training and batch inference jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekloom.functions.weeks import WEEKS_PER_YEAR, add_weeks
from weekloom.models.demand import (
    build_demand_examples,
    predict_demand,
    train_demand_model,
)
from weekloom.models.dormancy import score_dormancy, train_dormancy_model
from weekloom.models.features import HORIZON, build_snapshots
from weekloom.models.launches import (
    with_launch_features,
    find_launches,
    train_launch_model,
    with_prediction,
)
from weekloom.models.linear import LinearModel
from weekloom.models.shapes import cluster_shapes, profile_shapes
from weekloom.operators.calendars import latest_week
from weekloom.operators.gaps import fill_gaps
from weekloom.schema import SERIES_KEY, require_columns
from weekloom.sources.scratch import materialize, scratch_scope
from weekloom.sources.tables import overwrite_table


def train_demand(sales: DataFrame, model_path: str) -> DataFrame:
    """Train and save the demand model, holding out the last four weeks. Return holdout predictions and actuals."""
    examples = build_demand_examples(sales, add_weeks(latest_week(sales), -HORIZON))
    model = train_demand_model(examples)
    model.save(sales.sparkSession, model_path)
    return predict_demand(examples, model)


def forecast_demand(sales: DataFrame, model_path: str) -> DataFrame:
    """Use the saved model to forecast demand for the four weeks after the latest week."""
    model = LinearModel.load(sales.sparkSession, model_path)
    return predict_demand(build_demand_examples(sales, latest_week(sales)), model).drop(
        "actual_qty"
    )


def train_dormancy(sales: DataFrame, model_path: str) -> DataFrame:
    """Train and save the dormancy model, holding out the last four weeks. Return holdout risk scores and labels."""
    examples = materialize(
        build_snapshots(sales, add_weeks(latest_week(sales), -HORIZON))
    )
    model = train_dormancy_model(examples)
    model.save(sales.sparkSession, model_path)
    return score_dormancy(examples, model)


def forecast_dormancy(sales: DataFrame, model_path: str) -> DataFrame:
    """Use the saved model to score each active series' risk of no sales in the four weeks after the latest week."""
    model = LinearModel.load(sales.sparkSession, model_path)
    return score_dormancy(build_snapshots(sales, latest_week(sales)), model).drop(
        "went_dormant"
    )


def train_launches(
    sales: DataFrame, model_path: str, holdout_weeks: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Train and save the launch model, holding out the last `holdout_weeks`. Return holdout predictions and actuals."""
    latest_yearweek = latest_week(sales)
    cutoff = add_weeks(latest_yearweek, -holdout_weeks)
    first_week = F.col("first_yearweek")
    examples = materialize(
        with_launch_features(materialize(find_launches(sales)), sales)
    )
    model = train_launch_model(
        examples.filter(first_week <= add_weeks(cutoff, 1 - HORIZON))
    )
    model.save(sales.sparkSession, model_path)
    holdout_df = examples.filter(
        (first_week > cutoff) & (first_week <= add_weeks(latest_yearweek, 1 - HORIZON))
    )
    return with_prediction(holdout_df, model).select(
        *SERIES_KEY, "first_yearweek", "actual_qty", "predicted_qty"
    )


def forecast_listings(
    sales: DataFrame, listings: DataFrame, model_path: str
) -> DataFrame:
    """Use the saved model to predict the first four weeks' sales of planned listings (series key, first_yearweek)."""
    columns = (*SERIES_KEY, "first_yearweek")
    require_columns(listings, columns, "the listings")
    model = LinearModel.load(sales.sparkSession, model_path)
    return with_prediction(
        with_launch_features(listings.select(*columns), sales), model
    ).select(*columns, "predicted_qty")


@scratch_scope()
def cluster_profiles(sales: DataFrame, output: str, clusters: int = 8) -> DataFrame:
    """Cluster the 52-week profiles. Write centroids to ``<output>/centres``; write and return ``<output>/members``."""
    clustering = cluster_shapes(profile_shapes(fill_gaps(sales)), clusters)
    overwrite_table(clustering.centres, f"{output}/centres")
    return overwrite_table(clustering.members, f"{output}/members")
