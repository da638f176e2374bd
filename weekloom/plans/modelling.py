"""Statistical and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from weekloom.jobs import training
from weekloom.models import (
    arima,
    clipping,
    level_season,
    neighbours,
    regression,
    shapes,
    smoothing,
)
from weekloom.plans import inputs
from weekloom.sources.scratch import create_scratch_folder


def demand_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify series as smooth, erratic, intermittent or lumpy, to guide the choice of forecast method."""
    return smoothing.classify_demand(inputs.sales(spark, data_dir))


def intermittent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast intermittent demand with Croston's method."""
    return smoothing.croston_forecast(inputs.sales(spark, data_dir))


def tuned_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with exponential smoothing, tuning the smoothing factor per series."""
    return smoothing.tuned_smoothing_forecast(inputs.sales(spark, data_dir))


def holt_winters_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each group with Holt-Winters smoothing of level, trend and yearly seasonality."""
    return smoothing.holt_winters_forecast(inputs.sales(spark, data_dir))


def trend_season_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series with a long history by regression on a trend and smooth yearly seasonality."""
    return regression.trend_season_forecast(inputs.sales(spark, data_dir))


def seasonal_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series using its best-fitting seasonal autoregressive model, with 80% prediction intervals."""
    return arima.seasonal_arima_forecast(inputs.sales(spark, data_dir))


def sigma_clipped_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's mean and standard deviation, using sigma clipping for robustness to outliers."""
    return clipping.sigma_clipped_stats(inputs.load_filled_sales(spark, data_dir))


def level_season_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weekly indices jointly with series levels, so launches and delistings are not mistaken for seasonality."""
    return level_season.fit_level_season(inputs.sales(spark, data_dir))


def profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assortments into eight clusters by seasonal profile, and save each cluster's profile."""
    return training.cluster_profiles(
        inputs.sales(spark, data_dir), create_scratch_folder(spark)
    )


def season_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's seasonal lag in weeks relative to the rest of its product group."""
    return shapes.season_offsets(inputs.load_filled_sales(spark, data_dir))


def approx_similar_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each assortment's five approximate nearest neighbours by seasonal profile within its product group."""
    return neighbours.find_similar_shapes(
        shapes.profile_shapes(inputs.load_filled_sales(spark, data_dir))
    )


def global_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one demand model for all series, and evaluate it on the last four weeks."""
    return training.train_demand(
        inputs.sales(spark, data_dir), create_scratch_folder(spark)
    )


def dormancy_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model that predicts which series will stop selling, and evaluate it on the last four weeks."""
    return training.train_dormancy(
        inputs.sales(spark, data_dir), create_scratch_folder(spark)
    )


def new_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model of a new series' first four weeks, and evaluate it on the last year's launches."""
    return training.train_launches(
        inputs.sales(spark, data_dir), create_scratch_folder(spark)
    )
