"""Seasonality and group statistics."""

from pyspark.sql import DataFrame, SparkSession

from weekloom.jobs import sales as sales_jobs
from weekloom.jobs.handover import hand_over_exports
from weekloom.jobs.history import SeasonalityTable
from weekloom.operators import profiles, ranking, statistics
from weekloom.operators.feed import latest_figures, merge_figures
from weekloom.plans import inputs
from weekloom.schema import SERIES_KEY
from weekloom.sources.scratch import materialize, create_scratch_folder
from weekloom.sources.tables import overwrite_table


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gap-filled weekly rows, each with its group statistics and seasonality index."""
    return sales_jobs.export_seasonality(
        inputs.load_raw_sales(spark, data_dir), create_scratch_folder(spark)
    )


def seasonality_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seasonality table, then recompute only the groups affected by the feed."""
    seasonality_table = SeasonalityTable(spark, create_scratch_folder(spark))
    seasonality_table.load(inputs.sales(spark, data_dir))
    seasonality_table.refresh(inputs.table(spark, data_dir, "sellout_feed"))
    result = seasonality_table.table.read()
    return result.select(
        *SERIES_KEY, *[name for name in result.columns if name not in SERIES_KEY]
    )


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's count, sum, mean and standard deviation, the basis of its seasonality index."""
    return statistics.group_stats(inputs.load_filled_sales(spark, data_dir))


def group_stats_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, sum, mean and standard deviation per group, per channel within it and per item."""
    return statistics.stats_by_level(inputs.load_filled_sales(spark, data_dir))


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each assortment's mean quantity per week of the year."""
    return overwrite_table(
        profiles.weekly_profile(inputs.load_filled_sales(spark, data_dir)),
        create_scratch_folder(spark),
    )


def weekly_profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the weekly profiles of the selected assortments as one CSV file."""
    slices = inputs.table(spark, data_dir, "export_slices")
    return sales_jobs.export_profiles(
        inputs.load_raw_sales(spark, data_dir), slices, create_scratch_folder(spark)
    )


def weekly_export_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export to the same two paths before and after merging the feed, and return what consumers read."""
    sales = inputs.sales(spark, data_dir)
    slices = inputs.table(spark, data_dir, "export_slices")
    feed_updates = materialize(
        latest_figures(inputs.table(spark, data_dir, "sellout_feed"))
    )
    export_dir = create_scratch_folder(spark)
    export_paths = f"{export_dir}/seasonality", f"{export_dir}/profiles"
    first_run = hand_over_exports(sales, slices, *export_paths)
    second_run = hand_over_exports(
        merge_figures(sales, feed_updates), slices, *export_paths
    )
    return first_run.selectExpr("1 AS run_no", "*").union(
        second_run.selectExpr("2", "*")
    )


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank series by their cumulative share of their product group's yearly volume."""
    return ranking.abc_classes(inputs.sales(spark, data_dir))


def seasonal_index_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the row-level seasonality index by group and week of the year, with its spread across years."""
    return profiles.seasonal_index_by_week(inputs.load_filled_sales(spark, data_dir))


def ratio_to_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate each group's seasonality from its trend with a centred one-year moving average."""
    return profiles.ratio_to_moving_average(inputs.sales(spark, data_dir))


def deseasonalized_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deseasonalize each row with its assortment's weekly profile to estimate underlying demand."""
    return profiles.deseasonalize(
        inputs.load_filled_sales(spark, data_dir, reused=True)
    )


def outlier_capped_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap outliers at three standard deviations from the series mean."""
    return statistics.cap_outliers(
        inputs.load_filled_sales(spark, data_dir, reused=True)
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's weekly sales year over year, overall and like for like."""
    return profiles.year_over_year(inputs.sales(spark, data_dir))


def peak_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each assortment's peak four-week window."""
    return profiles.peak_season(inputs.load_filled_sales(spark, data_dir))


def seasonal_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each series' seasonal strength by how closely it matches its previous year."""
    return profiles.seasonal_strength(inputs.sales(spark, data_dir))


def approx_qty_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each group's weekly quantities."""
    return statistics.approx_quantiles(inputs.load_filled_sales(spark, data_dir))


def approx_selling_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of series with sales per product group, by week, by year and overall."""
    return statistics.approx_selling_series(inputs.sales(spark, data_dir))
