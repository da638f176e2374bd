"""Data quality checks on the sales data."""

from pyspark.sql import DataFrame, SparkSession

from weekloom.operators import quality
from weekloom.plans import inputs


def week_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate week codes against the source's year and week columns, and repair invalid ones."""
    return quality.repair_week_codes(inputs.load_raw_sales(spark, data_dir))


def repeated_series_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate series-weeks, which are double-counted in the statistics."""
    return quality.repeated_series_weeks(inputs.sales(spark, data_dir))


def segment_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segment codes whose case or padding splits one series into several."""
    return quality.find_spelling_variants(inputs.load_raw_sales(spark, data_dir))


def week53_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sales each group loses when week 53 is dropped."""
    return quality.week53_loss(inputs.sales(spark, data_dir))


def site_week_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of active series that reported per site and week, to detect missed uploads."""
    return quality.site_week_completeness(inputs.sales(spark, data_dir))
