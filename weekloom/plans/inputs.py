"""The input tables of the named queries, each stored as ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from weekloom.operators.gaps import fill_gaps
from weekloom.operators.validation import select_valid_sales
from weekloom.sources.sales import select_sales_as_strings
from weekloom.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/{name}.parquet")


def load_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_sales_as_strings(table(spark, data_dir, "weekly_sellout"))


def sales(
    spark: SparkSession, data_dir: str, weeks: Iterable[int] | None = None
) -> DataFrame:
    return select_valid_sales(load_raw_sales(spark, data_dir), weeks=weeks)


def load_filled_sales(
    spark: SparkSession, data_dir: str, reused: bool = False
) -> DataFrame:
    return fill_gaps(sales(spark, data_dir), reused)
