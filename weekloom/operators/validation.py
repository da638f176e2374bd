"""Validate raw sales and split them into typed rows and rows to quarantine."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekloom.functions.text import is_digits, is_quantity, is_week_code
from weekloom.functions.weeks import week_start_date, year_and_week
from weekloom.schema import SERIES_KEY


def is_valid_sale() -> Column:
    """Check whether a raw row has a valid week and a finite quantity. The result is never null."""
    return F.coalesce(is_week_code("yearweek") & is_quantity("qty"), F.lit(False))


def rejection_reason() -> Column:
    """Return a raw row's first validation failure, or null if the row is valid."""
    return (
        F.when(F.col("yearweek").isNull(), "missing_yearweek")
        .when(~is_digits("yearweek", 6), "malformed_yearweek")
        .when(~is_week_code("yearweek"), "impossible_week")
        .when(F.col("qty").isNull() | (F.trim("qty") == ""), "missing_qty")
        .when(~F.coalesce(is_quantity("qty"), F.lit(False)), "malformed_qty")
    )


def select_valid_sales(
    raw: DataFrame, keep: Sequence[str] = (), weeks: Iterable[int] | None = None
) -> DataFrame:
    """Return the valid rows with yearweek and qty cast to numeric types, plus the columns in `keep`.

    The source's own year and week columns are dropped because they are unreliable and inconsistently padded.
    The `weeks` filter uses the raw strings to allow predicate pushdown; a filter on the cast column is not pushed down.
    """
    if weeks is not None:
        raw = raw.filter(F.col("yearweek").isin([str(week) for week in weeks]))
    return raw.filter(is_week_code("yearweek") & is_quantity("qty")).select(
        *SERIES_KEY,
        F.col("yearweek").try_cast("int"),
        F.col("qty").try_cast("double"),
        *keep
    )


def select_rejected_sales(raw: DataFrame) -> DataFrame:
    """Return the invalid rows unchanged, with an added reason column."""
    return raw.filter(~is_valid_sale()).withColumn("reason", rejection_reason())


def with_calendar_columns(sales: DataFrame) -> DataFrame:
    """Project to the clean sales schema, adding the ISO year, ISO week and week start date (Monday)."""
    return sales.select(
        *SERIES_KEY,
        "yearweek",
        *year_and_week(),
        week_start_date("yearweek").alias("monday"),
        "qty"
    )
