"""Tests for gap filling and the statistics built on it, using hand-computed cases and invariants."""

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_rows, make_sale, make_sales_df
from weekloom.operators import profiles, series
from weekloom.operators.calendars import monthly_totals
from weekloom.operators.gaps import fill_gaps, find_missing_weeks
from weekloom.operators.histories import weekly_histories
from weekloom.plans import inputs

YEAR_BOUNDARY_SALES = [make_sale(201551, 10.0), make_sale(201602, 20.0)]


def test_filled_sales_have_no_missing_weeks(spark, awkward_dir):
    assert find_missing_weeks(inputs.load_filled_sales(spark, awkward_dir)).isEmpty()


def test_fill_gaps_preserves_duplicates_and_reported_zeros(spark):
    sales_df = make_sales_df(
        spark,
        [
            make_sale(202001, 2.0),
            make_sale(202001, 2.0),
            make_sale(202002, 0.0),
            make_sale(202004, -1.0),
        ],
    )
    assert sorted(
        collect_rows(fill_gaps(sales_df), "yearweek", "qty", "is_filled")
    ) == [
        (202001, 2, False),
        (202001, 2, False),
        (202002, 0, False),
        (202003, 0, True),
        (202004, -1, False),
    ]


def test_fills_maximum_length_series(spark):
    sales_df = make_sales_df(spark, [make_sale(190001, 1.0), make_sale(209953, 2.0)])
    assert collect_rows(weekly_histories(sales_df), "totals") == [
        ([1.0] + [0.0] * (200 * 52 - 1),)
    ]
    assert set(
        collect_rows(profiles.weekly_profile(fill_gaps(sales_df)), "size", "year_count")
    ) == {(200, 200)}


def test_interpolation_distances_include_week_53(spark):
    result_df = series.interpolate_gaps(make_sales_df(spark, YEAR_BOUNDARY_SALES))
    assert sorted(collect_rows(result_df, "yearweek", "qty")) == [
        (201551, 10),
        (201552, 12.5),
        (201601, 17.5),
        (201602, 20),
    ]


@pytest.mark.parametrize(
    ("window", "expected"),
    [(1, [10, 0, 0, 20]), (2, [10, 5, 0, 10]), (52, [10, 5, 10 / 3, 7.5])],
)
def test_moving_average_window_is_configurable(spark, window, expected):
    result_df = series.moving_average(make_sales_df(spark, YEAR_BOUNDARY_SALES), window)
    assert [
        ma for _, ma in sorted(collect_rows(result_df, "yearweek", "ma"))
    ] == expected


def test_monthly_totals_prorate_week_across_months(spark):
    result_df = monthly_totals(make_sales_df(spark, [make_sale(202053, 14.0)]))
    assert sorted(
        collect_rows(result_df, F.col("month_start").cast("string"), "qty")
    ) == [("2020-12-01", 8), ("2021-01-01", 6)]
