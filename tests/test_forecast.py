import pytest
from tests.helpers import assert_same_rows, collect_rows, make_sale, make_sales_df
from weekloom.operators.evaluation import backtest
from weekloom.operators.forecast import (
    ForecastWeeks,
    flat_forecast,
    future_rows,
    seasonal_forecast,
)

TWO_SUMMER_SALES = [
    make_sale(201524 + week, 10.0 * (week + 1)) for week in range(8)
] + [make_sale(201624 + week, 20.0 * (week + 1)) for week in range(4)]


def test_recent_mean_is_scaled_by_seasonal_profile(spark):
    sales = make_sales_df(spark, TWO_SUMMER_SALES)
    result = seasonal_forecast(sales, ForecastWeeks.at_latest(sales))
    recent = [
        (201624, 20, 0, 15, 0),
        (201625, 40, 0, 30, 0),
        (201626, 60, 0, 45, 0),
        (201627, 80, 0, 60, 0),
    ]
    future = [
        (201628 + week, 0, 50, profile, 50 * profile / 37.5)
        for week, profile in enumerate([50, 60, 70, 80])
    ]
    assert_same_rows(
        collect_rows(
            result, "yearweek", "qty", "fcst", "profile_qty", "fcst_time_series"
        ),
        recent + future,
    )


def test_recent_window_and_horizon_are_configurable(spark):
    sales = make_sales_df(spark, TWO_SUMMER_SALES)
    weeks = ForecastWeeks((201627,), recent_weeks=2, horizon=1)
    assert_same_rows(
        collect_rows(future_rows(sales, weeks), "yearweek", "fcst_time_series"),
        [(201628, 70 * 50 / 52.5)],
    )
    assert collect_rows(
        flat_forecast(sales, weeks), "horizon", "yearweek", "recent_rows", "fcst"
    ) == [(1, 201628, 2, 70)]


def test_horizon_beyond_a_year_repeats_the_profile(spark):
    future_df = future_rows(
        make_sales_df(spark, TWO_SUMMER_SALES), ForecastWeeks((201627,), horizon=54)
    )
    forecast_by_week = dict(collect_rows(future_df, "yearweek", "fcst_time_series"))
    assert len(forecast_by_week) == 54
    assert forecast_by_week[201729] == forecast_by_week[201629] == 80


def test_future_week_53_is_kept_without_a_profile(spark):
    sales = make_sales_df(
        spark,
        [
            make_sale(201501, 6.0),
            make_sale(201552, 4.0),
            make_sale(201510, 9.0, item="delisted"),
        ],
    )
    result = collect_rows(
        future_rows(sales),
        "product_seg3",
        "yearweek",
        "fcst",
        "profile_qty",
        "fcst_time_series",
    )
    expected = [
        (201553, 1, 0, 0),
        (201601, 1, 6, 6),
        (201602, 1, 0, 0),
        (201603, 1, 0, 0),
    ]
    assert_same_rows(result, [("kettle", *row) for row in expected])


def test_forecast_is_zero_when_profile_values_sum_to_zero(spark):
    sales = make_sales_df(
        spark,
        [
            make_sale(201904, 5.0),
            make_sale(202001, 0.1),
            make_sale(202002, 0.2),
            make_sale(202003, -0.3),
        ],
    )
    assert {
        forecast for (forecast,) in collect_rows(future_rows(sales), "fcst_time_series")
    } == {0}


def test_backtest_does_not_leak_data_after_forecast_origin(spark):
    intermittent_sales = [
        make_sale(201620, 8.0, item="toaster"),
        make_sale(201629, 5.0, item="toaster"),
    ]
    holdout_sales = [make_sale(201628, 1000.0), make_sale(201631, 7.0)]
    result = backtest(
        make_sales_df(spark, TWO_SUMMER_SALES + intermittent_sales + holdout_sales),
        latest=201631,
    )
    assert_same_rows(
        collect_rows(
            result, "product_seg3", "horizon", "fcst_time_series", "actual_qty"
        ),
        [
            ("kettle", 1, 200 / 3, 1000),
            ("kettle", 2, 80, 0),
            ("kettle", 3, 280 / 3, 0),
            ("kettle", 4, 320 / 3, 7),
        ],
    )


@pytest.mark.parametrize(
    "settings", [{"origins": ()}, {"recent_weeks": 0}, {"horizon": 0}]
)
def test_empty_windows_are_rejected(settings):
    with pytest.raises(ValueError, match="a forecast needs"):
        ForecastWeeks(**{"origins": (202001,), **settings})
