"""Tests that launches, stockouts and level shifts in synthetic series are detected without false positives."""

import numpy as np
import pytest

from tests.helpers import collect_rows, make_sale, make_sales_df
from weekloom.models.level_shifts import find_best_step, detect_level_shifts
from weekloom.operators.lifecycle import launch_curves, estimate_stockout_losses

WEEKS = [year * 100 + week for year in range(2016, 2020) for week in range(1, 53)]
TIME = np.arange(len(WEEKS))
SEASONAL_COMPONENT = 10 * np.sin(2 * np.pi * TIME / 52)


def make_series(item, quantities, start=0, **segments):
    return [
        make_sale(week, float(qty), item, **segments)
        for week, qty in zip(WEEKS[start:], quantities)
    ]


def collect_stockout_losses(spark, rows):
    return collect_rows(
        estimate_stockout_losses(make_sales_df(spark, rows)),
        "product_seg3",
        "from_yearweek",
        "weeks_lost",
        "lost_qty",
    )


def test_only_gaps_in_steady_sales_count_as_stockouts(spark):
    steady_rows = [
        make_sale(202000 + week, 10.0)
        for week in range(1, 41)
        if week not in (20, 21, 22)
    ]
    slow_rows = [make_sale(202000 + week, 10.0, "slow") for week in range(1, 41, 4)]
    summer_rows = [
        make_sale(week, 10.0, "summer") for week in WEEKS if 14 <= week % 100 <= 39
    ]
    holiday_rows = [
        make_sale(week, 10.0, "holidays")
        for week in WEEKS
        if not 30 <= week % 100 <= 36
    ]
    stale_rows = [make_sale(week, 10.0, "stale") for week in [201703, *WEEKS[104:]]]
    assert collect_stockout_losses(
        spark, steady_rows + slow_rows + summer_rows + holiday_rows + stale_rows
    ) == [("kettle", 202020, 3, 30)]


def test_detects_long_and_closely_spaced_stockouts(spark):
    stockouts = {
        "long": range(60, 74),
        "over a year": range(60, 120),
        "twice": [*range(60, 68), *range(71, 79)],
    }
    rows = [
        make_sale(week, 10.0, item)
        for item in stockouts
        for index, week in enumerate(WEEKS)
        if index not in stockouts[item]
    ]
    assert sorted(collect_stockout_losses(spark, rows)) == [
        ("long", WEEKS[60], 14, 140),
        ("over a year", WEEKS[60], 60, 600),
        ("twice", WEEKS[60], 8, 80),
        ("twice", WEEKS[71], 8, 80),
    ]


def test_stockout_losses_account_for_seasonality(spark):
    peak_weeks = range(20, 24)
    rows = [
        make_sale(week, 50.0 if week % 100 in peak_weeks else 10.0)
        for week in WEEKS
        if week - 201800 not in peak_weeks
    ]
    assert collect_stockout_losses(spark, rows) == [("kettle", 201820, 4, 200)]


def test_detects_level_shifts_and_ignores_trend_seasonality_and_temporary_spikes(spark):
    rng = np.random.default_rng(0)
    signals = {
        "step": 0.2 * TIME + 12 * (TIME >= 123),
        "trend": 0.3 * TIME,
        "curve": 10 * 1.01**TIME,
        "boom": 15 * ((TIME >= 90) & (TIME < 110)),
    }
    rows = make_series("line", TIME, site="trend") + [
        make_sale(201401, 5.0, "stale"),
        *make_series("stale", 40 + SEASONAL_COMPONENT),
    ]
    for name, signal in signals.items():
        for item in range(50):
            rows += make_series(
                str(item),
                40 + SEASONAL_COMPONENT + signal + rng.normal(0, 2, len(TIME)),
                site=name,
            )
    shifts = collect_rows(
        detect_level_shifts(make_sales_df(spark, rows)),
        "region_seg3",
        "yearweek",
        "shift",
    )
    assert [site for site, _, _ in shifts] == ["step"] * 50
    assert all(
        abs(week - WEEKS[123]) <= 1 and abs(shift - 12) < 2 for _, week, shift in shifts
    )


def test_noise_free_downward_shift_is_measured_exactly(spark):
    shifts_df = detect_level_shifts(
        make_sales_df(spark, make_series("kettle", 50 + TIME % 52 - 8 * (TIME >= 70)))
    )
    assert collect_rows(shifts_df, "yearweek", "shift") == [
        (WEEKS[70], pytest.approx(-8))
    ]


def test_best_step_matches_brute_force_regression():
    totals = np.random.default_rng(1).normal(20, 3, 150)
    time = np.arange(len(totals))
    covariates = [time, np.eye(52)[time % 52]]
    fits = {
        step: np.linalg.lstsq(np.column_stack([time >= step, *covariates]), totals)
        for step in range(26, 125)
    }
    best_step = min(fits, key=lambda step: fits[step][1][0])
    assert find_best_step(totals, 26)[:2] == (
        best_step,
        pytest.approx(fits[best_step][0][0]),
    )


def test_launch_curve_ignores_isolated_early_sales(spark):
    ramp = np.minimum(np.arange(1, 31), 8)
    rows = make_series("old", [5] * 200)
    for item in range(100):
        rows += make_series(str(item), ramp * (1 + item % 5), start=60 + item)
    rows += [
        make_sale(WEEKS[20], 3.0, "7"),
        make_sale(WEEKS[30], 3.0, "lone"),
        make_sale(WEEKS[80], 3.0, "lone"),
    ]
    curve = sorted(
        collect_rows(
            launch_curves(make_sales_df(spark, rows)),
            "age_weeks",
            "series_count",
            "launch_index",
        )
    )
    assert [row[:2] for row in curve] == [(age, 100) for age in range(1, 27)]
    assert [row[2] for row in curve] == pytest.approx(ramp[:26] / ramp[:26].mean())
