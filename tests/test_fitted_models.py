"""Check the fitted models and approximate sketches against naive reference implementations."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tests.helpers import (
    assert_same_rows,
    collect_rows,
    make_sale,
    make_sales_df,
    run_sql_grouped,
)
from weekloom.models.arima import seasonal_arima_forecast
from weekloom.models.clipping import sigma_clipped_stats
from weekloom.models.level_season import fit_level_season
from weekloom.operators.gaps import fill_gaps
from weekloom.plans import inputs, modelling, seasonal
from weekloom.schema import ASSORTMENT_KEY, GROUP_KEY, SERIES_KEY


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_week_range(first_week, count):
    """Return `count` consecutive yearweek codes from `first_week`, assuming 52-week years."""
    start = first_week // 100 * 52 + first_week % 100 - 1
    return [slot // 52 * 100 + slot % 52 + 1 for slot in range(start, start + count)]


def iter_weekly_totals(data_dir):
    for series, rows in run_sql_grouped(data_dir, "moving_average", SERIES_KEY).items():
        weeks, totals = zip(*sorted((row["yearweek"], row["qty"]) for row in rows))
        yield series, weeks, totals


def test_tuned_smoothing_matches_reference(spark, data_dir):
    expected = []
    for series, _, totals in iter_weekly_totals(data_dir):
        if len(totals) >= 3:
            fits = []
            for alpha in (tenths / 10 for tenths in range(1, 10)):
                level, sse = totals[0], 0.0
                for qty in totals[1:]:
                    sse += (qty - level) ** 2
                    level += alpha * (qty - level)
                fits.append((alpha, sse / (len(totals) - 1), level))
            min_mse = min(mse for _, mse, _ in fits)
            expected.append(
                (
                    *series,
                    len(totals),
                    *next(fit for fit in fits if fit[1] <= min_mse * (1 + 1e-9)),
                )
            )
    assert_same_rows(
        collect_rows(modelling.tuned_smoothing_forecast(spark, data_dir)), expected
    )


def test_holt_winters_matches_reference(spark, data_dir):
    groups = run_sql_grouped(data_dir, "drop_week53", GROUP_KEY)
    latest_week = max(row["yearweek"] for rows in groups.values() for row in rows)
    expected = []
    for group, rows in groups.items():
        qty_by_week = Counter()
        for row in rows:
            qty_by_week[row["yearweek"]] += row["qty"]
        x = [
            qty_by_week[week]
            for week in make_week_range(min(qty_by_week), 2000)
            if week <= latest_week
        ]
        if len(x) >= 104:
            level = np.mean(x[:52])
            trend, season = (np.mean(x[52:104]) - level) / 52, {
                t: x[t] - level for t in range(52)
            }
            for t in range(52, len(x)):
                new_level = 0.3 * (x[t] - season[t - 52]) + 0.7 * (level + trend)
                season[t] = 0.2 * (x[t] - new_level) + 0.8 * season[t - 52]
                level, trend = new_level, 0.05 * (new_level - level) + 0.95 * trend
            future_weeks = enumerate(make_week_range(latest_week, 5)[1:], 1)
            expected += [
                (*group, h, week, level + h * trend + season[len(x) + h - 53])
                for h, week in future_weeks
            ]
    assert_same_rows(
        collect_rows(modelling.holt_winters_forecast(spark, data_dir)), expected
    )


def test_trend_season_regression_matches_reference(spark, data_dir):
    expected = []
    for series, weeks, totals in iter_weekly_totals(data_dir):
        if (n := len(totals)) >= 104:
            yearweeks = make_week_range(weeks[0], n + 4)
            angle = 2 * np.pi * (np.array(yearweeks) % 100) / 52
            fourier_terms = [
                trig_fn(harmonic * angle)
                for trig_fn in (np.sin, np.cos)
                for harmonic in (1, 2)
            ]
            design = np.column_stack(
                [np.ones(n + 4), np.arange(1, n + 5), *fourier_terms]
            )
            fitted = design @ np.linalg.pinv(design[:n]) @ totals
            r2 = (
                1 - np.mean((fitted[:n] - totals) ** 2) / np.var(totals)
                if len(set(totals)) > 1
                else None
            )
            expected += [
                (*series, h, yearweeks[n + h - 1], fitted[n + h - 1], r2)
                for h in range(1, 5)
            ]
    assert_same_rows(
        collect_rows(modelling.trend_season_regression(spark, data_dir)), expected
    )


def reference_sigma_clip(quantities):
    counts, iterations = Counter(map(Fraction, quantities)), 0
    while True:
        mean = sum(qty * count for qty, count in counts.items()) / counts.total()
        variance = (
            sum((qty - mean) ** 2 * count for qty, count in counts.items())
            / counts.total()
        )
        inliers = Counter(
            {
                qty: count
                for qty, count in counts.items()
                if (qty - mean) ** 2 <= 9 * variance
            }
        )
        if inliers == counts or iterations == 10:
            return (
                len(quantities),
                iterations,
                counts.total(),
                float(mean),
                float(variance) ** 0.5,
            )
        counts, iterations = inliers, iterations + 1


def test_sigma_clipping_matches_reference(spark, awkward_dir):
    groups = run_sql_grouped(awkward_dir, "gap_filled", GROUP_KEY)
    expected = [
        (*group, *reference_sigma_clip([row["qty"] for row in rows]))
        for group, rows in groups.items()
    ]
    result = sigma_clipped_stats(inputs.load_filled_sales(spark, awkward_dir))
    assert_same_rows(collect_rows(result), expected)


def test_sigma_clipping_stops_after_ten_iterations_and_leaves_constant_groups_unclipped(
    spark,
):
    quantities = {
        "ladder": [1.0] * 30 + [100.0**power for power in range(1, 14)],
        "constant": [0.1] * 43,
    }
    rows = [
        make_sale(202001 + week, qty, site=site)
        for site in quantities
        for week, qty in enumerate(quantities[site])
    ]
    result = sigma_clipped_stats(fill_gaps(make_sales_df(spark, rows)))
    assert sorted(collect_rows(result, "region_seg3", "rounds", "kept_size")) == [
        ("constant", 0, 43),
        ("ladder", 10, 33),
    ]


def test_level_season_fit_matches_reference(spark, awkward_dir):
    def update_factors(cells, fixed_factors):
        totals, divisors = Counter(), Counter()
        for key, fixed_key, qty in cells:
            totals[key] += qty
            divisors[key] += fixed_factors[fixed_key]
        return {
            key: totals[key] / divisor if divisor else 0.0
            for key, divisor in divisors.items()
        }

    expected = []
    for assortment, rows in run_sql_grouped(
        awkward_dir, "gap_filled", ASSORTMENT_KEY
    ).items():
        cells = [
            (
                (row["product_seg1"], row["product_seg3"]),
                row["iso_week"],
                max(row["qty"], 0),
            )
            for row in rows
        ]
        indices = {week: 1.0 for _, week, _ in cells}
        for _ in range(10):
            indices = update_factors(
                [(week, item, qty) for item, week, qty in cells],
                update_factors(cells, indices),
            )
        mean = np.mean(list(indices.values()))
        expected += [
            (*assortment, week, index / mean if mean else 0.0)
            for week, index in indices.items()
        ]
    assert_same_rows(
        collect_rows(fit_level_season(inputs.sales(spark, awkward_dir))), expected
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = run_sql_grouped(data_dir, "gap_filled", GROUP_KEY)
    result = collect_rows(seasonal.approx_qty_quantiles(spark, data_dir))
    assert {row[:3]: row[3] for row in result} == {
        group: len(rows) for group, rows in groups.items()
    }
    for row in result:
        sorted_qty = sorted(group_row["qty"] for group_row in groups[row[:3]])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            ranks = range(
                bisect_left(sorted_qty, estimate) + 1,
                bisect_right(sorted_qty, estimate) + 1,
            )
            assert (
                min(abs(rank - quantile * len(sorted_qty)) for rank in ranks)
                <= 0.002 * len(sorted_qty) + 1
            )


def test_approx_selling_series_counts_are_within_tolerance(spark, data_dir):
    series_by_period = defaultdict(list)
    for series, rows in run_sql_grouped(data_dir, "typed_sales", SERIES_KEY).items():
        for row in (row for row in rows if row["qty"] > 0):
            product = row["product_seg2"]
            year = row["iso_year"]
            week = row["iso_week"]
            for period in (
                ("week", product, year, week),
                ("year", product, year, None),
                ("all", product, None, None),
            ):
                series_by_period[period].append(series)
    result = collect_rows(seasonal.approx_selling_series(spark, data_dir))
    assert {row[:4]: row[4] for row in result} == {
        period: len(rows) for period, rows in series_by_period.items()
    }
    for row in result:
        assert row[5] == pytest.approx(
            len(set(series_by_period[row[:4]])), rel=0.05, abs=1
        )


def test_arima_selects_expected_order_and_has_calibrated_prediction_intervals(spark):
    rng = np.random.default_rng(0)
    weeks = make_week_range(201501, 264)

    def simulate_ar1():
        values = [0.0]
        for shock in rng.normal(size=len(weeks) - 1):
            values.append(0.7 * values[-1] + shock)
        return 50 + np.array(values)

    simulators = {
        "noise": lambda: 50 + rng.normal(size=len(weeks)),
        "walk": lambda: 50 + rng.normal(size=len(weeks)).cumsum(),
        "autoregressive": simulate_ar1,
        "seasonal": lambda: (
            rng.uniform(0, 100, 52) + rng.normal(size=(6, 52)).cumsum(axis=0)
        ).ravel()[: len(weeks)],
    }
    actuals = {
        (kind, str(item)): dict(zip(weeks, simulate()))
        for kind, simulate in simulators.items()
        for item in range(60)
    }
    train_rows = [
        make_sale(week, qty[week], item, site=kind)
        for (kind, item), qty in actuals.items()
        for week in weeks[:-4]
    ]
    result = seasonal_arima_forecast(make_sales_df(spark, train_rows)).toPandas()
    result["actual"] = [
        actuals[row.region_seg3, row.product_seg3][row.yearweek]
        for row in result.itertuples()
    ]
    result["is_covered"] = result.actual.between(result.lower_qty, result.upper_qty)
    by_kind = result.groupby("region_seg3")

    assert by_kind.model.agg(lambda names: names.mode()[0]).to_dict() == {
        "noise": "ARIMA(0,0,0)(0,0,0)[52]",
        "walk": "ARIMA(0,1,0)(0,0,0)[52]",
        "autoregressive": "ARIMA(1,0,0)(0,0,0)[52]",
        "seasonal": "ARIMA(0,0,0)(0,1,0)[52]",
    }
    assert by_kind.is_covered.mean().between(0.7, 0.9).all()
    assert (result.actual - result.fcst)[result.horizon == 1].std() < 1.15


def test_arima_forecasts_every_series_including_short_and_constant_ones(
    spark, awkward_dir
):
    result = modelling.seasonal_arima_forecast(spark, awkward_dir)
    histories = {
        series: totals for series, _, totals in iter_weekly_totals(awkward_dir)
    }
    forecasts = collect_rows(result, *SERIES_KEY, "lower_qty", "fcst", "upper_qty")
    assert Counter(row[:6] for row in forecasts) == dict.fromkeys(histories, 4)
    for *series, lower, fcst, upper in forecasts:
        totals = histories[tuple(series)]
        assert (
            (lower, upper) == (None, None)
            if len(totals) == 1
            else -np.inf < lower <= fcst <= upper < np.inf
        )
        assert len(set(totals)) > 1 or fcst == totals[0]
