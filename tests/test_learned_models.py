"""Tests for the ML models, evaluated on holdout weeks or against brute-force search."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.helpers import (
    assert_same_rows,
    make_df,
    collect_rows,
    make_sale,
    make_sales_df,
    run_sql_grouped,
)
from weekloom.functions.weeks import add_weeks
from weekloom.jobs import training
from weekloom.models.neighbours import find_similar_shapes
from weekloom.models.shapes import cluster_shapes, profile_shapes
from weekloom.operators.calendars import latest_week
from weekloom.plans import inputs, modelling, get_queries
from weekloom.schema import ASSORTMENT_KEY, SERIES_KEY, SERIES_WEEK_KEY
from weekloom.session import run_concurrently

SHAPE_SCHEMA = (
    ", ".join(f"{name} string" for name in ASSORTMENT_KEY) + ", shape array<double>"
)


def get_totals_around_cutoff(data_dir, cutoff):
    """Yield each series key with its totals for the four weeks up to the cutoff and the four after it.

    Series with no rows in the four weeks up to the cutoff are skipped.
    """
    weeks = [add_weeks(cutoff, offset) for offset in range(-3, 5)]
    for series_key, rows in run_sql_grouped(
        data_dir, "typed_sales", SERIES_KEY
    ).items():
        if any(row["yearweek"] in weeks[:4] for row in rows):
            totals = [
                sum(row["qty"] for row in rows if row["yearweek"] == week)
                for week in weeks
            ]
            yield series_key, totals[:4], dict(zip(weeks[4:], totals[4:]))


@pytest.fixture(scope="module")
def sales(spark, sample_dir):
    return inputs.sales(spark, sample_dir)


@pytest.fixture(scope="module")
def cutoff(sales):
    return add_weeks(latest_week(sales), -4)


def test_demand_model_beats_baseline_and_reloads_for_inference(
    sales, cutoff, sample_dir, tmp_path
):
    holdout_df = training.train_demand(sales, str(tmp_path))
    assert_same_rows(
        collect_rows(holdout_df.drop("predicted_qty")),
        [
            (*series_key, week, qty, sum(recent_totals) / 4)
            for series_key, recent_totals, holdout_totals in get_totals_around_cutoff(
                sample_dir, cutoff
            )
            for week, qty in holdout_totals.items()
        ],
    )
    quantities = np.array(
        collect_rows(holdout_df, "actual_qty", "baseline_qty", "predicted_qty")
    )
    assert quantities[:, 2].min() >= 0
    actual, baseline, predicted = np.log1p(quantities.clip(0)).T
    assert (
        np.square(predicted - actual).sum() <= 0.96 * np.square(baseline - actual).sum()
    )

    forecast_df = training.forecast_demand(
        sales.filter(F.col("yearweek") <= cutoff), str(tmp_path)
    )
    assert_same_rows(
        collect_rows(forecast_df), collect_rows(holdout_df.drop("actual_qty"))
    )


def test_dormancy_model_ranks_dormant_series_first_and_reloads_for_inference(
    sales, cutoff, sample_dir, tmp_path
):
    holdout_df = training.train_dormancy(sales, str(tmp_path))
    expected = [
        (*series_key, max(holdout_totals.values()) <= 0)
        for series_key, _, holdout_totals in get_totals_around_cutoff(
            sample_dir, cutoff
        )
    ]
    assert_same_rows(collect_rows(holdout_df.drop("risk")), expected)
    went_dormant, risk = map(
        np.array, zip(*collect_rows(holdout_df, "went_dormant", "risk"))
    )
    assert 0 <= risk.min() <= risk.max() <= 1
    assert np.mean(risk[went_dormant, None] > risk[~went_dormant]) >= 0.85

    forecast_df = training.forecast_dormancy(
        sales.filter(F.col("yearweek") <= cutoff), str(tmp_path)
    )
    assert_same_rows(
        collect_rows(forecast_df), collect_rows(holdout_df.drop("went_dormant"))
    )


@pytest.mark.parametrize(
    ("train", "columns"),
    [
        (training.train_demand, (*SERIES_WEEK_KEY, "predicted_qty")),
        (training.train_dormancy, (*SERIES_KEY, "risk")),
    ],
)
def test_holdout_quantities_do_not_leak_into_training(
    spark, awkward_dir, tmp_path, train, columns
):
    sales = inputs.sales(spark, awkward_dir)
    perturbed_df = sales.withColumn(
        "qty",
        F.expr(f"IF(yearweek > {add_weeks(latest_week(sales), -4)}, 900 - qty, qty)"),
    )
    assert_same_rows(
        *[
            collect_rows(train(df, str(tmp_path)), *columns)
            for df in (sales, perturbed_df)
        ]
    )


@pytest.mark.parametrize("weeks", [6, 30], ids=["no past", "a past without variety"])
def test_models_handle_short_or_constant_history(spark, tmp_path, weeks):
    constant_df = make_sales_df(
        spark, [make_sale(202001 + week, 5.0) for week in range(weeks)]
    )
    predicted = [
        qty
        for (qty,) in collect_rows(
            training.train_demand(constant_df, str(tmp_path)), "predicted_qty"
        )
    ]
    assert predicted == pytest.approx([5] * 4)
    assert collect_rows(
        training.train_dormancy(constant_df, str(tmp_path)), "risk"
    ) == [(0.5 if weeks == 6 else 0,)]


def test_all_models_handle_series_with_extreme_quantities(spark, tmp_path):
    sales = generate_edge_case_tables(seed=2, latest=202051)["weekly_sellout"]
    for site, quantities in {
        "huge": ["1.7e308", "1.7e308", "-1.7e308"],
        "tiny": ["1e-320", "0", "4e-320"],
    }.items():
        weekly_sales = [
            (str(add_weeks(202051, -lag)), quantities[lag % 3]) for lag in range(140)
        ]
        sales += [
            ("N1", None, "G1", "C1", site, "item", week, None, None, qty)
            for week, qty in weekly_sales * 2
        ]
    # Season offsets need countries to compare, and the launch model needs a recent launch.
    for country, num_weeks in (("N7", 60), ("N8", 60), ("N9", 10)):
        weekly_sales = [
            (str(add_weeks(202051, -lag)), str(lag % 9)) for lag in range(num_weeks)
        ]
        sales += [
            (country, None, "G1", "C1", "S1", "item", week, None, None, qty)
            for week, qty in weekly_sales
        ]
    data_dir = write_tables(tmp_path, {"weekly_sellout": sales})
    models = [
        query
        for query in get_queries().values()
        if query.__module__ == modelling.__name__
    ]
    assert all(
        run_concurrently(
            spark,
            *[
                lambda model=model: collect_rows(model(spark, data_dir))
                for model in models
            ],
        )
    )


def standardized(curve):
    return (curve - curve.mean()) / curve.std()


def get_full_year_profiles(data_dir):
    profiles = run_sql_grouped(data_dir, "weekly_profile", ASSORTMENT_KEY)
    curves = {
        assortment: np.array(
            [row["qty_mean"] for row in sorted(rows, key=lambda row: row["iso_week"])]
        )
        for assortment, rows in profiles.items()
    }
    return {
        assortment: curve
        for assortment, curve in curves.items()
        if len(curve) == 52 and np.ptp(curve) > 0
    }


def test_clusters_are_compact_and_centroids_equal_member_means(spark, sample_dir):
    curves = get_full_year_profiles(sample_dir)
    clusters = cluster_shapes(
        profile_shapes(inputs.load_filled_sales(spark, sample_dir))
    )
    members = collect_rows(clusters.members)
    shapes = np.array([standardized(curves[row[:4]]) for row in members])
    labels = np.array([row[6] for row in members])
    centroids = np.array([shapes[labels == label].mean(axis=0) for label in range(8)])
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]

    assert_same_rows(
        [row[:6] for row in members],
        [(*key, curve.mean(), curve.std()) for key, curve in curves.items()],
    )
    centroid_rows = [
        (label, week + 1, value) for (label, week), value in np.ndenumerate(centroids)
    ]
    assert_same_rows(collect_rows(clusters.centres), centroid_rows)
    assert [row[7] for row in members] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert (
        np.square(assigned_distances).sum()
        <= 0.65 * np.square(shapes - shapes.mean(axis=0)).sum()
    )


def compute_match_precision(result_df, shapes, slack):
    """Validate every match and return the fraction at most `slack` below the true fifth-best correlation."""
    matches_by_key = defaultdict(list)
    for row in sorted(collect_rows(result_df), key=lambda row: row[4]):
        matches_by_key[row[:4]].append(row[4:])
    hits = []
    for product in {key[1] for key in shapes}:
        keys = [key for key in shapes if key[1] == product]
        matrix = np.array([shapes[key] for key in keys])
        for key in keys:
            exact_scores = dict(zip(keys, matrix @ shapes[key] / 52))
            del exact_scores[key]
            matches = {
                (country, product, channel, site): score
                for _, _, country, channel, site, score in matches_by_key[key]
            }
            top_scores = sorted(exact_scores.values(), reverse=True)[:5]
            assert [match[:2] for match in matches_by_key[key]] == [
                (rank + 1, len(exact_scores)) for rank in range(len(top_scores))
            ]
            assert len(matches) == len(top_scores)
            assert list(matches.values()) == pytest.approx(
                sorted((exact_scores[match_key] for match_key in matches), reverse=True)
            )
            hits += [score >= top_scores[-1] - slack for score in matches.values()]
    return np.mean(hits)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_similar_profiles_are_exact_in_small_product_groups(spark, request, data):
    data_dir = request.getfixturevalue(data)
    shapes = {
        key: standardized(curve)
        for key, curve in get_full_year_profiles(data_dir).items()
    }
    assert (
        compute_match_precision(
            modelling.approx_similar_profiles(spark, data_dir), shapes, slack=1e-9
        )
        == 1
    )


def test_similar_profiles_have_high_precision_in_large_product_group(spark):
    rng = np.random.default_rng(0)
    waves = np.sin(np.linspace(0, 2 * np.pi, 52) + rng.uniform(0, 2 * np.pi, (2000, 1)))
    waves += rng.normal(0, 0.5, waves.shape)
    waves[:600] = waves[0]
    keys = [
        ("N1", None if site > 3 else "G1", "C1", str(site))
        for site in range(len(waves))
    ]
    shapes = dict(zip(keys, map(standardized, waves)))
    result_df = find_similar_shapes(
        make_df(spark, SHAPE_SCHEMA, [(*key, shape) for key, shape in shapes.items()]),
        cell_size=64,
    )
    assert compute_match_precision(result_df, shapes, slack=0.02) >= 0.95
