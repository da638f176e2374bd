from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df
from weekloom.llm import queries, whitening
from weekloom.llm.running_whitening import IncrementalWhitening
from weekloom.llm.spectrum import (
    characteristic_polynomial,
    eigenvectors,
    leading_eigenvalues,
    find_positive_root,
)
from weekloom.llm.whitening import Grid, fit_whitening, identity_error, whiten


def make_embeddings_df(spark, vectors, ids=None):
    rows = zip(ids or range(len(vectors)), vectors)
    df = make_df(spark, "vec_id long, embedding array<double>", list(rows))
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in ("point", "whitened", "length", "count", "cell")
        }
    )


def reference_characteristic_polynomial(matrix):
    """Compute the characteristic polynomial with the Faddeev-LeVerrier recurrence in integer arithmetic."""
    identity = np.eye(len(matrix), dtype=int).astype(object)
    coefficients, power = [1], 0 * identity
    for step in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[0] * identity)
        coefficients.insert(0, -power.trace() // step)
    return coefficients


def polynomial_from_roots(roots):
    polynomial = np.array([1], object)
    for root in roots:
        polynomial = np.r_[0, polynomial] - root * np.r_[polynomial, 0]
    return [int(coefficient) for coefficient in polynomial]


@pytest.mark.parametrize(
    ("rows", "size", "density"),
    [(30, 12, 1.0), (4, 9, 1.0), (6, 10, 0.15), (3, 1, 1.0)],
)
def test_characteristic_polynomial_is_exact_for_large_valued_singular_and_sparse_matrices(
    spark, rows, size, density
):
    rng = np.random.default_rng(size)
    points = (
        rng.integers(-(10**15), 10**15, (rows, size))
        * (rng.random((rows, size)) < density)
    ).astype(object)
    assert characteristic_polynomial(
        spark, points.T @ points
    ) == reference_characteristic_polynomial(points.T @ points)


def test_resolves_clustered_repeated_and_tiny_roots(spark):
    roots = [10**24 + 1, 10**24, 4096, 7, 7, 7, 1]
    assert (
        leading_eigenvalues(spark, polynomial_from_roots([*roots, 0, 0]), 32) == roots
    )
    # The product of this polynomial's roots is 1, and the smaller root is far below the rounding error of the larger.
    larger_root, smaller_root = (
        find_positive_root([1, -(10**30), 1], rank) for rank in (1, 2)
    )
    assert abs(larger_root * smaller_root - 1) < Fraction(1, 2**90)


@pytest.mark.parametrize(
    ("cells", "values"),
    [(np.diag([5, 9, 5]), [9, 5, 5]), (np.eye(4) + 1, [5, 1, 1, 1])],
)
def test_eigenvectors_are_orthonormal_for_repeated_eigenvalues(spark, cells, values):
    vectors = eigenvectors(
        spark, cells.astype(int).astype(object), list(map(Fraction, values))
    )
    assert vectors.T @ vectors == pytest.approx(np.eye(len(values)), abs=1e-14)
    assert cells @ vectors == pytest.approx(vectors * values, abs=1e-13)


def test_eigenvectors_are_accurate_when_matrix_exceeds_double_precision(spark):
    basis = np.array(
        [[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object
    )
    matrix = basis * np.array([10**40, 10**18 + 1, 10**18, 3], object) @ basis
    eigenvalues = leading_eigenvalues(
        spark, characteristic_polynomial(spark, matrix), 4
    )
    inner_products = (
        eigenvectors(spark, matrix, eigenvalues).T @ basis.astype(float) / 2
    )
    assert np.abs(np.abs(inner_products) - np.eye(4)).max() < 1e-15


def test_large_outlier_does_not_degrade_other_components(spark):
    rng = np.random.default_rng(2)
    embeddings_df = make_embeddings_df(
        spark, [*rng.normal(size=(300, 8)), 1e10 * rng.normal(size=8)]
    )
    model = fit_whitening(embeddings_df)
    assert (
        len(model.variances) == 8
        and identity_error(whiten(embeddings_df, model), model) < 1e-5
    )


def test_sample_embeddings_match_floating_point_solver(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    points = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    scaled_deviations = len(points) * points - points.sum(axis=0)
    centred = scaled_deviations / len(points)
    eigenvalues, components = np.linalg.eigh(centred.T @ centred / len(points))
    expected = (centred @ components / np.sqrt(eigenvalues))[:, :-33:-1]

    result = (
        queries.whitened_embeddings(spark, sample_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(points), 32)
        for name in result.column_names
    }
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(points)
    ).all()
    assert (actual["deviation"].T == (scaled_deviations**2).sum(axis=1)).all()
    assert (
        np.abs(
            actual["whitened"]
            - expected * np.sign((actual["whitened"] * expected).sum(axis=0))
        ).max()
        < 1e-10
    )
    assert (
        np.abs(actual["explained"] - eigenvalues[:-33:-1] / eigenvalues.sum()).max()
        < 1e-14
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and 0 < actual["identity_error"][0, 0] < 1e-12
    )


def test_model_is_invariant_to_partitioning_and_large_mean_offset(spark):
    vectors = np.random.default_rng(1).normal(size=(5000, 6)) * [1, 1e3, 1e-3, 1, 5, 40]
    embeddings_df = make_embeddings_df(
        spark, list(np.r_[vectors, np.tile(vectors[:1], (2500, 1))])
    )
    base_model = fit_whitening(embeddings_df.coalesce(1))
    shifted_model = fit_whitening(
        embeddings_df.repartition(7), grid=Grid(zero_point=-(2**60))
    )
    assert (base_model.components == shifted_model.components).all() and (
        base_model.variances == shifted_model.variances
    ).all()
    assert (
        len(shifted_model.variances) == 6
        and identity_error(whiten(embeddings_df, shifted_model), shifted_model) < 1e-9
    )
    assert (
        identity_error(
            whiten(make_embeddings_df(spark, list(2 * vectors)), shifted_model),
            shifted_model,
        )
        > 1
    )


def test_moments_are_exact_at_grid_boundary_and_across_many_slices(spark):
    n_rows = whitening._SLICE_ROWS * whitening._SLICES_PER_TOTAL + 5
    boundary_value = 2**62 - 512
    embeddings_df = spark.range(n_rows, numPartitions=1).select(
        F.lit([float(boundary_value), -3.0]).alias("embedding")
    )
    point = np.array([1, boundary_value + 2**62 - 1, 2**62 - 4], object)
    assert (
        whitening.compute_exact_moments(embeddings_df, Grid(1, 2**62 - 1), 2)
        == n_rows * np.outer(point, point)
    ).all()


def test_drops_invalid_vectors_and_zero_variance_components(spark):
    valid_vectors = [
        [1.0, 0.0, 7.0],
        [-1.0, 0.0, 7.0],
        [0.0, 1.0, 7.0],
        [0.0, -1.0, 7.0],
    ] * 2
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None, 2.0],
        [float("nan"), 0.0, 0.0],
        [0.0, float("-inf"), 0.0],
        [1e300] * 3,
    ]
    embeddings_df = make_embeddings_df(
        spark,
        valid_vectors + invalid_vectors,
        [None, 1, 2, 3] * 2 + [9] * len(invalid_vectors),
    )
    model = fit_whitening(embeddings_df, grid=Grid(scale=2))
    assert (model.count, list(model.variances), list(model.explained)) == (
        8,
        [2, 2],
        [0.5, 0.5],
    )
    rows = whiten(embeddings_df, model).collect()
    assert sorted(str(row.vec_id) for row in rows) == sorted(
        ["None", "1", "2", "3"] * 2
    )
    assert np.cov(
        [row.whitened for row in rows], rowvar=False, bias=True
    ) == pytest.approx(np.eye(2))


@pytest.mark.parametrize(
    "vectors", [[], [None], [[1.0, 2.0]] * 3], ids=["no rows", "no vector", "one point"]
)
def test_degenerate_input_returns_no_rows(spark, tmp_path, vectors):
    make_embeddings_df(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_incremental_add_and_remove_match_full_refit(spark, tmp_path, fail_commit):
    rng = np.random.default_rng(4)
    # In double precision, the squared outliers would irreversibly absorb the other vectors' contributions.
    first_df, outliers_df, last_df = (
        make_embeddings_df(spark, [*scale * rng.normal(size=(40, 4)), None])
        for scale in (1, 1e12, 3)
    )
    incremental = IncrementalWhitening(spark, f"{tmp_path}/moments", dimensions=4)
    incremental.add(first_df.union(outliers_df), "first")
    fail_commit("moments")
    with pytest.raises(OSError):
        incremental.add(last_df, "last")

    restarted = IncrementalWhitening(spark, f"{tmp_path}/moments", dimensions=4)
    for _ in range(2):
        restarted.add(last_df, "last")
        restarted.remove(outliers_df, "takedown")
    restarted.add(last_df.limit(0))
    actual = restarted.model()
    expected = fit_whitening(first_df.union(last_df))
    assert (actual.count, actual.sums) == (80, expected.sums)
    assert (actual.components == expected.components).all() and (
        actual.variances == expected.variances
    ).all()


def test_incremental_whitening_rejects_grid_mismatch_and_invalid_removals(
    spark, tmp_path
):
    path = f"{tmp_path}/moments"
    embeddings_df = make_embeddings_df(spark, [[1.0, 2.0], [3.0, 1.0]])
    incremental = IncrementalWhitening(spark, path, dimensions=2)
    incremental.add(embeddings_df)
    with pytest.raises(ValueError, match="scale"):
        IncrementalWhitening(spark, path, dimensions=2, grid=Grid(scale=2)).add(
            embeddings_df
        )
    for invalid_removal_df in (
        embeddings_df.union(embeddings_df),
        make_embeddings_df(spark, [[50.0, 0.0]]),
    ):
        with pytest.raises(ValueError, match="never added"):
            incremental.remove(invalid_removal_df)
    incremental.remove(embeddings_df)
    empty_model = incremental.model()
    assert (empty_model.count, len(empty_model.variances)) == (0, 0)
