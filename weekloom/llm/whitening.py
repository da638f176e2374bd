"""PCA whitening of embeddings: project onto uncorrelated principal components scaled to unit variance.

Vectors are quantised to an integer grid so that sums and products accumulate exactly. The fitted model is therefore
independent of partitioning, and a large mean causes no loss of precision. Task output size is bounded by the square
of the dimension. See `spectrum` for the eigendecomposition.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekloom.llm.batches import broadcast_model
from weekloom.llm.spectrum import (
    characteristic_polynomial,
    eigenvectors,
    leading_eigenvalues,
)

_GRID_LIMIT = 2**62
# Quantised values are multiplied in limbs small enough that products sum exactly in a double within one slice,
# and in a long across many slices.
_LIMB_BITS = 21
_NUM_LIMBS = 3
_SLICE_ROWS = 1 << 11
_SLICES_PER_TOTAL = 1 << 8


@dataclass(frozen=True)
class Grid:
    """Quantisation grid that maps each vector element c to the integer floor(scale * c) + zero_point."""

    scale: float = 65536.0
    zero_point: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.scale < float("inf") and abs(self.zero_point) < _GRID_LIMIT):
            raise ValueError(
                "a grid needs a finite, positive scale and a zero point below 2 ** 62"
            )

    def points(
        self, vectors: pa.Array, dimensions: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the valid vectors and their quantised values."""
        indices = np.flatnonzero(
            vectors.value_lengths().fill_null(-1).to_numpy() == dimensions
        )
        values = (
            vectors.take(indices)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .astype(np.float64)
        )
        with np.errstate(over="ignore"):
            quantised = np.floor(values.reshape(len(indices), dimensions) * self.scale)
        is_valid = (np.abs(quantised) < _GRID_LIMIT).all(axis=1)
        return indices[is_valid], quantised[is_valid].astype(np.int64) + self.zero_point


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening transform fitted to `count` quantised vectors.

    Stores their exact `sums` and each component's unit column vector, variance and explained variance ratio.
    """

    grid: Grid
    count: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def whitened(self, points: np.ndarray) -> np.ndarray:
        # Subtract the integer part of the mean exactly, before any floating-point rounding.
        count = max(self.count, 1)
        mean_int = np.array([total // count for total in self.sums], np.int64)
        mean_frac = np.array([total % count / count for total in self.sums])
        return (
            (points - mean_int - mean_frac) @ self.components / np.sqrt(self.variances)
        )


def _most_common_length(embeddings: DataFrame) -> int:
    length_counts = (
        embeddings.groupBy(F.size("embedding").alias("length"))
        .count()
        .filter("length > 0")
    )
    return (
        length_counts.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
        or 1
    )


def _split_into_limbs(points: np.ndarray) -> list[np.ndarray]:
    """Split values into base 2 ** `_LIMB_BITS` limbs, least significant first, each with the sign of its value."""
    magnitudes = np.abs(points)
    signs = np.sign(points).astype(np.float64)
    shifts = range(0, int(magnitudes.max()).bit_length(), _LIMB_BITS)
    return [signs * (magnitudes >> shift & (1 << _LIMB_BITS) - 1) for shift in shifts]


def _prepend_ones_column(rows: np.ndarray) -> np.ndarray:
    """Prepend a column of ones so that the Gram matrix also contains the row count and column sums."""
    return np.insert(rows, 0, 1, axis=1)


def compute_exact_moments(
    embeddings: DataFrame, grid: Grid, dimensions: int
) -> np.ndarray:
    """Sum the outer products of all quantised vectors, each prefixed with a 1, as arbitrary-precision integers."""
    shape = 2 * _NUM_LIMBS - 1, dimensions + 1, dimensions + 1

    def to_sparse_batch(totals: np.ndarray) -> pa.RecordBatch:
        flat_indices = np.flatnonzero(np.triu(totals))
        return pa.record_batch(
            {"cell": flat_indices, "total": totals.flat[flat_indices]}
        )

    def sum_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantised = (
            grid.points(batch["embedding"], dimensions)[1] for batch in batches
        )
        slices = (
            points[row : row + _SLICE_ROWS]
            for points in quantised
            for row in range(0, len(points), _SLICE_ROWS)
        )
        totals = np.zeros(shape, np.int64)
        for slice_count, points in enumerate(slices, 1):
            for (left_power, left), (right_power, right) in product(
                enumerate(_split_into_limbs(_prepend_ones_column(points))), repeat=2
            ):
                totals[left_power + right_power] += (left.T @ right).astype(np.int64)
            if slice_count % _SLICES_PER_TOTAL == 0:
                yield to_sparse_batch(totals)
                totals[:] = 0
        yield to_sparse_batch(totals)

    partial_sums = embeddings.select("embedding").mapInArrow(
        sum_moments, "cell long, total long"
    )
    sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum(F.col("total").cast("decimal(28,0)")))
        .toArrow()
    )
    totals_by_power = np.zeros(shape, object)
    totals_by_power.flat[sums[0].to_numpy()] = [
        int(total) for total in sums[1].to_pylist()
    ]
    upper_triangle = sum(
        totals << _LIMB_BITS * power for power, totals in enumerate(totals_by_power)
    )
    return upper_triangle + np.triu(upper_triangle, 1).T


def fit_whitening(
    embeddings: DataFrame,
    components: int = 32,
    grid: Grid = Grid(),
    dimensions: int | None = None,
) -> WhiteningModel:
    """Fit the leading `components` to all valid vectors in the embedding column, including duplicates.

    A vector is invalid if it is null, if any element is null, non-finite or beyond 2 ** 62 after scaling, or if its
    length is not `dimensions`. `dimensions` defaults to the most common nonzero length, preferring the larger on ties.

    Uses the population variance (divisor n). Zero-variance directions cannot be whitened and are dropped, so a model
    fitted to fewer than two distinct points has no components. Components with equal variance form an arbitrary
    orthogonal basis of their eigenspace.
    """
    moments = compute_exact_moments(
        embeddings, grid, dimensions or _most_common_length(embeddings)
    )
    return fit_from_moments(embeddings.sparkSession, moments, grid, components)


def fit_from_moments(
    spark: SparkSession, moments: np.ndarray, grid: Grid, components: int
) -> WhiteningModel:
    """Fit a whitening model from the output of `compute_exact_moments`."""
    if components < 1:
        raise ValueError("whitening needs at least one component")
    count, sums = moments[0, 0], moments[0, 1:]
    # Equals count ** 2 times the covariance. Integer arithmetic is exact, so centring can follow the multiplication.
    scatter = count * moments[1:, 1:] - np.outer(sums, sums)
    eigenvalues = leading_eigenvalues(
        spark, characteristic_polynomial(spark, scatter), components
    )
    return WhiteningModel(
        grid=grid,
        count=count,
        sums=tuple(sums),
        components=eigenvectors(spark, scatter, eigenvalues),
        variances=np.array(
            [float(eigenvalue / count**2) for eigenvalue in eigenvalues]
        ),
        explained=np.array(
            [float(eigenvalue / scatter.trace()) for eigenvalue in eigenvalues]
        ),
    )


def _to_list_array(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel()
    )


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return vec_id, the quantised `point` and `whitened` (one value per component) for each row with a valid vector.

    Null IDs and duplicate rows are preserved, other columns are ignored, and empty input returns an empty result.
    The vectors need not be those that the model was fitted to.
    """
    vectors = embeddings.select("vec_id", "embedding")
    model_bc = broadcast_model(embeddings.sparkSession, model)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, points = model_bc.value.grid.points(
                batch["embedding"], len(model_bc.value.sums)
            )
            columns = (
                batch["vec_id"].take(indices),
                _to_list_array(points),
                _to_list_array(model_bc.value.whitened(points)),
            )
            yield pa.record_batch(list(columns), ["vec_id", "point", "whitened"])

    return vectors.mapInArrow(
        project,
        f"vec_id {vectors.dtypes[0][1]}, point array<long>, whitened array<double>",
    )


def identity_error(whitened: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the covariance of `whiten` output and the identity matrix.

    Measures rounding error on the training data and drift on new data. Returns 0 if there are no values.
    """
    num_components = len(model.variances)

    def sum_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_components + 1, num_components + 1))
        for batch in batches:
            rows = _prepend_ones_column(
                batch["whitened"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), num_components)
            )
            totals += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    sums = (
        whitened.select("whitened")
        .mapInArrow(sum_moments, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    flat_indices, totals = sums.toArrow().columns
    moments = np.zeros((num_components + 1, num_components + 1))
    moments.flat[flat_indices.to_numpy()] = totals.to_numpy()
    if not moments[0, 0]:
        return 0.0
    moments /= moments[0, 0]
    return float(
        np.abs(
            moments[1:, 1:]
            - np.outer(moments[0, 1:], moments[0, 1:])
            - np.eye(num_components)
        ).max(initial=0)
    )
