"""Compute the leading eigenpairs of an integer scatter matrix from its exact characteristic polynomial.

Spark tasks compute the polynomial modulo each prime by Hessenberg reduction, and the Chinese remainder theorem
recovers its integer coefficients. Tasks then isolate each root in exact arithmetic and compute its eigenvector with
adaptive precision. Unlike a floating-point solver, this gives the exact rank and loses no accuracy on small or
clustered eigenvalues or their eigenvectors. The cost is O(d^4) in the dimension and nearly independent of row count.

Polynomial coefficients are stored in ascending order of degree (constant term first).
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from weekloom.llm.batches import broadcast_model

_ROOT_BITS = 96
# Approximate number of machine-integer operations that justifies a task, and the relative cost of a bigint operation.
_STEPS_PER_TASK = 20_000_000
_BIGINT_STEP_COST = 10
# Relative offset of the inverse iteration shift from the eigenvalue, which keeps the shifted matrix nonsingular.
_SHIFT_OFFSET = Fraction(1, 2**80)
_ITERATIONS = 3
# Decimal digits of precision that inverse iteration keeps beyond the eigenvalue's leading digit.
_DECIMAL_PRECISION = 50


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce `matrix` to upper Hessenberg form modulo `prime` using similarity transformations."""
    reduced = (matrix % prime).astype(np.int64)
    for row in range(1, len(reduced) - 1):
        pivots = row + np.flatnonzero(reduced[row:, row - 1])
        if len(pivots):
            swap = [row, pivots[0]]
            reduced[swap] = reduced[swap[::-1]]
            reduced[:, swap] = reduced[:, swap[::-1]]
            factors = (
                reduced[row + 1 :, row - 1]
                * pow(int(reduced[row, row - 1]), -1, prime)
                % prime
            )
            reduced[row + 1 :, row - 1 :] -= np.outer(factors, reduced[row, row - 1 :])
            reduced[row + 1 :, row - 1 :] %= prime
            reduced[:, row] = (
                reduced[:, row] + reduced[:, row + 1 :] @ factors
            ) % prime
    return reduced


def characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute the characteristic polynomial modulo `prime` by recurrence over the leading Hessenberg submatrices."""
    hessenberg = _reduce_to_hessenberg(matrix, prime)
    size = len(matrix)
    polynomials = np.zeros((size + 1, size + 1), np.int64)
    subdiag_products = np.ones(size, np.int64)
    polynomials[0, 0] = 1
    for k in range(size):
        # subdiag_products[i] is the product of the subdiagonal entries in rows i + 1 through k.
        subdiag_products[:k] = subdiag_products[:k] * hessenberg[k, k - 1] % prime
        cofactors = hessenberg[: k + 1, k] * subdiag_products[: k + 1] % prime
        polynomials[k + 1, 1:] = polynomials[k, :-1]
        polynomials[k + 1] = (
            polynomials[k + 1] - cofactors @ polynomials[: k + 1]
        ) % prime
    return polynomials[size]


def _select_primes(matrix: np.ndarray) -> list[int]:
    """Select enough primes to recover the coefficients uniquely, each small enough that dot products fit in 63 bits."""
    # A coefficient is a sum of principal minors, each bounded by the product of its diagonal entries.
    bound = 2 * math.prod(1 + int(entry) for entry in matrix.diagonal())
    candidate = math.isqrt(2**62 // len(matrix))
    primes = []
    product = 1
    divisors = np.arange(2, math.isqrt(candidate) + 1, dtype=np.uint32)
    while product <= bound:
        if (candidate % divisors).all():
            primes.append(candidate)
            product *= candidate
        candidate -= 1
    return primes


def _partitioned_range(
    spark: SparkSession, count: int, steps_per_row: int
) -> DataFrame:
    return spark.range(
        count, numPartitions=min(count, 1 + count * steps_per_row // _STEPS_PER_TASK)
    )


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return the exact coefficients of det(x I - matrix) for a positive semidefinite matrix of unbounded integers."""
    primes = _select_primes(matrix)
    matrix_bc = broadcast_model(spark, matrix)

    def compute_residues(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_primes = [primes[i] for i in batch["id"].to_pylist()]
            yield pa.record_batch(
                {
                    "prime": batch_primes,
                    "residues": [
                        characteristic_polynomial_mod(matrix_bc.value, p)
                        for p in batch_primes
                    ],
                }
            )

    residues = _partitioned_range(spark, len(primes), len(matrix) ** 3).mapInArrow(
        compute_residues, "prime long, residues array<long>"
    )
    modulus, total = math.prod(primes), 0
    for row in residues.toArrow().to_pylist():
        partial_modulus = modulus // row["prime"]
        total = total + np.array(row["residues"], object) * (
            partial_modulus * pow(partial_modulus, -1, row["prime"])
        )
    return list((total + modulus // 2) % modulus - modulus // 2)


def _scale_roots(polynomial: Sequence[int], bits: int) -> list[int]:
    """Scale the polynomial's roots by 2 ** `bits` and return the coefficients in descending order of degree."""
    return [
        coefficient << bits * i for i, coefficient in enumerate(reversed(polynomial))
    ]


def _synthetic_division(descending_coeffs: list[int], point: int) -> list[int]:
    """Divide by x - `point` and return the quotient's coefficients followed by the remainder (the value at `point`)."""
    return list(
        accumulate(
            descending_coeffs, lambda acc, coefficient: acc * point + coefficient
        )
    )


def _count_roots_above(descending_coeffs: list[int], point: int) -> int:
    """Count roots above `point` by Descartes' rule of signs on the Taylor expansion there. Exact if all are real."""
    signs = []
    while descending_coeffs:
        *descending_coeffs, remainder = _synthetic_division(descending_coeffs, point)
        if remainder:
            signs.append(remainder > 0)
    return sum(left != right for left, right in pairwise(signs))


def find_positive_root(polynomial: Sequence[int], rank: int) -> Fraction:
    """Find the `rank`-th largest root (1-based, counting multiplicity) to `_ROOT_BITS` significant bits.

    The polynomial must be monic with real, non-negative roots, at least `rank` of them positive.
    Bisects the interval (low, high] / 2 ** bits using root counts until the root is isolated, then using signs only.
    """
    low = 0
    high = 1 << int(-polynomial[-2]).bit_length()
    bits = 0
    num_above_low, num_above_high = len(polynomial), 0
    while (high - low) << _ROOT_BITS > high:
        if high - low == 1:
            low, high, bits = 2 * low, 2 * high, bits + 1
        mid = (low + high) // 2
        scaled = _scale_roots(polynomial, bits)
        if num_above_low - num_above_high > 1:
            num_above_mid = _count_roots_above(scaled, mid)
        else:
            num_above_mid = (
                num_above_low
                if _synthetic_division(scaled, mid)[-1] * (-1) ** rank > 0
                else num_above_high
            )
        if num_above_mid >= rank:
            low, num_above_low = mid, num_above_mid
        else:
            high, num_above_high = mid, num_above_mid
    return Fraction(high, 1 << bits)


def leading_eigenvalues(
    spark: SparkSession, polynomial: Sequence[int], count: int
) -> list[Fraction]:
    """Return up to `count` of the largest nonzero roots of a `characteristic_polynomial`, in descending order."""
    num_zero_roots = next(
        power for power, coefficient in enumerate(polynomial) if coefficient
    )
    deflated = list(polynomial[num_zero_roots:])
    count = min(count, len(deflated) - 1)
    if not count:
        return []

    def find_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "root": [
                        str(find_positive_root(deflated, 1 + i))
                        for i in batch["id"].to_pylist()
                    ]
                }
            )

    roots = (
        _partitioned_range(spark, count, _BIGINT_STEP_COST * len(deflated) ** 3)
        .mapInArrow(find_roots, "root string")
        .toArrow()
    )
    return sorted(map(Fraction, roots["root"].to_pylist()), reverse=True)


def _lu_factor_in_place(matrix: np.ndarray) -> np.ndarray:
    """Compute the LU factorisation in place with partial pivoting and return the row permutation."""
    permutation = np.arange(len(matrix))
    for row in range(len(matrix)):
        swap = [row, row + np.abs(matrix[row:, row]).argmax()]
        matrix[swap], permutation[swap] = matrix[swap[::-1]], permutation[swap[::-1]]
        matrix[row + 1 :, row] /= matrix[row, row]
        matrix[row + 1 :, row + 1 :] -= np.outer(
            matrix[row + 1 :, row], matrix[row, row + 1 :]
        )
    return permutation


def null_vector(matrix: np.ndarray, eigenvalue: Fraction, seed: int) -> np.ndarray:
    """Find a unit vector in the null space of matrix - eigenvalue I by inverse iteration from a random vector."""
    to_decimals = np.vectorize(Decimal, otypes=[object])
    with localcontext(prec=_DECIMAL_PRECISION + len(str(matrix.trace() // eigenvalue))):
        lu = to_decimals(matrix)
        shift = eigenvalue * (1 + _SHIFT_OFFSET)
        lu[np.diag_indices(len(lu))] -= Decimal(shift.numerator) / shift.denominator
        permutation = _lu_factor_in_place(lu)
        vector = to_decimals(np.random.default_rng(seed).normal(size=len(lu)))
        for _ in range(_ITERATIONS):
            vector = vector[permutation]
            for row in range(len(lu)):
                vector[row + 1 :] -= lu[row + 1 :, row] * vector[row]
            for row in reversed(range(len(lu))):
                vector[row] /= lu[row, row]
                vector[:row] -= lu[:row, row] * vector[row]
        return (vector / (vector @ vector).sqrt()).astype(np.float64)


def eigenvectors(
    spark: SparkSession, matrix: np.ndarray, eigenvalues: Sequence[Fraction]
) -> np.ndarray:
    """Return unit eigenvectors as columns, given positive `eigenvalues` in descending order.

    Each column is orthogonalised against the previous ones (Gram-Schmidt), so a repeated eigenvalue gets a basis of
    its eigenspace. Signs are chosen so that each column's largest-magnitude entry is positive.
    """
    if not eigenvalues:
        return np.zeros((len(matrix), 0))
    matrix_bc = broadcast_model(spark, matrix)

    def compute_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_vectors = [
                null_vector(matrix_bc.value, eigenvalues[i], i)
                for i in batch["id"].to_pylist()
            ]
            yield batch.append_column("vector", pa.array(batch_vectors))

    indices = _partitioned_range(
        spark, len(eigenvalues), _BIGINT_STEP_COST * len(matrix) ** 3
    )
    rows = (
        indices.mapInArrow(compute_vectors, "id long, vector array<double>")
        .toArrow()
        .sort_by("id")
    )
    vectors = np.array(rows["vector"].to_pylist())
    for i, vector in enumerate(vectors):
        for _ in range(2):
            vector -= vectors[:i] @ vector @ vectors[:i]
        vector *= np.sign(vector[np.abs(vector).argmax()]) / np.linalg.norm(vector)
    return vectors.T
