"""Numeric helpers that handle division by zero, rounding ties and boundary values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekloom.functions.columns import ColumnOrName, column

# Results this close to zero are floating-point noise.
ZERO_TOLERANCE = 1e-9

# Relative tolerances for rounding error in the stdev and mean, so a value exactly on the threshold is not an outlier.
STDEV_TOLERANCE = 1e-12
MEAN_TOLERANCE = 1e-15


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and +/-infinity. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_zero(value: ColumnOrName) -> Column:
    return F.when(is_finite(value), column(value)).otherwise(0.0)


def ratio_or_zero(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient, or 0 when the divisor is 0. Adding 0.0 normalizes negative zero."""
    divisor = column(divisor)
    return F.when(divisor == 0, 0.0).otherwise(column(numerator) / divisor + 0.0)


def round_to_hundredths(value: ColumnOrName) -> Column:
    """Return ``value * 100`` rounded to the nearest integer, with ties toward +infinity, as a double.

    Integer-valued doubles add up exactly, so their sum can safely be compared with zero.
    """
    scaled = column(value) * 100
    rounded = F.rint(scaled)
    return rounded + (scaled - rounded == 0.5).cast("double")


def snap_to_zero(value: ColumnOrName) -> Column:
    return F.when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(column(value))


def outlier_threshold(
    mean: ColumnOrName, stdev: ColumnOrName, num_stdevs: float
) -> Column:
    """Return the maximum allowed distance from `mean`: `num_stdevs` standard deviations plus a rounding tolerance."""
    return (
        column(stdev) * (num_stdevs * (1 + STDEV_TOLERANCE))
        + F.abs(mean) * MEAN_TOLERANCE
    )


def is_outlier(
    value: ColumnOrName, mean: ColumnOrName, stdev: ColumnOrName, num_stdevs: float
) -> Column:
    """Check whether `value` is strictly more than `num_stdevs` standard deviations from `mean`."""
    return F.abs(column(value) - column(mean)) > outlier_threshold(
        mean, stdev, num_stdevs
    )


def array_sum(values: ColumnOrName) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
