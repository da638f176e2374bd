"""Sigma clipping: group statistics after iteratively removing outliers.

The input is aggregated once into a histogram of quantities per group. Each pass removes only values outside
a range, so the only state a group needs between passes is a lower and an upper bound, and every pass
filters the same materialized histogram.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekloom.functions.numbers import outlier_threshold
from weekloom.operators.joins import null_safe_join
from weekloom.schema import GROUP_KEY
from weekloom.sources.scratch import materialize


def _compute_group_stats(inliers: DataFrame) -> DataFrame:
    means = inliers.groupBy(*GROUP_KEY).agg(
        F.expr(
            "least(greatest(sum(qty * rows) / sum(rows), min(qty)), max(qty)) AS qty_mean"
        )
    )
    return (
        null_safe_join(inliers, means, GROUP_KEY)
        .groupBy(*GROUP_KEY, "lower", "upper", "qty_mean")
        .agg(
            F.sum("rows").alias("kept_size"),
            F.expr("sqrt(sum(pow(qty - qty_mean, 2) * rows) / sum(rows)) AS stdev"),
            F.min("qty").alias("qty_min"),
            F.max("qty").alias("qty_max"),
        )
    )


def _tighten_bounds(stats: DataFrame, num_sigmas: float) -> DataFrame:
    """Return tightened bounds for the groups that still contain outliers."""
    threshold = outlier_threshold("qty_mean", "stdev", num_sigmas)
    lower = F.greatest("lower", F.col("qty_mean") - threshold)
    upper = F.least("upper", F.col("qty_mean") + threshold)
    unconverged = stats.filter(
        (F.col("stdev") > 0) & ((F.col("qty_min") < lower) | (F.col("qty_max") > upper))
    )
    return unconverged.select(*GROUP_KEY, lower.alias("lower"), upper.alias("upper"))


def sigma_clipped_stats(
    filled_sales: DataFrame, num_sigmas: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Return each group's row count, mean and standard deviation after sigma clipping.

    Rows more than `num_sigmas` standard deviations from the mean are removed until none remain or `max_passes`
    is reached. Bounds are inclusive.
    """
    if num_sigmas < 1:
        raise ValueError(
            "clipping at less than one deviation could remove a whole group"
        )
    histogram = materialize(
        filled_sales.groupBy(*GROUP_KEY, "qty").agg(F.count("*").alias("rows"))
    )
    inliers = histogram.withColumns(
        {"lower": F.lit(float("-inf")), "upper": F.lit(float("inf"))}
    )
    pass_stats = []
    for pass_index in range(max_passes + 1):
        pass_stats.append(
            materialize(_compute_group_stats(inliers)).withColumn(
                "rounds", F.lit(pass_index)
            )
        )
        bounds = _tighten_bounds(pass_stats[-1], num_sigmas)
        if bounds.isEmpty():
            break
        inliers = null_safe_join(histogram, bounds, GROUP_KEY, "inner").filter(
            "qty BETWEEN lower AND upper"
        )
    last_pass = F.max(F.struct("rounds", "kept_size", "qty_mean", "stdev")).alias(
        "last"
    )
    groups = (
        reduce(DataFrame.unionByName, pass_stats)
        .groupBy(*GROUP_KEY)
        .agg(F.max("kept_size").alias("size"), last_pass)
    )
    return groups.select(*GROUP_KEY, "size", "last.*")
