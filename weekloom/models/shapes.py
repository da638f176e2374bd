"""Clustering and lag estimation for seasonal shapes (z-score normalised weekly profiles)."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekloom.functions.columns import array_from_template
from weekloom.functions.numbers import (
    ZERO_TOLERANCE,
    array_sum,
    is_finite,
    snap_to_zero,
)
from weekloom.functions.weeks import WEEKS_PER_YEAR
from weekloom.operators.joins import null_safe_join
from weekloom.operators.profiles import full_year_curves
from weekloom.schema import ASSORTMENT_KEY
from weekloom.sources.scratch import materialize


class Clusters(NamedTuple):
    members: DataFrame
    """One row per assortment: profile_mean, profile_stdev, cluster_id and the distance to the cluster centroid."""
    centres: DataFrame
    """The centroid's shape_value for each cluster_id and iso_week."""


def profile_shapes(
    filled: DataFrame, keys: Sequence[str] = ASSORTMENT_KEY
) -> DataFrame:
    """Standardise each full-year, non-constant profile to a `shape` with mean 0 and standard deviation 1."""
    mean = F.col("profile_mean")
    stdev = F.col("profile_stdev")
    non_constant_curves = full_year_curves(filled, keys).filter(
        (stdev > 0) & is_finite(stdev)
    )
    return non_constant_curves.withColumn(
        "shape", F.transform("curve", lambda value: (value - mean) / stdev)
    ).drop("curve")


def mean_shape() -> Column:
    """Return an aggregate expression for the element-wise mean of `shape`."""
    return array_from_template("avg(shape[{0}])", range(WEEKS_PER_YEAR))


def cluster_shapes(
    shapes: DataFrame, cluster_count: int = 8, max_iterations: int = 20, seed: int = 0
) -> Clusters:
    """Cluster the shapes with k-means. Each centroid is the exact mean of its final members."""
    shapes = materialize(shapes)
    if shapes.isEmpty():
        members = shapes.withColumn("cluster_id", F.lit(0))
    else:
        features = shapes.withColumn("features", array_to_vector("shape"))
        k_means = KMeans(
            k=cluster_count,
            maxIter=max_iterations,
            seed=seed,
            predictionCol="cluster_id",
        )
        members = k_means.fit(features).transform(features)
    centroids = materialize(
        members.groupBy("cluster_id").agg(mean_shape().alias("centre"))
    )
    distance = F.sqrt(
        array_sum(
            F.zip_with("shape", "centre", lambda value, centre: (value - centre) ** 2)
        )
    )
    return Clusters(
        # Safe to broadcast: there are at most `cluster_count` centroids.
        members.join(F.broadcast(centroids), "cluster_id").select(
            *ASSORTMENT_KEY,
            "profile_mean",
            "profile_stdev",
            "cluster_id",
            distance.alias("distance"),
        ),
        centroids.selectExpr(
            "cluster_id", "posexplode(centre) AS (place, shape_value)"
        ).selectExpr("cluster_id", "place + 1 AS iso_week", "shape_value"),
    )


def season_offsets(filled: DataFrame) -> DataFrame:
    """Estimate, per product group, how many weeks each country's shape lags the mean shape of the other countries.

    offset_weeks is the smallest circular shift of the peer curve, 0 to 51, that maximises correlation with the shape.
    Shapes with no peers or with a constant peer curve are excluded.
    """
    keys = ("region_seg1", "product_seg2")
    shapes = materialize(profile_shapes(filled, keys))
    group_stats = shapes.groupBy("product_seg2").agg(
        F.expr("int(count(*) - 1) AS peer_count"), mean_shape().alias("centre")
    )
    peer_curve = "zip_with(centre, shape, (mean, own) -> (mean * (peer_count + 1) - own) / peer_count)"
    shapes_with_peers = (
        null_safe_join(
            shapes, group_stats.filter("peer_count > 0"), ["product_seg2"], "inner"
        )
        .withColumn("peers", F.expr(peer_curve))
        .filter(F.array_max("peers") - F.array_min("peers") > ZERO_TOLERANCE)
    )

    def dot_product(left: Column | str, right: Column | str) -> Column:
        return array_sum(F.zip_with(left, right, lambda x, y: x * y))

    def correlation_at_lag(lag: Column) -> Column:
        """Return the Pearson correlation at `lag`, given that both curves have mean 0 and the shape has unit variance."""
        shifted_peers = F.slice(
            F.concat("peers", "peers"), WEEKS_PER_YEAR + 1 - lag, WEEKS_PER_YEAR
        )
        return snap_to_zero(
            dot_product("shape", shifted_peers)
            / F.sqrt(WEEKS_PER_YEAR * dot_product("peers", "peers"))
        )

    best_correlation = F.array_max("correlations")
    offset = (
        F.array_position(
            F.transform(
                "correlations", lambda value: value >= best_correlation - ZERO_TOLERANCE
            ),
            True,
        )
        - 1
    )
    return shapes_with_peers.withColumn(
        "correlations",
        F.transform(F.lit(list(range(WEEKS_PER_YEAR))), correlation_at_lag),
    ).select(
        *keys,
        "peer_count",
        offset.cast("int").alias("offset_weeks"),
        F.expr("correlations[0] AS plain_correlation"),
        best_correlation.alias("best_correlation"),
    )
