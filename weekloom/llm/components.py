"""Connected components of a graph with 64-bit node ids. Each component is labelled by its smallest node id."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekloom.operators.joins import join_salted
from weekloom.sources.scratch import materialize


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an in-memory edge list to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to the smallest node in its component, given edges (node, root) with node > root.

    Each iteration links a node to its smallest neighbour as parent, shortcuts to its grandparent, and rewires its
    other edges to the parents of both endpoints (Liu and Tarjan, 2019). The worst case is O(log^2 n) iterations.
    The join on root is salted to handle skew from large components, and each iteration is materialized to shared storage.
    """
    edges = materialize(edges)
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        root_parents = parents.selectExpr("node AS root", "parent AS above_root")
        new_src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        new_dst = F.coalesce("above_root", "root")
        has_changed = (new_src != F.col("node")) | (new_dst != F.col("root"))
        edges = materialize(
            join_salted(edges, root_parents, "root", ["node"], "left")
            .join(parents, "node")
            .filter(new_src != new_dst)
            .groupBy(
                F.greatest(new_src, new_dst).alias("node"),
                F.least(new_src, new_dst).alias("root"),
            )
            .agg(F.bool_or(has_changed).alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")
