"""Approximate nearest-neighbour search over the seasonal shapes of assortments in a product group.

Shapes are only compared within cells (LSH buckets) of bounded size, so the cost is O(n log n), not O(n^2).
Each product group is sorted several times by random-hyperplane signatures, which put similar shapes
close together. Each ordering is split into equal-sized cells, and a shape's top matches across its cells are kept.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekloom.functions.weeks import WEEKS_PER_YEAR
from weekloom.models.shapes import mean_shape
from weekloom.operators.joins import null_safe_join
from weekloom.operators.partitioning import with_row_number
from weekloom.schema import ASSORTMENT_KEY
from weekloom.sources.scratch import materialize

_SIGNATURE_BITS = 48
_REGION_COLUMNS = ("region_seg1", "region_seg2", "region_seg3")
_OTHER_REGION_COLUMNS = tuple(f"other_{segment}" for segment in _REGION_COLUMNS)
_MATCHES_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in ASSORTMENT_KEY + _OTHER_REGION_COLUMNS),
        "members bigint",
        "correlation double",
    ]
)


def _assign_lsh_cells(shapes: DataFrame, cell_size: int, seed: int) -> DataFrame:
    @F.pandas_udf("array<bigint>")
    def compute_signatures(
        shape: pd.Series, centre: pd.Series, ordering_counts: pd.Series
    ) -> pd.Series:
        centred = np.stack(shape) - np.stack(centre)
        hashes = np.empty((len(centred), ordering_counts.max()), dtype=np.int64)
        for ordering in range(ordering_counts.max()):
            hyperplanes = np.random.default_rng([seed, ordering]).standard_normal(
                (WEEKS_PER_YEAR, _SIGNATURE_BITS)
            )
            hashes[:, ordering] = (centred @ hyperplanes > 0) @ (
                1 << np.arange(_SIGNATURE_BITS)
            )
        return pd.Series(row[:count] for row, count in zip(hashes, ordering_counts))

    # Doubling the cell count lowers recall, so add two orderings per doubling. A single cell needs only one ordering.
    cell_count = F.ceil(F.col("members") / cell_size)
    ordering_count = F.least(F.ceil(F.log2(cell_count)) * 2 + 4, cell_count * 5 - 4)
    signatures = shapes.select(
        *ASSORTMENT_KEY,
        "members",
        F.posexplode(compute_signatures("shape", "centre", ordering_count)).alias(
            "ordering", "signature"
        ),
    )
    ranked = with_row_number(
        materialize(signatures),
        ("signature", *_REGION_COLUMNS),
        "rank",
        within=("product_seg2", "ordering"),
    )
    cells = ranked.withColumn("cell_count", cell_count).selectExpr(
        *ASSORTMENT_KEY, "ordering", "(rank - 1) * cell_count div members AS cell"
    )
    return null_safe_join(cells, shapes.drop("centre").hint("merge"), ASSORTMENT_KEY)


def _top_matches_per_cell(cells: DataFrame, top_k: int) -> DataFrame:
    def find_top_matches(cell: pa.Table) -> pa.Table:
        shapes = (
            cell["shape"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, WEEKS_PER_YEAR)
        )
        correlations = shapes @ shapes.T / WEEKS_PER_YEAR
        np.fill_diagonal(correlations, -np.inf)
        match_count = min(top_k, len(shapes) - 1)
        query_indices = np.repeat(np.arange(len(shapes)), match_count)
        match_indices = np.argpartition(correlations, -match_count, axis=1)[
            :, -match_count:
        ].ravel()
        return pa.table(
            {
                **{
                    name: cell[name].take(query_indices)
                    for name in (*ASSORTMENT_KEY, "members")
                },
                **{
                    alias: cell[name].take(match_indices)
                    for name, alias in zip(_REGION_COLUMNS, _OTHER_REGION_COLUMNS)
                },
                "correlation": correlations[query_indices, match_indices].clip(-1, 1),
            }
        )

    return cells.groupBy("product_seg2", "ordering", "cell").applyInArrow(
        find_top_matches, _MATCHES_SCHEMA
    )


def find_similar_shapes(
    shapes: DataFrame, top_k: int = 5, cell_size: int = 2048, seed: int = 0
) -> DataFrame:
    """For each assortment, return the `top_k` others in its product group with the highest shape correlation."""
    if cell_size < 2 * (top_k + 1):
        raise ValueError("a half-full cell must still hold a shape and all its matches")
    shapes = materialize(shapes.select(*ASSORTMENT_KEY, "shape"))
    group_stats = materialize(
        shapes.groupBy("product_seg2").agg(
            F.count("*").alias("members"), mean_shape().alias("centre")
        )
    )
    shapes = null_safe_join(
        shapes, group_stats.where("members > 1"), ["product_seg2"], "inner"
    )
    cells = _assign_lsh_cells(shapes, cell_size, seed)

    # Window partitions stay small: each cell contributes at most `top_k` rows per assortment.
    candidates = _top_matches_per_cell(cells, top_k).repartition(*ASSORTMENT_KEY)
    deduplicated = candidates.groupBy(
        *ASSORTMENT_KEY, "members", *_OTHER_REGION_COLUMNS
    ).agg(F.max("correlation").alias("correlation"))
    rank = F.row_number().over(
        Window.partitionBy(*ASSORTMENT_KEY).orderBy(
            F.desc("correlation"), *_OTHER_REGION_COLUMNS
        )
    )
    return deduplicated.select(
        *ASSORTMENT_KEY,
        rank.alias("match_rank"),
        F.expr("members - 1 AS candidate_count"),
        *_OTHER_REGION_COLUMNS,
        "correlation",
    ).where(F.col("match_rank") <= top_k)
