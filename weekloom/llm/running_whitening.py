"""Incrementally update a whitening model as vectors are added and removed.

The moments of quantized vectors are integers, so a batch can be added or subtracted without rounding error.
A refit therefore only scans that batch, and its result is bit-identical to a full fit on the remaining vectors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from weekloom.llm.whitening import (
    Grid,
    WhiteningModel,
    compute_exact_moments,
    fit_from_moments,
)
from weekloom.sources.tables import StoredTable


class IncrementalWhitening:
    """Maintain the exact moments of a collection of embeddings at `path`. State size is quadratic in the dimension.

    Batch updates are atomic, and a batch whose `label` has already been applied is skipped without being read. Invalid
    vectors are excluded as in `fit_whitening`, duplicate rows are each counted, and an empty batch leaves the moments
    unchanged.
    """

    def __init__(
        self, spark: SparkSession, path: str, dimensions: int, grid: Grid = Grid()
    ):
        self.spark = spark
        self.table = StoredTable(spark, path)
        self.dimensions = dimensions
        self.grid = grid
        self._settings = {
            "dimensions": dimensions,
            "scale": float(grid.scale),
            "zero_point": grid.zero_point,
        }

    def add(self, embeddings: DataFrame, label: str | None = None) -> None:
        """Add the vectors in the embedding column to the stored moments."""
        self._adjust(embeddings, 1, label)

    def remove(self, embeddings: DataFrame, label: str | None = None) -> None:
        """Subtract previously added vectors. Vectors never added are only detected if the moments become invalid."""
        self._adjust(embeddings, -1, label)

    def model(self, components: int = 32) -> WhiteningModel:
        """Fit a model from the stored moments, equivalent to running `fit_whitening` on the current vectors."""
        return fit_from_moments(self.spark, self._stored(), self.grid, components)

    def _stored(self) -> np.ndarray:
        moments = np.zeros((self.dimensions + 1, self.dimensions + 1), object)
        for row in (
            self.table.read().toArrow().to_pylist() if self.table.exists() else ()
        ):
            if row["settings"] != self._settings:
                raise ValueError(
                    f"the moments at {self.table.path} have {row['settings']}, not {self._settings}"
                )
            moments[row["row"]] = [int(total) for total in row["totals"]]
        return moments

    def _adjust(self, embeddings: DataFrame, sign: int, label: str | None) -> None:
        if label is not None and self.table.versions.labelled(label):
            return
        moments = self._stored() + sign * compute_exact_moments(
            embeddings, self.grid, self.dimensions
        )
        count = moments[0, 0]
        sums = moments[0]
        sums_of_squares = moments.diagonal()
        if (count * sums_of_squares < sums * sums).any() or (
            count <= 0 and (moments != 0).any()
        ):
            raise ValueError(
                f"some of the vectors to remove were never added to {self.table.path}"
            )
        # Store the totals as strings because they can overflow every Parquet numeric type.
        rows = [
            {
                "row": row_index,
                "totals": [str(total) for total in totals],
                "settings": self._settings,
            }
            for row_index, totals in enumerate(moments)
        ]
        self.table.replace(
            self.spark.createDataFrame(pa.Table.from_pylist(rows)), label
        )
