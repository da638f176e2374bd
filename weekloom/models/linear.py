"""A trained linear model, stored as a small table of weights and applied as a column expression."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekloom.sources.tables import StoredTable


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        examples: DataFrame,
        features: Mapping[str, str],
        label: str,
    ) -> "LinearModel":
        """Train on all examples. `features` maps feature names to SQL expressions, and `label` is a SQL expression."""
        vector = array_to_vector(
            F.expr(f"array({', '.join(f'double({sql})' for sql in features.values())})")
        )
        fitted = estimator.fit(
            examples.select(
                vector.alias("features"), F.expr(f"double({label}) AS label")
            )
        )
        return cls(
            fitted.intercept,
            dict(zip(features, map(float, fitted.coefficients.toArray()))),
        )

    def score(self, features: Mapping[str, str]) -> Column:
        return sum(
            (F.expr(features[name]) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        terms = {"intercept": self.intercept, **self.weights}
        weights_df = spark.range(1, numPartitions=1).select(
            [F.lit(weight).alias(name) for name, weight in terms.items()]
        )
        StoredTable(spark, path).replace(weights_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        terms = StoredTable(spark, path).read().first().asDict()
        return cls(terms.pop("intercept"), terms)
