"""Read a result table from a database over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class DatabaseTable:
    """Connection settings for a JDBC table.

    With a numeric `split_column`, the table is read in parallel as `partitions` ranges; the
    column's bounds are queried first. `options` (user, password, etc.) are passed unchanged to
    Spark's JDBC source and are excluded from the repr.
    """

    url: str
    table: str
    split_column: str | None = None
    partitions: int = 32
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, dbtable=self.table, **self._ranges(spark))

    def _load(self, spark: SparkSession, **options: object) -> DataFrame:
        jdbc_options = {"url": self.url, "fetchsize": 10_000, **self.options, **options}
        return spark.read.format("jdbc").options(**jdbc_options).load()

    def _ranges(self, spark: SparkSession) -> dict[str, object]:
        if self.split_column is None:
            return {}
        bounds_sql = f"SELECT MIN({self.split_column}) AS lowest, MAX({self.split_column}) AS highest FROM {self.table}"
        lower_bound, upper_bound = self._load(spark, query=bounds_sql).first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": self.split_column,
            "lowerBound": int(lower_bound),
            "upperBound": int(upper_bound),
            "numPartitions": self.partitions,
        }
