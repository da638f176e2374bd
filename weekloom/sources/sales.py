"""Sales sources: raw sales from a table or CSV files, and the typed table of validated sales."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weekloom.operators.partitioning import sort_in_runs
from weekloom.schema import SALES_SCHEMA, SERIES_WEEK_KEY, resolve_columns
from weekloom.sources.csv_files import MALFORMED_LINE_COLUMN, read_text_csv
from weekloom.sources.footers import read_latest_week
from weekloom.sources.tables import StoredTable, read_table

_VALIDATED_PREFIX = "validated-"


class TypedSalesTable:
    """A stored table of validated, typed sales. Jobs need not revalidate it or scan it for its latest week."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path)

    def exists(self) -> bool:
        """Return whether the table exists and all of its current versions were written by this class."""
        labels = [version.label or "" for version in self.table.versions.current()]
        return bool(labels) and all(
            label.startswith(_VALIDATED_PREFIX) for label in labels
        )

    def replace(self, sales_df: DataFrame) -> DataFrame:
        """Store the output of `select_valid_sales` and any extra columns in runs sorted by week, and read it back."""
        self.table.replace(
            sort_in_runs(sales_df, ["yearweek"]), _VALIDATED_PREFIX + uuid.uuid4().hex
        )
        return self.table.read()

    def sales(self, weeks: Iterable[int] | None = None) -> DataFrame:
        df = self.table.read().select(*SERIES_WEEK_KEY, "qty")
        return df if weeks is None else df.filter(F.col("yearweek").isin(list(weeks)))

    def latest_week(self) -> int:
        return read_latest_week(self.table)


def select_sales_as_strings(df: DataFrame) -> DataFrame:
    """Select the ten sales columns by name as strings. Fails if a column is missing."""
    return resolve_columns(df, SALES_SCHEMA, "the sales input")


def read_sales(
    spark: SparkSession, location: str, csv: bool = False, **csv_options: str | bool
) -> DataFrame:
    """Read unvalidated sales. `location` refers to a table, unless `csv` is set or it ends in ``.csv``.

    `csv_options` are passed to `read_text_csv`. The quantity on a line with the wrong field count is
    unreliable, so it is replaced with the raw line, which causes the row to be quarantined.
    """
    if csv or location.lower().endswith(".csv"):
        schema = StructType(list(SALES_SCHEMA)).add(MALFORMED_LINE_COLUMN, "string")
        df = resolve_columns(
            read_text_csv(spark, location, **csv_options), schema, "the sales input"
        )
        return df.withColumn("qty", F.coalesce(MALFORMED_LINE_COLUMN, "qty")).drop(
            MALFORMED_LINE_COLUMN
        )
    return select_sales_as_strings(read_table(spark, location))
