"""Compute aggregates from Parquet footer statistics without scanning rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekloom.functions.weeks import FIRST_YEARWEEK
from weekloom.sources.tables import StoredTable
from weekloom.sources.versions import PATCH

# Only the DataSource V2 Parquet reader supports aggregate pushdown, and Spark defaults to V1.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def _create_pushdown_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's config plus aggregate pushdown, so other query plans are unaffected."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (spark.conf.getAll | _AGGREGATE_PUSHDOWN_SETTINGS).items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def read_week_range(table: StoredTable) -> DataFrame:
    """Return one row with the table's first_yearweek and last_yearweek. Requires a non-null integer yearweek.

    The values come from row group statistics. Rows superseded by a patch do not affect the result if yearweek is
    part of the key, since the patch then contains the same week. Other patched tables, and tables partitioned by
    week, fall back to a scan.
    """
    versions = table.current_versions()
    preserves_weeks = "yearweek" in table.key or all(
        version.kind != PATCH for version in versions
    )
    if preserves_weeks and not versions[0].folder.names("yearweek=*"):
        # Spark looks up column statistics by position, so it needs the full schema.
        reader = _create_pushdown_session(table.spark).read.schema(table.layout())
        df = reader.parquet(
            *[version.folder.path for version in versions], recursiveFileLookup=True
        )
    else:
        df = table.read()
    return df.agg(
        F.min("yearweek").alias("first_yearweek"),
        F.max("yearweek").alias("last_yearweek"),
    )


def read_latest_week(table: StoredTable) -> int:
    """Return the last week from `read_week_range`, or `FIRST_YEARWEEK` if the table is empty."""
    return read_week_range(table).first()["last_yearweek"] or FIRST_YEARWEEK
