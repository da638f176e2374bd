"""Streaming ingestion of sales exports from the drop folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from weekloom.operators.validation import (
    is_valid_sale,
    select_rejected_sales,
    select_valid_sales,
)
from weekloom.session import run_concurrently
from weekloom.sources.drop_folder import ParsedFiles, parse_files, read_lines
from weekloom.sources.tables import StoredTable
from weekloom.streaming.base import StreamJob

_LEDGER_SCHEMA = (
    "file_id bigint, file_name string, status string, "
    "valid_rows bigint, invalid_rows bigint, malformed_lines bigint, qty_sum double"
)


def build_file_ledger(parsed: ParsedFiles) -> DataFrame:
    """Return each file's status, counts of valid, invalid and malformed lines, and total valid quantity."""
    rows = parsed.rows.select(
        "file_id", F.when(is_valid_sale(), F.col("qty").try_cast("double")).alias("qty")
    )
    row_counts = rows.groupBy("file_id").agg(
        F.count("qty").alias("valid_rows"),
        F.count_if(F.col("qty").isNull()).alias("invalid_rows"),
        F.sum("qty").alias("qty_sum"),
    )
    malformed_counts = parsed.malformed.groupBy("file_id").agg(
        F.count("*").alias("malformed_lines")
    )
    ledger = (
        parsed.files.join(row_counts, "file_id", "left")
        .join(malformed_counts, "file_id", "left")
        .fillna(0)
    )
    return ledger.select(
        "file_id",
        "file_name",
        "status",
        "valid_rows",
        "invalid_rows",
        "malformed_lines",
        "qty_sum",
    )


class FileIngestJob(StreamJob):
    """Ingests each incoming CSV file exactly once and records the outcome in a ledger."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.sales = StoredTable(spark, f"{output}/sales")
        self.quarantine = StoredTable(spark, f"{output}/quarantine")
        self.malformed = StoredTable(spark, f"{output}/malformed_lines")
        self.ledger = StoredTable(spark, f"{output}/ledger")

    def read(self, reader: DataStreamReader, inbox: str) -> DataFrame:
        return read_lines(reader, inbox)

    def absorb(self, batch: DataFrame, label: str) -> None:
        parsed = parse_files(batch)
        run_concurrently(
            self.spark,
            lambda: self.sales.append(
                select_valid_sales(parsed.rows, keep=["file_id"]), label
            ),
            lambda: self.quarantine.append(select_rejected_sales(parsed.rows), label),
            lambda: self.malformed.append(parsed.malformed, label),
            lambda: self.ledger.append(build_file_ledger(parsed), label),
        )

    def result(self) -> DataFrame:
        self.ledger.create(StructType.fromDDL(_LEDGER_SCHEMA), if_absent=True)
        return self.ledger.read()
