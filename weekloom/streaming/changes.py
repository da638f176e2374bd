"""Apply planners' edits to the result table as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from weekloom.jobs.result_table import ResultTable
from weekloom.schema import CHANGE_SCHEMA
from weekloom.streaming.base import StreamJob


class ResultChangesJob(StreamJob):
    """Merges inserts, updates and deletes. Only the keys assigned to new records depend on arrival order."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = ResultTable(spark, output)

    def load(self, records_df: DataFrame) -> None:
        """Create and bulk-load the table, unless a previous run already did."""
        self.table.create(if_absent=True)
        if self.table.is_new():
            self.table.load(records_df)

    def is_ready(self) -> bool:
        return self.table.exists()

    def read(self, reader: DataStreamReader, inbox: str) -> DataFrame:
        return reader.schema(CHANGE_SCHEMA).parquet(inbox)

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        self.table.merge(batch_df, label, loaded_only=True)

    def result(self) -> DataFrame:
        return self.table.audited_records()
