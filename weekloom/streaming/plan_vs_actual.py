"""Plan vs. actual comparison, updated incrementally from two streams: planner edits and sales messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from weekloom.functions.weeks import is_valid_yearweek
from weekloom.jobs.history import SalesHistory
from weekloom.operators.reconciliation import compare_plan_to_sales
from weekloom.operators.sieve import KeyBloomFilter
from weekloom.schema import CHANGE_SCHEMA, FEED_SCHEMA, ITEM_WEEK_KEY
from weekloom.session import run_concurrently
from weekloom.sources.folders import Folder
from weekloom.sources.scratch import materialize, scratch_scope
from weekloom.sources.tables import StoredTable
from weekloom.streaming.base import StreamJob
from weekloom.streaming.changes import ResultChangesJob

# Maps each inbox subfolder to the schema of its files.
STREAM_SCHEMAS = {"changes": CHANGE_SCHEMA, "feed": FEED_SCHEMA}


class PlanVsActualJob(StreamJob):
    """Maintains the result table, the sales history and their comparison per item and week.

    Both streams share one query and checkpoint. Each batch processes the available data from either stream, so
    neither blocks the other and the comparison has a single writer. Only the affected item-weeks are recomputed,
    from their current records and sales. No deltas are applied, so the result is independent of arrival order.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.edits = ResultChangesJob(spark, output)
        self.history = SalesHistory(spark, output)
        self.comparison = StoredTable(spark, f"{output}/comparison", key=ITEM_WEEK_KEY)

    @scratch_scope()
    def load(self, records: DataFrame, sales: DataFrame) -> None:
        """Store and compare the initial records and valid sales, unless a previous run already did."""
        run_concurrently(
            self.spark,
            lambda: self.edits.load(records),
            lambda: self.history.load(sales),
        )
        if not self.comparison.exists():
            self.comparison.replace(self._compared(self.edits.result()))

    def is_ready(self) -> bool:
        return self.comparison.exists()

    def read(self, reader: DataStreamReader, inbox: str) -> DataFrame:
        """Union the streams in `STREAM_SCHEMAS`, nesting each row in a struct column named after its stream."""

        def read_stream(name: str) -> DataFrame:
            folder = Folder(self.spark, inbox) / name
            folder.make()
            rows = reader.option("path", folder.path).load(
                format="parquet", schema=STREAM_SCHEMAS[name]
            )
            return rows.select(F.struct("*").alias(name))

        return read_stream("changes").unionByName(
            read_stream("feed"), allowMissingColumns=True
        )

    def absorb(self, batch: DataFrame, label: str) -> None:
        changes, feed = (
            batch.filter(F.isnotnull(name)).select(f"{name}.*")
            for name in STREAM_SCHEMAS
        )
        _, changed_sales = run_concurrently(
            self.spark,
            lambda: self.edits.absorb(changes, label),
            lambda: self.history.merge(feed, label),
        )
        # An edit affects both the record's previous item-week and its current one.
        result_table = self.edits.table.table
        edited_versions = result_table.every_state().join(
            result_table.written_by(label), "idx", "semi"
        )
        self.comparison.patch(
            self._compared(
                edited_versions.select(*ITEM_WEEK_KEY).union(
                    changed_sales.select(*ITEM_WEEK_KEY)
                )
            ),
            label,
        )

    def _compared(self, affected_rows: DataFrame) -> DataFrame:
        item_weeks = materialize(
            affected_rows.filter(is_valid_yearweek("yearweek")).select(*ITEM_WEEK_KEY)
        )
        records = self.edits.result()
        candidates = KeyBloomFilter(
            item_weeks, ITEM_WEEK_KEY, records.schema
        ).candidates(records)
        return compare_plan_to_sales(
            item_weeks, candidates, self.history.rows_near(item_weeks, ITEM_WEEK_KEY)
        )

    def result(self) -> DataFrame:
        return self.comparison.read().filter("status <> 'withdrawn'")
