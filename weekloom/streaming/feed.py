"""Streaming jobs that consume the live feed of sales messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from weekloom.functions.weeks import week_start_date
from weekloom.jobs.history import SalesHistory, filter_new_messages
from weekloom.operators.gaps import drop_week53, fill_gaps
from weekloom.operators.joins import null_safe_join
from weekloom.operators.spans import get_added_weeks, find_extended_spans
from weekloom.operators.statistics import group_stats, score_against
from weekloom.operators.validation import is_valid_sale, select_valid_sales
from weekloom.schema import FEED_SCHEMA, GROUP_KEY, SERIES_KEY, SERIES_WEEK_KEY
from weekloom.sources.tables import StoredTable
from weekloom.streaming.base import StreamJob


class FeedJob(StreamJob):
    def read(self, reader: DataStreamReader, inbox: str) -> DataFrame:
        return reader.schema(FEED_SCHEMA).parquet(inbox)


class SalesUpsertJob(FeedJob):
    """Upserts the latest quantity for each series-week and quarantines invalid messages."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.history = SalesHistory(spark, output)

    def load(self, sales: DataFrame) -> None:
        """Initialize the table with historical sales. This step is optional."""
        self.history.load(sales)

    def absorb(self, batch: DataFrame, label: str) -> None:
        self.history.merge(batch, label)

    def result(self) -> DataFrame:
        return self.history.table.read().select(
            *SERIES_WEEK_KEY, "qty", "message_id", "sent_at"
        )


class WeeklyTotalsJob(FeedJob):
    """Maintains weekly sales totals per group, recomputing only the group-weeks affected by each batch."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.history = SalesHistory(spark, output)
        self.totals = StoredTable(
            spark, f"{output}/weekly_totals", key=(*GROUP_KEY, "yearweek")
        )

    def absorb(self, batch: DataFrame, label: str) -> None:
        changed_sales = self.history.merge(batch, label)
        affected_sales = self.history.touched_by(changed_sales, self.totals.key)
        totals = affected_sales.groupBy(*self.totals.key).agg(
            F.count("*").alias("series_count"),
            F.count_if("is_corrected").alias("corrected_series"),
            F.sum("qty").alias("qty_sum"),
        )
        self.totals.patch(totals, label)

    def result(self) -> DataFrame:
        return self.totals.read()


class GapFillJob(FeedJob):
    """Maintains gap-filled weekly series. Each batch upserts its weeks and zero-fills only where it extends a span."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.history = SalesHistory(spark, output)
        self.spans = StoredTable(spark, f"{output}/spans", key=SERIES_KEY)
        self.filled = StoredTable(spark, f"{output}/filled", key=SERIES_WEEK_KEY)

    def absorb(self, batch: DataFrame, label: str) -> None:
        changed_sales = self.history.merge(batch, label)
        spans = find_extended_spans(
            changed_sales, self.spans.read() if self.spans.exists() else None
        )
        gap_rows = null_safe_join(
            get_added_weeks(spans), changed_sales, SERIES_WEEK_KEY, "anti"
        ).selectExpr("*", "0D qty", "true is_filled")
        reported_rows = drop_week53(changed_sales).select(*SERIES_WEEK_KEY, "qty")
        self.filled.patch(
            reported_rows.withColumn("is_filled", F.lit(False)).unionByName(gap_rows),
            label,
        )
        # Write the spans last: a retried batch must still see the old spans until the gap rows are stored.
        self.spans.patch(spans.drop("old_first", "old_last"), label)

    def result(self) -> DataFrame:
        return self.filled.read()


class SeasonalityScoringJob(FeedJob):
    """Scores each valid message once against static historical statistics for its group."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.stats = StoredTable(spark, f"{output}/group_stats")
        self.scores = StoredTable(spark, f"{output}/scores")

    def load(self, sales: DataFrame) -> None:
        """Store the baseline statistics for scoring, unless a previous run already did."""
        self.stats.replace(group_stats(fill_gaps(sales)), label="history")

    def is_ready(self) -> bool:
        return self.stats.exists()

    def absorb(self, batch: DataFrame, label: str) -> None:
        messages = drop_week53(
            select_valid_sales(batch, keep=("message_id", "sent_at"))
        )
        self.scores.append(
            score_against(
                filter_new_messages(messages, self.scores), self.stats.read()
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self.scores.read().select(
            "message_id",
            "yearweek",
            "qty",
            "qty_mean",
            "stdev",
            "seasonality",
            "is_unusual",
        )


class FeedHealthJob(FeedJob):
    """Counts distinct, invalid and late messages per clock hour and country."""

    def __init__(self, spark: SparkSession, output: str, late_after_days: int = 7):
        super().__init__(spark, output)
        self.late_after_days = late_after_days
        self.messages = StoredTable(spark, f"{output}/messages")
        self.counts = StoredTable(
            spark, f"{output}/hourly_counts", key=("hour_start", "region_seg1")
        )

    def absorb(self, batch: DataFrame, label: str) -> None:
        week_end_date = F.date_add(
            week_start_date(F.col("yearweek").try_cast("int")), 6
        )
        messages = batch.select(
            "message_id",
            "sent_at",
            # Avoid date_trunc, which converts through the session time zone.
            F.expr(
                "CAST(date(sent_at) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(sent_at))"
            ).alias("hour_start"),
            "region_seg1",
            F.when(
                is_valid_sale(),
                F.datediff(F.col("sent_at").cast("date"), week_end_date),
            ).alias("delay_days"),
        )
        self.messages.append(filter_new_messages(messages, self.messages), label)
        stored_messages = self.messages.read().filter(
            F.col("hour_start") >= messages.agg(F.min("hour_start")).scalar()
        )
        counts = (
            null_safe_join(
                stored_messages,
                messages.select(*self.counts.key).distinct(),
                self.counts.key,
                "semi",
            )
            .groupBy(*self.counts.key)
            .agg(
                F.count("*").alias("message_count"),
                F.count_if(F.col("delay_days").isNull()).alias("invalid_count"),
                F.count_if(F.col("delay_days") > self.late_after_days).alias(
                    "late_count"
                ),
                F.max("delay_days").alias("max_delay_days"),
            )
        )
        self.counts.patch(counts, label)

    def result(self) -> DataFrame:
        return self.counts.read()
