"""The sales history table and the incrementally refreshed seasonality table derived from it."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekloom.functions.weeks import iso_week
from weekloom.operators.feed import as_history, latest_figures, superseding_figures
from weekloom.operators.joins import (
    null_safe_join,
    join_side,
    build_pushdown_filter,
    in_list_sql,
)
from weekloom.operators.partitioning import sort_in_runs, repartition_if_few_splits
from weekloom.operators.sieve import KeyBloomFilter
from weekloom.operators.statistics import fill_and_index
from weekloom.operators.validation import select_rejected_sales, select_valid_sales
from weekloom.schema import FEED_SCHEMA, GROUP_KEY, SERIES_WEEK_KEY, conform_to_schema
from weekloom.session import run_concurrently
from weekloom.sources.scratch import materialize, scratch_scope
from weekloom.sources.tables import MAX_BROADCAST_KEYS, StoredTable


def filter_new_messages(messages: DataFrame, table: StoredTable) -> DataFrame:
    """Deduplicate messages and drop those whose message_id is already in the table.

    A redelivered message keeps its original sent_at, so rows older than the earliest message are skipped.
    """
    if not table.exists():
        return messages.distinct()
    existing_df = table.read().filter(
        F.col("sent_at") >= messages.agg(F.min("sent_at")).scalar()
    )
    return messages.distinct().join(existing_df, "message_id", "anti")


def build_week_predicate(weeks: Sequence[int]) -> str:
    """Build a SQL predicate that prunes a history scan to the partitions and row groups of the given weeks."""
    return f"{in_list_sql('yearweek', weeks)} AND {in_list_sql('iso_week', {week % 100 for week in weeks})}"


def _with_iso_week(df: DataFrame) -> DataFrame:
    return df.withColumn("iso_week", iso_week("yearweek"))


class SalesHistory:
    """Table of the current quantity per series-week: an optional bulk load plus upserts from the feed."""

    def __init__(
        self, spark: SparkSession, output_path: str, by_week_of_year: bool = False
    ):
        """Set `by_week_of_year` to partition by iso_week, so one week across all years can be read on its own."""
        partition_cols = ["iso_week"] if by_week_of_year else []
        # This sort order lets a merge skip unaffected weeks and sites.
        sort_cols = "yearweek", "region_seg3"
        self.table = StoredTable(
            spark,
            f"{output_path}/sales",
            key=SERIES_WEEK_KEY,
            partition_by=partition_cols,
            sort_by=sort_cols,
        )
        self.quarantine = StoredTable(spark, f"{output_path}/feed_quarantine")

    def load(self, sales: DataFrame) -> None:
        """Initialize the history from validated sales, unless it already exists."""
        if not self.table.exists():
            self.table.replace(
                _with_iso_week(as_history(repartition_if_few_splits(sales)))
            )

    def sales(self, week_predicate: str = "true") -> DataFrame:
        """Return the current sales rows that match a SQL predicate on yearweek and iso_week."""
        return self.table.read(week_predicate).select(*SERIES_WEEK_KEY, "qty")

    def touched_by(self, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the stored rows that match `batch` on `keys`, a subset of the series-week key."""
        batch_keys = batch.select(*keys).distinct()
        if {"yearweek", "region_seg3"} <= set(keys):
            return null_safe_join(self.rows_near(batch, keys), batch_keys, keys, "semi")
        return null_safe_join(
            self.table.read(),
            join_side(batch_keys, broadcast_limit=MAX_BROADCAST_KEYS),
            keys,
            "semi",
        )

    @scratch_scope()
    def merge(self, feed: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert feed messages and return the changed series-weeks. Only those rows are written.

        Replayed or superseded messages change no quantity and add no duplicates to the quarantine table.
        Retrying a merge with the same `label` returns the rows changed by the first attempt.
        """
        feed, label = (
            conform_to_schema(feed, FEED_SCHEMA, "the feed"),
            label or uuid.uuid4().hex,
        )
        run_concurrently(
            self.table.spark,
            lambda: self.table.patch(_with_iso_week(self._changes(feed)), label),
            lambda: self.quarantine.append(
                filter_new_messages(select_rejected_sales(feed), self.quarantine), label
            ),
        )
        return self.table.written_by(label)

    def _changes(self, feed: DataFrame) -> DataFrame:
        if not self.table.exists():
            return superseding_figures(latest_figures(feed), None)
        latest_df = materialize(latest_figures(feed))
        return superseding_figures(latest_df, self.rows_near(latest_df))

    def rows_near(
        self, batch: DataFrame, keys: Sequence[str] = SERIES_WEEK_KEY
    ) -> DataFrame:
        """Return the stored rows that match `batch` on `keys`, plus a few false positives.

        `keys` must include the week and site. The scan skips other weeks and, if the batch has few sites, other sites.
        A large batch has late data for almost every week, so a Bloom filter on the keys is also applied before any shuffle.
        """
        # The number of distinct weeks is bounded, so they are safe to collect to the driver.
        weeks, site_filter, bloom_filter = run_concurrently(
            self.table.spark,
            lambda: batch.agg(F.collect_set("yearweek")).first()[0],
            lambda: build_pushdown_filter(
                batch.select("region_seg3").distinct(), ["region_seg3"]
            ),
            lambda: KeyBloomFilter(batch, keys, self.table.layout()),
        )
        candidates_df = self.table.read_candidates(
            bloom_filter, build_week_predicate(weeks)
        )
        return (
            candidates_df if site_filter is None else candidates_df.filter(site_filter)
        )


class SeasonalityTable:
    """Row-level seasonality table. The refreshed column flags groups recomputed since the initial load."""

    def __init__(self, spark: SparkSession, output_path: str):
        self.history = SalesHistory(spark, output_path)
        self.table = StoredTable(spark, f"{output_path}/seasonality", key=GROUP_KEY)

    @scratch_scope()
    def load(self, sales: DataFrame) -> None:
        """Initialize the history and seasonality tables, skipping any that already exist."""
        self.history.load(sales)
        if not self.table.exists():
            self.table.replace(self._result(self.history.sales(), refreshed=False))

    @scratch_scope()
    def refresh(self, feed: DataFrame) -> None:
        """Merge the feed, then recompute and rewrite only the groups that have valid messages in it."""
        self.history.merge(feed)
        affected_df = materialize(
            self.history.touched_by(select_valid_sales(feed), GROUP_KEY).select(
                *SERIES_WEEK_KEY, "qty"
            )
        )
        self.table.patch(self._result(affected_df, refreshed=True))

    @staticmethod
    def _result(sales: DataFrame, refreshed: bool) -> DataFrame:
        # Cluster rows by group so the repeated group statistics compress well.
        sorted_df = sort_in_runs(
            fill_and_index(sales), [*reversed(GROUP_KEY), "product_seg3"]
        )
        return sorted_df.withColumn("refreshed", F.lit(refreshed))
