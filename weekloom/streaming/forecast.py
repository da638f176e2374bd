"""Incremental updates to the weekly profile and forecast from the live feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekloom.functions.columns import array_from_template
from weekloom.functions.numbers import is_finite
from weekloom.functions.weeks import iso_week, iso_year
from weekloom.jobs.history import SalesHistory, build_week_predicate
from weekloom.operators.calendars import latest_week
from weekloom.operators.forecast import (
    ForecastWeeks,
    forecast_from_profile,
    series_at_origins,
)
from weekloom.operators.gaps import drop_week53, fill_gaps
from weekloom.operators.joins import null_safe_join, in_list_sql
from weekloom.operators.sieve import KeyBloomFilter
from weekloom.operators.spans import (
    get_added_weeks,
    get_weeks_in_spans,
    find_extended_spans,
)
from weekloom.operators.validation import select_valid_sales
from weekloom.schema import (
    ASSORTMENT_KEY,
    FEED_SCHEMA,
    SERIES_KEY,
    SERIES_WEEK_KEY,
    conform_to_schema,
)
from weekloom.session import run_concurrently
from weekloom.sources.footers import read_latest_week
from weekloom.sources.scratch import materialize
from weekloom.sources.tables import StoredTable
from weekloom.streaming.feed import FeedJob

_CELL_KEY = (*ASSORTMENT_KEY, "iso_week")
# Subtracting a value this many times larger than the remaining sum loses precision to floating-point cancellation.
_MAX_CANCELLATION_RATIO = 1e5


def _aggregate_cell_totals(series_weeks: DataFrame) -> DataFrame:
    """Sum `rows`, `qty` and `took_out` (the absolute quantity subtracted) per cell, and collect the distinct years."""
    # The 200 supported years fit into four 64-bit masks. Collecting them as a set would make Spark sort all rows.
    year_masks = array_from_template(
        "bit_or(IF(year % 4 = {0}, shiftleft(1L, int(year div 4) % 64), 0L))", range(4)
    )
    grouped = series_weeks.withColumn("year", iso_year("yearweek")).groupBy(
        *ASSORTMENT_KEY, iso_week("yearweek").alias("iso_week")
    )
    totals = grouped.agg(
        F.sum("rows").alias("size"),
        F.sum("qty").alias("qty_sum"),
        F.sum("took_out").alias("took_out"),
        F.expr("sequence(min(year), max(year)) AS span"),
        year_masks.alias("masks"),
    )
    years_expr = "filter(span, year -> bit_get(masks[year % 4], int(year div 4) % 64) = 1) AS years"
    return totals.selectExpr(*_CELL_KEY, "size", "qty_sum", years_expr, "took_out")


def _cells_to_profile(cells: DataFrame) -> DataFrame:
    """Select the weekly profile columns, followed by the state columns needed for incremental updates."""
    profile_exprs = "size", "size(years) AS year_count", "qty_sum / size AS qty_mean"
    return cells.selectExpr(*_CELL_KEY, *profile_exprs, "qty_sum", "years")


class ForecastRefreshJob(FeedJob):
    """Incrementally updates the stored weekly profile and scaled forecast, at a cost that scales with batch size.

    Each profile *cell* (one assortment and ISO week) stores a count and a sum. A batch updates them using its new
    quantities, the rows they replace and the zero-filled weeks added by extended spans. The history is sorted so
    that lookups of replaced rows skip unrelated weeks and sites. The forecast needs only the recent weeks and the
    profile. It is upserted for the affected assortments, or fully recomputed when a batch advances the latest week.
    """

    def __init__(
        self, spark: SparkSession, output: str, recent_weeks: int = 4, horizon: int = 4
    ):
        super().__init__(spark, output)
        self.recent_weeks = recent_weeks
        self.horizon = horizon
        self.history = SalesHistory(spark, output, by_week_of_year=True)
        self.spans = StoredTable(spark, f"{output}/spans", key=SERIES_KEY)
        self.profile = StoredTable(spark, f"{output}/weekly_profile", key=_CELL_KEY)
        self.forecast = StoredTable(spark, f"{output}/forecast", key=ASSORTMENT_KEY)

    def load(self, sales: DataFrame) -> None:
        """Store the initial history, unless a previous run already did. The first batch generates the forecast."""
        filled_sales = fill_gaps(sales).selectExpr("*", "1 AS rows", "0D AS took_out")
        run_concurrently(
            self.spark,
            lambda: self.history.load(sales),
            lambda: self.spans.replace(
                find_extended_spans(sales, None), label="history"
            ),
            lambda: self.profile.replace(
                _cells_to_profile(_aggregate_cell_totals(filled_sales)), label="history"
            ),
        )

    def is_ready(self) -> bool:
        return all(
            table.exists() for table in (self.history.table, self.spans, self.profile)
        )

    def absorb(self, batch: DataFrame, label: str) -> None:
        # No-op messages refer to weeks already stored, so the spans and latest week need not wait for the merge.
        sales = select_valid_sales(conform_to_schema(batch, FEED_SCHEMA, "the feed"))
        changed_sales, _, previous_origin, latest_batch_week = run_concurrently(
            self.spark,
            lambda: self.history.merge(batch, label),
            lambda: self.spans.patch(find_extended_spans(sales, self._spans()), label),
            self._issued_at,
            lambda: latest_week(sales),
        )
        origin = max(
            previous_origin or read_latest_week(self.history.table), latest_batch_week
        )
        weeks = ForecastWeeks((origin,), self.recent_weeks, self.horizon)

        def filter_affected(df: DataFrame) -> DataFrame:
            affected_keys = changed_sales.select(*ASSORTMENT_KEY).distinct()
            return (
                null_safe_join(df, affected_keys, ASSORTMENT_KEY, "semi")
                if origin == previous_origin
                else df
            )

        _, series = run_concurrently(
            self.spark,
            lambda: self.profile.patch(
                _cells_to_profile(self._adjusted_cells(changed_sales, label)), label
            ),
            lambda: materialize(
                series_at_origins(self._recent_rows(weeks, filter_affected), weeks)
            ),
        )
        write_forecast = (
            self.forecast.patch if origin == previous_origin else self.forecast.replace
        )
        profile = self.profile.read(
            in_list_sql("iso_week", {week % 100 for week in weeks.around(origin)})
        )
        write_forecast(
            forecast_from_profile(series, filter_affected(profile), weeks), label
        )

    def _issued_at(self) -> int | None:
        first_row = (
            self.forecast.read().select("origin").first()
            if self.forecast.exists()
            else None
        )
        return first_row and first_row.origin

    def _spans(self) -> DataFrame:
        return self.spans.read().drop("old_first", "old_last")

    def _adjusted_cells(self, changed_sales: DataFrame, label: str) -> DataFrame:
        # Each week in a span counts as at least one row, so an update changes the count only if it replaces several.
        sales_deltas = drop_week53(changed_sales).selectExpr(
            *SERIES_WEEK_KEY,
            "1 - greatest(replaced_rows, 1) rows",
            "qty - replaced_qty qty",
            "abs(replaced_qty) took_out",
        )
        zero_rows = get_added_weeks(self.spans.written_by(label)).selectExpr(
            "*", "1 AS rows", "0D AS qty", "0D AS took_out"
        )
        cell_deltas = materialize(
            _aggregate_cell_totals(sales_deltas.unionByName(zero_rows))
        )
        stored_cells = self.profile.read_candidates(
            KeyBloomFilter(cell_deltas, _CELL_KEY, self.profile.layout())
        )
        previous_totals = stored_cells.select(
            *_CELL_KEY, F.struct("size", "qty_sum", "years").alias("earlier")
        )
        sum_exprs = [
            f"{name} + coalesce(earlier.{name}, 0) AS {name}"
            for name in ("size", "qty_sum")
        ]
        years_expr = "coalesce(array_union(years, earlier.years), years) AS years"
        cells = materialize(
            null_safe_join(cell_deltas, previous_totals, _CELL_KEY).selectExpr(
                *_CELL_KEY, *sum_exprs, "took_out", years_expr
            )
        )

        is_sum_accurate = is_finite("qty_sum") & (
            F.col("took_out") <= _MAX_CANCELLATION_RATIO * (F.abs("qty_sum") + 1)
        )
        if cells.filter(~is_sum_accurate).isEmpty():
            return cells
        return cells.filter(is_sum_accurate).unionByName(
            self._added_up_afresh(cells.filter(~is_sum_accurate))
        )

    def _added_up_afresh(self, cells: DataFrame) -> DataFrame:
        """Recompute each cell's `qty_sum` from the history, reading only the relevant `iso_week` partitions."""
        history = self.history.table.read(
            in_list_sql("iso_week", cells.agg(F.collect_set("iso_week")).first()[0])
        )
        sums = (
            null_safe_join(history, cells, _CELL_KEY, "semi")
            .groupBy(*_CELL_KEY)
            .agg(F.sum("qty").alias("qty_sum"))
        )
        return null_safe_join(cells.drop("qty_sum"), sums, _CELL_KEY)

    def _recent_rows(
        self, weeks: ForecastWeeks, filter_affected: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return recent sales for the affected series, plus a zero-count row for each recent week in their spans."""
        sales = filter_affected(
            self.history.sales(build_week_predicate(weeks.recent()))
        ).selectExpr("*", "1 AS rows")
        return sales.union(
            get_weeks_in_spans(
                filter_affected(self._spans()), weeks.recent()
            ).selectExpr("*", "0D AS qty", "0 AS rows")
        )

    def result(self) -> DataFrame:
        return self.forecast.read().drop("origin", "horizon")
