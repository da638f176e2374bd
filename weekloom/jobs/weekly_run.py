"""Resumable weekly job that writes four output tables from a single entry point."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from weekloom.operators.forecast import ForecastWeeks, seasonal_forecast
from weekloom.operators.gaps import drop_week53, find_missing_weeks
from weekloom.operators.profiles import weekly_profile
from weekloom.operators.statistics import seasonality_index
from weekloom.operators.validation import select_rejected_sales, select_valid_sales
from weekloom.sources.folders import Folder
from weekloom.sources.footers import read_latest_week
from weekloom.sources.sales import select_sales_as_strings
from weekloom.sources.scratch import scratch_scope
from weekloom.sources.tables import StoredTable

_QUARANTINE = "sales_quarantine"

# Outputs in write order, each mapped to the SQL expression summed for its manifest checksum.
OUTPUTS = {
    _QUARANTINE: "0D",
    "seasonality": "qty",
    "weekly_profile": "qty_mean",
    "seasonal_forecast": "fcst_time_series",
}

_HISTORY_TRANSFORMS = {
    "seasonality": lambda table: seasonality_index(drop_week53(table.read())),
    "weekly_profile": lambda table: weekly_profile(drop_week53(table.read())),
    "seasonal_forecast": lambda table: seasonal_forecast(
        table.read(), ForecastWeeks((read_latest_week(table),))
    ),
}


class WeeklyRun:
    """A single weekly run, stored under `output_path`. Use a separate path for each week.

    Each output's completion marker and attempt number are committed atomically with its rows, so after
    an interruption every output is either complete or still pending. Sales are cast and gap-filled once
    into a history table, which the downstream outputs reuse across attempts.
    """

    def __init__(self, spark: SparkSession, output_path: str):
        self.tables = {
            name: StoredTable(spark, f"{output_path}/{name}") for name in OUTPUTS
        }
        self._history = StoredTable(spark, f"{output_path}/history")
        self._starts = Folder(spark, output_path) / "_starts"

    def start(self, raw_df: DataFrame, stop_after: str | None = None) -> list[str]:
        """Write the pending outputs, up to and including `stop_after`, and return their names."""
        names = list(OUTPUTS)
        if stop_after is not None:
            names = names[: names.index(stop_after) + 1]
        pending = [name for name in names if not self.tables[name].exists()]
        if pending:
            attempt = f"attempt-{len(self._starts.names('attempt-*')) + 1}"
            self._starts.mark(attempt)
            for name in pending:
                with scratch_scope():
                    self.tables[name].replace(
                        self._build(name, select_sales_as_strings(raw_df)),
                        label=attempt,
                    )
        return pending

    def _build(self, name: str, raw_df: DataFrame) -> DataFrame:
        if name == _QUARANTINE:
            return select_rejected_sales(raw_df)
        if not self._history.exists():
            sales = select_valid_sales(raw_df)
            # Keep week 53 in the history because it may be the latest week.
            self._history.replace(
                sales.unionByName(
                    find_missing_weeks(sales).selectExpr("*", "0D AS qty")
                )
            )
        return _HISTORY_TRANSFORMS[name](self._history)

    def manifest(self) -> DataFrame:
        """Return the attempt number, row count and checksum of each completed output, based on the stored data."""
        entries = [
            table.read().selectExpr(
                f"'{name}' AS output_name",
                f"{table.versions.current()[0].label.removeprefix('attempt-')} AS attempt",
                "count(*) AS row_count",
                f"coalesce(sum({OUTPUTS[name]}), 0D) AS value_sum",
            )
            for name, table in self.tables.items()
            if table.exists()
        ]
        if not entries:
            raise FileNotFoundError("the run has no complete output yet")
        return reduce(DataFrame.unionByName, entries)
