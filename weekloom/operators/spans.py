"""Track each series' span (first_slot to last_slot), the only state a stream needs to zero-fill gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekloom.functions.weeks import (
    WEEKS_PER_YEAR,
    slot_from,
    slot_until,
    slot_to_yearweek,
)
from weekloom.operators.joins import null_safe_join
from weekloom.schema import SERIES_KEY


def find_extended_spans(changed: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Return the spans created or extended by the changed rows, with their previous bounds in old_first and old_last."""
    spans = changed.groupBy(*SERIES_KEY).agg(
        slot_from(F.min("yearweek")).alias("first_slot"),
        slot_until(F.max("yearweek")).alias("last_slot"),
    )
    previous = (stored or spans.limit(0)).withColumnsRenamed(
        {"first_slot": "old_first", "last_slot": "old_last"}
    )
    return (
        null_safe_join(spans, previous, SERIES_KEY)
        .filter("old_first IS NULL OR first_slot < old_first OR last_slot > old_last")
        .withColumn("first_slot", F.least("first_slot", "old_first"))
        .withColumn("last_slot", F.greatest("last_slot", "old_last"))
    )


def _slots_to_series_weeks(slots: DataFrame) -> DataFrame:
    return slots.select(*SERIES_KEY, slot_to_yearweek("slot").alias("yearweek"))


def get_added_weeks(extended: DataFrame) -> DataFrame:
    """Return the series-weeks newly covered by the spans from `find_extended_spans`."""
    slots = extended.selectExpr(
        "*",
        "explode(IF(first_slot <= last_slot, sequence(first_slot, last_slot), NULL)) slot",
    )
    return _slots_to_series_weeks(
        slots.filter("old_first IS NULL OR slot NOT BETWEEN old_first AND old_last")
    )


def get_weeks_in_spans(spans: DataFrame, yearweeks: list[int]) -> DataFrame:
    """Return a series-week for each of `yearweeks` that falls within a series' span."""
    weeks = spans.withColumn("yearweek", F.explode(F.lit(yearweeks))).filter(
        f"yearweek % 100 <= {WEEKS_PER_YEAR}"
    )
    return _slots_to_series_weeks(
        weeks.withColumn("slot", slot_from("yearweek")).filter(
            "slot BETWEEN first_slot AND last_slot"
        )
    )
