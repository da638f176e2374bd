"""Mending raw sales: recovering week codes, uniting split series and counting copied rows once."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekloom.operators.gaps import yearly_masks
from weekloom.operators.joins import null_safe_join
from weekloom.operators.quality import find_spelling_variants, usable_yearweek
from weekloom.operators.sieve import KeyBloomFilter
from weekloom.operators.validation import select_rejected_sales, select_valid_sales
from weekloom.schema import PLAN_ITEM_KEY, SERIES_KEY, SERIES_WEEK_KEY
from weekloom.session import run_concurrently
from weekloom.sources.scratch import materialize


class RepairResult(NamedTuple):
    history: DataFrame
    """One row per mended series and week: qty, source_rows, repaired_rows and has_conflict."""
    changes: DataFrame
    """Per series as it was sent: each field, old_value and new_value, with the row_count it concerned."""
    left_out: DataFrame
    """The raw rows without a usable week or quantity, with a reason."""


def _normalize_segments(series: DataFrame, variants: DataFrame) -> DataFrame:
    """For each series as sent, with its `rows`, the struct `mended` of its six segments."""
    series = series.select(F.struct(*SERIES_KEY).alias("sent"), "*")
    for name in SERIES_KEY:
        usual = variants.filter(F.col("segment_name") == name).selectExpr(
            f"spelling AS {name}", "usual_spelling"
        )
        series = series.join(usual, name, "left").withColumn(
            name, F.coalesce("usual_spelling", name)
        )
        series = series.drop("usual_spelling")
    series = materialize(series)
    # Null sorts first, so it wins a tie.
    commonest = F.expr("min(struct(-rows, product_seg1)).product_seg1 AS product_seg1")
    divisions = (
        series.groupBy(*SERIES_KEY)
        .agg(F.sum("rows").alias("rows"))
        .groupBy(*PLAN_ITEM_KEY)
        .agg(commonest)
    )
    united = null_safe_join(series.drop("product_seg1"), divisions, PLAN_ITEM_KEY)
    return united.select("sent.*", F.struct(*SERIES_KEY).alias("mended"))


def _with_normalized_segments(rows: DataFrame, segments: DataFrame) -> DataFrame:
    """Give each row its series' `mended` segments. Only the rows of series that may change are joined."""
    as_sent = F.struct(*SERIES_KEY)
    changed = materialize(segments.filter(as_sent != F.col("mended")))
    sieve = KeyBloomFilter(changed, SERIES_KEY, rows.schema)
    joined = null_safe_join(sieve.candidates(rows), changed, SERIES_KEY).withColumn(
        "mended", F.coalesce("mended", as_sent)
    )
    return (
        sieve.others(rows)
        .withColumn("mended", as_sent)
        .unionByName(materialize(joined))
    )


def _is_repaired() -> Column:
    return F.expr("NOT sent_yearweek <=> string(yearweek)") | (
        F.struct(*SERIES_KEY) != F.col("mended")
    )


def _candidate_duplicate_weeks(sales: DataFrame) -> DataFrame:
    """Series-weeks among which are all that have several rows, found from one row per series and year."""
    years = yearly_masks(
        sales,
        F.expr("count(*) AS rows"),
        F.expr("bit_xor(shiftleft(1L, yearweek % 100)) AS odd"),
    )
    # If one row for each week with an odd count and two for each other make up the year, no week has more.
    crowded = F.expr(
        "IF(rows = bit_count(mask) + bit_count(mask ^ odd), mask ^ odd, mask)"
    )
    return (
        years.filter("rows > bit_count(mask)")
        .select(
            "*",
            crowded.alias("crowded"),
            F.explode(F.expr("sequence(1, 53)")).alias("week"),
        )
        .filter("bit_get(crowded, week) = 1")
        .selectExpr(*SERIES_KEY, "year_code + week AS yearweek")
    )


def _history(rows: DataFrame) -> DataFrame:
    """One row per mended series-week. A row that is alone in its week needs no shuffle for that."""
    sales = rows.select(
        "mended.*", "yearweek", "qty", _is_repaired().alias("is_repaired")
    )
    sieve = KeyBloomFilter(
        materialize(_candidate_duplicate_weeks(sales)), SERIES_WEEK_KEY, sales.schema
    )
    weeks = sieve.candidates(sales).groupBy(*SERIES_WEEK_KEY)
    combined = weeks.agg(
        F.sum_distinct("qty").alias("qty"),
        F.count("*").alias("source_rows"),
        F.count_if("is_repaired").alias("repaired_rows"),
        (F.min("qty") < F.max("qty")).alias("has_conflict"),
    )
    # Adding zero turns -0.0 into 0.0, as a sum does.
    alone = sieve.others(sales).selectExpr(
        *SERIES_WEEK_KEY, "qty + 0D", "1L", "bigint(is_repaired)", "false"
    )
    return combined.union(alone)


def _changes(rows: DataFrame) -> DataFrame:
    week = "'yearweek', sent_yearweek, string(yearweek)"
    fields = ", ".join(
        [week, *(f"'{name}', {name}, mended.{name}" for name in SERIES_KEY)]
    )
    return (
        rows.filter(_is_repaired())
        .selectExpr(
            *SERIES_KEY,
            f"stack({len(SERIES_WEEK_KEY)}, {fields}) AS (field, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
        .groupBy(*SERIES_KEY, "field", "old_value", "new_value")
        .agg(F.count("*").alias("row_count"))
    )


def repair_sales(raw: DataFrame) -> RepairResult:
    """Mend what the audits find.

    A broken week code is taken from the sender's year and week, and each segment gets its usual spelling. Series
    that then differ only in product_seg1 become one, under its commonest value. Rows of one series-week that
    agree on the quantity count once; different quantities are added and marked as a conflict.
    """
    # As a generator's output the week is recovered once, not again inside each check of it.
    week = F.explode(F.array(F.coalesce(usable_yearweek().cast("string"), "yearweek")))
    dated = raw.withColumn("sent_yearweek", F.col("yearweek")).withColumn(
        "yearweek", week
    )
    typed = select_valid_sales(dated, keep=["sent_yearweek"])
    rows, variants = run_concurrently(
        raw.sparkSession,
        lambda: materialize(typed),
        lambda: materialize(find_spelling_variants(raw)),
    )
    segments = _normalize_segments(
        rows.groupBy(*SERIES_KEY).agg(F.count("*").alias("rows")), variants
    )
    mended = _with_normalized_segments(rows, segments)
    left_out = (
        select_rejected_sales(dated)
        .withColumn("yearweek", F.col("sent_yearweek"))
        .drop("sent_yearweek")
    )
    return RepairResult(_history(mended), _changes(mended), left_out)
