"""Data quality checks for issues that silently distort the statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekloom.functions.numbers import ratio_or_zero
from weekloom.functions.text import ascii_upper, is_digits, is_week_code
from weekloom.functions.weeks import (
    is_valid_yearweek,
    iso_week,
    iso_year,
    week_index,
    index_to_yearweek,
)
from weekloom.operators.gaps import reported_weeks
from weekloom.operators.joins import null_safe_join
from weekloom.schema import GROUP_KEY, SERIES_KEY, SERIES_WEEK_KEY, SITE_KEY


def _parse_week_candidates() -> tuple[Column, Column]:
    """Parse a raw row's week from yearweek and from iso_year/iso_week. Each result is null if invalid."""
    from_code = F.when(is_week_code("yearweek"), F.col("yearweek").try_cast("int"))
    from_parts = F.when(
        is_digits("iso_year", 4) & is_digits("iso_week", 1, 2),
        F.concat("iso_year", F.lpad("iso_week", 2, "0")).try_cast("int"),
    )
    return from_code, F.when(is_valid_yearweek(from_parts), from_parts)


def usable_yearweek() -> Column:
    """Return a raw row's parsed yearweek, falling back to the source's iso_year and iso_week."""
    return F.coalesce(*_parse_week_candidates())


def repair_week_codes(raw: DataFrame) -> DataFrame:
    """Validate each distinct week code against iso_year and iso_week, using them as a fallback for invalid codes."""
    code_counts = raw.groupBy("yearweek", "iso_year", "iso_week").agg(
        F.count("*").alias("row_count")
    )
    from_code, from_parts = _parse_week_candidates()
    status = (
        F.when(from_code == from_parts, "consistent")
        .when(from_code != from_parts, "conflict")
        .when(from_code.isNotNull(), "code_only")
        .when(from_parts.isNotNull(), "repaired")
        .otherwise("lost")
    )
    return code_counts.withColumns(
        {"status": status, "usable_yearweek": usable_yearweek()}
    )


def repeated_series_weeks(sales: DataFrame) -> DataFrame:
    """Find series-weeks with multiple rows, labelled "copy" if all quantities match and "conflict" otherwise."""
    qty_counts = sales.groupBy(*SERIES_WEEK_KEY, "qty").agg(F.count("*").alias("rows"))
    week_stats = qty_counts.groupBy(*SERIES_WEEK_KEY).agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("distinct_qty"),
        F.min("qty").alias("qty_min"),
        F.max("qty").alias("qty_max"),
        F.expr("sum(qty * rows)").alias("qty_sum"),
    )
    return week_stats.filter("row_count > 1").withColumn(
        "verdict", F.expr("IF(distinct_qty = 1, 'copy', 'conflict')")
    )


def find_spelling_variants(raw: DataFrame) -> DataFrame:
    """Find segment values that differ only in ASCII case or surrounding spaces, with their most frequent spelling."""
    spellings = (
        raw.groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("rows"))
        .unpivot("rows", list(SERIES_KEY), "segment_name", "spelling")
        .filter("spelling IS NOT NULL")
        .groupBy("segment_name", "spelling")
        .agg(F.sum("rows").alias("row_count"))
        .withColumn("folded", ascii_upper(F.trim("spelling")))
    )
    variant_groups = spellings.groupBy("segment_name", "folded").agg(
        F.count("*").alias("spellings"),
        F.expr("min_by(spelling, struct(-row_count, spelling))").alias(
            "usual_spelling"
        ),
    )
    return null_safe_join(
        spellings,
        variant_groups.filter("spellings > 1"),
        ("segment_name", "folded"),
        "inner",
    ).select("segment_name", "spelling", "folded", "row_count", "usual_spelling")


def week53_loss(sales: DataFrame) -> DataFrame:
    """Measure the rows and quantity lost by dropping week 53, for each group and year with sales in that week."""
    is_dropped = iso_week("yearweek") == 53
    yearly_totals = sales.groupBy(
        *GROUP_KEY, iso_year("yearweek").alias("iso_year")
    ).agg(
        F.count_if(is_dropped).alias("dropped_rows"),
        F.sum(F.when(is_dropped, F.col("qty"))).alias("dropped_qty"),
        F.sum("qty").alias("year_qty"),
    )
    return yearly_totals.filter("dropped_rows > 0").withColumn(
        "dropped_share", ratio_or_zero("dropped_qty", "year_qty")
    )


def site_week_completeness(sales: DataFrame) -> DataFrame:
    """Count open series (between their first and last report) and reporting series per site and ISO week."""
    # Each report covers the interval up to the next report. Series with the same interval are aggregated together.
    intervals = (
        reported_weeks(sales)
        .groupBy(*SITE_KEY, "yearweek", "next_yearweek")
        .agg(F.count("*").alias("series"))
    )
    start = week_index("yearweek")
    open_weeks = intervals.select(
        *SITE_KEY,
        "series",
        F.posexplode(
            F.sequence(start, F.coalesce(week_index("next_yearweek") - 1, start))
        ).alias("age", "index"),
    )
    counts = open_weeks.groupBy(*SITE_KEY, "index").agg(
        F.sum("series").alias("open_series"),
        F.expr("sum(IF(age = 0, series, 0))").alias("reporting_series"),
    )
    return counts.select(
        *SITE_KEY,
        index_to_yearweek("index").alias("yearweek"),
        "open_series",
        "reporting_series",
        F.expr("reporting_series / open_series").alias("completeness"),
    )
