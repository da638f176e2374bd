"""Detect lifecycle events that bias a recent-mean demand estimate: launches and stock-outs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekloom.functions.columns import array_from_template
from weekloom.functions.numbers import array_sum
from weekloom.functions.weeks import WEEKS_PER_YEAR, slot_to_yearweek
from weekloom.operators.histories import explode_histories, weekly_histories
from weekloom.operators.joins import null_safe_join
from weekloom.schema import ASSORTMENT_KEY, SERIES_KEY
from weekloom.sources.scratch import materialize


def histories_since_launch(sales: DataFrame, confirmation_weeks: int = 4) -> DataFrame:
    """Trim `weekly_histories` to start at the first sale that is followed by another within `confirmation_weeks`.

    An isolated early report, such as one with a stale year, is not a launch. Series with only isolated sales are dropped.
    """
    is_confirmed = F.transform(
        "totals",
        lambda qty, position: (qty > 0)
        & (F.array_max(F.slice("totals", position + 2, confirmation_weeks)) > 0),
    )
    launch_offset = F.explode(
        F.array(F.array_position(is_confirmed, True).cast("int") - 1)
    )
    return (
        weekly_histories(sales)
        .withColumn("skipped", launch_offset)
        .filter("skipped >= 0")
        .selectExpr(
            *SERIES_KEY,
            "first_slot + skipped AS first_slot",
            "week_count - skipped AS week_count",
            "slice(totals, skipped + 1, week_count) AS totals",
        )
    )


def launch_curves(
    sales: DataFrame, launch_weeks: int = 26, lead_in_weeks: int = 13
) -> DataFrame:
    """Compute each product group's ramp-up curve: total weekly sales of new series relative to the launch-period mean.

    A series that starts in the first `lead_in_weeks` of the history probably predates it and is not treated as a
    launch. Series that are shorter than the launch period, or sold nothing in it, are excluded.
    """
    launch_histories = materialize(
        histories_since_launch(sales).withColumn(
            "totals", F.slice("totals", 1, launch_weeks)
        )
    )
    earliest_launch = launch_histories.agg(F.min("first_slot") + lead_in_weeks).scalar()
    launches = (
        launch_histories.filter(
            (F.col("first_slot") >= earliest_launch)
            & (F.col("week_count") >= launch_weeks)
        )
        .withColumn("launch_mean", array_sum("totals") / launch_weeks)
        .filter("launch_mean > 0")
    )
    return (
        explode_histories(launches)
        .groupBy("product_seg2", F.expr("position + 1 AS age_weeks"))
        .agg(
            F.count("*").alias("series_count"),
            F.expr("sum(qty) / sum(launch_mean) AS launch_index"),
        )
    )


def _seasonal_means(histories: DataFrame) -> DataFrame:
    """Return each assortment's `season` array: the mean reported qty per week of the year, or null if never reported."""
    reports = explode_histories(histories).filter("row_counts[position] > 0")
    week = F.expr(f"(first_slot + position) % {WEEKS_PER_YEAR} AS week")
    means = reports.groupBy(*ASSORTMENT_KEY, week).agg(
        F.expr("avg(greatest(qty, 0D)) AS mean")
    )
    seasonal_profile = array_from_template(
        "max(IF(week = {0}, mean, NULL))", range(WEEKS_PER_YEAR)
    )
    return (
        means.repartition(*ASSORTMENT_KEY)
        .groupBy(*ASSORTMENT_KEY)
        .agg(seasonal_profile.alias("season"))
    )


def _expected_gap_count_sql(weeks_missing: str, weeks_lost: str) -> str:
    """Build SQL for the expected number of random gaps of `weeks_lost` weeks, given `week_count` and the `reports` positions."""
    # Laplace smoothing (one extra miss and one extra report) keeps the rate above zero for a series without other gaps.
    miss_rate_sql = f"(week_count - {weeks_missing} - size(reports) + 1) / (week_count - {weeks_missing} + 2)"
    return f"size(reports) * pow({miss_rate_sql}, {weeks_lost})"


def _find_reporting_gaps(
    histories: DataFrame, context_weeks: int, max_expected: float
) -> DataFrame:
    """Return one row per reporting gap that has a full context window and would be rare if all its weeks counted as lost.

    `lost` holds the positions of the unexpectedly missing weeks and `context` those of the surrounding reports. Both
    are computed from the series' own arrays, which avoids shuffling or sorting weekly rows.
    """
    # A gap is indexed by the report before it. The context window surrounds that report and counts only reported weeks.
    gap_sql = "struct(number, report + 1 AS start, get(reports, number + 1) - report - 1 AS weeks_missing)"
    is_candidate_sql = (
        f"run.weeks_missing > 0 AND run.number + 1 BETWEEN {context_weeks:d} AND size(reports) - {context_weeks:d} "
        f"AND {_expected_gap_count_sql('run.weeks_missing', 'run.weeks_missing')} < double('{float(max_expected)}')"
    )
    same_week_positions_sql = (
        f"sequence(week % {WEEKS_PER_YEAR}, week_count - 1, {WEEKS_PER_YEAR})"
    )
    usually_reports_sql = f"size({same_week_positions_sql}) = 1 OR 2 * size(filter({same_week_positions_sql}, same -> row_counts[same] > 0)) >= size({same_week_positions_sql})"
    # Wrapping an array in explode(array(...)) evaluates it once instead of at every reference.
    return (
        histories.selectExpr(
            "*",
            "explode(array(filter(sequence(0, week_count - 1), i -> row_counts[i] > 0))) reports",
        )
        .selectExpr(
            "*",
            f"inline(filter(transform(reports, (report, number) -> {gap_sql}), run -> {is_candidate_sql}))",
        )
        .selectExpr(
            "*",
            f"slice(reports, number + 2 - {context_weeks:d}, {2 * context_weeks:d}) AS context",
            f"explode(array(filter(sequence(start, start + weeks_missing - 1), week -> {usually_reports_sql}))) AS lost",
        )
    )


def estimate_stockout_losses(
    sales: DataFrame, max_expected: float = 0.01, context_weeks: int = 4
) -> DataFrame:
    """Find reporting gaps of any length that are anomalous for their series, and estimate the lost sales.

    The context window is the nearest `context_weeks` reported weeks on each side of a gap, and must be complete.
    `weeks_lost` excludes weeks that are unreported in half or more of the series' other years, such as an off-season.
    `expected_stretches` is the expected number of gaps that long if the series missed weeks at random, at the rate
    observed outside the gap. `lost_qty` values the lost weeks at the context mean, scaled by the ratio of the
    assortment's seasonal mean in those weeks to its seasonal mean in the context window.
    """
    if context_weeks < 1:
        raise ValueError(f"the context must be at least one week, not {context_weeks}")
    histories = materialize(weekly_histories(sales, count_rows=True))
    gaps = _find_reporting_gaps(histories, context_weeks, max_expected).select(
        *SERIES_KEY,
        slot_to_yearweek(F.expr("first_slot + start")).alias("from_yearweek"),
        "weeks_missing",
        F.size("lost").alias("weeks_lost"),
        F.expr(_expected_gap_count_sql("weeks_missing", "size(lost)")).alias(
            "expected_stretches"
        ),
        array_sum(F.expr("transform(context, i -> totals[i])")).alias("context_qty"),
        F.expr(f"transform(lost, i -> (first_slot + i) % {WEEKS_PER_YEAR}) AS lost"),
        F.expr(
            f"transform(context, i -> (first_slot + i) % {WEEKS_PER_YEAR}) AS context"
        ),
    )
    anomalous_gaps = gaps.filter(F.col("expected_stretches") < max_expected)
    gap_seasonal_values = F.expr("array_compact(transform(lost, week -> season[week]))")
    gap_seasonal_mean = F.try_divide(
        array_sum(gap_seasonal_values), F.size(gap_seasonal_values)
    )
    context_seasonal_sum = array_sum(F.expr("transform(context, week -> season[week])"))
    seasonal_factor = F.coalesce(
        F.try_divide(gap_seasonal_mean * (2 * context_weeks), context_seasonal_sum),
        F.lit(1.0),
    )
    context_mean = F.expr(f"greatest(context_qty, 0D) / {2 * context_weeks:d}")
    return (
        null_safe_join(anomalous_gaps, _seasonal_means(histories), ASSORTMENT_KEY)
        .withColumn("lost_qty", context_mean * seasonal_factor * F.col("weeks_lost"))
        .drop("context_qty", "lost", "context", "season")
    )
