"""Demand planning operators: forecast rollups, exception reports and hierarchical forecasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekloom.functions.columns import array_from_template
from weekloom.functions.weeks import WEEKS_PER_YEAR
from weekloom.operators.forecast import (
    ForecastWeeks,
    profile_means,
    recent_mean_of,
    series_at_origins,
    with_profile,
)
from weekloom.operators.joins import null_safe_join
from weekloom.operators.statistics import by_grain
from weekloom.schema import ASSORTMENT_KEY, GROUP_KEY, SERIES_KEY, SERIES_WEEK_KEY
from weekloom.sources.scratch import materialize

# Fallback levels for a series' seasonal profile, most specific first.
PROFILE_LEVELS = {
    "assortment": ASSORTMENT_KEY,
    "country": ("region_seg1", "product_seg2"),
    "product_group": ("product_seg2",),
}


def roll_up(forecast: DataFrame) -> DataFrame:
    """Aggregate the weekly forecast at each hierarchy level: total, country, product group and site."""
    grains = {
        "site": (*GROUP_KEY, "yearweek"),
        "product_group": ("region_seg1", "product_seg2", "yearweek"),
        "country": ("region_seg1", "yearweek"),
        "total": ("yearweek",),
    }
    return by_grain(
        forecast,
        grains,
        F.count("*").alias("series_count"),
        F.sum("fcst").alias("fcst"),
        F.sum("fcst_time_series").alias("fcst_time_series"),
    )


def forecast_exceptions(sales: DataFrame, weeks: ForecastWeeks) -> DataFrame:
    """Return the series whose scaled forecast is missing or unusable, each with the first reason that applies."""

    def in_any_future_week(condition: str) -> Column:
        return F.array_contains(
            array_from_template(
                f"weeks[{{0}}] % 100 <= 52 AND {condition}", weeks.future_places
            ),
            True,
        )

    reason = (
        F.when(F.col("recent_rows") == 0, "no_recent_rows")
        .when(recent_mean_of("profile", weeks) == 0, "zero_recent_profile")
        .when(F.col("fcst") <= 0, "not_positive")
        .when(in_any_future_week("profile[{0}] IS NULL"), "missing_profile")
        .when(in_any_future_week("profile[{0}] <= 0"), "zero_profile")
    )
    series = with_profile(materialize(series_at_origins(sales, weeks)), weeks)
    return series.select(*SERIES_KEY, reason.alias("reason"), "last_yearweek").filter(
        "reason IS NOT NULL"
    )


def forecast_with_fallback(sales: DataFrame, weeks: ForecastWeeks) -> DataFrame:
    """Scale each forecast by the first profile in `PROFILE_LEVELS` that is positive in all required weeks.

    A future week 53 uses the value of week 52. If no level qualifies, the forecast is left unscaled.
    """
    series = materialize(series_at_origins(sales, weeks))
    active_series = series.filter("recent_rows > 0")
    is_week53_sql = "int(weeks[{0}] % 100 = 53)"
    candidates = []
    for level, keys in PROFILE_LEVELS.items():
        profiles = series.groupBy(*keys, "origin").agg(
            profile_means(weeks).alias(level)
        )
        active_series = null_safe_join(active_series, profiles, (*keys, "origin"))
        active_series = active_series.withColumn(
            level,
            array_from_template(f"get({level}, {{0}} - {is_week53_sql})", weeks.places),
        )
        # filled_rows ends at the forecast origin, so the exemption for weeks without rows applies only to recent weeks.
        usable_weeks = array_from_template(
            f"coalesce({level}[{{0}}] > 0, false) OR get(filled_rows, {{0}}) <=> 0",
            weeks.places,
        )
        candidate = F.struct(F.lit(level).alias("level"), F.col(level).alias("profile"))
        candidates.append(F.when(~F.array_contains(usable_weeks, False), candidate))
    scaled_forecast = F.expr(
        "fcst * chosen.profile[place - int(yearweek % 100 = 53)]"
    ) / recent_mean_of("chosen.profile", weeks)
    return weeks.per_future_week(
        active_series.withColumn("chosen", F.coalesce(*candidates))
    ).select(
        *SERIES_WEEK_KEY,
        "fcst",
        F.coalesce("chosen.level", F.lit("none")).alias("profile_level"),
        F.when(F.col("chosen").isNull(), F.col("fcst"))
        .otherwise(scaled_forecast)
        .alias("scaled_fcst"),
    )


def _prior_year_horizon_weeks(weeks: ForecastWeeks) -> list[int]:
    return [
        yearweek - 100 - (yearweek % 100 > WEEKS_PER_YEAR)
        for yearweek in weeks.covered(weeks.future_places)
    ]


def top_down_weeks(weeks: ForecastWeeks) -> list[int]:
    """Return the yearweeks of sales that `top_down_forecast` needs."""
    return [*_prior_year_horizon_weeks(weeks), *weeks.recent()]


def top_down_forecast(sales: DataFrame, weeks: ForecastWeeks) -> DataFrame:
    """Forecast each group from the same week last year (seasonal naive) and allocate to series by recent sales share.

    Only series with a positive recent total get a share. Week 53 uses the prior year's week 52.
    """
    (origin,) = weeks.origins
    yearweeks = weeks.around(origin)
    is_recent = F.col("yearweek").between(yearweeks[0], origin)
    prior_year_weeks = _prior_year_horizon_weeks(weeks)
    series = materialize(
        sales.filter(is_recent | F.col("yearweek").isin(prior_year_weeks))
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum(F.when(is_recent, F.col("qty"))).alias("weight"),
            array_from_template(
                "sum(IF(yearweek = {0}, qty, 0D))", prior_year_weeks
            ).alias("last_year"),
        )
    )
    group_totals = series.groupBy(*GROUP_KEY).agg(
        F.expr("sum(greatest(weight, 0D)) AS group_weight"),
        array_from_template("sum(last_year[{0}])", range(weeks.horizon)).alias(
            "group_fcsts"
        ),
    )
    eligible_series = null_safe_join(
        series.filter("weight > 0"), group_totals, GROUP_KEY
    )
    shares = weeks.per_future_week(weeks.per_origin(eligible_series)).selectExpr(
        *SERIES_WEEK_KEY,
        "weight / group_weight AS share",
        "group_fcsts[horizon - 1] AS group_fcst",
    )
    return shares.withColumn("fcst", F.col("share") * F.col("group_fcst"))
