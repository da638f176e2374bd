"""Moving-average forecasts with seasonal scaling by the assortment's weekly profile.

A forecast is issued at an *origin*, normally the latest week. The flat forecast, fcst, is the mean of the
series' gap-filled rows in the recent weeks up to the origin; fcst_time_series multiplies it by the ratio
of the future week's profile value to the mean profile value of those recent rows.

A single pass aggregates the sales to one row per series and origin. The zero rows that gap filling would
add are counted from the series' week range rather than generated. Each forecast uses only the rows up
to its origin, so any number of historical origins can be backtested in the same pass.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekloom.functions.columns import array_from_template, sum_from_template
from weekloom.functions.numbers import round_to_hundredths, ratio_or_zero
from weekloom.functions.weeks import add_weeks, iso_week, year_and_week
from weekloom.operators.calendars import latest_week
from weekloom.operators.gaps import drop_week53
from weekloom.operators.histories import row_count
from weekloom.operators.joins import null_safe_join
from weekloom.schema import ASSORTMENT_KEY, SERIES_KEY, SERIES_WEEK_KEY
from weekloom.sources.scratch import materialize


@dataclass(frozen=True)
class ForecastWeeks:
    """The forecast window: a lookback of `recent_weeks` ending at each origin, and `horizon` weeks after it.

    Arrays over this window hold the recent weeks first; `place` is a week's zero-based index in them.
    """

    origins: tuple[int, ...]
    recent_weeks: int = 4
    horizon: int = 4

    def __post_init__(self) -> None:
        if not self.origins or self.recent_weeks < 1 or self.horizon < 1:
            raise ValueError(
                "a forecast needs an origin, one recent week and one future week at least"
            )

    @classmethod
    def at_latest(
        cls, sales: DataFrame, recent_weeks: int = 4, horizon: int = 4
    ) -> "ForecastWeeks":
        return cls((latest_week(sales),), recent_weeks, horizon)

    @property
    def places(self) -> range:
        return range(self.recent_weeks + self.horizon)

    @property
    def recent_places(self) -> range:
        return self.places[: self.recent_weeks]

    @property
    def future_places(self) -> range:
        return self.places[self.recent_weeks :]

    def around(self, origin: int) -> list[int]:
        """Return the yearweek at each index of the window around `origin`."""
        return [
            add_weeks(origin, index + 1 - self.recent_weeks) for index in self.places
        ]

    def covered(self, indices: range) -> list[int]:
        """Return the distinct yearweeks at `indices` across all origins, in ascending order."""
        return sorted(
            {self.around(origin)[index] for origin in self.origins for index in indices}
        )

    def recent(self) -> list[int]:
        return self.covered(self.recent_places)

    def per_origin(self, df: DataFrame) -> DataFrame:
        """Explode each row by origin, adding `origin` and the `weeks` array of its window."""
        origin_structs = ", ".join(
            f"struct({origin:d} AS origin, array({', '.join(map(str, self.around(origin)))}) AS weeks)"
            for origin in sorted(set(self.origins))
        )
        return df.selectExpr("*", f"inline(array({origin_structs}))")

    def per_future_week(self, df: DataFrame) -> DataFrame:
        """Explode each row by future week, adding horizon, place and yearweek. Requires a `weeks` column."""
        index_expr = f"horizon + {self.recent_weeks - 1:d}"
        horizons = df.selectExpr(
            "*", f"explode(sequence(1, {self.horizon:d})) AS horizon"
        )
        return horizons.selectExpr(
            "*", f"{index_expr} AS place", f"weeks[{index_expr}] AS yearweek"
        )


def _aggregate_relevant_weeks(sales: DataFrame, weeks: ForecastWeeks) -> DataFrame:
    """Aggregate sales by series and `week`. Weeks needed only for the series' week range are grouped under null."""
    covered_weeks = weeks.covered(weeks.places)
    yearweek = F.col("yearweek")
    is_relevant = (yearweek >= covered_weeks[0]) | iso_week(yearweek).isin(
        sorted({week % 100 for week in covered_weeks})
    )
    return (
        sales.filter(yearweek <= covered_weeks[-1])
        .groupBy(*SERIES_KEY, F.when(is_relevant, yearweek).alias("week"))
        .agg(
            row_count(sales).alias("rows"),
            F.sum("qty").alias("qty"),
            F.min(yearweek).alias("first"),
            F.max(yearweek).alias("last"),
        )
    )


def series_at_origins(sales: DataFrame, weeks: ForecastWeeks) -> DataFrame:
    """Return one row per origin and series with data on or before that origin.

    recent_rows counts the series' gap-filled rows in the recent weeks and fcst is their mean, or null if there are none.
    At each window index, `reported_rows`, `filled_rows` and `sold` describe that specific yearweek, while `profile_rows`
    and `profile_sums` aggregate the series' gap-filled rows in the same ISO week of every year up to the origin.
    """
    same_yearweek = "week = weeks[{0}]"
    same_iso_week = "week <= origin AND week % 100 = weeks[{0}] % 100"
    series = (
        weeks.per_origin(
            _aggregate_relevant_weeks(sales, weeks).repartition(*SERIES_KEY)
        )
        .groupBy(*SERIES_KEY, "origin")
        .agg(
            F.expr("min(first) AS first_yearweek"),
            F.expr("max(IF(last <= origin, last, NULL)) AS last_yearweek"),
            array_from_template("min(weeks[{0}])", weeks.places).alias("weeks"),
            array_from_template(
                f"sum(IF({same_yearweek}, rows, 0))", weeks.recent_places
            ).alias("reported_rows"),
            array_from_template(
                f"sum(IF({same_yearweek}, qty, 0D))", weeks.places
            ).alias("sold"),
            array_from_template(
                f"sum(IF({same_iso_week}, rows - 1, 0))", weeks.places
            ).alias("repeats"),
            array_from_template(
                f"sum(IF({same_iso_week}, qty, 0D))", weeks.places
            ).alias("profile_sums"),
        )
        .filter("last_yearweek IS NOT NULL")
    )
    # After gap filling, every week in the series' range has at least one row, except week 53, which is dropped.
    is_not_week53 = "weeks[{0}] % 100 <= 52"
    in_range = "int(weeks[{0}] BETWEEN first_yearweek AND last_yearweek)"
    # Yearweeks with the same ISO week are 100 apart, so this counts them between the first and last week.
    years_in_range = "(last_yearweek - weeks[{0}] % 100) div 100 - (first_yearweek - weeks[{0}] % 100 - 1) div 100"
    filled_rows = array_from_template(
        f"IF({is_not_week53}, greatest(reported_rows[{{0}}], {in_range}), 0)",
        weeks.recent_places,
    )
    profile_rows = array_from_template(
        f"IF({is_not_week53}, {years_in_range} + repeats[{{0}}], 0)", weeks.places
    )
    recent_count = sum_from_template("filled_rows[{0}]", weeks.recent_places)
    recent_total = sum_from_template(
        f"IF({is_not_week53}, sold[{{0}}], 0D)", weeks.recent_places
    )
    return (
        series.withColumns({"filled_rows": filled_rows, "profile_rows": profile_rows})
        .withColumns(
            {
                "recent_rows": recent_count,
                "fcst": F.try_divide(recent_total, recent_count),
            }
        )
        .drop("repeats")
    )


def profile_means(weeks: ForecastWeeks) -> Column:
    """Return an aggregate expression for the combined weekly profile of `series_at_origins` rows.

    The array has one mean per window index, null for a week without rows.
    """
    return array_from_template(
        "try_divide(sum(profile_sums[{0}]), sum(profile_rows[{0}]))", weeks.places
    )


def _round_profile(means: Column) -> Column:
    return F.transform(means, lambda mean: round_to_hundredths(mean)).alias("profile")


def _assortment_profiles(series: DataFrame, weeks: ForecastWeeks) -> DataFrame:
    return series.groupBy(*ASSORTMENT_KEY, "origin").agg(
        _round_profile(profile_means(weeks))
    )


def recent_mean_of(profile_column: str, weeks: ForecastWeeks) -> Column:
    """Return the mean of a window-indexed array over the recent weeks, weighted by the series' gap-filled row counts."""
    return sum_from_template(
        f"filled_rows[{{0}}] * coalesce({profile_column}[{{0}}], 0D)",
        weeks.recent_places,
    ) / F.col("recent_rows")


def with_profile(series: DataFrame, weeks: ForecastWeeks) -> DataFrame:
    """Join `series_at_origins` rows to their assortment's `profile`, expressed in whole hundredths."""
    return null_safe_join(
        series, _assortment_profiles(series, weeks), (*ASSORTMENT_KEY, "origin")
    )


def _profile_qty() -> Column:
    return F.expr("coalesce(profile[place], 0D) / 100")


def _join_profile_and_scale(series: DataFrame, weeks: ForecastWeeks) -> DataFrame:
    return _scale_by_profile(with_profile(series, weeks), weeks)


def _scale_by_profile(series: DataFrame, weeks: ForecastWeeks) -> DataFrame:
    active_series = series.filter("recent_rows > 0")
    scaled_fcst = ratio_or_zero(
        F.col("fcst") * _profile_qty(), F.col("recent_profile") / 100
    )
    return weeks.per_future_week(
        active_series.withColumn("recent_profile", recent_mean_of("profile", weeks))
    ).select(
        *SERIES_KEY,
        "origin",
        "horizon",
        "yearweek",
        "fcst",
        _profile_qty().alias("profile_qty"),
        scaled_fcst.alias("fcst_time_series"),
        F.expr("sold[place] AS actual_qty"),
    )


def scaled_forecast(sales: DataFrame, weeks: ForecastWeeks) -> DataFrame:
    """Return the forecasts and actual_qty per origin, active series (one with recent rows) and future week.

    A future week 53 is kept. The profile has no week 53, so its scaled forecast is 0.
    """
    return _join_profile_and_scale(materialize(series_at_origins(sales, weeks)), weeks)


def future_rows(sales: DataFrame, weeks: ForecastWeeks | None = None) -> DataFrame:
    """Return the scaled forecast for every active series. The origin defaults to the latest week."""
    forecast = scaled_forecast(sales, weeks or ForecastWeeks.at_latest(sales))
    return forecast.select(*SERIES_WEEK_KEY, "fcst", "profile_qty", "fcst_time_series")


def flat_forecast(sales: DataFrame, weeks: ForecastWeeks) -> DataFrame:
    """Return each active series' recent mean, repeated over the horizon without seasonal scaling."""
    # No profile is needed, so collapse earlier weeks into one; they only show that the series had already started.
    week_before_window = add_weeks(weeks.covered(weeks.places)[0], -1)
    series = series_at_origins(
        sales.withColumn("yearweek", F.greatest("yearweek", F.lit(week_before_window))),
        weeks,
    )
    future = weeks.per_future_week(series.filter("recent_rows > 0"))
    return future.select(*SERIES_KEY, "horizon", "yearweek", "recent_rows", "fcst")


def _build_recent_rows(
    sales: DataFrame, series: DataFrame, weeks: ForecastWeeks
) -> DataFrame:
    recent_sales = drop_week53(sales.filter(F.col("yearweek").isin(weeks.recent())))
    reported = (
        weeks.per_origin(recent_sales)
        .filter("yearweek BETWEEN weeks[0] AND origin")
        .selectExpr(
            *SERIES_WEEK_KEY,
            "qty",
            "origin",
            "int(array_position(weeks, yearweek)) - 1 AS place",
        )
    )
    zero_filled = (
        series.selectExpr("*", "posexplode_outer(filled_rows) AS (place, rows)")
        .filter("rows > reported_rows[place]")
        .selectExpr(
            *SERIES_KEY, "weeks[place] AS yearweek", "0D AS qty", "origin", "place"
        )
    )
    joined = null_safe_join(
        reported.unionByName(zero_filled),
        _assortment_profiles(series, weeks),
        (*ASSORTMENT_KEY, "origin"),
    )
    return joined.select(*SERIES_WEEK_KEY, "qty", _profile_qty().alias("profile_qty"))


def recent_rows(
    sales: DataFrame, weeks: ForecastWeeks, recent_sales: DataFrame | None = None
) -> DataFrame:
    """Return the gap-filled rows of the recent weeks, each with the rounded profile_qty of its week.

    Pass `recent_sales`, a scan pruned to `weeks.recent()`, to avoid rescanning the other weeks.
    """
    return _build_recent_rows(
        recent_sales or sales, materialize(series_at_origins(sales, weeks)), weeks
    )


def seasonal_forecast(
    sales: DataFrame, weeks: ForecastWeeks, recent_sales: DataFrame | None = None
) -> DataFrame:
    """Return the union of `recent_rows` (forecasts set to 0) and future rows (qty set to 0) for every active series."""
    series = materialize(series_at_origins(sales, weeks))
    recent = _build_recent_rows(recent_sales or sales, series, weeks).selectExpr(
        "*", "0D AS fcst", "0D AS fcst_time_series"
    )
    future = (
        _join_profile_and_scale(series, weeks)
        .selectExpr("*", "0D AS qty")
        .select(recent.columns)
    )
    return recent.unionByName(future).select(
        *SERIES_WEEK_KEY,
        *year_and_week(),
        "qty",
        "fcst",
        "profile_qty",
        "fcst_time_series",
    )


def forecast_from_profile(
    series: DataFrame, profile: DataFrame, weeks: ForecastWeeks
) -> DataFrame:
    """Compute `scaled_forecast` without actual_qty from the recent weeks' `series_at_origins` and a `weekly_profile`."""
    (origin,) = weeks.origins
    week_numbers = [week % 100 for week in weeks.around(origin)]
    means = array_from_template("max(IF(iso_week = {0}, qty_mean, NULL))", week_numbers)
    profile_arrays = (
        profile.filter(F.col("iso_week").isin(week_numbers))
        .groupBy(*ASSORTMENT_KEY)
        .agg(_round_profile(means))
    )
    return _scale_by_profile(
        null_safe_join(series, profile_arrays, ASSORTMENT_KEY), weeks
    ).drop("actual_qty")
