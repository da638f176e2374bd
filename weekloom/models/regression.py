"""Per-series regression with a linear trend and Fourier terms for yearly seasonality."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekloom.functions.weeks import WEEKS_PER_YEAR, slot_to_yearweek
from weekloom.operators.histories import weekly_histories
from weekloom.schema import SERIES_KEY


def _fit_trend_season(
    totals: np.ndarray, horizon: int, harmonics: int
) -> tuple[np.ndarray, float | None]:
    if totals.min() == totals.max():
        return np.full(horizon, totals[0]), None
    weeks = np.arange(len(totals) + horizon)
    # Fourier terms of the sequential week index span the same space as those of the week of the year.
    angles = np.outer(weeks, np.arange(1, harmonics + 1)) * (2 * np.pi / WEEKS_PER_YEAR)
    design_matrix = np.column_stack(
        [np.ones(len(weeks)), weeks / len(totals), np.sin(angles), np.cos(angles)]
    )
    centred = totals - totals.mean()
    fitted = design_matrix @ np.linalg.lstsq(design_matrix[: len(totals)], centred)[0]
    r2 = np.square(fitted[: len(totals)]).sum() / np.square(centred).sum()
    return fitted[len(totals) :] + totals.mean(), min(r2, 1.0)


def trend_season_forecast(
    sales: DataFrame, horizon: int = 4, harmonics: int = 2, min_weeks: int = 104
) -> DataFrame:
    """Forecast each series from its own last week by extrapolating a least-squares fit.

    Series shorter than `min_weeks` are excluded. r2 is null for a constant series.
    """

    @F.pandas_udf("forecasts array<double>, r2 double")
    def fit_batch(histories: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_fit_trend_season(totals, horizon, harmonics) for totals in histories],
            columns=["forecasts", "r2"],
        )

    fitted = (
        weekly_histories(sales)
        .where(F.col("week_count") >= min_weeks)
        .withColumn("fit", fit_batch("totals"))
    )
    return fitted.select(
        "*", F.posexplode_outer("fit.forecasts").alias("ahead", "fcst")
    ).select(
        *SERIES_KEY,
        F.expr("ahead + 1").alias("horizon"),
        slot_to_yearweek(F.expr("first_slot + week_count + ahead")).alias("yearweek"),
        "fcst",
        "fit.r2",
    )
