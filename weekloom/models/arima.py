"""A seasonal ARIMA(p,d,q)(P,D,0)[52] model with orders up to one, selected and fitted per series.

Coefficients are fitted by conditional least squares with a grid search, which takes a few matrix products per
series and cannot fail to converge. An autoregressive coefficient of 1 is equivalent to differencing, so a single
AICc search selects both the orders and the differencing. It also selects whether to model qty or asinh(qty),
which compresses spikes like a log transform but handles zeros and returns (negative quantities).
"""

from collections.abc import Iterator
from itertools import product
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekloom.functions.weeks import WEEKS_PER_YEAR, slot_from, slot_to_yearweek
from weekloom.operators.forecast import ForecastWeeks
from weekloom.operators.histories import weekly_histories
from weekloom.schema import SERIES_KEY

_TENTHS = np.arange(10) / 10
_AR, _MA = np.array(list(product([*_TENTHS, 0.95, 1, -0.25, -0.5], _TENTHS))).T
_NUM_COEFFICIENTS = 1 * (_AR % 1 != 0) + (_MA != 0)
_SEASONAL_AR = (0, 0.15, 0.3, 0.45, 0.6, 0.8, 1)

# Seasonal terms require two years of history: one for the seasonal lag and one to fit on.
_MIN_SEASONAL_WEEKS = 2 * WEEKS_PER_YEAR

# Row i is the residual filter for grid point i: the expansion of (1 - AR B) / (1 - MA B) over a week and its lags.
# The truncated tail weights are added to the last lag.
_LAGS = 30
_FILTERS = np.column_stack(
    [np.ones(len(_AR)), (_MA - _AR)[:, None] * _MA[:, None] ** np.arange(_LAGS)]
)
_FILTERS[:, -1] /= 1 - _MA


class _Fit(NamedTuple):
    aicc: float
    is_damped: bool
    point: int
    seasonal_ar: float
    variance: float


def _pad_history(values: np.ndarray) -> np.ndarray:
    """Left-pad the series with the mean of its first four weeks."""
    return np.concatenate([np.full(_LAGS, values[:4].mean()), values])


def _deseasonalize(centred: np.ndarray, seasonal_ar: float) -> np.ndarray:
    return (
        centred[WEEKS_PER_YEAR:] - seasonal_ar * centred[:-WEEKS_PER_YEAR]
        if seasonal_ar
        else centred
    )


def _fit_candidates(totals: np.ndarray) -> Iterator[_Fit]:
    """Yield the best fit for each transform and seasonal coefficient. All are scored on the same weeks."""
    allow_seasonal = len(totals) >= _MIN_SEASONAL_WEEKS
    num_obs = len(totals) - WEEKS_PER_YEAR * allow_seasonal
    for use_asinh, seasonal_ar in product(
        (False, True), _SEASONAL_AR if allow_seasonal else (0,)
    ):
        values = np.arcsinh(totals) if use_asinh else totals
        adjusted = _pad_history(_deseasonalize(values - values.mean(), seasonal_ar))
        lagged = adjusted[np.arange(-num_obs, 0)[:, None] - np.arange(_LAGS + 1)]
        sse = np.maximum((_FILTERS @ (lagged.T @ lagged) * _FILTERS).sum(axis=1), 1e-20)
        num_params = (
            _NUM_COEFFICIENTS
            + (seasonal_ar % 1 != 0)
            + (np.maximum(_AR, seasonal_ar) < 1)
        )
        aicc = num_obs * np.log(sse) + 2 * (num_params + 1) * num_obs / np.maximum(
            num_obs - num_params - 2, 0.1
        )
        # The Jacobian of asinh converts the likelihood back to the original scale.
        aicc = (
            np.nan_to_num(aicc, nan=np.inf)
            + use_asinh * 2 * np.log(np.hypot(1, totals[-num_obs:])).sum()
        )
        best = aicc.argmin()
        yield _Fit(
            aicc[best],
            use_asinh,
            best,
            seasonal_ar,
            sse[best] / max(num_obs - num_params[best], 1),
        )


def _forecast_series(
    totals: np.ndarray, horizon: int, z_score: float
) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """Return the selected model's name, lower bounds, point forecasts and upper bounds."""
    if totals.min() == totals.max():
        bound = np.full(horizon, totals[0] if len(totals) > 1 else None)
        return _name(0, 0, 0), bound, np.full(horizon, totals[0]), bound
    fit = min(_fit_candidates(totals))
    values = np.arcsinh(totals) if fit.is_damped else totals
    weights = _FILTERS[fit.point]
    combined_weights = np.convolve(
        weights,
        np.r_[1, np.zeros(WEEKS_PER_YEAR - 1), -fit.seasonal_ar, np.zeros(horizon)],
    )
    # Forecast variance is proportional to the cumulative sum of the squared impulse response.
    centred = values - values.mean()
    impulse_response = np.ones(1)
    for step in range(1, horizon + 1):
        lags = _pad_history(_deseasonalize(centred, fit.seasonal_ar))[: -_LAGS - 1 : -1]
        seasonal_term = (
            fit.seasonal_ar * centred[-WEEKS_PER_YEAR] if fit.seasonal_ar else 0
        )
        centred = np.append(centred, seasonal_term - weights[1:] @ lags)
        impulse_response = np.append(
            impulse_response, -combined_weights[step:0:-1] @ impulse_response
        )
    margin = z_score * np.sqrt(fit.variance * np.square(impulse_response[:-1]).cumsum())
    bounds = centred[-horizon:] + values.mean() + np.outer([-1, 0, 1], margin)
    return _name(_AR[fit.point], _MA[fit.point], fit.seasonal_ar), *(
        np.sinh(bounds) if fit.is_damped else bounds
    )


def _name(ar: float, ma: float, seasonal_ar: float) -> str:
    orders = map(
        int, (ar % 1 != 0, ar == 1, ma != 0, seasonal_ar % 1 != 0, seasonal_ar == 1)
    )
    return "ARIMA({},{},{})({},{},0)[52]".format(*orders)


def seasonal_arima_forecast(
    sales: DataFrame, horizon: int = 4, coverage: float = 0.8
) -> DataFrame:
    """Forecast `horizon` weeks past each series' last observed week, skipping week 53.

    fcst is the median forecast, and lower_qty and upper_qty bound the prediction interval for `coverage`.
    The bounds may be negative, and are null for a single-week series. is_running flags series with data
    in the table's last four weeks; forecasts for the other series lie in the table's past.
    """
    z_score = NormalDist().inv_cdf((1 + coverage) / 2)

    @F.pandas_udf(
        "model string, lower array<double>, forecasts array<double>, upper array<double>"
    )
    def fit_arima(histories: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_forecast_series(totals, horizon, z_score) for totals in histories]
        )

    recent_slot = slot_from(F.lit(ForecastWeeks.at_latest(sales).recent()[0]))
    fitted = weekly_histories(sales).withColumn("fit", fit_arima("totals"))
    return fitted.select(
        "*", F.posexplode_outer("fit.forecasts").alias("ahead", "fcst")
    ).select(
        *SERIES_KEY,
        F.expr("ahead + 1 AS horizon"),
        slot_to_yearweek(F.expr("first_slot + week_count + ahead")).alias("yearweek"),
        "fit.model",
        "fcst",
        F.expr("fit.lower[ahead] AS lower_qty"),
        F.expr("fit.upper[ahead] AS upper_qty"),
        (F.expr("first_slot + week_count") > recent_slot).alias("is_running"),
    )
