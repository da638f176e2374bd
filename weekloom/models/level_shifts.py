"""Dating lasting changes of level: a step is fitted on top of each series' own season and smooth trend."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekloom.functions.numbers import ZERO_TOLERANCE
from weekloom.functions.weeks import WEEKS_PER_YEAR, slot_to_yearweek
from weekloom.operators.lifecycle import histories_since_launch
from weekloom.schema import SERIES_KEY

_STRAIGHT, _CURVED = 1, 3
_NO_STEP = (0, 0.0, 0.0)


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return values[::-1].cumsum(axis=0)[::-1]


class _Baseline:
    """A series without a step: a level for each week of the year plus a polynomial trend."""

    def __init__(self, totals: np.ndarray, degree: int):
        self.time = np.arange(len(totals))
        self.week = self.time % WEEKS_PER_YEAR
        self.years = np.bincount(self.week)[self.week]
        powers = [
            self._season_adjusted(self.time**power) for power in range(1, degree + 1)
        ]
        self.trends = np.linalg.qr(np.column_stack(powers)).Q
        self.residuals = self._unexplained(totals)

    def _season_adjusted(self, values: np.ndarray) -> np.ndarray:
        return values - np.bincount(self.week, values)[self.week] / self.years

    def _unexplained(self, values: np.ndarray) -> np.ndarray:
        return self._season_adjusted(values) - self.trends @ (values @ self.trends)

    def gains(self) -> np.ndarray:
        """By how much a step at each position would lower the squared error."""
        squares = _reverse_cumsum(
            2 * self._season_adjusted(self.time) / WEEKS_PER_YEAR / self.years
        )
        squares -= np.square(_reverse_cumsum(self.trends)).sum(axis=1)
        return np.divide(
            _reverse_cumsum(self.residuals) ** 2,
            squares,
            out=np.zeros(len(squares)),
            where=squares > ZERO_TOLERANCE,
        )

    def step(self, position: int) -> tuple[float, float]:
        """The height and the t statistic of a step at `position`."""
        shape = self._unexplained(1.0 * (self.time >= position))
        height = shape @ self.residuals / max(shape @ shape, ZERO_TOLERANCE)
        errors = self.residuals - height * shape
        variance = max(
            errors @ errors / (len(errors) - WEEKS_PER_YEAR - self.trends.shape[1] - 1),
            ZERO_TOLERANCE,
        )
        # A slow swing or a passing boom leaves errors that resemble their neighbours, and those are less evidence.
        likeness = np.clip(
            1
            - np.square(np.diff(errors)).sum()
            / (2 * (errors @ errors) + ZERO_TOLERANCE),
            0,
            0.999,
        )
        return height, height * np.sqrt(
            shape @ shape / variance * (1 - likeness) / (1 + likeness)
        )


def find_best_step(totals: np.ndarray, lasting_weeks: int) -> tuple[int, float, float]:
    """The position, height and score of the step that improves most on a straight trend.

    It must hold up against a curved trend as well, or accelerating growth would pass for a step.
    """
    scale = np.abs(totals).max()
    if not 0 < scale < np.inf:
        return _NO_STEP
    straight = _Baseline(totals / scale, _STRAIGHT)
    gains = straight.gains() * (
        np.minimum(straight.time, len(totals) - straight.time) >= lasting_weeks
    )
    position = gains.argmax()
    if gains[position] <= ZERO_TOLERANCE:
        return _NO_STEP
    height, score = straight.step(position)
    _, curved_score = _Baseline(totals / scale, _CURVED).step(position)
    return position, height * scale, np.median([0, score, curved_score])


def detect_level_shifts(
    sales: DataFrame, min_score: float = 5.0, lasting_weeks: int = 26
) -> DataFrame:
    """Per series that has one, the first yearweek of a new level, the `shift` in weekly quantity, and its score.

    A series needs two years since its launch, and `lasting_weeks` on either side of the step. The score is the
    shift's t statistic, allowing for correlated errors; steps that score below `min_score` are left out.
    """

    @F.pandas_udf("position int, shift double, score double")
    def fit(histories: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [find_best_step(totals, lasting_weeks) for totals in histories]
        )

    series = histories_since_launch(sales).where(
        F.col("week_count") >= 2 * WEEKS_PER_YEAR
    )
    # As a generator's output the step is fitted once, not again for the filter on its score.
    steps = series.select(
        *SERIES_KEY, "first_slot", F.inline(F.array(fit("totals")))
    ).where(F.abs("score") >= min_score)
    return steps.select(
        *SERIES_KEY,
        slot_to_yearweek(F.expr("first_slot + position")).alias("yearweek"),
        "shift",
        "score"
    )
