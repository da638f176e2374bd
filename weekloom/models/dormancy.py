"""Logistic regression for the risk that an active series has no sales in the next four weeks."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekloom.models.linear import LinearModel
from weekloom.schema import SERIES_KEY

FEATURES = {
    **{
        name: name
        for name in ("level_4", "level_13", "selling_4", "selling_13", "reporting_13")
    },
    **{name: name for name in ("idle_weeks", "newness")},
    # A reporting gap is a stronger signal for a series that normally reports every week or sells in high volume.
    "idle_regular": "idle_weeks * reporting_13",
    "idle_level": "idle_weeks * level_13",
}

_DORMANCY_LABEL = "array_max(outcomes) <= 0"

# Without training data, predict a probability of 0.5.
_FALLBACK_MODEL = LinearModel(0.0, {})


def train_dormancy_model(snapshots: DataFrame, reg_param: float = 1e-3) -> LinearModel:
    """Train on the `features.build_snapshots` rows whose outcomes fall on or before the cutoff."""
    train_df = snapshots.filter("periods_back > 0")
    if train_df.isEmpty():
        return _FALLBACK_MODEL
    estimator = LogisticRegression(regParam=reg_param, family="binomial", maxIter=25)
    return LinearModel.fit(estimator, train_df, FEATURES, _DORMANCY_LABEL)


def score_dormancy(snapshots: DataFrame, model: LinearModel) -> DataFrame:
    """Return the dormancy risk of each series active at the cutoff.

    went_dormant is true if the input data has no sales for the series in the following four weeks.
    """
    risk = 1 / (1 + F.exp(-model.score(FEATURES)))
    current = snapshots.filter("periods_back = 0")
    return current.select(
        *SERIES_KEY, F.expr(_DORMANCY_LABEL).alias("went_dormant"), risk.alias("risk")
    )
