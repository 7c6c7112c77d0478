"""Chronological train/test splitting and linear model fitting."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, zeroifnull

from crossquote.functions.times import MINUTE, minute_start, window_number

# Just large enough to keep a fit well-defined with collinear features or separable classes.
_COLLINEARITY_TOLERANCE = 1e-12
_REGULARISATION = 1e-4


@dataclass(frozen=True)
class Timeline:
    """Minute indices of the start of the data, the training cutoff (exclusive) and the end of the data (inclusive)."""

    first: int
    cutoff: int
    last: int

    @classmethod
    def of(cls, df: DataFrame, training_fraction: float = 0.75) -> "Timeline":
        """Create a timeline with the cutoff at ``training_fraction`` of the ``window_start`` range."""
        minute = window_number("window_start", MINUTE)
        first, last = df.agg(F.min(minute), F.max(minute)).first()
        return (
            cls(0, 0, 0)
            if first is None
            else cls(first, first + int((last - first) * training_fraction), last)
        )

    def is_training(self, minutes_ahead: int = 0) -> Column:
        """Return whether a row's minute plus ``minutes_ahead`` is before the cutoff."""
        return col("window_start") < minute_start(lit(self.cutoff - minutes_ahead))


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature. Scoring is a column expression, so it also works on streams."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    def value(self) -> Column:
        """Return the weighted sum of a row's features plus the intercept."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def probability(self) -> Column:
        """Convert `value` from log-odds to a probability."""
        return 1 / (1 + exp(-self.value()))


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Regress ``label`` on ``features``, none of which may be null. For empty input, the model predicts zero.

    The normal equations come from a single aggregation, so ``df`` is evaluated once and needs no caching.
    """
    terms = [lit(1.0), *map(col, features), col(label)]
    sums = df.agg(
        *[zeroifnull(F.sum(left * right)) for left in terms[:-1] for right in terms]
    ).first()
    equations = np.reshape(sums, (-1, len(terms)))
    intercept, *weights = np.linalg.lstsq(
        equations[:, :-1], equations[:, -1], rcond=_COLLINEARITY_TOLERANCE
    )[0].tolist()
    return LinearModel(dict(zip(features, weights)), intercept)


def fit_logistic(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit a logistic regression for the boolean ``label``. For empty input, the predicted probability is 0.5."""
    if df.isEmpty():
        return LinearModel({})
    features_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(df)
    estimator = LogisticRegression(
        family="binomial", regParam=_REGULARISATION, tol=1e-4
    )
    model = estimator.fit(
        features_df.select("features", col(label).cast("double").alias("label"))
    )
    return LinearModel(
        dict(zip(features, model.coefficients.toArray().tolist())), model.intercept
    )
