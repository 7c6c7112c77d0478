"""Predict whether a spread will be wide in the next minute."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from crossquote.functions.numbers import clip
from crossquote.keys import LISTING_KEY, SPREAD_KEY
from crossquote.models.training import Timeline, fit_logistic
from crossquote.operators.series import (
    with_bounded_window_columns,
    with_adjacent_minute,
)
from crossquote.operators.spreads import compute_venue_gaps
from crossquote.session import materialise

FEATURES = ("width_now", "width_lately", "wide_share")

_RECENT_MINUTES = 5
_HISTORY_MINUTES = 30


def build_spread_features(gaps: DataFrame, wide_threshold: float) -> DataFrame:
    """Compute `FEATURES` for each gap from the current and preceding minutes. Widths are in units of ``wide_threshold``."""
    scaled_gap = clip(col("gap") / wide_threshold, 2.0)

    def build_window_features(window: WindowSpec) -> dict[str, Column]:
        return {
            "width_now": F.abs("scaled"),
            "width_lately": F.abs(
                avg("scaled").over(window.rangeBetween(1 - _RECENT_MINUTES, 0))
            ),
            "wide_share": avg(col("wide").cast("int")).over(
                window.rangeBetween(1 - _HISTORY_MINUTES, 0)
            ),
        }

    series = gaps.select(
        "window_start",
        *SPREAD_KEY,
        scaled_gap.alias("scaled"),
        (F.abs("gap") >= wide_threshold).alias("wide")
    )
    return with_bounded_window_columns(
        series, SPREAD_KEY, 1 - _HISTORY_MINUTES, build_window_features
    ).drop("scaled")


def predict_wide_spreads(prices: DataFrame, wide_threshold: float = 0.005) -> DataFrame:
    """Train a logistic regression on gaps before the cutoff; return ``probability`` and actual ``wide_next`` for the rest."""
    prices = materialise(prices.select("window_start", *LISTING_KEY, "price"))
    timeline = Timeline.of(prices)
    labelled = with_adjacent_minute(
        build_spread_features(compute_venue_gaps(prices), wide_threshold),
        SPREAD_KEY,
        1,
        wide_next="wide",
    )
    samples = materialise(labelled.filter(col("wide_next").isNotNull()))
    model = fit_logistic(
        samples.filter(timeline.is_training(minutes_ahead=1)), FEATURES, "wide_next"
    )
    return samples.filter(~timeline.is_training()).select(
        "window_start",
        *SPREAD_KEY,
        "wide_next",
        model.probability().alias("probability")
    )
