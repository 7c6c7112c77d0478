"""Estimate a venue's price from other venues' prices and its own history.

The model predicts the venue's premium: the log ratio of its price to the median of the other venues.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, log, try_divide

from crossquote.functions.numbers import clip, sorted_median
from crossquote.keys import LISTING_KEY
from crossquote.models.training import Timeline, fit_least_squares
from crossquote.operators.series import with_bounded_window_columns
from crossquote.operators.spreads import with_other_prices
from crossquote.session import materialise

FEATURES = ("stale_premium", "recent_premium", "standing_premium")

_RECENT_MINUTES = 5
_HISTORY_MINUTES = 30

# Fat-finger trades and ticker collisions would dominate a least squares fit, so features and premiums are clipped.
_FEATURE_LIMIT = 0.01
_PREMIUM_LIMIT = 0.03


def build_premium_features(prices: DataFrame) -> DataFrame:
    """Compute ``others_price``, the ``premium`` label and leakage-free `FEATURES` where another venue also has a price."""

    def compute_premium(price: Column) -> Column:
        return log(try_divide(price, "others_price"))

    def build_window_features(window: WindowSpec) -> dict[str, Column]:
        previous_price = F.max("price").over(window.rangeBetween(-1, -1))
        return {
            "stale_premium": clip(compute_premium(previous_price), _FEATURE_LIMIT),
            "recent_premium": avg("clipped").over(
                window.rangeBetween(-_RECENT_MINUTES, -1)
            ),
            "standing_premium": avg("clipped").over(
                window.rangeBetween(-_HISTORY_MINUTES, -1)
            ),
        }

    premiums = (
        with_other_prices(prices)
        .select(
            "window_start",
            *LISTING_KEY,
            "price",
            sorted_median(col("other_prices")).alias("others_price"),
        )
        .withColumn("premium", compute_premium(col("price")))
        .withColumn("clipped", clip(col("premium"), _FEATURE_LIMIT))
    )
    features_df = with_bounded_window_columns(
        premiums, LISTING_KEY, -_HISTORY_MINUTES, build_window_features
    )
    return (
        features_df.filter(col("others_price").isNotNull())
        .fillna(0.0, list(FEATURES))
        .drop("clipped")
    )


def estimate_prices(prices: DataFrame) -> DataFrame:
    """Train the premium model on data before the cutoff and return actual and estimated prices for the rest."""
    prices = materialise(prices.select("window_start", *LISTING_KEY, "price"))
    timeline = Timeline.of(prices)
    samples = materialise(build_premium_features(prices))
    training_df = samples.filter(timeline.is_training()).withColumn(
        "premium", clip(col("premium"), _PREMIUM_LIMIT)
    )
    model = fit_least_squares(training_df, FEATURES, "premium")
    return samples.filter(~timeline.is_training()).select(
        "window_start",
        *LISTING_KEY,
        col("price").alias("actual_price"),
        "others_price",
        (col("others_price") * exp(model.value())).alias("estimated_price"),
    )
