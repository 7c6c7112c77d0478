"""Cluster listings by trade count, trade density and market share."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    log,
    stddev_pop,
    struct,
)

from crossquote.keys import LISTING_KEY, PAIR_KEY
from crossquote.session import materialise

FEATURES = ("log_trades", "log_density", "pair_share")

# k-means can converge to a poor local optimum. Restart with a new seed if a cluster is empty or more than
# this share of the variance is unexplained.
_MAX_RESIDUAL_SHARE = 0.35
_MAX_INITIALISATIONS = 8


def build_liquidity_features(prices: DataFrame) -> DataFrame:
    """Compute each listing's log trade count, log trades per active minute, and share of its pair's trades."""
    trade_count = col("trades")
    return (
        prices.groupBy(*LISTING_KEY)
        .agg(F.sum("trade_count").alias("trades"), count("*").alias("minutes"))
        .select(
            *LISTING_KEY,
            log(trade_count).alias("log_trades"),
            log(trade_count / col("minutes")).alias("log_density"),
            (
                trade_count / F.sum(trade_count).over(Window.partitionBy(*PAIR_KEY))
            ).alias("pair_share"),
        )
    )


def cluster_listings(prices: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each listing's features and ``cluster_no`` from k-means on their z-scores; cluster 0 is the least liquid."""
    listings = materialise(build_liquidity_features(prices))
    aggregates = [
        struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
        for name in FEATURES
    ]
    row_count, distinct_count, *feature_stats = listings.agg(
        count("*"), count_distinct(*FEATURES), *aggregates
    ).first()
    z_scores = [
        (col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(FEATURES, feature_stats)
        if has_variance
    ]
    if not z_scores:
        return listings.withColumn("cluster_no", lit(0))

    features_df = listings.withColumn("features", array_to_vector(array(*z_scores)))
    model = _fit_best_kmeans(
        features_df,
        min(num_clusters, distinct_count),
        total_variance=row_count * len(z_scores),
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ranks = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *LISTING_KEY, *FEATURES, cluster_ranks[col("prediction")].alias("cluster_no")
    )


def _fit_best_kmeans(
    features_df: DataFrame, num_clusters: int, total_variance: float
) -> KMeansModel:
    def evaluate_model(model: KMeansModel) -> tuple[int, float]:
        empty_clusters = num_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        return empty_clusters, model.summary.trainingCost / total_variance

    models = []
    for seed in range(_MAX_INITIALISATIONS):
        models.append(
            KMeans(k=num_clusters, seed=seed, maxIter=200, tol=1e-2).fit(features_df)
        )
        if evaluate_model(models[-1]) <= (0, _MAX_RESIDUAL_SHARE):
            break
    return min(models, key=evaluate_model)
