"""Tests for the ML models: scored rows, accuracy on held-out minutes and absence of look-ahead leakage."""

import math
import random
from statistics import fmean, pvariance

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from crossquote.models.discovery import compute_discovery_shares
from crossquote.models.factors import compute_factor_loadings
from crossquote.models.liquidity import cluster_listings
from crossquote.models.price_estimates import estimate_prices
from crossquote.models.suspect_volume import score_listings
from crossquote.models.trade_counts import forecast_trade_counts
from crossquote.models.wide_spreads import predict_wide_spreads
from crossquote.operators.prices import compute_minute_prices
from crossquote.plans import learning
from crossquote.plans.loading import read_trades
from tests.builders import time_at, trades
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows

TRAIN_CUTOFF_SQL = """(SELECT min(window_start) + to_minutes(date_diff('minute', min(window_start), max(window_start)) * 3 // 4)
             FROM minute_prices)"""


def test_spread_classifier_beats_best_constant_baseline(spark, sample_data):
    predictions = collect_rows(learning.wide_spread_classifier(spark, sample_data))
    sql = f"""
        SELECT g.window_start, base, quote, low_venue, high_venue, abs(n.gap) >= 0.005
        FROM minute_gaps g JOIN minute_gaps n USING (base, quote, low_venue, high_venue)
        WHERE n.window_start = g.window_start + INTERVAL 1 MINUTE AND g.window_start >= {TRAIN_CUTOFF_SQL}"""
    assert_same_rows(
        [row[:-1] for row in predictions], fetch_sql_rows(sample_data, sql)
    )
    assert all(0 <= row[-1] <= 1 for row in predictions)
    assert fmean(
        (prob - label) ** 2 for *_, label, prob in predictions
    ) <= 0.85 * pvariance(int(row[-2]) for row in predictions)


def test_price_estimator_beats_median_of_other_venues(spark, sample_data):
    predictions = collect_rows(learning.venue_price_estimator(spark, sample_data))
    sql = f"""
        SELECT window_start, base, quote, p.venue, p.price, median(o.price)
        FROM minute_prices p JOIN minute_prices o USING (window_start, base, quote)
        WHERE p.venue <> o.venue AND window_start >= {TRAIN_CUTOFF_SQL} GROUP BY ALL"""
    assert_same_rows(
        [row[:-1] for row in predictions], fetch_sql_rows(sample_data, sql)
    )

    def mean_clipped_log_error(col_index):
        return fmean(
            min(abs(math.log(row[col_index] / row[-3])), 0.01) for row in predictions
        )

    assert mean_clipped_log_error(-1) <= 0.95 * mean_clipped_log_error(-2)


def test_trade_count_forecast_beats_previous_minute_baseline(spark, sample_data):
    predictions = collect_rows(learning.trade_count_forecast(spark, sample_data))
    sql = f"""
        WITH counts AS (SELECT window_start, base, quote, count(*) AS seen FROM usable_trades GROUP BY ALL),
        grid AS (
            SELECT base, quote, unnest(generate_series(
                {TRAIN_CUTOFF_SQL} - INTERVAL 1 MINUTE, (SELECT max(window_start) FROM counts), INTERVAL 1 MINUTE
            )) AS window_start
            FROM (SELECT DISTINCT base, quote FROM counts WHERE window_start < {TRAIN_CUTOFF_SQL})
        )
        SELECT window_start, base, quote, coalesce(seen, 0),
               lag(coalesce(seen, 0)) OVER (PARTITION BY base, quote ORDER BY window_start)
        FROM grid LEFT JOIN counts USING (window_start, base, quote) QUALIFY window_start >= {TRAIN_CUTOFF_SQL}"""
    baseline = fetch_sql_rows(sample_data, sql)
    assert_same_rows([row[:-1] for row in predictions], [row[:-1] for row in baseline])

    def mean_squared_log_error(rows):
        return fmean(
            (math.log1p(forecast) - math.log1p(actual)) ** 2
            for *_, actual, forecast in rows
        )

    assert min(row[-1] for row in predictions) >= 0
    assert mean_squared_log_error(predictions) <= 0.8 * mean_squared_log_error(baseline)


def test_forecast_covers_every_minute_of_multi_day_gap(spark):
    minutes = [0, 1, 1, 9000, 12000]
    predictions = forecast_trade_counts(
        trades(spark, [(time_at(minute), "x", 1, 1) for minute in minutes])
    )
    expected = [
        (time_at(minute), minutes.count(minute)) for minute in range(9000, 12001)
    ]
    assert_same_rows(
        predictions.where("forecast_trades >= 0").select(
            "window_start", "actual_trades"
        ),
        expected,
    )


def generate_random_trades(
    seed: int, minutes: range, venues: str = "xyz"
) -> list[tuple]:
    rng = random.Random(seed)
    fills = [
        (minute, venue)
        for minute in minutes
        for venue in venues
        for _ in range(rng.randint(1, 4))
    ]
    return [(time_at(minute), venue, rng.gauss(100, 0.5), 1) for minute, venue in fills]


PREDICTORS = {
    "wide spreads": lambda df: predict_wide_spreads(compute_minute_prices(df)).drop(
        "wide_next"
    ),
    "prices": lambda df: estimate_prices(compute_minute_prices(df))
    .where("venue = 'x'")
    .drop("actual_price"),
    "trade counts": lambda df: forecast_trade_counts(df).drop("actual_trades"),
}


@pytest.mark.parametrize(
    ("model", "last_unchanged"),
    [("wide spreads", 60), ("prices", 61), ("trade counts", 61)],
)
def test_predictions_have_no_lookahead_leakage(spark, model, last_unchanged):
    """The training cutoff is minute 60; the two inputs differ only in venue x's trades from minute 61 on."""
    shared_trades = generate_random_trades(1, range(81), "yz") + generate_random_trades(
        2, range(61), "x"
    )
    scenarios = [
        generate_random_trades(seed, range(61, 81), "x") * seed for seed in (3, 4)
    ]
    rows_a, rows_b = (
        collect_rows(PREDICTORS[model](trades(spark, shared_trades + scenario)))
        for scenario in scenarios
    )
    assert min(row[0] for row in rows_a) == time_at(60)
    assert sorted(rows_a) != sorted(rows_b)
    assert_same_rows(
        *(
            [row for row in rows if row[0] <= time_at(last_unchanged)]
            for rows in (rows_a, rows_b)
        )
    )


def test_predictions_are_finite_and_non_negative_on_edge_case_data(spark, odd_data):
    for query in (
        learning.wide_spread_classifier,
        learning.venue_price_estimator,
        learning.trade_count_forecast,
    ):
        predictions = [row[-1] for row in collect_rows(query(spark, odd_data))]
        assert predictions and all(
            0 <= prediction < math.inf for prediction in predictions
        )


def test_liquidity_clusters_have_low_within_cluster_variance(spark, data_dir):
    actual = collect_rows(learning.liquidity_clusters(spark, data_dir))
    sql = """
        SELECT base, quote, venue, ln(count(*)), ln(count(*) / count(DISTINCT window_start)),
               count(*) / sum(count(*)) OVER (PARTITION BY base, quote)
        FROM usable_trades GROUP BY base, quote, venue"""
    assert_same_rows([row[:-1] for row in actual], fetch_sql_rows(data_dir, sql))

    features = np.array([row[3:6] for row in actual])
    labels = np.array([row[6] for row in actual])
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([scaled[labels == label].mean(axis=0) for label in range(5)])
    assert (
        ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert ((scaled - centroids[labels]) ** 2).sum() <= 0.4 * (scaled**2).sum()


@pytest.mark.parametrize(
    ("venues", "clusters"), [("xyz", [0, 0, 0]), ("xyzz", [0, 0, 1])]
)
def test_cluster_count_does_not_exceed_distinct_feature_vectors(
    spark, venues, clusters
):
    actual = cluster_listings(
        compute_minute_prices(
            trades(spark, [(time_at(0), venue, 1, 1) for venue in venues])
        )
    )
    assert_same_rows(actual.select("venue", "cluster_no"), list(zip("xyz", clusters)))


def test_return_factors_match_principal_components(spark, data_dir):
    sql = """
        SELECT p.window_start, base, greatest(-0.02, least(0.02, ln(p.rate / b.rate)))
        FROM pair_rates p JOIN pair_rates b USING (base, quote)
        WHERE quote = 'USD' AND p.window_start = b.window_start + INTERVAL 1 MINUTE
        QUALIFY count(*) OVER (PARTITION BY base) >= 5"""
    covariance = (
        pd.DataFrame(fetch_sql_rows(data_dir, sql))
        .pivot(index=0, columns=1, values=2)
        .fillna(0)
        .cov()
    )
    eigenvalues = np.linalg.eigvalsh(covariance)[::-1]

    usd_trades = read_trades(spark, data_dir).where(col("quote") == "USD")
    actual = compute_factor_loadings(
        compute_minute_prices(usd_trades, ["base"])
    ).toPandas()
    loadings = actual.pivot(index="base", columns="factor_no", values="loading")
    assert list(loadings.index) == list(covariance.index)
    assert (loadings.T @ loadings).to_numpy() == pytest.approx(np.eye(3), abs=1e-6)
    assert np.diag(loadings.T @ covariance @ loadings) == pytest.approx(
        eigenvalues[:3], rel=1e-5
    )
    variance_shares = actual.groupby("factor_no")["variance_share"].first().to_numpy()
    assert variance_shares == pytest.approx(
        eigenvalues[:3] / eigenvalues.sum(), rel=1e-5
    )


def test_constant_prices_have_no_factors(spark):
    constant_price_trades = trades(
        spark, [(time_at(minute), "x", 5, 1) for minute in range(10)]
    )
    assert compute_factor_loadings(
        compute_minute_prices(constant_price_trades, ["base"])
    ).isEmpty()


def test_price_discovery_identifies_leading_venue_despite_lowest_volume(spark):
    rng = np.random.default_rng(4)
    random_walk = 100 * np.exp(rng.normal(0, 0.002, 400).cumsum())
    rows = [
        (
            time_at(minute),
            venue,
            random_walk[minute - lag] * rng.normal(1, 0.0002),
            quantity,
        )
        for minute in range(1, 400)
        for venue, lag, quantity in (
            ("leader", 0, 1),
            ("follower", 1, 4),
            ("copier", 1, 5),
        )
    ]
    shares = (
        compute_discovery_shares(compute_minute_prices(trades(spark, rows)))
        .toPandas()
        .set_index("venue")
    )
    assert shares.loc["leader", "discovery_share"] > 0.8
    assert shares.loc["leader", "information_share"] > 0.8
    assert shares.loc["leader", "volume_share"] == pytest.approx(0.1)


def test_price_discovery_recovers_known_adjustment_speeds_and_shares(spark):
    rng = np.random.default_rng(4)
    speeds = np.array([0.1, 0.3])
    shock_stddevs = np.array([0.001, 0.003])
    log_prices, rows = np.zeros(2), []
    for minute in range(8000):
        log_prices = (
            log_prices
            - speeds * (log_prices - log_prices[::-1])
            + rng.normal(0, shock_stddevs)
        )
        rows += [
            (time_at(minute), venue, math.exp(log_price), 1)
            for venue, log_price in zip("xy", log_prices)
        ]
    actual = (
        compute_discovery_shares(compute_minute_prices(trades(spark, rows)))
        .orderBy("venue")
        .toPandas()
    )
    assert list(actual["adjustment_speed"]) == pytest.approx(speeds, abs=0.03)
    assert list(actual["discovery_share"]) == pytest.approx([0.75, 0.25], abs=0.03)
    assert list(actual["information_share"]) == pytest.approx([0.5, 0.5], abs=0.06)


def test_discovery_shares_sum_to_one_for_every_pair_with_samples(spark, data_dir):
    shares = learning.price_discovery_shares(spark, data_dir).toPandas()
    assert (shares["discovery_share"].isna() == (shares["sample_count"] == 0)).all()
    assert (
        shares.loc[
            shares["sample_count"] == 0, ["adjustment_speed", "information_share"]
        ]
        .isna()
        .all(axis=None)
    )
    totals = shares.groupby(["base", "quote"]).sum(min_count=1).filter(like="_share")
    assert totals.stack().to_numpy() == pytest.approx(1)
    traded_pairs = fetch_sql_rows(
        data_dir, "SELECT DISTINCT base, quote FROM usable_trades"
    )
    assert_same_rows(list(totals["volume_share"].dropna().index), traded_pairs)


def test_only_fixed_interval_bot_gets_high_suspicion_score(spark):
    rng = random.Random(6)
    organic_trades = [
        (
            time_at(rng.uniform(0, 120)),
            venue,
            100,
            round(rng.lognormvariate(0, 2), rng.choice([1, 6, 6])) + 0.1,
        )
        for venue in "abcdefghijklmnopqrst"
        for _ in range(300)
    ]
    bot_trades = [
        (time_at(0, 20 * i), "bot", 100, rng.uniform(4, 5)) for i in range(360)
    ]
    large_order_fills = [
        (time_at(7), "a", 100, rng.lognormvariate(0, 2)) for _ in range(40)
    ]
    small_sample_trades = [(time_at(minute), "thin", 100, 1) for minute in range(3)]
    trades_df = trades(
        spark, organic_trades + bot_trades + large_order_fills + small_sample_trades
    )
    scores = dict(collect_rows(score_listings(trades_df).select("venue", "suspicion")))
    assert scores.pop("bot") > 0.9
    assert 0 < min(scores.values()) and max(scores.values()) < 0.5


def test_listing_without_peers_has_null_suspicion_score(spark):
    single_listing_trades = trades(
        spark, [(time_at(minute), "x", 100, 1) for minute in range(30)]
    )
    assert collect_rows(
        score_listings(single_listing_trades).select("suspicion", "main_trait")
    ) == [(None, None)]


def test_every_listing_and_day_has_suspicion_score(spark, data_dir):
    scored = learning.suspect_volume_scores(spark, data_dir).where(
        "suspicion BETWEEN 0 AND 1"
    )
    expected = fetch_sql_rows(
        data_dir,
        "SELECT trade_day, base, quote, venue, count(*) FROM usable_trades GROUP BY ALL",
    )
    assert_same_rows(
        scored.select("trade_day", "base", "quote", "venue", "trade_count"), expected
    )
