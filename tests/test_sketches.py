"""Test that approximate queries match the exact results within their error bounds."""

import math

import pytest

from crossquote.plans import market, spreads
from crossquote.sources.layout import BREADTH_SKETCHES
from tests.compare import collect_rows, fetch_sql_rows


def index_by_key(rows: list[tuple], num_key_cols: int) -> dict:
    rows_by_key = {row[:num_key_cols]: row[num_key_cols:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_within_rank_tolerance(
    estimate: float, sorted_values: list, percentile: int
) -> None:
    size = len(sorted_values)
    min_rank = math.floor((percentile - 0.5) * size / 100)
    max_rank = math.ceil((percentile + 0.5) * size / 100)
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, size) - 1]
    )


def test_spread_quantiles(spark, data_dir):
    sql = """
        SELECT low_venue, high_venue, unnest([50, 90, 99]), gaps
        FROM (SELECT low_venue, high_venue, list(abs(gap) ORDER BY abs(gap)) AS gaps FROM minute_gaps GROUP BY ALL)"""
    exact = index_by_key(fetch_sql_rows(data_dir, sql), 3)
    approximate = index_by_key(
        collect_rows(spreads.approx_spread_quantiles(spark, data_dir)), 3
    )
    assert approximate.keys() == exact.keys()
    for key, (count, estimate) in approximate.items():
        assert count == len(exact[key][0])
        assert_within_rank_tolerance(estimate, exact[key][0], key[-1])


def test_feed_latency(spark, data_dir):
    sql = """
        SELECT venue, hour_start, unnest([50, 95, 99]), list_sort(delays)
        FROM (
            SELECT venue, date_trunc('hour', received_at) AS hour_start,
                   list(epoch_us(received_at) - epoch_us(trade_time)) AS delays
            FROM utc_trades WHERE venue IS NOT NULL AND trade_time IS NOT NULL GROUP BY ALL
        )"""
    exact = index_by_key(fetch_sql_rows(data_dir, sql), 3)
    approximate = index_by_key(
        collect_rows(market.approx_feed_latency(spark, data_dir)), 3
    )
    assert approximate.keys() == exact.keys()
    for key, (count, max_latency, estimate) in approximate.items():
        (latencies,) = exact[key]
        assert (count, max_latency) == (len(latencies), latencies[-1])
        assert_within_rank_tolerance(estimate, latencies, key[-1])


def test_market_breadth(spark, data_dir, store):
    sql = """
        SELECT venue, d.trade_day, count(*) FILTER (t.trade_day = d.trade_day),
               count(DISTINCT (base, quote)) FILTER (t.trade_day = d.trade_day),
               count(DISTINCT (base, quote, price)) FILTER (t.trade_day = d.trade_day),
               count(DISTINCT (base, quote)), count(DISTINCT (base, quote, price))
        FROM (SELECT DISTINCT venue, trade_day FROM usable_trades) d JOIN usable_trades t USING (venue)
        WHERE t.trade_day <= d.trade_day GROUP BY venue, d.trade_day"""
    exact = index_by_key(fetch_sql_rows(data_dir, sql), 3)
    approximate = index_by_key(
        collect_rows(
            market.approx_market_breadth(spark, data_dir, store_dir=store.root)
        ),
        3,
    )
    assert approximate == {
        key: pytest.approx(counts, rel=0.05, abs=2) for key, counts in exact.items()
    }
    assert all(
        len(row[0]) < 20_000
        for row in collect_rows(
            store.table(BREADTH_SKETCHES).read().select("level_sketch")
        )
    )


def test_busiest_pairs(spark, data_dir):
    sql = """
        SELECT venue, trade_day, base, quote, sum(count(*)) OVER (PARTITION BY venue, trade_day), count(*)
        FROM usable_trades GROUP BY venue, trade_day, base, quote"""
    exact = index_by_key(fetch_sql_rows(data_dir, sql), 4)
    approximate = index_by_key(
        collect_rows(market.approx_busiest_pairs(spark, data_dir)), 4
    )
    assert approximate.keys() >= {
        key for key, (total, count) in exact.items() if count >= 0.02 * total
    }
    for key, (total, estimate) in approximate.items():
        assert total == exact[key][0]
        assert exact[key][1] >= 0.01 * total
        assert abs(estimate - exact[key][1]) <= 0.005 * total


def test_weighted_median_price(spark, data_dir):
    sql = "SELECT hour_start, base, quote, list([price, quantity]) FROM usable_trades GROUP BY ALL"
    exact = index_by_key(fetch_sql_rows(data_dir, sql), 3)
    approximate = index_by_key(
        collect_rows(market.approx_weighted_median_price(spark, data_dir)), 3
    )
    assert approximate.keys() == exact.keys()
    for key, (count, volume, median) in approximate.items():
        (trades,) = exact[key]
        assert (count, volume) == (
            len(trades),
            pytest.approx(sum(quantity for _, quantity in trades)),
        )
        assert (
            sum(quantity for price, quantity in trades if price < median)
            <= 0.51 * volume
        )
        assert (
            sum(quantity for price, quantity in trades if price > median)
            <= 0.51 * volume
        )
