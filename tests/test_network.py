"""Test the asset graph queries against brute-force search and dense linear algebra reference implementations."""

import math
from collections import defaultdict
from itertools import pairwise, permutations

import numpy as np
import pytest

from crossquote.operators.graphs.components import connected_components
from crossquote.operators.graphs.paths import find_best_cycles, find_best_paths
from crossquote.operators.triangles import find_price_triangles
from crossquote.plans import network
from tests.builders import time_at, make_df
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows


def load_listings_by_group(
    data_dir: str, group_col: str, per_venue: bool = True
) -> dict:
    """Return base, quote, VWAP and trade count per listing (or per pair if not ``per_venue``), keyed by ``group_col``."""
    sql = f"""
        SELECT {group_col}, base, quote, sum(price * quantity) / sum(quantity), count(*)
        FROM usable_trades WHERE base <> quote GROUP BY {group_col}, base, quote{", venue" if per_venue else ""}"""
    groups = defaultdict(list)
    for key, *listing in fetch_sql_rows(data_dir, sql):
        groups[key].append(listing)
    return groups


def get_distinct_assets(listings: list) -> list[str]:
    return sorted({asset for listing in listings for asset in listing[:2]})


def get_best_rates(listings: list) -> dict:
    """Return the best conversion rates as ``rates[target][source]``, in target units per source unit."""
    rates = defaultdict(dict)
    for base, quote, price, _ in listings:
        rates[quote][base] = max(rates[quote].get(base, 0), price)
        rates[base][quote] = max(rates[base].get(quote, 0), 1 / price)
    return rates


def enumerate_routes(rates: dict, max_legs: int, route: tuple = ("USD",)):
    for source in rates[route[0]].keys() - set(route):
        yield source, *route
        if len(route) < max_legs:
            yield from enumerate_routes(rates, max_legs, (source, *route))


def compute_route_gain(rates: dict, route) -> float:
    return math.prod(rates[target][source] for source, target in pairwise(route))


def get_best_gains_by_key(rates: dict, routes, key_fn) -> dict:
    best_gains = defaultdict(float)
    for route in routes:
        best_gains[key_fn(route)] = max(
            best_gains[key_fn(route)], compute_route_gain(rates, route)
        )
    return best_gains


def get_best_path_gains(rates: dict) -> dict:
    return get_best_gains_by_key(
        rates, enumerate_routes(rates, 4), lambda route: route[0]
    )


def get_best_cycle_gains(rates: dict) -> dict:
    cycles = [
        ("USD", *route)
        for route in enumerate_routes(rates, 3)
        if "USD" in rates[route[0]]
    ]
    return get_best_gains_by_key(rates, cycles, lambda route: len(route) - 1)


def compute_usd_routes(listings: list) -> dict:
    """Return the hop count, next hop and USD value of every asset connected to USD, using breadth-first search."""
    edges = [
        (-count, quote, False, base, price) for base, quote, price, count in listings
    ]
    edges += [
        (-count, base, True, quote, 1 / price) for base, quote, price, count in listings
    ]
    visited = frontier = (
        {"USD": (0, None, 1.0)} if "USD" in get_distinct_assets(listings) else {}
    )
    while frontier:
        next_frontier = {}
        for _, via, _, asset, rate in sorted(edges):
            if via in frontier and asset not in visited:
                next_frontier.setdefault(
                    asset, (frontier[via][0] + 1, via, rate * frontier[via][2])
                )
        visited = visited | next_frontier
        frontier = next_frontier
    return visited


def find_root(parents: dict, node):
    while parents[node] != node:
        node = parents[node]
    return node


def test_usd_valuation_routes(spark, data_dir):
    expected = []
    for day, listings in load_listings_by_group(
        data_dir, "trade_day", per_venue=False
    ).items():
        routes = compute_usd_routes(listings)
        expected += [
            (day, asset, *routes.get(asset, (None, None, None)))
            for asset in get_distinct_assets(listings)
        ]
    assert_same_rows(network.usd_valuation_routes(spark, data_dir), expected)


def test_best_conversion_rates(spark, data_dir):
    rates_by_hour = {
        hour: get_best_rates(listings)
        for hour, listings in load_listings_by_group(data_dir, "hour_start").items()
    }
    expected = [
        (hour, asset, gain, rates["USD"].get(asset))
        for hour, rates in rates_by_hour.items()
        for asset, gain in get_best_path_gains(rates).items()
    ]
    actual = collect_rows(network.best_conversion_rates(spark, data_dir))
    assert_same_rows([row[:-1] for row in actual], expected)
    for hour, asset, gain, _, route in actual:
        nodes = route.split(">")
        assert (nodes[0], nodes[-1], len(set(nodes))) == (asset, "USD", len(nodes))
        assert compute_route_gain(rates_by_hour[hour], nodes) == pytest.approx(gain)


def test_arbitrage_cycles(spark, data_dir):
    rates_by_minute = {
        minute: get_best_rates(listings)
        for minute, listings in load_listings_by_group(data_dir, "window_start").items()
    }
    expected = [
        (minute, legs, gain)
        for minute, rates in rates_by_minute.items()
        for legs, gain in get_best_cycle_gains(rates).items()
        if round(gain, 9) > 1.005
    ]
    actual = collect_rows(network.arbitrage_cycles(spark, data_dir))
    assert_same_rows([row[:-1] for row in actual], expected)
    for minute, legs, gain, route in actual:
        nodes = route.split(">")
        assert (nodes[0], nodes[-1], len(set(nodes))) == ("USD", "USD", legs)
        assert compute_route_gain(rates_by_minute[minute], nodes) == pytest.approx(gain)


def test_paths_are_simple_even_with_profitable_cycles(spark):
    rng = np.random.default_rng(2)
    nodes = ["USD", *"ABCDEF"]
    graphs = [defaultdict(dict) for _ in range(60)]
    for rates in graphs:
        for target, source in rng.choice(nodes, (30, 2)).tolist():
            rates[target][source] = rng.lognormal(0, 2)
    rows = [
        (i, src, dst, rate)
        for i, rates in enumerate(graphs)
        for dst in rates
        for src, rate in rates[dst].items()
    ]
    edges = make_df(
        spark, "graph int, node string, neighbour string, rate double", rows
    )

    expected_paths = [
        (i, *best)
        for i, rates in enumerate(graphs)
        for best in get_best_path_gains(rates).items()
    ]
    assert_same_rows(
        find_best_paths(edges, ["graph"], "USD").select("graph", "node", "gain"),
        expected_paths,
    )
    expected_cycles = [
        (i, *best)
        for i, rates in enumerate(graphs)
        for best in get_best_cycle_gains(rates).items()
    ]
    assert_same_rows(
        find_best_cycles(edges, ["graph"], "USD").select("graph", "legs", "gain"),
        expected_cycles,
    )


def test_triangles_are_found_once_regardless_of_lowest_degree_node(spark):
    rng, assets = np.random.default_rng(2), "ABCDEFG"
    prices_by_venue = {
        f"venue {i}": {
            tuple(pair): rng.lognormal()
            for pair in rng.choice(list(assets), (20, 2)).tolist()
        }
        for i in range(20)
    }
    expected = [
        (
            time_at(0),
            venue,
            base,
            via,
            quote,
            prices[base, quote],
            prices[base, via] * prices[via, quote],
        )
        for venue, prices in prices_by_venue.items()
        for base, via, quote in permutations(assets, 3)
        if {(base, via), (via, quote), (base, quote)} <= prices.keys()
    ]
    rows = [
        (time_at(0), venue, *pair, prices[pair])
        for venue, prices in prices_by_venue.items()
        for pair in prices
    ]
    prices_df = make_df(
        spark,
        "window_start timestamp, venue string, base string, quote string, price double",
        rows,
    )
    assert_same_rows(find_price_triangles(prices_df), expected)


def test_asset_centrality(spark, data_dir):
    expected = []
    for venue, listings in load_listings_by_group(data_dir, "venue").items():
        assets = get_distinct_assets(listings)
        weights = np.zeros((len(assets), len(assets)))
        for base, quote, _, count in listings:
            weights[assets.index(base), assets.index(quote)] += count
        weights += weights.T
        scores = np.full(len(assets), 1 / len(assets))
        for _ in range(300):
            scores = 0.15 / len(assets) + 0.85 * weights @ (
                scores / weights.sum(axis=0)
            )
        expected += [
            (venue, *row)
            for row in zip(assets, scores.tolist(), (weights > 0).sum(axis=0).tolist())
        ]
    assert_same_rows(network.asset_centrality(spark, data_dir), expected)


def test_consistent_asset_values(spark, data_dir):
    expected = []
    for hour, listings in load_listings_by_group(data_dir, "hour_start").items():
        assets = np.array(list(compute_usd_routes(listings)))
        incidence_matrix = np.array(
            [1.0 * (assets == base) - (assets == quote) for base, quote, *_ in listings]
        )
        prices, sqrt_counts = np.array(
            [(price, math.sqrt(count)) for *_, price, count in listings]
        ).T
        log_values = np.linalg.lstsq(
            incidence_matrix[:, 1:] * sqrt_counts[:, None], np.log(prices) * sqrt_counts
        )[0]
        values, listing_counts = [1.0, *np.exp(log_values).tolist()], (
            incidence_matrix != 0
        ).sum(axis=0).tolist()
        expected += [
            (hour, *row) for row in zip(assets.tolist(), values, listing_counts)
        ]
    assert_same_rows(network.consistent_asset_values(spark, data_dir), expected)


def test_connected_components_match_union_find_even_on_long_chains(spark):
    rng = np.random.default_rng(3)
    chain = rng.permutation(600).tolist()
    graphs = {
        "chain": [*pairwise(chain[:500]), *pairwise(chain[500:])],
        "sparse": rng.choice(400, (250, 2)).tolist(),
    }
    expected = []
    for graph, edges in graphs.items():
        parents = {node: node for edge in edges for node in edge}
        for edge in edges:
            min_root, max_root = sorted(find_root(parents, node) for node in edge)
            parents[max_root] = min_root
        expected += [(graph, node, find_root(parents, node)) for node in parents]
    rows = [
        (graph, *endpoints)
        for graph, edges in graphs.items()
        for edge in edges
        for endpoints in (edge, edge[::-1])
    ]
    edges_df = make_df(spark, "graph string, node int, neighbour int", rows)
    assert_same_rows(connected_components(edges_df, ["graph"]), expected)
