"""NumPy kernels that run inside a task, each on one tile of bounded size.

This module is pickled by value and sent to the executors, so it imports nothing from the package.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def distinct_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows within each batch."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def count_matches(tile: pa.Table, horizon_micros: int) -> pa.Table:
    """Return the tile's matched buys with ``match_count`` and ``best_price``. Rows with non-null ``copies`` are sales."""
    is_sale = tile["copies"].is_valid()
    buys = tile.filter(pc.invert(is_sale)).sort_by("instant")
    sales = tile.filter(is_sale).sort_by("instant")
    buy_times = buys["instant"].to_numpy()
    min_prices = buys["wanted"].to_numpy()
    match_counts = np.zeros(len(buys), dtype=np.int64)
    best_prices = np.zeros(len(buys))
    for venue in sales["venue"].unique():
        venue_sales = sales.filter(pc.equal(sales["venue"], venue))
        sale_times, prices, sale_counts = (
            venue_sales[name].to_numpy() for name in ("instant", "price", "copies")
        )
        buy_idx = np.flatnonzero(pc.not_equal(buys["venue"], venue))
        starts = sale_times.searchsorted(buy_times[buy_idx])
        ends = sale_times.searchsorted(buy_times[buy_idx] + horizon_micros, "right")
        venue_counts, max_prices = _query_price_ranges(
            prices, sale_counts, starts, ends, min_prices[buy_idx]
        )
        match_counts[buy_idx] += venue_counts
        best_prices[buy_idx] = np.maximum(best_prices[buy_idx], max_prices)
    return (
        buys.append_column("match_count", [match_counts])
        .append_column("best_price", [best_prices])
        .filter(match_counts > 0)
    )


def _query_price_ranges(
    prices: np.ndarray,
    sale_counts: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    min_prices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of sales priced at least ``min_prices``, and the maximum price, per index range [start, end).

    As in a merge sort tree, a range decomposes into aligned blocks of 2**level positions, at most two
    per level. Each block is sorted by price, so querying it takes one binary search.
    """
    unique_prices, ranks = np.unique(prices, return_inverse=True)
    min_ranks = unique_prices.searchsorted(min_prices)
    match_counts = np.zeros(len(min_prices), dtype=np.int64)
    max_prices = np.zeros(len(min_prices))
    for level in range(len(prices).bit_length()):
        block_and_rank = (np.arange(len(prices)) >> level) * len(unique_prices) + ranks
        order = block_and_rank.argsort()
        block_and_rank = block_and_rank[order]
        prefix_sums = np.cumulative_sum(sale_counts[order], include_initial=True)
        for bound, block in ((starts, starts), (ends, ends - 1)):
            query_idx = np.flatnonzero((starts < ends) & (bound % 2 == 1))
            match_start = block_and_rank.searchsorted(
                block[query_idx] * len(unique_prices) + min_ranks[query_idx]
            )
            block_end = (block[query_idx] + 1) << level
            match_counts[query_idx] += prefix_sums[block_end] - prefix_sums[match_start]
            max_prices[query_idx] = np.maximum(
                max_prices[query_idx], prices[order[block_end - 1]]
            )
        starts, ends = (starts + 1) >> 1, ends >> 1
    return match_counts, max_prices


def co_moments(tile: pd.DataFrame) -> pd.DataFrame:
    """Compute co-moment sums for each member pair assigned to the tile, over minutes where both have a ``value``.

    ``varies`` tests for nonzero variance in a member's ranks. Ranks are small integers, so the test is exact.
    """
    values = tile.pivot(index="minute", columns="member", values="value")
    block = tile.groupby("member")["block"].first().to_numpy()
    not_null = values.notna().to_numpy(float)
    filled = values.fillna(0).to_numpy()
    ranks = values.rank(method="dense").fillna(0).to_numpy()

    sample_counts = not_null.T @ not_null
    marginal_stats = {
        "sum": filled.T @ not_null,
        "squares": (filled**2).T @ not_null,
        "varies": sample_counts * ((ranks**2).T @ not_null) > (ranks.T @ not_null) ** 2,
    }
    is_tile_pair = (
        block[:, None] + block == tile["low_block"].iat[0] + tile["high_block"].iat[0]
    )
    first, second = np.nonzero(np.triu(is_tile_pair & (sample_counts > 0), 1))
    return pd.DataFrame(
        {
            "family": tile["family"].iat[0],
            "first": values.columns[first],
            "second": values.columns[second],
            "samples": sample_counts[first, second].astype(np.int64),
            "products": (filled.T @ filled)[first, second],
            **{
                f"first_{name}": matrix[first, second]
                for name, matrix in marginal_stats.items()
            },
            **{
                f"second_{name}": matrix[second, first]
                for name, matrix in marginal_stats.items()
            },
        }
    )
