"""Match each trade to higher-priced trades of the same pair that follow on other venues within a time horizon.

Time is bucketed into cells one horizon long, so a trade's matches lie in its own cell or the next. The
price range of those cells prunes most trades up front. In sparse cells, the remaining trades are joined
directly. In dense cells, matches are counted by sorting and never enumerated, so the cost scales
with the number of trades rather than the number of matches.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from crossquote.functions.numbers import RATIO_DECIMALS
from crossquote.functions.times import to_micros, window_number
from crossquote.keys import LISTING_KEY, PAIR_KEY
from crossquote.operators import kernels
from crossquote.operators.relational import join_lookup
from crossquote.session import materialise

MAX_SPARSE_CELL_ROWS = 256
TILE_SIZE = 500_000

_PROBE_COLUMNS = (*LISTING_KEY, "trade_time", "price")


def find_higher_price_matches(
    trades: DataFrame,
    horizon: timedelta,
    min_ratio: float,
    max_quiet_cell: int = MAX_SPARSE_CELL_ROWS,
    tile_side: int = TILE_SIZE,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Return one row per matched trade with its ``match_count`` and the ``best_price`` among its matches.

    A match occurs 0 to ``horizon`` later, inclusive, at a rounded price ratio of at least ``min_ratio``.
    Pass ``candidates`` from `find_match_candidates`, with the same horizon and ratio, to avoid rescanning ``trades``.
    """
    if candidates is None:
        candidates = find_match_candidates(
            trades, find_candidate_cells(trades, horizon, min_ratio), horizon, min_ratio
        )
    buys = candidates.filter("may_buy")
    sales = candidates.filter("may_sell")
    is_dense = col("crowd_ahead") > max_quiet_cell
    sparse_matches = _join_sparse_cells(
        buys.filter(~is_dense), sales.filter(col("crowd") <= max_quiet_cell), horizon
    )
    if buys.filter(is_dense).isEmpty():
        return sparse_matches
    dense_matches = _count_dense_cell_matches(
        buys.filter(is_dense),
        sales.filter(col("crowd_around") > max_quiet_cell),
        horizon,
        tile_side,
    )
    return sparse_matches.unionByName(dense_matches)


def find_candidate_cells(
    trades: DataFrame, horizon: timedelta, min_ratio: float
) -> DataFrame:
    """Return the cells whose price range allows a match. This is the first of two passes over ``trades``."""
    return _compute_adjacent_cell_stats(
        trades.select(
            *PAIR_KEY, "price", _cell_index(horizon), _min_match_price(min_ratio)
        )
    )


def find_match_candidates(
    trades: DataFrame,
    cells: DataFrame,
    horizon: timedelta,
    min_ratio: float,
    passthrough: Column | None = None,
) -> DataFrame:
    """Materialise the trades that ``may_buy`` or ``may_sell`` in the cells from `find_candidate_cells` (second pass).

    Trades with a non-null ``passthrough`` are always kept, with that value in the ``carried`` column.
    """
    bucketed_df = trades.select(
        "trade_id",
        *_PROBE_COLUMNS,
        _cell_index(horizon),
        lit(passthrough).alias("carried"),
    )
    return materialise(
        join_lookup(bucketed_df, cells, [*PAIR_KEY, "cell"], "left")
        .select("*", _min_match_price(min_ratio))
        .withColumn("may_buy", col("wanted") <= col("dearest_ahead"))
        .withColumn("may_sell", col("price") >= col("least_wanted"))
        .filter(col("may_buy") | col("may_sell") | col("carried").isNotNull())
    )


def _cell_index(horizon: timedelta) -> Column:
    return window_number("trade_time", horizon).alias("cell")


def _min_match_price(min_ratio: float) -> Column:
    """Return the minimum price that matches a trade."""
    min_unrounded_ratio = min_ratio - 0.5 * 10**-RATIO_DECIMALS
    return (col("price") * min_unrounded_ratio).alias("wanted")


def _compute_adjacent_cell_stats(bucketed_df: DataFrame) -> DataFrame:
    """For each cell where a match may start or end, compute price bounds and row counts over it and its two neighbours."""
    cell_stats = bucketed_df.groupBy(*PAIR_KEY, "cell").agg(
        count("*").alias("size"),
        F.max("price").alias("dearest"),
        F.min("wanted").alias("wanted"),
    )
    offset = col("step")
    return (
        cell_stats.withColumn("step", explode(lit([-1, 0, 1])))
        .groupBy(*PAIR_KEY, (col("cell") - offset).alias("cell"))
        .agg(
            F.max(when(offset >= 0, col("dearest"))).alias("dearest_ahead"),
            F.min(when(offset <= 0, col("wanted"))).alias("least_wanted"),
            F.max(when(offset == 0, col("size"))).alias("crowd"),
            F.max(when(offset >= 0, col("size"))).alias("crowd_ahead"),
            F.max("size").alias("crowd_around"),
        )
        .filter(
            col("crowd").isNotNull() & (col("least_wanted") <= col("dearest_ahead"))
        )
    )


def _explode_buy_cells() -> Column:
    """Explode a sale into the two cells whose buys it can match."""
    return explode(array("cell", col("cell") - 1))


def _join_sparse_cells(
    buys: DataFrame, sales: DataFrame, horizon: timedelta
) -> DataFrame:
    """Aggregate matches in sparse cells by joining each buy to the sales in its own cell and the next."""
    exploded_sales = sales.select(
        *PAIR_KEY,
        _explode_buy_cells().alias("cell"),
        struct("venue", "trade_time", "price").alias("sale"),
    )
    delay_micros = unix_micros("sale.trade_time") - unix_micros("trade_time")
    return (
        buys.join(exploded_sales, [*PAIR_KEY, "cell"])
        .filter(delay_micros.between(0, to_micros(horizon)))
        .filter(
            (col("sale.venue") != col("venue")) & (col("sale.price") >= col("wanted"))
        )
        .groupBy("trade_id", *_PROBE_COLUMNS)
        .agg(count("*").alias("match_count"), F.max("sale.price").alias("best_price"))
    )


def _count_dense_cell_matches(
    buys: DataFrame, sales: DataFrame, horizon: timedelta, tile_side: int
) -> DataFrame:
    """Count matches in dense cells tile by tile, without enumerating pairs of trades.

    Duplicate sales are aggregated into one row. A cell's buys and sales are each hash-partitioned into about
    ``tile_side`` rows per partition. A tile is one partition from each side, so no task gets an unbounded cell.
    """
    cell_key = [*PAIR_KEY, "cell"]
    sale_counts = (
        sales.groupBy(*_PROBE_COLUMNS, "cell")
        .agg(count("*").alias("copies"))
        .withColumn("cell", _explode_buy_cells())
    )
    combined_df = materialise(
        buys.select("trade_id", *_PROBE_COLUMNS, "cell", "wanted").unionByName(
            sale_counts, allowMissingColumns=True
        )
    )
    partition_counts = combined_df.groupBy(*cell_key).agg(
        ceil(count("wanted") / tile_side).alias("buy_parts"),
        ceil(count("copies") / tile_side).alias("sale_parts"),
    )

    def assign_partitions(count_col: str, is_partitioned_side: Column) -> Column:
        hash_partition = array(pmod(xxhash64("trade_id", *_PROBE_COLUMNS), count_col))
        return explode(
            when(is_partitioned_side, hash_partition).otherwise(
                sequence(lit(0), col(count_col) - 1)
            )
        )

    tiles = (
        join_lookup(
            combined_df,
            partition_counts.filter("buy_parts > 0 AND sale_parts > 0"),
            cell_key,
        )
        .withColumn("buy_part", assign_partitions("buy_parts", col("copies").isNull()))
        .withColumn(
            "sale_part", assign_partitions("sale_parts", col("copies").isNotNull())
        )
        .withColumn("instant", unix_micros("trade_time"))
        .drop("trade_time", "buy_parts", "sale_parts")
    )
    schema = f"{tiles.schema.toDDL()}, match_count bigint, best_price double"
    horizon_micros = to_micros(horizon)
    return (
        tiles.groupBy(*cell_key, "buy_part", "sale_part")
        .applyInArrow(lambda tile: kernels.count_matches(tile, horizon_micros), schema)
        .withColumn("trade_time", timestamp_micros("instant"))
        .groupBy("trade_id", *_PROBE_COLUMNS)
        .agg(
            F.sum("match_count").alias("match_count"),
            F.max("best_price").alias("best_price"),
        )
    )
