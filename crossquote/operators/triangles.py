"""Triangle enumeration over pairs base/via, via/quote and base/quote priced on one venue in the same minute.

Assets are vertices and pairs are edges. Each edge is oriented away from the asset with the lower
degree on the venue, so a triangle is found only at its lowest-degree vertex. This avoids join skew:
a hub currency with thousands of pairs has few outgoing edges, and every asset's out-degree is
O(sqrt(m)) for a venue with m pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, struct, when

from crossquote.keys import LISTING_KEY, PAIR_KEY
from crossquote.operators.relational import join_lookup
from crossquote.session import materialise

_MARKET_KEYS = ["window_start", "venue"]


def find_price_triangles(prices: DataFrame) -> DataFrame:
    """Return the ``direct_price`` and the ``implied_price`` through ``via`` per minute, venue and asset triangle."""
    prices = materialise(
        prices.filter(col("base") != col("quote")).select(
            *_MARKET_KEYS, *PAIR_KEY, "price"
        )
    )
    from_base = col("from_base")
    src, dst = (
        when(from_base, col(if_base)).otherwise(col(if_quote))
        for if_base, if_quote in (PAIR_KEY, PAIR_KEY[::-1])
    )
    edges = join_lookup(prices, _orient_listings(prices), LISTING_KEY).select(
        *_MARKET_KEYS,
        src.alias("corner"),
        struct(dst.alias("end"), "from_base", "price").alias("side")
    )

    # The closing pair has the first edge's destination as its base and the second's as its quote,
    # which determines whether the shared vertex is the triangle's base, via or quote.
    first_price = col("first.price")
    second_price = col("second.price")
    third_price = col("price")
    triangle = (
        when(
            col("first.from_base"),
            _triangle_struct(
                "corner", "base", "quote", second_price, first_price * third_price
            ),
        )
        .when(
            col("second.from_base"),
            _triangle_struct(
                "base", "corner", "quote", third_price, first_price * second_price
            ),
        )
        .otherwise(
            _triangle_struct(
                "base", "quote", "corner", first_price, third_price * second_price
            )
        )
    )
    is_cycle = col("first.from_base") & ~col("second.from_base")
    return (
        edges.withColumnRenamed("side", "first")
        .join(edges.withColumnRenamed("side", "second"), [*_MARKET_KEYS, "corner"])
        .filter((col("first.end") != col("second.end")) & ~is_cycle)
        .withColumns({"base": col("first.end"), "quote": col("second.end")})
        .join(prices, [*_MARKET_KEYS, *PAIR_KEY])
        .select(*_MARKET_KEYS, triangle.alias("triangle"))
        .select(*_MARKET_KEYS, "triangle.*")
    )


def _triangle_struct(
    base: str, via: str, quote: str, direct_price: Column, implied_price: Column
) -> Column:
    assets = [
        col(source).alias(role)
        for role, source in (("base", base), ("via", via), ("quote", quote))
    ]
    return struct(
        *assets,
        direct_price.alias("direct_price"),
        implied_price.alias("implied_price")
    )


def _orient_listings(prices: DataFrame) -> DataFrame:
    """Orient each listing away from its lower-degree asset, setting ``from_base`` if that asset is the base."""
    endpoints = (
        prices.select(*LISTING_KEY)
        .distinct()
        .withColumn("asset", explode(array(*PAIR_KEY)))
    )
    degrees = endpoints.groupBy("venue", "asset").agg(count("*").alias("degree"))
    min_degree_asset = F.min(struct("degree", "asset"))["asset"]
    from_base = (min_degree_asset == col("base")).alias("from_base")
    return (
        endpoints.join(degrees, ["venue", "asset"]).groupBy(*LISTING_KEY).agg(from_base)
    )
