"""Routes with the fewest hops to a root node."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, struct

from crossquote.operators.graphs.edges import key_by_neighbour
from crossquote.session import materialise_with_stats


def find_shortest_routes(
    edges: DataFrame, keys: Sequence[str], root: str, preference: Sequence[str]
) -> DataFrame:
    """Return one row per graph and ``node`` that can reach ``root``, with no depth limit.

    ``hops`` is the distance to the root. ``next_node`` is a neighbour one hop closer, with ties broken by the
    edge's ``preference`` columns in ascending order. ``value`` is the product of ``rate`` along the route.
    Runs a breadth-first search over all graphs at once with one join per hop, so materialise ``edges`` first.
    """
    roots = edges.filter(col("node") == root).select(*keys, "node").distinct()
    visited = frontier = materialise_with_stats(
        roots.withColumns(
            {"hops": lit(0), "next_node": lit(None).cast("string"), "value": lit(1.0)}
        )
    )
    next_hop = struct(
        (col("hops") + 1).alias("hops"),
        col("neighbour").alias("next_node"),
        (col("rate") * col("value")).alias("value"),
    )
    while not frontier.isEmpty():
        frontier = materialise_with_stats(
            edges.join(
                key_by_neighbour(frontier, keys, hops="hops", value="value"),
                [*keys, "neighbour"],
            )
            .groupBy(*keys, "node")
            .agg(min_by(next_hop, struct(*preference)).alias("step"))
            .join(visited, [*keys, "node"], "left_anti")
            .select(*keys, "node", "step.*")
        )
        visited = visited.unionByName(frontier)
    return visited
