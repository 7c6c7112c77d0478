"""Bounded-length simple paths and cycles that maximise the product of edge rates.

Enumerating all paths is too expensive at high-degree nodes, and keeping only each node's best path is
incorrect, because a prepended node may already be on it. Each node therefore keeps its best path plus enough
alternatives to cover any such conflict. The result is exact and every step is linear in the number of edges.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    col,
    concat,
    desc,
    inline,
    reverse,
    size,
    struct,
    when,
)

from crossquote.operators.graphs.edges import key_by_neighbour
from crossquote.operators.relational import top_per_group
from crossquote.session import materialise


def find_best_paths(edges: DataFrame, keys: Sequence[str], root: str) -> DataFrame:
    """Return the ``gain`` and ``route`` of the best path of up to four edges to ``root``, per graph and ``node``.

    ``direct_gain`` is the gain of the node's best direct edge to ``root``, or null if it has none.
    """
    edges = _get_best_edges(edges, keys)
    one_hop = _get_single_edge_paths(edges, keys, root)
    # Keep the top three: two more nodes will be prepended, and each can invalidate one path.
    two_hop = materialise(_get_top_paths(_extend_paths(edges, one_hop, keys), keys, 3))
    three_hop = materialise(
        _get_best_and_alternative_paths(
            materialise(_extend_paths(edges, two_hop, keys)), keys
        )
    )
    paths = reduce(
        DataFrame.unionByName,
        [one_hop, two_hop, three_hop, _extend_paths(edges, three_hop, keys)],
    )
    direct_gain = F.max(when(size("route") == 2, col("gain"))).alias("direct_gain")
    best_paths = paths.groupBy(*keys, "node").agg(
        _best_path_aggregate().alias("best"), direct_gain
    )
    return best_paths.select(*keys, "node", "best.*", "direct_gain")


def find_best_cycles(edges: DataFrame, keys: Sequence[str], root: str) -> DataFrame:
    """Return the ``gain`` and ``route`` of the best cycle through ``root``, per graph and number of ``legs`` (2 to 4).

    A cycle joins an outbound and a return path, each of one or two edges, at a shared node. Outbound paths
    are the return paths of the reversed graph. Either half can conflict with one of the other's top two.
    """
    edges = _get_best_edges(edges, keys)

    def find_half_cycles(directed_edges: DataFrame) -> DataFrame:
        one_hop = _get_single_edge_paths(directed_edges, keys, root)
        return one_hop.unionByName(
            _get_top_paths(_extend_paths(directed_edges, one_hop, keys), keys, 2)
        )

    reversed_edges = edges.withColumns(
        {"node": col("neighbour"), "neighbour": col("node")}
    )
    outbound_paths = find_half_cycles(reversed_edges).select(
        *keys, "node", col("gain").alias("gain_out"), _route_tail().alias("way_out")
    )
    cycles = (
        outbound_paths.join(find_half_cycles(edges), [*keys, "node"])
        .filter(size(array_intersect("way_out", "route")) == 1)
        .withColumns(
            {
                "gain": col("gain_out") * col("gain"),
                "route": concat(reverse("way_out"), "route"),
            }
        )
    )
    best_cycles = cycles.groupBy(*keys, (size("route") - 1).alias("legs")).agg(
        _best_path_aggregate().alias("best")
    )
    return best_cycles.select(*keys, "legs", "best.*")


def _best_path_aggregate(condition: Column | None = None) -> Column:
    path = struct("gain", "route")
    return F.max(path if condition is None else when(condition, path))


def _route_tail() -> Column:
    """Return a path's route without its first node."""
    return F.slice("route", 2, size("route"))


def _get_best_edges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    without_self_loops = edges.filter(col("node") != col("neighbour"))
    return materialise(
        without_self_loops.groupBy(*keys, "node", "neighbour").agg(
            F.max("rate").alias("rate")
        )
    )


def _get_single_edge_paths(
    edges: DataFrame, keys: Sequence[str], root: str
) -> DataFrame:
    route = array("node", "neighbour").alias("route")
    return edges.filter(col("neighbour") == root).select(
        *keys, "node", col("rate").alias("gain"), route
    )


def _extend_paths(edges: DataFrame, paths: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extend ``paths`` by prepending each incoming edge whose source node isn't already on the path."""
    gain = col("rate") * col("gain")
    route = concat(array("node"), "route")
    return (
        edges.join(
            key_by_neighbour(paths, keys, gain="gain", route="route"),
            [*keys, "neighbour"],
        )
        .filter(~array_contains("route", col("node")))
        .select(*keys, "node", gain.alias("gain"), route.alias("route"))
    )


def _get_top_paths(paths: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    return top_per_group(paths, [*keys, "node"], [desc("gain"), "route"], limit).drop(
        "place"
    )


def _get_best_and_alternative_paths(paths: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each node's best three-edge path, plus the best alternative avoiding each of its intermediate nodes."""
    node_key = [*keys, "node"]
    best_routes = paths.groupBy(*node_key).agg(
        _best_path_aggregate()["route"].alias("leader")
    )
    alternatives = [
        _best_path_aggregate(~array_contains("route", col("leader")[position]))
        for position in (1, 2)
    ]
    selected_paths = (
        paths.join(best_routes, node_key)
        .groupBy(*node_key)
        .agg(array(_best_path_aggregate(), *alternatives).alias("kept"))
    )
    return selected_paths.select(
        *node_key, inline(array_distinct(array_compact("kept")))
    )
