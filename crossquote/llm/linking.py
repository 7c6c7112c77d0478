"""Cluster similar nodes within groups, without materialising all pairs or sending a whole group to one task.

Nodes are compared within tiles of bounded size, and only if they are not already connected. Each
tile emits one edge per node. A pair is skipped only if its edge would not change the components.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from crossquote.llm.arrays import get_list_offsets, build_list_array
from crossquote.llm.batches import compute_columns_in_slices
from crossquote.llm.groups import salted_join, aggregate_with_salts
from crossquote.operators.graphs.components import connected_components
from crossquote.session import materialise, materialise_with_stats

# Takes a tile's payloads and returns a predicate that flags which candidates are similar to a given member.
Comparison = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_BYTES_PER_MEMBER = 256


def merge_labels(
    labels: np.ndarray, is_similar: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Assign each member the minimum label in its component, connecting members that share a label or are similar."""
    merged = labels.copy()
    unvisited = np.arange(len(labels))
    while len(unvisited) > 1:
        component = [unvisited[0]]
        unvisited = unvisited[1:]
        for member in component:
            is_connected = labels[unvisited] == labels[member]
            is_connected[~is_connected] = is_similar(member, unvisited[~is_connected])
            component.extend(unvisited[is_connected])
            unvisited = unvisited[~is_connected]
            if not len(unvisited):
                break
        merged[component] = labels[component].min()
    return merged


def _compare_in_tiles(
    members: DataFrame, tiles: Column, payloads: DataFrame, comparison: Comparison
) -> DataFrame:
    """Replicate each member to its ``tiles`` and return one row per member and tile with the merged ``label``."""

    def relabel(tile_members: pa.ListArray) -> list[pa.Array]:
        offsets, (labels, payload) = (
            get_list_offsets(tile_members),
            tile_members.flatten().flatten(),
        )
        labels = labels.to_numpy()
        merged = [
            merge_labels(labels[start:end], comparison(payload[start:end]))
            for start, end in pairwise(offsets)
        ]
        return [build_list_array(np.concatenate(merged), offsets)]

    group_cols = ["group", "anchor", "blocks"]
    tiled = (
        members.join(payloads, "node")
        .withColumn("tile", explode(tiles))
        .groupBy(*group_cols, "tile")
        .agg(collect_list(struct("node", "size", "label", "payload")).alias("members"))
        .withColumns({"node": col("members.node"), "size": col("members.size")})
    )
    tile_members = arrays_zip("members.label", "members.payload")
    relabelled = compute_columns_in_slices(
        tiled,
        [tile_members],
        relabel,
        "label array<long>",
        [*group_cols, "node", "size"],
    )
    return relabelled.select(*group_cols, inline(arrays_zip("node", "size", "label")))


def cluster_similar_nodes(
    members: DataFrame, payloads: DataFrame, comparison: Comparison, block_bytes: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is similar to another node in one of its groups.

    ``members`` has ``group``, ``node`` and payload ``size`` columns; ``payloads`` has one ``payload``
    per ``node``. Each group is split into blocks of about ``block_bytes``, and its minimum node, the
    anchor, is replicated to every block. This resolves a group of duplicates of any size in linear time.
    Members not connected to the anchor within their block are then compared against every other block.
    """

    def block_count(condition: Column) -> Column:
        total_bytes = F.sum(when(condition, col("size") + _BYTES_PER_MEMBER))
        return least(ceil(total_bytes / block_bytes), count_if(condition))

    def hash_to_block(num_blocks_col: str) -> Column:
        return pmod(xxhash64("node"), num_blocks_col)

    node = col("node")
    anchor = col("anchor")
    num_blocks = col("blocks")
    aggregates = (
        F.min(node).alias("anchor"),
        block_count(lit(True)).alias("blocks"),
        count("*").alias("count"),
    )
    groups = (
        aggregate_with_salts(members, ["group"], *aggregates, spread_by="node")
        .filter(col("count") > 1)
        .drop("count")
    )
    candidates = salted_join(members, groups, ["group"], spread_by="node").withColumn(
        "label", node
    )
    assigned_blocks = when(node == anchor, sequence(lit(0), num_blocks - 1)).otherwise(
        array(hash_to_block("blocks"))
    )
    labelled = materialise(
        _compare_in_tiles(candidates, assigned_blocks, payloads, comparison)
    )

    multi_block = labelled.filter(num_blocks > 1)
    is_unanchored = col("label") != anchor
    if not multi_block.filter(is_unanchored).isEmpty():
        multi_block = multi_block.distinct()
        block = col("block")
        unanchored_blocks = col("stray_blocks")
        aggregates = block_count(is_unanchored).alias("stray_blocks"), block_count(
            ~is_unanchored
        ).alias("core_blocks")
        groups = aggregate_with_salts(
            multi_block, ["group"], *aggregates, spread_by="node"
        ).filter(unanchored_blocks > 0)
        unresolved = salted_join(
            multi_block, groups, ["group"], spread_by="node"
        ).withColumn(
            "block",
            when(is_unanchored, hash_to_block("stray_blocks")).otherwise(
                unanchored_blocks + hash_to_block("core_blocks")
            ),
        )
        candidate_blocks = sequence(
            lit(0),
            unanchored_blocks
            + when(is_unanchored, col("core_blocks")).otherwise(0)
            - 1,
        )
        block_pairs = transform(
            array_remove(candidate_blocks, block),
            lambda other: sort_array(array(block, other)),
        )
        labelled = labelled.unionByName(
            _compare_in_tiles(unresolved, block_pairs, payloads, comparison)
        )

    return _resolve_components(labelled.filter(node != col("label")))


def _resolve_components(links: DataFrame) -> DataFrame:
    """Connect labels that share a node, then assign each node the component of its minimum label.

    Most nodes are never used as labels, so the label graph is small and large clusters do not create high-degree nodes.
    """
    endpoints = links.select(explode(array("node", "label")).alias("node"), "label")
    nodes = materialise(
        endpoints.groupBy("node").agg(
            F.min("label").alias("least"), collect_set("label").alias("labels")
        )
    )
    label_pairs = (
        nodes.select("least", explode("labels").alias("label"))
        .filter("label != least")
        .distinct()
    )
    edges = label_pairs.select(
        stack(lit(2), "least", "label", "label", "least").alias("node", "neighbour")
    )
    components = connected_components(
        materialise_with_stats(edges), keys=[]
    ).withColumnRenamed("node", "least")
    labels = aggregate_with_salts(nodes, ["least"], spread_by="node").join(
        components, "least", "left"
    )
    return salted_join(nodes, labels, ["least"], spread_by="node").select(
        "node", coalesce("component", "least").alias("component")
    )
