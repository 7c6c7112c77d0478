"""Shared helpers for the graph algorithms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def key_by_neighbour(
    nodes: DataFrame, keys: Sequence[str], **columns: str
) -> DataFrame:
    """Select and alias columns of a node table, keyed for a join to edges on ``neighbour``."""
    aliased_cols = [col(source).alias(name) for name, source in columns.items()]
    return nodes.select(*keys, col("node").alias("neighbour"), *aliased_cols)


def own(name: str) -> Column:
    """Return an aggregate that takes the value from a node's self-loop, avoiding another join to the nodes."""
    return F.min(when(col("node") == col("neighbour"), col(name))).alias(name)
