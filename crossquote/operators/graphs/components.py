"""Connected components."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from crossquote.operators.graphs.edges import key_by_neighbour, own
from crossquote.operators.relational import evaluate_once
from crossquote.session import materialise_with_stats


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per graph and ``node`` with its ``component``, labelled by the component's smallest node.

    Uses minimum-label propagation with hooking (a node passes a smaller label to its parent) and
    pointer jumping (it then takes its parent's label). These let a long chain converge in far fewer
    iterations than it has edges. ``edges`` is read in every iteration, so materialise it first.
    """
    component = col("component")
    min_label = col("offer")
    with_self_loops = edges.select(
        *keys, "node", explode(array("node", "neighbour")).alias("neighbour")
    )
    candidate_labels = with_self_loops
    while True:
        parents = candidate_labels.groupBy(*keys, "node").agg(
            F.min("neighbour").alias("neighbour")
        )
        # Re-key the labels to force a new shuffle; otherwise Spark can't split a large component's skewed join.
        parent_labels = evaluate_once(
            key_by_neighbour(parents, keys, component="neighbour"),
            neighbour=col("neighbour"),
        )
        grandparents = parents.join(parent_labels, [*keys, "neighbour"])
        labels = materialise_with_stats(
            with_self_loops.join(
                key_by_neighbour(grandparents, keys, component="component"),
                [*keys, "neighbour"],
            )
            .groupBy(*keys, "node")
            .agg(own("component"), F.min(component).alias("offer"))
        )
        if not labels.filter(min_label < component).count():
            return labels.drop("offer")
        candidate_labels = labels.select(
            *keys,
            explode(array("node", component)).alias("node"),
            min_label.alias("neighbour")
        )
