"""A solver for sparse symmetric positive definite systems, and two graph problems that reduce to them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnan, lit, stack, when

from crossquote.operators.graphs.components import connected_components
from crossquote.operators.graphs.edges import own
from crossquote.session import materialise_with_stats

_TOLERANCE = 1e-11
_MAX_ITERATIONS = 100_000


def solve_linear_systems(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one ``solution`` per system and ``node``.

    Each node's entries form one equation: the sum of ``coefficient`` times the solution at
    ``neighbour`` equals the sum of ``constant``.

    All systems are solved together by Jacobi-preconditioned conjugate gradients. The next error is
    expanded into sums available before the step, so each iteration needs one reduction and one
    matrix-vector product. Converged systems use a step size of zero.
    """
    residual, direction, product, diagonal = map(
        col, ("residual", "direction", "product", "diagonal")
    )
    error = col("error")
    step = col("step")
    unconverged = col("unsettled")
    entry_aggs = [F.sum(name).alias(name) for name in ("coefficient", "constant")]
    entries = materialise_with_stats(
        entries.groupBy(*keys, "node", "neighbour").agg(*entry_aggs)
    )
    state = (
        entries.groupBy(*keys, "node")
        .agg(own("coefficient").alias("diagonal"), F.sum("constant").alias("residual"))
        .withColumns(
            {"target": residual, "solution": lit(0.0), "direction": residual / diagonal}
        )
        .withColumn("unsettled", lit(True))
    )

    # Build the expressions once and reuse them in every iteration.
    matvec_aggs = [
        *map(own, state.columns[len(keys) + 1 :]),
        F.sum(col("coefficient") * direction).alias("product"),
    ]
    inner_products = [
        F.sum(residual * residual / diagonal).alias("error"),
        F.sum(col("target") ** 2 / diagonal).alias("first_error"),
        F.sum(direction * product).alias("curvature"),
        F.sum(residual * product / diagonal).alias("overlap"),
        F.sum(product * product / diagonal).alias("reach"),
    ]
    exceeds_tolerance = (error > col("first_error") * _TOLERANCE**2) & ~isnan(error)
    step_cols = {
        "unsettled": exceeds_tolerance,
        "step": when(exceeds_tolerance, error / col("curvature")).otherwise(0.0),
    }
    next_residual = residual - step * product
    next_error = error - 2 * step * col("overlap") + step * step * col("reach")
    momentum = when(unconverged, greatest(next_error / error, lit(0.0))).otherwise(0.0)
    state_updates = {
        "solution": col("solution") + step * direction,
        "residual": next_residual,
        "direction": next_residual / diagonal + momentum * direction,
    }

    for _ in range(_MAX_ITERATIONS):
        joined_df = entries.join(
            state.withColumnRenamed("node", "neighbour"), [*keys, "neighbour"]
        )
        state = materialise_with_stats(
            joined_df.groupBy(*keys, "node").agg(*matvec_aggs)
        )
        if state.filter(unconverged).isEmpty():
            return state.select(*keys, "node", "solution")
        step_sizes = state.groupBy(*keys).agg(*inner_products).withColumns(step_cols)
        state = (
            state.drop("unsettled")
            .join(step_sizes, list(keys))
            .withColumns(state_updates)
        )
    raise ArithmeticError(f"No convergence in {_MAX_ITERATIONS} iterations.")


def page_rank(edges: DataFrame, keys: Sequence[str], damping: float) -> DataFrame:
    """Compute each node's converged PageRank ``score`` and ``degree`` from distinct undirected edges with a ``weight``.

    With each node's total weight in D and the weights in W, the scores are D y for the solution of
    (D - damping W) y = (1 - damping) / n. Solving that takes far fewer steps than power iteration.
    ``edges`` is read more than once, so materialise it first.
    """
    nodes = edges.groupBy(*keys, "node").agg(
        F.sum("weight").alias("strength"), count("*").alias("degree")
    )
    graph_sizes = nodes.groupBy(*keys).agg(count("*").alias("size"))
    diagonal = nodes.withColumns(
        {"neighbour": col("node"), "coefficient": col("strength"), "constant": lit(1.0)}
    )
    off_diagonal = edges.withColumns(
        {"coefficient": -damping * col("weight"), "constant": lit(0.0)}
    )
    solutions = solve_linear_systems(
        diagonal.unionByName(off_diagonal, allowMissingColumns=True), keys
    )
    score = col("strength") * col("solution") * (1 - damping) / col("size")
    joined_df = solutions.join(nodes, [*keys, "node"]).join(graph_sizes, list(keys))
    return joined_df.select(*keys, "node", score.alias("score"), "degree")


def fit_levels(edges: DataFrame, keys: Sequence[str], root: str) -> DataFrame:
    """Fit the ``level`` of each node connected to ``root``, whose level is fixed at zero.

    Each undirected edge holds an observed ``difference``: its node's level minus its neighbour's.
    The levels are the least-squares fit to those observations, weighted by ``weight``.
    ``edges`` is read more than once, so materialise it first.
    """
    components = connected_components(edges, keys)
    roots = components.filter(col("node") == root)
    unknowns = components.filter(col("node") != root).join(
        roots.drop("node"), [*keys, "component"], "left_semi"
    )
    weight = col("weight").cast("double")
    terms = stack(
        lit(2),
        "node",
        weight,
        weight * col("difference"),
        "neighbour",
        -weight,
        lit(0.0),
    )
    entries = (
        edges.join(unknowns, [*keys, "node"], "left_semi")
        .select(*keys, "node", terms.alias("neighbour", "coefficient", "constant"))
        .filter(col("neighbour") != root)
    )
    levels = solve_linear_systems(entries, keys).withColumnRenamed("solution", "level")
    return levels.unionByName(roots.select(*keys, "node", lit(0.0).alias("level")))
