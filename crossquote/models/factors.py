"""Distributed principal component analysis (PCA) of minute returns across assets.

Returns are kept as a sparse minute-by-asset table, and the covariance matrix is never materialised.
Instead, a tall-and-skinny basis, stored as one short array per asset, is iterated to convergence using
LOBPCG (Knyazev's locally optimal block conjugate gradient method). Only the inner products of the basis
columns are collected to the driver, and their number is independent of the data size.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    count,
    from_json,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from crossquote.functions.numbers import clip, has_multiple_values
from crossquote.functions.times import MINUTE, window_number
from crossquote.operators.prices import compute_log_returns
from crossquote.session import materialise_with_stats

_SCHEMA = "factor_no int, base string, variance_share double, loading double"
_OVERSAMPLING_VECTORS = 7
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 500

# Eigenvalues of the normalised Gram matrix up to this threshold are treated as rounding noise.
_RANK_TOLERANCE = 1e-9


def compute_factor_loadings(
    asset_prices: DataFrame,
    num_factors: int = 3,
    min_returns: int = 5,
    return_limit: float = 0.02,
) -> DataFrame:
    """Compute each base's ``loading`` on the top principal components of clipped returns; missing returns count as zero.

    ``asset_prices`` must have one price per minute and ``base``. Each component's largest-magnitude loading is positive.
    """
    minute = window_number("window_start", MINUTE)
    clipped = clip(col("log_return"), return_limit)
    returns = compute_log_returns(asset_prices, ["base"]).select(
        "base", minute.alias("minute"), clipped.alias("value")
    )
    returns = materialise_with_stats(returns)
    value = col("value")
    aggregates = {
        "count": count("*"),
        "sum": F.sum(value),
        "squares": F.sum(value * value),
        "varies": has_multiple_values(value),
    }
    asset_stats = returns.groupBy("base").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    asset_stats = materialise_with_stats(
        asset_stats.filter(col("count") >= min_returns)
    )

    num_minutes = (
        returns.join(asset_stats, "base", "left_semi")
        .select("minute")
        .distinct()
        .count()
    )
    has_variance = col("varies") | ((col("count") < num_minutes) & (col("squares") > 0))
    total_sum_squares = (
        asset_stats.filter(has_variance)
        .agg(F.sum(col("squares") - col("sum") ** 2 / num_minutes))
        .first()[0]
    )
    if not total_sum_squares:
        return asset_prices.sparkSession.createDataFrame([], _SCHEMA)

    eigenvalues, eigenvectors = _compute_leading_eigenpairs(
        returns, asset_stats, num_minutes, num_factors
    )
    loadings = eigenvectors.select(
        "base", posexplode("vector").alias("factor", "loading")
    )
    largest_loadings = loadings.groupBy("factor").agg(
        max_by("loading", struct(F.abs("loading"), "base"))
    )
    signs = np.sign([loading for _, loading in sorted(largest_loadings.collect())])
    return loadings.select(
        (col("factor") + 1).alias("factor_no"),
        "base",
        lit(eigenvalues / total_sum_squares)[col("factor")].alias("variance_share"),
        (lit(signs)[col("factor")] * col("loading")).alias("loading"),
    )


def _weighted_sum(weight_column: str, vector_column: str, width: int) -> Column:
    """Return the element-wise weighted sum aggregate of an array column of length ``width``."""
    return F.expr(
        f"array({', '.join(f'sum({weight_column} * {vector_column}[{i}])' for i in range(width))})"
    )


def _vector_matrix_product(vector_column: str, matrix: np.ndarray) -> Column:
    columns = from_json(lit(json.dumps(matrix.T.tolist())), "array<array<double>>")
    return transform(
        columns,
        lambda column: aggregate(
            zip_with(vector_column, column, lambda a, b: a * b),
            lit(0.0),
            lambda acc, x: acc + x,
        ),
    )


def _with_image(basis: DataFrame, returns: DataFrame, width: int) -> DataFrame:
    """Build a ``row`` array per base from the basis V, its image X^T X V for returns X, and the sum of returns."""
    scores = (
        returns.join(basis, "base")
        .groupBy("minute")
        .agg(_weighted_sum("value", "vector", width).alias("score"))
    )
    images = (
        returns.join(scores, "minute")
        .groupBy("base")
        .agg(_weighted_sum("value", "score", width).alias("image"))
    )
    return basis.join(images, "base").select(
        "base", "sum", concat("vector", "image", array("sum")).alias("row")
    )


def _compute_gram_matrix(df: DataFrame, width: int) -> np.ndarray:
    entries = df.select("row", posexplode("row").alias("place", "entry"))
    inner_products = entries.groupBy("place").agg(_weighted_sum("entry", "row", width))
    return np.array([row for _, row in sorted(inner_products.collect())])


def _orthonormalising_transform(gram: np.ndarray) -> np.ndarray:
    """Return the matrix that maps vectors with Gram matrix ``gram`` to an orthonormal basis of their span."""
    norms = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(norms, norms))
    is_significant = eigenvalues > _RANK_TOLERANCE
    return (
        eigenvectors[:, is_significant]
        / np.sqrt(eigenvalues[is_significant])
        / norms[:, None]
    )


def _compute_leading_eigenpairs(
    returns: DataFrame, asset_stats: DataFrame, num_minutes: int, k: int
) -> tuple[np.ndarray, DataFrame]:
    """Return the top ``k`` eigenvalues of the centred scatter matrix and their eigenvectors, with one row per base."""
    width = block_size = k + _OVERSAMPLING_VECTORS
    random_vector = transform(
        sequence(lit(1), lit(width)), lambda i: xxhash64("base", i) / 2.0**63
    )
    basis = asset_stats.select("base", "sum", random_vector.alias("vector"))
    for _ in range(_MAX_ITERATIONS):
        augmented = materialise_with_stats(_with_image(basis, returns, width))
        gram = _compute_gram_matrix(augmented, 2 * width + 1)

        # From here on, vectors over all assets are represented as linear combinations of the columns of ``row``.
        basis_coeffs = np.eye(2 * width + 1, width)
        centred_image = np.vstack(
            [np.zeros((width, width)), np.eye(width), -gram[-1, :width] / num_minutes]
        )
        ortho_transform = _orthonormalising_transform(gram[:width, :width])
        eigenvalues, rotation = np.linalg.eigh(
            ortho_transform.T @ basis_coeffs.T @ gram @ centred_image @ ortho_transform
        )
        eigenvalues = eigenvalues[::-1][:block_size]
        rotation = ortho_transform @ rotation[:, ::-1][:, :block_size]
        ritz_vectors = basis_coeffs @ rotation
        residuals = centred_image @ rotation - ritz_vectors * eigenvalues

        squared_errors = (residuals * (gram @ residuals)).sum(axis=0)[:k]
        if (
            squared_errors
            <= (_TOLERANCE * np.maximum(eigenvalues[:k], 0.01 * eigenvalues[0])) ** 2
        ).all():
            eigenvectors = augmented.select(
                "base",
                _vector_matrix_product("row", ritz_vectors[:, :k]).alias("vector"),
            )
            return np.maximum(eigenvalues[:k], 0.0), eigenvectors
        search_directions = (
            basis_coeffs[:, len(eigenvalues) :] @ rotation[len(eigenvalues) :]
        )
        next_coeffs = np.hstack([ritz_vectors, residuals, search_directions])
        basis = augmented.select(
            "base", "sum", _vector_matrix_product("row", next_coeffs).alias("vector")
        )
        width = next_coeffs.shape[1]
    raise ArithmeticError(f"No convergence in {_MAX_ITERATIONS} iterations.")
