"""Vector validation and numerically stable arithmetic shared by the embedding operators."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    col,
    greatest,
    hypot,
    lit,
    size,
    struct,
    when,
)


def usable_vectors(embeddings: DataFrame, dimension: int) -> DataFrame:
    """Select ``vec_id`` and ``vector``, which is null if ``embedding`` is invalid or has the wrong dimension."""
    is_valid = _is_usable("embedding") & (size("embedding") == dimension)
    return embeddings.select(
        col("vec_id").cast("long"), when(is_valid, col("embedding")).alias("vector")
    )


def common_dimension(embeddings: DataFrame) -> int:
    """Return the most common dimension of the valid embeddings (the largest on ties), or 1 if there are none."""
    dimension_counts = (
        embeddings.filter(_is_usable("embedding"))
        .groupBy(size("embedding").alias("length"))
        .count()
    )
    return (
        dimension_counts.agg(F.max(struct("count", "length"))["length"]).first()[0] or 1
    )


def _is_usable(vector: str) -> Column:
    """Check that a vector is non-null, non-zero and has no null or non-finite components.

    Spark orders NaN above infinity, so the upper bound also rejects NaN.
    """
    max_abs = greatest(array_max(vector), -array_min(vector))
    return (
        (size(array_compact(vector)) == size(vector))
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )


def norm(vector: str) -> Column:
    """Compute the L2 norm, even when the squared components would overflow or underflow a double."""
    return aggregate(vector, lit(0.0), lambda acc, component: hypot(acc, component))


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(float)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing sequentially so equal inputs give bit-identical results."""
    return np.cumsum(left * right, axis=1)[:, -1]
