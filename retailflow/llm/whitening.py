"""PCA whitening: centre embeddings and scale their principal components to unit variance.

Spark aggregates the mean and then the covariance of the centred vectors. Each task emits one
partial matrix, so no vectors are shuffled. Inertia counts split the top of the spectrum into
intervals, and one task per interval computes its eigenpairs with FEAST. The data collected to the
driver is bounded by the square of the dimension, regardless of the number of vectors.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    desc,
    lit,
    posexplode,
    size,
    when,
)

from retailflow.llm import feast
from retailflow.operators.tasks import limit_arrow_batch_size, map_batches, map_rows
from retailflow.sources.scratch import materialize


@dataclass(frozen=True)
class WhiteningModel:
    """A model fitted on `count` vectors. `components` has unit-norm rows, by descending variance."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-empty and has no null, NaN or infinite elements."""
    values = vector.cast("array<double>")
    infinity = float("inf")
    # A null element makes the NaN check null, which is coalesced to false below.
    has_no_nan = ~array_contains(values, float("nan"))
    is_bounded = (array_min(values) > -infinity) & (array_max(values) < infinity)
    return coalesce(has_no_nan & is_bounded, lit(False))


def compute_moments(
    df: DataFrame, column: str = "embedding", max_dimensions: int = 4096
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and population covariance of the finite vectors.

    Only vectors of the most common dimension are used, with ties going to the larger dimension.
    Raises ValueError if it exceeds `max_dimensions`. The input is scanned twice: once for the
    dimension and mean, and once for the centred products.
    """
    vectors = df.select(df[column].alias("vector")).filter(is_finite(col("vector")))
    count, dim, vector_sum = _find_most_common_dimension(vectors, max_dimensions)
    if dim > max_dimensions:
        raise ValueError(
            f"The vectors have {dim} dimensions, more than {max_dimensions}"
        )
    if not count:
        return 0, np.zeros(0), np.zeros((0, 0))
    vectors = vectors.filter(size("vector") == dim)
    mean = vector_sum / count

    def compute_centred_sums(block: np.ndarray) -> np.ndarray:
        centred = block - mean
        return np.vstack([centred.sum(axis=0), centred.T @ centred])

    # The first row corrects for rounding error in the mean (Chan, Golub and LeVeque, 1983).
    moments = (
        _sum_over_blocks(vectors, compute_centred_sums).reshape(dim + 1, dim) / count
    )
    return count, mean + moments[0], moments[1:] - np.outer(moments[0], moments[0])


def fit_whitening(
    embeddings: DataFrame, num_components: int | None = None, max_dimensions: int = 4096
) -> WhiteningModel:
    """Fit a whitening model on `embedding`, keeping the top `num_components` (all by default).

    Vectors are skipped if they are null, empty, not of the most common dimension, or contain a null
    or non-finite element. Duplicate rows are all counted, and other columns are ignored. Tied
    variances yield an arbitrary orthonormal basis of their eigenspace. Zero-variance directions
    cannot be whitened and are dropped, so an empty table or identical vectors yield no components.
    """
    count, mean, covariance = compute_moments(embeddings, "embedding", max_dimensions)
    trace = float(np.trace(covariance))
    if not np.isfinite(trace):
        raise ValueError("The covariance of the vectors overflows double precision")
    k = len(mean) if num_components is None else num_components
    eigenpairs = (
        _compute_top_eigenpairs(embeddings.sparkSession, covariance / trace, k)
        if trace > 0
        else []
    )
    components = np.array([vector for _, vector in eigenpairs]).reshape(
        len(eigenpairs), len(mean)
    )
    return WhiteningModel(
        count,
        mean,
        components,
        trace * np.array([ratio for ratio, _ in eigenpairs]),
        trace,
    )


def with_whitened(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add `whitened`: the centred `embedding` projected onto the components, at unit variance.

    The result is null for vectors that `fit_whitening` would skip, and overwrites any existing
    `whitened` column. Rows are transformed independently, and all other columns pass through.
    """
    limit_arrow_batch_size(embeddings.sparkSession)
    mean = model.mean
    projection = model.components.T / np.sqrt(model.variances)

    def project(vectors):
        is_null = vectors.is_null().to_numpy(zero_copy_only=False)
        values = (_matrix(vectors.drop_null(), len(mean)) - mean) @ projection
        offsets = np.append(0, np.cumsum(~is_null) * projection.shape[1]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, values.ravel(), mask=pa.array(is_null))

    vector = embeddings["embedding"]
    valid_vector = when(is_finite(vector) & (size(vector) == len(mean)), vector)
    return embeddings.withColumn(
        "whitened", arrow_udf(project, "array<double>")(valid_vector)
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the max absolute error of the `whitened` covariance from the identity, or 0 if empty."""
    # Materialize so that the projection is not recomputed by every filter and pass.
    _, _, covariance = compute_moments(
        materialize(whitened.select("whitened")), "whitened"
    )
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))


def _matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), dim)


def _find_most_common_dimension(
    vectors: DataFrame, max_dimensions: int
) -> tuple[int, int, np.ndarray]:
    """Return (count, dimension, vector sum) for the most common dimension.

    The sum is not computed if the dimension exceeds `max_dimensions`.
    """

    def compute_partial_sums(batches):
        counts, sums = Counter(), defaultdict(float)
        for batch in batches:
            lengths = batch[0].value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                matching_vectors = batch[0].filter(lengths == length)
                counts[length] += len(matching_vectors)
                if length <= max_dimensions:
                    sums[length] += _matrix(matching_vectors, length).sum(axis=0)
        return (
            (length, count, sums.get(length, [0.0])) for length, count in counts.items()
        )

    partial_sums = map_batches(
        vectors, compute_partial_sums, "length int, count long, sums array<double>"
    )
    elements = partial_sums.select("length", "count", posexplode("sums")).groupBy(
        "length", "pos"
    )
    elements = elements.agg(F.sum("count").alias("rows"), F.sum("col").alias("total"))
    top_rows = elements.orderBy(desc("rows"), desc("length"), "pos").take(
        max_dimensions
    )
    count, dim = (top_rows[0].rows, top_rows[0].length) if top_rows else (0, 0)
    return count, dim, np.array([row.total for row in top_rows[:dim]])


def _sum_over_blocks(
    vectors: DataFrame, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `block_fn` to each block of vectors and return the flattened element-wise sum."""

    def compute_partial_sum(batches):
        terms = (block_fn(_matrix(batch[0], -1)) for batch in batches if len(batch))
        if (first_term := next(terms, None)) is not None:
            yield (sum(terms, first_term).ravel(),)

    elements = map_batches(vectors, compute_partial_sum, "sums array<double>").select(
        posexplode("sums")
    )
    table = elements.groupBy("pos").agg(F.sum("col")).toArrow()
    return table.sort_by("pos")[1].to_numpy()


def _compute_top_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, k: int
) -> list[tuple]:
    """Return the top `k` eigenpairs, with each vector's largest-magnitude element made positive."""
    matrix = (matrix + matrix.T) / 2
    intervals = list(feast.find_top_intervals(matrix, k))
    broadcast_matrix = spark.sparkContext.broadcast(matrix)

    def solve_intervals(rows):
        for (interval_id,) in rows:
            values, vectors = feast.compute_eigenpairs(
                broadcast_matrix.value, intervals[interval_id]
            )
            for value, vector in zip(values, vectors.T):
                yield value, vector * np.sign(vector[np.abs(vector).argmax()])

    interval_ids = spark.range(0, len(intervals), 1, max(len(intervals), 1))
    eigenpairs = map_rows(
        interval_ids, solve_intervals, "value double, vector array<double>"
    ).toArrow()
    broadcast_matrix.destroy()
    values = eigenpairs[0].to_numpy()
    vectors = _matrix(eigenpairs[1].combine_chunks(), len(matrix))
    return [(values[i], vectors[i]) for i in np.argsort(-values, kind="stable")[:k]]
