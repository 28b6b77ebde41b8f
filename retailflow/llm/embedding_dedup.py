"""Embedding deduplication using random-hyperplane LSH (Charikar, 2002) and connected components.

A vector's key in each hash table encodes which side of several random hyperplanes it lies on.
Vectors that share a key are linked if their exact cosine similarity meets the threshold.

By the triangle inequality, vectors within half the threshold angle of the same center form a
clique. Its edge counts follow from its size, so a large group of near-duplicates takes linear time.
All other pairs in a bucket are compared by matrix multiplication over bounded-size tiles, which
emit only an edge count and one connecting edge per vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import FloatType

from retailflow.llm.buckets import (
    get_bucket_members,
    find_top_candidates,
    map_tiles,
    tile_seats,
)
from retailflow.operators.components import (
    label_connected_components,
    with_component_id,
)
from retailflow.operators.joins import lookup_join
from retailflow.operators.tasks import map_rows
from retailflow.sources.scratch import materialize

_MIN_BITS, _MAX_BITS, _TABLE_BITS = 4, 32, 14
_MIN_COLLISIONS = 2
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class HyperplaneLSH:
    """LSH with `tables` hash tables of `bits` hyperplanes each, seeded identically in all tasks."""

    tables: int
    bits: int
    seed: int = 0
    _normals: dict[int, np.ndarray] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def for_recall(
        cls,
        num_vectors: int,
        threshold: float,
        recall: float = 0.995,
        bucket_size: int = 256,
    ) -> HyperplaneLSH:
        """Choose the bit count for roughly `bucket_size` and the table count for `recall`.

        `recall` applies to pairs exactly at the threshold; more similar pairs have higher recall.
        """
        bits = min(max((num_vectors // bucket_size).bit_length(), _MIN_BITS), _MAX_BITS)
        collision_prob = min((1 - math.acos(threshold) / math.pi) ** bits, recall)
        return cls(math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)), bits)

    def keys(self, vector: np.ndarray) -> np.ndarray:
        """Return one key per table, ascending, packing the dimension, table index and sign bits."""
        if len(vector) not in self._normals:
            shape = (self.tables * self.bits, len(vector))
            self._normals[len(vector)] = np.random.default_rng(
                self.seed
            ).standard_normal(shape)
        signs = (self._normals[len(vector)] @ vector > 0).reshape(
            self.tables, self.bits
        )
        table_prefixes = (len(vector) << _TABLE_BITS) + np.arange(self.tables)
        return table_prefixes << _MAX_BITS | signs @ (1 << np.arange(self.bits))


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    planes: HyperplaneLSH | None = None,
    block_size: int = 1024,
) -> DataFrame:
    """Return `n_links`, `component_id` and `kept` for each row of `vec_id` and `embedding`.

    `n_links` counts the other vectors found with a double-precision cosine similarity of at least
    `threshold`. `component_id` is the lowest id in the connected component, and `kept` is true if
    that is the row's own id. Vectors that are null, empty or zero, or contain a null or non-finite
    value, are never linked, nor are vectors of different lengths. Rows with a duplicate `vec_id`
    count as one vector and share its result; a row with a null id is kept and has no component.
    Empty input gives empty output, and other columns are ignored. `block_size` limits the work per
    task and does not affect the result.
    """
    planes = planes or HyperplaneLSH.for_recall(embeddings.count(), threshold)
    is_float32 = isinstance(
        embeddings.schema["embedding"].dataType.elementType, FloatType
    )
    vector_ops = _VectorOps(np.float32 if is_float32 else np.float64, planes, threshold)

    non_null = embeddings.filter("vec_id IS NOT NULL AND embedding IS NOT NULL")
    deduplicated = non_null.groupBy("vec_id").agg(F.max("embedding"))
    vectors = materialize(
        map_rows(
            deduplicated,
            vector_ops.hashed,
            "id long, vector binary, buckets array<long>",
        )
    )
    members = get_bucket_members(vectors)
    vectors = vectors.drop("buckets")
    cliques = materialize(_assign_cliques(vectors, members, vector_ops))
    assignments = tile_seats(members, cliques, block_size)
    schema = "id long, links long, anchor long"
    inter_clique = materialize(
        map_tiles(assignments, vectors, vector_ops.links_across, schema)
    )

    clique_degrees = (
        cliques.groupBy("class")
        .agg((count("*") - 1).alias("links"))
        .filter("links > 0")
    )
    intra_clique = lookup_join(cliques, clique_degrees, "class", "inner").select(
        "id", "links"
    )
    links_by_id = intra_clique.union(inter_clique.select("id", "links")).groupBy(
        col("id").alias("vec_id")
    )
    link_counts = lookup_join(
        embeddings.select("vec_id"),
        links_by_id.agg(F.sum("links").alias("links")),
        "vec_id",
    )
    edges = cliques.select("id", "class").union(inter_clique.select("id", "anchor"))
    return with_component_id(link_counts, "vec_id", edges).select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        col("group_id").alias("component_id"),
        col("vec_id").eqNullSafe(col("group_id")).alias("kept"),
    )


def _assign_cliques(
    vectors: DataFrame, members: DataFrame, vector_ops: _VectorOps
) -> DataFrame:
    """Map each `id` to a `class`: the id of a nearby center, or its own id if none is found."""
    pairs = find_top_candidates(members, _MIN_COLLISIONS).join(vectors, "id")
    pairs = lookup_join(pairs, vectors.toDF("partner", "centre"), "partner", "inner")
    pairs = pairs.select("id", "partner", "vector", "centre")
    joined = vectors.join(
        map_rows(pairs, vector_ops.near_centres, "id long, centre long"), "id", "left"
    )
    return joined.select("id", coalesce("centre", "id").alias("class"))


@dataclass(frozen=True)
class _VectorOps:
    """Executor-side vector operations. Vectors are serialized as bytes in their input precision."""

    stored_as: type
    planes: HyperplaneLSH
    threshold: float

    def hashed(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for vec_id, values in rows:
            vector = np.array(values, self.stored_as)
            if np.isfinite(vector).all() and vector.any():
                packed = vector.tobytes()
                yield vec_id, packed, self.planes.keys(self._matrix([packed])[0])

    def near_centres(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        half_angle_cosine = math.sqrt((1 + self.threshold) / 2) + _FLOAT_TOLERANCE
        for vec_id, center_id, *packed in rows:
            pair = self._matrix(packed)
            if _cosine_similarities(pair[:1], pair[1:])[0, 0] >= half_angle_cosine:
                yield vec_id, center_id

    def links_across(self, tile: tuple, rows: list[tuple]) -> Iterator[tuple]:
        """Yield the id, edge count and component anchor of each vector with inter-clique edges."""
        bucket, first_block, second_block = tile
        in_second, ids, classes, packed = zip(*sorted(rows))
        classes = np.array(classes)
        matrix = self._matrix(packed)
        first_size = in_second.count(False)
        start = 0 if first_block == second_block else first_size
        src, dst = np.nonzero(
            _cosine_similarities(matrix[:first_size], matrix[start:]) >= self.threshold
        )
        dst += start
        is_inter_clique = (src < dst) & (classes[src] != classes[dst])
        src = src[is_inter_clique]
        dst = dst[is_inter_clique]

        # Count a pair only in the first hash table where it collides, to avoid double counting.
        keys = np.zeros((self.planes.tables, len(ids)), np.int64)
        for index in np.union1d(src, dst):
            keys[:, index] = self.planes.keys(matrix[index])
        for table_keys in keys:
            is_new = (table_keys[src] != table_keys[dst]) | (table_keys[src] >= bucket)
            src, dst = src[is_new], dst[is_new]

        component_labels = label_connected_components(len(ids), src, dst)
        degrees = np.bincount(np.concatenate([src, dst]))
        for index in np.flatnonzero(degrees):
            yield ids[index], int(degrees[index]), ids[component_labels[index]]

    def _matrix(self, packed) -> np.ndarray:
        """Decode vectors to float64, scaled by powers of two so their squares stay in range."""
        matrix = np.frombuffer(b"".join(packed), self.stored_as).reshape(
            len(packed), -1
        )
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        return np.ldexp(matrix.astype(np.float64), -exponents)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
