"""Connected components of an undirected graph.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never grows, each iteration roughly
halves path lengths, and no step collects a node's neighbours, so it scales to both long paths and
very large components. Each task first contracts its own edges locally to save iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from retailflow.operators.joins import lookup_join
from retailflow.operators.tasks import map_batches
from retailflow.sources.scratch import repeat_until

_MAX_EDGES_PER_BATCH = 1_000_000


def with_component_id(df: DataFrame, key: str, edge_list: DataFrame) -> DataFrame:
    """Add `group_id`: the lowest id reachable from each row's `key` in the two-column `edge_list`."""
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    # Sort for determinism, so that a retried task emits the same edges as the lost attempt.
    edges = edges.filter("high > low").distinct().sortWithinPartitions("low", "high")
    edges = map_batches(
        edges, _contract_local_components, "high long, low long"
    ).distinct()
    edges = repeat_until(
        edges, lambda current: _small_star(_large_star(current)), _is_star_forest
    )
    roots = edges.select(col("high").alias(key), col("low").alias("group_id"))
    return df.join(roots, key, "left").withColumn("group_id", coalesce("group_id", key))


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node below `num_nodes` with the lowest node reachable over the `src`-`dst` edges."""
    labels = np.arange(num_nodes)
    while ((src_labels := labels[src]) != (dst_labels := labels[dst])).any():
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while (labels != (parent_labels := labels[labels])).any():
            labels = parent_labels
    return labels


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int]]:
    for first_batch in batches:
        buffered = [first_batch]
        while (
            sum(map(len, buffered)) < _MAX_EDGES_PER_BATCH
            and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
        endpoints = np.array(
            [column.to_numpy() for column in pa.Table.from_batches(buffered).columns]
        )
        ids, indices = np.unique(endpoints, return_inverse=True)
        roots = ids[
            label_connected_components(len(ids), *indices.reshape(endpoints.shape))
        ]
        yield from zip(ids[ids > roots].tolist(), roots[ids > roots].tolist())


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, _find_min_neighbours(edges), "high", "inner")
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (id, is_high)")
    node_status = endpoints.groupBy("id").agg(
        expr("bool_or(is_high) AND count(*) > 1").alias("open")
    )
    return node_status.filter("open").isEmpty()
