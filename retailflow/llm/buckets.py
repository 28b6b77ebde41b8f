"""Skew-tolerant pairwise comparison of items that share a hash bucket, without dropping pairs.

A very large bucket usually consists mostly of one group of near-duplicates. Each item is therefore
first compared with a single top candidate, which collapses such groups into classes in linear time.
Only cross-class pairs remain. They are distributed to tasks as tiles of two bounded-size blocks,
skipping tiles whose blocks both belong to the bucket's largest class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from retailflow.operators.joins import lookup_join
from retailflow.operators.tasks import map_rows
from retailflow.sources.scratch import materialize

# A tile is keyed by its bucket and two block indices. An assignment maps one item to one tile.
_TILE_KEY = ("bucket", "first", "second")
TILE_ASSIGNMENT_SCHEMA = (
    "bucket long, first long, second long, in_second boolean, id long, class long"
)


def get_bucket_members(items: DataFrame) -> DataFrame:
    """Explode `buckets` into `bucket`, `id` and `pivot` (lowest id), dropping singleton buckets."""
    exploded = items.select("id", explode("buckets").alias("bucket"))
    id_ranges = exploded.groupBy("bucket").agg(
        F.min("id").alias("pivot"), F.max("id").alias("last")
    )
    return materialize(
        lookup_join(
            exploded, id_ranges.filter("pivot < last").drop("last"), "bucket", "inner"
        )
    )


def find_top_candidates(members: DataFrame, min_collisions: int) -> DataFrame:
    """Return each `id` with its most frequent pivot as `partner`, subject to `min_collisions`."""
    collision_counts = members.filter("id != pivot").groupBy("id", "pivot").count()
    top_candidate = F.min(struct((-col("count")).alias("rank"), "pivot"))
    candidates = collision_counts.filter(col("count") >= min_collisions)
    return candidates.groupBy("id").agg(top_candidate["pivot"].alias("partner"))


def tile_seats(members: DataFrame, classes: DataFrame, block_size: int) -> DataFrame:
    """Assign items to tiles so that each cross-class pair is compared once per shared bucket.

    `classes` maps each `id` to its `class`, and the result follows `TILE_ASSIGNMENT_SCHEMA`. A
    single-block tile compares all its items with each other. A two-block tile compares the items
    of the first block with those flagged `in_second`.
    """
    labeled = materialize(
        members.select("bucket", "id").join(classes.select("id", "class"), "id")
    )
    is_main = col("is_split") & (col("class") == col("main_class"))
    main_block = col("other_blocks") + pmod(xxhash64("id"), col("main_blocks"))
    block = when(is_main, main_block).otherwise(pmod(xxhash64("id"), "other_blocks"))
    num_tiles = col("other_blocks") + when(is_main, 0).otherwise(col("main_blocks"))
    with_block_plan = lookup_join(
        labeled, _plan_bucket_blocks(labeled, block_size), "bucket", "inner"
    )
    return with_block_plan.withColumn(
        "met", explode(sequence(lit(0), num_tiles - 1))
    ).select(
        "bucket",
        least(block, "met").alias("first"),
        greatest(block, "met").alias("second"),
        (block > col("met")).alias("in_second"),
        "id",
        "class",
    )


def map_tiles(
    assignments: DataFrame,
    items: DataFrame,
    func: Callable[[tuple, list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each tile key and its rows (`in_second`, `id`, `class`, item columns)."""

    def process_partition(rows):
        for tile, tile_rows in groupby(rows, itemgetter(0, 1, 2)):
            yield from func(tile, [row[len(_TILE_KEY) :] for row in tile_rows])

    joined = assignments.join(items, "id").select(
        *assignments.columns, *items.drop("id").columns
    )
    return map_rows(
        joined.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY),
        process_partition,
        schema,
    )


def _plan_bucket_blocks(labeled: DataFrame, block_size: int) -> DataFrame:
    """Compute block counts for the largest class and the remainder of each multi-class bucket."""
    sizes = labeled.groupBy("bucket", "class").count().groupBy("bucket")
    sizes = sizes.agg(
        F.sum("count").alias("total"), F.max(struct("count", "class")).alias("main")
    )
    total_size = col("total")
    main_size = col("main.count")
    is_split = total_size > block_size
    return sizes.filter(total_size > main_size).select(
        "bucket",
        is_split.alias("is_split"),
        col("main.class").alias("main_class"),
        when(is_split, ceil(main_size / block_size)).otherwise(0).alias("main_blocks"),
        when(is_split, ceil((total_size - main_size) / block_size))
        .otherwise(1)
        .alias("other_blocks"),
    )
