"""DataFrame helpers shared by several corpus operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

# Session config key for the maximum row count at which a key table is broadcast.
BROADCAST_ROWS_SETTING = "spark.retailflow.maxBroadcastKeys"
_DEFAULT_MAX_BROADCAST_ROWS = 500_000
_RANK_BUCKETS = 4096


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width rows if its row count is small.

    Broadcasting avoids shuffling the texts it is joined with. Larger tables use a shuffle join.
    """
    max_rows = int(
        keys.sparkSession.conf.get(
            BROADCAST_ROWS_SETTING, str(_DEFAULT_MAX_BROADCAST_ROWS)
        )
    )
    return broadcast(keys) if keys.count() <= max_rows else keys


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer does not inline it downstream."""
    return explode(array(expr))


def row_key(docs: DataFrame, id_column: str = "doc_id") -> Column:
    """Build a document join key that also works for null or duplicate ids."""
    return struct(
        docs[id_column].alias("id"), xxhash64(docs["text"]).alias("text_hash")
    )


def exclude_keys(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join documents by `row_key` against the `key` column of a materialized table."""
    excluded_keys = broadcast_if_small(excluded_keys.select("key"))
    return docs.join(excluded_keys, row_key(docs) == excluded_keys["key"], "left_anti")


def sample_training_rows(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample up to `limit` rows by a hash of `key`, or return all rows if within the limit."""
    count = df.count()
    if count <= limit:
        return df
    hash_bucket = pmod(xxhash64(key), lit(count))
    return df.filter(hash_bucket < limit).orderBy(hash_bucket, key).limit(limit)


def with_rank(
    df: DataFrame, group_column: str, id_column: str, rank_column: str
) -> DataFrame:
    """Add a consecutive 0-based rank within each group, in a deterministic pseudorandom order.

    Each group is bucketed by a hash of `id_column`. Buckets are ranked independently and offset by
    the row count of the preceding buckets, so no task holds a whole group. `df` is scanned twice.
    """
    bucket_keys = [group_column, "_cell"]
    bucketed = df.withColumn("_cell", pmod(xxhash64(id_column), lit(_RANK_BUCKETS)))
    offset = F.sum("count").over(
        Window.partitionBy(group_column).orderBy("_cell")
    ) - col("count")
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, offset.alias("_start"))
    )
    local_rank = (
        row_number().over(Window.partitionBy(*bucket_keys).orderBy(id_column)) - 1
    )
    ranked = bucketed.join(offsets, bucket_keys).withColumn(
        rank_column, col("_start") + local_rank
    )
    return ranked.drop("_cell", "_start")


def unpacked(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the `row` struct and append `new_columns`, replacing any columns of the same name.

    Operators nest the input columns in that struct to avoid collisions with intermediate columns.
    """
    passthrough = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    computed = df.withColumn(
        "added", struct(*(c.alias(name) for name, c in new_columns.items()))
    )
    return computed.select(
        *(computed["row"][name].alias(name) for name in passthrough), "added.*"
    )
