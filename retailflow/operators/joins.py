"""Join and per-key deduplication helpers that stay parallel under key skew.

When a result has one row per key, the jobs aggregate before joining. These helpers cover the
other case, in which every row of the large side must be preserved.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
    xxhash64,
)

from retailflow.sources.scratch import materialize

# Session config for the size in bytes up to which a full scan is cheaper than pruning.
UNPRUNED_BYTES_SETTING = "spark.retailflow.maxUnprunedBytes"
_DEFAULT_MAX_UNPRUNED_BYTES = 64 * 2**20
# Long IN lists take seconds to plan, so the limit grows with table size: one key per _BYTES_PER_KEY.
_LISTED_KEYS = 6_000
_MAX_LISTED_KEYS = 20_000
_BYTES_PER_KEY = 2**20
_KEYS_PER_IN_LIST = 128
_RANGE_BITS = 12
_MAX_STRETCHES = 10_000
_MAX_RANGES = 64
_BYTES_PER_TASK = 4 * 2**20
_MAX_TASKS = 2**15
_UNKNOWN_BYTES = 2**50

_MAX_PARTITIONS = 2**31 - 1


def _clear_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner, keeping the partitions without a shuffle."""
    return df.coalesce(_MAX_PARTITIONS)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a many-to-one join in which adaptive query execution can split skewed partitions.

    Spark does not split a skewed partition if the join shares its shuffle with an upstream or
    downstream aggregate or join, so the join is isolated from both. There is no broadcast hint:
    Spark broadcasts `lookup_df` only if its measured size is under the threshold.
    """
    joined = df.join(_clear_partitioning(lookup_df), on, how)
    return _clear_partitioning(joined)


def flag_key_exists(
    df: DataFrame, parent: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add `flag_column`, indicating whether `key` exists in `parent`. Null keys never match.

    Null keys are salted with a hash of the first column so they do not all go to one task.
    """

    def salt_null_keys(input_df: DataFrame) -> DataFrame:
        salt = when(isnull(key), xxhash64(input_df.columns[0])).otherwise(0)
        return input_df.withColumn("_salt", salt)

    parent_keys = parent.select(key, lit(True).alias(flag_column))
    joined = lookup_join(
        salt_null_keys(df), salt_null_keys(parent_keys), [key, "_salt"]
    )
    return joined.select(*df.columns, col(flag_column).isNotNull().alias(flag_column))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def materialize_for_broadcast(df: DataFrame) -> DataFrame:
    """Materialize the small side of a join if Spark estimates it is too large to broadcast.

    Spark estimates a filtered table at its full size and corrects this only after shuffling the
    other side. Materializing gives it the actual size at planning time.
    """
    return df if is_broadcastable(df) else materialize(df)


def repartition_by_table_size(
    df: DataFrame, source_table: DataFrame, key: str
) -> DataFrame:
    """Repartition `df` by `key`, deriving the partition count from the size of `source_table`.

    Spark would size partitions by compressed bytes, but sorting needs many times that much memory.
    If the table size is unknown, Spark chooses the partition count.
    """
    if (size_bytes := estimate_size_bytes(source_table)) >= _UNKNOWN_BYTES:
        return df.repartition(key)
    return df.repartition(estimate_task_count(df.sparkSession, size_bytes), key)


def estimate_task_count(spark: SparkSession, stored_bytes: int) -> int:
    """Return the task count needed to sort or hash `stored_bytes` of Parquet in little memory."""
    cores = spark.sparkContext.defaultParallelism
    return max(cores, min(stored_bytes // _BYTES_PER_TASK, _MAX_TASKS))


def fits_one_task(stored_bytes: int) -> bool:
    """Return whether a single task can process `stored_bytes` of Parquet in little memory."""
    return stored_bytes <= _BYTES_PER_TASK


def prune_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows whose integer `key` is in `keys_df`, avoiding a full scan.

    Up to several thousand keys are pushed down to the Parquet scan as IN lists, so statistics and
    Bloom filters can skip non-matching row groups even if the keys are scattered. Larger key sets
    use a few range predicates, which helps when the table is sorted or appended in key order.
    """
    max_unpruned_bytes = int(
        df.sparkSession.conf.get(
            UNPRUNED_BYTES_SETTING, str(_DEFAULT_MAX_UNPRUNED_BYTES)
        )
    )
    if (size_bytes := estimate_size_bytes(df)) <= max_unpruned_bytes:
        return df
    max_keys = min(_LISTED_KEYS + size_bytes // _BYTES_PER_KEY, _MAX_LISTED_KEYS)
    limited_keys = keys_df.select(key).dropna().distinct().limit(max_keys + 1)
    key_values = sorted(limited_keys.toArrow()[0].to_pylist())
    if len(key_values) > max_keys:
        return _filter_by_key_ranges(df, keys_df, key)
    # The full IN list rejects most rows in one check; the chunks enable pruning by statistics.
    chunks = [
        key_values[i : i + _KEYS_PER_IN_LIST]
        for i in range(0, len(key_values), _KEYS_PER_IN_LIST)
    ]
    full_filter, *chunk_filters = (
        f"{key} IN ({', '.join(map(str, values))})" for values in [key_values, *chunks]
    )
    return (
        df.filter(f"{full_filter} AND ({' OR '.join(chunk_filters)})")
        if key_values
        else df.limit(0)
    )


def _filter_by_key_ranges(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    buckets = keys_df.select(key).dropna().groupBy(shiftright(key, _RANGE_BITS))
    bounds = sorted(
        row[1:] for row in buckets.agg(F.min(key), F.max(key)).take(_MAX_STRETCHES + 1)
    )
    if len(bounds) > _MAX_STRETCHES:
        return df
    widest_gaps = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    split_points = [0, *sorted(widest_gaps[: _MAX_RANGES - 1]), len(bounds)]
    range_filters = (
        f"{key} BETWEEN {bounds[start][0]} AND {bounds[end - 1][1]}"
        for start, end in pairwise(split_points)
    )
    return df.filter(" OR ".join(range_filters))


def rows_naming(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join `df` to `keys_df` on `key`, pruning the scan with `prune_by_keys`."""
    keys_df = keys_df.select(key)
    lookup_keys = keys_df if is_broadcastable(keys_df) else keys_df.distinct()
    return lookup_join(prune_by_keys(df, keys_df, key), lookup_keys, key, "left_semi")


def last_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest `order_by` per key, using map-side partial aggregation."""
    return _pick_per_key(df, key, order_by, max_by)


def first_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest `order_by` per key, using map-side partial aggregation."""
    return _pick_per_key(df, key, order_by, min_by)


def _pick_per_key(
    df: DataFrame, key: Sequence[str], order_by: str, agg_func
) -> DataFrame:
    non_key_struct = struct(*(column for column in df.columns if column not in key))
    return (
        df.groupBy(*key)
        .agg(agg_func(non_key_struct, order_by).alias("picked"))
        .select(*key, "picked.*")
    )


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate a feed to one row per `seq`. Select needed columns first, as all are compared.

    Duplicates differ only in `received_at`. Comparing whole rows lets Spark use a hash aggregate,
    whereas picking one row per `seq` would require a sort.
    """
    return feed.drop("received_at").distinct()


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
