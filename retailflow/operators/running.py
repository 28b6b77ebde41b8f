"""Skew-resistant running aggregates over ordered groups of any size.

A window function processes a whole group in one task. That fails when one customer or book has a
third of the rows, or when the group is the whole table, as in sequential id assignment. This module
samples the data to find large groups and range-partitions them into slices. The window runs within
each slice, and its result is combined with the one-row partial aggregates of the preceding slices.

Sampling affects only the slice boundaries, never the results. There are at most two partial
aggregates per boundary, so they are broadcast, and the rows themselves are shuffled once, as with
a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    from_json,
    get,
    last,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from retailflow.operators.joins import estimate_size_bytes
from retailflow.sources.scratch import materialize

# Session config for the maximum number of rows that one task may process without slicing.
UNSLICED_ROWS_SETTING = "spark.retailflow.maxUnslicedRows"
_DEFAULT_MAX_UNSLICED_ROWS = 100_000
# Size of a narrow row. Inputs estimated to fit in the row limit at this size skip the count.
_BYTES_PER_ROW = 24
_SLICES_PER_PARTITION = 16
_MAX_BOUNDARIES = 16_000
_SAMPLES_PER_BOUNDARY = 16

_GROUP = "_group"
_PLACE = "_place"
_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be computed per slice and merged with the result of earlier slices."""

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column], Column]
    resume: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow


def running_sum(value: Column) -> RunningAggregate:
    """Return the sum up to and including the current row. Nulls count as zero."""
    value = coalesce(value, lit(0))
    return RunningAggregate(
        value,
        fold=F.sum,
        summarize=lambda sort_key: F.sum(value),
        resume=lambda slice_sum, offset: slice_sum + coalesce(offset, lit(0)),
    )


def running_count(condition: Column) -> RunningAggregate:
    """Return the count of rows matching `condition`, up to and including the current row."""
    return running_sum(condition.cast("int"))


def running_min(value: Column) -> RunningAggregate:
    """Return the minimum non-null value up to and including the current row."""
    return RunningAggregate(
        value, fold=F.min, summarize=lambda sort_key: F.min(value), resume=least
    )


def previous_non_null(value: Column) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(
        value,
        fold=lambda column: last(column, ignorenulls=True),
        summarize=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        resume=coalesce,
        last_row=-1,
    )


def with_running(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *passes: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates per `group_by` group, in ascending `order_by` order.

    Each pass maps new column names to aggregates, and may use columns from earlier passes.
    `order_by` must be unique within a group. `df` is read more than once, so materialize it first
    if it is expensive to compute.
    """
    group_key = _group_key(group_by)
    df, boundaries = _assign_slices(df, group_by, order_by)
    slice_window = Window.partitionBy(*group_by, _SLICE).orderBy(*order_by)
    for pass_index, aggregates in enumerate(passes):
        if pass_index and boundaries:
            df = materialize(df)
        window_columns = {
            name: agg.fold(agg.value).over(
                slice_window.rowsBetween(Window.unboundedPreceding, agg.last_row)
            )
            for name, agg in aggregates.items()
        }
        windowed_df = df.withColumns(window_columns)
        if boundaries:
            offsets_df = _compute_slice_offsets(
                df.withColumn(_GROUP, group_key), order_by, boundaries, aggregates
            )
            windowed_df = _apply_slice_offsets(
                windowed_df.withColumn(_GROUP, group_key), offsets_df, aggregates
            )
        df = windowed_df
    return df.drop(_SLICE)


def with_new_ids(
    df: DataFrame, order_by: Sequence[str], id_specs: Mapping[str, tuple[int, Column]]
) -> DataFrame:
    """Assign gapless ids in `order_by` order, for several id columns in one pass.

    `id_specs` maps each new column to the last id in use and the condition for a row to get an id.
    """
    counts = {name: running_count(needs_id) for name, (_, needs_id) in id_specs.items()}
    return with_running(df, [], order_by, counts).withColumns(
        {
            name: when(needs_id, col(name) + last_id)
            for name, (last_id, needs_id) in id_specs.items()
        }
    )


def with_slice_index(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add an ascending slice index that splits each ordered group into task-sized ranges."""
    return _assign_slices(df, group_by, order_by)[0].withColumnRenamed(_SLICE, name)


def _group_key(group_by: Sequence[str]) -> Column:
    return struct(*group_by) if group_by else lit(0)


def _is_sliced_group(group_key: Column, boundaries: Sequence[Row]) -> Column:
    return xxhash64(group_key).isin(sorted({boundary.hash for boundary in boundaries}))


def _assign_slices(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, list[Row]]:
    sort_key = struct(
        xxhash64(_group_key(group_by)).alias("hash"), struct(*order_by).alias("order")
    )
    keyed_df = df.withColumn(_PLACE, sort_key)
    boundaries = _sample_boundaries(keyed_df)
    if boundaries and group_by:
        # Rows of unsliced groups get a null sort key, which puts them in slice 0 without a search.
        keyed_df = df.withColumn(
            _PLACE, when(_is_sliced_group(_group_key(group_by), boundaries), sort_key)
        )
    single_sort_column = order_by[0] if len(order_by) == 1 and not group_by else None
    return (
        _binary_search_slice(keyed_df, boundaries, single_sort_column).drop(_PLACE),
        boundaries,
    )


def _sample_boundaries(df: DataFrame) -> list[Row]:
    """Sample up to `_MAX_BOUNDARIES` ascending sort keys at which to split the large groups.

    Each returned row has the group `hash` and the sort key as `json`.
    """
    conf = df.sparkSession.conf
    max_unsliced_rows = int(
        conf.get(UNSLICED_ROWS_SETTING, str(_DEFAULT_MAX_UNSLICED_ROWS))
    )
    is_small = estimate_size_bytes(df) <= max_unsliced_rows * _BYTES_PER_ROW
    if is_small or (row_count := df.count()) <= max_unsliced_rows:
        return []
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(_SLICES_PER_PARTITION * num_partitions, _MAX_BOUNDARIES // 2)
    stride = max(min(_SAMPLES_PER_BOUNDARY, row_count // num_slices), 2)
    sampled_keys = sort_array(collect_set(_PLACE))
    boundary_keys = F.filter(
        sampled_keys, lambda _, position: position % stride == stride - 1
    )
    return (
        df.select(_PLACE)
        .sample(fraction=min(num_slices * stride / row_count, 1.0), seed=0)
        .groupBy(col(_PLACE)["hash"].alias("hash"))
        .agg(explode(boundary_keys).alias("cut"))
        .orderBy("cut")
        .limit(_MAX_BOUNDARIES)
        .select("hash", to_json("cut").alias("json"))
        .collect()
    )


def _binary_search_slice(
    df: DataFrame, boundaries: Sequence[Row], single_sort_column: str | None
) -> DataFrame:
    """Add the slice index by binary search: the number of slices starting at or before a row's key.

    The lower bounds are literals, so the assignment is deterministic across task retries. Each
    search step is a plain projection that yields one more bit, which keeps it within codegen.
    If `single_sort_column` alone determines the order, it is compared directly instead of through
    the struct, which is several times faster.
    """

    def get_comparison_key(sort_key: Column) -> Column:
        return sort_key["order"][single_sort_column] if single_sort_column else sort_key

    min_key_json = "{}"
    lower_bounds = [min_key_json, *(boundary.json for boundary in boundaries)]
    pivots_schema = ArrayType(df.schema[_PLACE].dataType)
    df = df.withColumn(_SLICE, lit(0))
    for bit in reversed(range(len(lower_bounds).bit_length())):
        pivots = from_json(
            lit(f"[{','.join(lower_bounds[2**bit - 1 :: 2 * 2**bit])}]"), pivots_schema
        )
        pivot = get(get_comparison_key(pivots), col(_SLICE))
        next_bit = when(pivot <= get_comparison_key(col(_PLACE)), 1).otherwise(0)
        df = df.withColumn(_SLICE, col(_SLICE) * 2 + next_bit)
    return df


def _compute_slice_offsets(
    df: DataFrame,
    order_by: Sequence[str],
    boundaries: Sequence[Row],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """For each slice of a sliced group, compute the aggregates over all its preceding slices."""
    preceding_window = (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_columns = [
        agg.fold(col(name)).over(preceding_window).alias(name)
        for name, agg in aggregates.items()
    ]
    return (
        df.filter(_is_sliced_group(col(_GROUP), boundaries))
        .groupBy(_GROUP, _SLICE)
        .agg(
            *(
                agg.summarize(struct(*order_by)).alias(name)
                for name, agg in aggregates.items()
            )
        )
        .select(_GROUP, _SLICE, struct(offset_columns).alias("_carried"))
    )


def _apply_slice_offsets(
    df: DataFrame, offsets_df: DataFrame, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    merged_columns = {
        name: agg.resume(col(name), col("_carried")[name])
        for name, agg in aggregates.items()
    }
    # Safe to broadcast: `offsets_df` has at most 2 * _MAX_BOUNDARIES rows, regardless of data size.
    joined_df = df.join(broadcast(offsets_df), [_SLICE, _GROUP], "left")
    return joined_df.withColumns(merged_columns).drop(_GROUP, "_carried")
