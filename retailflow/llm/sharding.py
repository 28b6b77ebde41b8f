"""Range-partition ordered groups of rows into shards, minimizing the size of the largest shard.

Binary search finds the smallest feasible capacity, checking each candidate by filling shards
greedily. Group sizes stay in Spark. The search sees only blocks (sums over key ranges) and relaxes
the problem by allowing a boundary anywhere inside a multi-group block. Spark then splits the blocks
around each such boundary until all boundaries fall between groups. The relaxation can only lower
the capacity, so the final capacity is the exact optimum. Each pass collects at most
`3 * 2**_SPLIT_BITS` sums per shard, regardless of table size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    floor,
    from_json,
    get,
    greatest,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
)

from retailflow.llm.frames import unpacked, with_rank
from retailflow.sources.scratch import materialize

_SPLIT_BITS = 8
_KEY_BITS = 64


def assign_shards(
    df: DataFrame, num_shards: int, *, group: Column, size: Column, identity: Column
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous `slot` within it, overwriting any such columns.

    `group` is an integer key that keeps rows together and orders the groups: each shard holds one
    key range. A null group is treated as 0, and a `size` that is null or below 1 as 1. A group
    larger than the capacity gets its own shard, and the rest are balanced without it. With fewer
    groups than shards, the trailing shards are empty; empty input gives empty output. Slots are
    ordered by a hash of `identity`, and duplicate rows get distinct slots. `df` is scanned three
    times.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    keyed = df.select(
        struct("*").alias("row"),
        coalesce(group.cast("long"), lit(0)).alias("key"),
        greatest(size.cast("long"), lit(1)).alias("size"),
        identity.alias("identity"),
    )
    group_sizes = materialize(keyed.groupBy("key").agg(F.sum("size").alias("size")))
    sharded = keyed.withColumn(
        "shard",
        _lookup_shard(col("key"), _compute_shard_boundaries(group_sizes, num_shards)),
    )
    ranked = with_rank(sharded, "shard", "identity", "slot")
    return unpacked(ranked, {"shard": col("shard"), "slot": col("slot")})


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by `shard`."""
    file_index = floor(col("slot") / rows_per_file)
    ordered = sharded.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


class _Block(NamedTuple):
    first_key: int
    last_key: int
    groups: int
    size: int


class _BlockLayout:
    """Cumulative block offsets, with each single-group block capped at the shard capacity."""

    def __init__(self, blocks: Sequence[_Block], capacity: int):
        self.blocks, self.capacity = blocks, capacity
        sizes = (
            min(size, capacity) if num_groups == 1 else size
            for _, _, num_groups, size in blocks
        )
        self.edges = [0, *accumulate(sizes)]
        self.end = self.edges[-1]

    def cuts_around(self, position: int) -> tuple[int, int]:
        """Return the nearest boundaries <= and >= `position` that do not split a known group."""
        position = min(max(position, 0), self.end)
        index = bisect_right(self.edges, position) - 1
        if self.edges[index] == position or self.blocks[index].groups > 1:
            return position, position
        return self.edges[index], self.edges[index + 1]

    def fits(self, num_shards: int) -> bool:
        """Return whether greedily filling `num_shards` shards covers all blocks."""
        position = 0
        for _ in range(num_shards):
            position = self.cuts_around(position + self.capacity)[0]
        return position == self.end

    def cuts(self, num_shards: int) -> Iterator[int]:
        """Yield boundaries within capacity, spreading the slack that greedy filling would leave."""
        earliest = [self.end]
        for _ in range(num_shards - 1):
            earliest.append(self.cuts_around(earliest[-1] - self.capacity)[1])
        position = 0
        for remaining_shards in range(num_shards - 1, 0, -1):
            target = position + (self.end - position) // (remaining_shards + 1)
            before, after = self.cuts_around(target)
            nearest = before if target - before <= after - target else after
            lower_bound = max(
                earliest[remaining_shards], self.cuts_around(position + 1)[1]
            )
            position = min(
                max(nearest, lower_bound), self.cuts_around(position + self.capacity)[0]
            )
            yield position


def _compute_shard_boundaries(group_sizes: DataFrame, num_shards: int) -> list[int]:
    """Return the first key of every shard except shard 0."""
    blocks = _collect_blocks(group_sizes, lit(0))
    while blocks:
        layout = _BlockLayout(blocks, _find_min_capacity(blocks, num_shards))
        boundaries = [
            (bisect_right(layout.edges, cut) - 1, cut)
            for cut in layout.cuts(num_shards)
        ]
        unresolved = [index for index, cut in boundaries if layout.edges[index] != cut]
        if not unresolved:
            return [
                blocks[index].first_key
                for index, _ in boundaries
                if index < len(blocks)
            ]
        to_split = {
            block
            for index in unresolved
            for block in _get_block_neighbourhood(blocks, index)
        }
        blocks = sorted(
            {*blocks} - to_split
            | {*_collect_blocks(group_sizes, _refined_range_start(to_split))}
        )
    return []


def _find_min_capacity(blocks: Sequence[_Block], num_shards: int) -> int:
    capacities = range(1, sum(block.size for block in blocks) + 1)
    return 1 + bisect_left(
        capacities,
        True,
        key=lambda capacity: _BlockLayout(blocks, capacity).fits(num_shards),
    )


def _get_block_neighbourhood(blocks: Sequence[_Block], index: int) -> Iterator[_Block]:
    """Yield a block and the small neighbours its boundary may move into once it is split."""
    yield blocks[index]
    for side in (range(index - 1, -1, -1), range(index + 1, len(blocks))):
        num_groups = 0
        for neighbour in side:
            num_groups += blocks[neighbour].groups
            if num_groups > 2**_SPLIT_BITS:
                break
            if blocks[neighbour].groups > 1:
                yield blocks[neighbour]


def _refined_range_start(blocks: Iterable[_Block]) -> Column:
    """Return the start of each key's refined sub-range, or null for keys outside `blocks`."""
    prefixes = defaultdict(list)
    for block in blocks:
        suffix_bits = ((block.first_key ^ block.last_key) % 2**_KEY_BITS).bit_length()
        prefixes[suffix_bits].append(f"{block.first_key >> suffix_bits}L")
    cases = []
    for suffix_bits, literals in prefixes.items():
        predicate = f"(key >> {suffix_bits}) IN ({', '.join(literals)})"
        dropped_bits = max(suffix_bits - _SPLIT_BITS, 0)
        start = shiftleft(shiftright("key", dropped_bits), dropped_bits)
        cases.append(
            start if suffix_bits == _KEY_BITS else when(expr(predicate), start)
        )
    return coalesce(*cases)


def _collect_blocks(group_sizes: DataFrame, key_range: Column) -> list[_Block]:
    with_range = group_sizes.withColumn("range", key_range).filter("range IS NOT NULL")
    stats = with_range.groupBy("range").agg(
        F.min("key"), F.max("key"), count("*"), F.sum("size")
    )
    return [_Block(*row) for row in stats.drop("range").collect()]


def _lookup_shard(key: Column, first_keys: Sequence[int]) -> Column:
    """Return the shard for `key`: the number of `first_keys` <= `key`, found by binary search."""
    starts = from_json(lit(str(list(first_keys))), "array<bigint>")
    steps = lit([2**bit for bit in range(len(first_keys).bit_length(), -1, -1)])

    def advance(shard: Column, step: Column) -> Column:
        return when(get(starts, shard + step - 1) <= key, shard + step).otherwise(shard)

    return aggregate(steps, lit(0), advance)
