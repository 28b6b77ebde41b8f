"""Test shard assignment against an in-memory minimax partition of all group sizes."""

from __future__ import annotations

import random
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import col

from retailflow.llm import sharding


def assign_row_shards(spark, rows: list[tuple], num_shards: int):
    df = spark.createDataFrame(rows, "key long, size long").selectExpr(
        "*", "'extra' AS SLOT", "1 AS row"
    )
    return sharding.assign_shards(
        df, num_shards, group=col("key"), size=col("size"), identity=col("size")
    )


def find_min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        shards_used, load = 1, 0
        for size in sizes:
            shards_used, load = (
                (shards_used + 1, size)
                if load + size > capacity
                else (shards_used, load + size)
            )
        return shards_used <= num_shards

    return bisect_left(range(sum(sizes) + 1), True, lo=max(sizes), key=is_feasible)


@pytest.mark.parametrize(
    "span, shards, hot_rows", [(2**63, 7, 0), (900, 12, 0), (2**40, 9, 1000)]
)
def test_minimizes_largest_shard_size(spark, monkeypatch, span, shards, hot_rows):
    monkeypatch.setattr(sharding, "_SPLIT_BITS", 4)
    rng = random.Random(shards)
    rows = [
        (rng.randrange(-span, span), rng.choice([1, 20, 20, 700])) for _ in range(2000)
    ]
    rows += [(5, rng.randint(1, 400)) for _ in range(hot_rows)]
    actual = assign_row_shards(spark, rows, shards).collect()
    assert Counter((row.key, row.size) for row in actual) == Counter(rows)

    group_sizes, shard_sizes = Counter(), Counter()
    for row in actual:
        group_sizes[row.key, row.shard] += row.size
        shard_sizes[row.shard] += row.size
    shards_in_key_order = [shard for _, shard in sorted(group_sizes)]
    assert len(group_sizes) == len(dict(rows)) and shards_in_key_order == sorted(
        shards_in_key_order
    )
    assert max(shard_sizes.values()) == find_min_shard_capacity(
        [group_sizes[key] for key in sorted(group_sizes)], shards
    )
    assert sorted(shard_sizes) == list(range(shards)) and sorted(shard_sizes.values())[
        -2
    ] < 1.2 * min(shard_sizes.values())
    row_counts = Counter(row.shard for row in actual)
    assert {(row.shard, row.slot) for row in actual} == {
        (shard, slot) for shard in row_counts for slot in range(row_counts[shard])
    }


def test_handles_nulls_duplicates_and_fewer_groups_than_shards(spark, tmp_path):
    result_df = assign_row_shards(spark, [(None, None), (0, -3), (4, 9), (4, 9)], 5)
    assert result_df.columns == ["key", "size", "row", "shard", "slot"]
    sharding.write_shards(result_df, str(tmp_path / "shards"), rows_per_file=1)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(tuple, written_df.select("shard", "slot").collect())) == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
    ]
    assert len(written_df.inputFiles()) == 4


def test_handles_single_shard_and_empty_input(spark):
    assert {
        row.shard for row in assign_row_shards(spark, [(1, 1), (2, 2)], 1).collect()
    } == {0}
    assert assign_row_shards(spark, [], 3).isEmpty()
