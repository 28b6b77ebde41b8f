"""Tests that sliced running aggregates match a sequential scan and spread skewed keys across tasks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from retailflow.operators.running import (
    UNSLICED_ROWS_SETTING,
    previous_non_null,
    running_count,
    running_min,
    running_sum,
    with_new_ids,
    with_running,
)
from tests.shops import assert_same_rows, collect_as_dict, rows_of


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("unsliced_rows, partitions", [(0, 8), (0, 1), (1000, 8)])
def test_running_aggregates_match_sequential_scan(
    spark, settings, by, unsliced_rows, partitions
):
    settings(
        {
            UNSLICED_ROWS_SETTING: unsliced_rows,
            "spark.sql.shuffle.partitions": partitions,
        }
    )
    rng = random.Random(partitions)
    positions = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**12), 10**12), 300)]
    rows = [
        (
            rng.choice(["hot", "hot", None, 'q"é', str(position % 40)]),
            position,
            rng.choice([None, None, position % 19 - 9]),
        )
        for position in sorted(positions)
    ]
    expected, state_by_key = [], {}
    for key, position, value in rows:
        total, min_total, last_non_null, positive_count = state_by_key.get(
            key if by else 0, (0, None, None, 0)
        )
        total += value or 0
        min_total = total if min_total is None else min(min_total, total)
        positive_count += value is not None and value > 0
        aggregates = {
            "total": total,
            "before": last_non_null,
            "positive": positive_count,
            "lowest": min_total,
        }
        expected.append({"key": key, "at": position, "value": value} | aggregates)
        state_by_key[key if by else 0] = (
            total,
            min_total,
            last_non_null if value is None else value,
            positive_count,
        )

    rng.shuffle(rows)
    value = col("value")
    result_df = with_running(
        spark.createDataFrame(rows, "key string, at bigint, value int"),
        by,
        ["at"],
        {
            "total": running_sum(value),
            "before": previous_non_null(value),
            "positive": running_count(value > 0),
        },
        {"lowest": running_min(col("total"))},
    )
    assert_same_rows(rows_of(result_df), expected)


def test_sequential_ids_are_gapless_and_assigned_only_to_matching_rows(
    spark, small_slices
):
    df = spark.range(60).selectExpr("id * id * id AS seq", "id % 3 = 0 AS wanted")
    id_by_seq = collect_as_dict(
        with_new_ids(df, ["seq"], {"new": (100, col("wanted"))}), "seq", "new"
    )
    assert id_by_seq == {n**3: 101 + n // 3 if n % 3 == 0 else None for n in range(60)}


@pytest.mark.parametrize("by", [["key"], []])
def test_skewed_key_is_spread_across_partitions(spark, settings, by):
    settings(
        {
            UNSLICED_ROWS_SETTING: "100",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(60_000).selectExpr(
        "IF(id % 2 = 0, -1, id % 999) AS key", "id AS at"
    )
    numbered_df = with_running(df, by, ["at"], {"nth": running_sum(lit(1))})
    partition_stats = rows_of(
        numbered_df.groupBy(spark_partition_id()).agg(count("nth"), F.max("nth"))
    )
    assert max(stats["count(nth)"] for stats in partition_stats) < 6_000
    assert max(stats["max(nth)"] for stats in partition_stats) == (
        30_000 if by else 60_000
    )


def test_sequential_ids_order_nulls_first_on_single_sliced_column(spark, small_slices):
    df = spark.range(60).selectExpr("nullif(id - 30, 0) AS seq")
    seq_by_id = collect_as_dict(
        with_new_ids(df, ["seq"], {"new": (0, lit(True))}), "new", "seq"
    )
    assert seq_by_id == dict(enumerate([None, *range(-30, 0), *range(1, 30)], start=1))
