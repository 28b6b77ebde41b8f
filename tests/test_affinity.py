"""Test connected components and frequent itemsets against brute force, including skewed inputs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from retailflow.operators import baskets
from retailflow.operators.components import with_component_id
from retailflow.plans.affinity import book_affinity_groups
from tests.shops import (
    assert_same_rows,
    make_book,
    collect_as_dict,
    run_sql_definition,
    make_order_line,
    rows_of,
)


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain = random.Random(5).sample(range(-100, 200), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (9000, 9000),
    ]
    expected = dict.fromkeys(chain, -100) | dict.fromkeys(
        [*range(1000, 3000), 5000], 1000
    )
    expected |= {9000: 9000, 9001: 9001}

    vertices_df = spark.createDataFrame([(key,) for key in expected], "id bigint")
    components_df = with_component_id(
        vertices_df, "id", spark.createDataFrame(edges * 2, "a bigint, b bigint")
    )
    assert collect_as_dict(components_df, "id", "group_id") == expected


def random_baskets(seed: int, count: int, books: int, largest: int) -> list[list[int]]:
    rng = random.Random(seed)
    return [rng.sample(range(books), rng.randint(1, largest)) for _ in range(count)]


def test_frequent_itemsets_match_brute_force_with_many_large_baskets(
    spark, monkeypatch
):
    monkeypatch.setattr(baskets, "SMALL_BASKET", 4)
    orders = random_baskets(seed=7, count=60, books=24, largest=9)
    counts = Counter(
        subset
        for books in orders
        for size in range(2, len(books) + 1)
        for subset in combinations(sorted(books), size)
    )
    expected = [
        {"book_ids": subset, "order_count": n} for subset, n in counts.items() if n >= 3
    ]
    assert max(len(row["book_ids"]) for row in expected) >= 4

    rows = [
        (order_id, book_id)
        for order_id, books in enumerate(orders)
        for book_id in books
    ]
    items_df = spark.createDataFrame(rows, "order_id bigint, book_id bigint")
    assert_same_rows(rows_of(baskets.find_frequent_itemsets(items_df, 3)), expected)


def test_affinity_counts_large_baskets_in_full(
    spark, make_shop, monkeypatch, small_slices
):
    monkeypatch.setattr(baskets, "SMALL_BASKET", 3)
    orders = random_baskets(seed=8, count=110, books=70, largest=6)
    items = [
        (order_id, book_id)
        for order_id, books in enumerate(orders)
        for book_id in books
    ]
    folder = make_shop(
        books=[make_book(key) for key in range(68)],
        order_lines=[make_order_line(key, *pair) for key, pair in enumerate(items)],
    )
    expected = run_sql_definition(folder, "book_affinity_groups")
    assert 2 < max(row["group_size"] for row in expected) < 60
    assert_same_rows(rows_of(book_affinity_groups(spark, folder)), expected)


def test_two_huge_baskets_are_counted_without_pair_explosion(spark):
    # Generating every pair of books in these baskets would produce 20 billion rows.
    huge_df = spark.range(280_000).selectExpr(
        "id % 2 AS order_id", "id div 2 AS book_id"
    )
    single_item_df = spark.range(140_000).selectExpr(
        "id + 100 AS order_id", "id AS book_id"
    )
    items_df = huge_df.union(single_item_df).union(spark.sql("VALUES (2, 10), (2, 11)"))
    books_df = items_df.groupBy("book_id").agg(
        F.count("*").alias("order_count"), lit(3).alias("needed")
    )
    shared_df = baskets.find_shared_orders(items_df, books_df)
    assert sorted(map(tuple, shared_df.collect())) == [
        (10, 11, 0),
        (10, 11, 1),
        (10, 11, 2),
    ]


def test_three_identical_huge_orders_form_one_group_without_pair_explosion(spark):
    lines_df = spark.range(60_000).selectExpr(
        "id % 3 AS order_id", "id div 3 AS book_id", "1 AS quantity"
    )
    assert (
        baskets.with_equivalence_class(lines_df).select("twin").distinct().count() == 1
    )
    tables = {"order_lines": lines_df, "books": spark.range(20_001).toDF("book_id")}
    groups_df = book_affinity_groups(spark, tables).drop("book_id").distinct()
    assert collect_as_dict(groups_df, "group_id", "group_size") == {
        0: 20_000,
        20_000: 1,
    }


def test_pairs_of_large_order_are_spread_across_partitions(spark):
    items_df = spark.range(2000).selectExpr(
        "1 AS order_id",
        "id AS book_id",
        "3 AS order_count",
        "3 AS needed",
        "-2000 AS minus_size",
    )
    per_partition = (
        baskets.pairs_in_blocks(items_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    counts = [row["count"] for row in per_partition]
    assert sum(counts) == 2000 * 1999 / 2 and max(counts) < sum(counts) / 3
