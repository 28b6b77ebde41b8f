"""Patches too large to broadcast are merged with a partition count that scales with table size."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from retailflow.operators import joins
from retailflow.sources.store import Merge, Replace, Store

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": -1}


def create_orders_df(ids_df, customer_id: int):
    constant_exprs = (
        "date'2025-01-01' AS order_date",
        "'pendiente' AS status",
        "0 AS total",
    )
    return ids_df.selectExpr(
        "id AS order_id", f"{customer_id} AS customer_id", *constant_exprs
    )


@pytest.mark.parametrize("size", [20_000, 80_000])
def test_partition_size_stays_bounded_as_table_and_patches_grow(
    spark, store_folder, settings, monkeypatch, size
):
    settings(NO_BROADCAST_SETTINGS)
    monkeypatch.setattr(joins, "_BYTES_PER_TASK", 2**14)
    store = Store.open(spark, store_folder)
    store = store.stage(
        [Replace("sales_orders", create_orders_df(spark.range(size), 1))]
    )
    store = store.stage(
        [Merge("sales_orders", create_orders_df(spark.range(0, size, 2), 2))]
    )
    store = store.stage(
        [Merge("sales_orders", create_orders_df(spark.range(0, size, 4), 3))]
    )

    rows = (
        store.read("sales_orders").select(spark_partition_id(), "customer_id").collect()
    )
    rows_per_partition, rows_per_customer = map(Counter, zip(*rows))
    assert rows_per_customer == {1: size // 2, 2: size // 4, 3: size // 4}
    assert max(rows_per_partition.values()) < 2_000


@pytest.mark.parametrize("patches", [1, 2])
def test_null_duplicate_and_deleted_keys_match_with_and_without_broadcast(
    spark, store_folder, settings, patches
):
    def create_ids_df(*values):
        return spark.createDataFrame([(value,) for value in values], "id long")

    def read_orders():
        orders_df = Store.open(spark, store_folder).read("sales_orders")
        return orders_df.columns, Counter(orders_df.collect())

    store = Store.open(spark, store_folder)
    store = store.publish(
        [
            Replace(
                "sales_orders", create_orders_df(create_ids_df(None, 1, 1, 2, 2, 3), 1)
            )
        ]
    )
    for patch_index in range(patches):
        patch_df = create_orders_df(create_ids_df(None, 2, 3, 4, 4), 2 + patch_index)
        store = store.publish([Merge("sales_orders", patch_df, expr("order_id <=> 3"))])
    broadcast_result = read_orders()
    settings(NO_BROADCAST_SETTINGS)
    assert read_orders() == broadcast_result
