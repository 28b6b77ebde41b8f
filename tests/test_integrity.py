"""The pre-publish integrity check rejects new violations and recounts only affected tables."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from retailflow.errors import InconsistentStoreError
from retailflow.operators import joins, tasks
from retailflow.plans import integrity
from retailflow.sources.store import Append, Merge, Replace, Store
from tests.shops import make_book, customer, make_order_line, order


@pytest.fixture
def store(spark, make_shop, store_folder) -> Store:
    """Return a store seeded with one orphaned order line."""
    shop = make_shop(
        customers=[customer(1)],
        books=[make_book(1)],
        sales_orders=[order(1)],
        order_lines=[
            make_order_line(1, 1, 1),
            make_order_line(2, 1, 1),
            make_order_line(3, 9, 1),
        ],
    )
    return Store.open(spark, store_folder, seed=shop)


@pytest.fixture
def counted(monkeypatch) -> list:
    """Record the parent table of each call that counts integrity violations."""
    count_violations, parents = integrity._faults, []

    def count_violations_spy(store, parent):
        parents.append(parent)
        return count_violations(store, parent)

    monkeypatch.setattr(integrity, "_faults", count_violations_spy)
    return parents


def test_rejects_new_orphans_and_duplicate_ids(store):
    orders_df = store.read("sales_orders")
    with pytest.raises(
        InconsistentStoreError, match=r"{\('sales_orders', 'order_lines'\): 2}"
    ):
        integrity.publish_checked(
            store, [Merge("sales_orders", orders_df, removed=True)]
        )
    with pytest.raises(InconsistentStoreError, match=r"{\('sales_orders', None\): 1}"):
        integrity.publish_checked(store, [Append("sales_orders", orders_df)])


def test_counts_violations_separately_and_only_for_affected_parents(store, counted):
    integrity.publish_checked(
        store, [Merge("sales_orders", store.read("sales_orders"))]
    )
    assert sorted(counted) == ["customers", "customers", "sales_orders", "sales_orders"]


def test_reuses_previous_violation_counts_unless_stale(spark, store, counted):
    customers_df = store.read("customers")
    integrity.publish_checked(store, [Merge("customers", customers_df)])
    store = Store.open(spark, store.folder)
    with pytest.raises(InconsistentStoreError):
        integrity.publish_checked(
            store, [Merge("customers", customers_df, removed=True)]
        )
    assert counted == ["customers"] * 3

    unchecked_store = store.publish([Merge("customers", customers_df, removed=True)])
    integrity.publish_checked(
        unchecked_store, [Merge("customers", customers_df, removed=True)]
    )
    assert counted == ["customers"] * 5


@pytest.mark.parametrize("size", [20_000, 80_000])
def test_ids_per_partition_stay_bounded_as_tables_grow(spark, store, monkeypatch, size):
    monkeypatch.setattr(joins, "_BYTES_PER_TASK", 2**14)

    def make_replace_write(table_name, **id_exprs):
        df = spark.range(size).crossJoin(store.read(table_name).limit(1))
        return Replace(
            table_name,
            df.withColumns({key: expr(sql) for key, sql in id_exprs.items()}),
        )

    order_id_expr = "CASE id % 4 WHEN 0 THEN id WHEN 1 THEN -id WHEN 2 THEN 7 END"
    lines_write = make_replace_write(
        "order_lines", line_id="id", order_id=order_id_expr
    )
    store = store.stage(
        [make_replace_write("sales_orders", order_id="nullif(id, 1)"), lines_write]
    )
    store = store.stage(
        [Append("sales_orders", store.read("sales_orders").filter("order_id < 3"))]
    )

    counts_df = integrity.count_rows_per_id(store, "sales_orders")
    assert counts_df.filter("order_id = 7").first()["order_lines"] == size // 4
    assert +integrity._faults(store, "sales_orders") == {
        ("sales_orders", None): 2,
        ("sales_orders", "order_lines"): size // 4,
    }
    assert (
        max(
            id_count
            for _, id_count in counts_df.groupBy(spark_partition_id()).count().collect()
        )
        < 4_000
    )


def test_hot_key_yields_one_partial_count_per_bounded_chunk(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    monkeypatch.setattr(tasks, "_IDS_AT_ONCE", 400)
    df = spark.range(1_000, numPartitions=1).selectExpr("7 AS book_id")
    assert tasks.compute_partial_counts(df, "book_id").collect() == [
        (7, 400),
        (7, 400),
        (7, 200),
    ]
