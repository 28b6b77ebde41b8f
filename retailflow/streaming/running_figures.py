"""Stateful streaming aggregations. See `retailflow.streaming.runner` for the folder arguments.

No watermark is used, because late data must always be counted. Running totals live in Spark's
state store, backed by RocksDB where the state grows with the data. Each batch publishes absolute
values rather than deltas, so replaying a batch is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from retailflow.functions.money import money_sum
from retailflow.operators.changes import is_valid_change, stock_delta
from retailflow.operators.joins import rows_naming
from retailflow.plans.reports import aggregate_sales_by_month
from retailflow.sources.scratch import materialize
from retailflow.sources.store import Merge, Replace, Store
from retailflow.streaming.runner import StreamRunner, get_state_store_settings


def stream_monthly_sales(
    spark: SparkSession,
    folder: str,
    store_folder: str | None = None,
    progress_folder: str | None = None,
) -> DataFrame:
    """Update the monthly sales report as orders arrive. Late orders can update any month."""
    runner = StreamRunner(spark, "monthly_sales", folder, store_folder, progress_folder)
    report = aggregate_sales_by_month(runner.read("sales_orders", "order_id"))

    def publish_batch(store: Store, monthly_totals: DataFrame) -> Store:
        return store.publish([Replace("running_monthly_sales", monthly_totals)])

    # Use few partitions: state is one row per month at any scale, and each partition adds a commit.
    shuffle_settings = {"spark.sql.shuffle.partitions": "4"}
    return runner.catch_up(report, publish_batch, "complete", shuffle_settings).read(
        "running_monthly_sales"
    )


def stream_order_balances(
    spark: SparkSession,
    folder: str,
    store_folder: str | None = None,
    progress_folder: str | None = None,
) -> DataFrame:
    """Update each order's paid amount and balance as payments arrive.

    Each batch upserts only the orders it has payments for. The balance of a missing order is null.
    """
    runner = StreamRunner(
        spark, "order_balances", folder, store_folder, progress_folder
    )
    payment_totals = (
        runner.read("payments", "payment_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("payment_count"),
            money_sum("amount").alias("paid"),
            F.max("payment_date").alias("last_payment_date"),
        )
    )

    def publish_batch(store: Store, updates: DataFrame) -> Store:
        updates = materialize(updates)
        orders = rows_naming(store.read("sales_orders"), updates, "order_id")
        balances = updates.join(orders, "order_id", "left").withColumn(
            "balance", expr("total - paid")
        )
        return store.publish([Merge("running_order_balances", balances)])

    store = runner.catch_up(
        payment_totals, publish_batch, "update", get_state_store_settings(spark)
    )
    return store.read("running_order_balances")


def stream_stock_levels(
    spark: SparkSession,
    folder: str,
    store_folder: str | None = None,
    progress_folder: str | None = None,
) -> DataFrame:
    """Update each book's net stock change as line changes arrive, deduplicating by `seq`."""
    runner = StreamRunner(spark, "stock_levels", folder, store_folder, progress_folder)
    net_changes = (
        runner.read("line_changes", "received_at")
        .filter(is_valid_change())
        .select("seq", "book_id", "changed_at", stock_delta().alias("stock_change"))
        .dropDuplicates(["seq"])
        .groupBy("book_id")
        .agg(
            F.sum("stock_change").alias("net_change"),
            count("*").alias("change_count"),
            F.max("changed_at").alias("last_changed_at"),
        )
    )

    def publish_batch(store: Store, updates: DataFrame) -> Store:
        return store.publish([Merge("running_stock_changes", updates)])

    store = runner.catch_up(
        net_changes, publish_batch, "update", get_state_store_settings(spark)
    )
    return store.read("running_stock_changes")
