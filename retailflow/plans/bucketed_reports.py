"""Reports that join orders, lines and payments using table copies bucketed by order.

The copies are kept in the store at `store_folder`, which is seeded from `folder`, and are written
when they are missing or stale. See `retailflow.sources.buckets`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.plans import audits, reports
from retailflow.sources.buckets import read_bucketed_by_order
from retailflow.sources.store import Store


def bucketed_order_details(
    spark: SparkSession,
    folder: str,
    store_folder: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Return the `order_details` report using a bucketed join of lines and orders."""
    source = read_bucketed_by_order(
        Store.open(spark, store_folder, seed=folder), buckets
    )
    return reports.order_details(spark, source, bucketed=True)


def bucketed_order_accounts(
    spark: SparkSession,
    folder: str,
    store_folder: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Reconcile each order with its payments and add the sum of its lines, without a shuffle."""
    source = read_bucketed_by_order(
        Store.open(spark, store_folder, seed=folder), buckets
    )
    line_sums = audits.order_line_sums(spark, source).drop("total")
    return audits.reconcile_payments(spark, source).join(line_sums, "order_id")
