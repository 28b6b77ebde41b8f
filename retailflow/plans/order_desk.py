"""Batch processing of order, order line, payment and status change requests.

Each job reads `shop_requests` from `folder` and publishes one new version of the store in
`store_folder`. A new store is seeded from the tables in `folder`. Without `store_folder`, the job
is a dry run against a temporary store. Results describe the requests processed by this run.

A request whose `order_seq` references a request the store has not seen yet is deferred rather than
permanently rejected. It stays in `waiting_requests` until a later run sees the referenced request.
The link tracks its order across id changes, and is rejected once the order has been deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from retailflow.functions.money import to_money, coalesce_zero, subtotal
from retailflow.operators.joins import lookup_join, union_by_name
from retailflow.operators.requests import (
    ADD_LINE,
    CREATE_ORDER,
    ORDER_KINDS,
    PAY_REMAINDER,
    REGISTER_PAYMENT,
    SET_STATUS,
    is_accepted,
    is_kind,
    with_remainder,
)
from retailflow.operators.running import running_sum, with_running
from retailflow.plans import booking
from retailflow.plans.booking import OrderRequestBatch
from retailflow.plans.bookkeeping import get_rejections, raise_if_any_rejected
from retailflow.schema import NEW_ORDER_STATUS
from retailflow.sources.scratch import materialize
from retailflow.sources.store import Append, Merge


def process_order_requests(
    spark: SparkSession,
    folder: str,
    store_folder: str | None = None,
    strict: bool = False,
    line_ids_after: int | None = None,
) -> DataFrame:
    """Process all order requests: create orders, add lines, record payments and update statuses.

    Rejected requests go to `rejected_requests`, or fail the whole batch if `strict` is set. Line
    ids up to `line_ids_after` are reserved for other writers, such as the change feed. Returns the
    current state and balance of every order with an accepted request.
    """
    batch = OrderRequestBatch.read(spark, folder, store_folder, is_kind(*ORDER_KINDS))
    store = batch.store
    booked = booking.assign_ids(store, batch.judged(), line_ids_after)
    if strict:
        raise_if_any_rejected(get_rejections(booked))
    updated_store = store.publish(booking.build_booking_writes(batch, booked))
    return booking.get_orders_with_paid_amount(
        updated_store, booking.get_accepted_order_ids(booked)
    ).select(
        "order_id",
        "customer_id",
        "status",
        "total",
        "paid",
        to_money(col("total") - col("paid")).alias("balance"),
    )


def rejected_order_requests(
    spark: SparkSession, folder: str, store_folder: str | None = None
) -> DataFrame:
    """Return the order requests that would be rejected, with the reason. Nothing is applied."""
    batch = OrderRequestBatch.read(spark, folder, store_folder, is_kind(*ORDER_KINDS))
    rejected = batch.judged().filter(~is_accepted())
    return rejected.select("seq", "kind", col("outcome").alias("reason"))


def create_orders(
    spark: SparkSession, folder: str, store_folder: str | None = None
) -> DataFrame:
    """Create a pending order with its first line per request, and return the assigned ids."""
    batch = OrderRequestBatch.read(spark, folder, store_folder, is_kind(CREATE_ORDER))
    booked = _book_requests(batch)
    batch.store.publish(
        booking.sale_writes(batch.store, booked) + batch.journal_writes(booked)
    )
    return booked.select(
        "seq",
        "outcome",
        col("target_id").alias("order_id"),
        "line_id",
        "customer_id",
        "order_date",
        when(is_accepted(), NEW_ORDER_STATUS).alias("status"),
        when(is_accepted(), subtotal()).alias("total"),
    )


def add_order_lines(
    spark: SparkSession, folder: str, store_folder: str | None = None
) -> DataFrame:
    """Add lines to existing orders, and return the order's total and the book's stock after each.

    Requests that reference their order by `order_seq` are left to `process_order_requests`.
    """
    batch = OrderRequestBatch.read(
        spark, folder, store_folder, _targets_stored_order(ADD_LINE)
    )
    store, booked = batch.store, _book_requests(batch)
    store.publish(booking.sale_writes(store, booked) + batch.journal_writes(booked))

    base_columns = ["seq", "outcome", "order_id", "book_id", "line_id"]
    new_lines = booked.filter(is_accepted()).select(
        *base_columns, "quantity", "unit_price"
    )
    totals = with_running(
        new_lines, ["order_id"], ["seq"], {"added": running_sum(subtotal())}
    )
    totals = lookup_join(
        totals,
        booking.aggregate_stored_lines(store, booking.get_accepted_order_ids(booked)),
        "order_id",
    ).select(
        *base_columns,
        to_money(coalesce_zero("line_sum") + col("added")).alias("total_after"),
    )
    stock_levels = with_running(
        new_lines, ["book_id"], ["seq"], {"sold": running_sum(col("quantity"))}
    )
    stock_levels = lookup_join(
        stock_levels, store.read("books"), "book_id", "inner"
    ).selectExpr("seq", "stock - sold AS stock_after")
    return union_by_name(
        [
            totals.join(stock_levels, "seq"),
            booked.filter(~is_accepted()).select(base_columns),
        ]
    )


def register_payments(
    spark: SparkSession, folder: str, store_folder: str | None = None
) -> DataFrame:
    """Record payments against existing orders, and return the order's balance after each.

    Requests that reference their order by `order_seq` are left to `process_order_requests`.
    """
    batch = OrderRequestBatch.read(
        spark, folder, store_folder, _targets_stored_order(REGISTER_PAYMENT)
    )
    store, booked = batch.store, _book_requests(batch)
    payments = booking.get_new_payments(booked)
    store.publish([Append("payments", payments), *batch.journal_writes(booked)])

    base_columns = ["seq", "outcome", "order_id", "amount", "payment_id"]
    payment_columns = [*base_columns, "payment_date", "method"]
    running_payments = with_running(
        payments.select(payment_columns),
        ["order_id"],
        ["seq"],
        {"received": running_sum(col("amount"))},
    )
    balances = lookup_join(
        running_payments,
        booking.get_orders_with_paid_amount(
            store, booking.get_accepted_order_ids(booked)
        ),
        "order_id",
    ).select(
        *payment_columns,
        to_money(expr("total - paid - received")).alias("balance_after"),
    )
    return union_by_name([balances, booked.filter(~is_accepted()).select(base_columns)])


def set_order_status(
    spark: SparkSession, folder: str, store_folder: str | None = None
) -> DataFrame:
    """Set each order's status from its latest valid request. Any transition is allowed.

    Returns every order with its old and new status and its number of valid requests.
    """
    batch = OrderRequestBatch.read(spark, folder, store_folder, is_kind(SET_STATUS))
    store = batch.store
    validated = materialize(batch.judged())
    orders = store.read("sales_orders").withColumnRenamed("status", "old_status")
    status_updates = booking.get_status_updates(store, validated)
    status = coalesce("new_status", "old_status").alias("status")
    updated_orders = orders.join(status_updates, "order_id").withColumn(
        "status", status
    )
    store.publish(
        [Merge("sales_orders", updated_orders), *batch.journal_writes(validated)]
    )
    return orders.join(status_updates, "order_id", "left").select(
        "order_id",
        "old_status",
        status,
        coalesce_zero("request_count").alias("request_count"),
    )


def pay_remainder(
    spark: SparkSession, folder: str, store_folder: str | None = None
) -> DataFrame:
    """Complete split payments by paying each order's total minus the stated first instalment.

    The first instalment itself is not recorded here. Returns the new payments.
    """
    batch = OrderRequestBatch.read(spark, folder, store_folder, is_kind(PAY_REMAINDER))
    store = batch.store
    totals = batch.named_rows("sales_orders").select("order_id", "total")
    booked = booking.assign_ids(
        store, with_remainder(lookup_join(batch.judged(), totals, "order_id"))
    )
    payments = booking.get_new_payments(booked)
    store.publish([Append("payments", payments), *batch.journal_writes(booked)])
    return payments.select(
        "seq", "payment_id", "order_id", "payment_date", "amount", "method"
    )


def _book_requests(batch: OrderRequestBatch) -> DataFrame:
    return booking.assign_ids(batch.store, batch.judged())


def _targets_stored_order(kind: str) -> Column:
    return is_kind(kind) & isnull("order_seq")
