"""Batch lookups for the order desk over a feed of incoming requests.

Each function reads `shop_requests` from `source`, and the shop tables from `store_folder` if they
are stored separately. The lookups are read-only: no request is validated or applied.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    min_by,
    struct,
    when,
)

from retailflow.defaults import DEFAULT_AS_OF_DATE
from retailflow.functions.money import to_money, money_or_zero, coalesce_zero
from retailflow.functions.text import is_invalid_enum
from retailflow.operators.joins import (
    lookup_join,
    prune_by_keys,
    rows_naming,
    union_by_name,
    deduplicate_feed,
)
from retailflow.operators.requests import (
    ADD_LINE,
    CREATE_ORDER,
    PAYMENT_KINDS,
    SALE_KINDS,
    SET_STATUS,
    is_kind,
)
from retailflow.operators.totals import (
    aggregate_payments_by_order,
    aggregate_spend_by_customer,
)
from retailflow.plans.layouts import read_dated
from retailflow.schema import ORDER_STATUSES, PAYMENT_METHODS
from retailflow.sources.tables import Source, read_table, read_tables


def customer_total_lookup(
    spark: SparkSession, source: Source, store_folder: str | None = None
) -> DataFrame:
    """Return the customer's spend to date for each incoming order, or 0.00 if none or unknown."""
    feed = read_table(spark, source, "shop_requests").filter(is_kind(CREATE_ORDER))
    requests = deduplicate_feed(feed.select("seq", "customer_id"))
    orders = read_table(spark, store_folder or source, "sales_orders")
    customer_spend = aggregate_spend_by_customer(
        rows_naming(orders, feed, "customer_id")
    )
    return lookup_join(requests, customer_spend, "customer_id").select(
        "seq", "customer_id", money_or_zero("total_spent").alias("total_spent")
    )


def book_stock_lookup(
    spark: SparkSession, source: Source, store_folder: str | None = None
) -> DataFrame:
    """Return the requested book's stock for each incoming order or line, or 0 if unknown."""
    feed = read_table(spark, source, "shop_requests").filter(is_kind(*SALE_KINDS))
    requests = deduplicate_feed(feed.select("seq", "book_id"))
    books = read_table(spark, store_folder or source, "books")
    return lookup_join(requests, books, "book_id").select(
        "seq", "book_id", coalesce_zero("stock").alias("stock")
    )


def order_balance_lookup(
    spark: SparkSession, source: Source, store_folder: str | None = None
) -> DataFrame:
    """Return the paid amount and outstanding balance of every order referenced by a request.

    An unknown order has a null `balance`; `balance_from_zero` treats its total as 0 instead.
    """
    requests = read_table(spark, source, "shop_requests")
    orders, payments = read_tables(
        spark, store_folder or source, "sales_orders", "payments"
    )
    order_ids = requests.select("order_id").dropna().distinct()
    return (
        order_ids.join(
            aggregate_payments_by_order(rows_naming(payments, order_ids, "order_id")),
            "order_id",
            "left",
        )
        .join(rows_naming(orders, order_ids, "order_id"), "order_id", "left")
        .withColumn("paid", money_or_zero("paid"))
        .select(
            "order_id",
            "paid",
            to_money(col("total") - col("paid")).alias("balance"),
            to_money(coalesce_zero("total") - col("paid")).alias("balance_from_zero"),
        )
    )


def recent_customer_orders(
    spark: SparkSession,
    source: Source,
    store_folder: str | None = None,
    as_of: date = DEFAULT_AS_OF_DATE,
    days: int = 30,
    dated: bool = False,
) -> DataFrame:
    """Return orders from `days` before `as_of` onwards for customers with an incoming order.

    With `dated`, read from the copy written by `write_dated_layout`, pruning earlier years.
    """
    requests = read_table(spark, source, "shop_requests")
    customer_ids = (
        requests.filter(is_kind(CREATE_ORDER)).select("customer_id").distinct()
    )
    shop_source = store_folder or source
    start_date = as_of - timedelta(days)
    if dated:
        recent_orders = read_dated(spark, shop_source, "sales_orders", start_date)
    else:
        recent_orders = read_table(spark, shop_source, "sales_orders").filter(
            col("order_date") >= start_date
        )
    return lookup_join(recent_orders, customer_ids, "customer_id", "left_semi").select(
        "order_id", "customer_id", "order_date"
    )


def order_lines_for_books(
    spark: SparkSession, source: Source, store_folder: str | None = None
) -> DataFrame:
    """Return the existing lines that match the order and book of an add-line request."""
    join_keys = ["order_id", "book_id"]
    requested_keys = (
        read_table(spark, source, "shop_requests")
        .filter(is_kind(ADD_LINE))
        .select(join_keys)
    )
    lines = prune_by_keys(
        read_table(spark, store_folder or source, "order_lines"),
        requested_keys,
        "order_id",
    )
    return lookup_join(lines, requested_keys.distinct(), join_keys, "left_semi").select(
        "line_id", *join_keys
    )


def unlisted_request_values(spark: SparkSession, source: Source) -> DataFrame:
    """Count requests by payment method or order status that is not among the allowed values.

    Each spelling is counted separately, which helps identify the client that sends it.
    """
    feed = read_table(spark, source, "shop_requests")
    enum_checks = [
        (is_kind(*PAYMENT_KINDS), "method", PAYMENT_METHODS),
        (is_kind(SET_STATUS), "status", ORDER_STATUSES),
    ]
    invalid_value = coalesce(
        *(
            when(
                kind_filter & is_invalid_enum(col(column), allowed_values),
                struct(
                    lit(column).alias("column_name"), col(column).alias("given_value")
                ),
            )
            for kind_filter, column, allowed_values in enum_checks
        )
    )
    return (
        feed.select("seq", invalid_value.alias("unlisted"))
        .dropna()
        .groupBy("unlisted.column_name", "unlisted.given_value")
        .agg(count_distinct("seq").alias("request_count"))
    )


def first_book_in_stock(
    spark: SparkSession, source: Source, min_stock: int = 5
) -> DataFrame:
    """Return one row with the first book with enough stock and the first customer.

    Intended for placing a test order. Either is null if there is none.
    """
    books, customers = read_tables(spark, source, "books", "customers")
    in_stock = books.filter(col("stock") >= min_stock).select("book_id", "stock")
    return union_by_name([in_stock, customers.select("customer_id")]).agg(
        F.min("book_id").alias("book_id"),
        min_by("stock", "book_id").alias("stock"),
        F.min("customer_id").alias("customer_id"),
    )
