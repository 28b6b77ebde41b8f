"""Totals per order, purchase, book and customer. All use partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from retailflow.functions.money import money_or_zero, money_sum, coalesce_zero, subtotal
from retailflow.operators.joins import rows_naming


def aggregate_lines(lines: DataFrame, key: str) -> DataFrame:
    """Return `line_count`, `units` and `line_sum` for each value of `key` that has lines."""
    return lines.groupBy(key).agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        money_sum(subtotal()).alias("line_sum"),
    )


def with_derived_totals(headers: DataFrame, lines: DataFrame, key: str) -> DataFrame:
    """Recompute each header's `total` from its lines, adding `stored_total` and `line_count`."""
    return (
        headers.withColumnRenamed("total", "stored_total")
        .join(aggregate_lines(lines, key), key, "left")
        .withColumns(
            {
                "total": money_or_zero("line_sum"),
                "line_count": coalesce_zero("line_count"),
            }
        )
        .drop("line_sum", "units")
    )


def refreshed_totals(
    headers: DataFrame, lines: DataFrame, touched: DataFrame, key: str
) -> DataFrame:
    """Like `with_derived_totals`, but restricted to the headers whose key is in `touched`."""
    filtered_dfs = (rows_naming(df, touched, key) for df in (headers, lines))
    return with_derived_totals(*filtered_dfs, key)


def aggregate_payments_by_order(payments: DataFrame) -> DataFrame:
    """Return `payment_count` and `paid`, net of refunds, for each order id that has payments."""
    return payments.groupBy("order_id").agg(
        count("*").alias("payment_count"), money_sum("amount").alias("paid")
    )


def aggregate_spend_by_customer(orders: DataFrame) -> DataFrame:
    """Return `order_count`, `total_spent` and `last_order_date` per customer id that has orders."""
    return orders.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        money_sum("total").alias("total_spent"),
        F.max("order_date").alias("last_order_date"),
    )
