"""Accounts receivable reports. Refunds reduce the amount paid, and balances are never clamped."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull, isnull, lit, when

from retailflow.defaults import DEFAULT_AS_OF_DATE
from retailflow.functions.dates import month_label, month_start
from retailflow.functions.money import to_money, money_sum, coalesce_zero
from retailflow.functions.text import full_name, match_enum_value
from retailflow.operators.running import running_sum, with_running
from retailflow.operators.totals import aggregate_payments_by_order
from retailflow.schema import NEW_SHIPMENT_STATUS, SHIPMENT_STATUSES
from retailflow.sources.scratch import materialize
from retailflow.sources.tables import Source, read_table, read_tables


def paid_by_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total paid for each order id with payments, whether or not the order exists."""
    return aggregate_payments_by_order(read_table(spark, source, "payments")).select(
        "order_id", "paid"
    )


def payments_by_order_and_month(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate payments by order and month, with the month-end balance (null if no such order)."""
    payments, orders = read_tables(spark, source, "payments", "sales_orders")
    monthly_payments = payments.groupBy(
        "order_id", month_start("payment_date").alias("month")
    ).agg(count("*").alias("payment_count"), money_sum("amount").alias("paid"))
    # Each window partition has one row per month, however many payments the order has.
    running_window = Window.partitionBy("order_id").orderBy("month")
    return (
        monthly_payments.withColumn(
            "paid_to_date", to_money(F.sum("paid").over(running_window))
        )
        .join(orders, "order_id", "left")
        .select(
            "order_id",
            month_label("month").alias("period"),
            "payment_count",
            "paid",
            "paid_to_date",
            to_money(col("total") - col("paid_to_date")).alias("balance"),
        )
    )


def customer_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's orders and payments with a running balance.

    Orders increase the balance and payments reduce it. Within a day, orders come first.
    """
    orders, payments = read_tables(spark, source, "sales_orders", "payments")
    charges = orders.selectExpr(
        "customer_id",
        "false AS is_payment",
        "order_id AS entry_id",
        "order_id",
        "order_date AS entry_date",
        "total AS amount",
    )
    credits = payments.join(orders, "order_id").selectExpr(
        "customer_id",
        "true AS is_payment",
        "payment_id AS entry_id",
        "order_id",
        "payment_date AS entry_date",
        "-amount AS amount",
    )
    return with_running(
        materialize(charges.unionByName(credits)),
        ["customer_id"],
        ["entry_date", "is_payment", "entry_id"],
        {"balance": running_sum(col("amount"))},
    ).select(
        "customer_id",
        when(col("is_payment"), "payment").otherwise("order").alias("entry_kind"),
        "entry_id",
        "order_id",
        "entry_date",
        to_money(col("amount")).alias("amount"),
        to_money(col("balance")).alias("balance"),
    )


def receivables_aging(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return each customer's outstanding balance on `as_of`, bucketed by order age in days.

    An overpaid order does not offset an open one.
    """
    customers, orders, payments = read_tables(
        spark, source, "customers", "sales_orders", "payments"
    )
    open_orders = (
        orders.filter(col("order_date") <= as_of)
        .join(
            aggregate_payments_by_order(payments.filter(col("payment_date") <= as_of)),
            "order_id",
            "left",
        )
        .withColumn("due", col("total") - coalesce_zero("paid"))
        .filter("due > 0")
    )
    age_days = datediff(lit(as_of), "order_date")
    aging_buckets = {
        "due_0_30": age_days <= 30,
        "due_31_60": age_days.between(31, 60),
        "due_61_90": age_days.between(61, 90),
        "due_over_90": age_days > 90,
    }
    outstanding = open_orders.groupBy("customer_id").agg(
        count("*").alias("open_orders"),
        F.min("order_date").alias("oldest_date"),
        *(
            money_sum(when(in_bucket, col("due"))).alias(bucket)
            for bucket, in_bucket in aging_buckets.items()
        ),
        money_sum("due").alias("total_due"),
    )
    return outstanding.join(customers, "customer_id", "left").select(
        "customer_id",
        full_name().alias("customer"),
        "open_orders",
        "oldest_date",
        *aging_buckets,
        "total_due",
    )


def order_to_cash(spark: SparkSession, source: Source) -> DataFrame:
    """Return every order with its ship date, the amount due on that date and its settlement date.

    An order is settled on the first payment date from which its balance stays at or below zero,
    so a later refund reopens it. Dates and durations that do not apply are null.
    """
    orders, shipments, payments = read_tables(
        spark, source, "sales_orders", "shipments", "payments"
    )
    is_shipped = (
        match_enum_value(col("status"), SHIPMENT_STATUSES) != NEW_SHIPMENT_STATUS
    )
    shipment_summary = shipments.groupBy("order_id").agg(
        count("*").alias("shipment_count"),
        F.min(when(is_shipped, col("ship_date"))).alias("shipped_date"),
    )
    daily_payments = payments.groupBy("order_id", "payment_date").agg(
        F.sum("amount").alias("amount")
    )
    order_days = orders.join(shipment_summary, "order_id", "left").join(
        daily_payments, "order_id", "left"
    )

    # Each window partition has one row per day, however many payments the order has.
    order_window = Window.partitionBy("order_id")
    payment_date = col("payment_date")
    running_window = order_window.orderBy("payment_date")
    order_days = order_days.withColumn(
        "is_open", col("total") > F.sum("amount").over(running_window)
    )
    order_days = order_days.withColumn(
        "last_open", F.max(when(col("is_open"), payment_date)).over(order_window)
    )
    order_summary = order_days.groupBy(
        "order_id", "order_date", "total", "shipment_count", "shipped_date"
    ).agg(
        F.sum(when(payment_date <= col("shipped_date"), col("amount"))).alias(
            "prepaid"
        ),
        F.min(
            when(isnull("last_open") | (payment_date > col("last_open")), payment_date)
        ).alias("settled_date"),
    )
    amount_due = when(
        isnotnull("shipped_date"), to_money(col("total") - coalesce_zero("prepaid"))
    )
    return order_summary.select(
        "order_id",
        "order_date",
        "total",
        coalesce_zero("shipment_count").alias("shipment_count"),
        "shipped_date",
        amount_due.alias("due_at_shipping"),
        "settled_date",
        datediff("shipped_date", "order_date").alias("days_to_ship"),
        datediff("settled_date", "order_date").alias("days_to_settle"),
    )
