"""Late-payment risk prediction, for deciding which orders to follow up.

Each customer is assumed to have a constant late-payment rate, drawn from a beta prior fitted to all
customers (empirical Bayes). A customer's risk moves from the overall rate towards their own observed
rate as their history grows.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, datediff, lit

from retailflow.functions.money import coalesce_zero
from retailflow.operators.joins import lookup_join
from retailflow.operators.running import running_sum, with_running
from retailflow.sources.scratch import materialize
from retailflow.sources.tables import Source, read_tables

logger = logging.getLogger(__name__)

# Bounds on the intraclass correlation of a customer's orders, which keep the prior weight finite.
_MIN_CORRELATION, _MAX_CORRELATION = 0.001, 0.9


def predict_late_payment(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2025, 6, 1),
    last_day: date = date(2025, 8, 31),
    days: int = 30,
) -> DataFrame:
    """Predict the `risk` of no payment within `days` for orders from `first_day` to `last_day`.

    Only orders with a positive total are included. The model is trained on orders whose outcome was
    known before `first_day`. `is_late` is the ground-truth label, used to log the ROC AUC.
    """
    orders, payments = read_tables(spark, source, "sales_orders", "payments")
    labelled_orders = with_late_flag(orders.filter("total > 0"), payments, days)
    history = materialize(
        labelled_orders.filter(col("order_date") < first_day - timedelta(days))
        .groupBy("customer_id")
        .agg(count("*").alias("orders"), count_if("is_late").alias("late"))
    )
    prior_rate, prior_weight = fit_prior(history)
    risk = (coalesce_zero("late") + prior_rate * prior_weight) / (
        coalesce_zero("orders") + prior_weight
    )
    orders_to_score = labelled_orders.filter(
        col("order_date").between(first_day, last_day)
    )
    predictions = materialize(
        lookup_join(orders_to_score, history, "customer_id").select(
            "order_id", "customer_id", "is_late", risk.alias("risk")
        )
    )
    logger.info("share of rightly ordered pairs %s", compute_auc(predictions))
    return predictions


def with_late_flag(orders: DataFrame, payments: DataFrame, days: int) -> DataFrame:
    """Add `is_late`, true if an order has no positive payment by `days` days after its date."""
    first_payments = payments.filter("amount > 0").groupBy("order_id")
    first_payments = first_payments.agg(F.min("payment_date").alias("first_paid"))
    is_late = coalesce(datediff("first_paid", "order_date") > days, lit(True))
    return orders.join(first_payments, "order_id", "left").withColumn(
        "is_late", is_late
    )


def fit_prior(history: DataFrame) -> tuple[float, float]:
    """Fit the beta prior and return the overall late rate and its weight as a pseudo-count of orders.

    The weight is estimated by the method of moments: the more overdispersed the per-customer counts
    are, the weaker the prior is relative to a customer's own orders.
    """
    counts = history.selectExpr("double(orders) AS n", "double(late) AS k")
    num_customers, num_orders, num_late, sum_k2_over_n, sum_n2 = counts.selectExpr(
        "count(*)", "sum(n)", "sum(k)", "sum(k * k / n)", "sum(n * n)"
    ).first()
    if not num_customers:
        return 0.5, 1.0
    rate = num_late / num_orders
    variance = rate * (1 - rate)
    excess = sum_k2_over_n - num_late * rate - variance * (num_customers - 1)
    max_excess = variance * (num_orders - sum_n2 / num_orders - (num_customers - 1))
    correlation = min(
        max(excess / max_excess if max_excess > 0 else 0, _MIN_CORRELATION),
        _MAX_CORRELATION,
    )
    return rate, 1 / correlation - 1


def compute_auc(predictions: DataFrame) -> float | None:
    """Compute the ROC AUC: the probability that a late order outranks an on-time one.

    Ties count as half. Pairs are counted from the order counts per risk value and are never
    materialized. Returns None if either class is empty.
    """
    counts_by_risk = predictions.groupBy("risk").agg(
        count_if("is_late").cast("double").alias("late"),
        count_if(~col("is_late")).alias("punctual"),
    )
    cumulative = with_running(
        counts_by_risk, [], ["risk"], {"so_far": running_sum(col("punctual"))}
    )
    auc_expr = (
        "try_divide(sum(late * (so_far - punctual / 2)), sum(late) * sum(punctual))"
    )
    return cumulative.selectExpr(auc_expr).first()[0]
