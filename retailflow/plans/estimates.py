"""Approximate reports that use fixed-size sketches where exact results need a full shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    spark_partition_id,
    year,
)

from retailflow.functions.dates import month_label, month_start
from retailflow.sources.tables import Source, read_table, read_tables

# 2^13 HyperLogLog registers give a standard error of 1.2%; small cardinalities are nearly exact.
_BUYER_SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Tracking this many books keeps the top-k count error below 1/4000 of the lines processed.
_MAX_TRACKED_BOOKS = 10_000
# Halfway between the share that must be reported (1/1000) and the one that must not (1/2000).
_BEST_SELLER_SHARE = 0.00075
_SKETCH_MERGE_TASKS = 256


def approx_best_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Return every book on at least 0.1% of all order lines, with its estimated line count.

    The estimation error is below 0.05% of all lines, and no book with a share under 0.05% is
    returned. Each task emits one sketch, and the sketches are merged in two stages.
    """
    lines = read_table(spark, source, "order_lines").select("book_id")
    sketch = (
        lines.withColumn("merger", spark_partition_id() % _SKETCH_MERGE_TASKS)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(book_id, {_MAX_TRACKED_BOOKS})").alias(
                "sketch"
            ),
            count("*").alias("lines"),
        )
        # Avoid a global aggregation with a single group: Spark fails to merge empty-task sketches.
        .groupBy(expr(f"merger div {_SKETCH_MERGE_TASKS}"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_BOOKS})").alias("sketch"),
            F.sum("lines").alias("all_lines"),
        )
    )
    return (
        sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {_MAX_TRACKED_BOOKS}))", "all_lines"
        )
        .filter(col("count") >= col("all_lines") * _BEST_SELLER_SHARE)
        .selectExpr("item AS book_id", "count AS estimated_lines", "all_lines")
    )


def approx_buyers_by_publisher(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact count of lines sold and approximate distinct buyers per publisher and year."""
    lines, orders, books = read_tables(
        spark, source, "order_lines", "sales_orders", "books"
    )
    approx_buyer_count = hll_sketch_estimate(
        hll_sketch_agg("customer_id", _BUYER_SKETCH_BITS)
    )
    return (
        lines.filter("quantity > 0")
        .join(books.filter("publisher_id IS NOT NULL"), "book_id")
        .join(orders, "order_id")
        .groupBy("publisher_id", year("order_date").alias("order_year"))
        .agg(count("*").alias("line_count"), approx_buyer_count.alias("buyers"))
    )


def approx_order_total_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile of order totals for each month.

    Each percentile is an actual order total, not an interpolated value.
    """
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "total", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        read_table(spark, source, "sales_orders")
        .groupBy(month_start("order_date").alias("month"))
        .agg(count("*").alias("order_count"), quantiles.alias("quantiles"))
        .select(
            month_label("month").alias("period"),
            "order_count",
            *(
                col("quantiles")[index].alias(name)
                for index, name in enumerate(probabilities)
            ),
        )
    )
