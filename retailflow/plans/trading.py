"""Run a full trading period on one store: initial build, order requests and the change feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from retailflow.errors import InconsistentStoreError
from retailflow.functions.money import to_money, money_or_zero, coalesce_zero
from retailflow.operators.joins import union_by_name
from retailflow.operators.totals import aggregate_payments_by_order, with_derived_totals
from retailflow.plans.line_changes import FEED_NAME, apply_changes
from retailflow.plans.order_desk import process_order_requests
from retailflow.plans.rebuilds import build_store
from retailflow.schema import PURCHASE, SALE, STOCK_IN, Side
from retailflow.sources.scratch import materialize
from retailflow.sources.store import Store
from retailflow.sources.tables import read_table


def run_trading_period(
    spark: SparkSession,
    folder: str,
    feed_folder: str | None = None,
    store_folder: str | None = None,
    built_at: datetime | None = None,
) -> DataFrame:
    """Build a store, apply the order requests and then the line changes, and reconcile the result.

    Feeds are read from `feed_folder`, which defaults to `folder`. An existing store is not rebuilt
    and the feeds are journaled, so a rerun resumes where the previous run stopped. Returns the
    final total and line count of every order and purchase, the amount paid for each order, and the
    stock and ledger row count of every book. Raises `InconsistentStoreError` if the totals or
    stock do not match the lines or the ledger.
    """
    feed_folder = feed_folder or folder
    store = Store.open(spark, store_folder)
    if not store.version:
        build_store(spark, folder, store.folder, built_at)

    changes = read_table(spark, feed_folder, FEED_NAME)
    sale_lines = [
        changes.filter(col("side") == SALE.name),
        read_table(spark, folder, SALE.lines),
    ]
    max_line_id = (
        union_by_name(df.select("line_id") for df in sale_lines)
        .agg(F.max("line_id"))
        .first()[0]
    )
    process_order_requests(spark, feed_folder, store.folder, line_ids_after=max_line_id)
    store, _ = apply_changes(Store.open(spark, store.folder), changes)

    orders = _build_header_metrics(store, SALE).join(
        aggregate_payments_by_order(store.read("payments")).selectExpr(
            "order_id AS row_id", "paid"
        ),
        "row_id",
        "left",
    )
    metric_dfs = [
        orders.withColumn("paid", money_or_zero("paid")),
        _build_header_metrics(store, PURCHASE),
        _build_book_metrics(store, read_table(spark, folder, "books")),
    ]
    metrics = materialize(union_by_name(metric_dfs))
    if mismatch := metrics.filter("NOT final_value <=> expected").first():
        raise InconsistentStoreError(f"In {store.folder}: {mismatch.asDict()}")
    return metrics.select("table_name", "row_id", "final_value", "entry_count", "paid")


def _build_header_metrics(store: Store, side: Side) -> DataFrame:
    headers = with_derived_totals(
        store.read(side.headers), store.read(side.lines), side.header_key
    )
    return headers.selectExpr(
        f"'{side.headers}' AS table_name",
        f"{side.header_key} AS row_id",
        "stored_total AS final_value",
        "line_count AS entry_count",
        "total AS expected",
    )


def _build_book_metrics(store: Store, opening_stock: DataFrame) -> DataFrame:
    signed_quantity = when(col("kind") == STOCK_IN, col("quantity")).otherwise(
        -col("quantity")
    )
    movements_by_book = store.read("stock_movements").groupBy("book_id")
    return (
        store.read("books")
        .join(
            opening_stock.selectExpr("book_id", "stock AS opening"), "book_id", "left"
        )
        .join(
            movements_by_book.agg(
                count("*").alias("rows"), F.sum(signed_quantity).alias("net")
            ),
            "book_id",
            "left",
        )
        .select(
            lit("books").alias("table_name"),
            col("book_id").alias("row_id"),
            to_money(col("stock")).alias("final_value"),
            coalesce_zero("rows").alias("entry_count"),
            to_money(col("opening") + coalesce_zero("net")).alias("expected"),
        )
    )
