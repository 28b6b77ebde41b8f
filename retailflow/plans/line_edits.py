"""Apply order line updates and deletes, and propagate them to totals, stock and the ledger.

Folder arguments behave as in `retailflow.plans.order_desk`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from retailflow.operators.changes import (
    to_line_rows,
    get_latest_changes,
    stock_delta,
    subtotal_delta,
)
from retailflow.operators.joins import flag_key_exists
from retailflow.operators.line_edits import build_line_history, with_running_order_total
from retailflow.operators.requests import (
    ACCEPTED,
    DELETE_LAST_LINE,
    DELETE_LINE,
    EDIT_KINDS,
    MISSING_VALUE,
    UPDATE_LINE,
    is_missing_argument,
)
from retailflow.plans.bookkeeping import RequestBatch, build_stock_writes
from retailflow.schema import SALE
from retailflow.sources.scratch import materialize
from retailflow.sources.store import Merge, Store, Write


def update_order_lines(
    spark: SparkSession, folder: str, store_folder: str | None = None
) -> DataFrame:
    """Update the quantity and price on the first line of each requested order.

    Returns the requests that matched a line, with the stock delta and order total after each.
    """
    return _apply_line_edits(spark, folder, store_folder, [UPDATE_LINE]).select(
        "seq",
        "order_id",
        "line_id",
        "book_id",
        "old_quantity",
        "new_quantity",
        stock_delta().alias("stock_change"),
        "total_after",
    )


def delete_order_lines(
    spark: SparkSession, folder: str, store_folder: str | None = None
) -> DataFrame:
    """Delete the first or last line of each requested order and return its units to stock.

    Returns the deleted lines, with the order's remaining line count and total after each.
    """
    return _apply_line_edits(
        spark, folder, store_folder, [DELETE_LINE, DELETE_LAST_LINE]
    ).select(
        "seq",
        "kind",
        "order_id",
        "line_id",
        "book_id",
        col("old_quantity").alias("quantity"),
        "lines_left",
        "total_after",
    )


def _apply_line_edits(
    spark: SparkSession, folder: str, store_folder: str | None, kinds: Sequence[str]
) -> DataFrame:
    batch = RequestBatch.open(spark, folder, store_folder, *kinds)
    store = batch.store
    requests = batch.unhandled("requested_at", "order_id", "quantity", "unit_price")
    edits = requests.filter(~is_missing_argument(*kinds))
    history = materialize(build_line_history(store.read("order_lines"), edits))
    store.publish(
        build_edit_writes(store, history)
        + build_stock_writes(store, history, "shop_requests")
        + batch.journal_writes(with_edit_outcome(requests, history))
    )
    return with_running_order_total(history)


def with_edit_outcome(edits: DataFrame, changes: DataFrame) -> DataFrame:
    """Add an `outcome` to each edit request: accepted if it produced a row in `changes`."""
    outcome = when(is_missing_argument(*EDIT_KINDS), MISSING_VALUE).when(
        col("reached"), ACCEPTED
    )
    flagged = flag_key_exists(edits, changes, "seq", "reached")
    return flagged.withColumn("outcome", outcome.otherwise("no_line")).drop("reached")


def build_edit_writes(store: Store, history: DataFrame) -> list[Write]:
    """Build the merges for the edited lines and their order totals from the line history."""
    changed_lines = to_line_rows(
        get_latest_changes(history.withColumnRenamed("order_id", "header_id")), SALE
    )
    total = F.max("stored_sum") + F.sum(subtotal_delta())
    totals = history.groupBy("order_id").agg(total.alias("total"))
    orders = store.read("sales_orders").drop("total").join(totals, "order_id")
    return [
        Merge("order_lines", changed_lines, col("removed")),
        Merge("sales_orders", orders),
    ]
