"""Streaming versions of the feed jobs. See `retailflow.streaming.runner` for the folder arguments.

Processed records are tracked in the store and committed in the same version as their effects.
These streams therefore keep no Spark state, need no watermark, and are idempotent on batch replay.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from retailflow.operators.changes import is_valid_change, to_stock_movements
from retailflow.operators.joins import first_per_key, rows_naming, union_by_name
from retailflow.operators.records import (
    validate_record_fields,
    get_valid_rows,
    rejected_records,
)
from retailflow.operators.requests import (
    CREATE_ORDER,
    ORDER_KINDS,
    UNKNOWN_ORDER,
    is_accepted,
    is_kind,
)
from retailflow.plans import booking
from retailflow.plans.bookkeeping import RequestBatch, build_ledger_write
from retailflow.plans.line_changes import (
    FEED_NAME,
    apply_changes,
    summarize_affected_rows,
)
from retailflow.sources.scratch import materialize
from retailflow.sources.store import Merge, Replace, Store
from retailflow.streaming.runner import StreamRunner


def stream_apply_changes(
    spark: SparkSession,
    folder: str,
    store_folder: str | None = None,
    progress_folder: str | None = None,
) -> DataFrame:
    """Apply streaming line changes to sales and purchase lines, totals, stock and the ledger.

    Returns every order, purchase and book affected by the feed so far, with its total or stock
    level and its count of lines or ledger rows.
    """
    runner = StreamRunner(spark, "apply_changes", folder, store_folder, progress_folder)
    store = runner.catch_up(
        runner.read(FEED_NAME, "received_at"),
        lambda store, batch: apply_changes(store, batch)[0],
    )
    return summarize_affected_rows(store, store.read("handled_changes").filter("sound"))


def stream_stock_ledger(
    spark: SparkSession,
    folder: str,
    store_folder: str | None = None,
    progress_folder: str | None = None,
) -> DataFrame:
    """Append each change's stock movement to the ledger exactly once, and return the ledger."""

    def append_movements(store: Store, movements: DataFrame) -> Store:
        return store.publish(
            [build_ledger_write(store, materialize(movements.distinct()), FEED_NAME)]
        )

    runner = StreamRunner(spark, "stock_ledger", folder, store_folder, progress_folder)
    store = runner.catch_up(
        to_stock_movements(
            runner.read(FEED_NAME, "received_at").filter(is_valid_change())
        ),
        append_movements,
    )
    ledger = store.read("stock_movements").filter(col("source") == FEED_NAME)
    return ledger.select(
        "movement_id", "seq", "book_id", "kind", "quantity", "moved_at"
    )


def stream_order_requests(
    spark: SparkSession,
    folder: str,
    store_folder: str | None = None,
    progress_folder: str | None = None,
) -> DataFrame:
    """Process streaming order requests and return every order with an accepted request.

    A request that arrives before its order is created stays in `waiting_requests` until the create
    request arrives. Orders are reported as "stored" with their id, or as "created" with the `seq`
    of their create request.

    Ids of orders created by the stream depend on arrival order, so its requests can reference them
    only by `order_seq` until they are assigned another id. All other orders are referenced by id.
    """
    runner = StreamRunner(
        spark, "order_requests", folder, store_folder, progress_folder
    )
    order_id_floor = runner.store.marks.get("order_id_floor")
    if order_id_floor is None:
        order_id_floor = _get_max_referenced_order_id(runner.store)

    def process_requests(store: Store, requests: DataFrame) -> Store:
        batch = booking.OrderRequestBatch.of(store, requests, is_kind(*ORDER_KINDS))
        seq_only_orders = store.read(booking.ORDER_LINKS_TABLE).filter(
            "streamed AND order_id = created_id"
        )
        requests_with_ids = booking.assign_ids(
            store, batch.judged(seq_only_orders, order_id_floor)
        )
        writes = booking.build_booking_writes(batch, requests_with_ids, streamed=True)
        return store.publish(writes, order_id_floor=order_id_floor)

    store = runner.catch_up(
        runner.read("shop_requests", "received_at"), process_requests
    )
    affected_orders = (
        store.read("handled_requests")
        .filter(is_accepted() & is_kind(*ORDER_KINDS))
        .groupBy("order_id")
        .agg(F.max(when(is_kind(CREATE_ORDER), col("seq"))).alias("created_by"))
    )
    return booking.get_orders_with_paid_amount(store, affected_orders).selectExpr(
        "IF(created_by IS NULL, 'stored', 'created') AS origin",
        "coalesce(created_by, order_id) AS order_ref",
        "status",
        "total",
        "paid",
    )


def give_up_waiting(
    spark: SparkSession, store_folder: str, received_until: datetime
) -> None:
    """Quarantine pending requests received up to `received_until` with outcome `UNKNOWN_ORDER`."""
    store = Store.open(spark, store_folder)
    pending = store.read("waiting_requests")
    is_expired = col("received_at") <= received_until
    rejected = pending.filter(is_expired).withColumn("outcome", lit(UNKNOWN_ORDER))
    pending_write = Replace("waiting_requests", pending.filter(~is_expired))
    store.publish(
        [pending_write, *RequestBatch(store, pending).journal_writes(rejected)]
    )


def _get_max_referenced_order_id(store: Store) -> int:
    """Return the max order id, including orphan lines and payments so no new order adopts them."""
    order_ids = union_by_name(
        store.read(name).select("order_id")
        for name in ("sales_orders", "order_lines", "payments")
    )
    return order_ids.agg(F.max("order_id")).first()[0] or 0


def stream_csv_payments(
    spark: SparkSession,
    folder: str,
    store_folder: str | None = None,
    progress_folder: str | None = None,
) -> DataFrame:
    """Upsert streaming payment CSV lines into `imported_payments`, and return that table.

    Deduplicates by payment id, keeping the valid record with the lowest `line_seq` regardless of
    arrival order.
    """

    def upsert_payments(store: Store, records: DataFrame) -> Store:
        records = materialize(records)
        incoming = get_valid_rows(records, "payments", "line_seq")
        existing = rows_naming(store.read("imported_payments"), incoming, "payment_id")
        deduplicated = first_per_key(
            existing.unionByName(incoming), ["payment_id"], "line_seq"
        )
        return store.publish(
            [
                Merge("imported_payments", deduplicated),
                Merge("rejected_records", rejected_records(records)),
            ]
        )

    runner = StreamRunner(spark, "csv_payments", folder, store_folder, progress_folder)
    records = validate_record_fields(
        runner.read("import_lines", "line_seq"), ["payments"]
    )
    return runner.catch_up(records, upsert_payments).read("imported_payments")
