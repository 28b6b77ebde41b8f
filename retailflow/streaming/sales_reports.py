"""Incremental maintenance of the four sales reports as order lines change.

Each batch is first applied to lines and totals. The before images of the written rows are then
subtracted from the aggregates and their after images added, so the deltas do not depend on the old
values in the change records. The best-seller and publisher reports are derived from the per-book
aggregates.

See `retailflow.streaming.runner` for the folder arguments.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from retailflow.functions.dates import month_label
from retailflow.functions.money import to_money, coalesce_zero, subtotal
from retailflow.operators.joins import prune_by_keys, rows_naming, union_by_name
from retailflow.operators.totals import aggregate_lines
from retailflow.plans import reports
from retailflow.plans.line_changes import FEED_NAME, build_change_writes
from retailflow.schema import PURCHASE, SALE
from retailflow.session import run_concurrently
from retailflow.sources.scratch import materialize
from retailflow.sources.store import Merge, Replace, Store, Write
from retailflow.streaming.runner import StreamRunner

REPORTS = ("sales_by_customer", "monthly_sales", "top_books", "sales_by_publisher")

_BY_CUSTOMER, _BY_MONTH, _TOP_BOOKS, _BY_PUBLISHER = (
    f"current_{name}" for name in REPORTS
)
_BY_BOOK = "current_book_sales"
_SHOWN_VERSION = "sales_reports"


def stream_sales_reports(
    spark: SparkSession,
    folder: str,
    store_folder: str | None = None,
    progress_folder: str | None = None,
) -> DataFrame:
    """Update the customer, monthly, best-seller and publisher reports as order lines change.

    Each report is stored as `current_<report>` and committed with the batch. If another job has
    written to the store in between, the reports are recomputed from the stored tables. Returns the
    union of all reports with columns `report`, `row_key`, `order_count` and `figure`.
    """
    runner = StreamRunner(spark, "sales_reports", folder, store_folder, progress_folder)
    runner.store = _initialize_reports(runner.store)
    changes = runner.read(FEED_NAME, "received_at").filter(col("side") != PURCHASE.name)
    store = runner.catch_up(changes, _apply_batch)

    def normalize_report(name: str) -> DataFrame:
        df = store.read(f"current_{name}")
        order_count = col("order_count") if "order_count" in df.columns else lit(None)
        return df.select(
            lit(name).alias("report"),
            df[0].cast("string").alias("row_key"),
            order_count.alias("order_count"),
            to_money(df[-1]).alias("figure"),
        )

    return union_by_name(map(normalize_report, REPORTS))


def _initialize_reports(store: Store) -> Store:
    if store.marks.get(_SHOWN_VERSION) == [store.folder, store.version]:
        return store
    tables = {name: store.read(name) for name in ("customers", "sales_orders")}
    writes = [
        Replace(_BY_CUSTOMER, reports.sales_by_customer(store.spark, tables)),
        Replace(_BY_MONTH, reports.monthly_sales(store.spark, tables)),
        Replace(_BY_BOOK, aggregate_lines(store.read(SALE.lines), "book_id")),
    ]
    return _publish_reports(store, writes)


def _apply_batch(store: Store, batch: DataFrame) -> Store:
    before = _initialize_reports(store)
    after = before.stage(build_change_writes(before, batch, [SALE])[0])
    sign = col("sign").cast("long")

    def get_signed_images(name: str, key: str) -> DataFrame:
        changed_keys = after.keys_written_since(name, before.state(name))
        return union_by_name(
            rows_naming(snapshot.read(name), changed_keys, key).withColumn(
                "sign", lit(sign_value)
            )
            for snapshot, sign_value in ((before, -1), (after, 1))
        )

    orders = get_signed_images(SALE.headers, "order_id").withColumn(
        "period", month_label("order_date")
    )
    lines = get_signed_images(SALE.lines, "line_id")
    signed_total = sign * col("total")
    book_deltas = {
        "line_count": sign,
        "units": sign * col("quantity"),
        "line_sum": sign * subtotal(),
    }
    writes = run_concurrently(
        store.spark,
        lambda: _build_aggregate_merge(
            before, _BY_CUSTOMER, orders, {"total_spent": signed_total}, "inner"
        ),
        lambda: _build_aggregate_merge(
            before, _BY_MONTH, orders, {"total_sales": signed_total}, "inner"
        ),
        lambda: _build_aggregate_merge(before, _BY_BOOK, lines, book_deltas, "right"),
    )
    return _publish_reports(after, writes)


def _build_aggregate_merge(
    store: Store,
    name: str,
    df: DataFrame,
    changes: Mapping[str, Column],
    join_type: str,
) -> Merge:
    """Build an upsert that adds the summed deltas to the affected rows of an aggregate table."""
    aggregates = store.read(name)
    key = aggregates.columns[0]
    sum_exprs = (F.sum(c).alias(f"{n}_change") for n, c in changes.items())
    deltas = materialize(df.groupBy(key).agg(*sum_exprs))
    candidates = (
        aggregates if name == _BY_MONTH else prune_by_keys(aggregates, deltas, key)
    )
    affected = candidates.join(deltas, key, join_type)
    return Merge(
        name,
        affected.withColumns(
            {n: coalesce_zero(n) + col(f"{n}_change") for n in changes}
        ),
    )


def _publish_reports(store: Store, writes: list[Write]) -> Store:
    staged = store.stage(writes)
    book_sales = staged.read(_BY_BOOK).filter("line_count > 0")
    books = staged.read("books")
    ranking_writes = [
        Replace(_TOP_BOOKS, reports.select_top_books(book_sales, books)),
        Replace(
            _BY_PUBLISHER,
            reports.aggregate_publisher_sales(
                book_sales, books, staged.read("publishers")
            ),
        ),
    ]
    return staged.publish(
        ranking_writes, **{_SHOWN_VERSION: [store.folder, store.version + 1]}
    )
