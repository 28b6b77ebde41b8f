"""Partition and sort orders, lines and payments for keyed reads, and serve lookups from them.

The layout is defined in `retailflow.sources.copies` and kept in the same store as its source
tables. A new store is seeded from the tables in `folder`; without a store, a job is a dry run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, date_sub, desc, lit

from retailflow.functions.money import money_or_zero, money_sum, coalesce_zero
from retailflow.operators.joins import (
    lookup_join,
    prune_by_keys,
    rows_naming,
    union_by_name,
    deduplicate_feed,
)
from retailflow.operators.requests import CREATE_ORDER, is_kind
from retailflow.plans.key_changes import delete_orders_cascade
from retailflow.plans.order_desk import process_order_requests
from retailflow.schema import NEW_ORDER_STATUS
from retailflow.sources import copies
from retailflow.sources.scratch import materialize
from retailflow.sources.store import Store
from retailflow.sources.tables import read_table

# Table name -> (partitioned copy, parent key that rows are clustered by, amount column).
_DATED_TABLES = {
    "sales_orders": (copies.ORDERS, "customer_id", "total"),
    "payments": (copies.PAYMENTS, "order_id", "amount"),
}


def write_dated_layout(
    spark: SparkSession, folder: str, out_folder: str | None = None
) -> DataFrame:
    """Write copies of orders and payments partitioned by year, and summarize each partition.

    Within a partition, orders are sorted by customer and date and payments by order and date, so
    Parquet statistics let queries skip most files. Use `read_dated` to read the copies.
    """
    partitioned_copies = [copy for copy, _, _ in _DATED_TABLES.values()]
    store = copies.refresh_copies(
        Store.open(spark, out_folder, seed=folder), partitioned_copies
    )
    return union_by_name(
        copy.read(store)
        .groupBy(lit(name).alias("table_name"), "data_year")
        .agg(
            count("*").alias("row_count"),
            F.min(copy.day).alias("first_date"),
            F.max(copy.day).alias("last_date"),
            count_distinct(parent_key).alias("parent_count"),
            money_sum(amount_column).alias("amount_sum"),
        )
        for name, (copy, parent_key, amount_column) in _DATED_TABLES.items()
    )


def read_dated(
    spark: SparkSession,
    store_folder: str,
    name: str,
    first: date,
    last: date = date.max,
) -> DataFrame:
    """Read a date range of "sales_orders" or "payments" from a current layout, pruning by year."""
    return _read_date_range(
        Store.open(spark, store_folder), _DATED_TABLES[name][0], first, last
    )


def refresh_layout(spark: SparkSession, store_folder: str) -> None:
    """Refresh a store's order lookup layout, rewriting only the affected partitions."""
    store = Store.open(spark, store_folder)
    if not store.version:
        raise FileNotFoundError(f"{store_folder} holds no store")
    copies.refresh_copies(store)


def serve_order_lookups(
    spark: SparkSession, folder: str, out_folder: str | None = None, days: int = 30
) -> DataFrame:
    """Build the layout of orders, lines and payments, and run the lookups for incoming orders.

    Lines are sorted by order and book. See `answer_order_lookups` for the result.
    """
    store = copies.refresh_copies(Store.open(spark, out_folder, seed=folder))
    return answer_order_lookups(spark, folder, store.folder, days)


def answer_order_lookups(
    spark: SparkSession, folder: str, layout_folder: str, days: int = 30
) -> DataFrame:
    """For each incoming order, look up the customer's recent orders, payments and units of the book.

    The lookback window starts `days` before the order date and has no end. Requests are read from
    `folder`, and results from the layout in the store `layout_folder`. Raises if it is stale.
    """
    results = _compute_lookup_results(
        Store.open(spark, layout_folder), _read_lookup_requests(spark, folder, days)
    )
    return results.drop("total_sum", "pending_count")


def refresh_order_layout(
    spark: SparkSession, folder: str, store_folder: str | None = None, days: int = 30
) -> DataFrame:
    """Process order requests and then order deletes, refreshing the layout after each `stage`.

    Returns the lookups of `answer_order_lookups` as of the "desk" stage and the "deletes" stage,
    with the `total_sum` and `pending_count` of the recent orders.
    """
    store = copies.refresh_copies(Store.open(spark, store_folder, seed=folder))
    lookups = _read_lookup_requests(spark, folder, days)
    results = []
    stages = {
        "desk": process_order_requests,
        "deletes": partial(delete_orders_cascade, with_shipments=True),
    }
    for stage, run_stage in stages.items():
        run_stage(spark, folder, store.folder)
        store = copies.refresh_copies(Store.open(spark, store.folder))
        results.append(
            _compute_lookup_results(store, lookups).select(
                lit(stage).alias("stage"), "*"
            )
        )
    return union_by_name(results).drop("book_id", "since_date")


def _read_date_range(
    store: Store, copy: copies.PartitionedCopy, first: date, last: date = date.max
) -> DataFrame:
    df = copy.read(store).filter(col("data_year").between(first.year, last.year))
    return df.filter(col(copy.day).between(first, last)).drop("data_year")


def _read_lookup_requests(spark: SparkSession, folder: str, days: int) -> DataFrame:
    requests = read_table(spark, folder, "shop_requests").filter(is_kind(CREATE_ORDER))
    lookups = requests.dropna(subset=["customer_id", "order_date"]).select(
        "seq", "customer_id", "book_id", date_sub("order_date", days).alias("day")
    )
    return materialize(deduplicate_feed(lookups))


def _compute_lookup_results(store: Store, lookups: DataFrame) -> DataFrame:
    start_date = lookups.agg(F.min("day")).first()[0] or date.max
    recent_orders = rows_naming(
        _read_date_range(store, copies.ORDERS, start_date), lookups, "customer_id"
    )
    orders = materialize(recent_orders.withColumnRenamed("order_date", "day"))

    def join_orders(df: DataFrame) -> DataFrame:
        return lookup_join(
            prune_by_keys(df, orders, "order_id"), orders, "order_id", "inner"
        )

    # A payment counts only if both it and its order fall within the lookback window.
    payments = join_orders(
        _read_date_range(store, copies.PAYMENTS, start_date)
    ).selectExpr("customer_id", "least(day, payment_date) AS day", "amount AS paid")
    order_metrics = orders.selectExpr(
        "*",
        "1 AS order_count",
        "total AS total_sum",
        f"int(status = '{NEW_ORDER_STATUS}') AS pending_count",
        "struct(day, order_id) AS latest",
    )
    sum_aggs = dict.fromkeys(
        ("order_count", "total_sum", "pending_count", "paid"), F.sum
    )
    customer_keys = ["customer_id"]
    book_keys = ["customer_id", "book_id"]
    facts = union_by_name([order_metrics, payments])
    customer_totals = _aggregate_since_date(
        lookups, facts, customer_keys, sum_aggs | {"latest": F.max}
    )
    lines = join_orders(copies.LINES.read(store))
    book_units = _aggregate_since_date(lookups, lines, book_keys, {"quantity": F.sum})
    results = lookup_join(
        lookup_join(lookups, customer_totals, [*customer_keys, "day"]),
        book_units,
        [*book_keys, "day"],
    )
    return results.select(
        "seq",
        "customer_id",
        "book_id",
        col("day").alias("since_date"),
        coalesce_zero("order_count").alias("order_count"),
        col("latest.order_id").alias("last_order_id"),
        coalesce_zero("quantity").alias("book_units"),
        money_or_zero("paid").alias("paid"),
        money_or_zero("total_sum").alias("total_sum"),
        coalesce_zero("pending_count").alias("pending_count"),
    )


def _aggregate_since_date(
    lookups: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Callable],
) -> DataFrame:
    """For each lookup key and `day`, aggregate the fact columns from that day onwards.

    Lookups and facts are unioned and reduced to one row per key and day. This avoids a many-to-many
    join between a high-volume customer's lookups and orders.
    """
    timeline = union_by_name(
        [lookups.select(*keys, "day"), facts.select(*keys, "day", *aggs)]
    )
    daily = timeline.groupBy(*keys, "day").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggs.items())
    )
    window = Window.partitionBy(*keys).orderBy(desc("day"))
    return daily.withColumns(
        {name: agg_fn(name).over(window) for name, agg_fn in aggs.items()}
    )
