"""Convert order requests to writes. Shared by the order desk batch, streaming and replay jobs.

`OrderRequestBatch` validates requests against the stored tables, `judge` resolves references to
new orders, `assign_ids` generates line and payment ids, and `build_booking_writes` builds the
resulting writes.

A link (a request's `order_seq`) always identifies the same order. Across runs it is resolved
through `order_links`, which is updated on every delete and id change. A request for an order
that has since been deleted is rejected as "order_deleted".
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, max_by, when

from retailflow.functions.dates import to_utc_date
from retailflow.functions.money import money_or_zero, coalesce_zero
from retailflow.operators.changes import to_insert_changes
from retailflow.operators.joins import (
    prune_by_keys,
    rows_naming,
    materialize_for_broadcast,
    union_by_name,
)
from retailflow.operators.requests import (
    ADD_LINE,
    CREATE_ORDER,
    ORDER_COLUMNS,
    ORDER_DELETED,
    PAYMENT_KINDS,
    SALE_KINDS,
    SET_STATUS,
    flag_known_references,
    resolve_target_orders,
    is_accepted,
    is_kind,
    validate_order_requests,
)
from retailflow.operators.running import with_new_ids
from retailflow.operators.totals import aggregate_lines, aggregate_payments_by_order
from retailflow.plans.bookkeeping import (
    RequestBatch,
    join_original_feed_rows,
    to_issued_lines,
    read_journal_since,
    build_stock_writes,
)
from retailflow.plans.links import ORDER_LINKS
from retailflow.schema import NEW_ORDER_STATUS, SALE
from retailflow.session import run_concurrently
from retailflow.sources.scratch import materialize
from retailflow.sources.store import Append, Merge, Replace, Store, Write
from retailflow.sources.tables import read_table

ORDER_LINKS_TABLE = ORDER_LINKS.table

_SEEN_REQUEST_TABLES = ("handled_requests", "passed_requests")
_GENERATED_ID_TABLES = ("sales_orders", "order_lines", "payments", "stock_movements")


@dataclass(frozen=True)
class OrderRequestBatch(RequestBatch):
    """A batch of order requests that defers any request arriving before its order is created.

    Deferred requests stay in `waiting_requests` and are revalidated by every later batch or stream
    until the request referenced by their `order_seq` arrives. `passed` holds the `seq` of incoming
    requests that this job skips and that do not create an order. `left_waiting` holds the deferred
    requests that belong to another job.
    """

    passed: DataFrame
    left_waiting: DataFrame

    @classmethod
    def of(cls, store: Store, incoming: DataFrame, taken: Column) -> OrderRequestBatch:
        """Build a batch from the incoming and deferred requests that match the `taken` filter."""
        deferred = store.read("waiting_requests")
        skipped_seqs = incoming.filter(~taken & ~is_kind(CREATE_ORDER)).select("seq")
        return cls(
            store,
            deferred.unionByName(incoming).filter(taken),
            skipped_seqs,
            deferred.filter(~taken),
        )

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, store_folder: str | None, taken: Column
    ) -> OrderRequestBatch:
        """Read `shop_requests` from `folder` and build a batch with `of`."""
        store = Store.open(spark, store_folder, seed=folder)
        return cls.of(store, read_table(spark, folder, "shop_requests"), taken)

    def judged(
        self,
        excluded_orders: DataFrame | None = None,
        order_id_floor: int | None = None,
    ) -> DataFrame:
        """Validate the unprocessed requests and return them in the format of `judge`.

        An `order_id` that appears in `excluded_orders` is treated as unknown.
        """
        customers, books, orders = map(
            self.named_rows, ("customers", "books", "sales_orders")
        )
        if excluded_orders is not None:
            excluded = rows_naming(excluded_orders, self.feed, "order_id")
            orders = orders.join(excluded, "order_id", "left_anti")
        flagged = flag_known_references(
            self.unhandled(*ORDER_COLUMNS), customers, books, orders
        )
        return judge(
            self.store, validate_order_requests(flagged), order_id_floor, self.passed
        )

    def journal_writes(self, validated: DataFrame) -> list[Write]:
        """Build the journal writes, deferring early requests instead of marking them processed."""
        deferred = join_original_feed_rows(
            self.feed, validated.filter("creation_unseen").select("seq")
        )
        already_skipped = read_journal_since(self.store, "passed_requests", self.passed)
        return [
            *super().journal_writes(validated.filter("NOT creation_unseen")),
            Replace("waiting_requests", deferred.unionByName(self.left_waiting)),
            Append(
                "passed_requests",
                self.passed.distinct().join(already_skipped, "seq", "left_anti"),
            ),
        ]


def judge(
    store: Store,
    prevalidated: DataFrame,
    order_id_floor: int | None = None,
    skipped_seqs: DataFrame | None = None,
) -> DataFrame:
    """Return the requests with their final `outcome` and, if accepted, their order's `target_id`.

    New orders get consecutive ids above both the table's high-water mark and `order_id_floor`.
    `skipped_seqs` holds the `seq` of other received requests that do not create an order.
    """
    # The store caches the last ids for the subsequent steps.
    prevalidated, _ = run_concurrently(
        store.spark,
        partial(materialize, prevalidated),
        partial(store.last_ids, *_GENERATED_ID_TABLES),
    )
    return validate_materialized_requests(
        store, prevalidated, order_id_floor, skipped_seqs
    )


def validate_materialized_requests(
    store: Store,
    prevalidated: DataFrame,
    order_id_floor: int | None = None,
    skipped_seqs: DataFrame | None = None,
) -> DataFrame:
    """Same as `judge`, but for requests that are already materialized."""
    last_id = _apply_id_floor(
        store.last_ids(*_GENERATED_ID_TABLES)["sales_orders"], order_id_floor
    )
    create_seqs = prevalidated.filter(is_accepted() & is_kind(CREATE_ORDER)).select(
        "seq"
    )
    new_orders = with_new_ids(create_seqs, ["seq"], {"order_id": (last_id, lit(True))})
    seen_dfs = [
        new_orders.withColumn("created_id", col("order_id")),
        prevalidated.select("seq"),
    ]
    if skipped_seqs is not None:
        seen_dfs.append(skipped_seqs)
    if "handled_requests" in store.tables:
        history_dfs = [store.read(name).select("seq") for name in _SEEN_REQUEST_TABLES]
        referenced_seqs = prevalidated.filter("creating_seq < seq").selectExpr(
            "creating_seq AS seq"
        )
        seen_dfs.append(
            rows_naming(
                union_by_name([store.read(ORDER_LINKS_TABLE), *history_dfs]),
                referenced_seqs,
                "seq",
            )
        )
    seen_requests = (
        union_by_name(seen_dfs)
        .groupBy("seq")
        .agg(
            F.max("order_id").alias("order_id"),
            (count("created_id") > 0).alias("created"),
        )
    )
    is_order_deleted = is_accepted() & isnull("target_id")
    return resolve_target_orders(prevalidated, seen_requests).withColumn(
        "outcome", when(is_order_deleted, ORDER_DELETED).otherwise(col("outcome"))
    )


def build_order_link_write(booked: DataFrame, streamed: bool = False) -> Append:
    """Build the append that links each accepted create request to its order.

    `streamed` flags ids that depend on arrival order.
    """
    create_requests = booked.filter(is_accepted() & is_kind(CREATE_ORDER))
    id_columns = dict.fromkeys(("created_id", "order_id"), col("target_id"))
    return Append(
        ORDER_LINKS_TABLE,
        create_requests.withColumns({**id_columns, "streamed": lit(streamed)}),
    )


def _apply_id_floor(last_id: int, floor: int | None) -> int:
    return last_id if floor is None else max(last_id, floor)


def assign_ids(
    store: Store, validated: DataFrame, line_id_floor: int | None = None
) -> DataFrame:
    """Assign consecutive `line_id` or `payment_id` values to accepted requests in `seq` order."""
    # Id assignment reads its input up to four times, so materialize it to validate only once.
    return assign_ids_materialized(store, materialize(validated), line_id_floor)


def assign_ids_materialized(
    store: Store, validated: DataFrame, line_id_floor: int | None = None
) -> DataFrame:
    """Same as `assign_ids`, but for requests that are already materialized."""
    last_ids = store.last_ids("order_lines", "payments")
    last_ids["order_lines"] = _apply_id_floor(last_ids["order_lines"], line_id_floor)
    id_specs = {
        "line_id": (last_ids["order_lines"], is_accepted() & is_kind(*SALE_KINDS)),
        "payment_id": (last_ids["payments"], is_accepted() & is_kind(*PAYMENT_KINDS)),
    }
    return materialize(with_new_ids(validated, ["seq"], id_specs))


def build_booking_writes(
    batch: OrderRequestBatch, booked: DataFrame, streamed: bool = False
) -> list[Write]:
    """Build the order, link, line, payment, stock, ledger and journal writes for `booked`."""
    sales_writes, journal_writes = run_concurrently(
        batch.store.spark,
        partial(sale_writes, batch.store, booked, streamed),
        partial(batch.journal_writes, booked),
    )
    return [
        *sales_writes,
        *journal_writes,
        Append("payments", get_new_payments(booked)),
    ]


def get_new_lines(booked: DataFrame) -> DataFrame:
    """Return the booked requests that add a line, with the `order_lines` columns populated."""
    return booked.filter("line_id IS NOT NULL").withColumn("order_id", col("target_id"))


def get_new_payments(booked: DataFrame) -> DataFrame:
    """Return the booked payment requests, with the `payments` columns populated."""
    amount_columns = [
        column for column in ("remainder", "amount") if column in booked.columns
    ]
    return booked.filter("payment_id IS NOT NULL").withColumns(
        {
            "order_id": col("target_id"),
            "payment_date": to_utc_date("requested_at"),
            "amount": coalesce(*amount_columns),
        }
    )


def build_order_write(store: Store, booked: DataFrame) -> Merge:
    """Build the upsert of new orders and of existing orders with a new line or status.

    Totals are recomputed only for orders with new lines.
    """
    new_orders = booked.filter(is_accepted() & is_kind(CREATE_ORDER)).select(
        col("target_id").alias("order_id"),
        "customer_id",
        "order_date",
        lit(NEW_ORDER_STATUS).alias("status"),
    )
    changed_order_ids = materialize_for_broadcast(
        get_accepted_order_ids(booked.filter(is_kind(ADD_LINE, SET_STATUS)))
    )
    changed_orders = rows_naming(
        store.read("sales_orders"), changed_order_ids, "order_id"
    )
    new_line_sums = aggregate_lines(get_new_lines(booked), "order_id").selectExpr(
        "order_id", "line_sum AS added"
    )
    stored_line_sums = aggregate_stored_lines(
        store,
        materialize_for_broadcast(get_new_lines(booked).select("order_id").distinct()),
    )
    totals = new_line_sums.join(stored_line_sums, "order_id", "left").select(
        "order_id", (col("added") + coalesce_zero("line_sum")).alias("new_total")
    )
    orders = (
        union_by_name([changed_orders, new_orders])
        .join(totals, "order_id", "left")
        .join(get_status_updates(store, booked), "order_id", "left")
        .withColumn("total", coalesce("new_total", "total"))
        .withColumn("status", coalesce("new_status", "status"))
    )
    return Merge("sales_orders", orders)


def get_orders_with_paid_amount(store: Store, order_ids: DataFrame) -> DataFrame:
    """Return the orders in `order_ids`, with its other columns and their payment total as `paid`.

    `order_ids` must be unique on `order_id`.
    """
    payment_totals = aggregate_payments_by_order(
        rows_naming(store.read("payments"), order_ids, "order_id")
    )
    return (
        prune_by_keys(store.read("sales_orders"), order_ids, "order_id")
        .join(order_ids, "order_id")
        .join(payment_totals, "order_id", "left")
        .withColumn("paid", money_or_zero("paid"))
    )


def get_accepted_order_ids(booked: DataFrame) -> DataFrame:
    """Return the distinct `order_id` values of orders with an accepted request."""
    return booked.filter(is_accepted()).selectExpr("target_id AS order_id").distinct()


def aggregate_stored_lines(store: Store, order_ids: DataFrame) -> DataFrame:
    """Aggregate the stored lines of each order in `order_ids`."""
    return aggregate_lines(
        rows_naming(store.read("order_lines"), order_ids, "order_id"), "order_id"
    )


def sale_writes(store: Store, booked: DataFrame, streamed: bool = False) -> list[Write]:
    """Same as `build_booking_writes`, but without the payment and journal writes."""
    lines = get_new_lines(booked)
    inserts = to_insert_changes(lines, SALE, col("seq"), col("requested_at"))
    stock_writes = build_stock_writes(store, inserts, "shop_requests")
    line_writes = [
        Append("order_lines", lines),
        Append("issued_lines", to_issued_lines(inserts)),
    ]
    return [
        build_order_write(store, booked),
        build_order_link_write(booked, streamed),
        *line_writes,
        *stock_writes,
    ]


def get_status_updates(store: Store, validated: DataFrame) -> DataFrame:
    """Return the latest status and the count of accepted status requests for each order.

    `new_status` is null if a later status request has already been processed.
    """
    is_status_update = is_accepted() & is_kind(SET_STATUS)
    latest_requests = (
        validated.filter(is_status_update)
        .groupBy(col("target_id").alias("order_id"))
        .agg(
            F.max("seq").alias("seq"),
            max_by("status", "seq").alias("status"),
            count("*").alias("request_count"),
        )
    )
    processed = read_journal_since(
        store, "handled_requests", validated.filter(is_status_update)
    ).filter(is_status_update)
    latest_processed = processed.groupBy("order_id").agg(
        F.max("seq").alias("handled_seq")
    )
    is_latest = expr("handled_seq IS NULL OR handled_seq < seq")
    return latest_requests.join(latest_processed, "order_id", "left").select(
        "order_id",
        when(is_latest, col("status")).alias("new_status"),
        "request_count",
    )
