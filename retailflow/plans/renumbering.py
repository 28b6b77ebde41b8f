"""Purge and renumber orders while requests that reference them are still pending.

Folder arguments work as in `retailflow.plans.order_desk`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from retailflow.operators.joins import (
    lookup_join,
    rows_naming,
    union_by_name,
    deduplicate_feed,
)
from retailflow.operators.requests import (
    ACCEPTED,
    ADD_LINE,
    DELETE_CUSTOMER,
    ORDER_DELETED,
    ORDER_KINDS,
    REGISTER_PAYMENT,
    SET_STATUS,
    is_accepted,
    is_kind,
)
from retailflow.operators.running import with_new_ids
from retailflow.plans import booking
from retailflow.plans.integrity import publish_checked
from retailflow.plans.key_changes import build_delete_writes, build_rekey_writes
from retailflow.sources.scratch import materialize
from retailflow.sources.store import Store, Write
from retailflow.sources.tables import read_table

_COMPACTION_THRESHOLD = 0.25


def follow_order_links(
    spark: SparkSession, folder: str, store_folder: str | None = None
) -> DataFrame:
    """Process orders, purge and renumber them, then process the requests that link to them.

    The purge deletes the unshipped orders of customers who requested deletion. Each of the four
    steps is idempotent, and is checked for new orphans before it is published. The feed is assumed
    to be complete, so a link to a missing request is quarantined immediately.

    Returns each request without `order_id` as "rejected", "order_deleted" or "accepted", with its
    order's original id as `created_id` and, if accepted, the current state of that order.
    """
    requests = read_table(spark, folder, "shop_requests")
    is_linked = is_kind(ADD_LINE, REGISTER_PAYMENT, SET_STATUS) & isnull("order_id")
    steps = (
        partial(
            _build_order_desk_writes,
            requests=requests,
            taken=is_kind(*ORDER_KINDS) & ~is_linked,
        ),
        partial(purge_writes, customers=requests.filter(is_kind(DELETE_CUSTOMER))),
        renumbering_writes,
        partial(_build_order_desk_writes, requests=requests, taken=is_linked),
    )
    store = Store.open(spark, store_folder, seed=folder)
    for build_writes in steps:
        store = publish_checked(
            store, build_writes(store), ("customers", "books", "sales_orders")
        )
    return _collect_outcomes(
        store, deduplicate_feed(requests.filter(is_linked).select("seq", "order_seq"))
    )


def purge_writes(store: Store, customers: DataFrame) -> list[Write]:
    """Build writes that delete the customers' unshipped orders, cascading to lines and payments."""
    orders = rows_naming(store.read("sales_orders"), customers, "customer_id").select(
        "order_id"
    )
    shipped = store.read("shipments").select("order_id").distinct()
    unshipped = materialize(orders.join(shipped, "order_id", "left_anti"))
    return build_delete_writes(store, {"sales_orders": unshipped})


def renumbering_writes(store: Store) -> list[Write]:
    """Build writes that renumber all orders consecutively from 1, by date and then by current id.

    The new ids cascade to lines, payments, shipments and links. Orphan rows that already reference
    a new id become part of that order. If many ids change, these tables are rewritten in full, so
    that later reads avoid the cost of merging a patch.
    """
    sort_columns = ["order_date", "order_id"]
    orders = materialize(store.read("sales_orders").select(sort_columns))
    id_mapping = with_new_ids(orders, sort_columns, {"new_id": (0, lit(True))}).filter(
        "new_id <> order_id"
    )
    id_mapping = materialize(id_mapping.drop("order_date"))
    should_compact = id_mapping.count() > _COMPACTION_THRESHOLD * orders.count()
    return build_rekey_writes(store, {"sales_orders": id_mapping}, should_compact)


def _build_order_desk_writes(
    store: Store, requests: DataFrame, taken: Column
) -> list[Write]:
    batch = booking.OrderRequestBatch.of(store, requests, taken)
    validated = batch.judged().withColumn("creation_unseen", lit(False))
    return booking.build_booking_writes(batch, booking.assign_ids(store, validated))


def _collect_outcomes(store: Store, linked: DataFrame) -> DataFrame:
    handled = linked.join(store.read("handled_requests"), "seq")
    had_order = col("outcome").isin(ACCEPTED, ORDER_DELETED)
    links = store.read(booking.ORDER_LINKS_TABLE).selectExpr(
        "seq AS order_seq", "created_id"
    )
    resolved = materialize(lookup_join(handled.filter(had_order), links, "order_seq"))
    accepted = resolved.filter(is_accepted())
    orders_with_paid = booking.get_orders_with_paid_amount(
        store, accepted.select("order_id").distinct()
    )
    outcomes = [
        lookup_join(accepted, orders_with_paid, "order_id"),
        resolved.filter(~is_accepted()),
        handled.filter(~had_order).withColumn("outcome", lit("rejected")),
    ]
    return union_by_name(outcomes).select(
        "seq",
        "kind",
        "outcome",
        "created_id",
        "order_id",
        "customer_id",
        "status",
        "total",
        "paid",
    )
