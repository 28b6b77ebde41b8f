"""Process orders that reference a newly signed-up customer by form instead of by customer id.

Folder arguments work as in `retailflow.plans.order_desk`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from retailflow.operators.joins import lookup_join, union_by_name, deduplicate_feed
from retailflow.operators.requests import (
    CREATE_ORDER,
    DELETE_CUSTOMER,
    FORM_KINDS,
    ORDER_COLUMNS,
    flag_known_references,
    is_kind,
    validate_order_requests,
)
from retailflow.operators.running import with_new_ids
from retailflow.plans import booking
from retailflow.plans.bookkeeping import RequestBatch
from retailflow.plans.customers import build_form_writes
from retailflow.plans.integrity import publish_checked
from retailflow.plans.key_changes import apply_delete_requests, build_rekey_writes
from retailflow.plans.links import CUSTOMER_LINKS, read_full_request_log
from retailflow.sources.scratch import materialize
from retailflow.sources.store import Store, Write


def follow_customer_links(
    spark: SparkSession, folder: str, store_folder: str | None = None
) -> DataFrame:
    """Upsert, delete and renumber customers, then process the orders that link to their forms.

    Reads both request feeds. A customer with stored orders is not deleted. Each of the four steps
    is idempotent and is published separately.

    Returns each create_order request without `customer_id` with its `outcome` and `order_id`, the
    `saved_id` assigned to its form, and that customer's current `customer_id` and `email`, which
    are null if the customer has been deleted.
    """
    log = materialize(read_full_request_log(spark, folder))
    store = Store.open(spark, store_folder, seed=folder)
    store = store.publish(
        build_form_writes(RequestBatch(store, log.filter(is_kind(*FORM_KINDS))))
    )
    customer_deletes = CUSTOMER_LINKS.followed(
        store, log.filter(is_kind(DELETE_CUSTOMER))
    )
    apply_delete_requests(
        RequestBatch(store, materialize(customer_deletes)),
        {DELETE_CUSTOMER: "customers"},
    )

    store = Store.open(spark, store.folder)
    store = publish_checked(store, build_customer_renumber_writes(store), ["customers"])
    linked = log.filter(is_kind(CREATE_ORDER) & isnull("customer_id"))
    store = publish_checked(
        store, build_linked_order_writes(RequestBatch(store, linked)), ["customers"]
    )
    return _collect_outcomes(
        store, deduplicate_feed(linked.select("seq", "customer_id", "customer_seq"))
    )


def build_customer_renumber_writes(store: Store) -> list[Write]:
    """Build writes that reassign the existing customer ids in ascending `created_at` order.

    The changes cascade to orders and links. Only ids already in use are assigned, so no customer
    inherits an orphan order.
    """
    customers = materialize(store.read("customers").select("created_at", "customer_id"))
    rank_spec = {"place": (0, lit(True))}
    ranked_customers = with_new_ids(customers, ["created_at", "customer_id"], rank_spec)
    ranked_ids = with_new_ids(
        customers.selectExpr("customer_id AS new_id"), ["new_id"], rank_spec
    )
    id_mapping = (
        ranked_customers.join(ranked_ids, "place")
        .filter("new_id <> customer_id")
        .select("customer_id", "new_id")
    )
    return build_rekey_writes(store, {"customers": materialize(id_mapping)})


def build_linked_order_writes(batch: RequestBatch) -> list[Write]:
    """Build writes that create a batch's orders, resolving any links to forms from earlier runs."""
    store = batch.store
    requests = CUSTOMER_LINKS.followed(
        store, batch.unhandled(*ORDER_COLUMNS, "customer_seq")
    )
    resolved_batch = RequestBatch(store, materialize(requests))
    referenced_rows = map(
        resolved_batch.named_rows, ("customers", "books", "sales_orders")
    )
    validated = validate_order_requests(
        flag_known_references(resolved_batch.feed, *referenced_rows), linked=True
    )
    booked = booking.assign_ids(store, booking.judge(store, validated))
    return [*booking.sale_writes(store, booked), *batch.journal_writes(booked)]


def _collect_outcomes(store: Store, linked: DataFrame) -> DataFrame:
    resolved = CUSTOMER_LINKS.followed(store, linked, "saved_id")
    handled = materialize(resolved.join(store.read("handled_requests"), "seq"))
    emails = store.read("customers").select("customer_id", "email")
    outcomes = [
        lookup_join(handled, emails, "customer_id", "inner"),
        handled.filter("customer_id IS NULL"),
    ]
    return union_by_name(outcomes).select(
        "seq", "outcome", "order_id", "saved_id", "customer_id", "email"
    )
