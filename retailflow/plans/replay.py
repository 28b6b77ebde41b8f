"""Replay the full log of interleaved request kinds, with the same result as sequential processing.

Folder arguments work as in `retailflow.plans.order_desk`. Each kind behaves as in its own job, but
sees the effects of all earlier requests. Interleaving the kinds adds these rules:

* `order_id` and `customer_id` reference rows stored before the run. Any request may instead give
  the `order_seq` of the request that created its order, or the `customer_seq` of the form that
  inserted or matched its customer. A book is referenced by its id at the time of the request.
* An order or customer from an earlier run counts as stored, whether referenced by id or by link.
* A book that the ledger references cannot be deleted, even after its lines are deleted.
* An id referenced by orphan lines counts as in use, so that no rekeyed book inherits those lines.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, when

from retailflow.operators.changes import INSERT, to_insert_changes, subtotal_delta
from retailflow.operators.customers import (
    evaluate_matched_forms,
    build_customer_upserts,
)
from retailflow.operators.interleaving import (
    ValidationResults,
    uses_order_link,
    validate_interleaved_requests,
    filter_edits_before_delete,
)
from retailflow.operators.joins import (
    last_per_key,
    lookup_join,
    rows_naming,
    materialize_for_broadcast,
    union_by_name,
)
from retailflow.operators.line_edits import build_line_history
from retailflow.operators.requests import (
    CREATE_ORDER,
    DELETE_BOOK,
    DELETE_CUSTOMER,
    DELETE_ORDER,
    EDIT_KINDS,
    FORM_KINDS,
    ORDER_COLUMNS,
    ORDER_KINDS,
    PAY_REMAINDER,
    PAYMENT_KINDS,
    REKEY_BOOK,
    SALE_KINDS,
    is_accepted,
    validate_deletes_in_order,
    is_kind,
    with_remainder,
)
from retailflow.operators.running import running_count, running_sum, with_running
from retailflow.plans import booking
from retailflow.plans.bookkeeping import (
    RequestBatch,
    to_issued_lines,
    build_stock_writes,
)
from retailflow.plans.key_changes import build_delete_writes, build_rekey_writes
from retailflow.plans.line_edits import build_edit_writes, with_edit_outcome
from retailflow.plans.links import (
    CUSTOMER_LINKS,
    ORDER_LINKS,
    build_customer_link_write,
    read_full_request_log,
)
from retailflow.schema import SALE, SHOP_TABLES
from retailflow.sources.scratch import materialize
from retailflow.sources.store import Append, Merge, Store
from retailflow.sources.tables import read_table


def replay_all_requests(
    spark: SparkSession,
    folder: str,
    store_folder: str | None = None,
    with_shipments: bool = False,
) -> DataFrame:
    """Apply all `shop_requests` in `seq` order and publish the result as one store version.

    Returns each request's `outcome` and, where applicable, the ids of the order, line, payment or
    customer that it created or affected. A shipment in the store blocks deletion of its order; a
    new store is seeded with the shipments in `folder` only if `with_shipments` is set.
    """
    log = read_table(spark, folder, "shop_requests").selectExpr(
        "*", "bigint(NULL) AS customer_seq"
    )
    return _replay_log(
        Store.open(spark, store_folder, seed=folder), log, with_shipments
    )


def replay_linked_requests(
    spark: SparkSession,
    folder: str,
    store_folder: str | None = None,
    with_shipments: bool = False,
) -> DataFrame:
    """Like `replay_all_requests`, but also apply `linked_requests` to rows created in the log.

    If a `seq` appears in both feeds, `shop_requests` takes precedence. Key requests are handled by
    their own jobs.
    """
    log = read_full_request_log(spark, folder)
    return _replay_log(
        Store.open(spark, store_folder, seed=folder), log, with_shipments
    )


def _replay_log(store: Store, log: DataFrame, with_shipments: bool) -> DataFrame:
    store = store if with_shipments else store.unseeded("shipments")
    batch = RequestBatch(store, log)
    payload_columns = (
        *ORDER_COLUMNS,
        "customer_seq",
        "new_book_id",
        "publisher_id",
        "person",
    )
    requests = ORDER_LINKS.followed(store, batch.unhandled(*payload_columns))
    requests = materialize(CUSTOMER_LINKS.followed(store, requests))
    validation = validate_interleaved_requests(
        requests, {name: store.read(name) for name in SHOP_TABLES}
    )
    forms = _validate_customer_forms(store, requests, validation)
    customer_deletes = materialize_for_broadcast(
        _with_customer_id(validation.customers.filter(is_kind(DELETE_CUSTOMER)), forms)
    )
    saved_ids = materialize_for_broadcast(
        forms.selectExpr("saved_id AS customer_id").distinct()
    )
    matched_customers = rows_naming(store.read("customers"), saved_ids, "customer_id")

    # Books are referenced by their stored ids until the final rekey step.
    order_requests = validation.trade.drop("book_id").withColumnRenamed(
        "stored_book_id", "book_id"
    )
    validated = _with_target_id(store, order_requests, forms)
    sales = booking.assign_ids_materialized(
        store, validated.filter(is_kind(*SALE_KINDS))
    )
    order_deletes, edits = _resolve_order_links(
        requests, sales, validation.order_deletes
    )
    validation = replace(
        validation, order_deletes=order_deletes, customers=customer_deletes
    )
    new_lines = booking.get_new_lines(sales)
    history = materialize(
        build_line_history(store.read("order_lines"), edits, new_lines)
    )
    edit_changes = history.filter(col("op") != INSERT)
    insert_changes = to_insert_changes(new_lines, SALE, col("seq"), col("requested_at"))
    changes = union_by_name(
        [insert_changes, edit_changes.withColumnRenamed("order_id", "header_id")]
    )
    payment_requests = _resolve_payments(
        store, validated.filter(is_kind(*PAYMENT_KINDS)), changes
    )
    booked = union_by_name(
        [
            sales,
            payment_requests,
            validated.filter(~is_kind(*SALE_KINDS, *PAYMENT_KINDS)),
        ]
    )
    results = materialize(
        _build_results(requests, validation, booked, edit_changes, forms)
    )

    staged = store.stage(
        [
            booking.build_order_write(store, booked),
            booking.build_order_link_write(sales),
            Append("order_lines", new_lines),
            Append("issued_lines", to_issued_lines(insert_changes)),
            Append("payments", booking.get_new_payments(payment_requests)),
            Merge("customers", build_customer_upserts(forms, matched_customers)),
            build_customer_link_write(forms),
            *build_stock_writes(store, changes, "shop_requests"),
            *batch.journal_writes(results.withColumnRenamed("order_id", "target_id")),
        ]
    )
    _stage_deletes_and_rekeys(staged, history, validation).publish()
    return results


def _validate_customer_forms(
    store: Store, requests: DataFrame, validation: ValidationResults
) -> DataFrame:
    forms = requests.filter(is_kind(*FORM_KINDS)).select(
        "seq", "kind", "requested_at", "person"
    )
    last_id = store.last_ids("customers")["customers"]
    return materialize(evaluate_matched_forms(forms, validation.customers, last_id))


def _with_customer_id(df: DataFrame, forms: DataFrame) -> DataFrame:
    """Set `customer_id` to `stored_id`, falling back to the id created by form `inserting_seq`."""
    inserted = forms.filter("inserts").selectExpr("seq AS form", "saved_id")
    joined = lookup_join(
        df.withColumn("form", coalesce("inserting_seq", "seq")), inserted, "form"
    )
    return joined.withColumn("customer_id", coalesce("stored_id", "saved_id"))


def _with_target_id(
    store: Store, order_requests: DataFrame, forms: DataFrame
) -> DataFrame:
    """Like `booking.judge`, but requests for stored orders are not shuffled or materialized."""
    is_for_new_order = isnotnull("creating_seq")
    new_order_requests = _with_customer_id(
        booking.validate_materialized_requests(
            store, order_requests.filter(is_for_new_order)
        ),
        forms,
    )
    target_id = when(is_accepted(), col("order_id"))
    stored_order_requests = order_requests.filter(~is_for_new_order).withColumn(
        "target_id", target_id
    )
    return union_by_name(
        [materialize(new_order_requests), stored_order_requests.drop("creating_seq")]
    )


def _resolve_order_links(
    requests: DataFrame, booked: DataFrame, stored_deletes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Resolve order links to the ids assigned to the new orders.

    Returns all validated order deletes, and all edits except those after their order's deletion.
    """
    created = booked.filter(is_accepted() & is_kind(CREATE_ORDER))
    linked = requests.filter(is_kind(DELETE_ORDER, *EDIT_KINDS) & uses_order_link())
    linked = lookup_join(
        linked, created.selectExpr("seq AS order_seq", "target_id"), "order_seq"
    )
    linked = linked.withColumn("order_id", expr("IF(order_seq < seq, target_id, NULL)"))
    deletes = linked.filter(is_kind(DELETE_ORDER)).withColumn(
        "known", isnotnull("order_id")
    )
    validated = validate_deletes_in_order(deletes, "order_seq", "true").select(
        "seq", "outcome"
    )
    validated = validated.join(deletes.select("seq", "order_id"), "seq")
    deletes = materialize(union_by_name([stored_deletes, validated]))
    delete_seqs = deletes.filter(is_accepted()).selectExpr(
        "order_id", "seq AS order_end"
    )
    edits = filter_edits_before_delete(
        union_by_name([requests.filter(~uses_order_link()), linked]), delete_seqs
    )
    return deletes, materialize(edits)


def _resolve_payments(
    store: Store, payment_requests: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute each remainder payment from the order total at the time of the request.

    This can reject a request, so payment ids are assigned only afterwards.
    """
    is_remainder = is_accepted() & is_kind(PAY_REMAINDER)
    remainder_requests = materialize_for_broadcast(
        payment_requests.filter(is_remainder).selectExpr("seq", "target_id AS order_id")
    )
    deltas = changes.select(
        "seq", col("header_id").alias("order_id"), subtotal_delta().alias("by")
    )
    aggregates = {
        "changes": running_count(col("by").isNotNull()),
        "changed": running_sum(col("by")),
    }
    timeline = materialize(
        union_by_name(
            [remainder_requests, rows_naming(deltas, remainder_requests, "order_id")]
        )
    )
    cumulative_deltas = with_running(
        timeline, ["order_id"], ["seq"], aggregates
    ).filter("by IS NULL")
    orders = rows_naming(
        store.read("sales_orders"), remainder_requests, "order_id"
    ).select("order_id", "total")
    stored_totals = orders.join(
        booking.aggregate_stored_lines(store, remainder_requests), "order_id", "full"
    )
    total_expr = "IF(changes > 0, coalesce(line_sum, 0) + changed, total) AS total"
    totals = lookup_join(cumulative_deltas, stored_totals, "order_id").selectExpr(
        "seq", total_expr
    )
    resolved = materialize(
        with_remainder(
            payment_requests.filter(is_remainder).join(totals, "seq", "left")
        )
    )
    return booking.assign_ids_materialized(
        store, union_by_name([resolved, payment_requests.filter(~is_remainder)])
    )


def _stage_deletes_and_rekeys(
    store: Store, history: DataFrame, validation: ValidationResults
) -> Store:
    """Stage line edits, deletes and rekeys in steps that each write a table at most once."""
    accepted = is_accepted()
    latest_book_changes = last_per_key(
        validation.catalogue.filter(accepted), ["stored_book_id"], "seq"
    )
    latest_book_changes = materialize(
        latest_book_changes.selectExpr("kind", "stored_book_id AS book_id", "new_id")
    )
    deletes_by_table = {
        "publishers": validation.publisher_deletes.filter(accepted),
        "customers": validation.customers.filter(accepted),
        "sales_orders": validation.order_deletes.filter(accepted),
        "books": latest_book_changes.filter(is_kind(DELETE_BOOK)),
    }
    store = store.stage(build_edit_writes(store, history))
    store = store.stage(build_delete_writes(store, deletes_by_table))
    return store.stage(
        build_rekey_writes(
            store,
            {"books": latest_book_changes.filter(is_kind(REKEY_BOOK)).drop("kind")},
        )
    )


def _build_results(
    requests: DataFrame,
    validation: ValidationResults,
    booked: DataFrame,
    edit_changes: DataFrame,
    forms: DataFrame,
) -> DataFrame:
    with_order_ref = requests.withColumn("order_id", coalesce("order_id", "order_seq"))
    edits = with_edit_outcome(
        with_order_ref.filter(is_kind(*EDIT_KINDS)), edit_changes
    ).select("seq", "outcome")
    outcomes_without_ids = [
        validation.catalogue,
        validation.order_deletes,
        validation.customers,
        validation.publisher_deletes,
    ]
    other_outcomes = [
        edits.join(edit_changes.select("seq", "order_id", "line_id"), "seq", "left"),
        forms.selectExpr("seq", "outcome", "saved_id AS customer_id"),
        *(df.select("seq", "outcome") for df in outcomes_without_ids),
    ]
    other_requests = requests.filter(
        isnull("kind") | ~is_kind(*ORDER_KINDS, PAY_REMAINDER)
    )
    id_columns = ("target_id AS order_id", "line_id", "payment_id")
    results = [
        booked.selectExpr("seq", "kind", "outcome", *id_columns),
        other_requests.select("seq", "kind").join(
            union_by_name(other_outcomes), "seq", "left"
        ),
    ]
    return union_by_name(results).fillna("unknown_kind", "outcome")
