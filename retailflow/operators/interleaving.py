"""Validate interleaved requests of all kinds as if they were applied serially in `seq` order.

Most checks need no sequential processing. An order or publisher exists until its first successful
delete, which is a minimum over its requests. Book deletes and rekeys, and customer inserts and
deletes, are each resolved in one ordered pass per connected component, regardless of the length of
their dependency chains.

One circular dependency remains: a sale requires its book, and also blocks that book's deletion. The
catalog and the sales are therefore validated alternately until no sale follows a changed outcome.
An outcome depends only on earlier requests, so each iteration extends the correct prefix of the
log. One or two iterations are typical; another is needed only when a sale determines the outcome of
a book delete, which in turn determines the outcome of another sale.

Only the first iteration validates everything. Later ones recompute and write only the catalog
components in which a book's first sale has changed, the sales that follow a changed outcome in
those components, and the customers of those sales.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from retailflow.operators.accounts import CUSTOMER_KEY, AccountState
from retailflow.operators.changes import to_stock_movements
from retailflow.operators.components import with_component_id
from retailflow.operators.joins import (
    flag_key_exists,
    lookup_join,
    rows_naming,
    materialize_for_broadcast,
    union_by_name,
)
from retailflow.operators.line_edits import build_line_history
from retailflow.operators.requests import (
    ACCEPTED,
    BLOCKED,
    CREATE_ORDER,
    DELETE_BOOK,
    DELETE_ORDER,
    DELETE_PUBLISHER,
    EDIT_KINDS,
    ID_IN_USE,
    MISSING_VALUE,
    MAX_SEQ,
    ORDER_COLUMNS,
    ORDER_KINDS,
    PAY_REMAINDER,
    REKEY_BOOK,
    SALE_KINDS,
    UNKNOWN,
    UNKNOWN_BOOK,
    resolve_target_orders,
    is_accepted,
    validate_deletes_in_order,
    is_missing_argument,
    is_kind,
    validate_order_requests,
)
from retailflow.operators.revisions import RevisedRows, symmetric_difference
from retailflow.operators.running import previous_non_null, with_running
from retailflow.operators.serial import process_groups_in_order
from retailflow.session import map_concurrently, run_concurrently
from retailflow.sources.scratch import materialize, materialize_all

_BOOK_OUTCOME_SCHEMA = "seq long, kind string, book_id long, new_id long, stored_book_id long, outcome string"
_REFERENCE_CHECKS = (
    ("customers", "customer_id", "customer_known"),
    ("books", "book_id", "book_known"),
    ("sales_orders", "order_id", "order_known"),
)

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class ValidationResults:
    """Validated requests grouped by entity. `stored_book_id` is a book's id before any rekey.

    `trade` is the output of `validate_order_requests` plus the customer of each accepted creation.
    `customers` holds the forms and customer deletes returned by `AccountState.settle`. The others
    have their final `outcome`; `order_deletes` excludes deletes that reference an order by link.
    """

    trade: DataFrame
    catalogue: DataFrame
    customers: DataFrame
    order_deletes: DataFrame
    publisher_deletes: DataFrame


def validate_interleaved_requests(
    requests: DataFrame, tables: Tables
) -> ValidationResults:
    """Validate deduplicated, materialized requests in `seq` order against the shop `tables`."""
    order_deletes = materialize(
        _validate_order_deletes(requests.filter(~uses_order_link()), tables)
    )
    order_delete_seqs = order_deletes.filter(is_accepted()).selectExpr(
        "order_id", "seq AS order_end"
    )
    prevalidated, events, accounts = run_concurrently(
        requests.sparkSession,
        lambda: materialize(
            _prevalidate_order_requests(requests, order_delete_seqs, tables)
        ),
        lambda: _build_catalog_events(requests, order_delete_seqs, tables),
        lambda: AccountState.of(
            requests, tables["customers"], tables["sales_orders"], order_delete_seqs
        ),
    )
    lines = tables["order_lines"]
    edits = _find_blocking_edits(
        filter_edits_before_delete(requests, order_delete_seqs), events, lines
    )
    get_first_movements = partial(
        _get_first_movement_seqs, events=events, edits=edits, lines=lines
    )
    resolved = _resolve_dependent_requests(
        prevalidated, events, accounts, get_first_movements
    )
    return ValidationResults(
        *resolved, order_deletes, _validate_publisher_deletes(requests, tables)
    )


def _resolve_dependent_requests(
    prevalidated: DataFrame,
    events: DataFrame,
    accounts: AccountState,
    get_first_movements: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Iterate to a fixed point and return the final order, catalog and customer outcomes."""
    catalog = RevisedRows(_judge_catalogue(events.withColumn("moved", lit(MAX_SEQ))))
    trade, customers = map(
        RevisedRows, _settle_trade(prevalidated, catalog.rows, accounts)
    )
    movements = None
    while True:
        previous_movements = movements
        movements = materialize(get_first_movements(trade.rows))
        changed_movements = (
            movements
            if previous_movements is None
            else symmetric_difference(previous_movements, movements)
        )
        affected_groups = (
            rows_naming(events, changed_movements, "book_id")
            .select("group_id")
            .distinct()
        )
        affected_events = lookup_join(events, affected_groups, "group_id", "left_semi")
        new_outcomes = _judge_catalogue(
            lookup_join(affected_events, movements, "book_id")
        )
        changed_outcomes = symmetric_difference(
            catalog.rows.join(new_outcomes, "seq", "left_semi"), new_outcomes
        )
        affected_sales = materialize(
            _filter_sales_after_catalog_changes(
                prevalidated, changed_outcomes.filter(is_accepted())
            )
        )
        catalog = catalog.revised(new_outcomes)
        if affected_sales.isEmpty():
            return map_concurrently(
                affected_sales.sparkSession,
                RevisedRows.folded,
                [trade, catalog, customers],
            )

        affected_accounts = accounts.around(
            affected_sales.filter(is_kind(CREATE_ORDER))
        )
        related_creations = affected_accounts.contesting(
            prevalidated.filter(is_kind(CREATE_ORDER))
        )
        to_revalidate = materialize(
            affected_sales.unionByName(related_creations).distinct()
        )
        new_trade, new_customers = _settle_trade(
            to_revalidate, catalog.rows, affected_accounts
        )
        trade = trade.revised(new_trade)
        customers = customers.revised(new_customers)


def uses_order_link() -> Column:
    """Return whether a request references its order by the `seq` of the creating request."""
    return expr("order_id IS NULL AND order_seq IS NOT NULL")


def filter_edits_before_delete(
    requests: DataFrame, order_delete_seqs: DataFrame
) -> DataFrame:
    """Return line edits that have all required arguments and precede any delete of their order."""
    edits = requests.filter(is_kind(*EDIT_KINDS) & ~is_missing_argument(*EDIT_KINDS))
    return lookup_join(edits, order_delete_seqs, "order_id").filter(
        "(seq > order_end) IS NOT TRUE"
    )


def _validate_publisher_deletes(requests: DataFrame, tables: Tables) -> DataFrame:
    delete_requests = requests.filter(is_kind(DELETE_PUBLISHER)).select(
        "seq", "publisher_id"
    )
    deletes = flag_key_exists(
        delete_requests, tables["publishers"], "publisher_id", "known"
    )
    return validate_deletes_in_order(deletes, "publisher_id", "true")


def _validate_order_deletes(requests: DataFrame, tables: Tables) -> DataFrame:
    delete_requests = materialize_for_broadcast(
        requests.filter(is_kind(DELETE_ORDER)).select("seq", "order_id")
    )
    stored_orders, shipped_orders = (
        rows_naming(tables[name].select("order_id"), delete_requests, "order_id")
        for name in ("sales_orders", "shipments")
    )
    deletes = flag_key_exists(delete_requests, stored_orders, "order_id", "known")
    deletes = flag_key_exists(deletes, shipped_orders.distinct(), "order_id", "shipped")
    return validate_deletes_in_order(deletes, "order_id", "NOT shipped")


def _flag_stored_references(trade: DataFrame, tables: Tables) -> DataFrame:
    """Flag foreign keys that exist in the stored tables, like `flag_known_references`.

    Only distinct ids are joined to the tables, and the requests only to the unmatched ids.
    """
    unmatched_ids = (
        trade.select(key).dropna().distinct().join(tables[name], key, "left_anti")
        for name, key, _ in _REFERENCE_CHECKS
    )
    for (_, key, flag_column), ids in zip(
        _REFERENCE_CHECKS, materialize_all(*unmatched_ids)
    ):
        is_stored = isnotnull(key) & ~col("unknown")
        trade = (
            flag_key_exists(trade, ids, key, "unknown")
            .withColumn(flag_column, is_stored)
            .drop("unknown")
        )
    return trade


def _prevalidate_order_requests(
    requests: DataFrame, order_delete_seqs: DataFrame, tables: Tables
) -> DataFrame:
    """Validate order requests assuming all books and linked customers exist and are never removed.

    `until` is the seq at which the order that a request creates or links to is deleted.
    """
    trade = requests.filter(is_kind(*ORDER_KINDS, PAY_REMAINDER))
    trade = trade.select("seq", "kind", *ORDER_COLUMNS, "customer_seq")
    flagged = _flag_stored_references(trade, tables)
    linked_deletes = requests.filter(is_kind(DELETE_ORDER) & uses_order_link()).filter(
        "order_seq < seq"
    )
    delete_seq_dfs = [
        order_delete_seqs.selectExpr(
            "true AS by_id", "order_id AS ref", "order_end AS until"
        ),
        linked_deletes.groupBy(
            lit(False).alias("by_id"), col("order_seq").alias("ref")
        ).agg(F.min("seq").alias("until")),
    ]
    is_create = is_kind(CREATE_ORDER)
    join_keys = {
        "by_id": ~is_create & isnotnull("order_id"),
        "ref": when(is_create, col("seq")).otherwise(
            coalesce("order_id", "order_seq", "seq")
        ),
    }
    is_after_delete = expr("(seq > until) IS TRUE")
    overrides = {
        "order_known": col("order_known") & ~is_after_delete,
        "order_seq": when(is_after_delete, col("seq")).otherwise(col("order_seq")),
        "customer_known": col("customer_known") | isnull("customer_id"),
        "book_stored": col("book_known"),
        "book_known": lit(True),
    }
    joined = lookup_join(
        flagged.withColumns(join_keys),
        materialize_for_broadcast(union_by_name(delete_seq_dfs)),
        list(join_keys),
    )
    return validate_order_requests(
        joined.withColumns(overrides).drop(*join_keys), linked=True
    )


def _build_catalog_events(
    requests: DataFrame, order_delete_seqs: DataFrame, tables: Tables
) -> DataFrame:
    """Return book deletes, rekeys and initial state rows, with their component's `group_id`.

    Each requested book id that appears in the stored tables gets one state row. It records whether
    the book is `stored`, and the seq until which existing rows block its deletion.
    """
    book_requests = requests.filter(is_kind(DELETE_BOOK, REKEY_BOOK)).select(
        "seq",
        "kind",
        "book_id",
        when(is_kind(REKEY_BOOK), col("new_book_id")).alias("new_id"),
    )
    book_ids = materialize_for_broadcast(_get_referenced_book_ids(book_requests))
    reference_dfs = [
        tables["order_lines"].selectExpr("book_id", "order_id", "true AS blocks"),
        tables["purchase_lines"].selectExpr("book_id", "true AS blocks"),
        tables["stock_movements"].selectExpr("book_id", "true AS blocks"),
        tables["books"].selectExpr("book_id", "true AS stored"),
        tables["book_authors"].select("book_id"),
    ]
    references = lookup_join(
        union_by_name(reference_dfs), book_ids, "book_id", "left_semi"
    ).distinct()
    blocked_until = when(col("blocks"), coalesce("order_end", lit(MAX_SEQ)))
    book_states = lookup_join(references, order_delete_seqs, "order_id").groupBy(
        "book_id"
    )
    book_states = book_states.agg(
        bool_or("stored").alias("stored"), F.max(blocked_until).alias("held_until")
    )
    grouped = with_component_id(
        union_by_name([book_requests, book_states]),
        "book_id",
        book_requests.select("book_id", "new_id"),
    )
    return materialize(grouped.withColumn("group_id", coalesce("group_id", "seq")))


def _get_referenced_book_ids(book_requests: DataFrame) -> DataFrame:
    return book_requests.selectExpr(
        "explode(array(book_id, new_id)) AS book_id"
    ).distinct()


def _judge_catalogue(events: DataFrame) -> DataFrame:
    columns = [
        "group_id",
        "seq",
        "kind",
        "book_id",
        "new_id",
        "stored",
        "held_until",
        "moved",
    ]
    return materialize(
        process_groups_in_order(
            events.select(columns), _resolve_book_events, _BOOK_OUTCOME_SCHEMA
        )
    )


def _resolve_book_events(events: Iterator[tuple]) -> Iterator[tuple]:
    """Replay one component's events in order and yield the outcome of each delete or rekey.

    `books` maps each current id to the book's stored id and the seq range in which it is deletable.
    """
    books, orphaned_ids = {}, set()
    for (
        seq,
        kind,
        book_id,
        new_id,
        is_stored,
        blocked_until,
        first_movement_seq,
    ) in events:
        if seq is None and is_stored:
            deletable_from = -MAX_SEQ if blocked_until is None else blocked_until
            books[book_id] = book_id, range(
                deletable_from,
                MAX_SEQ if first_movement_seq is None else first_movement_seq,
            )
        elif seq is None:
            orphaned_ids.add(book_id)
        else:
            stored_id, deletable_seqs = books.get(book_id, (None, None))
            if book_id is None or (kind == REKEY_BOOK and new_id is None):
                outcome = MISSING_VALUE
            elif stored_id is None:
                outcome = UNKNOWN if kind == DELETE_BOOK else UNKNOWN_BOOK
            elif kind == DELETE_BOOK:
                outcome = ACCEPTED if seq in deletable_seqs else BLOCKED
            else:
                outcome = (
                    ID_IN_USE if new_id in books or new_id in orphaned_ids else ACCEPTED
                )
            if outcome == ACCEPTED and kind == REKEY_BOOK:
                books[new_id] = books[book_id]
            if outcome == ACCEPTED:
                del books[book_id]
            yield seq, kind, book_id, new_id, stored_id, outcome


def _find_blocking_edits(
    edits: DataFrame, events: DataFrame, lines: DataFrame
) -> DataFrame | None:
    """Return edits whose stock movement could block a book delete that order deletes would allow.

    Returns None if there are no such edits.
    """
    unblocked_books = events.filter(col("held_until") < MAX_SEQ)
    deleted_order_ids = (
        lookup_join(lines, unblocked_books, "book_id", "left_semi")
        .select("order_id")
        .distinct()
    )
    blocking_edits = materialize(
        lookup_join(edits, deleted_order_ids, "order_id", "left_semi")
    )
    return None if blocking_edits.isEmpty() else blocking_edits


def _with_stored_book_id(trade: DataFrame, accepted_changes: DataFrame) -> DataFrame:
    """Add `stored_book_id` by resolving each sale's `book_id` through prior deletes and rekeys."""
    sales = trade.filter(is_kind(*SALE_KINDS)).select("book_id", "seq")
    # Wrap the stored id in an array to distinguish a released id ([NULL]) from an unchanged one.
    timeline = [
        lookup_join(
            sales, _get_referenced_book_ids(accepted_changes), "book_id", "left_semi"
        ),
        accepted_changes.selectExpr("book_id", "seq", "array(bigint(NULL)) AS book"),
        accepted_changes.filter(is_kind(REKEY_BOOK)).selectExpr(
            "new_id AS book_id", "seq", "array(stored_book_id) AS book"
        ),
    ]
    id_mappings = with_running(
        union_by_name(timeline),
        ["book_id"],
        ["seq"],
        {"holder": previous_non_null(col("book"))},
    )
    id_mappings = id_mappings.filter("book IS NULL AND holder IS NOT NULL").select(
        "seq", "holder"
    )
    stored_id = expr("IF(holder IS NULL, IF(book_stored, book_id, NULL), holder[0])")
    joined = trade.join(materialize(id_mappings), "seq", "left")
    return joined.withColumn("stored_book_id", stored_id).drop("holder", "book_stored")


def _filter_sales_after_catalog_changes(
    trade: DataFrame, catalog_changes: DataFrame
) -> DataFrame:
    """Return the sales that follow one of the given deletes or rekeys involving their book id."""
    references = catalog_changes.selectExpr(
        "explode(array(book_id, new_id)) AS book_id", "seq"
    )
    first_change_seqs = references.groupBy("book_id").agg(
        F.min("seq").alias("first_named")
    )
    sales = lookup_join(
        trade.filter(is_kind(*SALE_KINDS)), first_change_seqs, "book_id", "inner"
    )
    return sales.filter("seq > first_named").select(trade.columns)


def _settle_trade(
    prevalidated: DataFrame, catalog: DataFrame, accounts: AccountState
) -> tuple[DataFrame, DataFrame]:
    """Resolve customer requests and reject sales whose customer or book is missing at their seq."""
    trade = _with_stored_book_id(prevalidated, catalog.filter(is_accepted()))
    is_create = is_kind(CREATE_ORDER)
    has_book = col("stored_book_id").isNotNull()
    active_until = when(has_book, coalesce("until", lit(MAX_SEQ)))
    creations = materialize(trade.filter(is_accepted() & is_create))
    customer_matches, customers = accounts.settle(
        creations.withColumn("until", active_until)
    )
    trade = union_by_name(
        [
            creations.join(customer_matches, "seq", "left"),
            trade.filter(~(is_accepted() & is_create)),
        ]
    )
    outcome = (
        when(~is_accepted(), col("outcome"))
        .when(is_create & coalesce(*CUSTOMER_KEY).isNull(), "unknown_customer")
        .when(is_kind(*SALE_KINDS) & ~has_book, UNKNOWN_BOOK)
        .otherwise(ACCEPTED)
    )
    return materialize(trade.withColumn("outcome", outcome)), customers


def _get_first_movement_seqs(
    trade: DataFrame, events: DataFrame, edits: DataFrame | None, lines: DataFrame
) -> DataFrame:
    """Return the first new stock movement's seq per book not permanently blocked by stored rows."""
    deletable_books = events.filter(
        f"stored AND held_until IS DISTINCT FROM {MAX_SEQ}"
    ).select("book_id")
    sales = trade.filter(is_accepted() & is_kind(*SALE_KINDS))
    sales = sales.withColumn("book_id", col("stored_book_id"))
    movements = _get_added_lines(
        rows_naming(sales, deletable_books, "book_id"), trade
    ).select("book_id", "seq")
    if edits is not None:
        added_lines = _get_added_lines(rows_naming(sales, edits, "order_id"), trade)
        edit_movements = to_stock_movements(
            build_line_history(lines, edits, added_lines)
        ).select("book_id", "seq")
        movements = movements.union(
            rows_naming(edit_movements, deletable_books, "book_id")
        )
    return movements.groupBy("book_id").agg(F.min("seq").alias("moved"))


def _get_added_lines(sales: DataFrame, trade: DataFrame) -> DataFrame:
    """Return sales on existing or newly created orders as order lines with a null `line_id`."""
    null_id = lit(None).cast("bigint")
    creation_seqs = sales.selectExpr("creating_seq AS seq")
    creations = rows_naming(trade.filter(is_kind(CREATE_ORDER)), creation_seqs, "seq")
    creations = creations.withColumns({"order_id": null_id, "created": is_accepted()})
    added_lines = resolve_target_orders(sales, creations).filter(is_accepted())
    return added_lines.withColumns({"order_id": col("target_id"), "line_id": null_id})
