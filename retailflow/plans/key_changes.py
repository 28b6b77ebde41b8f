"""Delete rows and update their ids while preserving referential integrity.

The on-delete rule of each foreign key is declared in `retailflow.schema`, so the functions that
take a `Store` work for any shop table. Folder arguments work as in `retailflow.plans.order_desk`.
Cascading deletes do not change stock or write to the ledger. Job metadata tables, such as
`order_links`, are treated like any other child table, so they never reference the wrong row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from retailflow.functions.money import money_or_zero, coalesce_zero
from retailflow.operators.joins import (
    flag_key_exists,
    lookup_join,
    prune_by_keys,
    union_by_name,
)
from retailflow.operators.requests import (
    ACCEPTED,
    BLOCKED,
    DELETE_BOOK,
    DELETE_CUSTOMER,
    DELETE_ORDER,
    DELETE_PUBLISHER,
    DELETED,
    ID_IN_USE,
    MISSING_VALUE,
    REKEY_BOOK,
    UNKNOWN,
    UNKNOWN_BOOK,
    is_accepted,
    validate_deletes_in_order,
    is_missing_argument,
    is_kind,
)
from retailflow.operators.totals import aggregate_lines, aggregate_payments_by_order
from retailflow.plans.bookkeeping import RequestBatch
from retailflow.schema import (
    CASCADE,
    RESTRICT,
    SET_NULL,
    SHOP_TABLES,
    TABLES,
    Table,
    get_child_references,
)
from retailflow.session import map_concurrently
from retailflow.sources.scratch import materialize, materialize_all
from retailflow.sources.store import Merge, Replace, Store, Write


def delete_restrict(
    spark: SparkSession, folder: str, store_folder: str | None = None
) -> DataFrame:
    """Delete the requested customers and books that no other row references.

    Returns each requested id with its child row count and its outcome: deleted, blocked by child
    rows, or unknown. A blocked delete does not affect the other requests.
    """
    table_by_kind = {DELETE_CUSTOMER: "customers", DELETE_BOOK: "books"}
    outcomes_by_table = apply_delete_requests(
        RequestBatch.open(spark, folder, store_folder, *table_by_kind), table_by_kind
    )
    return union_by_name(
        outcomes.selectExpr(
            f"'{name}' AS table_name",
            f"{SHOP_TABLES[name].id_column} AS row_id",
            "outcome",
            "child_count",
        )
        for name, outcomes in outcomes_by_table.items()
    )


def delete_orders_cascade(
    spark: SparkSession,
    folder: str,
    store_folder: str | None = None,
    with_shipments: bool = False,
) -> DataFrame:
    """Delete the requested orders with their lines and payments, and summarize each delete.

    An order with a shipment in the store cannot be deleted. A new store is seeded with the
    shipments in `folder` only if `with_shipments` is set.
    """
    batch = RequestBatch.open(spark, folder, store_folder, DELETE_ORDER)
    if not with_shipments:
        batch = replace(batch, store=batch.store.unseeded("shipments"))
    store_before = batch.store
    outcomes_by_table = apply_delete_requests(batch, {DELETE_ORDER: "sales_orders"})
    outcomes = outcomes_by_table["sales_orders"]
    lines, payments = (
        lookup_join(
            store_before.read(name), _filter_deleted(outcomes), "order_id", "left_semi"
        )
        for name in ("order_lines", "payments")
    )
    return (
        outcomes.join(aggregate_lines(lines, "order_id"), "order_id", "left")
        .join(aggregate_payments_by_order(payments), "order_id", "left")
        .select(
            "order_id",
            "outcome",
            coalesce_zero("line_count").alias("lines_removed"),
            coalesce_zero("payment_count").alias("payments_removed"),
            money_or_zero("paid").alias("amount_removed"),
        )
    )


def delete_publishers_set_null(
    spark: SparkSession, folder: str, store_folder: str | None = None
) -> DataFrame:
    """Delete the requested publishers, and return each book's publisher before and after."""
    batch = RequestBatch.open(spark, folder, store_folder, DELETE_PUBLISHER)
    store_before = batch.store
    outcomes_by_table = apply_delete_requests(batch, {DELETE_PUBLISHER: "publishers"})
    deleted = _filter_deleted(outcomes_by_table["publishers"])
    return flag_key_exists(
        store_before.read("books"), deleted, "publisher_id", "cleared"
    ).selectExpr(
        "book_id",
        "title",
        "publisher_id AS old_publisher_id",
        "IF(cleared, NULL, publisher_id) AS publisher_id",
        "cleared",
    )


def rekey_books_cascade(
    spark: SparkSession, folder: str, store_folder: str | None = None
) -> DataFrame:
    """Update book ids and their foreign keys, and return each request with its updated line counts.

    All requests are validated against the stored books and applied at once, so an id freed by one
    request is still in use for the others. If requests conflict, only the earliest can be accepted.
    """
    batch = RequestBatch.open(spark, folder, store_folder, REKEY_BOOK)
    store = batch.store
    requests = batch.unhandled("book_id", "new_book_id")
    outcomes = materialize(_validate_rekeys(requests, store.read("books")))
    id_mapping = outcomes.filter(is_accepted()).selectExpr(
        "book_id", "new_book_id AS new_id"
    )
    store.publish(
        build_rekey_writes(store, {"books": id_mapping})
        + batch.journal_writes(outcomes)
    )

    result = outcomes.select("seq", "book_id", "new_book_id", "outcome")
    accepted = result.filter(is_accepted())
    for name in ("order_lines", "purchase_lines"):
        line_counts = (
            lookup_join(store.read(name), accepted, "book_id", "inner")
            .groupBy("seq")
            .count()
        )
        result = result.join(line_counts, "seq", "left").withColumn(
            f"{name}_changed", coalesce_zero("count")
        )
        result = result.drop("count")
    return result


def judge_deletes(store: Store, name: str, ids: DataFrame) -> DataFrame:
    """Return each distinct id with its delete `outcome` and its blocking `child_count`."""
    key = SHOP_TABLES[name].id_column
    ids = ids.select(key).dropna().distinct()
    key_dfs = [store.read(name).selectExpr(key, "true AS is_parent")]
    key_dfs += [
        store.read(child.name).selectExpr(key, "false AS is_parent")
        for child in get_child_tables(store, name, RESTRICT)
    ]
    id_usage = lookup_join(union_by_name(key_dfs), ids, key, "left_semi").groupBy(key)
    id_usage = id_usage.agg(
        bool_or("is_parent").alias("known"),
        count_if(~col("is_parent")).alias("children"),
    )
    outcome = when(col("known"), when(col("children") > 0, BLOCKED).otherwise(DELETED))
    return ids.join(id_usage, key, "left").select(
        key,
        outcome.otherwise(UNKNOWN).alias("outcome"),
        coalesce_zero("children").alias("child_count"),
    )


def build_delete_writes(store: Store, ids: Mapping[str, DataFrame]) -> list[Write]:
    """Build the writes that delete `ids`, keyed by table, and apply CASCADE and SET NULL rules.

    The caller must already have checked the RESTRICT rules.
    """

    def build_merge(table: Table, rules: Mapping[str, str]) -> Merge:
        df = _read_pruned_by_ids(store, table, {name: ids[name] for name in rules})
        delete_condition = lit(False)
        for parent, rule in rules.items():
            key = SHOP_TABLES[parent].id_column
            deleted_flag = f"{parent}_gone"
            df = flag_key_exists(df, ids[parent], key, deleted_flag)
            if rule == CASCADE:
                delete_condition |= col(deleted_flag)
            else:
                df = df.withColumn(key, when(~col(deleted_flag), col(key)))
        affected_rows = df.filter(" OR ".join(f"{parent}_gone" for parent in rules))
        return Merge(table.name, affected_rows, delete_condition)

    rules_by_table: dict[Table, dict[str, str]] = defaultdict(dict)
    for name in ids:
        rules_by_table[SHOP_TABLES[name]][name] = CASCADE
        for rule in (CASCADE, SET_NULL):
            for child in get_child_tables(store, name, rule):
                rules_by_table[child][name] = rule
    return [
        build_merge(table, table_rules) for table, table_rules in rules_by_table.items()
    ]


def build_rekey_writes(
    store: Store, id_mappings: Mapping[str, DataFrame], compact: bool = False
) -> list[Write]:
    """Build the writes that update ids, keyed by table, to `new_id` and cascade to child tables.

    The resulting ids must be unique within each table. Set `compact` when a large part of a table
    changes: the tables are then fully rewritten in one pass. If any key is null or duplicated, it
    falls back to a compacting `Merge`, which defines how such rows are handled.
    """

    def build_write(table: Table, parents: Sequence[str]) -> Write:
        # Junction table pairs may be duplicated or collide, which a merge by key cannot express.
        has_fk_in_key = any(field.name in table.key for field in table.references)
        ids = {name: id_mappings[name] for name in parents}
        df = (
            store.read(table.name)
            if has_fk_in_key or full_rewrite
            else _read_pruned_by_ids(store, table, ids)
        )
        df = df.withColumns({"old_key": struct(table.key), "moved": lit(False)})
        for parent in parents:
            key = SHOP_TABLES[parent].id_column
            updates = {
                key: coalesce("new_id", key),
                "moved": col("moved") | isnotnull("new_id"),
            }
            df = (
                lookup_join(df, id_mappings[parent], key)
                .withColumns(updates)
                .drop("new_id")
            )
        if has_fk_in_key:
            return Replace(table.name, df)
        if full_rewrite:
            return Replace(table.name, df, last_ids.get(table.name))
        df = df.filter("moved").withColumn("vacated", lit(False))
        if table.name in parents:
            freed_keys = df.select("old_key.*").join(
                df.select(table.key), table.key, "left_anti"
            )
            df = union_by_name([df, freed_keys.withColumn("vacated", lit(True))])
        return Merge(table.name, df, col("vacated"), compact)

    parents_by_table: dict[Table, list[str]] = defaultdict(list)
    for name in id_mappings:
        for table in [SHOP_TABLES[name], *get_child_tables(store, name)]:
            parents_by_table[table].append(name)
    names = [table.name for table in parents_by_table]
    full_rewrite = compact and all(
        map_concurrently(store.spark, store.has_unique_keys, names)
    )
    last_ids = (
        _get_last_ids_after_rekey(store, names, id_mappings) if full_rewrite else {}
    )
    return [
        build_write(table, table_parents)
        for table, table_parents in parents_by_table.items()
    ]


def _get_last_ids_after_rekey(
    store: Store, names: Sequence[str], id_mappings: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Return each shop table's id high-water mark, including new ids. A rekey never lowers it."""
    last_ids = store.last_ids(*(name for name in names if name in SHOP_TABLES))
    for name, id_mapping in id_mappings.items():
        if (max_new_id := id_mapping.agg(F.max("new_id")).first()[0]) is not None:
            last_ids[name] = max(last_ids[name], max_new_id)
    return last_ids


def get_child_tables(
    store: Store, name: str, on_delete: str | None = None
) -> list[Table]:
    """Return the store's tables that reference a table, optionally filtered by on-delete rule."""
    return [
        child
        for child, field in get_child_references(name, TABLES)
        if child.name in store.tables and on_delete in (None, field.on_delete)
    ]


def _read_pruned_by_ids(
    store: Store, table: Table, ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Read a superset of the table's rows that match `ids`, which is keyed by parent table."""
    (parent, parent_ids), *other_parents = ids.items()
    df = store.read(table.name)
    return (
        df
        if other_parents
        else prune_by_keys(df, parent_ids, SHOP_TABLES[parent].id_column)
    )


def _filter_deleted(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(col("outcome") == DELETED)


def apply_delete_requests(
    batch: RequestBatch, table_by_kind: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Apply each kind of delete request to its target table, and return the outcomes by table."""
    store = batch.store
    keys = (SHOP_TABLES[name].id_column for name in table_by_kind.values())
    # Materialize because the outcomes, journal and quarantine each read the requests twice.
    requests = materialize(batch.unhandled(*keys))
    requests_by_table = {
        name: requests.filter(is_kind(kind)) for kind, name in table_by_kind.items()
    }
    outcome_dfs = [
        judge_deletes(store, name, ids) for name, ids in requests_by_table.items()
    ]
    outcomes_by_table = dict(zip(requests_by_table, materialize_all(*outcome_dfs)))

    request_outcomes = []
    for kind, name in table_by_kind.items():
        key = SHOP_TABLES[name].id_column
        id_status = outcomes_by_table[name].withColumn(
            "known", col("outcome") != UNKNOWN
        )
        validated = validate_deletes_in_order(
            lookup_join(requests_by_table[name], id_status, key), key, "child_count = 0"
        )
        request_outcomes.append(validated.withColumn("kind", lit(kind)))
    writes = build_delete_writes(
        store,
        {
            name: _filter_deleted(outcomes)
            for name, outcomes in outcomes_by_table.items()
        },
    )
    store.publish(writes + batch.journal_writes(union_by_name(request_outcomes)))
    return outcomes_by_table


def _validate_rekeys(requests: DataFrame, books: DataFrame) -> DataFrame:
    flagged = flag_key_exists(requests, books, "book_id", "book_known")
    flagged = flag_key_exists(
        flagged, books.selectExpr("book_id AS new_book_id"), "new_book_id", "used"
    )
    rejection_reason = (
        when(is_missing_argument(REKEY_BOOK), MISSING_VALUE)
        .when(~col("book_known"), UNKNOWN_BOOK)
        .when(col("used"), ID_IN_USE)
    )
    validated = materialize(flagged.withColumn("fault", rejection_reason))
    result = validated
    for key in ("book_id", "new_book_id"):
        first_seqs = (
            validated.filter("fault IS NULL")
            .groupBy(key)
            .agg(F.min("seq").alias(f"first_{key}"))
        )
        result = lookup_join(result, first_seqs, key)
    conflict = when(expr("least(first_book_id, first_new_book_id) < seq"), "conflict")
    return result.withColumn("outcome", coalesce("fault", conflict, lit(ACCEPTED)))
