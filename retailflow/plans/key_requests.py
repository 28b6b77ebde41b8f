"""Delete and rekey rows of any parent table, processing requests in `seq` order.

The input is the `linked_requests` in `folder` that are of kind "delete" or "rekey" and specify a
table. A new store is seeded with all shop tables in `folder`; otherwise folder arguments work as in
`retailflow.plans.order_desk`. Every outcome is recorded in `handled_key_requests`, so reruns are
idempotent. Before publishing, each job checks the written tables to verify that it has introduced
no orphan rows or duplicate ids.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    xxhash64,
)

from retailflow.operators.components import with_component_id
from retailflow.operators.joins import lookup_join, union_by_name
from retailflow.operators.requests import (
    BLOCKED,
    DELETE_ROW,
    DELETED,
    ID_IN_USE,
    MISSING_VALUE,
    MAX_SEQ,
    REKEY_ROW,
    UNKNOWN,
    is_kind,
)
from retailflow.operators.running import running_sum, with_running
from retailflow.operators.serial import process_groups_in_order
from retailflow.plans.bookkeeping import read_journal_since, open_full_store, unhandled
from retailflow.plans.integrity import (
    ROW_KEY_COLUMNS,
    count_rows_per_id,
    select_parent_ids,
    publish_checked,
)
from retailflow.plans.key_changes import build_delete_writes, build_rekey_writes
from retailflow.schema import (
    CASCADE,
    PARENT_TABLES,
    RESTRICT,
    SET_NULL,
    SHOP_TABLES,
    Table,
    get_child_references,
)
from retailflow.sources.scratch import materialize
from retailflow.sources.store import Append, Store
from retailflow.sources.tables import read_table

CHANGED, UNCHANGED = "changed", "unchanged"

_JOURNAL_TABLE = "handled_key_requests"
_COUNT_COLUMN_BY_DELETE_RULE = {
    RESTRICT: "blocking_rows",
    CASCADE: "removed_rows",
    SET_NULL: "cleared_rows",
}
# Dependency order: whether a row can be deleted depends only on deletes in earlier steps.
_DELETE_STEPS = (
    ("sales_orders", "purchases", "authors", "publishers"),
    ("books", "customers", "suppliers"),
    ("categories",),
)
_REKEY_RESULT_SCHEMA = (
    "seq long, table_name string, row_id long, new_id long, outcome string, original_id long, "
    "children_changed long"
)


def delete_parent_rows(
    spark: SparkSession, folder: str, store_folder: str | None = None
) -> DataFrame:
    """Delete rows of any parent table in request order, enforcing all declared on-delete rules.

    A later request can delete a previously blocked row once its children are deleted. Returns each
    request's outcome, with the number of child rows that block it, are deleted or are set to null.
    """
    store, requests = _open(spark, folder, store_folder, DELETE_ROW)
    stored_ids = union_by_name(
        select_parent_ids(store.read(name), name) for name in PARENT_TABLES
    )
    matched_requests = materialize(
        lookup_join(
            requests,
            _filter_requested_rows(requests, stored_ids),
            ROW_KEY_COLUMNS,
            "left_semi",
        )
    )

    delete_seqs: dict[str, DataFrame] = {}
    for names in _DELETE_STEPS:
        blockers = _filter_requested_rows(
            matched_requests, _children(store, names, [RESTRICT], delete_seqs)
        ).groupBy(ROW_KEY_COLUMNS)
        with_blockers = lookup_join(
            matched_requests,
            blockers.agg(F.max("gone").alias("held_until")),
            ROW_KEY_COLUMNS,
        )
        unblocked = with_blockers.filter(col("table_name").isin(*names)).filter(
            "(seq < held_until) IS NOT TRUE"
        )
        first_unblocked = materialize(
            unblocked.groupBy(ROW_KEY_COLUMNS).agg(F.min("seq").alias("end"))
        )
        delete_seqs |= {name: _filter_by_table(first_unblocked, name) for name in names}

    # In descending seq order, a running sum of child deletes gives the children still present.
    children = _filter_requested_rows(
        matched_requests,
        _children(
            store, PARENT_TABLES, list(_COUNT_COLUMN_BY_DELETE_RULE), delete_seqs
        ),
    )
    child_delete_counts = children.groupBy(*ROW_KEY_COLUMNS, "gone", "rule").count()
    timeline = union_by_name([child_delete_counts, matched_requests]).withColumns(
        {
            "backwards": bitwise_not(coalesce("seq", "gone")),
            "is_request": isnotnull("seq"),
        }
    )
    running_counts = {
        name: running_sum(when(col("rule") == rule, col("count")))
        for rule, name in _COUNT_COLUMN_BY_DELETE_RULE.items()
    }
    with_counts = with_running(
        materialize(timeline),
        ROW_KEY_COLUMNS,
        ["backwards", "is_request", "rule"],
        running_counts,
    )
    all_delete_seqs = union_by_name(
        select_parent_ids(df, name, "end") for name, df in delete_seqs.items()
    )
    with_counts = lookup_join(
        with_counts.filter("is_request"), all_delete_seqs, ROW_KEY_COLUMNS
    ).drop(*ROW_KEY_COLUMNS, "kind", "new_id")
    outcome = (
        when(isnull("row_id"), MISSING_VALUE)
        .when(expr("is_request IS NULL OR seq > end"), UNKNOWN)
        .when(expr("seq = end"), DELETED)
        .otherwise(BLOCKED)
    )
    count_columns = (
        when(
            outcome == (BLOCKED if rule == RESTRICT else DELETED), col(name)
        ).otherwise(0)
        for rule, name in _COUNT_COLUMN_BY_DELETE_RULE.items()
    )
    outcomes = requests.join(with_counts, "seq", "left").select(
        "seq", *ROW_KEY_COLUMNS, outcome, *count_columns
    )
    outcomes = materialize(
        outcomes.toDF(
            "seq", *ROW_KEY_COLUMNS, "outcome", *_COUNT_COLUMN_BY_DELETE_RULE.values()
        )
    )
    journal_rows = outcomes.withColumns({"kind": lit(DELETE_ROW), "new_id": lit(None)})
    publish_checked(
        store,
        [
            *build_delete_writes(store, delete_seqs),
            Append(_JOURNAL_TABLE, journal_rows),
        ],
    )
    return outcomes


def rekey_parent_rows(
    spark: SparkSession, folder: str, store_folder: str | None = None
) -> DataFrame:
    """Update ids in any parent table in request order, cascading each update to all child tables.

    Freed ids can be reused, so chains and swaps work. Orphans that already reference a new id
    become the row's children. Returns each request's outcome and, if the id changed, the row's
    original id before all requests and the number of child rows that this request updated.
    """
    store, requests = _open(spark, folder, store_folder, REKEY_ROW)
    complete_requests = requests.dropna(subset=["row_id", "new_id"])
    requested_ids = complete_requests.selectExpr(
        "table_name", "explode(array(row_id, new_id)) AS row_id"
    ).distinct()
    edges = complete_requests.select(
        xxhash64(*ROW_KEY_COLUMNS), xxhash64("table_name", "new_id")
    ).toDF("old", "new")
    requested_ids = with_component_id(
        requested_ids.withColumn("node", xxhash64(*ROW_KEY_COLUMNS)), "node", edges
    )
    requested_ids = materialize(requested_ids.drop("node"))

    id_usage = union_by_name(
        _get_id_usage(store, name, requested_ids) for name in PARENT_TABLES
    )
    events = union_by_name(
        [
            id_usage,
            lookup_join(complete_requests, requested_ids, ROW_KEY_COLUMNS, "inner"),
        ]
    )
    events = events.select(
        "group_id", "seq", *ROW_KEY_COLUMNS, "new_id", "stored", "children"
    )
    results = materialize(
        process_groups_in_order(events, _rekey_in_order, _REKEY_RESULT_SCHEMA)
    )

    id_mapping = results.filter("seq IS NULL").select(*ROW_KEY_COLUMNS, "new_id")
    incomplete_requests = requests.filter("row_id IS NULL OR new_id IS NULL").drop(
        "kind"
    )
    incomplete_requests = incomplete_requests.withColumn("outcome", lit(MISSING_VALUE))
    outcomes = union_by_name([results.filter("seq IS NOT NULL"), incomplete_requests])
    writes = build_rekey_writes(
        store, {name: _filter_by_table(id_mapping, name) for name in PARENT_TABLES}
    )
    publish_checked(
        store,
        [*writes, Append(_JOURNAL_TABLE, outcomes.withColumn("kind", lit(REKEY_ROW)))],
    )
    return outcomes


def _get_id_usage(store: Store, parent: str, requested_ids: DataFrame) -> DataFrame:
    """For each requested id in use, return whether it is `stored` and its `children` count."""
    counts = count_rows_per_id(store, parent)
    key, _, *child_columns = counts.columns
    usage_exprs = (
        f"{parent} > 0 AS stored",
        f"{' + '.join(['0L', *child_columns])} AS children",
    )
    return select_parent_ids(
        counts.join(_filter_by_table(requested_ids, parent), key),
        parent,
        "group_id",
        *usage_exprs,
    )


def _rekey_in_order(events: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each request's outcome, then an old-to-final mapping (null `seq`) per changed id."""
    original_ids = {}
    source_ids = {}
    child_counts = Counter()
    for seq, table, row_id, new_id, is_stored, child_count in events:
        old_key = (table, row_id)
        new_key = (table, new_id)
        if seq is None:
            source_ids[old_key], child_counts[old_key] = [row_id], child_count
            if is_stored:
                original_ids[old_key] = row_id
        elif old_key not in original_ids or new_key in original_ids:
            outcome = (
                UNKNOWN
                if old_key not in original_ids
                else UNCHANGED if old_key == new_key else ID_IN_USE
            )
            yield seq, table, row_id, new_id, outcome, None, None
        else:
            yield seq, table, row_id, new_id, CHANGED, original_ids[
                old_key
            ], child_counts[old_key]
            original_ids[new_key] = original_ids.pop(old_key)
            child_counts[new_key] += child_counts.pop(old_key)
            smaller_group, source_ids[new_key] = sorted(
                [source_ids.pop(old_key), source_ids.get(new_key, [])], key=len
            )
            source_ids[new_key] += smaller_group
    for (table, final_id), initial_ids in source_ids.items():
        changed_ids = (
            initial_id for initial_id in initial_ids if initial_id != final_id
        )
        yield from (
            (None, table, initial_id, final_id, None, None, None)
            for initial_id in changed_ids
        )


def _open(
    spark: SparkSession, folder: str, store_folder: str | None, kind: str
) -> tuple[Store, DataFrame]:
    """Return the store and its unprocessed requests, with `table_name`, `row_id` and `new_id`."""
    store = open_full_store(spark, folder, store_folder)

    def build_id_column(prefix: str) -> Column:
        cases = (
            f"WHEN '{name}' THEN {prefix}{SHOP_TABLES[name].id_column}"
            for name in PARENT_TABLES
        )
        return expr(f"CASE table_name {' '.join(cases)} END")

    feed = (
        read_table(spark, folder, "linked_requests")
        .filter(is_kind(kind) & col("table_name").isin(*PARENT_TABLES))
        .select(
            "seq", "kind", "table_name", build_id_column(""), build_id_column("new_")
        )
        .toDF("seq", "kind", *ROW_KEY_COLUMNS, "new_id")
    )
    return store, materialize(
        unhandled(feed, read_journal_since(store, _JOURNAL_TABLE, feed))
    )


def _filter_by_table(df: DataFrame, name: str) -> DataFrame:
    filtered = df.filter(col("table_name") == name).drop("table_name")
    return filtered.withColumnRenamed("row_id", SHOP_TABLES[name].id_column)


def _filter_requested_rows(requests: DataFrame, df: DataFrame) -> DataFrame:
    return lookup_join(
        df, requests.select(ROW_KEY_COLUMNS).distinct(), ROW_KEY_COLUMNS, "left_semi"
    )


def _children(
    store: Store,
    parents: Sequence[str],
    rules: Sequence[str],
    delete_seqs: Mapping[str, DataFrame],
) -> DataFrame:
    """Return references to `parents` under `rules`, with each child row's delete seq as `gone`."""

    def read_with_delete_seq(child: Table, parent: str) -> DataFrame:
        df = store.read(child.name).withColumn("gone", lit(MAX_SEQ))
        delete_sources = [
            child.name,
            *(fk.parent for fk in child.references if fk.on_delete == CASCADE),
        ]
        for source in (
            name for name in delete_sources if name in delete_seqs and name != parent
        ):
            df = lookup_join(df, delete_seqs[source], SHOP_TABLES[source].id_column)
            df = df.withColumn("gone", least("gone", "end")).drop("end")
        return df

    return union_by_name(
        select_parent_ids(
            read_with_delete_seq(child, parent),
            parent,
            "gone",
            f"'{field.on_delete}' AS rule",
        )
        for parent in parents
        for child, field in get_child_references(parent)
        if field.on_delete in rules
    )
