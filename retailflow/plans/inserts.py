"""Insert rows into any shop table, enforcing all its constraints like a SQL INSERT."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from retailflow.defaults import resolve_timestamp
from retailflow.functions.text import unique_key
from retailflow.operators.changes import to_insert_changes
from retailflow.operators.constraints import (
    build_column_checks,
    cast_to_field_type,
    find_duplicates,
    with_defaults,
)
from retailflow.operators.joins import lookup_join, union_by_name
from retailflow.operators.records import validate_records, get_valid_rows
from retailflow.operators.references import with_broken_reference
from retailflow.operators.running import with_new_ids
from retailflow.operators.totals import refreshed_totals
from retailflow.plans.bookkeeping import (
    to_issued_lines,
    raise_if_any_rejected,
    build_stock_writes,
)
from retailflow.schema import SHOP_TABLES, SIDES, Table
from retailflow.sources.delivery import read_delivery
from retailflow.sources.scratch import materialize
from retailflow.sources.store import Append, Merge, Store, Write


def append_delivery(
    spark: SparkSession,
    folder: str,
    store_folder: str | None = None,
    target: str = "customers",
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Append one target of a CSV delivery to the stored table with new ids, instead of reloading.

    Use this to import another shop's customer or publisher list. Returns each loadable record's
    `line_seq` with its new `row_id`, or with the `rule` and column that caused its rejection.
    """
    table = SHOP_TABLES[target]
    records = validate_records(read_delivery(spark, folder), [target])
    rows = get_valid_rows(records, target, "line_seq AS seq").drop(table.id_column)
    store = Store.open(spark, store_folder, seed=folder)
    _, validated = insert_rows(store, target, rows, resolve_timestamp(loaded_at))
    return validated.selectExpr(
        "seq AS line_seq", f"{table.id_column} AS row_id", "rule", "column_name"
    )


def insert_parquet(
    spark: SparkSession,
    store_folder: str,
    table: str,
    path: str,
    now: datetime | None = None,
    strict: bool = False,
    collated: bool = False,
) -> DataFrame:
    """Insert the rows at a Parquet path into one table of a store, in `seq` order."""
    store = Store.open(spark, store_folder)
    rows = spark.read.parquet(path)
    _, validated = insert_rows(
        store, table, rows, resolve_timestamp(now), strict, collated
    )
    return validated


def insert_rows(
    store: Store,
    name: str,
    rows: DataFrame,
    now: datetime,
    strict: bool = False,
    collated: bool = False,
) -> tuple[Store, DataFrame]:
    """Publish the valid rows; return the store and all input rows with their violated `rule`, if any.

    `rows` must have a unique `seq` that defines their order, and may have any of the table's
    columns in any castable type. Missing columns get their defaults, and ids are generated if the
    id column is missing. Invalid rows are written to `rejected_rows`, or fail the whole call if
    `strict` is set. Inserting lines recomputes their header's total, updates stock and adds ledger
    entries. With `collated`, uniqueness checks on text use the full Unicode collation.
    """
    table = SHOP_TABLES[name]
    generate_ids = table.key_size == 1 and table.id_column not in rows.columns
    validated = _validate_rows(
        store, table, with_defaults(rows, table, now), generate_ids, collated
    )
    if generate_ids:
        id_specs = {table.id_column: (store.last_ids(name)[name], col("rule").isNull())}
        validated = materialize(with_new_ids(validated, ["seq"], id_specs))
    accepted = validated.filter("rule IS NULL")
    rejected = validated.filter("rule IS NOT NULL")
    if strict:
        raise_if_any_rejected(rejected.selectExpr("seq", "rule AS reason"))

    row_key_columns = {"table_name": lit(name), "row_id": col(table.id_column)}
    # A caller-supplied key may belong to a deleted row, which only a merge can restore.
    write_cls = Append if generate_ids else Merge
    writes = [
        write_cls(name, accepted),
        Append("rejected_rows", rejected.withColumns(row_key_columns)),
    ]
    return store.publish(
        writes + _build_line_insert_writes(store, name, accepted, now)
    ), validated.drop("content")


def _validate_rows(
    store: Store, table: Table, rows: DataFrame, generate_ids: bool, collated: bool
) -> DataFrame:
    violation = coalesce(
        *build_column_checks(table.fields[1:] if generate_ids else table.fields)
    )
    non_secret_columns = [field.name for field in table.fields if not field.secret]
    checked = rows.select(
        "seq",
        *(cast_to_field_type(field).alias(field.name) for field in table.fields),
        violation["rule"].alias("rule"),
        violation["column_name"].alias("column_name"),
        to_json(struct(non_secret_columns)).alias("content"),
    )
    parents = {
        f.parent: store.read(f.parent)
        for f in table.references
        if f.parent in store.tables
    }
    checked = with_broken_reference(checked, table, parents)
    broken_ref = col("broken_reference")
    validated = materialize(
        _reject_where(checked, broken_ref.isNotNull(), "reference", broken_ref).drop(
            broken_ref
        )
    )

    stored = store.read(table.name)
    if not generate_ids:
        validated = _reject_duplicate_keys(
            validated, stored, struct(table.key), "key", None
        )
    if field := table.unique_field:
        identity = unique_key(field.name, collated)
        validated = _reject_duplicate_keys(
            validated, stored, identity, "unique", field.name
        )
    return validated


def _reject_duplicate_keys(
    rows: DataFrame,
    stored: DataFrame,
    identity: Column,
    rule: str,
    column_name: str | None,
) -> DataFrame:
    """Reject rows whose `identity` key duplicates that of a stored row or an earlier valid row."""
    candidate_keys = rows.filter("rule IS NULL").select(
        "seq", identity.alias("identity")
    )
    existing_keys = stored.select(identity.alias("identity")).distinct()
    conflicts = [
        lookup_join(candidate_keys, existing_keys, "identity", "left_semi"),
        find_duplicates(candidate_keys, ["identity"], "seq"),
    ]
    duplicates = union_by_name(conflicts).selectExpr("seq", "true AS lost").distinct()
    validated = _reject_where(
        rows.join(duplicates, "seq", "left"), col("lost"), rule, lit(column_name)
    )
    return materialize(validated.drop("lost"))


def _reject_where(
    rows: DataFrame, condition: Column, rule: str, column_name: Column
) -> DataFrame:
    is_newly_rejected = col("rule").isNull() & condition
    return rows.withColumns(
        {
            "rule": when(is_newly_rejected, rule).otherwise(col("rule")),
            "column_name": when(is_newly_rejected, column_name).otherwise(
                col("column_name")
            ),
        }
    )


def _build_line_insert_writes(
    store: Store, name: str, added: DataFrame, now: datetime
) -> list[Write]:
    side = next((side for side in SIDES if side.lines == name), None)
    if side is None:
        return []
    lines = union_by_name([store.read(name), added])
    headers = refreshed_totals(store.read(side.headers), lines, added, side.header_key)
    inserts = to_insert_changes(added, side, col("seq"), lit(now))
    # `seq` is only unique within a call, so each call gets its own source name in the ledger.
    stock_writes = build_stock_writes(store, inserts, f"insert {store.version + 1}")
    return [
        Merge(side.headers, headers),
        Merge("issued_lines", to_issued_lines(inserts)),
        *stock_writes,
    ]
