"""Merge another shop's full CSV delivery into this shop, assigning new ids.

A new store is seeded from all shop tables in `folder`. Without `store_folder`, this is a dry run.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    rtrim,
    when,
    xxhash64,
)

from retailflow.defaults import resolve_timestamp
from retailflow.functions.money import to_money
from retailflow.functions.text import text_key
from retailflow.operators.changes import (
    to_insert_changes,
    to_stock_movements,
    apply_stock_movements,
)
from retailflow.operators.constraints import with_defaults
from retailflow.operators.joins import lookup_join, union_by_name
from retailflow.operators.records import (
    CORE_TARGETS,
    validate_records,
    get_valid_rows,
    rejected_records,
)
from retailflow.operators.running import with_new_ids
from retailflow.operators.totals import with_derived_totals
from retailflow.plans.bookkeeping import (
    to_issued_lines,
    build_ledger_write,
    open_full_store,
)
from retailflow.plans.integrity import publish_checked
from retailflow.schema import SALE, SHOP_TABLES, Field
from retailflow.session import map_concurrently
from retailflow.sources.delivery import Bindings, Delivery
from retailflow.sources.scratch import materialize
from retailflow.sources.store import Append, Store, Write

MATCHED = "matched"
ORPHAN = "orphan"
INSERTED = "inserted"

# In dependency order: each table references only tables from earlier steps.
_MERGE_STEPS = (
    ("publishers", "authors", "customers"),
    ("books", "sales_orders"),
    ("book_authors", "order_lines", "payments"),
)
_SINGLE_KEY_TARGETS = [name for name in CORE_TARGETS if SHOP_TABLES[name].key_size == 1]
_FINAL_VALUE_COLUMNS = {"sales_orders": "total", "books": "stock"}
_MAPPING = "merged_records"
_QUARANTINE = "unmerged_records"


def merge_delivery(
    spark: SparkSession,
    folder: str,
    store_folder: str | None = None,
    loaded_at: datetime | None = None,
    bindings: Bindings | None = None,
) -> DataFrame:
    """Merge a delivery's catalogue, customers, orders and payments, remapping every foreign key.

    An existing publisher or customer is "matched" by name or email. A record whose foreign key
    resolves to no matched or inserted row is an "orphan", and is quarantined in `unmerged_records`
    with the rejected records. All others are "inserted"; their lines determine order totals, reduce
    stock and are logged in the ledger. Existing rows are never modified. The merge is idempotent,
    because a delivery is identified by a checksum of its records.

    Returns each loadable record's `outcome`, its `row_id` in the shop, its remapped foreign keys,
    and an order's total or a book's stock. `merged_records` stores these alongside the source id.
    """
    store = open_full_store(spark, folder, store_folder)
    lines = Delivery.open(spark, folder, bindings).lines(CORE_TARGETS)
    records = validate_records(lines, CORE_TARGETS)
    record_hash = xxhash64("table_name", rtrim("content", lit("\r"))).cast(
        "decimal(28,0)"
    )
    delivery_id = "delivery {}/{}".format(
        *records.agg(count("*"), F.sum(record_hash)).first()
    )
    is_current_delivery = col("delivery") == delivery_id
    if (
        union_by_name(map(store.read, (_MAPPING, _QUARANTINE)))
        .filter(is_current_delivery)
        .isEmpty()
    ):
        store = publish_checked(
            store,
            _build_merge_writes(
                store, records, delivery_id, resolve_timestamp(loaded_at)
            ),
            _SINGLE_KEY_TARGETS,
        )
    return store.read(_MAPPING).filter(is_current_delivery).drop("delivery", "given_id")


def _build_merge_writes(
    store: Store, records: DataFrame, delivery_id: str, loaded_at: datetime
) -> list[Write]:
    remapped: dict[str, DataFrame] = {}
    for table_names in _MERGE_STEPS:
        remap_table = partial(_remap_ids, store, records, remapped)
        remapped |= dict(
            zip(table_names, map_concurrently(store.spark, remap_table, table_names))
        )

    new_rows = {
        name: df.filter(col("outcome") == INSERTED) for name, df in remapped.items()
    }
    line_inserts = to_insert_changes(
        new_rows[SALE.lines], SALE, col("line_seq"), lit(loaded_at)
    )
    new_rows[SALE.headers] = with_derived_totals(
        new_rows[SALE.headers], new_rows[SALE.lines], SALE.header_key
    )
    new_rows["books"] = apply_stock_movements(
        new_rows["books"], to_stock_movements(line_inserts)
    )

    mapping_columns = ["line_seq", "table_name", "outcome", "given_id", "row_id"]
    outcomes = union_by_name(
        df.select(*mapping_columns, "broken") for df in remapped.values()
    )
    mapping_dfs = [outcomes.filter(col("outcome") != INSERTED)]
    for name, df in new_rows.items():
        references = zip(_get_core_references(name), ("first_ref", "second_ref"))
        detail_columns = [col(field.name).alias(column) for field, column in references]
        if name in _FINAL_VALUE_COLUMNS:
            detail_columns.append(
                to_money(col(_FINAL_VALUE_COLUMNS[name])).alias("final_value")
            )
        mapping_dfs.append(df.select(*mapping_columns, *detail_columns))
    orphans = records.join(
        outcomes.select("line_seq", "broken").dropna(), "line_seq"
    ).withColumns({"rule": lit("reference"), "column_name": col("broken")})
    audit_tables = {
        _MAPPING: union_by_name(mapping_dfs),
        _QUARANTINE: rejected_records(union_by_name([records, orphans])),
    }
    return [
        *(
            Append(name, with_defaults(df, SHOP_TABLES[name], loaded_at))
            for name, df in new_rows.items()
        ),
        *(
            Append(name, df.withColumn("delivery", lit(delivery_id)))
            for name, df in audit_tables.items()
        ),
        Append("issued_lines", to_issued_lines(line_inserts)),
        build_ledger_write(store, to_stock_movements(line_inserts), delivery_id),
    ]


def _get_core_references(name: str) -> list[Field]:
    return [
        field for field in SHOP_TABLES[name].references if field.parent in CORE_TARGETS
    ]


def _remap_ids(
    store: Store, records: DataFrame, parents: Mapping[str, DataFrame], name: str
) -> DataFrame:
    """Remap a table's valid records to shop ids, adding `outcome` and any `broken` foreign key."""
    table = SHOP_TABLES[name]
    key = SHOP_TABLES[name].id_column
    null_columns = (
        "string(NULL) AS broken",
        "bigint(NULL) AS given_id",
        "bigint(NULL) AS row_id",
    )
    df = get_valid_rows(records, name, "line_seq", "table_name", *null_columns)
    for field in _get_core_references(name):
        parent_ids = parents[field.parent].selectExpr(
            f"given_id AS {field.name}", "row_id AS found"
        )
        broken_reference = coalesce("broken", when(isnull("found"), field.name))
        joined = lookup_join(df.filter(isnotnull(field.name)), parent_ids, field.name)
        joined = joined.withColumns(
            {"broken": broken_reference, field.name: col("found")}
        ).drop("found")
        df = (
            union_by_name([joined, df.filter(isnull(field.name))])
            if field.optional
            else joined
        )
    if unique_field := table.unique_field:
        match_key = text_key(unique_field.name).alias("text")
        existing_ids = (
            store.read(name).groupBy(match_key).agg(F.min(key).alias("row_id"))
        )
        df = lookup_join(df.drop("row_id").select("*", match_key), existing_ids, "text")

    outcome = when(isnotnull("row_id"), MATCHED).when(isnotnull("broken"), ORPHAN)
    df = materialize(df.withColumn("outcome", outcome.otherwise(INSERTED)))
    if name not in _SINGLE_KEY_TARGETS:
        return df
    id_specs = {"new_id": (store.last_ids(name)[name], col("outcome") == INSERTED)}
    numbered = with_new_ids(df, ["line_seq"], id_specs).withColumn("given_id", col(key))
    row_id = coalesce("row_id", "new_id")
    return materialize(numbered.withColumns({key: row_id, "row_id": row_id}))
