"""Full table reloads for a store that already has transaction history.

A delivery brings its own ids, so after a reload an old id may be missing or belong to another row.
References held in job tables, such as the links of earlier requests, are therefore updated in the
same version as the reloaded tables. A reference is remapped if its row is delivered again, and is
otherwise handled as if the row had been deleted. Rows are matched by natural key: customers by
email regardless of id, and orders by the combination of id, date and customer.

As with a delete, a reload never frees ids, so a new row cannot inherit an old row's orphans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from retailflow.functions.text import text_key
from retailflow.operators.joins import lookup_join, rows_naming, union_by_name
from retailflow.schema import (
    JOB_TABLES,
    SALE,
    SET_NULL,
    SHOP_TABLES,
    get_child_references,
)
from retailflow.sources.scratch import materialize
from retailflow.sources.store import Merge, Replace, Store


def publish_reloaded_tables(store: Store, writes: Sequence[Replace]) -> Store:
    """Publish reloaded tables together with the resulting updates to job table references."""
    staged = store.stage(writes)
    replaced_tables = (
        {write.table for write in writes} & set(SHOP_TABLES) & set(store.tables)
    )
    staged.reserve_ids(store.last_ids(*replaced_tables))
    parent_tables = [name for name in _NATURAL_KEY_GETTERS if name in replaced_tables]
    reference_writes = [
        write
        for name in parent_tables
        for write in _build_id_remap_writes(store, staged, name)
    ]
    if SALE.lines in replaced_tables and "issued_lines" in store.tables:
        reference_writes.append(_build_issued_line_write(staged))
    return staged.publish(reference_writes)


def _get_customer_natural_keys(store: Store) -> DataFrame:
    return store.read("customers").select(
        "customer_id", text_key("email").alias("identity")
    )


def _get_order_natural_keys(store: Store) -> DataFrame:
    """Return each order's natural key, falling back to `customer_id` for an unknown customer."""
    orders = lookup_join(
        store.read(SALE.headers), _get_customer_natural_keys(store), "customer_id"
    )
    fallback_customer_id = when(isnull("identity"), col("customer_id")).alias(
        "customer_id"
    )
    natural_key = struct("order_id", "order_date", "identity", fallback_customer_id)
    return orders.select("order_id", natural_key.alias("identity"))


_NATURAL_KEY_GETTERS = {
    "customers": _get_customer_natural_keys,
    SALE.headers: _get_order_natural_keys,
}


def _build_id_remap_writes(
    old_store: Store, new_store: Store, parent_table: str
) -> list[Merge]:
    """Remap job table foreign keys to the reloaded ids, or null. Only changed rows are written."""
    key = SHOP_TABLES[parent_table].id_column
    get_natural_keys = _NATURAL_KEY_GETTERS[parent_table]
    child_tables = {
        table.name: old_store.read(table.name).filter(isnotnull(key))
        for table, field in get_child_references(parent_table, JOB_TABLES)
        if field.on_delete == SET_NULL and table.name in old_store.tables
    }
    if not child_tables:
        return []
    referenced_ids = union_by_name(df.select(key) for df in child_tables.values())
    old_keys = rows_naming(get_natural_keys(old_store), referenced_ids, key)
    new_keys = (
        get_natural_keys(new_store).groupBy("identity").agg(F.min(key).alias("new_id"))
    )
    id_mapping = lookup_join(old_keys, new_keys, "identity").select(key, "new_id")
    changed_ids = materialize(id_mapping.filter(~col(key).eqNullSafe(col("new_id"))))
    return [
        Merge(
            name,
            lookup_join(df, changed_ids, key, "inner").withColumn(key, col("new_id")),
        )
        for name, df in child_tables.items()
    ]


def _build_issued_line_write(new_store: Store) -> Merge:
    """Repoint issued ids to the delivered lines that reuse them, as changes must target those."""
    issued_lines = new_store.read("issued_lines").filter(col("side") == SALE.name)
    delivered_lines = rows_naming(new_store.read(SALE.lines), issued_lines, "line_id")
    mismatched_lines = delivered_lines.join(
        issued_lines, ["line_id", "order_id", "book_id"], "left_anti"
    )
    sale_columns = {"side": lit(SALE.name), "purchase_id": lit(None)}
    return Merge("issued_lines", mismatched_lines.withColumns(sale_columns))
