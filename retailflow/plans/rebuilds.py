"""Jobs that rebuild tables from those in `folder` and overwrite them in the store at `out_folder`.

Without `out_folder`, a job is a dry run against a temporary store. Both folders may point to the
same store, except for `build_store`, whose input must contain the opening stock.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from retailflow.defaults import resolve_timestamp
from retailflow.functions.text import check_status
from retailflow.operators.changes import (
    to_insert_changes,
    to_stock_movements,
    apply_stock_movements,
)
from retailflow.operators.figures import build_row_metrics, sum_metrics_by_label
from retailflow.operators.joins import union_by_name
from retailflow.operators.references import (
    get_checkable_references,
    with_broken_reference,
)
from retailflow.operators.totals import with_derived_totals
from retailflow.plans.bookkeeping import open_store_for_overwrite
from retailflow.schema import SHOP_TABLES, SIDES, STOCK_IN, TABLES, TRADE_TABLES, Table
from retailflow.session import map_concurrently
from retailflow.sources.scratch import materialize, materialize_all, new_scratch_path
from retailflow.sources.store import Replace, Store
from retailflow.sources.tables import (
    read_shop_tables,
    read_tables,
    read_snapshot,
    list_tables,
)

_CONTROL_SUMS = {
    "books": "stock",
    "sales_orders": "total",
    "purchases": "total",
    "order_lines": "quantity",
    "purchase_lines": "quantity",
    "payments": "amount",
    "stock_movements": f"IF(kind = '{STOCK_IN}', quantity, -quantity)",
}


def build_store(
    spark: SparkSession,
    folder: str,
    out_folder: str | None = None,
    built_at: datetime | None = None,
    all_tables: bool = False,
) -> DataFrame:
    """Build the store from raw rows, overwriting any earlier build, and return per-table counts.

    Loads the nine trade tables and, with `all_tables`, any author and back-office tables in the
    folder. A row whose foreign key matches no accepted row goes to `rejected_rows`. Totals are
    derived from the accepted lines. Each line adjusts the opening stock and is logged in the
    ledger at `built_at`, which defaults to the current time.
    """
    built_at = resolve_timestamp(built_at)
    extra_tables = list_tables(spark, folder) if all_tables else []
    input_tables = {*TRADE_TABLES, *extra_tables} - {"stock_movements"}
    raw_tables = read_snapshot(
        spark, folder, *(name for name in SHOP_TABLES if name in input_tables)
    )
    tables, rejected = _enforce_references(raw_tables)
    for side in SIDES:
        headers = tables[side.headers]
        lines = tables[side.lines]
        tables[side.headers] = with_derived_totals(headers, lines, side.header_key)
    movements = to_stock_movements(
        union_by_name(
            to_insert_changes(tables[side.lines], side, lit(None), lit(built_at))
            for side in SIDES
        )
    )
    tables["books"] = apply_stock_movements(tables["books"], movements)
    # These ids are unique without a shuffle, and nothing reads them before they are written.
    tables["stock_movements"] = movements.withColumns(
        {"movement_id": monotonically_increasing_id() + 1, "source": lit("build")}
    )
    writes = [Replace(name, df, measured=True) for name, df in tables.items()]
    writes.append(Replace("rejected_rows", rejected))
    store = Store.open(spark, out_folder).emptied().publish(writes)

    metrics = [
        build_row_metrics(store.read(name), name, _CONTROL_SUMS.get(name, "0"))
        for name in tables
    ]
    metrics.append(
        store.read("rejected_rows").selectExpr("table_name", "1 AS rejected_count")
    )
    return sum_metrics_by_label("table_name", list(tables), metrics).select(
        "table_name", "row_count", "rejected_count", "control_sum"
    )


def _enforce_references(
    raw_tables: dict[str, DataFrame],
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Check foreign keys and return the accepted rows per table and the rejected rows.

    Only keys are shuffled to find orphans. Parents are checked first, so rejections cascade.
    """
    pending = [
        TABLES[name]
        for name in raw_tables
        if get_checkable_references(TABLES[name], raw_tables)
    ]
    accepted, rejected = dict(raw_tables), []

    def find_orphan_keys(table: Table) -> DataFrame:
        checked = with_broken_reference(raw_tables[table.name], table, accepted)
        return checked.filter("broken_reference IS NOT NULL").select(
            *table.key, "broken_reference"
        )

    while pending:
        pending_names = {table.name for table in pending}
        ready = [
            t
            for t in pending
            if not any(f.parent in pending_names for f in t.references)
        ]
        for table, orphan_keys in zip(
            ready, materialize_all(*map(find_orphan_keys, ready))
        ):
            pending.remove(table)
            accepted[table.name] = raw_tables[table.name].join(
                orphan_keys, table.key, "left_anti"
            )
            orphans = raw_tables[table.name].join(orphan_keys, table.key)
            rejected.append(
                orphans.selectExpr(
                    f"'{table.name}' AS table_name",
                    f"{table.id_column} AS row_id",
                    "'reference' AS rule",
                    "broken_reference AS column_name",
                    f"to_json(struct({', '.join(table.columns)})) AS content",
                )
            )
    return accepted, union_by_name(rejected)


def repair_order_totals(
    spark: SparkSession, folder: str, out_folder: str | None = None
) -> DataFrame:
    """Rewrite all orders with totals recomputed from their lines, and return those that changed."""
    orders, lines = read_tables(spark, folder, "sales_orders", "order_lines")
    repaired = materialize(with_derived_totals(orders, lines, "order_id"))
    open_store_for_overwrite(spark, folder, out_folder).publish(
        [Replace("sales_orders", repaired)]
    )
    return repaired.filter("total <> stored_total").selectExpr(
        "order_id", "stored_total AS old_total", "total", "line_count"
    )


def purchase_totals(
    spark: SparkSession, folder: str, out_folder: str | None = None
) -> DataFrame:
    """Rewrite and return all purchases with totals recomputed from their lines."""
    purchases, lines = read_tables(spark, folder, "purchases", "purchase_lines")
    recomputed = materialize(with_derived_totals(purchases, lines, "purchase_id"))
    open_store_for_overwrite(spark, folder, out_folder).publish(
        [Replace("purchases", recomputed)]
    )
    return recomputed.select(
        "purchase_id", "supplier_id", "purchase_date", "line_count", "total"
    )


def export_tables(
    spark: SparkSession, folder: str, export_folder: str | None = None
) -> DataFrame:
    """Export the shop tables to a new folder as plain Parquet for any reader, and verify the copy.

    Returns each table's row counts. Its `verdict` also compares a checksum of all values.
    """
    export_folder = export_folder or new_scratch_path(spark, "export")
    tables = read_shop_tables(spark, folder)

    def cast_to_schema(name: str) -> DataFrame:
        return tables[name].select(
            [col(f.name).cast(f.type) for f in TABLES[name].fields]
        )

    def build_checksum_metrics(
        df: DataFrame, name: str, count_column: str, sign: int
    ) -> DataFrame:
        checksum = F.hash(*df.columns).cast("bigint") * sign
        return df.select(
            lit(name).alias("table_name"),
            lit(1).alias(count_column),
            checksum.alias("difference"),
        )

    def write_table(name: str) -> None:
        cast_to_schema(name).write.parquet(f"{export_folder}/{name}.parquet")

    map_concurrently(spark, write_table, tables)
    exported = read_shop_tables(spark, export_folder)
    metrics = [
        build_checksum_metrics(cast_to_schema(name), name, "source_rows", 1)
        for name in tables
    ]
    metrics += [
        build_checksum_metrics(exported[name], name, "written_rows", -1)
        for name in tables
    ]
    matches_source = expr("source_rows = written_rows AND difference = 0")
    reconciliation = sum_metrics_by_label("table_name", list(tables), metrics)
    return reconciliation.withColumn("verdict", check_status(matches_source)).drop(
        "difference"
    )
