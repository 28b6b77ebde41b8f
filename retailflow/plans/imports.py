"""Jobs that load a CSV delivery into typed tables.

Each job reads the delivery in `folder` and overwrites its target tables, and their records in the
`rejected_records` quarantine, in the store at `out_folder`, so reruns are idempotent. Without
`out_folder` the job is a dry run against a temporary store. New customers are timestamped with
`loaded_at`, which defaults to the current time. See `retailflow.plans.reloads` for how references
to the replaced rows are handled.

For a folder of files, `bindings` work as in `retailflow.sources.delivery`. CSV files that map to no
table are logged. A missing file never truncates a table: a job with fixed targets publishes nothing
if a binding matches no file, or if a target has no file and either already contains rows or the
folder has an unbound CSV file. Zero-byte files do not count as input. To truncate a table, deliver
a header-only file.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from retailflow.defaults import DEFAULT_AS_OF_TIMESTAMP, resolve_timestamp
from retailflow.errors import BatchRejectedError
from retailflow.functions.money import to_money, coalesce_zero, subtotal
from retailflow.operators.constraints import with_defaults
from retailflow.operators.field_lists import (
    FieldList,
    FieldLists,
    validate_mapped_records,
    validate_field_lists,
)
from retailflow.operators.figures import build_row_metrics, sum_metrics_by_label
from retailflow.operators.joins import union_by_name
from retailflow.operators.multiline import OPEN_QUOTE, merge_multiline_records
from retailflow.operators.records import (
    BACK_OFFICE_TARGETS,
    CORE_TARGETS,
    TARGETS,
    validate_records,
    reject_duplicates,
    get_valid_rows,
    rejected_records,
)
from retailflow.operators.references import with_broken_reference
from retailflow.operators.totals import with_derived_totals
from retailflow.plans.reloads import publish_reloaded_tables
from retailflow.schema import SALE, SHOP_TABLES, TABLES
from retailflow.session import map_concurrently, run_concurrently
from retailflow.sources.delivery import (
    FILE_KEY,
    Bindings,
    Delivery,
    restore_original_positions,
    read_delivery,
    write_csv_folder,
)
from retailflow.sources.scratch import materialize, new_scratch_path
from retailflow.sources.store import Replace, Store

logger = logging.getLogger(__name__)

_CONTROL_SUMS = {
    "books": "stock",
    "sales_orders": "total",
    "order_lines": "quantity * unit_price",
    "payments": "amount",
}

# Accounting export layout: last name first, street-only addresses, and prices excluding 21% tax.
ACCOUNTING_EXPORT = {
    "customers": FieldList(
        ("customer_id", "last_name", "first_name", "email", "-", "@street"),
        {"address": "last_name || ', ' || street"},
    ),
    "books": FieldList(
        ("book_id", "title", "publication_year", "@net:money", "-", "publisher_id"),
        {"price": "net * 1.21"},
    ),
}
# Columns returned by a field-list load, chosen because they are the ones field lists remap.
_DISPLAY_COLUMNS = {
    "customers": ("first_name", "last_name", "phone", "address"),
    "books": ("price", "stock"),
}


def csv_full_reload(
    spark: SparkSession,
    folder: str,
    out_folder: str | None = None,
    loaded_at: datetime | None = None,
    bindings: Bindings | None = None,
) -> DataFrame:
    """Overwrite the eight core tables from CSV files and return counts and a control sum for each.

    Order totals are recomputed from the loaded lines. Stock is loaded as is and the ledger is not
    modified. Orphan rows are loaded and counted in `orphan_count`. A delivery provided as a table
    of lines is first staged as CSV files; the quarantine still reports the original file and line.
    """
    delivery = _open_complete_delivery(
        spark, folder, out_folder, CORE_TARGETS, bindings
    )
    if delivery.inventory is None:
        staging_path = new_scratch_path(spark, "delivery")
        positions = write_csv_folder(delivery.lines(), staging_path, CORE_TARGETS)
        records, positions = run_concurrently(
            spark,
            lambda: validate_records(read_delivery(spark, staging_path), CORE_TARGETS),
            partial(materialize, positions),
        )
        rejected = restore_original_positions(rejected_records(records), positions)
    else:
        records = rejected = validate_records(
            delivery.lines(CORE_TARGETS), CORE_TARGETS
        )
    tables = {target: get_valid_rows(records, target) for target in CORE_TARGETS}
    orders = with_derived_totals(
        tables["sales_orders"], tables["order_lines"], "order_id"
    )
    tables["sales_orders"] = orders
    store = _publish(spark, out_folder, tables, rejected, CORE_TARGETS, loaded_at)

    published_tables = {target: store.read(target) for target in CORE_TARGETS}

    def build_table_metrics(name: str) -> DataFrame:
        rows = with_broken_reference(
            published_tables[name], SHOP_TABLES[name], published_tables
        )
        is_orphan = "int(broken_reference IS NOT NULL) AS orphan_count"
        return build_row_metrics(rows, name, _CONTROL_SUMS.get(name, "0"), is_orphan)

    metrics = [
        _build_record_metrics(records),
        *map(build_table_metrics, published_tables),
    ]
    return sum_metrics_by_label("table_name", CORE_TARGETS, metrics).select(
        "table_name",
        "record_count",
        "row_count",
        "rejected_count",
        "orphan_count",
        "control_sum",
    )


def csv_load_bound_files(
    spark: SparkSession,
    folder: str,
    out_folder: str | None = None,
    loaded_at: datetime | None = None,
    bindings: Bindings | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load arbitrarily named files into their bound tables and return a per-file summary.

    Tables without a file are left unchanged, and nothing is published if no file is bound. A
    binding that matches no file is logged, or fails the load if `strict` is set. Returns one row
    per file, including empty files, with its `bound` flag and line count, the counts of skipped
    lines (headers and empty lines), loaded records and rejected records, and the first rejected
    line. The last four are null for an unbound file.
    """
    delivery = Delivery.open(spark, folder, bindings or {})
    _report_unmatched_bindings(delivery, strict)
    lines = delivery.lines()
    is_bound = coalesce(col("table_name").isin(*TARGETS), lit(False))
    targets = delivery.fed(TARGETS)
    records = validate_records(lines, targets or TARGETS)
    if targets:
        tables = {target: get_valid_rows(records, target) for target in targets}
        tables = _with_order_totals(tables, Store.open(spark, out_folder))
        _publish(spark, out_folder, tables, records, targets, loaded_at)

    file_stats = records.groupBy(FILE_KEY).agg(
        count_if(isnull("rule")).alias("loaded_count"),
        count("rule").alias("rejected_count"),
        F.min(when(isnotnull("rule"), col("line_no"))).alias("first_rejected_line"),
    )
    count_columns = ("skipped_count", "loaded_count", "rejected_count")
    return (
        delivery.per_file(lines)
        .join(file_stats, FILE_KEY, "left")
        .select(
            *FILE_KEY,
            is_bound.alias("bound"),
            "line_count",
            *(
                when(is_bound, coalesce_zero(name)).alias(name)
                for name in count_columns
            ),
            "first_rejected_line",
        )
    )


def csv_load_field_lists(
    spark: SparkSession,
    folder: str,
    out_folder: str | None = None,
    field_lists: FieldLists | None = None,
    loaded_at: datetime | None = None,
    bindings: Bindings | None = None,
) -> DataFrame:
    """Load tables using field lists that reorder, drop and derive columns.

    `field_lists` defaults to `ACCOUNTING_EXPORT`. A list that references an unknown column is
    rejected before any data is read. Returns one row per record with its `loaded` flag and, from
    the published table, its `row_id`, a customer's name, phone and address, and a book's price and
    stock.
    """
    field_lists, loaded_at = field_lists or ACCOUNTING_EXPORT, resolve_timestamp(
        loaded_at
    )
    validate_field_lists(spark, field_lists, loaded_at)
    targets = list(field_lists)
    lines = _open_complete_delivery(spark, folder, out_folder, targets, bindings).lines(
        targets
    )

    def validate_target(target: str) -> DataFrame:
        mapped_records = validate_mapped_records(
            lines, target, field_lists[target], loaded_at
        )
        return reject_duplicates(mapped_records, [target])

    validated = dict(zip(targets, map_concurrently(spark, validate_target, targets)))
    tables = {
        target: records.filter("rule IS NULL") for target, records in validated.items()
    }
    if SALE.headers in tables and not field_lists[SALE.headers].sets("total"):
        tables = _with_order_totals(tables, Store.open(spark, out_folder))
    rejected = union_by_name(map(rejected_records, validated.values()))
    store = _publish(spark, out_folder, tables, rejected, targets, loaded_at)

    def build_loaded_report(target: str) -> DataFrame:
        table = SHOP_TABLES[target]
        display_exprs = (
            f"CAST({field.name if name == target else 'NULL'} AS {field.type}) AS {field.name}"
            for name, columns in _DISPLAY_COLUMNS.items()
            for field in SHOP_TABLES[name].fields
            if field.name in columns
        )
        loaded_keys = (
            validated[target]
            .filter("rule IS NULL")
            .select("line_seq", "table_name", *table.key)
        )
        return loaded_keys.join(store.read(target), table.key).selectExpr(
            "line_seq",
            "table_name",
            "true AS loaded",
            f"{table.id_column} AS row_id",
            *display_exprs,
        )

    rejected_report = rejected.selectExpr("line_seq", "table_name", "false AS loaded")
    return union_by_name([*map(build_loaded_report, targets), rejected_report])


def csv_load_table(
    spark: SparkSession,
    folder: str,
    target: str,
    out_folder: str | None = None,
    loaded_at: datetime | None = None,
    bindings: Bindings | None = None,
    multiline: bool = False,
    collated: bool = False,
) -> DataFrame:
    """Load a single table from its CSV files and return the published table.

    Each line is one record unless `multiline` is set, which allows line breaks in quoted fields. In
    that mode, a quote left unclosed at the end of a file is logged and the rest of the file is
    quarantined as "open_quote". With `collated`, uniqueness checks on text use the full Unicode
    collation.
    """
    if target not in TARGETS:
        raise BatchRejectedError(f"{target} is no table that can be loaded")
    lines = _open_complete_delivery(
        spark, folder, out_folder, [target], bindings
    ).lines([target])
    lines, *malformed_dfs = merge_multiline_records(lines) if multiline else [lines]
    for records in malformed_dfs:
        unclosed = records.filter(col("rule") == OPEN_QUOTE)
        file_count, first_file = unclosed.agg(
            count_distinct("file_name"), F.min("file_name")
        ).first()
        if file_count:
            logger.warning(
                "Files that end inside a quote: %d, first %s", file_count, first_file
            )
    records = union_by_name(
        [validate_records(lines, [target], collated), *malformed_dfs]
    )
    tables = {target: get_valid_rows(records, target)}
    tables = _with_order_totals(tables, Store.open(spark, out_folder))
    return _publish(spark, out_folder, tables, records, [target], loaded_at).read(
        target
    )


def _with_order_totals(
    tables: dict[str, DataFrame], store: Store
) -> dict[str, DataFrame]:
    """Return the tables with order totals recomputed from their lines, if orders were loaded."""
    if SALE.headers not in tables:
        return tables
    orders = tables[SALE.headers]
    lines = tables.get(SALE.lines, store.read(SALE.lines))
    return {**tables, SALE.headers: with_derived_totals(orders, lines, SALE.header_key)}


def csv_reload_order_totals(
    spark: SparkSession, folder: str, out_folder: str | None = None
) -> DataFrame:
    """Import orders and lines, and return each recomputed total with the sum of its subtotals.

    Rows are written to `imported_orders` and `imported_order_lines`, separate from the shop's own
    tables. An order without lines has a total of 0.00 and a null `line_sum`.
    """
    targets = ["sales_orders", "order_lines"]
    records = _read_records(spark, folder, None, targets)
    lines = get_valid_rows(records, "order_lines").withColumn("subtotal", subtotal())
    orders = with_derived_totals(
        get_valid_rows(records, "sales_orders"), lines, "order_id"
    )
    tables = {"imported_orders": orders, "imported_order_lines": lines}
    store = _publish(spark, out_folder, tables, records, targets)

    line_sum = to_money(F.sum("subtotal")).alias("line_sum")
    line_sums = store.read("imported_order_lines").groupBy("order_id").agg(line_sum)
    return (
        store.read("imported_orders")
        .join(line_sums, "order_id", "left")
        .orderBy("order_id")
    )


def csv_load_customers(
    spark: SparkSession,
    folder: str,
    out_folder: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load and return customers, deduplicated by id and email and timestamped with the load time.

    In a dry run the load time defaults to `DEFAULT_AS_OF_TIMESTAMP`, so the result is reproducible.
    """
    loaded_at = loaded_at or (None if out_folder else DEFAULT_AS_OF_TIMESTAMP)
    return csv_load_table(spark, folder, "customers", out_folder, loaded_at)


def csv_load_books(
    spark: SparkSession, folder: str, out_folder: str | None = None
) -> DataFrame:
    """Load and return books, with defaults applied, prices rounded to cents and years validated."""
    books = csv_load_table(spark, folder, "books", out_folder)
    return books.withColumn("stock", col("stock").cast("int"))


def csv_load_back_office(
    spark: SparkSession, folder: str, out_folder: str | None = None
) -> DataFrame:
    """Load suppliers, branches, employees, system users and shipments, and return record counts.

    Unlike the core reload, this enforces foreign keys: an employee or shipment whose branch or
    order is missing from the delivery is quarantined under the rule "reference".
    """
    targets = [*BACK_OFFICE_TARGETS, "sales_orders"]
    records = _read_records(spark, folder, out_folder, targets)
    valid_rows = {
        target: get_valid_rows(records, target, "line_seq") for target in targets
    }
    orphans = union_by_name(
        with_broken_reference(valid_rows[target], SHOP_TABLES[target], valid_rows)
        .filter("broken_reference IS NOT NULL")
        .selectExpr("line_seq", "'reference' AS orphan_rule", "broken_reference")
        for target in BACK_OFFICE_TARGETS
    )
    records = (
        records.filter(col("table_name").isin(*BACK_OFFICE_TARGETS))
        .join(materialize(orphans), "line_seq", "left")
        .withColumn("rule", coalesce("rule", "orphan_rule"))
        .withColumn("column_name", coalesce("column_name", "broken_reference"))
    )
    tables = {target: get_valid_rows(records, target) for target in BACK_OFFICE_TARGETS}
    store = _publish(spark, out_folder, tables, records, BACK_OFFICE_TARGETS)

    metrics = [
        _build_record_metrics(records),
        *(build_row_metrics(store.read(t), t) for t in tables),
    ]
    return sum_metrics_by_label("table_name", BACK_OFFICE_TARGETS, metrics).drop(
        "control_sum"
    )


def csv_quarantine(
    spark: SparkSession, folder: str, out_folder: str | None = None
) -> DataFrame:
    """Quarantine a delivery's invalid records and return each one's position and violated rule.

    The rule is "shape", "required", "enum", "type", "key" or "unique". The quarantine is
    partitioned by target and stores each record's raw text, unless it may contain a password.
    """
    records = _read_records(spark, folder, None, TARGETS)
    store = _publish(spark, out_folder, {}, records, TARGETS)
    return store.read("rejected_records").drop("content")


def _read_records(
    spark: SparkSession, folder: str, replaced_in: str | None, targets: Sequence[str]
) -> DataFrame:
    delivery = _open_complete_delivery(spark, folder, replaced_in, targets)
    return validate_records(delivery.lines(targets), targets)


def _open_complete_delivery(
    spark: SparkSession,
    folder: str,
    replaced_in: str | None,
    targets: Sequence[str],
    bindings: Bindings | None = None,
) -> Delivery:
    """Open the delivery; raise if a file appears to be missing for a table in store `replaced_in`."""
    delivery = Delivery.open(spark, folder, bindings)
    store = Store.open(spark, replaced_in)
    _report_unmatched_bindings(delivery, strict=True)
    if delivery.inventory is None and not store.version:
        return delivery
    unbound_files = [
        file.name for file in delivery.inventory or () if file.target not in TARGETS
    ]
    unbound_csvs = [name for name in unbound_files if name.lower().endswith(".csv")]
    unbound_summary = (
        f"{len(unbound_csvs)}, first {unbound_csvs[0]}" if unbound_csvs else "none"
    )
    delivered_targets = delivery.fed(targets)
    missing_targets = [target for target in targets if target not in delivered_targets]
    if not delivered_targets or any(
        unbound_csvs or not store.read(target).isEmpty() for target in missing_targets
    ):
        raise BatchRejectedError(
            f"No file for {', '.join(missing_targets)}; unbound files: {unbound_summary}"
        )
    if unbound_csvs:
        logger.warning("Files that feed no table: %s", unbound_summary)
    return delivery


def _report_unmatched_bindings(delivery: Delivery, strict: bool) -> None:
    if unmatched := ", ".join(delivery.idle_bindings):
        if strict:
            raise BatchRejectedError(f"No file matches {unmatched}")
        logger.warning("No file matches %s", unmatched)


def _publish(
    spark: SparkSession,
    out_folder: str | None,
    tables: Mapping[str, DataFrame],
    records: DataFrame,
    targets: Sequence[str],
    loaded_at: datetime | None = None,
) -> Store:
    """Overwrite the tables and replace the quarantined records for `targets`."""
    store, loaded_at = Store.open(spark, out_folder), resolve_timestamp(loaded_at)
    writes = [
        Replace(name, with_defaults(rows, TABLES[name], loaded_at))
        for name, rows in tables.items()
    ]
    retained_rejects = store.read("rejected_records").filter(
        ~col("table_name").isin(*targets)
    )
    quarantine = Replace(
        "rejected_records", rejected_records(records).unionByName(retained_rejects)
    )
    return publish_reloaded_tables(store, [*writes, quarantine])


def _build_record_metrics(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "table_name",
        "1 AS record_count",
        "int(rule <> 'reference') AS rejected_count",
        "int(rule = 'reference') AS orphan_count",
    )
