"""Data quality checks and reports that read the CSV delivery in `folder` without loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    map_from_arrays,
    try_divide,
    unix_date,
    when,
)

from retailflow.functions.money import money_or_zero, coalesce_zero
from retailflow.functions.text import full_name, unique_key
from retailflow.operators.figures import build_row_metrics, sum_metrics_by_label
from retailflow.operators.joins import lookup_join
from retailflow.operators.records import (
    CSV_FIELDS,
    TARGETS,
    UNIQUE_COLUMNS,
    validate_records,
    get_valid_rows,
    parse_records,
    unique_column_name,
)
from retailflow.operators.totals import aggregate_lines
from retailflow.sources.delivery import Bindings, Delivery, read_delivery
from retailflow.sources.scratch import materialize
from retailflow.sources.tables import read_snapshot, list_tables


def preview_delivery(
    spark: SparkSession,
    folder: str,
    store_folder: str | None = None,
    bindings: Bindings | None = None,
) -> DataFrame:
    """Preview how loading the delivery would affect each table in `store_folder`, or else `folder`.

    Each target table gets one row with its counts of files, files without records and records,
    its current `row_count`, and the `action`: "replace", "empty" if its files contain only headers,
    or "keep" if the delivery has no lines for it. Files that map to no target are grouped into one
    row with a null table name and the action "ignore".
    """
    delivery = Delivery.open(spark, folder, bindings)
    source = store_folder or folder
    file_metrics = delivery.per_file(delivery.lines()).select(
        when(col("table_name").isin(*TARGETS), col("table_name")).alias("table_name"),
        lit(1).alias("file_count"),
        expr("int(line_count = skipped_count) AS idle_file_count"),
        expr("line_count - skipped_count AS record_count"),
        "line_count",
    )
    existing_tables = read_snapshot(
        spark, source, *(set(TARGETS) & set(list_tables(spark, source)))
    )
    table_metrics = (
        build_row_metrics(df, name).drop("control_sum")
        for name, df in existing_tables.items()
    )
    action = (
        when(isnull("table_name"), "ignore")
        .when(col("record_count") > 0, "replace")
        .when(col("line_count") > 0, "empty")
        .otherwise("keep")
    )
    metrics = sum_metrics_by_label(
        "table_name",
        TARGETS,
        [file_metrics.withColumn("row_count", lit(0)), *table_metrics],
    )
    return metrics.withColumn("action", action).drop("line_count")


def check_column_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each invalid field of the well-formed records, with the violated rule and raw text.

    The text of sensitive fields is not included.
    """
    records = parse_records(read_delivery(spark, folder))
    return records.select("line_seq", "table_name", inline("faults")).drop("value")


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate primary keys among the well-formed records of each target table.

    Records with a missing or invalid key are reported under "invalid", even if there is only one.
    """
    return (
        parse_records(read_delivery(spark, folder))
        .filter("values IS NOT NULL")
        .groupBy("table_name", "row_key")
        .agg(
            count("*").alias("record_count"),
            F.min("line_seq").alias("first_line_seq"),
            F.max("line_seq").alias("last_line_seq"),
        )
        .filter("record_count > 1 OR row_key IS NULL")
        .fillna("invalid", "row_key")
    )


def check_unique_values(
    spark: SparkSession, folder: str, collated: bool = False
) -> DataFrame:
    """Return records whose email, publisher name or username also appears under another key.

    With `collated`, values are compared using the full Unicode collation.
    """
    values = (
        parse_records(read_delivery(spark, folder), list(UNIQUE_COLUMNS))
        .select(
            "line_seq",
            "table_name",
            unique_column_name().alias("column_name"),
            col("row_key").cast("bigint").alias("row_id"),
            col("unique_value").alias("field_value"),
        )
        .dropna()
    )
    normalized = materialize(values).withColumn(
        "text", unique_key("field_value", collated)
    )
    group_keys = ["table_name", "text"]
    key_counts = normalized.groupBy(group_keys).agg(
        F.min("line_seq").alias("first_line_seq"),
        count_distinct("row_id").alias("key_count"),
    )
    return lookup_join(
        normalized, key_counts.filter("key_count > 1"), group_keys, "inner"
    ).select(*values.columns, "first_line_seq", "key_count")


def check_import_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count the referencing rows, orphan rows and missing parent keys for each foreign key.

    In a single pass, every valid record emits its primary key and its foreign keys. These are
    aggregated by key, which avoids row-level joins between tables.
    """
    foreign_keys = [
        f"{target}.{field.name}"
        for target, fields in CSV_FIELDS.items()
        for field in fields
        if field.parent
    ]
    reference_counts = [
        count_if(col("reference") == foreign_key) for foreign_key in foreign_keys
    ]
    counts_by_key = (
        validate_records(read_delivery(spark, folder))
        .filter("rule IS NULL")
        .selectExpr(f"inline({_build_key_references_sql()}) AS (parent, id, reference)")
        .filter("id IS NOT NULL")
        .groupBy("parent", "id")
        .agg(
            bool_and(col("reference").isNotNull()).alias("missing"),
            map_from_arrays(lit(foreign_keys), array(reference_counts)).alias("uses"),
        )
    )
    metrics = counts_by_key.select(
        "missing", explode("uses").alias("reference", "rows")
    ).selectExpr(
        "reference",
        "rows AS checked_count",
        "IF(missing, rows, 0) AS orphan_count",
        "int(missing AND rows > 0) AS missing_keys",
    )
    return sum_metrics_by_label("reference", foreign_keys, [metrics]).selectExpr(
        "split_part(reference, '.', 1) AS table_name",
        "split_part(reference, '.', 2) AS column_name",
        "* EXCEPT (reference)",
    )


def _build_key_references_sql() -> str:
    """Build the SQL expression for a record's array of (table, key, reference) structs.

    The reference is null for the record's own primary key.
    """
    parent_tables = {field.parent for fields in CSV_FIELDS.values() for field in fields}
    when_clauses = []
    for target, fields in CSV_FIELDS.items():
        key_structs = [
            f"('{field.parent}', values[{position}], '{target}.{field.name}')"
            for position, field in enumerate(fields)
            if field.parent
        ]
        if target in parent_tables:
            key_structs.append(f"('{target}', values[0], string(NULL))")
        if key_structs:
            when_clauses.append(f"WHEN '{target}' THEN array({', '.join(key_structs)})")
    return f"CASE table_name {' '.join(when_clauses)} END"


def sales_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Return the book count, units sold and total sales for each author.

    A co-authored book counts in full for each of its authors.
    """
    targets = ["authors", "books", "book_authors", "order_lines"]
    records = validate_records(read_delivery(spark, folder), targets)
    authors, books, book_authors, lines = (
        get_valid_rows(records, target) for target in targets
    )
    book_sales = books.select("book_id").join(
        aggregate_lines(lines, "book_id"), "book_id", "left"
    )
    author_sales = (
        lookup_join(book_authors, book_sales, "book_id", "inner")
        .groupBy("author_id")
        .agg(
            count("*").alias("books"),
            F.sum("units").alias("units"),
            F.sum("line_sum").alias("sales"),
        )
    )
    return authors.join(author_sales, "author_id", "left").select(
        "author_id",
        full_name().alias("author"),
        coalesce_zero("books").alias("book_count"),
        coalesce_zero("units").alias("units_sold"),
        money_or_zero("sales").alias("total_sales"),
    )


def shipment_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and the mean days to ship, grouped by order status and shipment status.

    The shop tracks the two statuses independently. Orders without a shipment appear as "none".
    """
    records = validate_records(
        read_delivery(spark, folder), ["sales_orders", "shipments"]
    )
    shipment_metrics = (
        get_valid_rows(records, "shipments")
        .groupBy("order_id", col("status").alias("shipment_status"))
        .agg(
            count("*").alias("shipments"),
            count("ship_date").alias("dated"),
            F.sum(unix_date("ship_date")).alias("day_sum"),
        )
    )
    total_days_to_ship = expr("day_sum - dated * unix_date(order_date)")
    return (
        get_valid_rows(records, "sales_orders")
        .join(shipment_metrics, "order_id", "left")
        .fillna({"shipment_status": "none", "shipments": 0, "dated": 0})
        .groupBy(col("status").alias("order_status"), "shipment_status")
        .agg(
            count("*").alias("order_count"),
            F.sum("shipments").alias("shipment_count"),
            F.sum("dated").alias("dated_count"),
            try_divide(F.sum(total_days_to_ship), F.sum("dated")).alias(
                "mean_days_to_ship"
            ),
        )
    )
