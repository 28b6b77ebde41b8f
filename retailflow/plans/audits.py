"""Read-only data quality checks and reconciliations for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from retailflow.functions.money import to_money, money_or_zero, money_sum, subtotal
from retailflow.functions.text import check_status
from retailflow.operators.constraints import find_violations
from retailflow.operators.figures import build_row_metrics, sum_metrics_by_label
from retailflow.operators.joins import flag_key_exists, lookup_join, union_by_name
from retailflow.operators.references import find_broken_references
from retailflow.operators.totals import (
    aggregate_lines,
    aggregate_spend_by_customer,
    with_derived_totals,
)
from retailflow.plans.catalog import register_tables
from retailflow.schema import SHOP_TABLES, TRADE_TABLES
from retailflow.sources.tables import Source, read_shop_tables, read_table, read_tables


def store_health_check(spark: SparkSession, source: Source) -> DataFrame:
    """Run PASS/FAIL checks for empty tables, orphan lines, stock view completeness and totals.

    Each check returns a row with its `actual` and `expected` values, even if other checks fail.
    """
    books, customers, orders, lines, publishers = read_tables(
        spark, source, "books", "customers", "sales_orders", "order_lines", "publishers"
    )
    line_metrics = (
        flag_key_exists(lines, books, "book_id", "book_known")
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            count_if(~col("book_known")).alias("bookless"),
            money_sum(subtotal()).alias("line_sum"),
        )
    )
    order_metrics = orders.selectExpr("order_id", "total", "true AS stored").join(
        line_metrics, "order_id", "full"
    )

    def aggregate_checks(df: DataFrame, **checks: tuple[str, str]) -> DataFrame:
        """Sum the per-row (actual, expected) expressions of each check in a single pass."""
        sums = [
            f"'{name}', sum(bigint({a})), sum(bigint({e}))"
            for name, (a, e) in checks.items()
        ]
        stack_expr = (
            f"stack({len(sums)}, {', '.join(sums)}) AS (check_name, actual, expected)"
        )
        return df.selectExpr(stack_expr).fillna(0)

    check_dfs = [
        aggregate_checks(customers, customers_not_empty=("1", "0")),
        aggregate_checks(
            flag_key_exists(books, publishers, "publisher_id", "published"),
            books_not_empty=("1", "0"),
            stock_view_rows=("published", "publisher_id IS NOT NULL"),
        ),
        aggregate_checks(
            order_metrics,
            sales_orders_not_empty=("stored", "0"),
            order_lines_not_empty=("lines", "0"),
            orphan_lines=("IF(stored, bookless, lines)", "0"),
            order_totals=("total <> coalesce(line_sum, 0)", "0"),
        ),
    ]
    requires_rows = col("check_name").endswith("_not_empty")
    passed = when(requires_rows, expr("actual >= expected")).otherwise(
        expr("actual = expected")
    )
    return (
        union_by_name(check_dfs)
        .withColumn("expected", when(requires_rows, 1).otherwise(col("expected")))
        .withColumn("verdict", check_status(passed, "PASS"))
    )


def books_with_publisher(spark: SparkSession, source: Source) -> DataFrame:
    """Return the books with a non-null `publisher_id`, whether or not that publisher exists.

    These are the books that the published stock view is expected to show.
    """
    books = read_table(spark, source, "books")
    return books.filter("publisher_id IS NOT NULL").select(
        "book_id", "title", "publisher_id"
    )


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count of each shop table in the source, as a quick check on a load."""
    tables = read_shop_tables(spark, source)
    metrics = [build_row_metrics(df, name) for name, df in tables.items()]
    return sum_metrics_by_label("table_name", list(tables), metrics).select(
        "table_name", "row_count"
    )


def orphan_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per order line whose order or book is missing, with a flag for each case."""
    lines, orders, books = read_tables(
        spark, source, "order_lines", "sales_orders", "books"
    )
    lines = flag_key_exists(lines, books, "book_id", "book_known")
    lines = flag_key_exists(lines, orders, "order_id", "order_known")
    return lines.filter("NOT (order_known AND book_known)").selectExpr(
        "line_id",
        "order_id",
        "book_id",
        "NOT order_known AS order_missing",
        "NOT book_known AS book_missing",
    )


def check_foreign_keys(
    spark: SparkSession, source: Source, all_tables: bool = False
) -> DataFrame:
    """Return foreign key violations in the trade tables, or in every table with `all_tables`."""
    shop_tables = read_shop_tables(spark, source)
    tables = {
        name: df
        for name, df in shop_tables.items()
        if all_tables or name in TRADE_TABLES
    }
    return find_broken_references(tables, tables)


def check_stored_rules(
    spark: SparkSession, source: Source, collated: bool = False
) -> DataFrame:
    """Count column constraint violations, duplicate keys and duplicate unique values per table.

    Parquet enforces none of these constraints, so run this on tables produced by another writer.
    With `collated`, unique values are compared using the full Unicode collation.
    """
    rules = ("required", "enum", "type", "key", "unique")
    count_exprs = [f"int(rule = '{rule}') AS {rule}_faults" for rule in rules]
    tables = read_shop_tables(spark, source)
    metrics = [
        build_row_metrics(df, name).drop("control_sum") for name, df in tables.items()
    ]
    metrics += [
        find_violations(df, SHOP_TABLES[name], collated).selectExpr(
            "table_name", *count_exprs
        )
        for name, df in tables.items()
    ]
    return sum_metrics_by_label("table_name", list(tables), metrics)


def order_line_sums(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's stored total and line sum (null if it has no lines), sorted by id."""
    orders, lines = read_tables(spark, source, "sales_orders", "order_lines")
    joined_df = orders.join(aggregate_lines(lines, "order_id"), "order_id", "left")
    return joined_df.select("order_id", "total", "line_sum").orderBy("order_id")


def reconcile_order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each order's stored total with the sum of its lines shown in `order_details`."""
    orders, customers, lines, books = read_tables(
        spark, source, "sales_orders", "customers", "order_lines", "books"
    )
    line_totals = aggregate_lines(
        lookup_join(lines, books, "book_id", "left_semi"), "order_id"
    )
    return line_totals.join(
        lookup_join(orders, customers, "customer_id", "left_semi"), "order_id"
    ).select(
        "order_id",
        "line_sum",
        "total",
        check_status(expr("line_sum = total")).alias("verdict"),
    )


def reconcile_customer_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Compare spend from stored totals with spend from order lines, per customer with orders."""
    customers, orders, lines = read_tables(
        spark, source, "customers", "sales_orders", "order_lines"
    )
    customer_spend = (
        with_derived_totals(orders, lines, "order_id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            money_sum("stored_total").alias("report_total"),
            money_sum("total").alias("direct_total"),
        )
    )
    return customer_spend.join(
        customers.select("customer_id"), "customer_id"
    ).withColumn("verdict", check_status(expr("report_total = direct_total")))


def reconcile_lookups(spark: SparkSession, source: Source) -> DataFrame:
    """Compare SQL lookup function results with direct table reads for every customer and book."""
    table_names = ("customers", "sales_orders", "books")
    register_tables(spark, source, *table_names)
    customers, orders, books = map(spark.table, table_names)
    customer_spend = customers.join(
        aggregate_spend_by_customer(orders), "customer_id", "left"
    ).select(
        lit("customer_total"),
        "customer_id",
        expr("customer_total(customer_id)"),
        money_or_zero("total_spent"),
    )
    stock = books.select(
        lit("book_stock"),
        "book_id",
        to_money(expr("stock_of_book(book_id)")),
        to_money(col("stock")),
    )
    return union_by_name(
        df.toDF("kind", "row_id", "function_value", "direct_value")
        for df in (customer_spend, stock)
    )


def reconcile_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each order as "settled", "open" or "overpaid" using the payment SQL lookups."""
    register_tables(spark, source, "sales_orders", "payments")
    balances = spark.sql(
        "SELECT order_id, total, order_paid(order_id) AS paid, order_balance(order_id) AS balance"
        " FROM sales_orders"
    )
    balance = col("balance")
    payment_status = (
        when(balance > 0, "open").when(balance < 0, "overpaid").otherwise("settled")
    )
    return balances.withColumn("verdict", payment_status)
