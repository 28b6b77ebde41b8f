"""Expose the shop's tables and reports as Spark SQL views, and its lookups as SQL functions.

The functions are defined in SQL, so Spark rewrites per-row calls into a single join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.operators.joins import union_by_name
from retailflow.plans import reports
from retailflow.schema import MONEY_SUM
from retailflow.sources.tables import Source, read_snapshot, list_tables

# View name -> (report function, column summed for the view's control total).
REPORT_VIEWS = {
    "sales_by_customer": (reports.sales_by_customer, "total_spent"),
    "book_stock": (reports.book_stock, "stock"),
    "order_details": (reports.order_details, "subtotal"),
    "monthly_sales": (reports.monthly_sales, "total_sales"),
    "top_books": (reports.top_books, "units_sold"),
    "sales_by_publisher": (reports.sales_by_publisher, "total_sales"),
}
_REPORT_SOURCE_TABLES = (
    "publishers",
    "categories",
    "customers",
    "books",
    "sales_orders",
    "order_lines",
)

# Function name -> (required tables, return type, SQL body). Each takes a single `id` argument.
LOOKUP_FUNCTIONS = {
    "customer_total": (
        ["sales_orders"],
        MONEY_SUM,
        "coalesce((SELECT sum(total) FROM sales_orders WHERE customer_id = id), 0)",
    ),
    "stock_of_book": (
        ["books"],
        "bigint",
        "coalesce((SELECT max(stock) FROM books WHERE book_id = id), 0)",
    ),
    "order_paid": (
        ["payments"],
        MONEY_SUM,
        "coalesce((SELECT sum(amount) FROM payments WHERE order_id = id), 0)",
    ),
    "order_balance": (
        ["sales_orders", "payments"],
        MONEY_SUM,
        "(SELECT max(total) FROM sales_orders WHERE order_id = id) - order_paid(id)",
    ),
    "order_balance_from_zero": (
        ["sales_orders", "payments"],
        MONEY_SUM,
        "coalesce((SELECT max(total) FROM sales_orders WHERE order_id = id), 0) - order_paid(id)",
    ),
}


def register_tables(spark: SparkSession, source: Source, *names: str) -> None:
    """Register tables (all by default) as temp views, plus the lookup functions they support.

    `order_balance` returns null for an unknown order. The other lookups never return null.
    """
    names = names or tuple(list_tables(spark, source))
    for name, df in read_snapshot(spark, source, *names).items():
        df.createOrReplaceTempView(name)
    for function_name, (required_tables, return_type, body) in LOOKUP_FUNCTIONS.items():
        if set(required_tables) <= set(names):
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {function_name}(id bigint) "
                f"RETURNS {return_type} RETURN {body}"
            )


def register_reports(spark: SparkSession, source: Source) -> None:
    """Register the six standard reports as temp views, replacing any existing ones."""
    tables = read_snapshot(spark, source, *_REPORT_SOURCE_TABLES)
    for name, (build_report, _) in REPORT_VIEWS.items():
        build_report(spark, tables).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, source: Source, query: str) -> DataFrame:
    """Run a Spark SQL query over the tables, report views and lookups of a shop."""
    register_tables(spark, source)
    register_reports(spark, source)
    return spark.sql(query)


def publish_report_views(spark: SparkSession, source: Source) -> DataFrame:
    """Register the report views and query each one for its row count and control total."""
    register_reports(spark, source)
    return union_by_name(
        spark.sql(
            f"SELECT '{name}' AS view_name, count(*) AS row_count, "
            f"CAST(coalesce(sum({column}), 0) AS {MONEY_SUM}) AS control_sum FROM {name}"
        )
        for name, (_, column) in REPORT_VIEWS.items()
    )
