"""Sales and stock reports.

No report filters on status or sign: pending orders, returns and zero lines are all included. Order
reports read the stored totals; `retailflow.plans.audits` shows where those are stale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count_distinct,
    count_if,
    desc,
    get,
    grouping,
    grouping_id,
    lag,
    lit,
    min_by,
    row_number,
    when,
)

from retailflow.functions.dates import month_label, month_start
from retailflow.functions.money import money_or_zero, money_sum, coalesce_zero, subtotal
from retailflow.functions.text import full_name, text_key
from retailflow.operators.joins import (
    repartition_by_table_size,
    lookup_join,
    union_by_name,
)
from retailflow.operators.totals import aggregate_lines, aggregate_spend_by_customer
from retailflow.sources.tables import Source, read_table, read_tables


def sales_by_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's order count and total spend, or 0 and 0.00 if they have no orders."""
    return sales_by_customer_raw(spark, source).select(
        "customer_id",
        "customer",
        "order_count",
        money_or_zero("total").alias("total_spent"),
    )


def sales_by_customer_raw(spark: SparkSession, source: Source) -> DataFrame:
    """Return spend per customer; a null `total` distinguishes "never ordered" from "spent 0.00"."""
    customers, orders = read_tables(spark, source, "customers", "sales_orders")
    return customers.join(
        aggregate_spend_by_customer(orders), "customer_id", "left"
    ).select(
        "customer_id",
        full_name().alias("customer"),
        coalesce_zero("order_count").alias("order_count"),
        col("total_spent").alias("total"),
    )


def book_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return every book with its price and stock, plus its publisher and category if present."""
    books, publishers, categories = read_tables(
        spark, source, "books", "publishers", "categories"
    )
    return (
        books.join(
            publishers.withColumnRenamed("name", "publisher"), "publisher_id", "left"
        )
        .join(categories.withColumnRenamed("name", "category"), "category_id", "left")
        .select("book_id", "title", "price", "stock", "publisher", "category")
    )


def book_stock_published(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stock of books whose publisher exists."""
    books, publishers = read_tables(spark, source, "books", "publishers")
    return books.join(publishers, "publisher_id").select(
        "book_id", "title", "stock", col("name").alias("publisher")
    )


def order_details(
    spark: SparkSession, source: Source, bucketed: bool = False
) -> DataFrame:
    """Return order lines with their subtotal, inner-joined to their order, customer and book.

    Orders are joined to customers first, as there are fewer orders than lines. If the source is
    `bucketed` by order, they are joined to lines first instead, since that needs no shuffle.
    """
    orders, customers, lines, books = read_tables(
        spark, source, "sales_orders", "customers", "order_lines", "books"
    )
    if bucketed:
        joined = (
            lines.join(orders, "order_id")
            .join(customers, "customer_id")
            .join(books, "book_id")
        )
    else:
        joined = lines.join(books, "book_id").join(
            orders.join(customers, "customer_id"), "order_id"
        )
    return joined.select(
        "order_id",
        "order_date",
        "status",
        "total",
        "customer_id",
        full_name().alias("customer"),
        "line_id",
        "quantity",
        "unit_price",
        subtotal().alias("subtotal"),
        "book_id",
        "title",
    )


def order_line_listing(spark: SparkSession, source: Source) -> DataFrame:
    """Return all order lines for existing books, with title and subtotal, sorted by order."""
    lines, books = read_tables(spark, source, "order_lines", "books")
    # Including `line_id` in the sort key lets a very large order span several partitions.
    return (
        lines.join(books, "book_id")
        .orderBy("order_id", "line_id")
        .select(
            "order_id", "title", "quantity", "unit_price", subtotal().alias("subtotal")
        )
    )


def aggregate_sales_by_month(orders: DataFrame) -> DataFrame:
    """Compute `order_count` and `total_sales` per `period` for batch or streaming orders."""
    return (
        orders.groupBy(month_start("order_date").alias("month"))
        .agg(F.count("*").alias("order_count"), money_sum("total").alias("total_sales"))
        .select(month_label("month").alias("period"), "order_count", "total_sales")
    )


def monthly_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order count and total sales for each month that has orders, oldest first."""
    return aggregate_sales_by_month(read_table(spark, source, "sales_orders")).orderBy(
        "period"
    )


def _join_book_sales(book_sales: DataFrame, books: DataFrame) -> DataFrame:
    return book_sales.withColumnRenamed("units", "units_sold").join(books, "book_id")


def top_books(spark: SparkSession, source: Source, count: int = 5) -> DataFrame:
    """Return the top `count` books by units sold, descending. Ties go to the lower id."""
    lines, books = read_tables(spark, source, "order_lines", "books")
    return select_top_books(aggregate_lines(lines, "book_id"), books, count)


def select_top_books(
    book_sales: DataFrame, books: DataFrame, count: int = 5
) -> DataFrame:
    """Compute `top_books` from order lines already aggregated by book."""
    return (
        _join_book_sales(book_sales, books)
        .select("book_id", "title", "units_sold")
        .orderBy(desc("units_sold"), "book_id")
        .limit(count)
    )


def top_books_by_category(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Return each category's best-selling books, ranked in `place`. Ties go to the lower id."""
    lines, books, categories = read_tables(
        spark, source, "order_lines", "books", "categories"
    )
    rank_window = Window.partitionBy("category_id").orderBy(
        desc("units_sold"), "book_id"
    )
    # Spark pushes the row-number limit below the shuffle, so no category is shuffled in full.
    return (
        _join_book_sales(aggregate_lines(lines, "book_id"), books)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count)
        .join(categories.withColumnRenamed("name", "category"), "category_id")
        .select("category_id", "category", "place", "book_id", "title", "units_sold")
    )


def sales_by_publisher(spark: SparkSession, source: Source) -> DataFrame:
    """Return total book sales per publisher, highest first.

    Publishers whose names have the same `text_key` share a row, using the name with the lowest id.
    """
    lines, books, publishers = read_tables(
        spark, source, "order_lines", "books", "publishers"
    )
    return aggregate_publisher_sales(
        aggregate_lines(lines, "book_id"), books, publishers
    )


def aggregate_publisher_sales(
    book_sales: DataFrame, books: DataFrame, publishers: DataFrame
) -> DataFrame:
    """Compute `sales_by_publisher` from order lines already aggregated by book."""
    return (
        _join_book_sales(book_sales, books)
        .groupBy("publisher_id")
        .agg(F.sum("line_sum").alias("sales"))
        .join(publishers, "publisher_id")
        .groupBy(text_key("name"))
        .agg(
            min_by("name", "publisher_id").alias("publisher"),
            money_sum("sales").alias("total_sales"),
        )
        .select("publisher", "total_sales")
        .orderBy(desc("total_sales"))
    )


def sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up orders, units and sales by month, category and publisher, including a grand total.

    `grain` is the finest level a row is grouped by, which distinguishes a subtotal from the group
    of books with a null category or publisher.
    """
    orders, lines, books = read_tables(
        spark, source, "sales_orders", "order_lines", "books"
    )
    order_months = orders.select("order_id", month_start("order_date").alias("month"))
    levels = ["month", "category_id", "publisher_id"]
    grain = (
        when(grouping("month") == 1, "all")
        .when(grouping("category_id") == 1, "month")
        .when(grouping("publisher_id") == 1, "category")
        .otherwise("publisher")
    )
    sale_lines = lookup_join(lines, books, "book_id", "inner").select(
        "order_id", *levels[1:], "quantity", subtotal().alias("subtotal")
    )
    sale_lines = repartition_by_table_size(sale_lines, lines, "order_id").join(
        order_months, "order_id"
    )
    # Count only each order's first line in a group, which avoids a distinct count of order ids.
    order_window = Window.partitionBy("order_id").orderBy(*levels)
    first_line_flags = [row_number().over(order_window) == 1]
    for level in levels:
        first_line_flags.append(
            first_line_flags[-1] | ~lag(level).over(order_window).eqNullSafe(col(level))
        )
    flag_columns = {
        f"opens_{depth}": flag for depth, flag in enumerate(first_line_flags)
    }
    depth = len(levels) - bit_count(grouping_id())
    rolled_up = (
        sale_lines.withColumns(flag_columns)
        .rollup(*levels)
        .agg(
            grain.alias("grain"),
            get(array(*map(count_if, flag_columns)), depth).alias("order_count"),
            F.sum("quantity").alias("units"),
            F.sum("subtotal").alias("total_sales"),
        )
    )
    # A rollup of empty input returns no rows, but the grand total must always be reported.
    return (
        union_by_name([rolled_up, spark.range(1).select(lit("all").alias("grain"))])
        .groupBy(
            "grain", month_label("month").alias("period"), "category_id", "publisher_id"
        )
        .agg(
            coalesce_zero(F.sum("order_count")).alias("order_count"),
            coalesce_zero(F.sum("units")).alias("units"),
            money_sum("total_sales").alias("total_sales"),
        )
    )


def supplier_monthly_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate purchases by supplier and month, using the lines rather than the stored totals."""
    purchases, lines = read_tables(spark, source, "purchases", "purchase_lines")
    group_keys = ["supplier_id", "period"]
    purchases_with_period = purchases.withColumn("period", month_label("purchase_date"))
    line_totals = (
        lookup_join(lines, purchases_with_period, "purchase_id", "inner")
        .groupBy(group_keys)
        .agg(
            count_distinct("book_id").alias("book_count"),
            F.sum("quantity").alias("units"),
            F.sum(subtotal()).alias("spend"),
        )
    )
    return (
        purchases_with_period.groupBy(group_keys)
        .agg(F.count("*").alias("purchase_count"))
        .join(line_totals, group_keys, "left")
        .fillna(0, ["book_count", "units"])
        .withColumn("spend", money_or_zero("spend"))
    )
