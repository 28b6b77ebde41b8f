"""Inventory reports: stock balances, valuation, restock planning and book margins."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    date_sub,
    datediff,
    expr,
    lit,
    struct,
)

from retailflow.defaults import DEFAULT_AS_OF_DATE
from retailflow.functions.money import (
    to_money,
    money_or_zero,
    money_sum,
    coalesce_zero,
    prorate,
)
from retailflow.operators.changes import get_valid_changes, stock_delta
from retailflow.operators.joins import last_per_key, lookup_join
from retailflow.operators.running import running_sum, with_running
from retailflow.operators.totals import aggregate_lines
from retailflow.sources.scratch import materialize
from retailflow.sources.tables import Source, read_table, read_tables


def daily_stock_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each book's units in, units out and closing stock for each day it was bought or sold.

    `books.stock` is treated as the opening stock before any lines, as it is in an initial load.
    """
    books, purchases, purchase_lines, orders, order_lines = read_tables(
        spark,
        source,
        "books",
        "purchases",
        "purchase_lines",
        "sales_orders",
        "order_lines",
    )
    bought = purchase_lines.join(purchases, "purchase_id").selectExpr(
        "book_id",
        "purchase_date AS stock_date",
        "quantity AS units_in",
        "0 AS units_out",
    )
    sold = order_lines.join(orders, "order_id").selectExpr(
        "book_id", "order_date AS stock_date", "0 AS units_in", "quantity AS units_out"
    )
    daily_movements = (
        bought.unionByName(sold)
        .groupBy("book_id", "stock_date")
        .agg(F.sum("units_in").alias("units_in"), F.sum("units_out").alias("units_out"))
    )
    # Each window partition has at most one row per day, however many lines the book has.
    running_window = Window.partitionBy("book_id").orderBy("stock_date")
    closing_stock = col("stock") + F.sum(col("units_in") - col("units_out")).over(
        running_window
    )
    return daily_movements.join(books, "book_id").select(
        "book_id",
        "stock_date",
        "units_in",
        "units_out",
        closing_stock.alias("closing_stock"),
    )


def ledger_running_stock(
    spark: SparkSession, source: Source, store_folder: str | None = None
) -> DataFrame:
    """Return each book's stock after every stock movement; `oversold` flags each drop below zero."""
    books = read_table(spark, store_folder or source, "books")
    movements = (
        get_valid_changes(read_table(spark, source, "line_changes"))
        .select("seq", "book_id", "changed_at", stock_delta().alias("stock_change"))
        .filter("stock_change <> 0")
    )
    running_totals = with_running(
        materialize(movements),
        ["book_id"],
        ["seq"],
        {"moved": running_sum(col("stock_change"))},
    )
    return (
        lookup_join(running_totals, books, "book_id", "inner")
        .selectExpr(
            "seq",
            "book_id",
            "changed_at",
            "stock_change",
            "stock + moved AS stock_after",
        )
        .withColumn(
            "oversold", expr("stock_after < 0 AND stock_after - stock_change >= 0")
        )
    )


def book_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Return each book's revenue, cost of sales at average purchase cost, and margin.

    A book with no units purchased has no average cost, so its `cost_of_sales` and `margin` are null.
    """
    books, order_lines, purchase_lines = read_tables(
        spark, source, "books", "order_lines", "purchase_lines"
    )
    sold = aggregate_lines(order_lines, "book_id").alias("sold")
    bought = aggregate_lines(purchase_lines, "book_id").alias("bought")
    cost_of_sales = prorate(
        col("purchase_cost"), col("units_sold"), col("units_bought")
    )
    return (
        books.join(sold, "book_id", "left")
        .join(bought, "book_id", "left")
        .select(
            "book_id",
            "title",
            coalesce_zero("sold.units").alias("units_sold"),
            money_or_zero("sold.line_sum").alias("revenue"),
            coalesce_zero("bought.units").alias("units_bought"),
            money_or_zero("bought.line_sum").alias("purchase_cost"),
        )
        .withColumn("cost_of_sales", cost_of_sales)
        .withColumn("margin", to_money(col("revenue") - col("cost_of_sales")))
    )


def restock_plan(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF_DATE,
    days: int = 30,
) -> DataFrame:
    """Return the books whose stock is below the units sold in the last `days` days.

    Each row includes `units_to_buy` and the supplier and unit cost of the latest purchase, if any.
    """
    books, orders, order_lines, purchases, purchase_lines, suppliers = read_tables(
        spark,
        source,
        *(
            "books",
            "sales_orders",
            "order_lines",
            "purchases",
            "purchase_lines",
            "suppliers",
        ),
    )
    recent_orders = orders.filter(
        col("order_date").between(as_of - timedelta(days - 1), as_of)
    )
    sold = aggregate_lines(
        lookup_join(order_lines, recent_orders, "order_id", "left_semi"), "book_id"
    )
    understocked = (
        books.join(sold, "book_id", "left")
        .withColumn("units_sold", coalesce_zero("units"))
        .withColumn("units_to_buy", expr("greatest(units_sold, 0) - stock"))
        .filter("units_to_buy > 0")
    )
    lots = _get_received_lots(purchases, purchase_lines, as_of).select(
        "book_id",
        "supplier_id",
        "unit_price",
        struct("purchase_date", "line_id").alias("time"),
    )
    with_latest_purchase = understocked.join(
        last_per_key(lots, ["book_id"], "time"), "book_id", "left"
    )
    return lookup_join(with_latest_purchase, suppliers, "supplier_id").select(
        "book_id",
        "title",
        "stock",
        "units_sold",
        "units_to_buy",
        "supplier_id",
        col("name").alias("supplier"),
        "contact",
        col("unit_price").alias("unit_cost"),
        to_money(expr("units_to_buy * unit_price")).alias("cost"),
    )


def stock_valuation(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return the purchase cost and age of each book's stock on hand, using FIFO valuation.

    The oldest units are sold first, so the stock consists of the newest lots, the oldest of which
    may be partially consumed. Stock in excess of all received lots is valued at zero.
    """
    books, purchases, purchase_lines = read_tables(
        spark, source, "books", "purchases", "purchase_lines"
    )
    in_stock = books.filter("stock > 0").select("book_id", "stock")
    lots = _get_received_lots(purchases, purchase_lines, as_of).select(
        "book_id",
        "quantity",
        "unit_price",
        datediff(lit(as_of), "purchase_date").alias("age_days"),
        bitwise_not("line_id").alias("backwards"),
    )
    newest_first = ["age_days", "backwards"]
    running_aggs = {"through": running_sum(col("quantity"))}
    cumulative_lots = with_running(
        materialize(lots), ["book_id"], newest_first, running_aggs
    )
    valuation = (
        lookup_join(cumulative_lots, in_stock, "book_id", "inner")
        .withColumn("units", expr("least(quantity, stock - through + quantity)"))
        .filter("units > 0")
        .groupBy("book_id")
        .agg(
            F.sum("units").alias("units"),
            money_sum(expr("units * unit_price")).alias("worth"),
            count("*").alias("lots"),
            F.max("age_days").alias("age_days"),
        )
    )
    return in_stock.join(valuation, "book_id", "left").select(
        "book_id",
        "stock",
        coalesce_zero("units").alias("costed_units"),
        money_or_zero("worth").alias("stock_value"),
        coalesce_zero("lots").alias("lot_count"),
        date_sub(lit(as_of), "age_days").alias("oldest_date"),
        "age_days",
    )


def _get_received_lots(
    purchases: DataFrame, purchase_lines: DataFrame, as_of: date
) -> DataFrame:
    """Return purchase lines with a positive quantity up to `as_of`, joined to their purchase."""
    purchases_to_date = purchases.filter(col("purchase_date") <= as_of)
    return lookup_join(
        purchase_lines.filter("quantity > 0"), purchases_to_date, "purchase_id", "inner"
    )
