"""Market basket analysis for books and record linkage for customer accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, nullif, rtrim, size

from retailflow.functions.money import money_sum
from retailflow.functions.text import phone_digits, text_key
from retailflow.operators.baskets import (
    PAIR_KEY,
    get_basket_items,
    find_frequent_itemsets,
    find_shared_orders,
    with_equivalence_class,
)
from retailflow.operators.components import with_component_id
from retailflow.operators.joins import lookup_join
from retailflow.operators.totals import aggregate_spend_by_customer
from retailflow.sources.scratch import materialize
from retailflow.sources.tables import Source, read_table, read_tables


def frequent_book_sets(
    spark: SparkSession, source: Source, one_in: int = 100_000, min_orders: int = 5
) -> DataFrame:
    """Return the frequent itemsets of two or more books, with no upper limit on size.

    An itemset must have a support of at least 1 / `one_in` and appear in at least `min_orders`
    orders.
    """
    items = materialize(get_basket_items(read_table(spark, source, "order_lines")))
    basket_count = items.select("order_id").distinct().count()
    min_support = max(-(-basket_count // one_in), min_orders)
    return find_frequent_itemsets(items, min_support).select(
        "book_ids", size("book_ids").alias("set_size"), "order_count"
    )


def book_affinity_groups(
    spark: SparkSession, source: Source, one_in: int = 10, min_orders: int = 3
) -> DataFrame:
    """Assign every book to a group of co-purchased books, which reveals series and bundles.

    Two books are linked if they share at least `min_orders` orders and the Jaccard similarity of
    their orders is at least 1 / `one_in`. Each group is a connected component, identified by its
    lowest book id.
    """
    lines, books = read_tables(spark, source, "order_lines", "books")
    items = materialize(
        lookup_join(get_basket_items(lines), books, "book_id", "left_semi")
    )
    # Books with identical orders are linked and share all other edges, so use one representative.
    equivalence_classes = materialize(
        with_equivalence_class(items).filter(col("order_count") >= min_orders)
    )
    order_counts = equivalence_classes.filter("book_id = twin").drop("twin")
    min_overlap = expr(
        f"greatest({min_orders}, (order_count + {one_in - 1}) div {one_in})"
    )
    pairs = (
        find_shared_orders(items, order_counts.withColumn("needed", min_overlap))
        .groupBy(PAIR_KEY)
        .count()
    )
    pairs = pairs.filter(col("count") >= min_orders)
    for book_column in PAIR_KEY:
        pairs = lookup_join(
            pairs,
            order_counts.toDF(book_column, f"{book_column}_orders"),
            book_column,
            "inner",
        )
    edges = pairs.filter(
        f"{one_in} * count >= rarer_orders + commoner_orders - count"
    ).select(PAIR_KEY)
    edges = edges.union(equivalence_classes.select("book_id", "twin"))

    components = with_component_id(books.select("book_id"), "book_id", edges)
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup_join(components, group_sizes, "group_id", "inner").select(
        "book_id", "group_id", "group_size"
    )


def linked_customer_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group customers by shared phones and addresses, adding each group's size and total spend.

    Phones are matched on their digits and addresses on their normalized text. Blanks never match.
    """
    customers, orders = read_tables(spark, source, "customers", "sales_orders")

    def build_contact_edges(contact: Column) -> DataFrame:
        """Link each customer to the lowest id with the same contact, to avoid an all-pairs join."""
        contacts = customers.select("customer_id", contact.alias("contact")).dropna()
        shared_contacts = (
            contacts.groupBy("contact")
            .agg(F.min("customer_id").alias("lowest"), count("*").alias("holders"))
            .filter("holders > 1")
        )
        return lookup_join(contacts, shared_contacts, "contact", "inner").select(
            "customer_id", "lowest"
        )

    phone = nullif(phone_digits("phone"), lit(""))
    address = text_key(nullif(rtrim("address"), lit("")))
    edges = build_contact_edges(phone).union(build_contact_edges(address))
    components = with_component_id(
        customers.select("customer_id"), "customer_id", edges
    )
    group_totals = (
        components.join(aggregate_spend_by_customer(orders), "customer_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_size"),
            money_sum("total_spent").alias("group_spent"),
        )
    )
    return lookup_join(components, group_totals, "group_id", "inner").select(
        "customer_id", "group_id", "group_size", "group_spent"
    )
