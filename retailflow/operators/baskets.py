"""Market basket analysis: exact book co-occurrence counts without self-joining very large orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from retailflow.operators.joins import lookup_join, union_by_name
from retailflow.operators.running import running_sum, with_running
from retailflow.sources.scratch import materialize

# Baskets up to this size are self-joined directly, which yields at most 16 pairs per line.
SMALL_BASKET = 32
# When a larger basket must be self-joined, its books are hashed into blocks of about this size.
BLOCK = 256

PAIR_KEY = ["rarer", "commoner"]


def get_basket_items(lines: DataFrame) -> DataFrame:
    """Return the distinct (`order_id`, `book_id`) pairs of lines with a positive quantity."""
    return lines.filter("quantity > 0").select("order_id", "book_id").distinct()


def find_shared_orders(
    items: DataFrame,
    books: DataFrame,
    rarer_min_support: Column | int = 0,
    extras: Sequence[str] = (),
    low_needs: bool = False,
) -> DataFrame:
    """Return `rarer`, `commoner` and `order_id` for each order that contains both books of a pair.

    `books` provides each book's `order_count` and `needed`, the minimum support (number of shared
    orders) for pairs containing it. `rarer_min_support` is an additional threshold, derived from
    the `order_count` of the pair's rarer book. The result is complete for pairs that meet all three
    thresholds and may be partial for others. `extras` are additional output columns, given as SQL
    expressions over the `books` rows of the rarer book `a` and the more common book `b`.

    Large baskets are not fully self-joined. They are probed for pairs that can still reach minimum
    support, and generate new candidates only through the prefix filter of Chaudhuri et al. (2006):
    two books that share n baskets must share one that is not among the n - 1 largest of either.
    Set `low_needs` when thresholds are so low that almost every pair is a candidate and probing
    costs more than joining. This raises the large-basket cutoff to `SMALL_BASKET` squared.
    """
    max_small_size = SMALL_BASKET**2 if low_needs else SMALL_BASKET
    entries = lookup_join(
        items, books.filter("order_count >= needed"), "book_id", "inner"
    )
    large_sizes = (
        entries.groupBy("order_id").count().filter(col("count") > max_small_size)
    )
    large_orders = large_sizes.selectExpr("order_id", "-count AS minus_size")
    entries = materialize(lookup_join(entries, large_orders, "order_id"))
    small_entries = entries.filter("minus_size IS NULL")
    large_entries = entries.filter("minus_size IS NOT NULL")

    def with_rarer_threshold(df: DataFrame) -> DataFrame:
        return df.withColumn("needed", greatest("needed", lit(rarer_min_support)))

    def self_join(df: DataFrame) -> DataFrame:
        return _join_pairs(with_rarer_threshold(df), df, ["order_id"], extras=extras)

    if large_entries.isEmpty():
        return self_join(small_entries).drop("needed")
    size_rank = {"nth": running_sum(lit(1))}
    ranked = with_running(
        large_entries, ["book_id"], ["minus_size", "order_id"], size_rank
    )
    ranked = materialize(ranked.filter("nth >= needed"))
    rarer_prefix = with_rarer_threshold(ranked).filter("nth >= needed")
    prefix_pairs = pairs_in_blocks(
        ranked, rarer_prefix, "b.nth >= a.needed", extras
    ).drop("order_id")
    # A pair can only occur in a large basket if each of its books appears in at least one.
    probe_entries = lookup_join(
        small_entries,
        large_entries.select("book_id").distinct(),
        "book_id",
        "left_semi",
    )
    candidates = union_by_name([self_join(probe_entries), prefix_pairs]).groupBy(
        prefix_pairs.columns
    )
    candidates = candidates.agg((col("needed") - count("order_id")).alias("lacking"))
    return (
        self_join(small_entries)
        .drop("needed")
        .unionByName(_probe_large_orders(large_entries, candidates))
    )


def pairs_in_blocks(
    entries: DataFrame,
    rarer: DataFrame | None = None,
    condition: str = "true",
    extras: Sequence[str] = (),
) -> DataFrame:
    """Generate book pairs within large orders, using one task per pair of blocks.

    Pass `rarer` to restrict which entries can be the rarer book, reducing the work proportionally.
    `condition` is a SQL predicate over the rarer entry `a` and the more common entry `b`.
    """
    rarer = entries if rarer is None else rarer
    grid_sizes = rarer.groupBy("order_id").agg(
        ceil(count("*") / BLOCK).alias("row_count"),
        ceil(-F.min("minus_size") / BLOCK).alias("column_count"),
    )
    # Set the partition count explicitly, or Spark would coalesce the small input into one task.
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_key = ["order_id", "row", "column"]

    def replicate_to_tiles(
        df: DataFrame, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        return (
            lookup_join(df, grid_sizes, "order_id", "inner")
            .withColumn(hash_axis, pmod(xxhash64("book_id"), f"{hash_axis}_count"))
            .withColumn(
                replica_axis, expr(f"explode(sequence(0, {replica_axis}_count - 1))")
            )
            .repartition(num_partitions, *tile_key)
        )

    left = replicate_to_tiles(rarer, "row", "column")
    right = replicate_to_tiles(entries, "column", "row")
    return _join_pairs(left, right, tile_key, condition, extras)


def with_equivalence_class(items: DataFrame) -> DataFrame:
    """Return each book's `order_count` and `twin`, the lowest book id with the same set of orders."""
    digests = (bit_xor(xxhash64(lit(seed), "order_id")) for seed in range(2))
    books = materialize(
        items.groupBy("book_id").agg(
            count("*").alias("order_count"), array(*digests).alias("orders")
        )
    )
    class_key = ["order_count", "orders"]
    representatives = books.groupBy(class_key).agg(F.min("book_id").alias("twin"))
    return lookup_join(books, representatives, class_key, "inner").select(
        "book_id", "order_count", "twin"
    )


def _join_pairs(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    condition: str = "true",
    extras: Sequence[str] = (),
) -> DataFrame:
    """Join entries on `on`, keeping pairs whose rarer book has enough orders for both thresholds."""
    join_condition = expr(
        " AND ".join(f"a.{name} = b.{name}" for name in on)
        + " AND a.order_count >= b.needed"
        " AND (a.order_count, a.book_id) < (b.order_count, b.book_id)"
    )
    return (
        left.alias("a")
        .join(right.alias("b"), join_condition & expr(condition))
        .selectExpr(
            "a.book_id AS rarer",
            "b.book_id AS commoner",
            "a.order_id",
            "greatest(a.needed, b.needed) AS needed",
            *extras,
        )
    )


def _probe_large_orders(large_entries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find the large orders containing each candidate pair, probing by the book in fewer of them."""
    counts = large_entries.groupBy("book_id").count()
    pair_columns = candidates.drop("needed", "lacking").columns
    for book_column in PAIR_KEY:
        candidates = lookup_join(
            candidates,
            counts.toDF(book_column, f"{book_column}_count"),
            book_column,
            "inner",
        )
    viable_pairs = candidates.filter(
        "least(rarer_count, commoner_count) >= lacking"
    ).selectExpr(
        *pair_columns,
        "IF(rarer_count <= commoner_count, rarer, commoner) AS book_id",
        "IF(rarer_count <= commoner_count, commoner, rarer) AS partner",
    )
    order_items = large_entries.select("order_id", "book_id")
    return (
        viable_pairs.join(order_items, "book_id")
        .join(
            order_items.toDF("order_id", "partner"),
            ["order_id", "partner"],
            "left_semi",
        )
        .select(*pair_columns, "order_id")
    )


def find_frequent_itemsets(items: DataFrame, min_support: int) -> DataFrame:
    """Return all itemsets of two or more `book_ids` with an `order_count` of at least `min_support`.

    Itemsets grow by one book per pass, as in Eclat. Within an order, a frequent itemset is only
    extended by a more common book that forms a frequent pair with its last book, so the cost scales
    with the output rather than with basket size.
    """
    books = items.groupBy("book_id").agg(count("*").alias("order_count"))
    shared_orders = find_shared_orders(
        items, books.withColumn("needed", lit(min_support))
    )

    def filter_frequent(occurrences: DataFrame) -> DataFrame:
        counts = occurrences.groupBy("book_ids").agg(count("*").alias("order_count"))
        frequent = counts.filter(col("order_count") >= min_support)
        return materialize(lookup_join(occurrences, frequent, "book_ids", "inner"))

    pairs = shared_orders.selectExpr(
        "order_id", "array(rarer, commoner) AS book_ids", "commoner AS last"
    )
    levels = [filter_frequent(materialize(pairs))]
    extensions = levels[0].selectExpr(
        "order_id", "book_ids[0] AS last", "book_ids[1] AS next"
    )
    while not levels[-1].isEmpty():
        extended = levels[-1].join(extensions, ["order_id", "last"])
        next_level_exprs = [
            "order_id",
            "array_append(book_ids, next) AS book_ids",
            "next AS last",
        ]
        levels.append(filter_frequent(extended.selectExpr(next_level_exprs)))
    itemsets = union_by_name(levels).select("book_ids", "order_count").distinct()
    return itemsets.withColumn("book_ids", sort_array("book_ids"))
