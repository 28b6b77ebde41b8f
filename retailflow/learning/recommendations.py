"""Item-to-item book recommendations based on association rules mined from co-purchases.

A few bulk buyers, such as libraries, own a sizeable part of the catalogue, so any two of them create
rules between all the books they have in common. Those pairs are never materialized. Instead, books
are grouped into cohorts by a bitmask of the bulk buyers who own them (the `circle` column). The bulk
buyers' contribution is the same for every book in a cohort, so it is scored once per cohort, and
book pairs are generated only for the additional contribution of other buyers.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from retailflow.functions.money import coalesce_zero
from retailflow.operators.baskets import (
    PAIR_KEY,
    find_shared_orders,
    with_equivalence_class,
)
from retailflow.operators.joins import lookup_join, union_by_name
from retailflow.operators.running import running_sum, with_running
from retailflow.sources.scratch import materialize
from retailflow.sources.tables import Source, read_tables

logger = logging.getLogger(__name__)

# Pseudo-count added to each book's buyers, so a few chance co-purchases cannot form a strong rule.
SMOOTHING = 10
# Weight of a book's share of all purchases, which ranks the books that no rule recommends.
POPULARITY_WEIGHT = 4.0
# Cohorts are defined by the top `BULK_BUYERS` customers with more than `BULK_BOOKS` books.
# Both values affect performance only, not results.
BULK_BUYERS, BULK_BOOKS = 8, 1024

# Confidences are summed as fixed-point integers, so scores and ties do not depend on row order.
_SCORE_SCALE = 10**7
_PURCHASES_PER_TASK = 40_000
_PAGE_SIZE, _FIRST_PAGE_COPIES = 8, 1024
_PURCHASE_KEY = ["customer_id", "book_id"]


def recommend_books(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2025, 7, 1),
    count: int = 10,
    min_buyers: int = 2,
    min_strength: float = 0.05,
) -> DataFrame:
    """Recommend the top `count` unowned books to each customer with a purchase before `cutoff`.

    `score` is the summed confidence of the rules from the customer's books to the candidate, plus a
    popularity term. Orders on or after `cutoff` are held out and used only to log the hit rate
    against a best-seller baseline. See `build_association_rules` for `min_buyers` and `min_strength`.
    """
    all_purchases = materialize(
        get_first_purchases(
            *read_tables(spark, source, "sales_orders", "order_lines", "books")
        )
    )
    train_df = all_purchases.filter(col("first_date") < cutoff)
    ranking = materialize(rank_best_sellers(train_df))
    bulk_ids = find_bulk_buyers(train_df)
    book_rules = materialize(
        build_equivalence_class_rules(
            train_df, count, min_buyers, min_strength, bulk_ids
        )
    )
    cohorts = _count_buyers(train_df, bulk_ids).filter(
        bit_count("circle") >= max(min_buyers, 1)
    )
    cohorts = materialize(cohorts)
    cohort_rules = build_cohort_rules(cohorts, min_buyers, min_strength)
    recommendations = materialize(
        best_unowned(train_df, book_rules, ranking, count, cohorts, cohort_rules)
    )
    hit_rates = compute_hit_rates(
        recommendations, all_purchases, ranking, cutoff, count
    ).first()
    logger.info("hit rate %s, best-seller list %s, over %s customers", *hit_rates)
    return recommendations


def get_first_purchases(
    orders: DataFrame, lines: DataFrame, books: DataFrame
) -> DataFrame:
    """Return the earliest purchase date (`first_date`) per customer id and existing book."""
    return (
        lines.filter("quantity > 0")
        .join(books, "book_id")
        .join(orders, "order_id")
        .groupBy(_PURCHASE_KEY)
        .agg(F.min("order_date").alias("first_date"))
    )


def rank_best_sellers(purchases: DataFrame) -> DataFrame:
    """Return each book's `rank` by buyer count (lower id wins ties) and `share` of purchases."""
    books = purchases.groupBy("book_id").agg((-F.count("*")).alias("minus_buyers"))
    ranked = with_running(
        books, [], ["minus_buyers", "book_id"], {"rank": running_sum(lit(1))}
    )
    share = col("minus_buyers") / books.agg(F.sum("minus_buyers")).scalar()
    return ranked.select("book_id", "rank", share.alias("share"))


def find_bulk_buyers(purchases: DataFrame) -> list[int]:
    """Return the ids of the bulk buyers that define the cohorts."""
    book_counts = (
        purchases.filter("customer_id IS NOT NULL").groupBy("customer_id").count()
    )
    top_buyers = book_counts.filter(col("count") > BULK_BOOKS).orderBy(
        desc("count"), "customer_id"
    )
    return [row.customer_id for row in top_buyers.take(BULK_BUYERS)]


def build_association_rules(
    purchases: DataFrame,
    min_buyers: int,
    min_strength: float,
    bulk_ids: Sequence[int] = (),
) -> DataFrame:
    """Build association rules from `book_id` to `partner`, with smoothed confidence as `strength`.

    Confidence is the fraction of a book's buyers who also bought the partner. Support (the number
    of shared buyers) is counted exactly, over all purchases of every customer. Rules with support
    below `min_buyers` or confidence below `min_strength` are dropped; pass 1 and 0 to keep them all.

    The rule from the rarer book of a pair has the higher confidence, so that book determines the
    pair's minimum support. This avoids pairing up the books of a few large buyers for rules that
    would be too weak anyway.

    If `bulk_ids` is given, only what other buyers add on top of `build_cohort_rules` is returned.
    """
    non_bulk = (
        purchases.filter(~col("customer_id").isin(*bulk_ids)) if bulk_ids else purchases
    )
    items = non_bulk.selectExpr("customer_id AS order_id", "book_id")
    buyer_counts = materialize(_count_buyers(purchases, bulk_ids))
    smoothed_count = col("order_count") + SMOOTHING
    bulk_count = bit_count("circle")
    # Round up using the same comparison as the confidence filter; the product alone could be off
    # because of floating-point error.
    support_floor = floor(smoothed_count * min_strength)
    min_support = support_floor + (support_floor / smoothed_count < min_strength).cast(
        "int"
    )
    thresholds = buyer_counts.withColumn(
        "needed", greatest(min_buyers - bulk_count, lit(1))
    )
    bulk_support_exprs = ["bit_count(a.circle & b.circle) AS in_bulk"]
    co_purchases = find_shared_orders(
        items, thresholds, min_support - bulk_count, bulk_support_exprs, low_needs=True
    )
    # Repartition first: a task rarely emits a pair twice, so map-side aggregation would only spill.
    pairs = co_purchases.repartition(*PAIR_KEY).groupBy(*PAIR_KEY, "in_bulk")
    pairs = pairs.agg(expr("count(*) + in_bulk AS count")).filter(
        col("count") >= min_buyers
    )
    both_directions = "stack(2, rarer, commoner, commoner, rarer) AS (book_id, partner)"
    total_conf, bulk_conf = (
        _rule_confidence(col(c), min_buyers, min_strength) for c in ("count", "in_bulk")
    )
    residual_conf = coalesce(
        (_to_fixed_point(total_conf) - _to_fixed_point(bulk_conf)) / _SCORE_SCALE,
        total_conf,
    )
    return (
        lookup_join(
            pairs.selectExpr(both_directions, "count", "in_bulk"),
            buyer_counts,
            "book_id",
            "inner",
        )
        .filter(total_conf.isNotNull())
        .select("book_id", "partner", residual_conf.alias("strength"))
    )


def build_cohort_rules(
    circles: DataFrame, min_buyers: int, min_strength: float
) -> DataFrame:
    """Build rules from each book to each cohort, with `strength` based on bulk buyers only."""
    # Safe to broadcast: there are fewer than 2 ** `BULK_BUYERS` cohorts regardless of data size.
    distinct_cohorts = broadcast(circles.select("circle").distinct())
    confidence = _rule_confidence(
        expr("bit_count(own & circle)"), min_buyers, min_strength
    )
    pairs = circles.withColumnRenamed("circle", "own").crossJoin(distinct_cohorts)
    return pairs.select("book_id", "circle", confidence.alias("strength")).dropna()


def build_equivalence_class_rules(
    purchases: DataFrame,
    count: int,
    min_buyers: int,
    min_strength: float,
    bulk_ids: Sequence[int] = (),
) -> DataFrame:
    """Run `build_association_rules` with books that have identical buyers collapsed into one class.

    A customer who owns one book in a class owns them all, so the lowest id represents the class as
    the antecedent, weighted by the class size (`twins`). Books in a class also score the same, so
    only the `count` lowest ids can be recommended and are kept as consequents.
    """
    classes = materialize(
        with_equivalence_class(
            purchases.selectExpr("customer_id AS order_id", "book_id")
        )
    )
    class_sizes = classes.groupBy(col("twin").alias("book_id")).agg(
        F.count("*").alias("twins")
    )
    row_num = row_number().over(Window.partitionBy("twin").orderBy("book_id"))
    members = classes.select(
        "twin", col("book_id").alias("partner"), row_num.alias("place")
    )
    representative_purchases = lookup_join(
        purchases, class_sizes, "book_id", "left_semi"
    )
    rules = build_association_rules(
        representative_purchases, min_buyers, min_strength, bulk_ids
    )
    weighted_rules = lookup_join(
        rules.withColumnRenamed("partner", "twin"), class_sizes, "book_id", "inner"
    )
    return weighted_rules.join(members.filter(col("place") <= count), "twin").drop(
        "twin", "place"
    )


def best_unowned(
    purchases: DataFrame,
    book_leads: DataFrame,
    ranking: DataFrame,
    count: int,
    circles: DataFrame,
    circle_leads: DataFrame,
) -> DataFrame:
    """Return the exact top `count` unowned books per customer without scoring every combination.

    A book that none of a customer's rules in `book_leads` recommends is scored by cohort and
    popularity alone. It can only make their top list if its popularity rank is at most `count` plus
    the number of books they own. That rank is taken within the book's cohort if a cohort rule
    applies to the customer, and across all books otherwise.
    """
    # Wrap the id in a struct to make the join key null-safe.
    owned = purchases.select(*_PURCHASE_KEY, struct("customer_id").alias("owner"))
    cohort_scores = owned.join(circle_leads, "book_id").groupBy("owner", "circle")
    cohort_scores = cohort_scores.agg(
        F.sum(_to_fixed_point(col("strength"))).alias("base")
    ).groupBy("owner")
    base_scores = cohort_scores.agg(
        expr("map_from_entries(collect_list((circle, base))) AS bases")
    )
    rank_limits = owned.groupBy("owner").agg((F.count("*") + count).alias("depth"))
    profiles = materialize(rank_limits.join(base_scores, "owner", "left"))
    owned = materialize(lookup_join(owned, profiles, "owner").drop("owner"))
    customers = profiles.select("owner.customer_id", "depth", "bases")
    customer_cohorts = customers.select("*", explode("bases").alias("circle", "base"))

    books = materialize(
        ranking.join(circles.select("book_id", "circle"), "book_id", "left")
    )
    cohort_ranking = books.filter("circle IS NOT NULL").withColumnRenamed(
        "rank", "overall"
    )
    cohort_ranking = with_running(
        cohort_ranking, ["circle"], ["overall"], {"rank": running_sum(lit(1))}
    )
    common_cols = [*_PURCHASE_KEY, "depth"]
    candidates = union_by_name(
        [
            owned.join(materialize(_packed(book_leads, books)), "book_id"),
            _join_top_ranked(customers, ranking).select(*common_cols, "share"),
            _join_top_ranked(customer_cohorts, cohort_ranking, "circle").select(
                *common_cols, "share", "base"
            ),
            owned.select(common_cols),
        ]
    )
    # Shuffle the rules as arrays, with the partition count sized for the exploded rows. For large
    # buyers, explode first and repartition by customer and book to avoid skew.
    parallelism = purchases.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, owned.count() // _PURCHASES_PER_TASK)
    is_large = col("depth") > BULK_BOOKS
    regular_df = _explode_rules(
        candidates.filter(~is_large).repartition(num_partitions, "customer_id")
    )
    skewed_df = _explode_rules(candidates.filter(is_large)).repartition(*_PURCHASE_KEY)
    return union_by_name(
        _select_top_candidates(df, count) for df in (regular_df, skewed_df)
    )


def compute_hit_rates(
    recommendations: DataFrame,
    purchases: DataFrame,
    ranking: DataFrame,
    cutoff: date,
    count: int,
) -> DataFrame:
    """Return one row with the fraction of evaluated customers who later bought a recommended book.

    `judged` counts the evaluated customers: those with purchases both before and from `cutoff`.
    `best_seller_rate` is the hit rate of a baseline that recommends the top-ranked unowned books.
    """
    is_held_out = col("first_date") >= cutoff
    ranked = lookup_join(purchases, ranking, "book_id")
    customers = (
        ranked.join(recommendations, _PURCHASE_KEY, "left")
        .groupBy("customer_id")
        .agg(
            (bool_or(is_held_out) & bool_or(~is_held_out)).alias("judged"),
            (F.count("place") > 0).alias("hit"),
            F.min(when(is_held_out, col("rank"))).alias("best_new"),
        )
        .filter("judged")
    )
    # The baseline hits if the best-ranked held-out purchase is among the top `count` unowned books.
    baseline_ranks = (
        lookup_join(ranked, customers, "customer_id", "inner")
        .groupBy("customer_id", "hit", "best_new")
        .agg(expr("best_new - count_if(rank < best_new)").alias("place"))
    )
    return baseline_ranks.agg(
        avg(col("hit").cast("int")).alias("hit_rate"),
        avg(coalesce_zero((col("place") <= count).cast("int"))).alias(
            "best_seller_rate"
        ),
        F.count("*").alias("judged"),
    )


def _count_buyers(purchases: DataFrame, bulk_ids: Sequence[int]) -> DataFrame:
    """Return each book's buyer count (`order_count`) and bulk-buyer bitmask (`circle`)."""
    buyer_bit = lit(0)
    for index, customer_id in enumerate(bulk_ids):
        buyer_bit = when(col("customer_id") == customer_id, 1 << index).otherwise(
            buyer_bit
        )
    return purchases.groupBy("book_id").agg(
        F.count("*").alias("order_count"), bit_or(buyer_bit).alias("circle")
    )


def _rule_confidence(support: Column, min_buyers: int, min_strength: float) -> Column:
    """Return a rule's smoothed confidence, or null if the rule is below either threshold."""
    confidence = support / (col("order_count") + SMOOTHING)
    return when((support >= min_buyers) & (confidence >= min_strength), confidence)


def _to_fixed_point(confidence: Column) -> Column:
    return (confidence.cast("decimal(8,7)") * _SCORE_SCALE).cast("long")


def _packed(book_leads: DataFrame, books: DataFrame) -> DataFrame:
    """Collect each book's rules into one row of parallel arrays, sorted for better compression."""
    partners = lookup_join(
        book_leads, books.withColumnRenamed("book_id", "partner"), "partner"
    )
    points = (_to_fixed_point(col("strength")) * col("twins")).alias("points")
    sorted_rules = sort_array(
        collect_list(struct(points, "circle", "share", "partner"))
    ).alias("led")
    array_exprs = (f"led.{name} AS {name}s" for name in ("circle", "share", "partner"))
    return (
        partners.groupBy("book_id")
        .agg(sorted_rules)
        .selectExpr("book_id", "led.points", *array_exprs)
    )


def _explode_rules(candidates: DataFrame) -> DataFrame:
    """Explode the rule arrays into one row per rule, keeping rows that have no rules."""
    return candidates.selectExpr(
        "*", "posexplode_outer(partners) AS (nth, partner)"
    ).selectExpr(
        "customer_id",
        "coalesce(partner, book_id) AS book_id",
        "points[nth] AS points",
        "coalesce(shares[nth], share) AS share",
        "coalesce(try_element_at(bases, circles[nth]), base) AS base",
    )


def _select_top_candidates(candidates: DataFrame, count: int) -> DataFrame:
    """Return the top `count` candidates per customer, excluding owned books (null `share`)."""
    points = coalesce_zero(F.sum("points")) + coalesce_zero(F.max("base"))
    score = (points / _SCORE_SCALE + POPULARITY_WEIGHT * F.max("share")).alias("score")
    scored = candidates.groupBy(_PURCHASE_KEY).agg(
        score, bool_or(isnull("share")).alias("owned")
    )
    # Spark pushes the row-number limit below the shuffle, so no task gets all of a large buyer's rows.
    score_window = Window.partitionBy("customer_id").orderBy(desc("score"), "book_id")
    row_num = row_number().over(score_window).alias("place")
    ranked = scored.filter("NOT owned").select(
        "customer_id", row_num, "book_id", "score"
    )
    return ranked.filter(col("place") <= count)


def _join_top_ranked(
    customers: DataFrame, ranking: DataFrame, *join_keys: str
) -> DataFrame:
    """Join each customer to the books that match on `join_keys` and have `rank` <= `depth`."""
    pages = customers.selectExpr(
        "*", f"explode(sequence(0, (depth - 1) div {_PAGE_SIZE})) AS page"
    )
    paged_ranking = ranking.withColumn("page", expr(f"(rank - 1) div {_PAGE_SIZE}"))
    # Salt the join: the first pages are hot keys and get many replicas, while late pages get one.
    num_salts = f"greatest({_FIRST_PAGE_COPIES} div (page + 1), 1)"
    pages = pages.withColumn("copy", expr(f"pmod(xxhash64(customer_id), {num_salts})"))
    paged_ranking = paged_ranking.withColumn(
        "copy", expr(f"explode(sequence(0, {num_salts} - 1))")
    )
    return pages.join(paged_ranking, [*join_keys, "page", "copy"]).filter(
        "rank <= depth"
    )
