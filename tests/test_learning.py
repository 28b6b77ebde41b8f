"""Test that the models outperform their baselines on held-out data, without data leakage."""

from __future__ import annotations

import logging
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import permutations

import numpy as np
import pytest

from retailflow.learning import recommendations
from retailflow.learning.demand import forecast_category_demand
from retailflow.learning.late_payments import predict_late_payment
from retailflow.learning.recommendations import recommend_books
from retailflow.learning.segments import segment_customers
from retailflow.operators import baskets
from tests.shops import (
    make_book,
    customer,
    make_order_line,
    order,
    read_input_tables,
    rows_of,
    run_duckdb,
)

CUTOFF = date(2025, 7, 1)


@pytest.fixture
def large_shop(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture
def logged(caplog):
    """Return a function that gets the metrics from the latest model log record."""
    caplog.set_level(logging.INFO, "retailflow")
    return lambda: [
        r for r in caplog.records if r.name.startswith("retailflow.learning")
    ][-1].args


@pytest.mark.parametrize(
    "job",
    [
        recommend_books,
        forecast_category_demand,
        predict_late_payment,
        segment_customers,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_shop, job):
    assert job(spark, empty_shop).isEmpty()


def split_purchases_at_cutoff(
    folder: str,
) -> tuple[dict[int, list[int]], dict[int, list[int]]]:
    """Return each customer's books, ordered by first purchase date and split at the cutoff."""
    train = defaultdict(list)
    holdout = defaultdict(list)
    query = """SELECT customer_id, min(order_date) AS first_day, book_id
               FROM order_lines JOIN sales_orders USING (order_id) JOIN books USING (book_id)
               WHERE quantity > 0 GROUP BY ALL ORDER BY ALL"""
    for row in run_duckdb(folder, query).to_pylist():
        split = train if row["first_day"] < CUTOFF else holdout
        split[row["customer_id"]].append(row["book_id"])
    return dict(train), dict(holdout)


def group_by_customer(recs_df) -> dict[int, list[dict]]:
    recs_by_customer = defaultdict(list)
    for row in rows_of(recs_df.orderBy("place")):
        recs_by_customer[row["customer_id"]].append(row)
    return recs_by_customer


def test_recommendations_outperform_popularity_baseline(spark, large_shop, logged):
    train, holdout = split_purchases_at_cutoff(large_shop)
    recs_by_customer = group_by_customer(recommend_books(spark, large_shop))
    buyer_counts = Counter(book_id for books in train.values() for book_id in books)
    ranking = sorted(
        buyer_counts, key=lambda book_id: (-buyer_counts[book_id], book_id)
    )
    assert recs_by_customer.keys() == train.keys()

    hits = baseline_hits = 0
    for customer_id, recs in recs_by_customer.items():
        owned, books = set(train[customer_id]), {row["book_id"] for row in recs}
        assert len(books - owned) == len(recs) == 10
        baseline = [
            book_id for book_id in ranking[: len(owned) + 10] if book_id not in owned
        ][:10]
        hits += not books.isdisjoint(holdout.get(customer_id, ()))
        baseline_hits += not set(baseline).isdisjoint(holdout.get(customer_id, ()))
    eval_count = len(train.keys() & holdout.keys())
    assert eval_count >= 1000 and hits > 1.5 * baseline_hits
    assert logged() == pytest.approx(
        (hits / eval_count, baseline_hits / eval_count, eval_count)
    )


def test_recommendations_match_brute_force_scoring_on_training_data(
    spark, awkward_shop
):
    train, _ = split_purchases_at_cutoff(awkward_shop)
    buyer_counts = Counter(book_id for books in train.values() for book_id in books)
    pair_counts = defaultdict(Counter)
    for books in train.values():
        for book_id in books:
            pair_counts[book_id].update(books)

    def compute_strength(book_id: int, other_id: int) -> float:
        confidence = pair_counts[book_id][other_id] / (
            buyer_counts[book_id] + recommendations.SMOOTHING
        )
        return (
            confidence
            if pair_counts[book_id][other_id] >= 2 and confidence >= 0.05
            else 0
        )

    recs_by_customer = group_by_customer(recommend_books(spark, awkward_shop))
    for customer_id, owned in train.items():
        scores = {
            book_id: sum(compute_strength(owned_id, book_id) for owned_id in owned)
            + recommendations.POPULARITY_WEIGHT
            * buyer_counts[book_id]
            / buyer_counts.total()
            for book_id in buyer_counts.keys() - owned
        }
        top_scores = pytest.approx(sorted(scores.values(), reverse=True)[:10], abs=1e-5)
        recs = recs_by_customer[customer_id]
        assert [row["score"] for row in recs] == top_scores
        assert [scores[row["book_id"]] for row in recs] == top_scores
        assert [row["place"] for row in recs] == list(range(1, len(recs) + 1))
    assert any(len(recs) < 10 for recs in recs_by_customer.values())


def test_association_rules_cover_all_copurchased_pairs_regardless_of_ids(spark):
    purchases_df = spark.range(4000).selectExpr(
        "id div 40 AS customer_id", "id % 40 * 1000 AS book_id"
    )
    strengths = [
        rule.strength
        for rule in recommendations.build_association_rules(
            purchases_df, 2, 0.05
        ).collect()
    ]
    assert strengths == [100 / 110] * (40 * 39)


@pytest.mark.parametrize(("min_buyers", "min_strength"), [(1, 0.0), (2, 0.28)])
def test_association_rules_match_brute_force_counts(
    spark, monkeypatch, min_buyers, min_strength
):
    monkeypatch.setattr(baskets, "SMALL_BASKET", 3)
    monkeypatch.setattr(baskets, "BLOCK", 4)
    rng = random.Random(3)
    weights = [1 / rank for rank in range(1, 41)]
    owned = [
        set(rng.choices(range(40), weights, k=rng.randint(1, 40))) for _ in range(80)
    ]
    # Floating-point boundary case: 7 / 25 equals 0.28, but 25 * 0.28 is slightly above 7.
    owned += [{50, 51, 52, 53}] * 7 + [{50}, {51}] * 8
    buyer_counts = Counter(book_id for books in owned for book_id in books)
    pair_counts = Counter(pair for books in owned for pair in permutations(books, 2))
    expected = {
        (book_id, other_id, strength)
        for (book_id, other_id), count in pair_counts.items()
        if (strength := count / (buyer_counts[book_id] + recommendations.SMOOTHING))
        >= min_strength
        and count >= min_buyers
    }
    rows = [
        (customer_id, book_id)
        for customer_id, books in enumerate(owned)
        for book_id in books
    ]
    purchases_df = spark.createDataFrame(rows, "customer_id long, book_id long")
    rules_df = recommendations.build_association_rules(
        purchases_df, min_buyers, min_strength
    )
    assert (50, 51, 0.28) in expected and sorted(
        map(tuple, rules_df.collect())
    ) == sorted(expected)


def test_large_baskets_generate_no_candidate_pairs_below_min_strength(
    spark, monkeypatch
):
    # Pairing the three large baskets would produce 400 million rows. Each book has distinct buyers.
    large_df = spark.range(60_000).selectExpr(
        "id % 3 AS customer_id", "id div 3 AS book_id"
    )
    small_df = spark.range(200_000).selectExpr(
        "id + 3 AS customer_id", "id div 10 AS book_id"
    )
    original_pairs_in_blocks = baskets.pairs_in_blocks
    candidate_counts = []

    def spy_pairs_in_blocks(*args):
        pairs_df = original_pairs_in_blocks(*args)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(baskets, "pairs_in_blocks", spy_pairs_in_blocks)
    purchases_df = large_df.union(small_df).union(
        spark.sql("VALUES (-1, 5), (-1, 6), (-2, 5), (-2, 6)")
    )
    rules_df = recommendations.build_association_rules(purchases_df, 2, 0.2)
    assert sorted(map(tuple, rules_df.collect())) == [
        (5, 6, 0.2),
        (6, 5, 0.2),
    ] and candidate_counts == [0]


def test_large_identical_baskets_produce_few_rules(spark):
    identical_df = spark.range(40_000).selectExpr(
        "id % 2 AS customer_id", "id div 2 AS book_id"
    )
    purchases_df = identical_df.union(spark.sql("SELECT 2, 0")).selectExpr(
        "*", "current_date() AS first_date"
    )
    rules_df = recommendations.build_equivalence_class_rules(purchases_df, 10, 2, 0.05)
    assert sorted(
        (rule.book_id, rule.partner, rule.twins) for rule in rules_df.collect()
    ) == [
        *((0, partner, 1) for partner in range(1, 11)),
        (1, 0, 19_999),
    ]


def test_large_baskets_are_scored_exactly_without_generating_pairs(spark, monkeypatch):
    rng = random.Random(7)
    owned = [set(range(1100)), set(range(50, 1150)), set(range(100, 1200))]
    owned += [{book_id} for book_id in range(1200)] + [
        set(rng.sample(range(1250), 6)) for _ in range(300)
    ]
    purchases = [
        (customer_id, book_id)
        for customer_id, books in enumerate(owned)
        for book_id in books
    ]
    source = {
        "sales_orders": spark.range(len(owned)).selectExpr(
            "id AS order_id", "id AS customer_id", "DATE'2025-01-01' AS order_date"
        ),
        "order_lines": spark.createDataFrame(
            purchases, "order_id long, book_id long"
        ).selectExpr("*", "1 AS quantity"),
        "books": spark.range(1250).toDF("book_id"),
    }
    original_best_unowned = recommendations.best_unowned
    rule_counts = []

    def spy_best_unowned(train_df, rules_df, *args):
        rule_counts.append(rules_df.count())
        return original_best_unowned(train_df, rules_df, *args)

    monkeypatch.setattr(recommendations, "best_unowned", spy_best_unowned)
    recs_by_customer = group_by_customer(recommend_books(spark, source))
    assert rule_counts[0] <= 300 * 6 * 5

    interactions = np.zeros((len(owned), 1250))
    interactions[tuple(zip(*purchases))] = 1
    pair_counts = interactions.T @ interactions
    buyer_counts = interactions.sum(axis=0)
    strengths = pair_counts / (buyer_counts[:, None] + recommendations.SMOOTHING)
    scaled_strengths = np.floor(strengths * 1e7 + 0.5) * (
        (pair_counts >= 2) & (strengths >= 0.05)
    )
    scores = (
        interactions @ scaled_strengths / 1e7
        + recommendations.POPULARITY_WEIGHT * (buyer_counts / buyer_counts.sum())
    )
    for customer_id, book_scores in enumerate(np.where(interactions, -1, scores)):
        expected = [
            (book_id, book_scores[book_id])
            for book_id in np.argsort(-book_scores, kind="stable")[:10]
        ]
        assert [
            (row["book_id"], row["score"]) for row in recs_by_customer[customer_id]
        ] == expected


def test_forecast_outperforms_weekly_mean_baseline(spark, large_shop, logged):
    weekly_sales = run_duckdb(
        large_shop,
        """SELECT category_id, date_trunc('week', order_date)::DATE AS week,
                  sum(quantity)::INT AS units
           FROM order_lines JOIN sales_orders USING (order_id) JOIN books USING (book_id)
           WHERE category_id IS NOT NULL GROUP BY ALL""",
    ).to_pylist()
    start = date(2025, 6, 30)
    units = {(row["category_id"], row["week"]): row["units"] for row in weekly_sales}
    train_weeks = (start - min(week for _, week in units)).days / 7
    baseline = defaultdict(float)
    for (category, week), units_sold in units.items():
        if week < start:
            baseline[category] += units_sold / train_weeks

    result = rows_of(forecast_category_demand(spark, large_shop))
    expected_keys = [
        (category, start + timedelta(weeks=n))
        for category in baseline
        for n in range(13)
    ]
    actual = {
        (row["category_id"], row["week_start"]): row["actual_units"] for row in result
    }
    assert len(result) == len(expected_keys) and actual == {
        key: units.get(key, 0) for key in expected_keys
    }
    error = sum(abs(row["forecast_units"] - row["actual_units"]) for row in result)
    baseline_error = sum(
        abs(baseline[category] - units_sold)
        for (category, _), units_sold in actual.items()
    )
    assert error <= 0.8 * baseline_error
    assert logged() == pytest.approx((error, baseline_error))


def test_forecast_follows_trend_despite_outlier(spark, make_shop):
    weeks = range(-60, 0)
    folder = make_shop(
        books=[make_book(1, category_id=1)],
        sales_orders=[
            order(week, day=date(2025, 6, 30) + timedelta(weeks=week)) for week in weeks
        ],
        order_lines=[
            make_order_line(week, week, 1, 10**6 if week == -30 else 200 + week)
            for week in weeks
        ],
    )
    result = rows_of(forecast_category_demand(spark, folder).orderBy("week_start"))
    assert [row["forecast_units"] for row in result] == pytest.approx(range(200, 213))


def test_holdout_orders_do_not_leak_into_forecast(spark, awkward_shop, make_shop):
    def run_forecast(folder: str) -> list[float]:
        result_df = forecast_category_demand(spark, folder).orderBy(
            "category_id", "week_start"
        )
        return [row["forecast_units"] for row in rows_of(result_df)]

    tables = read_input_tables(awkward_shop)
    train_orders = [
        row for row in tables["sales_orders"] if row["order_date"] < date(2025, 6, 30)
    ]
    full_data_forecast = run_forecast(awkward_shop)
    assert full_data_forecast and all(
        0 <= units < np.inf for units in full_data_forecast
    )
    assert full_data_forecast == pytest.approx(
        run_forecast(make_shop(**tables | {"sales_orders": train_orders}))
    )


def test_late_orders_get_higher_risk_scores(spark, large_shop, logged):
    expected = run_duckdb(
        large_shop,
        """SELECT order_id, customer_id,
                  NOT EXISTS (FROM payments p WHERE p.order_id = o.order_id AND amount > 0
                              AND payment_date <= order_date + 30) AS is_late
           FROM sales_orders o WHERE total > 0 AND order_date BETWEEN '2025-06-01' AND '2025-08-31'
           ORDER BY order_id""",
    ).to_pylist()
    result = rows_of(predict_late_payment(spark, large_shop).orderBy("order_id"))
    risks = np.array([row.pop("risk") for row in result])
    assert result == expected and ((risks >= 0) & (risks <= 1)).all()

    is_late = np.array([row["is_late"] for row in result])
    auc = (np.sign(risks[is_late, None] - risks[~is_late]).mean() + 1) / 2
    assert auc >= 0.7
    assert logged() == pytest.approx((auc,))


def test_statuses_and_holdout_payments_do_not_leak_into_risk_scores(
    spark, awkward_shop, make_shop
):
    def predict_risks(folder: str) -> list[float]:
        return [
            row["risk"]
            for row in rows_of(predict_late_payment(spark, folder).orderBy("order_id"))
        ]

    tables = read_input_tables(awkward_shop)
    tables["payments"] = [
        row for row in tables["payments"] if row["payment_date"] < date(2025, 6, 1)
    ]
    tables["sales_orders"] = [
        row | {"status": "enviado"} for row in tables["sales_orders"]
    ]
    full_data_risks = predict_risks(awkward_shop)
    assert full_data_risks and full_data_risks == pytest.approx(
        predict_risks(make_shop(**tables))
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_non_empty(spark, data_dir, scale):
    folder = str(data_dir / scale)
    expected = run_duckdb(
        folder,
        """SELECT customer_id, DATE '2025-09-30' - max(order_date) AS recency_days,
                  count(*) AS order_count, sum(total) AS total_spent
           FROM sales_orders JOIN customers USING (customer_id)
           WHERE order_date <= '2025-09-30' GROUP BY ALL ORDER BY customer_id""",
    ).to_pylist()
    result = rows_of(segment_customers(spark, folder).orderBy("customer_id"))
    segments = np.array([row.pop("segment") for row in result]) - 1
    assert result == expected and set(segments) == set(range(5))

    features = np.log1p(
        np.array([list(row.values())[1:] for row in result], float).clip(0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()


def test_customers_with_identical_features_share_a_segment(spark, make_shop):
    keys = range(1, 8)
    folder = make_shop(
        customers=map(customer, keys),
        sales_orders=[order(key, key, -key) for key in keys],
    )
    assert [row["segment"] for row in rows_of(segment_customers(spark, folder))] == [
        1
    ] * 7
