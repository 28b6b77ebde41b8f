"""Test that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

import math

import pytest

from retailflow.plans import estimates
from tests.shops import rows_of, run_duckdb


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, data_dir, awkward_shop, empty_shop) -> str:
    shops = {
        "large": str(data_dir / "sf0.1"),
        "awkward": awkward_shop,
        "empty": empty_shop,
    }
    return shops[request.param]


def test_best_sellers(spark, folder):
    exact = run_duckdb(
        folder, "SELECT book_id, count(*) AS n FROM order_lines GROUP BY ALL"
    )
    counts = {row["book_id"]: row["n"] for row in exact.to_pylist()}
    total_lines = sum(counts.values())
    result = rows_of(estimates.approx_best_sellers(spark, folder))

    reported_ids = [row["book_id"] for row in result]
    assert len(reported_ids) == len(set(reported_ids))
    assert {
        book for book, count in counts.items() if count >= total_lines / 1000
    } <= set(reported_ids)
    for row in result:
        assert row["all_lines"] == total_lines
        assert counts[row["book_id"]] >= total_lines / 2000
        assert (
            abs(row["estimated_lines"] - counts[row["book_id"]]) <= total_lines / 2000
        )


def test_buyers_by_publisher(spark, folder):
    exact = run_duckdb(
        folder,
        """SELECT publisher_id, year(order_date) AS order_year, count(*) AS line_count,
                  count(DISTINCT customer_id) AS buyers
           FROM order_lines JOIN sales_orders USING (order_id) JOIN books USING (book_id)
           WHERE quantity > 0 AND publisher_id IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    ).to_pylist()
    result_df = estimates.approx_buyers_by_publisher(spark, folder).orderBy(
        "publisher_id", "order_year"
    )

    num_within_tolerance = 0
    for actual, expected in zip(rows_of(result_df), exact, strict=True):
        assert (
            actual["buyers"] >= 1
            and actual | {"buyers": expected["buyers"]} == expected
        )
        error = abs(actual["buyers"] - expected["buyers"])
        assert error <= max(0.15 * expected["buyers"], 3)
        num_within_tolerance += error <= max(0.05 * expected["buyers"], 2)
    assert num_within_tolerance >= 0.95 * len(exact)


def test_order_total_quantiles(spark, folder):
    months = run_duckdb(
        folder,
        """SELECT strftime(order_date, '%Y-%m') AS period, list(total ORDER BY total) AS totals
           FROM sales_orders GROUP BY ALL ORDER BY period""",
    ).to_pylist()
    result = rows_of(
        estimates.approx_order_total_quantiles(spark, folder).orderBy("period")
    )

    for row, month in zip(result, months, strict=True):
        count = len(month["totals"])
        assert (row["period"], row["order_count"]) == (month["period"], count)
        assert row["p50"] <= row["p90"] <= row["p99"]
        for column, quantile in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert row[column] in month["totals"][max(min_rank - 1, 0) : max_rank]
