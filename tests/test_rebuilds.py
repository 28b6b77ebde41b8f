"""Test building a store from seed data with hand-computed results, and other full-table jobs."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from retailflow.plans import audits, catalog, layouts, lookups, rebuilds, reports
from retailflow.sources.store import Store
from retailflow.sources.tables import read_shop_tables
from tests.shops import (
    DAY,
    assert_same_rows,
    make_book,
    collect_as_dict,
    customer,
    run_sql_definition,
    make_order_line,
    order,
    make_payment,
    read_input_tables,
    make_row,
    rows_of,
    read_store_tables,
    write_input_tables,
)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> str:
    """Build a store twice from seed rows whose values are derived from their IDs."""

    def id_range(count: int) -> range:
        return range(1, count + 1)

    seed = write_input_tables(
        tmp_path_factory.mktemp("seed"),
        publishers=[make_row("publishers", i, f"Publisher {i}") for i in id_range(15)],
        categories=[make_row("categories", i, f"Category {i}") for i in id_range(12)],
        customers=[customer(i) for i in id_range(100)],
        books=[
            make_book(i, 20 + i % 30, publisher_id=i % 15 + 1, category_id=i % 12 + 1)
            for i in id_range(120)
        ],
        purchases=[
            make_row("purchases", i, i % 15 + 1, DAY - timedelta(i), 0)
            for i in id_range(40)
        ],
        purchase_lines=[
            make_row(
                "purchase_lines",
                i,
                i % 40 + 1,
                i % 120 + 1,
                i % 5 + 1,
                7000 + 10 * (i % 120),
            )
            for i in id_range(120)
        ],
        sales_orders=[
            order(i, i + 1, day=DAY - timedelta(i % 45)) for i in id_range(80)
        ],
        order_lines=[
            make_order_line(
                i, i % 80 + 1, i % 120 + 1, i % 3 + 1, 8000 + 15 * (i % 120)
            )
            for i in id_range(200)
        ],
        payments=[
            make_payment(i, i % 80 + 1, 4000 + 100 * (i % 50)) for i in id_range(120)
        ],
    )
    folder = str(tmp_path_factory.mktemp("built"))
    rebuilds.build_store(spark, seed, folder)
    rebuilds.build_store(spark, seed, folder)
    return folder


def test_built_store_has_expected_totals_stock_and_ledger(spark, built):
    metrics_df = catalog.run_sql(
        spark,
        built,
        """SELECT (SELECT sum(total) FROM sales_orders), (SELECT sum(total) FROM purchases),
                  (SELECT sum(stock) FROM book_stock), stock_of_book(1),
                  (SELECT count(DISTINCT movement_id) FROM stock_movements),
                  order_paid(2), order_balance(2)""",
    )
    assert tuple(metrics_df.first()) == (3521410, 2736600, 4099, 21, 320, 11200, 39890)
    checks = rows_of(audits.store_health_check(spark, built))
    assert {check["verdict"] for check in checks} == {"PASS"}
    assert audits.check_foreign_keys(spark, built).isEmpty()


def test_lookups_handle_unknown_and_null_ids(spark, built):
    result_df = catalog.run_sql(
        spark,
        built,
        """SELECT customer_total(k), stock_of_book(k), order_paid(k), order_balance(k),
                  order_balance_from_zero(k)
           FROM VALUES (9999), (NULL) AS asked(k)""",
    )
    assert [tuple(row) for row in result_df.collect()] == [(0, 0, 0, None, 0)] * 2


def test_ranked_reports_are_sorted(spark, built):
    assert [tuple(row) for row in reports.monthly_sales(spark, built).collect()] == [
        ("2025-08", 45, 2028450),
        ("2025-09", 35, 1492960),
    ]
    assert [row.book_id for row in reports.top_books(spark, built).collect()] == [
        3,
        6,
        9,
        12,
        15,
    ]
    assert [
        tuple(row) for row in reports.sales_by_publisher(spark, built).collect()[:2]
    ] == [
        ("Publisher 7", 368175),
        ("Publisher 4", 366285),
    ]
    for job in (reports.order_line_listing, audits.order_line_sums):
        order_ids = [row.order_id for row in job(spark, built).collect()]
        assert order_ids == sorted(order_ids)


def test_rejections_cascade_to_child_rows_and_are_quarantined(
    spark, make_shop, store_folder
):
    folder = make_shop(
        books=[make_book(1), make_book(2, publisher_id=5)],
        customers=[customer(1)],
        sales_orders=[order(1), order(2, customer_id=9)],
        order_lines=[
            make_order_line(1, 1, 1, 3),
            make_order_line(2, 1, 2),
            make_order_line(3, 2, 1),
        ],
        payments=[make_payment(1, 2, 5)],
        authors=[make_row("authors", 7, "Ana", "Luz")],
        book_authors=[make_row("book_authors", 1, 7), make_row("book_authors", 1, 8)],
    )
    assert audits.check_foreign_keys(spark, folder, all_tables=True).count() == 3
    rebuilds.build_store(spark, folder, store_folder, all_tables=True)
    stored = read_store_tables(
        spark, store_folder, "rejected_rows", "books", "sales_orders", "book_authors"
    )
    assert {
        (r["table_name"], r["row_id"], r["column_name"])
        for r in stored["rejected_rows"]
    } == {
        ("books", 2, "publisher_id"),
        ("sales_orders", 2, "customer_id"),
        ("order_lines", 2, "book_id"),
        ("order_lines", 3, "order_id"),
        ("payments", 1, "order_id"),
        ("book_authors", 1, "author_id"),
    }
    assert stored["book_authors"] == [make_row("book_authors", 1, 7)]
    assert (stored["books"], stored["sales_orders"]) == (
        [make_book(1, stock=7)],
        [order(1, total=30)],
    )


def test_repair_order_totals_is_idempotent(spark, awkward_shop, store_folder):
    assert not rebuilds.repair_order_totals(spark, awkward_shop, store_folder).isEmpty()
    assert rebuilds.repair_order_totals(spark, store_folder, store_folder).isEmpty()
    correct_totals = {
        r["order_id"]: r["total"]
        for r in run_sql_definition(awkward_shop, "repair_order_totals")
    }
    expected = [
        row | {"total": correct_totals.get(row["order_id"], row["total"])}
        for row in read_input_tables(awkward_shop)["sales_orders"]
    ]
    assert_same_rows(
        read_store_tables(spark, store_folder, "sales_orders")["sales_orders"], expected
    )


def test_derived_values_can_exceed_input_type_ranges(spark, make_shop, store_folder):
    max_quantity = 2**31 - 1
    max_price = Decimal("99999999.99")
    lines = [make_order_line(key, 1, 1, max_quantity, max_price) for key in (1, 2)]
    folder = make_shop(
        books=[make_book(1, 0)],
        customers=[customer(1)],
        sales_orders=[order(1)],
        order_lines=lines,
    )
    control_sums = collect_as_dict(
        rebuilds.build_store(spark, folder, store_folder), "table_name", "control_sum"
    )
    assert (control_sums["sales_orders"], control_sums["books"]) == (
        2 * max_quantity * max_price,
        -2 * max_quantity,
    )


def test_export_reports_failure_on_round_trip_mismatch(
    spark, data_dir, tmp_path, monkeypatch
):
    folder = str(data_dir / "sf0.001")
    export_folder = str(tmp_path / "export")

    def read_with_corruption(session, source):
        tables = read_shop_tables(session, source)
        if source == export_folder:
            tables["order_lines"] = tables["order_lines"].withColumn("quantity", lit(0))
        return tables

    monkeypatch.setattr(rebuilds, "read_shop_tables", read_with_corruption)
    report = rows_of(rebuilds.export_tables(spark, folder, export_folder))
    failed_tables = [row["table_name"] for row in report if row["verdict"] == "FAIL"]
    assert failed_tables == ["order_lines"]


def test_dated_layout_is_sorted_and_prunes_year_partitions(
    spark, awkward_shop, store_folder
):
    layouts.write_dated_layout(spark, awkward_shop, store_folder)
    layouts.write_dated_layout(spark, awkward_shop, store_folder)
    orders = read_input_tables(awkward_shop)["sales_orders"]
    partitioned_df = Store.open(spark, store_folder).read("dated_sales_orders")
    assert_same_rows(rows_of(partitioned_df.drop("data_year")), orders)
    recent_df = lookups.recent_customer_orders(
        spark, awkward_shop, store_folder, dated=True
    )
    assert_same_rows(
        rows_of(recent_df), run_sql_definition(awkward_shop, "recent_customer_orders")
    )

    for path in Path(store_folder).glob("dated_sales_orders/*/data_year=*/*.parquet"):
        sort_keys = [
            (row["customer_id"], row["order_date"])
            for row in pq.read_table(path).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)
        # Corrupt the other year partitions so the read fails unless it prunes them.
        if path.parent.name != "data_year=2024":
            path.write_bytes(b"unreadable")
    start_date = date(2024, 3, 1)
    end_date = date(2024, 12, 31)
    actual = rows_of(
        layouts.read_dated(spark, store_folder, "sales_orders", start_date, end_date)
    )
    assert actual
    assert_same_rows(
        actual, [row for row in orders if start_date <= row["order_date"] <= end_date]
    )
