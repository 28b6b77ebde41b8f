"""Test jobs against hand-computed results on a small dataset.

The dataset covers orphan records, refunds, ties and null grouping keys. All personal data and
malformed CSV records are synthetic.
"""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from retailflow.jobs import JOBS
from retailflow.plans.affinity import frequent_book_sets
from retailflow.plans.line_changes import line_history, lines_as_of
from tests.overlap import started_together
from tests.shops import (
    NOW,
    make_book,
    make_line_change,
    collect_as_dict,
    customer,
    make_import_lines,
    make_order_line,
    order,
    make_payment,
    make_request,
    make_row,
    rows_of,
    write_input_tables,
)

AUG = date(2025, 8, 10)
SEP = date(2025, 9, 5)
LATE = date(2025, 9, 20)
UNIT_SALE_ARGS = {"quantity": 1, "unit_price": Decimal(1)}
CREATE_ORDER_REQUEST = make_request(
    1,
    "create_order",
    customer_id=1,
    book_id=1,
    order_date=date(2025, 9, 9),
    **UNIT_SALE_ARGS,
)

EXAMPLE_TABLES = {
    "publishers": [make_row("publishers", 1, "Luna")],
    "categories": [make_row("categories", 1, "Novela")],
    "customers": [
        customer(1, phone="+1 23"),
        customer(2, phone="123", address="Calle Ñ"),
        customer(3, address="calle n "),
        customer(4),
    ],
    "books": [
        make_book(1, stock=5, publisher_id=1, category_id=1),
        make_book(2, stock=-1),
        make_book(3, stock=9, publisher_id=8, category_id=1),
    ],
    "sales_orders": [
        order(1, customer_id=1, total=30, day=AUG),
        order(2, customer_id=1, total=12, day=SEP),
        order(3, customer_id=2, total=0, day=SEP),
        order(4, customer_id=9, total=7, day=SEP),
    ],
    "order_lines": [
        make_order_line(1, order_id=1, book_id=1, quantity=2, price=10),
        make_order_line(2, order_id=1, book_id=1, quantity=1, price=10),
        make_order_line(3, order_id=2, book_id=2, quantity=3, price=4),
        make_order_line(4, order_id=2, book_id=7, quantity=1, price=1),
        make_order_line(5, order_id=4, book_id=1, quantity=7, price=1),
        make_order_line(6, order_id=8, book_id=7, quantity=1, price=1),
        make_order_line(7, order_id=8, book_id=1, quantity=-1, price=10),
    ],
    "payments": [
        make_payment(1, order_id=1, amount=30, day=AUG),
        make_payment(2, order_id=1, amount=-5, day=SEP),
        make_payment(3, order_id=1, amount=5, day=LATE),
        make_payment(4, order_id=2, amount=20, day=AUG),
        make_payment(5, order_id=8, amount=3, day=SEP),
    ],
    "purchases": [
        make_row("purchases", 1, 1, AUG, 0),
        make_row("purchases", 2, 2, SEP, 0),
        make_row("purchases", 3, 2, SEP, 0),
    ],
    "purchase_lines": [
        make_row("purchase_lines", 1, 1, 1, 4, 2),
        make_row("purchase_lines", 2, 2, 1, 3, 3),
        make_row("purchase_lines", 3, 2, 1, -1, 3),
        make_row("purchase_lines", 4, 9, 3, 2, 1),
    ],
    "partners": [
        make_row("partners", 1, "author", "Sol", "Eva"),
        make_row("partners", 2, "supplier", "Papel", None, "papel@shop.example"),
    ],
    "shipments": [
        make_row("shipments", 1, 1, "Calle", SEP, "ENVIADO"),
        make_row("shipments", 2, 1, "Calle", AUG, "preparando"),
        make_row("shipments", 3, 2, "Calle", None, "entregado"),
    ],
    "shop_requests": [
        CREATE_ORDER_REQUEST,
        CREATE_ORDER_REQUEST,
        make_request(
            2,
            "create_order",
            customer_id=7,
            book_id=7,
            order_date=SEP,
            **UNIT_SALE_ARGS,
        ),
        make_request(3, "add_line", order_id=1, book_id=1, **UNIT_SALE_ARGS),
        make_request(
            4, "register_payment", order_id=8, amount=Decimal(1), method="cheque"
        ),
        make_request(5, "set_status", order_seq=2, status="enviado"),
    ],
    "line_changes": [
        make_line_change(1, "update", 1, 1, 1, old=(2, 10), new=(8, 10)),
        make_line_change(2, "delete", 1, 1, 1, old=(7, 10)),
        make_line_change(3, "update", 1, 1, 1, old=(1, 10), new=(1, 11)),
        make_line_change(4, "insert", 3, 2, 2, new=(1, 4)),
        make_line_change(5, "merge", 3, 2, 2),
    ],
    # Counting header rows, the target tables start at line_seq 1, 5, 7, 10, 14, 17 and 20.
    "import_lines": make_import_lines(
        authors=["1,Ana,Luz", "001,Eva,Sol", "x,Eva"],
        books=["1,Uno,1999,5,1,4"],
        book_authors=["1,1", "2,1"],
        customers=[
            "1,A,B,ána@shop.example",
            "2,A,B,ANA@shop.example ",
            "3,A,B,READER1@shop.example",
        ],
        sales_orders=["1,1,2025-01-01,ENVIADO,9", "2,2,2025-01-01"],
        order_lines=["1,1,1,2,1.005", "2,5,1,1,1"],
        shipments=["1,1,Calle,2025-01-04", "2,1,Calle"],
    ),
}

EXPECTED = {
    "sales_by_customer_raw": [
        (1, "Ana Luz", 2, 42),
        (2, "Ana Luz", 1, 0),
        (3, "Ana Luz", 0, None),
        (4, "Ana Luz", 0, None),
    ],
    "book_stock_published": [(1, "Book 1", 5, "Luna")],
    "books_with_publisher": [(1, "Book 1", 1), (3, "Book 3", 8)],
    "order_details": [
        (1, AUG, "pendiente", 30, 1, "Ana Luz", 1, 2, 10, 20, 1, "Book 1"),
        (1, AUG, "pendiente", 30, 1, "Ana Luz", 2, 1, 10, 10, 1, "Book 1"),
        (2, SEP, "pendiente", 12, 1, "Ana Luz", 3, 3, 4, 12, 2, "Book 2"),
    ],
    "sales_rollup": [
        ("publisher", "2025-08", 1, 1, 1, 3, 30),
        ("publisher", "2025-09", 1, 1, 1, 7, 7),
        ("publisher", "2025-09", None, None, 1, 3, 12),
        ("category", "2025-08", 1, None, 1, 3, 30),
        ("category", "2025-09", 1, None, 1, 7, 7),
        ("category", "2025-09", None, None, 1, 3, 12),
        ("month", "2025-08", None, None, 1, 3, 30),
        ("month", "2025-09", None, None, 2, 10, 19),
        ("all", None, None, None, 3, 13, 49),
    ],
    "supplier_monthly_spend": [(1, "2025-08", 1, 1, 4, 8), (2, "2025-09", 2, 1, 2, 6)],
    "paid_by_order": [(1, 30), (2, 20), (8, 3)],
    "payments_by_order_and_month": [
        (1, "2025-08", 1, 30, 30, 0),
        (1, "2025-09", 2, 0, 30, 0),
        (2, "2025-08", 1, 20, 20, -8),
        (8, "2025-09", 1, 3, 3, None),
    ],
    "customer_statement": [
        (1, "order", 1, 1, AUG, 30, 30),
        (1, "payment", 1, 1, AUG, -30, 0),
        (1, "payment", 4, 2, AUG, -20, -20),
        (1, "order", 2, 2, SEP, 12, -8),
        (1, "payment", 2, 1, SEP, 5, -3),
        (1, "payment", 3, 1, LATE, -5, -8),
        (2, "order", 3, 3, SEP, 0, 0),
        (9, "order", 4, 4, SEP, 7, 7),
    ],
    "order_to_cash": [
        (1, AUG, 30, 2, SEP, 5, LATE, 26, 41),
        (2, SEP, 12, 1, None, None, AUG, None, -26),
        (3, SEP, 0, 0, None, None, None, None, None),
        (4, SEP, 7, 0, None, None, None, None, None),
    ],
    "daily_stock_balance": [(1, AUG, 4, 3, 6), (1, SEP, 2, 7, 1), (2, SEP, 0, 3, -4)],
    "ledger_running_stock": [
        (1, 1, NOW, -6, -1, True),
        (2, 1, NOW, 7, 6, False),
        (4, 2, NOW, -1, -2, False),
    ],
    "book_margin": [
        (1, "Book 1", 9, 27, 6, 14, 21, 6),
        (2, "Book 2", 3, 12, 0, 0, None, None),
        (3, "Book 3", 0, 0, 2, 2, 0, 0),
    ],
    "restock_plan": [
        (1, "Book 1", 5, 7, 2, 2, "Papel", "papel@shop.example", 3, 6),
        (2, "Book 2", -1, 3, 4, None, None, None, None, None),
    ],
    "stock_valuation": [
        (1, 5, 5, 3 * 3 + 2 * 2, 2, AUG, 51),
        (3, 9, 0, 0, 0, None, None),
    ],
    "customer_total_lookup": [(1, 1, 42), (2, 7, 0)],
    "book_stock_lookup": [(1, 1, 5), (2, 7, 0), (3, 1, 5)],
    "order_balance_lookup": [(1, 30, 0, 0), (8, 3, None, -3)],
    "order_lines_for_books": [(1, 1, 1), (2, 1, 1)],
    "serve_order_lookups": [
        (1, 1, 1, AUG, 2, 2, 3, 50),
        (2, 7, 7, date(2025, 8, 6), 0, None, 0, 0),
    ],
    "unlisted_request_values": [("method", "cheque", 1)],
    "first_book_in_stock": [(1, 5, 1)],
    "publish_report_views": [
        ("sales_by_customer", 4, 42),
        ("book_stock", 3, 13),
        ("order_details", 3, 42),
        ("monthly_sales", 2, 49),
        ("top_books", 2, 12),
        ("sales_by_publisher", 1, 27),
    ],
    "linked_customer_accounts": [
        (1, 1, 3, 42),
        (2, 1, 3, 42),
        (3, 1, 3, 42),
        (4, 4, 1, 0),
    ],
    "table_row_counts": [
        *[
            ("publishers", 1),
            ("categories", 1),
            ("customers", 4),
            ("books", 3),
            ("authors", 1),
        ],
        *[("sales_orders", 4), ("order_lines", 7), ("payments", 5), ("shipments", 3)],
        *[
            ("purchases", 3),
            ("purchase_lines", 4),
            ("suppliers", 1),
            ("book_authors", 0),
        ],
    ],
    "orphan_lines": [
        (4, 2, 7, False, True),
        (6, 8, 7, True, True),
        (7, 8, 1, True, False),
    ],
    "store_health_check": [
        ("books_not_empty", 3, 1, "PASS"),
        ("customers_not_empty", 4, 1, "PASS"),
        ("sales_orders_not_empty", 4, 1, "PASS"),
        ("order_lines_not_empty", 7, 1, "PASS"),
        ("orphan_lines", 3, 0, "FAIL"),
        ("stock_view_rows", 1, 2, "FAIL"),
        ("order_totals", 1, 0, "FAIL"),
    ],
    "reconcile_order_totals": [(1, 30, 30, "OK"), (2, 12, 12, "OK")],
    "reconcile_customer_sales": [(1, 2, 42, 43, "FAIL"), (2, 1, 0, 0, "OK")],
    "reconcile_lookups": [
        *(
            ("customer_total", key, spent, spent)
            for key, spent in enumerate([42, 0, 0, 0], 1)
        ),
        *(("book_stock", key, stock, stock) for key, stock in enumerate([5, -1, 9], 1)),
    ],
    "rejected_order_requests": [
        (2, "create_order", "unknown_customer"),
        (4, "register_payment", "invalid_method"),
        (5, "set_status", "unknown_order"),
    ],
    "check_change_feed": [
        (2, "sale", "delete", 1, "stale_values"),
        (3, "sale", "update", 1, "missing_line"),
        (4, "sale", "insert", 3, "already_exists"),
        (5, "sale", "merge", 3, "unsound"),
    ],
    "check_column_rules": [
        (4, "authors", "author_id", "type", "x"),
        (4, "authors", "last_name", "required", None),
    ],
    "check_primary_keys": [("authors", "1", 2, 2, 3), ("authors", "invalid", 1, 4, 4)],
    "check_unique_values": [
        (11, "customers", "email", 1, "ána@shop.example", 11, 2),
        (12, "customers", "email", 2, "ANA@shop.example ", 11, 2),
    ],
    "check_import_references": [
        ("books", "publisher_id", 1, 1, 1),
        ("book_authors", "book_id", 2, 1, 1),
        ("book_authors", "author_id", 2, 0, 0),
        ("sales_orders", "customer_id", 2, 1, 1),
        ("order_lines", "order_id", 2, 1, 1),
        ("order_lines", "book_id", 2, 0, 0),
        ("payments", "order_id", 0, 0, 0),
        ("employees", "branch_id", 0, 0, 0),
        ("shipments", "order_id", 2, 0, 0),
    ],
    "sales_by_author": [(1, "Ana Luz", 1, 3, Decimal("3.02"))],
    "shipment_status_summary": [
        ("enviado", "preparando", 1, 2, 1, 3.0),
        ("pendiente", "none", 1, 0, 0, None),
    ],
    "csv_reload_order_totals": [
        (1, 1, date(2025, 1, 1), "enviado", Decimal("2.02"), Decimal("2.02")),
        (2, 2, date(2025, 1, 1), "pendiente", 0, None),
    ],
    "append_delivery": [(11, 5, None, None), (13, None, "unique", "email")],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("tiny"), **EXAMPLE_TABLES)


@pytest.fixture(scope="module")
def worked(request, spark, shop):
    with started_together(
        request, lambda name: rows_of(JOBS[name](spark.newSession(), shop))
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(worked, name):
    assert Counter(tuple(row.values()) for row in worked[name].result()) == Counter(
        EXPECTED[name]
    )


def test_line_history_supports_point_in_time_queries(spark, shop):
    history_df = line_history(spark, shop).filter("side = 'sale' AND line_id = 1")
    versions_df = history_df.select(
        "version", "quantity", "from_seq", "to_seq"
    ).orderBy("version")
    assert list(map(tuple, versions_df.collect())) == [
        (1, 2, None, 1),
        (2, 8, 1, 2),
        (3, 1, 3, None),
    ]
    quantities_by_seq = [
        [row.quantity for row in lines_as_of(history_df, seq).collect()]
        for seq in range(4)
    ]
    assert quantities_by_seq == [[2], [8], [], [1]]


def test_frequent_itemsets_require_five_orders_and_exclude_returns(spark, make_shop):
    line_values = [
        (order_id, book_id, 1) for order_id in range(5) for book_id in (1, 1, 2)
    ]
    line_values += [(order_id, 3, 1 if order_id else -1) for order_id in range(5)]
    folder = make_shop(
        order_lines=[
            make_order_line(line_id, *values)
            for line_id, values in enumerate(line_values)
        ]
    )
    assert collect_as_dict(
        frequent_book_sets(spark, folder), "order_count", "book_ids"
    ) == {5: [1, 2]}
