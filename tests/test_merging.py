"""Test merging a data delivery from another shop. All names and emails are synthetic."""

from __future__ import annotations

from retailflow.plans.merging import merge_delivery
from tests.shops import (
    NOW,
    make_book,
    customer,
    make_import_lines,
    make_order_line,
    order,
    make_row,
    rows_of,
    read_store_tables,
)


def test_merge_delivery_remaps_keys_and_is_idempotent(spark, make_shop, store_folder):
    shop = make_shop(
        publishers=[make_row("publishers", 7, "Alfaguara")],
        customers=[customer(4)],
        books=[make_book(20)],
        sales_orders=[order(30, 4)],
        import_lines=make_import_lines(
            publishers=["1,ALFAGUARÁ"],
            customers=["1,A,B,READER4@shop.example", "2,Eva,Sol,eva@shop.example"],
            books=["1,Book 21,2000,10,5,1", "2,Lost,2000,10,5,99"],
            sales_orders=["1,1,2025-09-18", "x"],
            order_lines=["1,1,2,1,10", "2,1,1,2,10"],
        ),
    )
    first_run, second_run = (
        rows_of(merge_delivery(spark, shop, store_folder, NOW)) for _ in range(2)
    )
    assert first_run == second_run and len(first_run) == 8

    table_names = (
        "books",
        "customers",
        "sales_orders",
        "order_lines",
        "stock_movements",
    )
    stored = read_store_tables(spark, store_folder, *table_names, "unmerged_records")
    books, customers, orders, lines, ledger = (
        sorted(stored[name], key=str) for name in table_names
    )
    assert books == [make_book(20), make_book(21, stock=3, publisher_id=7)]
    assert [(row["customer_id"], row["created_at"]) for row in customers] == [
        (4, NOW),
        (5, NOW),
    ]
    assert (orders, lines) == (
        [order(30, 4), order(31, 4, total=20)],
        [make_order_line(1, 31, 21, 2)],
    )
    assert [(row["book_id"], row["kind"], row["quantity"]) for row in ledger] == [
        (21, "salida", 2)
    ]
    assert {(row["content"], row["rule"]) for row in stored["unmerged_records"]} == {
        ("2,Lost,2000,10,5,99", "reference"),
        ("1,1,2,1,10", "reference"),
        ("x", "type"),
    }
