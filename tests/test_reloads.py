"""Tests that references created before a reload never resolve to a different row with a reused id."""

from __future__ import annotations

from decimal import Decimal

import pytest

from retailflow.plans import customers, imports, line_changes, order_desk, replay
from tests.shops import (
    DAY,
    make_book,
    make_line_change,
    collect_as_dict,
    customer,
    make_import_lines,
    make_request,
    read_store_tables,
)

SALE_ARGS = {"book_id": 1, "quantity": 1, "unit_price": Decimal(5), "order_date": DAY}
PAYMENT_ARGS = {"amount": Decimal(3), "method": "tarjeta"}


def make_customer_csv_record(customer_id: int, email_number: int) -> str:
    # Synthetic customer whose email is a case variant of the one in `customer(email_number)`.
    return f"{customer_id},Ana,Luz,READER{email_number}@shop.example"


@pytest.fixture
def traded(spark, make_shop, store_folder) -> str:
    """Return a store folder where request n (1 to 5) created order n and line n for customer n."""
    ids = range(1, 6)
    input_dir = make_shop(
        customers=map(customer, ids),
        books=[make_book(1)],
        shop_requests=[
            make_request(seq, "create_order", customer_id=seq, **SALE_ARGS)
            for seq in ids
        ],
    )
    order_desk.create_orders(spark, input_dir, store_folder)
    return store_folder


def test_order_link_survives_reload_only_for_same_order(spark, make_shop, traded):
    # Order 1 is unchanged and order 2's customer has a new id. Order 3's customer id now belongs
    # to a different person, order 4 has a different date, and order 5 is missing.
    import_lines = make_import_lines(
        customers=[
            make_customer_csv_record(1, 1),
            make_customer_csv_record(20, 2),
            make_customer_csv_record(3, 99),
            make_customer_csv_record(4, 4),
            make_customer_csv_record(5, 5),
        ],
        books=["1,Uno"],
        sales_orders=[f"1,1,{DAY}", f"2,20,{DAY}", f"3,3,{DAY}", "4,4,2024-01-01"],
        order_lines=[],
    )
    imports.csv_full_reload(spark, make_shop(import_lines=import_lines), traded)
    late_requests = [
        make_request(10 + n, "register_payment", order_seq=n, **PAYMENT_ARGS)
        for n in range(1, 6)
    ]
    order_desk.process_order_requests(
        spark, make_shop(shop_requests=late_requests), traded
    )

    stored = read_store_tables(
        spark, traded, "payments", "rejected_requests", "handled_requests"
    )
    assert sorted(row["order_id"] for row in stored["payments"]) == [1, 2]
    rejection_reasons = {
        row["seq"]: row["reason"] for row in stored["rejected_requests"]
    }
    assert rejection_reasons == dict.fromkeys((13, 14, 15), "order_deleted")
    order_id_by_seq = {
        row["seq"]: row["order_id"]
        for row in stored["handled_requests"]
        if row["order_id"]
    }
    assert order_id_by_seq == {1: 1, 2: 2, 11: 1, 12: 2}


def test_customer_link_is_remapped_by_email_idempotently(
    spark, make_shop, store_folder
):
    add_requests = [
        make_request(seq, "add_customer", person=customer(seq)) for seq in (1, 2, 3)
    ]
    customers.append_customers(
        spark, make_shop(books=[make_book(1)], shop_requests=add_requests), store_folder
    )
    swapped_ids_dir = make_shop(
        import_lines=make_import_lines(
            customers=[
                make_customer_csv_record(2, 1),
                make_customer_csv_record(1, 2),
                make_customer_csv_record(3, 9),
            ]
        )
    )
    for _ in range(2):
        imports.csv_load_customers(spark, swapped_ids_dir, store_folder)

    late_requests = [
        make_request(
            10 + customer_seq, "create_order", customer_seq=customer_seq, **SALE_ARGS
        )
        for customer_seq in (1, 2, 3)
    ]
    results_df = replay.replay_linked_requests(
        spark, make_shop(linked_requests=late_requests), store_folder
    )
    assert collect_as_dict(results_df, "seq", "outcome")[13] == "unknown_customer"
    orders = read_store_tables(spark, store_folder, "sales_orders")["sales_orders"]
    assert {row["order_id"]: row["customer_id"] for row in orders} == {1: 2, 2: 1}


def test_new_order_does_not_inherit_lines_orphaned_by_reload(spark, make_shop, traded):
    reload_dir = make_shop(import_lines=make_import_lines(sales_orders=[f"1,1,{DAY}"]))
    imports.csv_load_table(spark, reload_dir, "sales_orders", traded)
    new_order_dir = make_shop(
        shop_requests=[make_request(9, "create_order", customer_id=1, **SALE_ARGS)]
    )
    order_desk.create_orders(spark, new_order_dir, traded)
    orders = read_store_tables(spark, traded, "sales_orders")["sales_orders"]
    assert {row["order_id"]: row["total"] for row in orders} == {1: 5, 6: 5}


def test_line_id_reused_by_import_resolves_to_imported_line(spark, make_shop, traded):
    reload_dir = make_shop(
        import_lines=make_import_lines(order_lines=["1,1,1,1,5", "2,4,1,1,5"])
    )
    imports.csv_load_table(spark, reload_dir, "order_lines", traded)
    changes = [
        make_line_change(seq, "update", line_id, order_id, 1, old=(1, 5), new=(seq, 5))
        for seq, line_id, order_id in ((6, 1, 1), (7, 2, 4), (8, 2, 2))
    ]
    line_changes.apply_order_line_changes(
        spark, make_shop(line_changes=changes), traded
    )

    stored = read_store_tables(spark, traded, "order_lines", "rejected_changes")
    lines_by_id = {
        row["line_id"]: (row["order_id"], row["quantity"])
        for row in stored["order_lines"]
    }
    assert lines_by_id == {1: (1, 6), 2: (4, 7)}
    rejection_reasons = {
        row["seq"]: row["reason"] for row in stored["rejected_changes"]
    }
    assert rejection_reasons == {8: "line_id_in_use"}
