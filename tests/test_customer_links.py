"""Test that a link resolves to the customer its request saved, despite changes between runs."""

from __future__ import annotations

from decimal import Decimal

from retailflow.plans import customers, key_changes, replay, sign_ups
from retailflow.sources.store import Store
from tests.shops import (
    DAY,
    assert_same_rows,
    make_book,
    collect_as_dict,
    customer,
    run_sql_definition,
    order,
    make_request,
    rows_of,
    read_store_tables,
)

SALE_ARGS = {"book_id": 1, "quantity": 1, "unit_price": Decimal(5), "order_date": DAY}


def make_customer_request(seq: int, kind: str, customer_id: int) -> dict:
    # Synthetic person with the same email that `customer` generates for this id.
    person = {
        "first_name": "Eva",
        "last_name": "Sol",
        "email": f"reader{customer_id}@shop.example",
    }
    return make_request(seq, kind, person=person)


def test_replay_resolves_customer_links_from_all_earlier_jobs(
    spark, make_shop, store_folder
):
    shop = make_shop(
        customers=[customer(7)],
        books=[make_book(1)],
        shop_requests=[
            make_customer_request(1, "add_customer", 8),
            make_customer_request(2, "save_customer", 7),
        ],
    )
    customers.append_customers(spark, shop, store_folder)
    customers.upsert_customers(spark, shop, store_folder)
    first_batch = [
        make_customer_request(3, "add_customer", 9),
        make_customer_request(4, "add_customer", 10),
        make_customer_request(5, "add_customer", 7),
        make_request(6, "delete_customer", customer_seq=4),
    ]
    replay.replay_linked_requests(
        spark, make_shop(linked_requests=first_batch), store_folder
    )
    # Original ids are reassigned to other customers, so an existence check would miss stale links.
    store = Store.open(spark, store_folder)
    id_mapping_df = spark.sql(
        "FROM VALUES (7, 8), (8, 10), (9, 7) AS moves(customer_id, new_id)"
    )
    store.publish(key_changes.build_rekey_writes(store, {"customers": id_mapping_df}))

    second_batch = [
        make_request(10, "delete_customer", customer_seq=3),
        *(
            make_request(10 + link, "create_order", customer_seq=link, **SALE_ARGS)
            for link in range(1, 6)
        ),
        make_request(16, "delete_customer", customer_seq=1),
        make_request(17, "delete_customer", customer_seq=4),
    ]
    results_df = replay.replay_linked_requests(
        spark, make_shop(linked_requests=second_batch), store_folder
    )
    assert collect_as_dict(results_df, "seq", "outcome") == {
        **dict.fromkeys((10, 11, 12), "accepted"),
        **dict.fromkeys((13, 14, 15), "unknown_customer"),
        16: "blocked",
        17: "unknown",
    }
    stored = read_store_tables(spark, store_folder, "sales_orders", "customer_links")
    assert {row["order_id"]: row["customer_id"] for row in stored["sales_orders"]} == {
        1: 10,
        2: 8,
    }
    links = {
        row["seq"]: (row["saved_id"], row["customer_id"])
        for row in stored["customer_links"]
    }
    assert links == {1: (8, 10), 2: (7, 8), 3: (9, None), 4: (10, None)}


def test_rerun_does_not_delete_customer_with_reused_id(spark, make_shop, store_folder):
    newest_customer = customer(
        2, created_at=make_request(50, "save_customer")["requested_at"]
    )
    shop = make_shop(
        customers=[newest_customer, customer(5)],
        books=[make_book(1)],
        sales_orders=[order(1, customer_id=2), order(2, customer_id=1)],
        linked_requests=[
            make_customer_request(1, "add_customer", 6),
            make_customer_request(2, "add_customer", 7),
            make_request(3, "delete_customer", customer_id=2),
            make_request(4, "delete_customer", customer_seq=2),
            *(
                make_request(4 + link, "create_order", customer_seq=link, **SALE_ARGS)
                for link in (1, 2, 3)
            ),
        ],
    )
    for _ in range(2):
        actual = rows_of(sign_ups.follow_customer_links(spark, shop, store_folder))
        assert sorted(tuple(row.values()) for row in actual) == [
            (5, "accepted", 3, 6, 5, "reader6@shop.example"),
            (6, "unknown_customer", None, 7, None, None),
            (7, "unknown_customer", None, None, None, None),
        ]
    assert_same_rows(actual, run_sql_definition(shop, "follow_customer_links"))
    stored = read_store_tables(spark, store_folder, "customers", "sales_orders")
    assert sorted(row["customer_id"] for row in stored["customers"]) == [2, 5, 6]
    customer_by_order = {
        row["order_id"]: row["customer_id"] for row in stored["sales_orders"]
    }
    assert customer_by_order == {1: 6, 2: 1, 3: 5}
