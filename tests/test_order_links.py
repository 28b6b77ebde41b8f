"""Test that a link tracks the order its request created through rekeys and deletes between runs."""

from __future__ import annotations

from decimal import Decimal

import pytest

from retailflow.plans import key_changes, line_changes, order_desk, renumbering, replay
from retailflow.sources.store import Merge, Store
from retailflow.streaming import feeds
from tests.shops import (
    DAY,
    assert_same_rows,
    make_book,
    make_line_change,
    customer,
    run_sql_definition,
    make_order_line,
    order,
    make_request,
    rows_of,
    read_store_tables,
)

SALE_ARGS = {"book_id": 1, "quantity": 1, "unit_price": Decimal(5)}
PAYMENT_ARGS = {"amount": Decimal(3), "method": "tarjeta"}
CREATE_ORDER_REQUESTS = [
    make_request(seq, "create_order", customer_id=1, order_date=DAY, **SALE_ARGS)
    for seq in (1, 2)
]


def streamed(spark, folder: str, store_folder: str):
    return feeds.stream_order_requests(
        spark, folder, store_folder, f"{folder}/progress"
    )


REQUEST_PROCESSORS = {
    "batch": order_desk.process_order_requests,
    "stream": streamed,
    "replay": replay.replay_all_requests,
}


@pytest.fixture
def shop(make_shop) -> str:
    """Create a shop where another customer owns order 1000 and requests create 1001 and 1002."""
    return make_shop(
        customers=[customer(1), customer(8)],
        books=[make_book(1)],
        sales_orders=[order(1000, customer_id=8)],
        shop_requests=CREATE_ORDER_REQUESTS,
    )


def rekey(
    spark, store_folder: str, table: str, key: str, new_ids: dict[int, int]
) -> None:
    store = Store.open(spark, store_folder)
    id_mapping_df = spark.sql(
        f"FROM VALUES {', '.join(map(str, new_ids.items()))} AS moves({key}, new_id)"
    )
    store.publish(key_changes.build_rekey_writes(store, {table: id_mapping_df}))


@pytest.mark.parametrize("desk", REQUEST_PROCESSORS)
def test_link_is_updated_on_rekey_and_nulled_on_delete(
    spark, shop, make_shop, store_folder, desk
):
    REQUEST_PROCESSORS[desk](spark, shop, store_folder)
    deletes = make_shop(shop_requests=[make_request(3, "delete_order", order_id=1002)])
    key_changes.delete_orders_cascade(spark, deletes, store_folder)
    # Both original IDs are reassigned to other orders, so an existence check would miss the change.
    rekey(spark, store_folder, "sales_orders", "order_id", {1001: 1002, 1000: 1001})
    late_requests = [
        make_request(
            10 * order_seq + offset,
            kind,
            order_seq=order_seq,
            status="enviado",
            **SALE_ARGS,
            **PAYMENT_ARGS,
        )
        for order_seq in (1, 2)
        for offset, kind in enumerate(("add_line", "register_payment", "set_status"))
    ]
    REQUEST_PROCESSORS[desk](
        spark, make_shop(shop_requests=late_requests), store_folder
    )

    table_names = (
        "sales_orders",
        "order_lines",
        "payments",
        "books",
        "rejected_requests",
        "order_links",
    )
    stored = read_store_tables(spark, store_folder, *table_names)
    assert_same_rows(
        stored["sales_orders"],
        [order(1001, 8), order(1002, 1, 10) | {"status": "enviado"}],
    )
    assert [row["order_id"] for row in stored["order_lines"] + stored["payments"]] == [
        1002
    ] * 3
    assert stored["books"][0]["stock"] == 7
    rejection_reasons = {
        row["seq"]: row["reason"] for row in stored["rejected_requests"]
    }
    assert rejection_reasons == dict.fromkeys((20, 21, 22), "order_deleted")
    links = {
        row["seq"]: (row["created_id"], row["order_id"])
        for row in stored["order_links"]
    }
    assert links == {1: (1001, 1002), 2: (1002, None)}


def test_rekeyed_order_keeps_its_status_and_line_ids(
    spark, shop, make_shop, store_folder
):
    order_desk.create_orders(spark, shop, store_folder)
    latest_requests = [make_request(9, "set_status", order_seq=1, status="entregado")]
    order_desk.set_order_status(
        spark, make_shop(shop_requests=latest_requests), store_folder
    )
    rekey(spark, store_folder, "sales_orders", "order_id", {1001: 5000, 1000: 1001})
    rekey(spark, store_folder, "books", "book_id", {1: 7})

    late_batch = make_shop(
        shop_requests=[
            make_request(5, "set_status", order_seq=1, status="enviado"),
            make_request(6, "set_status", order_id=1001, status="enviado"),
        ],
        line_changes=[
            make_line_change(1, "update", 1, 5000, 7, old=(1, 5), new=(4, 5))
        ],
    )
    order_desk.set_order_status(spark, late_batch, store_folder)
    line_changes.apply_order_line_changes(spark, late_batch, store_folder)
    orders = read_store_tables(spark, store_folder, "sales_orders")["sales_orders"]
    assert {row["order_id"]: (row["status"], row["total"]) for row in orders} == {
        5000: ("entregado", 20),
        1001: ("enviado", 0),
        1002: ("pendiente", 5),
    }


def test_replay_updates_and_deletes_orders_from_previous_run(
    spark, shop, make_shop, store_folder
):
    order_desk.create_orders(spark, shop, store_folder)
    requests = [
        make_request(3, "update_line", order_seq=1, quantity=2, unit_price=Decimal(4)),
        make_request(4, "delete_order", order_seq=2),
        make_request(5, "register_payment", order_id=1002, **PAYMENT_ARGS),
        make_request(6, "delete_order", order_id=1001),
        make_request(7, "register_payment", order_seq=1, **PAYMENT_ARGS),
    ]
    results_df = replay.replay_all_requests(
        spark, make_shop(shop_requests=requests), store_folder
    )
    accepted_seqs = {
        row["seq"] for row in rows_of(results_df) if row["outcome"] == "accepted"
    }
    stored = read_store_tables(spark, store_folder, "order_links", "payments")
    assert accepted_seqs == {3, 4, 6} and not stored["payments"]
    assert [row["order_id"] for row in stored["order_links"]] == [None, None]


def test_run_interrupted_after_renumbering_resumes(
    spark, awkward_shop, store_folder, monkeypatch
):
    original_publish = renumbering.publish_checked

    def publish_and_interrupt(store, *args):
        if (published := original_publish(store, *args)).version == 3:
            raise InterruptedError
        return published

    monkeypatch.setattr(renumbering, "publish_checked", publish_and_interrupt)
    with pytest.raises(InterruptedError):
        renumbering.follow_order_links(spark, awkward_shop, store_folder)
    resumed_df = renumbering.follow_order_links(spark, awkward_shop, store_folder)
    assert_same_rows(
        rows_of(resumed_df), run_sql_definition(awkward_shop, "follow_order_links")
    )


def test_renumbering_leaves_no_full_table_patches(spark, make_shop, store_folder):
    shop = make_shop(
        sales_orders=[order(10 * key) for key in (1, 2, 3)],
        order_lines=[make_order_line(key, 10 * key, 1) for key in (1, 2, 3, 4)],
    )
    store = Store.open(spark, store_folder, seed=shop)
    store = store.publish(renumbering.renumbering_writes(store))
    assert not [part for parts in store.tables.values() for part in parts if part.patch]
    assert sorted(row["order_id"] for row in rows_of(store.read("order_lines"))) == [
        1,
        2,
        3,
        40,
    ]
    assert Store.open(spark, store_folder).last_ids("sales_orders") == {
        "sales_orders": 30
    }


def test_renumbering_writes_each_table_once_and_preserves_id_high_water_marks(
    spark, make_shop, store_folder, monkeypatch
):
    shop = make_shop(
        sales_orders=[order(key) for key in (-5, -4, 0)],
        order_lines=[
            make_order_line(1, -5, 1),
            make_order_line(2, 0, 1),
            make_order_line(3, 2, 1),
            make_order_line(9, 0, 1),
        ],
    )
    store = Store.open(spark, store_folder, seed=shop)
    max_id_line_df = store.read("order_lines").filter("line_id = 9")
    store = store.publish([Merge("order_lines", max_id_line_df, removed=True)])
    original_write, written_tables = Store._write, []

    def spy_write(self, write):
        written_tables.append(write.table)
        return original_write(self, write)

    monkeypatch.setattr(Store, "_write", spy_write)
    store.publish(renumbering.renumbering_writes(store))
    assert sorted(written_tables) == [
        "order_lines",
        "payments",
        "sales_orders",
        "shipments",
    ]
    store = Store.open(spark, store_folder)
    assert_same_rows(
        rows_of(store.read("sales_orders")), [order(1), order(2), order(3)]
    )
    expected_lines = [
        make_order_line(1, 1, 1),
        make_order_line(2, 3, 1),
        make_order_line(3, 2, 1),
    ]
    assert_same_rows(rows_of(store.read("order_lines")), expected_lines)
    last_ids = {"sales_orders": 3, "order_lines": 9, "payments": 0}
    assert store.last_ids(*last_ids) == last_ids


@pytest.mark.parametrize(
    ("lines", "renumbered"),
    [
        ([], []),
        (
            [make_order_line(1, None, 1), make_order_line(2, 10, 1)],
            [make_order_line(1, None, 1), make_order_line(2, 1, 1)],
        ),
        (
            [make_order_line(1, 10, 1), make_order_line(1, 77, 1)],
            [make_order_line(1, 1, 1)],
        ),
        (
            [make_order_line(None, 10, 1)],
            [make_order_line(None, 10, 1), make_order_line(None, 1, 1)],
        ),
    ],
    ids=["no lines", "null order", "repeated id", "null id"],
)
def test_renumbering_matches_merge_semantics_for_edge_cases(
    spark, make_shop, lines, renumbered
):
    store = Store.open(
        spark, None, seed=make_shop(sales_orders=[order(10)], order_lines=lines)
    )
    store = store.publish(renumbering.renumbering_writes(store))
    assert_same_rows(rows_of(store.read("order_lines")), renumbered)
