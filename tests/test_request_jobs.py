"""Tests for the request jobs' output tables, quarantined requests and idempotency."""

from __future__ import annotations

from decimal import Decimal

import pytest

from retailflow.jobs import JOBS
from retailflow.operators.requests import ORDER_KINDS
from retailflow.plans import key_changes, line_edits, order_desk
from retailflow.plans.bookkeeping import BatchRejectedError
from retailflow.schema import TRADE_TABLES
from retailflow.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.overlap import started_together
from tests.serial_shop import SerialShop, find_missing_dependency_seqs
from tests.shops import (
    DAY,
    assert_same_rows,
    make_book,
    collect_as_dict,
    customer,
    make_order_line,
    order,
    make_request,
    make_row,
    rows_of,
    read_store_tables,
)

KINDS_BY_JOB = {
    "process_order_requests": ORDER_KINDS,
    "create_orders": ["create_order"],
    "add_order_lines": ["add_line"],
    "register_payments": ["register_payment"],
    "set_order_status": ["set_status"],
    "pay_remainder": ["pay_remainder"],
    "update_order_lines": ["update_line"],
    "delete_order_lines": ["delete_line", "delete_last_line"],
    "append_customers": ["add_customer"],
    "upsert_customers": ["save_customer"],
    "delete_restrict": ["delete_customer", "delete_book"],
    "delete_orders_cascade": ["delete_order"],
    "delete_publishers_set_null": ["delete_publisher"],
}


@pytest.fixture(scope="module")
def after_two_runs(request, spark, awkward_shop, tmp_path_factory):
    stores_dir = tmp_path_factory.mktemp("stores")

    def run_job_twice(name: str) -> dict[str, list[dict]]:
        store_dir = str(stores_dir / name)
        JOBS[name](spark, awkward_shop, store_dir)
        JOBS[name](spark, awkward_shop, store_dir)
        unapplied_request_tables = ("rejected_requests", "waiting_requests")
        return read_store_tables(
            spark,
            store_dir,
            *TRADE_TABLES,
            "stock_movements",
            *unapplied_request_tables,
        )

    with started_together(request, run_job_twice) as futures:
        yield futures


@pytest.mark.parametrize("name", KINDS_BY_JOB)
def test_job_is_idempotent_and_matches_serial_model(after_two_runs, name):
    tables = generate_edge_case_tables(seed=1)
    job_requests = [
        req for req in tables["shop_requests"] if req["kind"] in KINDS_BY_JOB[name]
    ]
    if name in ("add_order_lines", "register_payments"):
        job_requests = [req for req in job_requests if req["order_seq"] is None]
    serial_model = SerialShop(tables | {"shop_requests": job_requests})

    stored = after_two_runs[name].result()
    for table, rows in serial_model.tables.items():
        assert_same_rows(stored[table], rows.values())
    requests_by_seq = {req["seq"]: req for req in job_requests}
    rejected = [
        result for result in serial_model.results if result["outcome"] != "accepted"
    ]
    assert 0 < len(rejected) < len(requests_by_seq)
    non_create_requests = [
        req for req in tables["shop_requests"] if req["kind"] != "create_order"
    ]
    waiting_seqs = find_missing_dependency_seqs(
        non_create_requests + job_requests, rejected
    )
    assert_same_rows(
        stored["waiting_requests"], [requests_by_seq[seq] for seq in waiting_seqs]
    )
    rejected = [result for result in rejected if result["seq"] not in waiting_seqs]
    expected = [
        requests_by_seq[result["seq"]] | {"reason": result["outcome"]}
        for result in rejected
    ]
    assert_same_rows(stored["rejected_requests"], expected)


def make_sale_args(quantity: int, price: int | str) -> dict:
    return {"book_id": 1, "quantity": quantity, "unit_price": Decimal(price)}


def test_order_lifecycle_across_multiple_runs(spark, make_shop, store_folder):
    def run_job(job, *requests):
        input_dir = make_shop(
            customers=[customer(1)],
            books=[make_book(1, stock=20)],
            shop_requests=requests,
        )
        return rows_of(job(spark, input_dir, store_folder))

    def read_total_and_stock():
        stored = read_store_tables(spark, store_folder, "sales_orders", "books")
        return stored["sales_orders"][0]["total"], stored["books"][0]["stock"]

    (account,) = run_job(
        order_desk.process_order_requests,
        make_request(
            1, "create_order", customer_id=1, order_date=DAY, **make_sale_args(2, 9000)
        ),
        make_request(2, "add_line", order_seq=1, **make_sale_args(1, 11000)),
        make_request(
            3, "register_payment", order_seq=1, amount=Decimal(15000), method="TARJETA"
        ),
        make_request(5, "set_status", order_seq=1, status="enviado"),
    )
    assert (account["total"], account["balance"], account["status"]) == (
        29000,
        14000,
        "enviado",
    )
    assert read_total_and_stock() == (29000, 17)

    run_job(
        line_edits.delete_order_lines, make_request(6, "delete_last_line", order_id=1)
    )
    assert read_total_and_stock() == (18000, 18)

    # The late-arriving status does not overwrite the newer one, and the deleted line id is not reused.
    (account,) = run_job(
        order_desk.process_order_requests,
        make_request(4, "set_status", order_id=1, status="entregado"),
        make_request(7, "add_line", order_seq=1, **make_sale_args(1, "15998.90")),
    )
    assert (account["total"], account["status"]) == (Decimal("33998.90"), "enviado")
    lines_df = Store.open(spark, store_folder).read("order_lines")
    assert collect_as_dict(lines_df, "line_id", "quantity") == {1: 2, 3: 1}

    remainder_request = make_request(
        8, "pay_remainder", order_id=1, amount=Decimal(15000), method="efectivo"
    )
    (payment,) = run_job(order_desk.pay_remainder, remainder_request)
    assert (payment["payment_id"], payment["amount"]) == (2, Decimal("18998.90"))


def test_strict_mode_publishes_nothing_if_any_request_is_invalid(
    spark, make_shop, store_folder
):
    valid_request, invalid_request = (
        make_request(
            seq, "register_payment", order_id=1, amount=Decimal(1), method=method
        )
        for seq, method in [(1, "tarjeta"), (2, "cheque")]
    )
    input_dir = make_shop(
        sales_orders=[order(1)], shop_requests=[valid_request, invalid_request]
    )
    with pytest.raises(BatchRejectedError, match="seq 2: invalid_method"):
        order_desk.process_order_requests(spark, input_dir, store_folder, strict=True)
    assert Store.open(spark, store_folder).version == 0


def test_book_rekey_cascades_to_all_referencing_tables(spark, make_shop, store_folder):
    input_dir = make_shop(
        books=[make_book(1, stock=4), make_book(2, stock=5)],
        order_lines=[make_order_line(1, 1, 1), make_order_line(2, 1, 2)],
        purchase_lines=[make_row("purchase_lines", 1, 1, 1, 3, Decimal(2))],
        book_authors=[make_row("book_authors", 1, 7), make_row("book_authors", 2, 7)],
        shop_requests=[
            make_request(1, "rekey_book", book_id=1, new_book_id=9),
            make_request(2, "rekey_book", book_id=2, new_book_id=1),
        ],
    )
    outcomes = collect_as_dict(
        key_changes.rekey_books_cascade(spark, input_dir, store_folder),
        "seq",
        "outcome",
    )
    assert outcomes == {1: "accepted", 2: "id_in_use"}
    assert key_changes.rekey_books_cascade(spark, input_dir, store_folder).isEmpty()

    store = Store.open(spark, store_folder)
    assert collect_as_dict(store.read("books"), "book_id", "stock") == {9: 4, 2: 5}
    assert collect_as_dict(store.read("order_lines"), "line_id", "book_id") == {
        1: 9,
        2: 2,
    }
    assert collect_as_dict(store.read("purchase_lines"), "line_id", "book_id") == {1: 9}
    assert collect_as_dict(store.read("book_authors"), "book_id", "author_id") == {
        9: 7,
        2: 7,
    }


def test_delete_rules_apply_to_back_office_tables(spark, make_shop, store_folder):
    input_dir = make_shop(
        sales_orders=[order(1), order(2)],
        shipments=[make_row("shipments", 1, 1, "Calle 1", None, "preparando")],
        authors=[
            make_row("authors", 7, "Ana", "Luz"),
            make_row("authors", 8, "Eva", "Sol"),
        ],
        book_authors=[make_row("book_authors", 1, 7), make_row("book_authors", 1, 8)],
    )
    store = Store.open(spark, store_folder, seed=input_dir)
    outcomes_df = key_changes.judge_deletes(
        store, "sales_orders", spark.range(1, 4).toDF("order_id")
    )
    assert collect_as_dict(outcomes_df, "order_id", "outcome") == {
        1: "blocked",
        2: "deleted",
        3: "unknown",
    }

    delete_keys_df = spark.range(7, 8).toDF("author_id")
    store = store.publish(
        key_changes.build_delete_writes(store, {"authors": delete_keys_df})
    )
    assert rows_of(store.read("book_authors")) == [make_row("book_authors", 1, 8)]
