"""Tests that jobs sharing a persistent store apply every change exactly once."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from retailflow.errors import InconsistentStoreError, BatchRejectedError
from retailflow.plans import line_changes, order_desk, rebuilds, reports, trading
from retailflow.sources.store import Merge, Store
from retailflow.streaming import feeds, running_figures
from tests.shops import (
    DAY,
    make_book,
    make_line_change,
    collect_as_dict,
    customer,
    make_order_line,
    order,
    make_payment,
    make_request,
    make_row,
    rows_of,
    read_store_tables,
    write_rows,
    write_input_tables,
)

SALE_ARGS = {"book_id": 1, "quantity": 2, "unit_price": Decimal(5)}
PAYMENT_ARGS = {"amount": Decimal(4), "method": "tarjeta"}
CREATE_ORDER_REQUEST = make_request(
    1, "create_order", customer_id=1, order_date=DAY, **SALE_ARGS
)


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write inputs where the requests would get line ids 2 and 3 and the change feed also inserts id 2."""
    return write_input_tables(
        tmp_path_factory.mktemp("shop"),
        customers=[customer(1)],
        books=[make_book(1, stock=20)],
        sales_orders=[order(1)],
        order_lines=[make_order_line(1, 1, 1, 1, 10)],
        payments=[make_payment(1, 1, 3), make_payment(2, 9, 3)],
        purchases=[make_row("purchases", 1, 1, DAY, Decimal(99))],
        purchase_lines=[make_row("purchase_lines", 1, 1, 1, 6, Decimal(2))],
        shop_requests=[
            CREATE_ORDER_REQUEST,
            make_request(2, "add_line", order_id=1, **SALE_ARGS),
            make_request(3, "register_payment", order_seq=1, **PAYMENT_ARGS),
            make_request(4, "set_status", order_id=1, status="lost"),
        ],
        line_changes=[
            make_line_change(1, "insert", 2, 1, 1, new=(7, 1)),
            make_line_change(2, "update", 1, 1, 1, old=(1, 10), new=(4, 10)),
            make_line_change(3, "merge", 1, 1, 1),
        ],
    )


def test_change_feed_insert_does_not_overwrite_lines_created_by_requests(
    spark, shop, make_shop, store_folder
):
    rebuilds.build_store(spark, shop, store_folder)
    order_desk.process_order_requests(spark, shop, store_folder)
    feeds.stream_apply_changes(spark, shop, store_folder)
    update_change = make_line_change(4, "update", 3, 1, 1, old=(2, 5), new=(3, 5))
    line_changes.apply_order_line_changes(
        spark, make_shop(line_changes=[update_change]), store_folder
    )

    table_names = ("order_lines", "books", "stock_movements", "rejected_changes")
    stored = read_store_tables(spark, store_folder, *table_names)
    assert sorted(stored["order_lines"], key=str) == [
        make_order_line(1, 1, 1, 4, 10),
        make_order_line(2, 2, 1, 2, 5),
        make_order_line(3, 1, 1, 3, 5),
    ]
    rejection_reasons = {
        row["seq"]: row["reason"] for row in stored["rejected_changes"]
    }
    assert rejection_reasons == {1: "line_id_in_use", 3: "unsound"}
    ledger = stored["stock_movements"]
    net_change = sum(
        entry["quantity"] * (1 if entry["kind"] == "entrada" else -1)
        for entry in ledger
    )
    assert stored["books"][0]["stock"] == 20 + net_change == 20 + 6 - 9
    counts_by_source_seq = Counter(
        (entry["source"], entry["seq"]) for entry in ledger if entry["seq"]
    )
    assert set(counts_by_source_seq.values()) == {1}


def test_trading_period_resumes_after_failure_and_checks_consistency(
    spark, shop, store_folder, monkeypatch
):
    def raise_connection_error(*_):
        raise OSError("lost the connection")

    started_at = datetime.now(timezone.utc)
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(trading, "apply_changes", raise_connection_error)
        trading.run_trading_period(spark, shop, store_folder=store_folder)
    result_df = trading.run_trading_period(spark, shop, store_folder=store_folder)
    assert sorted(map(tuple, result_df.collect())) == [
        ("books", 1, 20 + 6 - 4 - 2 - 2 - 7, 6, None),
        ("purchases", 1, 12, 1, None),
        ("sales_orders", 1, 40 + 10 + 7, 3, 3),
        ("sales_orders", 2, 10, 1, 4),
    ]
    quarantine_tables = ("rejected_rows", "rejected_requests", "rejected_changes")
    stored = read_store_tables(
        spark, store_folder, "stock_movements", *quarantine_tables
    )
    assert [len(stored[name]) for name in quarantine_tables] == [1, 1, 1]
    build_timestamps = [
        entry["moved_at"]
        for entry in stored["stock_movements"]
        if entry["source"] == "build"
    ]
    assert started_at <= min(build_timestamps) <= datetime.now(timezone.utc)

    store = Store.open(spark, store_folder)
    store.publish(
        [
            Merge(
                "books",
                store.read("books").selectExpr("* EXCEPT (stock)", "0 AS stock"),
            )
        ]
    )
    with pytest.raises(InconsistentStoreError, match="books"):
        trading.run_trading_period(spark, shop, store_folder=store_folder)


def test_each_change_is_logged_once_across_ledger_writers(spark, shop, store_folder):
    rebuilds.build_store(spark, shop, store_folder)
    feeds.stream_stock_ledger(spark, shop, store_folder)
    line_changes.apply_order_line_changes(spark, shop, store_folder)
    line_changes.stock_movements(spark, shop, store_folder)
    stored = read_store_tables(spark, store_folder, "stock_movements", "books")
    counts_by_source = Counter(entry["source"] for entry in stored["stock_movements"])
    assert counts_by_source == {"build": 2, "line_changes": 2}
    assert stored["books"][0]["stock"] == 20 + 6 - 4 - 7
    with pytest.raises(BatchRejectedError, match="would undo"):
        line_changes.stock_levels(spark, shop, store_folder)


def test_stream_restarts_from_beginning_after_rebuild(spark, shop, store_folder):
    for _ in range(2):
        stock_levels_df = running_figures.stream_stock_levels(spark, shop, store_folder)
        assert collect_as_dict(stock_levels_df, "book_id", "net_change") == {1: -10}
        rebuilds.build_store(spark, shop, store_folder)


def test_derived_table_is_written_to_fully_seeded_store(spark, shop, store_folder):
    line_changes.stock_levels(spark, shop, store_folder)
    rebuilds.purchase_totals(spark, shop, store_folder)
    assert reports.sales_by_customer(spark, store_folder).count() == 1
    assert read_store_tables(spark, store_folder, "purchases", "books") == {
        "purchases": [make_row("purchases", 1, 1, DAY, 12)],
        "books": [make_book(1, stock=10)],
    }


def test_payment_arriving_before_its_order_is_applied_in_next_run(
    spark, make_shop, store_folder
):
    def process_requests(*requests: dict) -> list[dict]:
        input_dir = make_shop(
            customers=[customer(1)], books=[make_book(1)], shop_requests=requests
        )
        return rows_of(
            order_desk.process_order_requests(spark, input_dir, store_folder)
        )

    assert (
        process_requests(
            make_request(5, "register_payment", order_seq=1, **PAYMENT_ARGS),
            make_request(2, "delete_book"),
        )
        == []
    )
    (account,) = process_requests(
        CREATE_ORDER_REQUEST,
        make_request(6, "register_payment", order_seq=2, **PAYMENT_ARGS),
    )
    assert account["paid"] == 4
    stored = read_store_tables(
        spark, store_folder, "waiting_requests", "rejected_requests"
    )
    assert [[row["seq"] for row in rows] for rows in stored.values()] == [[], [6]]


def test_running_status_job_before_order_job_loses_no_requests(
    spark, make_shop, store_folder
):
    requests = [
        CREATE_ORDER_REQUEST,
        make_request(2, "set_status", order_seq=1, status="enviado"),
    ]
    input_dir = make_shop(
        customers=[customer(1)], books=[make_book(1)], shop_requests=requests
    )
    order_desk.set_order_status(spark, input_dir, store_folder)
    accounts_df = order_desk.process_order_requests(spark, input_dir, store_folder)
    assert collect_as_dict(accounts_df, "order_id", "status") == {1: "enviado"}


def test_stream_sees_order_created_between_runs(spark, make_shop, store_folder):
    tables = {
        "customers": [customer(1)],
        "books": [make_book(1)],
        "sales_orders": [order(1)],
    }
    input_dir = make_shop(**tables, shop_requests=None)

    def stream_payment(seq: int, order_id: int) -> dict:
        payment_request = make_request(
            seq, "register_payment", order_id=order_id, **PAYMENT_ARGS
        )
        write_rows(
            f"{input_dir}/shop_requests.parquet/{seq}.parquet",
            "shop_requests",
            [payment_request],
        )
        return collect_as_dict(
            feeds.stream_order_requests(spark, input_dir, store_folder),
            "origin",
            "paid",
        )

    assert stream_payment(seq=0, order_id=1) == {"stored": 4}
    order_desk.create_orders(
        spark, make_shop(shop_requests=[CREATE_ORDER_REQUEST]), store_folder
    )
    assert stream_payment(seq=2, order_id=2) == {"stored": 4, "created": 4}


@pytest.mark.parametrize(
    ("lines", "last_line"),
    [
        ([], 0),
        ([make_order_line(None, 1, 1)], 0),
        ([make_order_line(-3, 1, 1)], -3),
        (
            [
                make_order_line(4, 1, 1),
                make_order_line(4, 1, 1),
                make_order_line(None, 1, 1),
                make_order_line(8, 9, 1),
            ],
            4,
        ),
    ],
    ids=["no lines", "null id", "negative id", "repeated and rejected ids"],
)
def test_built_store_returns_last_ids_without_table_scan(
    spark, make_shop, store_folder, monkeypatch, lines, last_line
):
    tables = {
        "customers": [customer(1)],
        "books": [make_book(1)],
        "sales_orders": [order(1)],
    }
    rebuilds.build_store(spark, make_shop(**tables, order_lines=lines), store_folder)
    ledger = read_store_tables(spark, store_folder, "stock_movements")[
        "stock_movements"
    ]
    expected = {
        "sales_orders": 1,
        "order_lines": last_line,
        "payments": 0,
        "stock_movements": max((entry["movement_id"] for entry in ledger), default=0),
    }
    monkeypatch.delattr(Store, "_scan")
    assert Store.open(spark, store_folder).last_ids(*expected) == expected


def test_large_feed_materializes_distinct_header_keys(
    spark, settings, make_shop, store_folder, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    move_change = make_line_change(1, "update", 1, 2, 1, old=(1, 10), new=(3, 10))
    null_order_change = make_line_change(2, "insert", 5, None, 1, new=(1, 10))
    input_dir = make_shop(
        books=[make_book(1)],
        sales_orders=[order(1, total=10), order(2), order(3, total=7)],
        order_lines=[make_order_line(1, 1, 1)],
        line_changes=[
            move_change,
            move_change,
            null_order_change,
            make_line_change(3, "merge", 1, 3, 1),
        ],
    )
    original_refreshed_totals = line_changes.refreshed_totals
    materialized_keys = {}

    def spy_refreshed_totals(headers_df, lines_df, affected_keys_df, key):
        materialized_df = spark.read.parquet(*affected_keys_df.inputFiles())
        materialized_keys[key] = materialized_df.columns, Counter(
            row[0] for row in materialized_df.collect()
        )
        return original_refreshed_totals(headers_df, lines_df, affected_keys_df, key)

    monkeypatch.setattr(line_changes, "refreshed_totals", spy_refreshed_totals)
    line_changes.apply_order_line_changes(spark, input_dir, store_folder)
    assert materialized_keys == {"order_id": (["order_id"], Counter([1, 2, None]))}
    stored = read_store_tables(spark, store_folder, "sales_orders", "rejected_changes")
    totals = {row["order_id"]: row["total"] for row in stored["sales_orders"]}
    assert totals == {1: 0, 2: 30, 3: 7}
    assert [row["seq"] for row in stored["rejected_changes"]] == [3]
