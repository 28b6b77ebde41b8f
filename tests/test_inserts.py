"""Tests for column, key and foreign key constraints on typed rows. Names and passwords are fake."""

from __future__ import annotations

from decimal import Decimal

import pytest

from retailflow.plans.audits import check_stored_rules
from retailflow.plans.bookkeeping import BatchRejectedError
from retailflow.plans.inserts import insert_rows
from retailflow.sources.store import Store
from tests.shops import (
    DAY,
    NOW,
    make_book,
    collect_as_dict,
    customer,
    order,
    make_row,
    rows_of,
)


@pytest.fixture
def store(spark, make_shop, store_folder) -> Store:
    folder = make_shop(
        publishers=[make_row("publishers", 4, "Luna")],
        books=[make_book(7, stock=1)],
        purchases=[make_row("purchases", 1, 1, DAY, Decimal(99))],
    )
    return Store.open(spark, store_folder, seed=folder)


def test_missing_columns_get_defaults_and_ids_but_explicit_nulls_do_not(spark, store):
    input_rows = [
        (1, "Uno", "1980", "12.345", 4),
        (2, "Dos", "1900", "1", 4),
        (3, "Tres", None, None, None),
        (4, "Cuatro", None, "1", 5),
        (5, "Cinco", None, "1", None),
    ]
    schema = (
        "seq int, title string, publication_year string, price string, publisher_id int"
    )
    store, validated_df = insert_rows(
        store, "books", spark.createDataFrame(input_rows, schema), NOW
    )

    results = {
        r["seq"]: (r["book_id"], r["rule"], r["column_name"])
        for r in rows_of(validated_df)
    }
    assert results == {
        1: (8, None, None),
        2: (None, "type", "publication_year"),
        3: (None, "required", "price"),
        4: (None, "reference", "publisher_id"),
        5: (9, None, None),
    }
    (inserted,) = rows_of(store.read("books").filter("book_id = 8"))
    assert inserted == make_row("books", 8, "Uno", 1980, Decimal("12.35"), 0, 4, None)
    assert store.read("rejected_rows").count() == 3


def test_rejects_primary_key_and_unique_constraint_violations(spark, store):
    input_rows = [
        (1, 4, "Sol"),
        (2, 5, "LÚNA "),
        (3, 6, "Mar"),
        (4, 6, "Río"),
        (5, 8, "mar"),
    ]
    input_df = spark.createDataFrame(
        input_rows, "seq int, publisher_id int, name string"
    )
    with pytest.raises(BatchRejectedError, match="4 refused"):
        insert_rows(store, "publishers", input_df, NOW, strict=True)

    store, validated_df = insert_rows(store, "publishers", input_df, NOW)
    assert collect_as_dict(validated_df, "seq", "rule") == {
        1: "key",
        2: "unique",
        3: None,
        4: "key",
        5: "unique",
    }
    assert collect_as_dict(store.read("publishers"), "publisher_id", "name") == {
        4: "Luna",
        6: "Mar",
    }


def test_inserting_purchase_lines_recomputes_total_and_increases_stock(spark, store):
    schema = "seq int, purchase_id int, book_id int, quantity int, unit_price int"
    input_df = spark.createDataFrame([(1, 1, 7, 2, 10), (2, 1, 7, 3, 5)], schema)
    store, _ = insert_rows(store, "purchase_lines", input_df, NOW)
    assert collect_as_dict(store.read("purchases"), "purchase_id", "total") == {1: 35}
    assert collect_as_dict(store.read("books"), "book_id", "stock") == {7: 6}
    assert collect_as_dict(store.read("stock_movements"), "movement_id", "kind") == {
        1: "entrada",
        2: "entrada",
    }


def test_rejected_user_is_quarantined_without_password(spark, store):
    input_df = spark.sql(
        "SELECT 1 AS seq, 'ana' AS username, 'made-up' AS password, 'root' AS role"
    )
    store, _ = insert_rows(store, "app_users", input_df, NOW)
    (rejected,) = rows_of(store.read("rejected_rows"))
    assert "root" in rejected["content"] and "made-up" not in rejected["content"]


def test_counts_constraint_violations_in_stored_rows(spark, make_shop):
    customers = [
        customer(1),
        customer(1, email="other@shop.example"),
        customer(2, email="READER1@shop.example ", phone="1" * 21),
        customer(3, first_name=None, last_name=None),
    ]
    orders = [order(1) | {"status": "perdido"}, order(2) | {"status": "Enviado"}]
    report_df = check_stored_rules(
        spark, make_shop(customers=customers, sales_orders=orders)
    )
    metrics = {row.pop("table_name"): tuple(row.values()) for row in rows_of(report_df)}
    assert metrics["customers"] == (4, 2, 0, 1, 1, 1)
    assert metrics["sales_orders"] == (2, 0, 1, 0, 0, 0)
    assert metrics["payments"] == (0, 0, 0, 0, 0, 0)
