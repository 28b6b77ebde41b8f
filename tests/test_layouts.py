"""Partitioned and bucketed copies stay in sync with their sources without unnecessary rewrites."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal

import pytest

from retailflow.errors import StaleLayoutError
from retailflow.plans import bucketed_reports, key_changes, layouts, order_desk
from retailflow.schema import TABLES
from retailflow.sources import copies, files
from retailflow.sources.store import Append, Merge, Replace, Store
from tests.shops import (
    DAY,
    assert_same_rows,
    make_book,
    collect_as_dict,
    customer,
    make_order_line,
    order,
    make_payment,
    make_request,
    rows_of,
)

SALE_ARGS = {"book_id": 1, "quantity": 2, "unit_price": Decimal(5)}


@pytest.fixture
def shop(make_shop, settings) -> str:
    """Create ten orders a year for three years, each with a line and a payment, and one in 2019."""
    settings({copies.RANGE_ROWS_SETTING: 11})
    order_dates = {key: date(2023 + key // 10, 9, 1) for key in range(30)}
    return make_shop(
        customers=[customer(1)],
        books=[make_book(1)],
        sales_orders=[
            order(key, day=day)
            for key, day in (order_dates | {-1: date(2019, 1, 1)}).items()
        ],
        order_lines=[make_order_line(key, key, 1) for key in order_dates],
        payments=[make_payment(key, key, 1, day) for key, day in order_dates.items()],
        shop_requests=[
            make_request(1, "create_order", customer_id=1, order_date=DAY, **SALE_ARGS),
            make_request(2, "set_status", order_id=3, status="pendiente"),
            make_request(3, "delete_order", order_id=-1),
        ],
    )


def files_by_partition(store: Store) -> dict[tuple, set]:
    """Return the data files per (table, partition), asserting that each copy matches its source."""
    partition_files = {}
    for copy in copies.COPIES:
        rows = rows_of(copy.read(store).selectExpr("*", "input_file_name() AS file"))
        for row in rows:
            partition = copy.source, row.pop(TABLES[copy.name].partition_by)
            partition_files.setdefault(partition, set()).add(row.pop("file"))
        assert_same_rows(rows, rows_of(store.read(copy.source)))
    return partition_files


def get_rewritten_partitions(before: Store, after: Store) -> set[tuple]:
    old_files = files_by_partition(before)
    new_files = files_by_partition(after)
    return {
        partition
        for partition in old_files | new_files
        if old_files.get(partition) != new_files.get(partition)
    }


def test_lookups_reject_stale_layout_and_refresh_skips_unchanged_partitions(
    spark, shop, store_folder
):
    assert (
        layouts.serve_order_lookups(spark, shop, store_folder).first().order_count == 10
    )
    before = Store.open(spark, store_folder)
    order_desk.process_order_requests(spark, shop, store_folder)
    key_changes.delete_orders_cascade(spark, shop, store_folder)
    with pytest.raises(StaleLayoutError):
        layouts.answer_order_lookups(spark, shop, store_folder)
    with pytest.raises(StaleLayoutError):
        layouts.read_dated(spark, store_folder, "sales_orders", DAY)

    layouts.refresh_layout(spark, store_folder)
    after = Store.open(spark, store_folder)
    ranges = before.partitions(copies.LINES.name)
    expected_partitions = {
        ("sales_orders", 2019),
        ("sales_orders", 2025),
        ("order_lines", ranges[-1]),
    }
    assert (
        len(ranges) == 3
        and get_rewritten_partitions(before, after) == expected_partitions
    )
    result = layouts.answer_order_lookups(spark, shop, store_folder).first()
    assert (result.order_count, result.last_order_id, result.book_units) == (11, 30, 12)
    assert copies.refresh_copies(after).version == after.version


def test_refresh_handles_interruption_partition_move_and_table_rewrite(
    spark, shop, store_folder, monkeypatch
):
    first = copies.refresh_copies(Store.open(spark, store_folder, seed=shop))
    moved_df = first.read("payments").filter("payment_id = 0").drop("payment_date")
    moved_df = moved_df.selectExpr("*", "DATE '2026-01-01' AS payment_date")
    updated_store = first.publish([Merge("payments", moved_df)])
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(files, "create_text")
        copies.refresh_copies(updated_store)
    second = copies.refresh_copies(Store.open(spark, store_folder))
    assert get_rewritten_partitions(first, second) == {
        ("payments", 2023),
        ("payments", 2026),
    }

    overwrite = Replace(
        "sales_orders", second.read("sales_orders").filter("order_id <> 15")
    )
    third = copies.refresh_copies(second.publish([overwrite]).compact())
    assert get_rewritten_partitions(second, third) == {("sales_orders", 2024)}


def test_bucketed_reports_avoid_shuffle_on_order_id(
    spark, settings, shop, store_folder, capsys
):
    def get_shuffle_keys(df) -> set[str]:
        capsys.readouterr()
        df.explain()
        return set(re.findall(r"Exchange \w+\((\w+)", capsys.readouterr().out))

    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    details_df = bucketed_reports.bucketed_order_details(spark, shop, store_folder)
    accounts_df = bucketed_reports.bucketed_order_accounts(spark, shop, store_folder)
    assert get_shuffle_keys(details_df) == {
        "customer_id",
        "book_id",
    } and not get_shuffle_keys(accounts_df)
    assert Store.open(spark, store_folder).version == 1
    assert all(table.isTemporary for table in spark.catalog.listTables())

    order_desk.create_orders(spark, shop, store_folder)
    refreshed_df = bucketed_reports.bucketed_order_accounts(spark, shop, store_folder)
    assert collect_as_dict(refreshed_df, "order_id", "line_sum") == dict.fromkeys(
        range(31), 10
    ) | {-1: None}
    reused_files = set(accounts_df.inputFiles()) & set(refreshed_df.inputFiles())
    assert reused_files and all("/payments_" in path for path in reused_files)


def test_bucket_count_scales_with_row_count(spark, settings, shop, store_folder):
    baseline_rows = rows_of(
        bucketed_reports.bucketed_order_accounts(spark, shop).orderBy("order_id")
    )
    settings({"spark.retailflow.bucketRows": 8})
    accounts_df = bucketed_reports.bucketed_order_accounts(spark, shop, store_folder)
    bucket_metadata = Store.open(spark, store_folder).marks["buckets_by_order"]
    assert {copy["buckets"] for copy in bucket_metadata.values()} == {16}
    assert rows_of(accounts_df.orderBy("order_id")) == baseline_rows


def test_refresh_reads_changed_rows_without_scanning_base_files(
    spark, shop, store_folder, monkeypatch
):
    first = copies.refresh_copies(
        Store.open(spark, store_folder, seed=shop), [copies.PAYMENTS]
    )
    payment_df = first.read("payments").filter("payment_id = 0").drop("amount")
    updated_store = first.publish(
        [Merge("payments", payment_df.selectExpr("*", "7 AS amount"))]
    )
    original_materialize = copies.materialize
    input_files = []

    def materialize_spy(df):
        input_files.extend(df.inputFiles())
        return original_materialize(df)

    monkeypatch.setattr(copies, "materialize", materialize_spy)
    second = copies.refresh_copies(updated_store, [copies.PAYMENTS])
    assert input_files and set(input_files).isdisjoint(
        first.read("payments").inputFiles()
    )
    copy_df = copies.PAYMENTS.read(second).drop("data_year")
    assert_same_rows(rows_of(copy_df), rows_of(second.read("payments")))


def test_refresh_skips_key_lookup_for_appended_rows(spark, make_shop, monkeypatch):
    earliest_date = date(2019, 1, 1)
    latest_date = date(2030, 1, 1)
    existing_payments = [
        make_payment(1, 1, 1, earliest_date),
        make_payment(2, 1, 1),
        make_payment(2, 1, 1),
        make_payment(None, None, 1),
    ]
    first = copies.refresh_copies(
        Store.open(spark, None, seed=make_shop(payments=existing_payments))
    )
    new_payments = make_shop(
        payments=[make_payment(3, 1, 2), make_payment(4, None, 2, latest_date)]
    )
    new_payments = Store.open(spark, None, seed=new_payments).read("payments")
    monkeypatch.delattr(copies, "rows_naming")

    second = copies.refresh_copies(first.publish([Append("payments", new_payments)]))
    assert get_rewritten_partitions(first, second) == {
        ("payments", DAY.year),
        ("payments", latest_date.year),
    }
    third = copies.refresh_copies(
        second.publish([Append("payments", new_payments.limit(0))])
    )
    assert not get_rewritten_partitions(second, third)


def test_appended_since_returns_none_after_replace_or_merge(spark, shop, store_folder):
    store = Store.open(spark, store_folder, seed=shop)
    state = store.state("payments")
    payments_df = store.read("payments")
    for write in (Replace("payments", payments_df), Merge("payments", payments_df)):
        assert store.stage([write]).appended_since("payments", state) is None


def test_deletes_are_validated_without_rescanning_request_feed(
    spark, make_shop, store_folder, monkeypatch
):
    order_id_by_seq = {1: 1, 2: 1, 3: None, 4: 9}
    deletes = [
        make_request(seq, "delete_order", order_id=key)
        for seq, key in order_id_by_seq.items()
    ]
    folder = make_shop(sales_orders=[order(1), order(2)], shop_requests=deletes * 2)
    validate_deletes = key_changes.judge_deletes
    input_files = []

    def validate_deletes_spy(store, table_name, ids_df):
        input_files.extend(ids_df.inputFiles())
        return validate_deletes(store, table_name, ids_df)

    monkeypatch.setattr(key_changes, "judge_deletes", validate_deletes_spy)
    key_changes.delete_orders_cascade(spark, folder, store_folder)
    assert input_files and not [path for path in input_files if "shop_requests" in path]
    store = Store.open(spark, store_folder)
    outcomes = sorted(store.read("handled_requests").select("seq", "outcome").collect())
    assert outcomes == [
        (1, "accepted"),
        (2, "unknown"),
        (3, "missing_value"),
        (4, "unknown"),
    ]
    assert rows_of(store.read("sales_orders")) == [order(2)]
    assert key_changes.delete_orders_cascade(spark, folder, store_folder).isEmpty()
