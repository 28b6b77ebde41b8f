"""Test the tables written by the change feed jobs, beyond what the SQL definitions check."""

from __future__ import annotations

from retailflow.plans import line_changes
from retailflow.schema import SIDES
from tests.shops import (
    assert_same_rows,
    run_sql_definition,
    read_input_tables,
    read_store_tables,
)


def assert_lines_are_merged(spark, folder: str, store_folder: str) -> None:
    merged = run_sql_definition(folder, "merge_line_changes")
    stored = read_store_tables(spark, store_folder, *(side.lines for side in SIDES))
    for side in SIDES:
        expected = [
            {
                name: line[name]
                for name in ("line_id", "book_id", "quantity", "unit_price")
            }
            | {side.header_key: line["header_id"]}
            for line in merged
            if line["side"] == side.name
        ]
        assert_same_rows(stored[side.lines], expected)


def assert_stock_is_updated(spark, folder: str, store_folder: str) -> None:
    books = read_store_tables(spark, store_folder, "books")["books"]
    expected = {
        level["book_id"]: level["stock"]
        for level in run_sql_definition(folder, "stock_levels")
    }
    assert {book["book_id"]: book["stock"] for book in books} == expected


def assert_ledger_is_complete(ledger: list[dict], folder: str) -> None:
    expected = run_sql_definition(folder, "stock_movements")
    assert sorted(entry["movement_id"] for entry in ledger) == list(
        range(1, len(expected) + 1)
    )
    columns = ("seq", "book_id", "kind", "quantity", "moved_at")
    assert_same_rows(
        *(
            [{name: entry[name] for name in columns} for entry in rows]
            for rows in (ledger, expected)
        )
    )


def assert_feed_is_applied(spark, folder: str, store_folder: str) -> None:
    """Assert that the store holds the tables in `folder` with each change applied exactly once."""
    assert_lines_are_merged(spark, folder, store_folder)
    assert_stock_is_updated(spark, folder, store_folder)
    table_names = ("sales_orders", "purchases", "stock_movements", "rejected_changes")
    stored = read_store_tables(spark, store_folder, *table_names)
    inputs = read_input_tables(folder)
    assert_ledger_is_complete(stored["stock_movements"], folder)

    updates = run_sql_definition(folder, "stream_apply_changes")
    for side in SIDES:
        totals = {
            row["row_id"]: row["new_value"]
            for row in updates
            if row["table_name"] == side.headers
        }
        expected = [
            header | {"total": totals.get(header[side.header_key], header["total"])}
            for header in inputs[side.headers]
        ]
        assert_same_rows(stored[side.headers], expected)

    changes_by_seq = {change["seq"]: change for change in inputs["line_changes"]}
    invalid_changes = [
        changes_by_seq[c["seq"]]
        for c in run_sql_definition(folder, "distinct_changes")
        if not c["sound"]
    ]
    assert invalid_changes
    assert_same_rows(
        stored["rejected_changes"], [c | {"reason": "unsound"} for c in invalid_changes]
    )


def test_order_and_purchase_changes_apply_exactly_once_on_rerun(
    spark, awkward_shop, store_folder
):
    line_changes.apply_order_line_changes(spark, awkward_shop, store_folder)
    line_changes.apply_purchase_line_changes(spark, awkward_shop, store_folder)
    assert line_changes.apply_order_line_changes(
        spark, awkward_shop, store_folder
    ).isEmpty()
    assert_feed_is_applied(spark, awkward_shop, store_folder)


def test_changes_can_be_applied_without_tracking_stock(
    spark, awkward_shop, store_folder
):
    for job in (
        line_changes.apply_order_line_changes,
        line_changes.apply_purchase_line_changes,
    ):
        job(spark, awkward_shop, store_folder, track_stock=False)
    assert_lines_are_merged(spark, awkward_shop, store_folder)
    stored = read_store_tables(spark, store_folder, "books", "stock_movements")
    assert_same_rows(stored["books"], read_input_tables(awkward_shop)["books"])
    assert not stored["stock_movements"]


def test_standalone_steps_overwrite_their_tables(spark, awkward_shop, store_folder):
    for job in (line_changes.merge_line_changes, line_changes.stock_levels) * 2:
        job(spark, awkward_shop, store_folder)
    assert_lines_are_merged(spark, awkward_shop, store_folder)
    assert_stock_is_updated(spark, awkward_shop, store_folder)
