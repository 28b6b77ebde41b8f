"""Tests that the streaming sales reports match a full batch recomputation."""

from __future__ import annotations

from retailflow.operators.joins import UNPRUNED_BYTES_SETTING
from retailflow.plans import reports
from retailflow.streaming.sales_reports import REPORTS, stream_sales_reports
from tests.shops import (
    assert_same_rows,
    make_book,
    make_line_change,
    customer,
    make_order_line,
    order,
    make_row,
    rows_of,
    read_store_tables,
    write_rows,
)


def test_resumed_stream_matches_batch_reports_with_duplicate_and_late_changes(
    spark, settings, make_shop, store_folder
):
    settings({UNPRUNED_BYTES_SETTING: 0})
    input_dir = make_shop(
        publishers=[
            make_row("publishers", 1, "Sur"),
            make_row("publishers", 2, "Norte"),
        ],
        books=[make_book(1, publisher_id=1), make_book(2, publisher_id=2)],
        customers=[customer(1), customer(2)],
        sales_orders=[order(1, 1, total=99), order(2, 2)],
        order_lines=[make_order_line(1, 1, 1, quantity=3)],
        line_changes=None,
    )
    move_changes = [
        make_line_change(2, "delete", 1, 1, 1, old=(8, 8)),
        make_line_change(3, "insert", 1, 2, 2, new=(2, 7)),
    ]
    late_change = make_line_change(1, "update", 1, 1, 1, old=(3, 10), new=(8, 8))
    for batch_index, changes in enumerate([move_changes, [late_change, *move_changes]]):
        write_rows(
            f"{input_dir}/line_changes.parquet/{batch_index}.parquet",
            "line_changes",
            changes,
        )
        stream_sales_reports(spark, input_dir, store_folder)

    stored = read_store_tables(
        spark, store_folder, *(f"current_{name}" for name in REPORTS)
    )
    assert stored["current_sales_by_publisher"] == [
        {"publisher": "Norte", "total_sales": 14}
    ]
    for name in REPORTS:
        recomputed_df = getattr(reports, name)(spark, store_folder)
        assert_same_rows(stored[f"current_{name}"], rows_of(recomputed_df))
