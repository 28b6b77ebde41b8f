"""Resolve the target order line of every edit using set-based operations.

update_line and delete_line target the order's lowest remaining line, delete_last_line targets its
highest, and new lines are appended. An order's lines therefore form a deque, and running counts
give the position, or slot, that each event targets. A slot holds the line last inserted there.
Orders are never processed sequentially, so an order can have any number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, struct, when

from retailflow.functions.money import to_money
from retailflow.operators.changes import DELETE, INSERT, UPDATE, subtotal_delta
from retailflow.operators.joins import (
    lookup_join,
    materialize_for_broadcast,
    union_by_name,
)
from retailflow.operators.requests import (
    DELETE_LAST_LINE,
    DELETE_LINE,
    UPDATE_LINE,
    is_kind,
)
from retailflow.operators.running import (
    previous_non_null,
    running_count,
    running_min,
    running_sum,
    with_running,
)
from retailflow.operators.totals import aggregate_lines
from retailflow.schema import SALE
from retailflow.sources.scratch import materialize

_REQUEST_COLUMNS = ["seq", "kind", "requested_at", "order_id", "quantity", "unit_price"]
_SLOT_KEY = ["order_id", "slot"]


def build_line_history(
    lines: DataFrame, edits: DataFrame, added_lines: DataFrame | None = None
) -> DataFrame:
    """Return the changes that `edits` make to the stored `lines`, skipping edits with no target.

    `added_lines` are inserts from interleaved requests; those on edited orders are included. Each
    change has its request's `kind`, the `lines_left` after it, and the order's `stored_sum`.
    """
    edited_order_ids = materialize_for_broadcast(edits.select("order_id").distinct())
    events = edits.selectExpr(
        *_REQUEST_COLUMNS, "bigint(NULL) AS line_id", "bigint(NULL) AS book_id"
    )
    if added_lines is not None:
        added_lines = lookup_join(
            added_lines, edited_order_ids, "order_id", "left_semi"
        )
        events = union_by_name([events, added_lines.select(events.columns)])
    stored_lines = materialize(
        lookup_join(lines, edited_order_ids, "order_id", "left_semi")
    )
    op = (
        when(is_kind(UPDATE_LINE), UPDATE)
        .when(is_kind(DELETE_LINE, DELETE_LAST_LINE), DELETE)
        .otherwise(INSERT)
    )
    events = lookup_join(
        events.withColumn("op", op),
        aggregate_lines(stored_lines, "order_id"),
        "order_id",
    )
    return _with_previous_line_values(
        materialize(_with_slots(materialize(events))), stored_lines
    )


def with_running_order_total(history: DataFrame) -> DataFrame:
    """Add `total_after`, the sum of the order's lines after each change, to a line history."""
    running_deltas = with_running(
        history, ["order_id"], ["seq"], {"grown": running_sum(subtotal_delta())}
    )
    return running_deltas.withColumn(
        "total_after", to_money(expr("stored_sum + grown"))
    ).drop("grown")


def _with_slots(events: DataFrame) -> DataFrame:
    """Add `slot` and the resulting `lines_left` to each event, dropping those with no target."""
    op, net_delta = col("op"), col("net")
    count_delta = when(op == INSERT, 1).when(op == DELETE, -1).otherwise(0)
    # Deletes on an empty order are no-ops, but still push the net count below -line_count.
    # Offsetting by the running minimum excludes exactly those deletes.
    lines_before = net_delta - count_delta + greatest("line_count", -col("lowest"))
    running_counts = with_running(
        events,
        ["order_id"],
        ["seq"],
        {"net": running_sum(count_delta)},
        {"lowest": running_min(net_delta - count_delta)},
        {"front": running_count(is_kind(DELETE_LINE) & (lines_before > 0))},
    )
    slot = col("front") + (
        when(op == INSERT, lines_before + 1)
        .when(is_kind(DELETE_LAST_LINE), lines_before)
        .when(is_kind(UPDATE_LINE), 1)
        .otherwise(0)
    )
    return (
        running_counts.filter((op == INSERT) | (lines_before > 0))
        .withColumns({"slot": slot, "lines_left": lines_before + count_delta})
        .drop("net", "lowest", "front", "line_count", "units")
    )


def _with_previous_line_values(events: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Resolve each event's line and old values from prior events in its slot or the stored line."""
    op = col("op")
    line_ids = struct("line_id", "book_id")
    line_values = struct("quantity", "unit_price")
    previous_state = {
        "line": previous_non_null(when(op == INSERT, line_ids)),
        "old": previous_non_null(when(op != DELETE, line_values)),
    }
    numbered_lines = with_running(
        stored_lines, ["order_id"], ["line_id"], {"slot": running_sum(lit(1))}
    )
    initial_slots = numbered_lines.select(
        *_SLOT_KEY, line_ids.alias("stored_line"), line_values.alias("stored_values")
    )
    resolved_columns = {
        "line": when(op == INSERT, line_ids).otherwise(coalesce("line", "stored_line")),
        "old": when(op != INSERT, coalesce("old", "stored_values")),
        "new": when(op != DELETE, line_values),
    }
    return (
        lookup_join(
            with_running(events, _SLOT_KEY, ["seq"], previous_state),
            initial_slots,
            _SLOT_KEY,
        )
        .withColumns(resolved_columns)
        .selectExpr(
            "seq",
            "kind",
            f"'{SALE.name}' AS side",
            "op",
            "order_id",
            "line.*",
            "old.quantity AS old_quantity",
            "old.unit_price AS old_unit_price",
            "new.quantity AS new_quantity",
            "new.unit_price AS new_unit_price",
            "requested_at AS changed_at",
            "lines_left",
            "coalesce(line_sum, 0) AS stored_sum",
        )
    )
