"""Apply order line and purchase line changes to the line tables, the stock and the ledger.

Changes use the schema of the `line_changes` feed. Jobs that edit lines on request express their
edits in the same schema, so the stock rules are defined only here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from retailflow.functions.money import coalesce_zero, subtotal
from retailflow.operators.joins import last_per_key, deduplicate_feed
from retailflow.operators.running import with_new_ids
from retailflow.schema import PURCHASE, SIDES, STOCK_IN, STOCK_OUT, Side

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
LINE_KEY = ["side", "line_id"]


def is_valid_change() -> Column:
    """Check that `side` and `op` are recognized and the operation's required values are non-null."""
    op = col("op")
    has_old = expr("old_quantity IS NOT NULL AND old_unit_price IS NOT NULL")
    has_new = expr("new_quantity IS NOT NULL AND new_unit_price IS NOT NULL")
    is_complete = when(op == INSERT, has_new).when(op == DELETE, has_old)
    is_complete = is_complete.when(op == UPDATE, has_old & has_new)
    return coalesce(
        col("side").isin([side.name for side in SIDES]) & is_complete, lit(False)
    )


def get_valid_changes(feed: DataFrame) -> DataFrame:
    """Return the feed's valid changes, deduplicated and limited to the stock-related columns."""
    columns = [
        "seq",
        "side",
        "op",
        "book_id",
        "old_quantity",
        "new_quantity",
        "changed_at",
    ]
    return deduplicate_feed(feed.filter(is_valid_change()).select(columns))


def quantity_delta() -> Column:
    """Return the change in line quantity, ignoring values that the operation does not use."""
    new = when(col("op") != DELETE, col("new_quantity")).otherwise(0)
    old = when(col("op") != INSERT, col("old_quantity")).otherwise(0)
    return new.cast("bigint") - old


def subtotal_delta() -> Column:
    """Return the change in line subtotal."""
    new = when(col("op") != DELETE, subtotal("new_quantity", "new_unit_price"))
    old = when(col("op") != INSERT, subtotal("old_quantity", "old_unit_price"))
    return coalesce_zero(new) - coalesce_zero(old)


def stock_delta() -> Column:
    """Return the change in stock: purchases increase it and sales decrease it."""
    return quantity_delta() * when(col("side") == PURCHASE.name, 1).otherwise(-1)


def to_stock_movements(changes: DataFrame) -> DataFrame:
    """Convert valid changes to ledger rows: `seq`, `book_id`, `kind`, `quantity` and `moved_at`.

    Inserts and deletes record their quantity as is, even if it is zero or negative. Updates record
    the absolute quantity delta, and produce no row if only the price changed.
    """
    op, delta = col("op"), quantity_delta()
    is_increase = (op == INSERT) | ((op == UPDATE) & (delta > 0))
    is_inbound = is_increase == (col("side") == PURCHASE.name)
    return changes.filter((op != UPDATE) | (delta != 0)).select(
        "seq",
        "book_id",
        when(is_inbound, STOCK_IN).otherwise(STOCK_OUT).alias("kind"),
        when(is_increase, delta).otherwise(-delta).alias("quantity"),
        col("changed_at").alias("moved_at"),
    )


def build_ledger_rows(movements: DataFrame, last_id: int, source: str) -> DataFrame:
    """Assign movement ids after `last_id` in `seq` order, and tag each row with its source feed."""
    numbered = with_new_ids(movements, ["seq"], {"movement_id": (last_id, lit(True))})
    return numbered.withColumn("source", lit(source))


def apply_stock_movements(
    books: DataFrame, movements: DataFrame, how: str = "left"
) -> DataFrame:
    """Update each book's `stock`, and add `opening_stock`, `units_in` and `units_out`.

    Stock may go negative. With `how="inner"` only the books that have movements are returned.
    """
    movement_totals = movements.groupBy("book_id").agg(
        F.sum(when(col("kind") == STOCK_IN, col("quantity"))).alias("units_in"),
        F.sum(when(col("kind") == STOCK_OUT, col("quantity"))).alias("units_out"),
    )
    return (
        books.withColumnRenamed("stock", "opening_stock")
        .join(movement_totals, "book_id", how)
        .withColumns(
            {
                "units_in": coalesce_zero("units_in"),
                "units_out": coalesce_zero("units_out"),
            }
        )
        .withColumn("stock", expr("opening_stock + units_in - units_out"))
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each line's latest valid change by `seq`, which determines its final state."""
    columns = [
        *LINE_KEY,
        "seq",
        "op",
        "header_id",
        "book_id",
        "new_quantity",
        "new_unit_price",
    ]
    return last_per_key(changes.select(columns), LINE_KEY, "seq")


def to_line_rows(latest_changes: DataFrame, side: Side) -> DataFrame:
    """Convert one side's latest changes to line table rows, with `last_seq` and `removed`."""
    return latest_changes.filter(col("side") == side.name).select(
        "line_id",
        col("header_id").alias(side.header_key),
        "book_id",
        col("new_quantity").alias("quantity"),
        col("new_unit_price").alias("unit_price"),
        col("seq").alias("last_seq"),
        (col("op") == DELETE).alias("removed"),
    )


def merged_lines(lines: DataFrame, changed: DataFrame) -> DataFrame:
    """Upsert `changed` into `lines`, deleting the rows flagged as `removed`."""
    unchanged = lines.join(changed, "line_id", "left_anti")
    upserts = changed.filter("NOT removed").drop("removed")
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def to_insert_changes(
    lines: DataFrame, side: Side, seq: Column, changed_at: Column
) -> DataFrame:
    """Convert new lines to insert change records."""
    return lines.select(
        seq.cast("bigint").alias("seq"),
        lit(side.name).alias("side"),
        lit(INSERT).alias("op"),
        "line_id",
        col(side.header_key).alias("header_id"),
        "book_id",
        lit(None).cast("int").alias("old_quantity"),
        col("quantity").alias("new_quantity"),
        col("unit_price").alias("new_unit_price"),
        changed_at.alias("changed_at"),
    )
