"""Apply the change data capture (CDC) feed of order and purchase lines.

The `apply_*` jobs update the store in `store_folder`, which is seeded from the tables in `folder`.
The other jobs compute one result from `folder` alone and write it to the store `out_folder`.
Without a store folder, a job is a dry run against a temporary store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from retailflow.functions.money import to_money, coalesce_zero, subtotal
from retailflow.operators.changes import (
    DELETE,
    INSERT,
    LINE_KEY,
    to_line_rows,
    get_latest_changes,
    is_valid_change,
    merged_lines,
    to_stock_movements,
    get_valid_changes,
    apply_stock_movements,
)
from retailflow.operators.joins import (
    lookup_join,
    rows_naming,
    materialize_for_broadcast,
    union_by_name,
    deduplicate_feed,
)
from retailflow.operators.running import previous_non_null, running_count, with_running
from retailflow.operators.totals import aggregate_lines, refreshed_totals
from retailflow.plans.bookkeeping import (
    join_original_feed_rows,
    read_journal_since,
    build_ledger_write,
    build_stock_writes,
    open_store_for_overwrite,
    unhandled,
)
from retailflow.schema import PURCHASE, SALE, SIDES, Side
from retailflow.sources.scratch import materialize
from retailflow.sources.store import Append, Merge, Replace, Store, Write
from retailflow.sources.tables import read_table, read_tables

FEED_NAME = "line_changes"


def apply_order_line_changes(
    spark: SparkSession,
    folder: str,
    store_folder: str | None = None,
    track_stock: bool = True,
) -> DataFrame:
    """Apply order line changes, keeping order totals, stock and the ledger in sync.

    Returns the affected orders and books, with their total or stock before and after, and their
    number of lines or new ledger rows.
    """
    return _apply_side_changes(spark, folder, store_folder, SALE, track_stock)


def apply_purchase_line_changes(
    spark: SparkSession,
    folder: str,
    store_folder: str | None = None,
    track_stock: bool = True,
) -> DataFrame:
    """Apply purchase line changes, keeping purchase totals, stock and the ledger in sync.

    Returns the affected purchases and books, with their total or stock before and after, and
    their number of lines or new ledger rows.
    """
    return _apply_side_changes(spark, folder, store_folder, PURCHASE, track_stock)


def _apply_side_changes(
    spark: SparkSession,
    folder: str,
    store_folder: str | None,
    side: Side,
    track_stock: bool,
) -> DataFrame:
    store_before = Store.open(spark, store_folder, seed=folder)
    # Keep changes with an unrecognized side so that they are quarantined.
    other_sides = [other.name for other in SIDES if other != side]
    feed = read_table(spark, folder, FEED_NAME).filter(~col("side").isin(other_sides))
    store_after, applied_changes = apply_changes(
        store_before, feed, [side], track_stock
    )
    last_movement_id = store_before.last_ids("stock_movements")["stock_movements"]
    old_values = summarize_affected_rows(store_before, applied_changes, [side]).select(
        "table_name", "row_id", col("new_value").alias("old_value")
    )
    return old_values.join(
        summarize_affected_rows(store_after, applied_changes, [side], last_movement_id),
        ["table_name", "row_id"],
    )


def apply_changes(
    store: Store,
    feed: DataFrame,
    sides: Sequence[Side] = SIDES,
    track_stock: bool = True,
) -> tuple[Store, DataFrame]:
    """Apply and publish the unprocessed changes; return the updated store and the valid changes.

    Every valid change updates stock, however late it arrives. A line reflects only its change with
    the highest `seq`, so a late change cannot overwrite a newer one or restore a deleted line.
    Without `track_stock`, only lines and totals are updated, for shops that track stock elsewhere.

    The feed assigns its own ids to new lines. If an id collides with one that this store issued for
    another line, the change goes to `rejected_changes` as "line_id_in_use" and the line is kept.
    """
    writes, applied_changes = build_change_writes(store, feed, sides, track_stock)
    return store.publish(writes), applied_changes


def build_change_writes(
    store: Store,
    feed: DataFrame,
    sides: Sequence[Side] = SIDES,
    track_stock: bool = True,
) -> tuple[list[Write], DataFrame]:
    """Build the writes of `apply_changes`, for jobs that add more writes to the same version."""
    journal = read_journal_since(store, "handled_changes", feed)
    new_changes = materialize(_with_rejection_reason(store, unhandled(feed, journal)))
    valid_changes = new_changes.filter("sound")
    last_handled_seqs = (
        journal.filter("sound").groupBy(LINE_KEY).agg(F.max("seq").alias("handled_seq"))
    )
    stored_lines = _read_stored_lines(
        [store.read(side.lines) for side in sides], sides, valid_changes
    )
    latest_changes = materialize(
        get_latest_changes(valid_changes)
        .join(last_handled_seqs, LINE_KEY, "left")
        .filter("handled_seq IS NULL OR handled_seq < seq")
        .join(
            stored_lines.selectExpr(*LINE_KEY, "header_id AS former_header_id"),
            LINE_KEY,
            "left",
        )
    )
    journal_rows = new_changes.join(
        latest_changes.select("seq", "former_header_id"), "seq", "left"
    )
    writes = [
        write
        for side in sides
        for write in _build_side_writes(store, side, valid_changes, latest_changes)
    ]
    if track_stock:
        writes += build_stock_writes(store, valid_changes, FEED_NAME)
    rejected = materialize_for_broadcast(
        new_changes.filter("NOT sound").select("seq", "reason")
    )
    writes += [
        Append("handled_changes", journal_rows),
        Append("rejected_changes", join_original_feed_rows(feed, rejected)),
    ]
    return writes, union_by_name([valid_changes, latest_changes])


def _with_rejection_reason(store: Store, changes: DataFrame) -> DataFrame:
    """Add each change's rejection `reason`, and a `sound` flag that is true if there is none."""
    reason = when(~is_valid_change(), "unsound")
    if "issued_lines" in store.tables:
        line_identity = struct("header_id", "book_id")
        issued_lines = rows_naming(store.read("issued_lines"), changes, "line_id")
        issued_lines = issued_lines.withColumn(
            "header_id", coalesce(*(side.header_key for side in SIDES))
        )
        changes = lookup_join(
            changes,
            issued_lines.select(*LINE_KEY, line_identity.alias("issued")),
            LINE_KEY,
        )
        is_different_line = (col("op") == INSERT) | (col("issued") != line_identity)
        reason = reason.when(
            col("issued").isNotNull() & is_different_line, "line_id_in_use"
        )
    return changes.withColumns({"reason": reason, "sound": reason.isNull()}).drop(
        "issued"
    )


def _build_side_writes(
    store: Store, side: Side, changes: DataFrame, latest_changes: DataFrame
) -> list[Write]:
    key = side.header_key
    side_filter = col("side") == side.name
    header_ids = changes.filter(side_filter).select(col("header_id").alias(key))
    former_header_ids = latest_changes.filter(side_filter).select(
        col("former_header_id").alias(key)
    )
    # Materialize the ids: three reads filter on them, and each would otherwise rescan all changes.
    changed_lines = to_line_rows(latest_changes, side)
    affected_ids = materialize_for_broadcast(
        header_ids.union(former_header_ids).distinct()
    )
    # Filter before merging to avoid shuffling the lines of unaffected headers.
    lines = merged_lines(
        rows_naming(store.read(side.lines), affected_ids, key), changed_lines
    )
    headers = refreshed_totals(store.read(side.headers), lines, affected_ids, key)
    return [
        Merge(side.headers, headers),
        Merge(side.lines, changed_lines, col("removed")),
    ]


def _read_stored_lines(
    line_tables: Sequence[DataFrame], sides: Sequence[Side], changes: DataFrame
) -> DataFrame:
    """Return the stored lines that the changes reference, using the feed's column names."""

    def get_side_lines(side: Side, lines: DataFrame) -> DataFrame:
        side_changes = changes.filter(col("side") == side.name)
        matched_lines = rows_naming(lines, side_changes, "line_id").withColumn(
            "side", lit(side.name)
        )
        return matched_lines.withColumnRenamed(side.header_key, "header_id")

    return union_by_name(
        get_side_lines(side, lines) for side, lines in zip(sides, line_tables)
    )


def summarize_affected_rows(
    store: Store,
    applied_changes: DataFrame,
    sides: Sequence[Side] = SIDES,
    after_movement_id: int = 0,
) -> DataFrame:
    """Return the stored total of each header and stock of each book affected by `applied_changes`.

    `entry_count` is a header's number of lines, or a book's number of ledger rows from the change
    feed with an id above `after_movement_id`.
    """

    def summarize_table(
        name: str, key: str, value_column: str, ids: DataFrame, entries: DataFrame
    ) -> DataFrame:
        counts = rows_naming(entries, ids.toDF(key), key).groupBy(key).count()
        affected_rows = rows_naming(store.read(name), ids.toDF(key), key)
        return affected_rows.join(counts, key, "left").select(
            lit(name).alias("table_name"),
            col(key).alias("row_id"),
            to_money(col(value_column)).alias("new_value"),
            coalesce_zero("count").alias("entry_count"),
        )

    movements = store.read("stock_movements").filter(
        (col("source") == FEED_NAME) & (col("movement_id") > after_movement_id)
    )
    results = [
        summarize_table(
            "books", "book_id", "stock", applied_changes.select("book_id"), movements
        )
    ]
    for side in sides:
        ids = applied_changes.filter(col("side") == side.name).select(
            explode(array("header_id", "former_header_id"))
        )
        results.append(
            summarize_table(
                side.headers, side.header_key, "total", ids, store.read(side.lines)
            )
        )
    return union_by_name(results)


def probe_changed_lines(
    spark: SparkSession, folder: str, store_folder: str | None = None
) -> DataFrame:
    """Look up by key the stored order lines that the feed references, and summarize their orders.

    This previews the rows a batch would affect, using the same reads as applying it: lines by line
    id, then by order id. A new store first compacts the lines into its own files, which support
    lookups by both keys. Returns each matched line, with the `line_count` and `line_sum` over all
    lines of its order.
    """
    store = Store.open(spark, store_folder, seed=folder)
    lines = (store if store.version else store.compact(SALE.lines)).read(SALE.lines)
    sale_changes = read_table(spark, folder, FEED_NAME).filter(col("side") == SALE.name)
    matched_lines = materialize(rows_naming(lines, sale_changes, "line_id"))
    order_totals = aggregate_lines(
        rows_naming(lines, matched_lines, "order_id"), "order_id"
    )
    return lookup_join(matched_lines, order_totals, "order_id").select(
        *matched_lines.columns, "line_count", "line_sum"
    )


def merge_line_changes(
    spark: SparkSession, folder: str, out_folder: str | None = None
) -> DataFrame:
    """Merge the feed into both line tables, write them, and return all their lines.

    `last_seq` is the latest change applied to a line, if any. Totals and stock are not updated.
    """
    latest_changes = materialize(
        get_latest_changes(
            read_table(spark, folder, FEED_NAME).filter(is_valid_change())
        )
    )
    lines_by_side = {
        side: merged_lines(
            read_table(spark, folder, side.lines), to_line_rows(latest_changes, side)
        )
        for side in SIDES
    }
    store = open_store_for_overwrite(spark, folder, out_folder)
    store.publish(Replace(side.lines, lines_by_side[side]) for side in SIDES)
    return union_by_name(
        lines.select(
            lit(side.name).alias("side"),
            "line_id",
            col(side.header_key).alias("header_id"),
            "book_id",
            "quantity",
            "unit_price",
            subtotal().alias("subtotal"),
            "last_seq",
        )
        for side, lines in lines_by_side.items()
    )


def line_history(
    spark: SparkSession, folder: str, out_folder: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of all lines, with each version's validity range.

    A stored line is a version with a null start. Each valid change closes its line's open version,
    and each insert or update opens the next. Use `lines_as_of` to query the result.
    """
    feed, *line_tables = read_tables(
        spark, folder, FEED_NAME, *(side.lines for side in SIDES)
    )
    changes = feed.filter(is_valid_change()).selectExpr(
        *LINE_KEY,
        f"op <> '{DELETE}' AS opens",
        "header_id",
        "book_id",
        "new_quantity AS quantity",
        "new_unit_price AS unit_price",
        "seq AS from_seq",
        "changed_at AS valid_from",
    )
    initial_versions = (
        lines.withColumnRenamed(side.header_key, "header_id").withColumns(
            {"side": lit(side.name), "opens": lit(True)}
        )
        for side, lines in zip(SIDES, line_tables)
    )
    # In descending seq order, each change immediately precedes the version that it closes.
    events = union_by_name(
        [materialize(deduplicate_feed(changes)), *initial_versions]
    ).withColumns(
        {"is_stored": isnull("from_seq"), "backwards": bitwise_not("from_seq")}
    )
    running_aggs = {
        "end": previous_non_null(struct("from_seq", "valid_from")),
        "versions_from_here": running_count(col("opens")),
    }
    versions = with_running(
        events, LINE_KEY, ["is_stored", "backwards"], running_aggs
    ).filter("opens")
    version_counts = events.filter("opens").groupBy(LINE_KEY).count()
    history = lookup_join(versions, version_counts, LINE_KEY, "inner").withColumns(
        {
            "version": expr("count - versions_from_here + 1"),
            "to_seq": col("end.from_seq"),
            "valid_to": col("end.valid_from"),
        }
    )
    store = Store.open(spark, out_folder, seed=folder)
    return store.publish([Replace("line_history", history)]).read("line_history")


def lines_as_of(history: DataFrame, seq: int) -> DataFrame:
    """Return the line versions that were current immediately after the change `seq`."""
    return history.filter(f"(from_seq > {seq:d} OR to_seq <= {seq:d}) IS NOT TRUE")


def stock_movements(
    spark: SparkSession, folder: str, out_folder: str | None = None
) -> DataFrame:
    """Write one inbound or outbound stock movement per change to the ledger, and return those rows.

    In a new ledger, movement ids start at 1. Existing ledger rows are left unchanged.
    """
    movements = materialize(
        to_stock_movements(get_valid_changes(read_table(spark, folder, FEED_NAME)))
    )
    store = Store.open(spark, out_folder, seed=folder)
    ledger = store.publish([build_ledger_write(store, movements, FEED_NAME)]).read(
        "stock_movements"
    )
    feed_movements = ledger.filter(col("source") == FEED_NAME)
    return feed_movements.select(
        "movement_id", "seq", "book_id", "kind", "quantity", "moved_at"
    )


def stock_levels(
    spark: SparkSession, folder: str, out_folder: str | None = None
) -> DataFrame:
    """Write the books with the feed applied to their stock, and return units in and out per book."""
    books, feed = read_tables(spark, folder, "books", FEED_NAME)
    levels = materialize(
        apply_stock_movements(books, to_stock_movements(get_valid_changes(feed)))
    )
    open_store_for_overwrite(spark, folder, out_folder).publish(
        [Replace("books", levels)]
    )
    return levels.select("book_id", "opening_stock", "units_in", "units_out", "stock")


def check_change_feed(
    spark: SparkSession, folder: str, store_folder: str | None = None
) -> DataFrame:
    """Return the changes that are inconsistent with their line, which reveals lost messages.

    Each change is compared with the after-image of the previous valid change, or with the stored
    line if there is none. `problem` is "unsound", "already_exists", "missing_line" or "stale_values".
    """
    feed = deduplicate_feed(read_table(spark, folder, FEED_NAME).drop("changed_at"))
    changes = materialize(feed.withColumn("sound", is_valid_change()))
    line_tables = read_tables(
        spark, store_folder or folder, *(side.lines for side in SIDES)
    )

    def build_row_image(prefix: str) -> Column:
        values = [col(prefix + name).alias(name) for name in ("quantity", "unit_price")]
        return struct("header_id", "book_id", *values)

    op = col("op")
    # The outer struct distinguishes "deleted" (null line) from "no earlier change" (null struct).
    after_image = when(
        col("sound"), struct(when(op != DELETE, build_row_image("new_")).alias("line"))
    )
    with_previous = with_running(
        changes, LINE_KEY, ["seq"], {"left": previous_non_null(after_image)}
    )
    stored_lines = _read_stored_lines(line_tables, SIDES, changes).select(
        *LINE_KEY, build_row_image("").alias("stored")
    )
    current_line = when(col("left").isNull(), col("stored")).otherwise(col("left.line"))
    problem = (
        when(~col("sound"), "unsound")
        .when(op == INSERT, when(current_line.isNotNull(), "already_exists"))
        .when(current_line.isNull(), "missing_line")
        .when(current_line != build_row_image("old_"), "stale_values")
    )
    return (
        lookup_join(with_previous, stored_lines, LINE_KEY)
        .select("seq", "side", "op", "line_id", problem.alias("problem"))
        .filter("problem IS NOT NULL")
    )
