"""Journal, quarantine, stock and ledger writes shared by the feed jobs.

Every feed job records its processed rows in a journal that is published together with their
effects. This keeps jobs idempotent across reruns, replayed micro-batches and late duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from retailflow.errors import BatchRejectedError
from retailflow.operators.changes import (
    build_ledger_rows,
    to_stock_movements,
    apply_stock_movements,
)
from retailflow.operators.joins import (
    is_broadcastable,
    lookup_join,
    prune_by_keys,
    rows_naming,
    materialize_for_broadcast,
    deduplicate_feed,
)
from retailflow.operators.requests import is_accepted, is_kind
from retailflow.schema import SHOP_TABLES, SIDES, TABLES
from retailflow.sources import files
from retailflow.sources.scratch import materialize
from retailflow.sources.store import Append, Merge, Replace, Store, Write
from retailflow.sources.tables import read_table, list_tables


def raise_if_any_rejected(rejections: DataFrame) -> None:
    """Raise `BatchRejectedError` with the earliest rejection's `seq` and `reason`, if any."""
    count, seq, reason = rejections.selectExpr(
        "count(*)", "min(seq)", "min_by(reason, seq)"
    ).first()
    if count:
        raise BatchRejectedError(f"{count} refused, the first at seq {seq}: {reason}")


def read_journal_since(store: Store, journal_table: str, feed: DataFrame) -> DataFrame:
    """Read the journal entries at or after the feed's minimum `seq`.

    Only these entries can duplicate or supersede a feed row. The predicate is pushed down to the
    Parquet scan, so the cost of a batch does not grow with the length of the history.
    """
    entries = store.read(journal_table)
    if journal_table not in store.tables:
        return entries
    return entries.filter(col("seq") >= lit(feed.agg(F.min("seq")).first()[0]))


def unhandled(feed: DataFrame, journal: DataFrame) -> DataFrame:
    """Return the feed rows that are not in the journal, deduplicated by `seq`."""
    return deduplicate_feed(feed).join(
        prune_by_keys(journal, feed, "seq"), "seq", "left_anti"
    )


def join_original_feed_rows(feed: DataFrame, selected: DataFrame) -> DataFrame:
    """Join `selected` to the full feed rows on `seq`, returning one row per `seq`."""
    return lookup_join(feed, selected, "seq", "inner").dropDuplicates(["seq"])


@dataclass(frozen=True)
class RequestBatch:
    """A batch of raw requests and the store they are applied to."""

    store: Store
    feed: DataFrame

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, store_folder: str | None, *kinds: str
    ) -> RequestBatch:
        """Read `shop_requests` from `folder` as a batch, optionally filtered to `kinds`."""
        feed = read_table(spark, folder, "shop_requests")
        store = Store.open(spark, store_folder, seed=folder)
        return cls(store, feed.filter(is_kind(*kinds)) if kinds else feed)

    def unhandled(self, *columns: str) -> DataFrame:
        """Return `seq`, `kind` and the given columns of the unprocessed requests."""
        journal = read_journal_since(self.store, "handled_requests", self.feed)
        return unhandled(self.feed.select("seq", "kind", *columns), journal)

    def named_rows(self, table: str) -> DataFrame:
        """Return at least those rows of a stored table whose id is referenced by a request.

        Joining against this subset avoids shuffling the full table for a small batch. A table
        that Spark will broadcast anyway is returned unfiltered.
        """
        df = self.store.read(table)
        join_key = TABLES[table].id_column
        return (
            df
            if is_broadcastable(df.select(join_key))
            else rows_naming(df, self.feed, join_key)
        )

    def journal_writes(self, validated: DataFrame) -> list[Write]:
        """Build the writes that journal each request's `outcome` and quarantine rejections."""
        order_id = col("target_id") if "target_id" in validated.columns else lit(None)
        return [
            Append("handled_requests", validated.withColumn("order_id", order_id)),
            Append(
                "rejected_requests",
                join_original_feed_rows(
                    self.feed, materialize_for_broadcast(get_rejections(validated))
                ),
            ),
        ]


def get_rejections(validated: DataFrame) -> DataFrame:
    """Return the `seq` and `reason` of the requests that were not accepted."""
    return validated.filter(~is_accepted()).selectExpr("seq", "outcome AS reason")


def build_stock_writes(store: Store, changes: DataFrame, source: str) -> list[Write]:
    """Build the writes that apply valid line changes to the stock and log them in the ledger."""
    movements = to_stock_movements(changes)
    books = apply_stock_movements(
        prune_by_keys(store.read("books"), movements, "book_id"), movements, "inner"
    )
    return [Merge("books", books), build_ledger_write(store, movements, source)]


def to_issued_lines(inserts: DataFrame) -> DataFrame:
    """Convert line inserts with store-generated ids to `issued_lines` rows."""
    return inserts.withColumns(
        {
            side.header_key: when(col("side") == side.name, col("header_id"))
            for side in SIDES
        }
    )


def build_ledger_write(store: Store, movements: DataFrame, source: str) -> Append:
    """Build the ledger append, skipping movements whose `seq` is already logged for `source`.

    All jobs append to the ledger through this function, so no movement is logged twice.
    """
    if "stock_movements" in store.tables:
        logged_movements = read_journal_since(
            store, "stock_movements", movements
        ).filter(col("source") == source)
        movements = materialize(movements.join(logged_movements, "seq", "left_anti"))
    last_id = store.last_ids("stock_movements")["stock_movements"]
    return Append("stock_movements", build_ledger_rows(movements, last_id, source))


def open_full_store(
    spark: SparkSession, folder: str, store_folder: str | None
) -> Store:
    """Open the store, seeding a new one with all shop tables in `folder`, including `partners`."""
    store = Store.open(spark, store_folder, seed=folder)
    seed_tables = [] if store.version else list_tables(spark, folder)
    missing_tables = [
        name for name in SHOP_TABLES if name in seed_tables and name not in store.tables
    ]
    return store.stage(
        Replace(name, read_table(spark, folder, name)) for name in missing_tables
    )


def open_store_for_overwrite(
    spark: SparkSession, folder: str, out_folder: str | None
) -> Store:
    """Open the store for a job that overwrites whole tables with ones derived from `folder`.

    A new store is seeded from `folder`. A store that feeds have updated is rejected unless it is
    `folder` itself, because the overwrite would discard those updates.
    """
    store = Store.open(spark, out_folder, seed=folder)
    has_feed_updates = store.version and any(
        name.startswith("handled_") for name in store.tables
    )
    if has_feed_updates and files.qualify_path(spark, folder) != files.qualify_path(
        spark, store.folder
    ):
        raise BatchRejectedError(
            f"Tables derived from {folder} would undo changes in {out_folder}"
        )
    return store
