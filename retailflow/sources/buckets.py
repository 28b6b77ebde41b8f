"""Bucket orders, lines and payments identically by `order_id` so they join without a shuffle.

The shuffle happens once, when a bucketed copy is written. The store records the source state of
each copy, so later sessions reuse it and only the copies of changed tables are rewritten.
Each bucket is read by a single task. If the lines are heavily skewed toward one order, prefer the
unbucketed tables, which aggregate that order in parallel.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from retailflow.schema import TABLES
from retailflow.session import map_concurrently
from retailflow.sources import files
from retailflow.sources.store import Store

BUCKETED_TABLES = ("sales_orders", "order_lines", "payments")

# Session config for the maximum average number of rows per bucket, summed over all three tables.
BUCKET_ROWS_SETTING = "spark.retailflow.bucketRows"
_FEWEST_BUCKETS = 8
_MOST_BUCKETS = 2**16
_BUCKET_ROWS = 2**20
_MARKER_KEY = "buckets_by_order"


def read_bucketed_by_order(
    store: Store, num_buckets: int | None = None
) -> dict[str, DataFrame]:
    """Return the store's tables as a report source, using bucketed copies of `BUCKETED_TABLES`.

    `num_buckets` defaults to a power of two that scales with the row count of those tables.
    """
    num_buckets = num_buckets or _choose_bucket_count(store)
    existing_copies = store.marks.get(_MARKER_KEY, {})

    def ensure_bucketed_copy(name: str) -> dict:
        expected = {"state": store.state(name), "buckets": num_buckets}
        if all(
            existing_copies.get(name, {}).get(key) == value
            for key, value in expected.items()
        ):
            return existing_copies[name]
        return {**expected, "path": _write(store, name, num_buckets)}

    copies = dict(
        zip(
            BUCKETED_TABLES,
            map_concurrently(store.spark, ensure_bucketed_copy, BUCKETED_TABLES),
        )
    )
    if copies != existing_copies:
        store.publish(**{_MARKER_KEY: copies})
    bucketed_dfs = {
        name: _read(store, name, copy["path"], num_buckets)
        for name, copy in copies.items()
    }
    return {name: store.read(name) for name in store.tables} | bucketed_dfs


def _choose_bucket_count(store: Store) -> int:
    """Choose the number of buckets from the total row count.

    A task sorts and aggregates one bucket of each table in memory, and file size is a poor
    predictor of that memory use.
    """
    row_count = sum(map_concurrently(store.spark, store.written_rows, BUCKETED_TABLES))
    rows_per_bucket = int(store.spark.conf.get(BUCKET_ROWS_SETTING, str(_BUCKET_ROWS)))
    return min(
        max(1 << (row_count // rows_per_bucket).bit_length(), _FEWEST_BUCKETS),
        _MOST_BUCKETS,
    )


def _write(store: Store, name: str, num_buckets: int) -> str:
    catalog_table = f"{name}_{uuid4().hex}"
    path = files.qualify_path(store.spark, f"{store.folder}/by_order/{catalog_table}")
    # Repartition to match the bucketing so that each bucket is written as one sorted file.
    writer = store.read(name).repartition(num_buckets, "order_id").write
    writer.bucketBy(num_buckets, "order_id").sortBy("order_id").saveAsTable(
        catalog_table, "parquet", path=path
    )
    _drop_catalog_table(store, catalog_table)
    return path


def _read(store: Store, name: str, path: str, num_buckets: int) -> DataFrame:
    catalog_table = f"{name}_{uuid4().hex}"
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    store.spark.sql(
        f"CREATE TABLE {catalog_table} ({TABLES[name].store_schema}) USING parquet CLUSTERED BY (order_id)"
        f" SORTED BY (order_id) INTO {num_buckets:d} BUCKETS LOCATION '{location}'"
    )
    df = store.spark.table(catalog_table)
    _drop_catalog_table(store, catalog_table)
    return df


def _drop_catalog_table(store: Store, catalog_table: str) -> None:
    """Drop a temporary catalog entry. The table is external, so its files are kept.

    The entry is needed because Spark only supports bucketing through the catalog.
    """
    store.spark.sql(f"DROP TABLE {catalog_table}")
