"""Incrementally refreshed copies of orders, payments and lines, optimized for key lookups.

Each copy is partitioned by year or by order id range, and sorted within partitions. There is no
index: data skipping relies on partition pruning and Parquet statistics. The store records the
source table state that each copy reflects. A refresh checks the rows written since that state and
rewrites only the partitions whose data actually changed. Reading a stale copy raises an error.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, when, xxhash64, year

from retailflow.errors import StaleLayoutError
from retailflow.operators.joins import rows_naming
from retailflow.schema import TABLES
from retailflow.session import map_concurrently
from retailflow.sources.scratch import materialize
from retailflow.sources.store import Store, SwapPartitions

# Session config for the number of lines per order id range, applied when the copy is first written.
RANGE_ROWS_SETTING = "spark.retailflow.orderRangeRows"
_RANGE_ROWS, _MAX_RANGES = 100_000, 256
_MIN_ID = -(2**63)


@dataclass(frozen=True)
class PartitionedCopy:
    """A partitioned copy of `source`, stored as table `name` and sorted by the `order` columns.

    It is partitioned by the year of the `day` column, or by order id range if `day` is None.
    """

    name: str
    source: str
    day: str | None
    order: tuple[str, ...]

    def shown_state(self, store: Store) -> list[str] | None:
        """Return the source state that the copy reflects, or None if the store has no copy."""
        return store.marks.get(self.name, {}).get("state")

    def is_current(self, store: Store) -> bool:
        """Return whether the copy exists and its source is unchanged since the last refresh."""
        return self.shown_state(store) == store.state(self.source)

    def read(self, store: Store) -> DataFrame:
        """Read the copy, including its partition column. Raise if it is missing or stale."""
        if self.shown_state(store) is None:
            raise FileNotFoundError(f"{store.folder} holds no layout of {self.source}")
        if not self.is_current(store):
            source_version = store.marks[self.name]["version"]
            raise StaleLayoutError(
                f"{self.name} shows version {source_version} of {store.version}; run refresh_layout"
            )
        return store.read(self.name)


ORDERS, PAYMENTS, LINES = COPIES = (
    PartitionedCopy(
        "dated_sales_orders",
        "sales_orders",
        "order_date",
        ("customer_id", "order_date"),
    ),
    PartitionedCopy(
        "dated_payments", "payments", "payment_date", ("order_id", "payment_date")
    ),
    PartitionedCopy("keyed_order_lines", "order_lines", None, ("order_id", "book_id")),
)


def refresh_copies(store: Store, copies: Sequence[PartitionedCopy] = COPIES) -> Store:
    """Write any missing or stale copies in a single new version and return the resulting store."""
    stale_copies = [copy for copy in copies if not copy.is_current(store)]
    if not stale_copies:
        return store
    markers = {
        c.name: {"version": store.version, "state": store.state(c.source)}
        for c in stale_copies
    }
    return store.publish(
        map_concurrently(
            store.spark, lambda copy: _build_partition_swap(store, copy), stale_copies
        ),
        **markers,
    )


def _build_partition_swap(store: Store, copy: PartitionedCopy) -> SwapPartitions:
    partition_column = TABLES[copy.name].partition_by
    key = TABLES[copy.name].id_column
    partition_expr = _partition_expr(store, copy)
    df = store.read(copy.source).withColumn(partition_column, partition_expr)
    affected_partitions = store.partitions(copy.name)
    existing_df = store.read(copy.name)
    if affected_partitions:
        written_keys_df = store.keys_written_since(copy.source, copy.shown_state(store))
        if written_keys_df is None:
            affected_partitions = _find_changed_partitions(
                existing_df, df, partition_column
            )
        elif (
            appended_df := store.appended_since(copy.source, copy.shown_state(store))
        ) is not None:
            # These keys are new to the table, so there is no need to look them up in the copy.
            new_df = appended_df.withColumn(partition_column, partition_expr)
            affected_partitions = [
                row[partition_column]
                for row in new_df.select(partition_column).distinct().collect()
            ]
            df = existing_df.unionByName(new_df)
        else:
            recent_df = store.read_since(copy.source, copy.shown_state(store))
            new_df = materialize(
                rows_naming(
                    recent_df.withColumn(partition_column, partition_expr),
                    written_keys_df,
                    key,
                )
            )
            affected_partitions = _find_changed_partitions(
                rows_naming(existing_df, written_keys_df, key), new_df, partition_column
            )
            df = existing_df.join(written_keys_df, key, "left_anti").unionByName(new_df)
        df = df.filter(col(partition_column).isin(affected_partitions))
    # The id is the last sort column, so even rows sharing a parent and date can span several files.
    sort_columns = [partition_column, *copy.order, key]
    sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    return SwapPartitions(copy.name, sorted_df, affected_partitions)


def _find_changed_partitions(
    old: DataFrame, new: DataFrame, partition_column: str
) -> list[int]:
    """Return the partitions whose summed row hashes differ. Only partial sums are shuffled."""
    checksum = xxhash64(*old.columns).cast("decimal(28,0)")
    signed_hashes_df = old.select(partition_column, (-checksum).alias("hash")).union(
        new.select(partition_column, checksum)
    )
    diff_df = signed_hashes_df.groupBy(partition_column).agg(
        F.sum("hash").alias("difference")
    )
    return [
        row[partition_column] for row in diff_df.filter("difference <> 0").collect()
    ]


def _partition_expr(store: Store, copy: PartitionedCopy) -> Column:
    """Build the partition value expression: the row's year or its order id range's lower bound.

    Ranges are evenly sized when first written, and the last one has no upper bound.
    """
    if copy.day:
        return year(copy.day)
    if not (lower_bounds := store.partitions(copy.name)):
        df = store.read(copy.source)
        rows_per_range = int(store.spark.conf.get(RANGE_ROWS_SETTING, str(_RANGE_ROWS)))
        num_ranges = min(df.count() // rows_per_range + 1, _MAX_RANGES)
        quantiles = [i / num_ranges for i in range(1, num_ranges)]
        lower_bounds = (
            quantiles and df.agg(percentile_approx("order_id", quantiles)).first()[0]
        )
    return _range_start_expr(sorted({_MIN_ID, *lower_bounds}))


def _range_start_expr(lower_bounds: Sequence[int]) -> Column:
    if not (mid := len(lower_bounds) // 2):
        return lit(lower_bounds[0]).cast("bigint")
    lower_half = when(
        col("order_id") < lower_bounds[mid], _range_start_expr(lower_bounds[:mid])
    )
    return lower_half.otherwise(_range_start_expr(lower_bounds[mid:]))
