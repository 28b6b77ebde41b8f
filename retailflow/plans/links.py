"""Resolve requests that reference an order or customer by the request that created or saved it.

A link always refers to the same row. The store maps the earlier request's `seq` to the row's
current id in an ordinary child table: it is updated in the same version as every id change, and set
to null on delete. A link therefore never resolves to a different row that has reused the old id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, nvl, when

from retailflow.operators.joins import lookup_join, rows_naming, union_by_name
from retailflow.operators.requests import KEY_KINDS, is_accepted, is_kind
from retailflow.sources.store import Append, Store
from retailflow.sources.tables import read_tables


@dataclass(frozen=True)
class LinkTable:
    """A lookup `table` that resolves a request's `argument` column when its `key` is null."""

    table: str
    argument: str
    key: str

    def followed(
        self, store: Store, requests: DataFrame, *extra_columns: str
    ) -> DataFrame:
        """Fill in the key of requests linked to an earlier run; add the link's `extra_columns`."""
        if self.table not in store.tables and not extra_columns:
            return requests
        is_linked = isnull(self.key) & (col(self.argument) < col("seq"))
        referenced_seqs = requests.filter(is_linked).select(
            col(self.argument).alias("seq")
        )
        links = rows_naming(store.read(self.table), referenced_seqs, "seq")
        links = links.selectExpr(
            "seq AS link", f"{self.key} AS linked_id", *extra_columns
        )
        # Unlinked requests join on their own seq to avoid skew: null keys would all go to one task.
        join_key = when(is_linked, col(self.argument)).otherwise(col("seq"))
        joined = lookup_join(requests.withColumn("link", join_key), links, "link")
        resolved = joined.withColumn(self.key, nvl(self.key, "linked_id"))
        return resolved.select(*requests.columns, *extra_columns)


ORDER_LINKS = LinkTable("order_links", "order_seq", "order_id")
CUSTOMER_LINKS = LinkTable("customer_links", "customer_seq", "customer_id")


def build_customer_link_write(validated_forms: DataFrame) -> Append:
    """Build the append that links each accepted form to the customer it inserted or matched."""
    links = validated_forms.filter(is_accepted()).withColumn(
        "customer_id", col("saved_id")
    )
    return Append(CUSTOMER_LINKS.table, links)


def read_full_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read `shop_requests` plus the `linked_requests` with a new `seq`, excluding key requests."""
    shop_requests, linked_requests = read_tables(
        spark, folder, "shop_requests", "linked_requests"
    )
    extra_requests = linked_requests.filter(~is_kind(*KEY_KINDS)).join(
        shop_requests, "seq", "left_anti"
    )
    return union_by_name(
        [shop_requests, extra_requests.select(*shop_requests.columns, "customer_seq")]
    )
