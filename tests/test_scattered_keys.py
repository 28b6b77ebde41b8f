"""Tests that a lookup of scattered keys scans little more than the row groups containing them."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from retailflow.operators.joins import (
    UNPRUNED_BYTES_SETTING,
    prune_by_keys,
    rows_naming,
)
from retailflow.plans.key_changes import build_rekey_writes
from retailflow.sources.key_filters import ROW_GROUP_SETTING
from retailflow.sources.store import Merge, Replace, Store
from tests.shops import make_book, make_row

LINES, GROUP_ROWS, KEYS = 1_000_003, 1024, 5000
IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> Store:
    """Return a store of order lines sorted by order id, with shuffled line ids and one merge on top."""
    lines_df = spark.range(0, LINES, 1, 4).selectExpr(
        f"id * 611953 % {LINES} * 10000 AS line_id",
        "id DIV 3 * 10000 AS order_id",
        *(f"1 AS {name}" for name in ("book_id", "quantity", "unit_price")),
    )
    spark.conf.set(ROW_GROUP_SETTING, GROUP_ROWS)
    staged_store = Store.open(spark, tmp_path_factory.mktemp("s")).stage(
        [Replace("order_lines", lines_df)]
    )
    spark.conf.unset(ROW_GROUP_SETTING)
    return staged_store.publish([Merge("order_lines", lines_df.filter("order_id = 0"))])


def count_scanned_rows(df: DataFrame) -> int:
    """Return the total number of rows output by the Parquet scans of an executed plan."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    scans = (node for node in nodes if node.nodeName().startswith("Scan parquet"))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize("key", ["line_id", "order_id"])
@pytest.mark.parametrize("longest_tested_list", [10, 128])
def test_scattered_key_lookup_prunes_row_groups(
    spark, settings, store, key, longest_tested_list
):
    settings(
        {UNPRUNED_BYTES_SETTING: 0, IN_FILTER_THRESHOLD_SETTING: longest_tested_list}
    )
    settings({"spark.sql.adaptive.enabled": "false"})
    part_dir = Path(store.folder, store.tables["order_lines"][0].path)
    row_groups = [
        file.read_row_group(i, [key])[0].to_numpy()
        for file in map(pq.ParquetFile, sorted(part_dir.glob("*.parquet")))
        for i in range(file.num_row_groups)
    ]
    keys = np.random.default_rng(1).choice(
        np.unique(np.concatenate(row_groups[::5])), KEYS, False
    )
    rows_in_matching_groups = sum(
        len(group) for group in row_groups if np.isin(group, keys).any()
    )

    keys_df = spark.createDataFrame(pa.table({key: keys}))
    matched_df = rows_naming(store.read("order_lines"), keys_df, key)
    assert len(matched_df.collect()) == np.isin(np.concatenate(row_groups), keys).sum()
    assert (
        0 < count_scanned_rows(matched_df) <= 1.05 * rows_in_matching_groups < LINES / 4
    )


def test_pruning_falls_back_to_ranges_above_key_list_limit(spark, settings):
    settings({UNPRUNED_BYTES_SETTING: 0})
    keys_df = spark.range(-30_000, 0).union(spark.range(400_000, 410_000))
    assert (
        prune_by_keys(spark.range(-500_000, 500_000), keys_df, "id").count() == 40_000
    )


def test_pruned_rekey_of_many_keys_preserves_other_rows(spark, settings, make_shop):
    settings({UNPRUNED_BYTES_SETTING: 0})
    book_authors = [make_row("book_authors", key, 1) for key in (1, 2)]
    initial_store = Store.open(
        spark,
        None,
        seed=make_shop(books=[make_book(1), make_book(2)], book_authors=book_authors),
    )
    id_mapping_df = spark.range(2, 5_002).selectExpr("id AS book_id", "-id AS new_id")
    rekeyed_store = initial_store.publish(
        build_rekey_writes(initial_store, {"books": id_mapping_df})
    )
    for name in ("books", "book_authors"):
        assert sorted(row.book_id for row in rekeyed_store.read(name).collect()) == [
            -2,
            1,
        ]
