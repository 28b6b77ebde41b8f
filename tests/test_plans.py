"""Test the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, udf

from retailflow.jobs import JOBS
from retailflow.operators.joins import (
    UNPRUNED_BYTES_SETTING,
    lookup_join,
    prune_by_keys,
)
from retailflow.plans import booking, line_changes, lookups, order_desk, reports
from retailflow.plans.bookkeeping import read_journal_since
from retailflow.sources.store import Append, Store
from tests.shops import (
    make_book,
    make_line_change,
    make_order_line,
    order,
    make_payment,
    make_request,
    write_rows,
)

READ_ONLY_MODULES = (
    "reports",
    "receivables",
    "inventory",
    "lookups",
    "audits",
    "estimates",
)
READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.split(".")[-1] in READ_ONLY_MODULES
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_udf_cartesian_product_or_forced_broadcast(
    spark, awkward_shop, settings, plan_of, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert not re.search(
        "Python|Cartesian|Broadcast", plan_of(JOBS[name](spark, awkward_shop))
    )


def test_rollup_does_not_group_by_order_id(spark, awkward_shop, plan_of):
    grouping_keys = re.findall(
        r"Keys \[\d+\]: (.*)", plan_of(reports.sales_rollup(spark, awkward_shop))
    )
    assert grouping_keys and not [keys for keys in grouping_keys if "order_id" in keys]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward_shop, plan_of):
    monthly_sales_plan = plan_of(reports.monthly_sales(spark, awkward_shop))
    assert (
        "ReadSchema: struct<order_date:date,total:decimal(12,2)>" in monthly_sales_plan
    )
    top_books_plan = plan_of(reports.top_books(spark, awkward_shop))
    assert "ReadSchema: struct<book_id:bigint,quantity:int>" in top_books_plan
    assert "TakeOrderedAndProject" in top_books_plan
    recent_orders_plan = plan_of(lookups.recent_customer_orders(spark, awkward_shop))
    assert "GreaterThanOrEqual(order_date,2025-08-31)" in recent_orders_plan


def test_window_group_limit_is_applied_before_shuffle(spark, awkward_shop, plan_of):
    plan = plan_of(reports.top_books_by_category(spark, awkward_shop), "simple")
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


def test_batch_min_seq_is_pushed_down_to_journal_scan(spark, store_folder, plan_of):
    entry_df = spark.sql(
        "SELECT 1 AS seq, 'set_status' AS kind, 'accepted' AS outcome, 1 AS order_id"
    )
    store = Store.open(spark, store_folder).publish(
        [Append("handled_requests", entry_df)]
    )
    recent_df = read_journal_since(
        store, "handled_requests", spark.range(40, 50).toDF("seq")
    )
    assert "GreaterThanOrEqual(seq,40)" in plan_of(recent_df)


def test_skewed_join_is_split_even_between_two_aggregations(spark, settings, plan_of):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "hash(id) AS value"
    )
    min_values_df = skewed_df.groupBy("key").agg(F.min("value").alias("lowest"))
    result_df = (
        lookup_join(skewed_df, min_values_df, "key")
        .groupBy("key")
        .agg(count_if(expr("value > lowest")).alias("n"))
    )
    hot_keys_df = result_df.filter("n > 0")
    assert [tuple(row) for row in hot_keys_df.collect()] == [(0, 29_999)]
    assert "skew=true" in plan_of(hot_keys_df, "simple")


def test_key_range_pruning_retains_all_sparse_keys(spark, settings):
    settings({UNPRUNED_BYTES_SETTING: 0})
    df = spark.range(-500_000, 500_000)
    keys_df = spark.range(-490_000, 490_000, 9_001)
    pruned_df = prune_by_keys(df, keys_df, "id")
    assert (
        pruned_df.join(keys_df, "id").count() == keys_df.count()
        and pruned_df.count() < 500_000
    )


def corrupt_data_pages(path: Path) -> None:
    """Corrupt a Parquet file but keep its footer, so scans fail unless they skip its data."""
    data = path.read_bytes()
    footer_size = pq.read_metadata(path).serialized_size + 8
    path.write_bytes(
        data[:4] + b"\xff" * (len(data) - footer_size - 4) + data[-footer_size:]
    )
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def test_small_batch_skips_unrelated_fact_and_journal_files(
    spark, settings, make_shop, store_folder
):
    settings({UNPRUNED_BYTES_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    row_factories = {
        "sales_orders": order,
        "order_lines": lambda key: make_order_line(key, key, 1),
        "payments": lambda key: make_payment(key, key, 1),
    }
    old_request = make_request(1, "set_status", order_id=50_000, status="enviado")
    folder = make_shop(
        books=[make_book(1)],
        shop_requests=[old_request],
        **dict.fromkeys(row_factories),
    )
    for name, factory in row_factories.items():
        for key in (1, 50_000):
            write_rows(f"{folder}/{name}.parquet/{key}.parquet", name, [factory(key)])
    order_desk.process_order_requests(spark, folder, store_folder)
    journal_files = Path(store_folder).glob("handled_requests/*/*.parquet")
    for path in [*Path(folder).glob("*/1.parquet"), *journal_files]:
        corrupt_data_pages(path)

    sale_args = {"book_id": 1, "quantity": 1, "unit_price": Decimal(5)}
    next_batch = make_shop(
        shop_requests=[
            make_request(8, "add_line", order_id=50_000, **sale_args),
            make_request(9, "add_line", order_seq=7, **sale_args),
        ],
        line_changes=[make_line_change(1, "delete", 50_000, 50_000, 1, old=(1, 10))],
    )
    assert (
        order_desk.process_order_requests(spark, next_batch, store_folder)
        .first()
        .balance
        == 14
    )
    updates_df = line_changes.apply_order_line_changes(spark, next_batch, store_folder)
    assert updates_df.filter("table_name = 'sales_orders'").first().new_value == 5


def test_changes_are_merged_only_with_lines_of_affected_orders(
    spark, make_shop, monkeypatch
):
    folder = make_shop(
        books=[make_book(1)],
        sales_orders=[order(key) for key in range(20)],
        order_lines=[make_order_line(key, key // 2, 1) for key in range(40)],
        line_changes=[make_line_change(1, "delete", 6, 3, 1, old=(1, 10))],
    )
    original_merge = line_changes.merged_lines
    line_counts = []

    def spy_merge(lines_df, changes_df):
        line_counts.append(lines_df.count())
        return original_merge(lines_df, changes_df)

    monkeypatch.setattr(line_changes, "merged_lines", spy_merge)
    updates_df = line_changes.apply_order_line_changes(spark, folder)
    assert updates_df.filter(
        "table_name = 'sales_orders'"
    ).first().new_value == 10 and line_counts == [2]


def test_id_assignment_evaluates_each_request_once(spark, small_slices, store_folder):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("string")
    def outcome_udf(_):
        udf_calls.add(1)
        return "accepted"

    requests_df = spark.range(40).selectExpr("id AS seq", "'add_line' AS kind")
    store = Store.open(spark, store_folder)
    with_ids_df = booking.assign_ids(
        store, requests_df.withColumn("outcome", outcome_udf("seq"))
    )
    assert [row.line_id for row in with_ids_df.orderBy("seq").collect()] == list(
        range(1, 41)
    )
    assert udf_calls.value == 40
