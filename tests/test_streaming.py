"""Test that streaming jobs match their batch definitions across restarts, crashes and replays."""

from __future__ import annotations

import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from retailflow.definitions import list_sql_names
from retailflow.jobs import JOBS
from retailflow.sources.store import Store
from retailflow.streaming import feeds
from tests.awkward import generate_edge_case_tables
from tests.overlap import started_together
from tests.serial_shop import find_missing_dependency_seqs
from tests.shops import (
    DAY,
    assert_same_rows,
    make_book,
    customer,
    run_sql_definition,
    make_request,
    rows_of,
    read_store_tables,
    write_rows,
    write_input_tables,
)
from tests.test_line_changes import assert_feed_is_applied, assert_ledger_is_complete

FEED_BY_JOB = {
    "stream_apply_changes": "line_changes",
    "stream_order_requests": "shop_requests",
    "stream_stock_ledger": "line_changes",
    "stream_csv_payments": "import_lines",
    "stream_monthly_sales": "sales_orders",
    "stream_order_balances": "payments",
    "stream_stock_levels": "line_changes",
}


@pytest.fixture(scope="module")
def interrupted(request, spark, tmp_path_factory):
    """Yield a future per job with its result rows and store path after a crash and restart.

    Each feed is shuffled and delivered in two halves. The crash occurs after the store publishes
    the first half but before Spark commits the micro-batch, so the second run replays that batch.
    """
    root = tmp_path_factory.mktemp("streams")
    original_publish = Store.publish
    stores_to_crash = set()

    def publish_and_maybe_crash(store: Store, *writes, **kwargs) -> Store:
        published = original_publish(store, *writes, **kwargs)
        if store.folder in stores_to_crash:
            stores_to_crash.remove(store.folder)
            raise OSError("lost the connection")
        return published

    def run_with_restart(name: str) -> tuple[list[dict], str]:
        tables = generate_edge_case_tables(seed=1)
        feed_table = FEED_BY_JOB[name]
        session = spark.newSession()
        rows = random.Random(2).sample(tables[feed_table], len(tables[feed_table]))
        folder = write_input_tables(root / name / "shop", **tables | {feed_table: None})
        store_folder = str(root / name / "store")
        progress_folder = str(root / name / "progress")

        original_conf = session.conf.getAll
        write_rows(
            f"{folder}/{feed_table}.parquet/monday.parquet", feed_table, rows[::2]
        )
        stores_to_crash.add(store_folder)
        with pytest.raises(StreamingQueryException, match="lost the connection"):
            JOBS[name](session, folder, store_folder, progress_folder)
        write_rows(
            f"{folder}/{feed_table}.parquet/tuesday.parquet", feed_table, rows[1::2]
        )
        result = rows_of(JOBS[name](session, folder, store_folder, progress_folder))
        assert Store.open(session, store_folder).version >= 3
        assert session.conf.getAll == original_conf
        return result, store_folder

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(Store, "publish", publish_and_maybe_crash)
        with started_together(request, run_with_restart) as futures:
            yield futures


@pytest.mark.parametrize(
    "name", [name for name in FEED_BY_JOB if name in list_sql_names()]
)
def test_restarted_stream_matches_sql_definition(interrupted, awkward_shop, name):
    result, _ = interrupted[name].result()
    assert_same_rows(result, run_sql_definition(awkward_shop, name))


@pytest.mark.parametrize("name", ["stream_apply_changes"])
def test_changes_are_applied_exactly_once(spark, interrupted, awkward_shop, name):
    _, store_folder = interrupted[name].result()
    assert_feed_is_applied(spark, awkward_shop, store_folder)


@pytest.mark.parametrize("name", ["stream_order_balances", "stream_stock_levels"])
def test_unbounded_state_uses_rocksdb_state_store(interrupted, name):
    _, store_folder = interrupted[name].result()
    assert any(
        Path(store_folder).parent.glob("progress/checkpoint/state/*/*/*.changelog")
    )


@pytest.mark.parametrize("name", ["stream_stock_ledger"])
def test_stock_movements_are_logged_exactly_once(interrupted, awkward_shop, name):
    ledger, _ = interrupted[name].result()
    assert_ledger_is_complete(ledger, awkward_shop)


def test_single_feed_file_is_split_into_micro_batches(
    spark, awkward_shop, store_folder
):
    first_result = rows_of(feeds.stream_stock_ledger(spark, awkward_shop, store_folder))
    assert_ledger_is_complete(first_result, awkward_shop)
    assert_same_rows(
        rows_of(feeds.stream_stock_ledger(spark, awkward_shop, store_folder)),
        first_result,
    )
    assert Store.open(spark, store_folder).version == 3


@pytest.mark.parametrize("name", ["stream_csv_payments"])
def test_invalid_records_are_quarantined_exactly_once(
    spark, interrupted, awkward_shop, name
):
    _, store_folder = interrupted[name].result()
    quarantined = read_store_tables(spark, store_folder, "rejected_records")[
        "rejected_records"
    ]
    expected = [
        (record["line_seq"], record["rule"])
        for record in run_sql_definition(awkward_shop, "csv_quarantine")
        if record["table_name"] == "payments" and record["rule"] != "key"
    ]
    actual = [(record["line_seq"], record["rule"]) for record in quarantined]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("name", ["stream_order_requests"])
def test_requests_are_applied_deferred_or_rejected_exactly_once(
    spark, interrupted, awkward_shop, name
):
    _, store_folder = interrupted[name].result()
    table_names = (
        "order_lines",
        "payments",
        "stock_movements",
        "rejected_requests",
        "waiting_requests",
    )
    stored = read_store_tables(spark, store_folder, *table_names)
    for name, key in [("order_lines", "line_id"), ("payments", "payment_id")]:
        assert len({row[key] for row in stored[name]}) == len(stored[name])
    validated = run_sql_definition(awkward_shop, "judged_order_requests")
    accepted = [row for row in validated if row["outcome"] == "accepted"]
    sale_seqs = [
        row["seq"] for row in accepted if row["kind"] in ("create_order", "add_line")
    ]
    assert sorted(movement["seq"] for movement in stored["stock_movements"]) == sorted(
        sale_seqs
    )
    rejected = [row for row in validated if row not in accepted]
    pending_seqs = find_missing_dependency_seqs(
        generate_edge_case_tables(seed=1)["shop_requests"], rejected
    )
    assert {row["seq"] for row in stored["waiting_requests"]} == pending_seqs
    quarantined_seqs = sorted(row["seq"] for row in stored["rejected_requests"])
    assert quarantined_seqs == sorted({row["seq"] for row in rejected} - pending_seqs)


def test_requests_stay_pending_until_order_arrives_or_they_expire(
    spark, make_shop, store_folder
):
    folder = make_shop(
        customers=[customer(1)], books=[make_book(1)], shop_requests=None
    )

    def ingest_requests(file_stem: str, *requests: dict) -> list[dict]:
        write_rows(
            f"{folder}/shop_requests.parquet/{file_stem}.parquet",
            "shop_requests",
            requests,
        )
        return rows_of(feeds.stream_order_requests(spark, folder, store_folder))

    payment_args = {"amount": Decimal(4), "method": "tarjeta"}
    early_payment = make_request(5, "register_payment", order_seq=1, **payment_args)
    orphan_payment = make_request(6, "register_payment", order_seq=2, **payment_args)
    assert ingest_requests("first", early_payment, orphan_payment) == []

    sale_args = {"book_id": 1, "quantity": 2, "unit_price": Decimal(5)}
    (account,) = ingest_requests(
        "second",
        make_request(1, "create_order", customer_id=1, order_date=DAY, **sale_args),
    )
    assert (account["order_ref"], account["total"], account["paid"]) == (1, 10, 4)

    feeds.give_up_waiting(
        spark, store_folder, received_until=orphan_payment["received_at"]
    )
    stored = read_store_tables(
        spark, store_folder, "waiting_requests", "rejected_requests"
    )
    assert stored == {
        "waiting_requests": [],
        "rejected_requests": [orphan_payment | {"reason": "unknown_order"}],
    }
