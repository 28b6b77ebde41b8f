"""Test that the CLI exposes every job and forwards its options."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from retailflow.cli import COMMANDS, main
from retailflow.sources.store import Store
from tests.shops import customer, order, make_request, make_row, rows_of


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"retailflow {command}" in capsys.readouterr().out


def test_report_accepts_options_and_writes_output(spark, make_shop, tmp_path):
    folder = make_shop(
        sales_orders=[order(1, total=5, day=date(2024, 1, 1)), order(2, total=7)]
    )
    main(
        [
            "receivables_aging",
            folder,
            "--as-of",
            "2024-02-15",
            "--output",
            str(tmp_path / "due"),
        ]
    )
    (receivable,) = pq.read_table(tmp_path / "due").to_pylist()
    assert (receivable["due_31_60"], receivable["total_due"]) == (5, 5)


def test_store_can_be_updated_compacted_and_queried(
    spark, make_shop, store_folder, tmp_path, capsys
):
    folder = make_shop(
        customers=[customer(1)],
        sales_orders=[order(1, total=5)],
        shop_requests=[make_request(1, "set_status", order_id=1, status="enviado")],
    )
    spark.sql("SELECT 1 AS seq, 'Luna' AS name").write.parquet(str(tmp_path / "new"))
    main(["set_order_status", folder, "--store-folder", store_folder])
    main(["insert", store_folder, "publishers", str(tmp_path / "new"), "--strict"])
    main(["compact", store_folder])
    capsys.readouterr()

    query = """SELECT customer, status, order_balance(order_id)
               FROM sales_by_customer NATURAL JOIN sales_orders"""
    main(["sql", store_folder, query])
    assert "|AnaLuz|enviado|5.00|" in capsys.readouterr().out.replace(" ", "")
    assert rows_of(Store.open(spark, store_folder).read("publishers")) == [
        make_row("publishers", 1, "Luna")
    ]
