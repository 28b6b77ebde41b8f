"""Test that every delivered file is accounted for and a missing file never truncates a table."""

from __future__ import annotations

import gzip

import pytest

from retailflow.errors import BatchRejectedError
from retailflow.plans import delivery_reports, imports
from retailflow.sources import delivery as deliveries
from retailflow.sources.store import Store
from tests.shops import (
    make_book,
    make_import_lines,
    order,
    make_row,
    read_store_tables,
    write_files,
)


@pytest.fixture
def stocked(spark, make_shop, store_folder) -> str:
    shop = make_shop(books=[make_book(1)], sales_orders=[order(1, total=99)])
    return Store.open(spark, store_folder, seed=shop).publish().folder


def test_empty_hidden_and_special_character_files_are_loaded_and_reported(
    spark, tmp_path, stocked
):
    names = [
        "_more.csv",
        ".dot.csv",
        "_old/a.csv",
        "b[1]{x,y}*?.csv",
        "50% + ñ#.csv",
        "k=v/c.csv",
    ]
    contents = {name: f"header\n{key},Casa {key}\n" for key, name in enumerate(names)}
    contents |= {
        "empty.txt": "",
        "_notes": "one\ntwo",
        "lines.txt": "header\n1,1,1,1,5",
    }
    folder = write_files(tmp_path / "in", contents)
    (tmp_path / "in" / "_packed.csv.gz").write_bytes(gzip.compress(b"header\n6,Casa 6"))
    bindings = {
        "*.csv*": "publishers",
        "empty.txt": "books",
        "lines.txt": "order_lines",
    }

    preview_df = delivery_reports.preview_delivery(spark, folder, stocked, bindings)
    assert {tuple(row) for row in preview_df.filter("file_count > 0").collect()} == {
        ("publishers", 7, 0, 7, 0, "replace"),
        ("order_lines", 1, 0, 1, 0, "replace"),
        ("books", 1, 1, 0, 1, "keep"),
        (None, 1, 0, 1, 0, "ignore"),
    }
    report_df = imports.csv_load_bound_files(spark, folder, stocked, bindings=bindings)
    assert {row.file_name: tuple(row[2:7]) for row in report_df.collect()} == {
        **dict.fromkeys([*names, "_packed.csv.gz", "lines.txt"], (True, 2, 1, 1, 0)),
        "empty.txt": (True, 0, 0, 0, 0),
        "_notes": (False, 2, None, None, None),
    }
    stored = read_store_tables(spark, stocked, "publishers", "books", "sales_orders")
    assert sorted(stored["publishers"], key=str) == [
        make_row("publishers", key, f"Casa {key}") for key in range(7)
    ]
    assert (stored["books"], stored["sales_orders"]) == (
        [make_book(1)],
        [order(1, total=99)],
    )


def test_folder_binds_hidden_csv_files_but_skips_marker_and_temp_files(spark, tmp_path):
    bound_files = ["books/_more.csv", "books/part-0.txt"]
    names = [
        *bound_files,
        "books/_SUCCESS",
        "books/_temporary/0/a.csv",
        "books/b.csv._COPYING_",
    ]
    delivery = deliveries.Delivery.open(
        spark, write_files(tmp_path, dict.fromkeys(names, "x"))
    )
    assert {file.name: file.target for file in delivery.inventory} == {
        name: "books" if name in bound_files else None for name in names
    }


@pytest.mark.parametrize(
    ("books", "bindings", "message"),
    [
        ({}, None, "No file for .*books"),
        ({"books.csv": ""}, None, "No file for .*books"),
        (
            {},
            {"libros.csv": "books", "s*": "sales_orders"},
            "No file matches libros.csv",
        ),
        (
            {"_b.csv": "header\n2,Dos"},
            {"_b.csv": "books", "s*": "sales_orders"},
            "Rename .*_b.csv",
        ),
    ],
)
def test_full_reload_publishes_nothing_when_table_is_unreadable(
    spark, tmp_path, stocked, monkeypatch, books, bindings, message
):
    monkeypatch.setattr(deliveries, "_MAX_COPIED_BYTES", 1)
    folder = write_files(tmp_path / "in", {"sales_orders.csv": "header", **books})
    with pytest.raises(BatchRejectedError, match=message):
        imports.csv_full_reload(spark, folder, stocked, bindings=bindings)
    assert Store.open(spark, stocked).version == 1


def test_missing_file_rejects_batch_for_import_lines_and_strict_bindings(
    spark, make_shop, tmp_path, stocked
):
    with pytest.raises(BatchRejectedError, match="books"):
        imports.csv_full_reload(
            spark, make_shop(import_lines=make_import_lines(sales_orders=[])), stocked
        )
    folder = write_files(tmp_path / "in", {"a.csv": "header"})
    with pytest.raises(BatchRejectedError, match="b.csv"):
        imports.csv_load_bound_files(
            spark, folder, stocked, None, {"b.csv": "books"}, strict=True
        )


def test_header_only_file_truncates_table(spark, tmp_path, stocked):
    folder = write_files(tmp_path / "in", {"books.csv": "header\n"})
    assert imports.csv_load_books(spark, folder, stocked).count() == 0
