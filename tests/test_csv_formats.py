"""Test CSV field lists and multiline records. All names and malformed records are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from decimal import Decimal
from pathlib import Path

import pytest

from retailflow.cli import main
from retailflow.errors import BatchRejectedError
from retailflow.operators import multiline
from retailflow.operators.field_lists import FieldList
from retailflow.plans import imports
from tests.shops import (
    assert_same_rows,
    collect_as_dict,
    order,
    make_row,
    rows_of,
    read_store_tables,
    write_files,
)


def read_quarantined_rows(spark, store_folder: str, *columns: str) -> dict:
    rejected = read_store_tables(spark, store_folder, "rejected_records")[
        "rejected_records"
    ]
    return {
        (r["file_name"], r["line_no"]): tuple(r[name] for name in columns)
        for r in rejected
    }


def test_validation_applies_with_reordered_skipped_and_computed_fields(
    spark, tmp_path, store_folder
):
    publishers = [
        "Sur,\\N,Ed.,1",
        "SUR,x,ed.,2",
        "Norte,,Ed.,1",
        "n" * 147 + ",,Ed.,3",
        "E,,\\N,4",
    ]
    orders = [
        "10.005,2025-09-18,7",
        "x,2025-09-18,8",
        "1,2025-09-18,9,extra",
        "\\N,2025-09-18,10",
    ]
    files = {"publishers.csv": publishers, "sales_orders.csv": orders}
    contents = {
        name: "\r\n".join(["header", *records]) for name, records in files.items()
    }
    field_lists = {
        "publishers": {
            "fields": ["name", "-", "@prefix", "@number:int"],
            "formulas": {
                "name": "prefix || ' ' || name",
                "publisher_id": "number + 100",
            },
        },
        "sales_orders": {
            "fields": ["@net:money", "order_date", "order_id"],
            "formulas": {
                "customer_id": "1",
                "total": "net * 1.5",
                "status": "'Pendiente '",
            },
        },
    }
    options = ["--out-folder", store_folder, "--field-lists", json.dumps(field_lists)]
    main(["csv_load_field_lists", write_files(tmp_path / "in", contents), *options])

    assert read_store_tables(spark, store_folder, "publishers", "sales_orders") == {
        "publishers": [make_row("publishers", 101, "Ed. Sur")],
        "sales_orders": [order(7, total=Decimal("15.02"))],
    }
    assert read_quarantined_rows(spark, store_folder, "rule", "column_name") == {
        ("publishers.csv", 3): ("unique", "name"),
        ("publishers.csv", 4): ("key", None),
        ("publishers.csv", 5): ("type", "name"),
        ("publishers.csv", 6): ("required", "name"),
        ("sales_orders.csv", 3): ("type", "net"),
        ("sales_orders.csv", 4): ("shape", None),
        ("sales_orders.csv", 5): ("required", "total"),
    }


@pytest.mark.parametrize(
    "lists",
    [
        {"magazines": FieldList(["title"])},
        {"books": FieldList(["book_id", "isbn"])},
        {"books": FieldList(["book_id", "book_id"])},
        {"books": FieldList(["book_id", "@title"])},
        {"books": FieldList(["book_id"], {"isbn": "1"})},
        {"books": FieldList(["book_id"], {"title": "upper(name)"})},
        {"books": FieldList(["book_id"], {"title": "1 +"})},
    ],
)
def test_invalid_field_list_is_rejected_before_reading(spark, store_folder, lists):
    with pytest.raises(BatchRejectedError):
        imports.csv_load_field_lists(
            spark, f"{store_folder}-absent", store_folder, lists
        )
    assert not Path(store_folder).exists()


def test_multiline_fields_are_preserved_across_file_splits_and_slices(
    spark, settings, small_slices, tmp_path
):
    settings(
        {"spark.sql.files.maxPartitionBytes": 900, "spark.sql.files.openCostInBytes": 1}
    )
    rng = random.Random(1)
    tokens = ["\n", "\n", "\r\n", '"', '"', ",", "calle", "ñ"]
    branches = [
        (key, *("".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(2)))
        for key in range(300)
    ]
    contents = {}
    for index, quoting in enumerate((csv.QUOTE_MINIMAL, csv.QUOTE_ALL)):
        csv.writer(buffer := io.StringIO(), quoting=quoting).writerows(
            ["h", *branches[index::2]]
        )
        contents[f"branches_{index}.csv"] = buffer.getvalue()
    loaded_df = imports.csv_load_table(
        spark, write_files(tmp_path, contents), "branches", multiline=True
    )
    assert_same_rows(
        rows_of(loaded_df), (make_row("branches", *values) for values in branches)
    )


def test_malformed_records_are_quarantined_whole_and_multiline_is_opt_in(
    spark, tmp_path, store_folder, monkeypatch, caplog
):
    monkeypatch.setattr(multiline, "MAX_LINES", 3)
    too_long = f'3,c,"{"x" * 100}\n{"y" * 100}"'
    contents = {
        "branches_1.csv": f'"header\n1,a,"two\n\nlines"\n2,5" disk,b\n{too_long}\n4,d,e\n',
        "branches_2.csv": 'header\n5,e,"never closed\n6,f,g\n7,h,i\n8,j,k\n',
        "branches_3.csv": "header\n9,l,m",
    }
    folder = write_files(tmp_path / "in", contents)
    loaded_df = imports.csv_load_table(
        spark, folder, "branches", store_folder, multiline=True
    )
    assert collect_as_dict(loaded_df, "branch_id", "address") == {
        1: "two\n\nlines",
        4: "e",
        9: "m",
    }
    assert read_quarantined_rows(spark, store_folder, "rule", "content") == {
        ("branches_1.csv", 5): ("shape", '2,5" disk,b'),
        ("branches_1.csv", 6): ("type", too_long),
        ("branches_2.csv", 2): ("open_quote", '5,e,"never closed\n6,f,g\n7,h,i'),
        ("branches_2.csv", 5): ("open_quote", "8,j,k"),
    }
    assert "end inside a quote: 1, first branches_2.csv" in caplog.text
    single_line_df = imports.csv_load_table(spark, folder, "branches")
    assert set(collect_as_dict(single_line_df, "branch_id", "name")) == {4, 6, 7, 8, 9}
