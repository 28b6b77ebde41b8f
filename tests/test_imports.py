"""Tests for CSV ingestion. All names, passwords and malformed records are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pytest

from retailflow.cli import main
from retailflow.errors import BatchRejectedError
from retailflow.operators.records import (
    CORE_TARGETS,
    TARGETS,
    validate_records,
    get_valid_rows,
)
from retailflow.plans import audits, imports
from retailflow.sources.delivery import read_delivery, write_csv_folder
from retailflow.sources.store import Store
from tests.shops import (
    assert_same_rows,
    collect_as_dict,
    run_sql_definition,
    make_import_lines,
    read_input_tables,
    make_row,
    rows_of,
    read_store_tables,
    write_files,
)

BOOK_RECORDS = {
    '1,"Sí, ""claro""",1999,15999.9,7,3\r': (
        1,
        'Sí, "claro"',
        1999,
        Decimal("15999.90"),
        7,
        3,
    ),
    "002, padded ,0,-0.005": (2, " padded ", 0, Decimal("-0.01"), 0, None),
    '3,,"\\N"': (3, "", None, Decimal(0), 0, None),
    "4," + "𝒜" * 200: (4, "𝒜" * 200, None, Decimal(0), 0, None),
    "2,again": ("key", None),
    "5," + "x" * 201: ("type", "title"),
    "5,t,1900,x": ("type", "publication_year"),
    "5,t,2000,100000000.00": ("type", "price"),
    "5,t,2000,": ("type", "price"),
    "5,t,2000,1,\\N": ("required", "stock"),
    "5": ("required", "title"),
    '5,"open': ("shape", None),
    "5,t,2000,1,1,1,": ("shape", None),
    '5,"' + 'a""' * 50_000 + '"': ("type", "title"),
}


def test_each_record_is_loaded_or_rejected_with_first_failed_rule(spark, make_shop):
    validated_df = validate_records(
        read_delivery(
            spark, make_shop(import_lines=make_import_lines(books=BOOK_RECORDS))
        )
    )
    actual = {
        r["content"]: (r["rule"], r["column_name"])
        for r in rows_of(validated_df)
        if r["rule"]
    }
    for valid_row in rows_of(get_valid_rows(validated_df, "books", "content")):
        content = valid_row.pop("content")
        actual[content] = tuple(valid_row.values())
    assert actual == BOOK_RECORDS


@pytest.fixture
def csv_folder(tmp_path) -> str:
    return write_files(
        tmp_path / "books" / "día 1+2",
        {
            "customers.csv": "\ufeffheader\r\n1,Inés,Peña,ines@shop.example\r\n",
            "books.csv": "header\n1,Uno,1963,15999.9,10\n4,Cuatro,1970,14000.0,8",
            "sales_orders_1.csv": "header\r\n1,1,2025-09-05,ENVIADO,123\r\n2,9,2025-09-05\r\n",
            "order_lines/a+b ñ.csv": "header\r\n1,1,1,1,15999.9\r\n\r\n2,1,4,dos,1\r\n",
            "order_lines/b.csv": "header\r\n2,1,4,2,14000.0\r\n1,1,1,5,1\r\n",
            "payments.csv": "header\r\n1,1,2025-09-05,33999.9,tarjeta\r\n",
            "notes.txt": "not\na delivery",
        },
    )


def test_full_reload_from_csv_files(spark, csv_folder, store_folder):
    imports.csv_full_reload(spark, csv_folder, store_folder)
    report_df = imports.csv_full_reload(spark, csv_folder, store_folder)
    metrics = {row.pop("table_name"): tuple(row.values()) for row in rows_of(report_df)}
    assert metrics["sales_orders"] == (2, 2, 0, 1, Decimal("43999.90"))
    assert metrics["books"] == (2, 2, 0, 0, 18)
    assert metrics["authors"] == (0, 0, 0, 0, 0)

    balances = collect_as_dict(
        audits.reconcile_payments(spark, store_folder), "order_id", "balance"
    )
    assert balances == {1: 10000, 2: 0}
    tables = read_store_tables(
        spark, store_folder, "rejected_records", "stock_movements"
    )
    rejections = {
        (r["file_name"], r["line_no"], r["rule"]) for r in tables["rejected_records"]
    }
    assert rejections == {
        ("order_lines/a+b ñ.csv", 4, "type"),
        ("order_lines/b.csv", 3, "key"),
    }
    assert not tables["stock_movements"]


def test_line_numbers_are_consecutive_across_file_splits(spark, settings, tmp_path):
    settings(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    lines_by_file = {
        name: [f"{name} {'x' * (n % 37)} {n}" for n in range(150)]
        for name in ("A.csv", "B.csv")
    }
    folder = write_files(
        tmp_path,
        {name: "\n".join(lines) + "\n" for name, lines in lines_by_file.items()},
    )

    lines = rows_of(
        read_delivery(spark, folder, {"A.csv": "books", "B*": "authors"}).orderBy(
            "line_seq"
        )
    )
    assert [line["content"] for line in lines] == lines_by_file[
        "A.csv"
    ] + lines_by_file["B.csv"]
    assert [line["line_no"] for line in lines] == [*range(1, 151)] * 2
    assert [line["table_name"] for line in lines] == ["books"] * 150 + ["authors"] * 150


def test_csv_round_trip_preserves_line_order(
    spark, awkward_shop, small_slices, tmp_path
):
    def get_ordered_records(lines: list[dict]) -> list[tuple]:
        data_lines = [
            line
            for line in lines
            if line["line_no"] != 1 and line["table_name"] in TARGETS
        ]
        data_lines.sort(key=lambda line: (line["table_name"], line["line_seq"]))
        return [(line["table_name"], line["content"]) for line in data_lines]

    write_csv_folder(read_delivery(spark, awkward_shop), str(tmp_path / "out"))
    read_back = rows_of(read_delivery(spark, str(tmp_path / "out")))
    assert len({line["file_name"] for line in read_back}) > len(TARGETS)
    assert get_ordered_records(read_back) == get_ordered_records(
        read_input_tables(awkward_shop)["import_lines"]
    )


def test_back_office_load_enforces_foreign_keys_and_redacts_passwords(
    spark, make_shop, store_folder
):
    lines = make_import_lines(
        sales_orders=["1,1,2025-01-01"],
        shipments=[
            "1,1,Calle 1",
            "2,5,Calle 2,2025-01-03,enviado",
            "3,1,Calle 3,1000-01-01,ENVIADO ",
        ],
        app_users=[
            "1,ana,made-up-1,Admin",
            "2,ÁNA,made-up-2,admin",
            "3,eva,made-up-3,root",
        ],
    )
    imports.csv_load_back_office(spark, make_shop(import_lines=lines), store_folder)

    tables = read_store_tables(
        spark, store_folder, "shipments", "app_users", "rejected_records"
    )
    assert sorted(tables["shipments"], key=str) == [
        make_row("shipments", 1, 1, "Calle 1", None, "preparando"),
        make_row("shipments", 3, 1, "Calle 3", date(1000, 1, 1), "enviado"),
    ]
    assert tables["app_users"] == [
        make_row("app_users", 1, "ana", "made-up-1", "admin")
    ]
    failed_rules = {
        (record["rule"], record["column_name"]) for record in tables["rejected_records"]
    }
    assert failed_rules == {
        ("reference", "order_id"),
        ("unique", "username"),
        ("enum", "role"),
    }
    assert "made-up" not in str(tables["rejected_records"])
    assert {
        path.name for path in Path(store_folder).glob("rejected_records/*/table_name=*")
    } == {
        "table_name=shipments",
        "table_name=app_users",
    }


def test_load_preserves_other_tables_and_their_quarantined_records(
    spark, make_shop, store_folder
):
    folder = make_shop(
        import_lines=make_import_lines(
            books=["1,Uno", "x"], customers=["1,A,B,a@b.example", "y"]
        )
    )
    for load in (
        imports.csv_load_books,
        imports.csv_load_customers,
        imports.csv_load_books,
    ):
        load(spark, folder, store_folder)
    store = Store.open(spark, store_folder)
    assert store.read("books").count() == store.read("customers").count() == 1
    assert sorted(
        record["content"] for record in rows_of(store.read("rejected_records"))
    ) == [
        "x",
        "y",
    ]


def test_reload_quarantines_records_with_their_source_positions(
    spark, awkward_shop, small_slices, store_folder
):
    expected_rejections = run_sql_definition(awkward_shop, "csv_quarantine")
    for _ in range(2):
        imports.csv_full_reload(spark, awkward_shop, store_folder)
        assert_same_rows(
            rows_of(
                Store.open(spark, store_folder).read("rejected_records").drop("content")
            ),
            [
                record
                for record in expected_rejections
                if record["table_name"] in CORE_TARGETS
            ],
        )


@pytest.mark.parametrize("beside", [{}, {"authors.csv": "header\n1,Ana,Luz"}])
def test_misnamed_file_does_not_truncate_tables(spark, tmp_path, store_folder, beside):
    folder = write_files(tmp_path / "in", {"Books.csv": "header\n1,Uno", **beside})
    with pytest.raises(BatchRejectedError, match="books.*first Books.csv"):
        imports.csv_full_reload(spark, folder, store_folder)
    assert Store.open(spark, store_folder).version == 0


def test_bound_file_load_uses_only_explicit_bindings(spark, tmp_path, store_folder):
    folder = write_files(
        tmp_path / "in",
        {
            "books.csv": "header\n1,Ana,Luz,ana@shop.example\n\n2,Eva\n",
            "libros_1.txt": "header\n1,Uno\n",
            "librosx1.txt": "header\n2,Dos\n",
        },
    )
    unbound_report_df = imports.csv_load_bound_files(spark, folder, store_folder)
    assert [row.bound for row in unbound_report_df.collect()] == [False] * 3
    assert Store.open(spark, store_folder).version == 0

    start_time = datetime.now(timezone.utc)
    options = ["--out-folder", store_folder, "--bindings", "libros_*=books"]
    main(["csv_load_bound_files", folder, *options])
    report_df = imports.csv_load_bound_files(
        spark, folder, store_folder, None, {"b*": "customers"}
    )
    assert [tuple(row) for row in report_df.orderBy("file_name").collect()] == [
        ("customers", "books.csv", True, 4, 2, 1, 1, 4),
        (None, "libros_1.txt", False, 2, None, None, None, None),
        (None, "librosx1.txt", False, 2, None, None, None, None),
    ]
    tables = read_store_tables(spark, store_folder, "books", "customers")
    assert [row["title"] for row in tables["books"]] == ["Uno"]
    assert tables["customers"][0]["created_at"] >= start_time
