"""Helpers for writing small shop datasets as Parquet and collecting results as Python rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from retailflow.definitions import render_sql
from retailflow.schema import FEED_TABLES, TABLES, TRADE_TABLES
from retailflow.session import map_concurrently
from retailflow.sources.tables import read_tables

INPUT_TABLES = (*TRADE_TABLES, "partners", "book_authors", "shipments", *FEED_TABLES)
DAY = date(2025, 9, 18)
NOW = datetime(2025, 10, 1, 23, 30, tzinfo=timezone.utc)
PERSON_FIELDS = ("first_name", "last_name", "email", "phone", "address")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}
_PERSON_TYPE = pa.struct([(name, pa.string()) for name in PERSON_FIELDS])


def write_rows(path: Path | str, table_name: str, rows: Iterable[dict]) -> None:
    fields = TABLES[table_name].fields
    schema = pa.schema(
        [(f.name, _ARROW_TYPES.get(f.type, _PERSON_TYPE)) for f in fields]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_input_tables(folder: Path, **tables: Iterable[dict] | None) -> str:
    """Write the given tables, defaulting other input tables to empty. Skip any passed as None."""
    for name, rows in {**dict.fromkeys(INPUT_TABLES, ()), **tables}.items():
        if rows is not None:
            write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_files(folder: Path, contents: dict[str, str]) -> str:
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def read_input_tables(folder: Path | str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in INPUT_TABLES
    }


def rows_of(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def read_store_tables(
    spark: SparkSession, folder: str, *names: str
) -> dict[str, list[dict]]:
    """Collect the rows of the named tables from the latest version of a store."""
    return dict(
        zip(names, map_concurrently(spark, rows_of, read_tables(spark, folder, *names)))
    )


def collect_as_dict(frame: DataFrame, key_column: str, value_column: str) -> dict:
    return {row[key_column]: row[value_column] for row in rows_of(frame)}


def run_duckdb(folder: Path | str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for name in INPUT_TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(query).to_arrow_table()


def run_sql_definition(folder: Path | str, job_name: str) -> list[dict]:
    """Run a job's SQL definition in DuckDB and return the expected rows."""
    return run_duckdb(folder, render_sql(job_name)).to_pylist()


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that the rows match, ignoring order but counting duplicates."""

    def normalize(value):
        if isinstance(value, dict):
            return tuple(value.items())
        if isinstance(value, list):
            return tuple(value)
        return round(value, 9) if isinstance(value, float) else value

    def count_rows(rows: Iterable[dict]) -> Counter:
        return Counter(
            tuple((name, normalize(row[name])) for name in sorted(row)) for row in rows
        )

    actual_counts = count_rows(actual)
    expected_counts = count_rows(expected)
    extra = sorted(actual_counts - expected_counts, key=str)
    missing = sorted(expected_counts - actual_counts, key=str)
    assert not extra and not missing, f"extra: {extra[:3]}\nmissing: {missing[:3]}"


def make_row(table_name: str, *values) -> dict:
    """Build a table row from values given in column order."""
    return dict(zip(TABLES[table_name].columns, values))


# All names, emails and other personal details in the tests are synthetic.
def customer(customer_id: int, **values) -> dict:
    email = f"reader{customer_id}@shop.example"
    return (
        make_row("customers", customer_id, "Ana", "Luz", email, None, None, NOW, None)
        | values
    )


def make_book(book_id: int, stock: int = 10, **values) -> dict:
    return (
        make_row(
            "books", book_id, f"Book {book_id}", 2000, Decimal(10), stock, None, None
        )
        | values
    )


def order(order_id: int, customer_id: int = 1, total=0, day: date = DAY) -> dict:
    return make_row(
        "sales_orders", order_id, customer_id, day, "pendiente", Decimal(total)
    )


def make_order_line(
    line_id: int, order_id: int, book_id: int, quantity: int = 1, price=10
) -> dict:
    return make_row("order_lines", line_id, order_id, book_id, quantity, Decimal(price))


def make_payment(payment_id: int, order_id: int, amount, day: date = DAY) -> dict:
    return make_row("payments", payment_id, order_id, day, Decimal(amount), "tarjeta")


def make_request(seq: int, kind: str, **arguments) -> dict:
    timestamp = NOW + timedelta(minutes=seq % 100)
    null_row = dict.fromkeys(TABLES["shop_requests"].columns)
    return (
        null_row
        | make_row("shop_requests", seq, kind, timestamp, timestamp)
        | arguments
    )


def make_line_change(
    seq: int,
    op: str,
    line_id: int,
    header_id: int,
    book_id: int,
    old=None,
    new=None,
    **values,
) -> dict:
    """Build an order line change event, where `old` and `new` are (quantity, price) pairs."""
    images = [
        value
        for image in (old, new)
        for value in ((image[0], Decimal(image[1])) if image else (None, None))
    ]
    metadata = (seq, "sale", op, line_id, header_id, book_id)
    return make_row("line_changes", *metadata, *images, NOW, NOW) | values


def make_import_lines(**records: Iterable[str]) -> list[dict]:
    """Build `import_lines` rows for one file per target table, each starting with a header."""
    lines = [
        (target, f"{target}.csv", line_no, content)
        for target, contents in records.items()
        for line_no, content in enumerate(["header", *contents], start=1)
    ]
    return [
        make_row("import_lines", line_seq, *values)
        for line_seq, values in enumerate(lines, 1)
    ]
