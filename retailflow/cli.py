"""Command-line interface: `python -m retailflow <job> <folder> [options]`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from retailflow.jobs import JOBS
from retailflow.operators.field_lists import FieldList
from retailflow.plans.catalog import run_sql
from retailflow.plans.imports import csv_load_table
from retailflow.plans.inserts import insert_parquet
from retailflow.plans.layouts import answer_order_lookups, refresh_layout
from retailflow.plans.search import find
from retailflow.session import build_session
from retailflow.sources.store import Store
from retailflow.streaming.feeds import give_up_waiting


def compact(spark: SparkSession, folder: str) -> None:
    """Compact each table in a store into a single sorted directory to speed up reads."""
    Store.open(spark, folder).compact()


COMMANDS: dict[str, Callable[..., DataFrame | None]] = {
    **JOBS,
    "sql": run_sql,
    "find": find,
    "insert": insert_parquet,
    "csv_load_table": csv_load_table,
    "answer_order_lookups": answer_order_lookups,
    "refresh_layout": refresh_layout,
    "compact": compact,
    "give_up_waiting": give_up_waiting,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show the first rows of its result or write it in full as Parquet."""
    options = vars(_build_parser().parse_args(argv))
    command, output_path, num_rows = (
        options.pop(name) for name in ("command", "output", "show")
    )
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("retailflow").setLevel(logging.INFO)
    result = COMMANDS[command](
        SparkSession.getActiveSession() or build_session(), **options
    )
    if result is not None and output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="retailflow")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    return parser


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a positional argument if required, otherwise an option, typed by its annotation."""
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    converters = {
        "int": int,
        "float": float,
        "date": date.fromisoformat,
        "datetime": _parse_timestamp,
        "Bindings": _parse_bindings,
        "FieldLists": _parse_field_lists,
    }
    converter = converters.get(parameter.annotation.removesuffix(" | None"), str)
    if default is parameter.empty:
        is_list = parameter.annotation.startswith("list")
        subparser.add_argument(
            parameter.name, type=converter, nargs="+" if is_list else None
        )
    elif parameter.annotation == "bool":
        subparser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        subparser.add_argument(
            flag, type=converter, default=default, help="default: %(default)s"
        )


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _parse_bindings(text: str) -> dict[str, str]:
    """Parse file-to-table mappings such as `libros*.csv=books,clientes.txt=customers`."""
    return dict(pair.rsplit("=", 1) for pair in text.split(","))


def _parse_field_lists(text: str) -> dict[str, FieldList]:
    """Parse JSON into a `FieldList` per target table.

    Example: `{"books": {"fields": ["book_id", "@name"], "formulas": {"title": "name"}}}`.
    """
    return {target: FieldList(**spec) for target, spec in json.loads(text).items()}
