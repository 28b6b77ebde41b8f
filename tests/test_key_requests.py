"""Batch deletes and rekeys on every parent table match a serial reference implementation."""

from __future__ import annotations

import pytest

from retailflow.plans.key_requests import delete_parent_rows, rekey_parent_rows
from retailflow.schema import PARENT_TABLES, TABLES
from tests.overlap import started_together
from tests.shops import (
    assert_same_rows,
    read_input_tables,
    make_row,
    rows_of,
    read_store_tables,
)

# Parent table -> {child table: result column that counts the child's rows on delete}.
CHILD_TABLES_BY_PARENT = {
    "publishers": {"books": "cleared_rows"},
    "categories": {"books": "blocking_rows"},
    "suppliers": {"purchases": "blocking_rows"},
    "authors": {"book_authors": "removed_rows"},
    "books": {
        "book_authors": "removed_rows",
        "order_lines": "blocking_rows",
        "purchase_lines": "blocking_rows",
    },
    "customers": {"sales_orders": "blocking_rows"},
    "sales_orders": {
        "order_lines": "removed_rows",
        "payments": "removed_rows",
        "shipments": "blocking_rows",
    },
    "purchases": {"purchase_lines": "blocking_rows"},
}
WRITTEN_TABLES = sorted(
    {
        *CHILD_TABLES_BY_PARENT,
        *(child for children in CHILD_TABLES_BY_PARENT.values() for child in children),
    }
)
JOBS = {"delete": delete_parent_rows, "rekey": rekey_parent_rows}
CASES = [f"{kind} {shop}" for kind in JOBS for shop in ("sample", "awkward", "empty")]


class SerialKeyProcessor:
    def __init__(self, folder: str, kind: str):
        self.tables = read_input_tables(folder)
        self.originals = {}
        for table_name, columns in [
            ("suppliers", ("name", "contact")),
            ("authors", ("first_name", "name")),
        ]:
            self.tables[table_name] = [
                make_row(table_name, partner["partner_id"], *map(partner.get, columns))
                for partner in self.tables["partners"]
                if partner["kind"] + "s" == table_name
            ]
        requests_by_seq = {
            request["seq"]: request for request in self.tables["linked_requests"]
        }
        self.results = [
            self.apply(request)
            for _, request in sorted(requests_by_seq.items())
            if request["kind"] == kind and request["table_name"] in PARENT_TABLES
        ]

    def apply(self, request: dict) -> dict:
        table_name = request["table_name"]
        id_column = TABLES[table_name].id_column
        base_result = {
            "seq": request["seq"],
            "table_name": table_name,
            "row_id": request[id_column],
        }
        return base_result | getattr(self, request["kind"])(
            table_name, id_column, request[id_column], request[f"new_{id_column}"]
        )

    def naming(self, table_name: str, id_column: str, row_id: int) -> list[dict]:
        return [row for row in self.tables[table_name] if row[id_column] == row_id]

    def delete(self, table_name: str, id_column: str, row_id: int | None, _) -> dict:
        zero_counts = dict.fromkeys(
            ["blocking_rows", "removed_rows", "cleared_rows"], 0
        )
        if not self.naming(table_name, id_column, row_id):
            return zero_counts | {
                "outcome": "missing_value" if row_id is None else "unknown"
            }
        counts = dict(zero_counts)
        for child, count_column in CHILD_TABLES_BY_PARENT[table_name].items():
            counts[count_column] += len(self.naming(child, id_column, row_id))
        if counts["blocking_rows"]:
            return zero_counts | {
                "outcome": "blocked",
                "blocking_rows": counts["blocking_rows"],
            }
        for table, count_column in [
            (table_name, "removed_rows"),
            *CHILD_TABLES_BY_PARENT[table_name].items(),
        ]:
            for row in self.naming(table, id_column, row_id):
                if count_column == "cleared_rows":
                    row[id_column] = None
                else:
                    self.tables[table].remove(row)
        return counts | {"outcome": "deleted"}

    def rekey(
        self, table_name: str, id_column: str, old_id: int | None, new_id: int | None
    ) -> dict:
        result = {"new_id": new_id, "original_id": None, "children_changed": None}
        rejection_conditions = {
            "missing_value": old_id is None or new_id is None,
            "unknown": not self.naming(table_name, id_column, old_id),
            "unchanged": old_id == new_id,
            "id_in_use": self.naming(table_name, id_column, new_id),
        }
        for outcome, applies in rejection_conditions.items():
            if applies:
                return result | {"outcome": outcome}
        child_rows = [
            row
            for child in CHILD_TABLES_BY_PARENT[table_name]
            for row in self.naming(child, id_column, old_id)
        ]
        for row in [*self.naming(table_name, id_column, old_id), *child_rows]:
            row[id_column] = new_id
        original_id = self.originals[table_name, new_id] = self.originals.pop(
            (table_name, old_id), old_id
        )
        result |= {"original_id": original_id, "children_changed": len(child_rows)}
        return result | {"outcome": "changed"}


@pytest.fixture(scope="module")
def shops(data_dir, awkward_shop, empty_shop) -> dict[str, str]:
    return {
        "sample": str(data_dir / "sf0.001"),
        "awkward": awkward_shop,
        "empty": empty_shop,
    }


@pytest.fixture(scope="module")
def applied(request, spark, shops, tmp_path_factory):
    stores_dir = tmp_path_factory.mktemp("stores")

    def run_case(name: str) -> tuple[list[dict], dict[str, list[dict]]]:
        kind, shop = name.split()
        folder = str(stores_dir / kind / shop)
        result = rows_of(JOBS[kind](spark, shops[shop], folder))
        if shop == "awkward":
            assert JOBS[kind](spark, shops[shop], folder).isEmpty()
        return result, read_store_tables(spark, folder, *WRITTEN_TABLES)

    with started_together(request, run_case) as futures:
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_results_and_tables_match_serial_reference(shops, applied, name):
    kind, shop = name.split()
    reference, (result, stored_tables) = (
        SerialKeyProcessor(shops[shop], kind),
        applied[name].result(),
    )
    assert_same_rows(result, reference.results)
    for table, rows in stored_tables.items():
        assert_same_rows(rows, reference.tables[table])


def test_edge_case_dataset_covers_every_outcome(awkward_shop):
    deletes, rekeys = (SerialKeyProcessor(awkward_shop, kind).results for kind in JOBS)
    assert len({result["outcome"] for result in deletes}) == 4
    assert len({result["outcome"] for result in rekeys}) == 5
    blocked, deleted = (
        {
            (result["table_name"], result["row_id"])
            for result in deletes
            if result["outcome"] == outcome
        }
        for outcome in ("blocked", "deleted")
    )
    assert blocked & deleted
    assert any(
        result["original_id"] not in (None, result["row_id"]) for result in rekeys
    )
