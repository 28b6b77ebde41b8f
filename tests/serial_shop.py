"""Sequential reference model that applies the request log one request at a time to verify jobs."""

from __future__ import annotations

import copy
import unicodedata

from retailflow.schema import ORDER_STATUSES, PAYMENT_METHODS, TABLES, TRADE_TABLES
from tests.shops import make_row

_MAX_FIELD_LENGTHS = {
    "first_name": 100,
    "last_name": 100,
    "email": 150,
    "phone": 20,
    "address": 200,
}


class RequestRejectedError(Exception):
    pass


def require(condition, reason: str) -> None:
    if not condition:
        raise RequestRejectedError(reason)


def normalize_text(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text.rstrip(" ").lower())
    return "".join(
        character for character in decomposed if not unicodedata.combining(character)
    )


def find_missing_dependency_seqs(
    received: list[dict], rejected: list[dict]
) -> set[int]:
    """Return the seqs of requests rejected only because an earlier dependency has not arrived."""
    by_seq = {req["seq"]: req for req in received}
    unknown_order = (
        by_seq[req["seq"]] for req in rejected if req["outcome"] == "unknown_order"
    )
    linked = (req for req in unknown_order if req["order_id"] is None)
    return {req["seq"] for req in linked if req["seq"] > req["order_seq"] not in by_seq}


class SerialShop:
    """With `linked`, any request may reference its order or customer by an earlier request's seq."""

    def __init__(self, tables: dict[str, list[dict]], linked: bool = False):
        self.linked = linked
        self.credited = {row["book_id"] for row in tables.get("book_authors", [])}
        self.tables = {
            name: {
                row[TABLES[name].id_column]: row
                for row in copy.deepcopy(tables.get(name, []))
            }
            for name in (*TRADE_TABLES, "stock_movements")
        }
        self.last_ids = {
            name: max(rows, default=0) for name, rows in self.tables.items()
        }
        self.stored_ids = {name: set(rows) for name, rows in self.tables.items()}
        self.links: dict[str, dict[int, int]] = {"sales_orders": {}, "customers": {}}
        deduplicated = {request["seq"]: request for request in tables["shop_requests"]}
        self.results = [self.apply(deduplicated[seq]) for seq in sorted(deduplicated)]

    def apply(self, request: dict) -> dict:
        result = dict.fromkeys(["order_id", "line_id", "payment_id", "customer_id"])
        result |= {
            "seq": request["seq"],
            "kind": request["kind"],
            "outcome": "accepted",
        }
        try:
            require(hasattr(self, f"on_{request['kind']}"), "unknown_kind")
            return result | (getattr(self, f"on_{request['kind']}")(request) or {})
        except RequestRejectedError as error:
            return result | {"outcome": str(error)}

    def insert(self, table: str, *values) -> dict:
        self.last_ids[table] += 1
        self.tables[table][self.last_ids[table]] = make_row(
            table, self.last_ids[table], *values
        )
        return self.tables[table][self.last_ids[table]]

    def naming(self, table: str, column: str, key: int) -> list[dict]:
        return [
            row for _, row in sorted(self.tables[table].items()) if row[column] == key
        ]

    def stored(self, table: str, key: int, reason: str) -> dict:
        require(key in self.stored_ids[table] and key in self.tables[table], reason)
        return self.tables[table][key]

    def needs(self, request: dict, *fields: str) -> None:
        require(all(request[field] is not None for field in fields), "missing_value")

    def listed(self, request: dict, name: str, allowed_values: tuple[str, ...]) -> str:
        self.needs(request, name)
        require(normalize_text(request[name]) in allowed_values, f"invalid_{name}")
        return normalize_text(request[name])

    def named(
        self, request: dict, table: str, reason: str, allow_link: bool = False
    ) -> dict:
        id_column = TABLES[table].id_column
        if request[id_column] is not None:
            return self.stored(table, request[id_column], reason)
        linked_seq = request.get(id_column.replace("_id", "_seq"))
        require(linked_seq is not None and (allow_link or self.linked), "missing_value")
        require(self.links[table].get(linked_seq) in self.tables[table], reason)
        return self.tables[table][self.links[table][linked_seq]]

    def order_of(self, request: dict) -> dict:
        return self.named(
            request, "sales_orders", "unknown_order", request["kind"] != "pay_remainder"
        )

    def after_line_change(
        self, request: dict, line: dict, kind: str | None, units: int
    ) -> dict:
        if order := self.tables["sales_orders"].get(line["order_id"]):
            lines = self.naming("order_lines", "order_id", line["order_id"])
            order["total"] = sum(row["quantity"] * row["unit_price"] for row in lines)
        if kind:
            origin = (request["requested_at"], "shop_requests", request["seq"])
            self.insert("stock_movements", line["book_id"], kind, units, *origin)
            if book := self.tables["books"].get(line["book_id"]):
                book["stock"] += units if kind == "entrada" else -units
        return {"order_id": line["order_id"], "line_id": line["line_id"]}

    def add_line(self, request: dict, order: dict) -> dict:
        values = [request[name] for name in ("book_id", "quantity", "unit_price")]
        line = self.insert("order_lines", order["order_id"], *values)
        return self.after_line_change(request, line, "salida", line["quantity"])

    def pay(self, request: dict, order: dict, amount, method: str) -> dict:
        payment_date = request["requested_at"].date()
        payment = self.insert(
            "payments", order["order_id"], payment_date, amount, method
        )
        return {"order_id": order["order_id"], "payment_id": payment["payment_id"]}

    def line_at(self, request: dict, index: int) -> dict:
        has_id = request["order_id"] is not None
        order = request if has_id else self.named(request, "sales_orders", "no_line")
        lines = self.naming("order_lines", "order_id", order["order_id"])
        require(lines, "no_line")
        return lines[index]

    def email_holder(self, request: dict) -> dict | None:
        self.needs(request, "person")
        person = request["person"]
        self.needs(person, "first_name", "last_name", "email")
        require(
            all(
                len(person[name] or "") <= limit
                for name, limit in _MAX_FIELD_LENGTHS.items()
            ),
            "too_long",
        )
        customers = [row for _, row in sorted(self.tables["customers"].items())]
        email = normalize_text(person["email"])
        return next(
            (row for row in customers if normalize_text(row["email"]) == email), None
        )

    def book_mentions(self, book_id: int) -> list[dict]:
        child_tables = ("order_lines", "purchase_lines", "stock_movements")
        return [
            row
            for table in child_tables
            for row in self.naming(table, "book_id", book_id)
        ]

    def on_create_order(self, request):
        self.needs(request, "order_date", "book_id", "quantity", "unit_price")
        customer_id = self.named(request, "customers", "unknown_customer")[
            "customer_id"
        ]
        require(request["book_id"] in self.tables["books"], "unknown_book")
        order = self.insert(
            "sales_orders", customer_id, request["order_date"], "pendiente", 0
        )
        self.links["sales_orders"][request["seq"]] = order["order_id"]
        return self.add_line(request, order)

    def on_add_line(self, request):
        self.needs(request, "book_id", "quantity", "unit_price")
        order = self.order_of(request)
        require(request["book_id"] in self.tables["books"], "unknown_book")
        return self.add_line(request, order)

    def on_register_payment(self, request):
        method = self.listed(request, "method", PAYMENT_METHODS)
        self.needs(request, "amount")
        return self.pay(request, self.order_of(request), request["amount"], method)

    def on_pay_remainder(self, request):
        method = self.listed(request, "method", PAYMENT_METHODS)
        self.needs(request, "amount")
        order = self.order_of(request)
        require(abs(order["total"] - request["amount"]) < 10**8, "out_of_range")
        return self.pay(request, order, order["total"] - request["amount"], method)

    def on_set_status(self, request):
        status = self.listed(request, "status", ORDER_STATUSES)
        order = self.order_of(request)
        order["status"] = status
        return {"order_id": order["order_id"]}

    def on_update_line(self, request):
        self.needs(request, "quantity", "unit_price")
        line = self.line_at(request, 0)
        delta = request["quantity"] - line["quantity"]
        line |= {"quantity": request["quantity"], "unit_price": request["unit_price"]}
        kind = "salida" if delta > 0 else "entrada" if delta < 0 else None
        return self.after_line_change(request, line, kind, abs(delta))

    def on_delete_line(self, request, index=0):
        line = self.tables["order_lines"].pop(self.line_at(request, index)["line_id"])
        return self.after_line_change(request, line, "entrada", line["quantity"])

    def on_delete_last_line(self, request):
        return self.on_delete_line(request, -1)

    def on_add_customer(self, request):
        require(self.email_holder(request) is None, "duplicate_email")
        values = [request["person"][name] for name in _MAX_FIELD_LENGTHS]
        inserted = self.insert("customers", *values, request["requested_at"], None)
        self.links["customers"][request["seq"]] = inserted["customer_id"]
        return {"customer_id": inserted["customer_id"]}

    def on_save_customer(self, request):
        existing = self.email_holder(request)
        if existing is None:
            return self.on_add_customer(request)
        updates = {
            name: request["person"][name]
            for name in _MAX_FIELD_LENGTHS
            if name != "email"
        }
        if existing != existing | updates:
            existing |= updates | {"updated_at": request["requested_at"]}
        self.links["customers"][request["seq"]] = existing["customer_id"]
        return {"customer_id": existing["customer_id"]}

    def on_delete_order(self, request):
        order_id = self.named(request, "sales_orders", "unknown")["order_id"]
        for table in ("sales_orders", "order_lines", "payments"):
            for row in self.naming(table, "order_id", order_id):
                del self.tables[table][row[TABLES[table].id_column]]

    def on_delete_customer(self, request):
        customer_id = self.named(request, "customers", "unknown")["customer_id"]
        require(not self.naming("sales_orders", "customer_id", customer_id), "blocked")
        del self.tables["customers"][customer_id]

    def on_delete_publisher(self, request):
        self.needs(request, "publisher_id")
        self.stored("publishers", request["publisher_id"], "unknown")
        del self.tables["publishers"][request["publisher_id"]]
        for book in self.naming("books", "publisher_id", request["publisher_id"]):
            book["publisher_id"] = None

    def on_delete_book(self, request):
        self.needs(request, "book_id")
        require(request["book_id"] in self.tables["books"], "unknown")
        require(not self.book_mentions(request["book_id"]), "blocked")
        del self.tables["books"][request["book_id"]]
        self.credited.discard(request["book_id"])

    def on_rekey_book(self, request):
        self.needs(request, "book_id", "new_book_id")
        books = self.tables["books"]
        old_id = request["book_id"]
        new_id = request["new_book_id"]
        require(old_id in books, "unknown_book")
        require(
            not (
                new_id in books or new_id in self.credited or self.book_mentions(new_id)
            ),
            "id_in_use",
        )
        self.credited.discard(old_id)
        books[new_id] = books.pop(old_id)
        for row in [books[new_id], *self.book_mentions(old_id)]:
            row["book_id"] = new_id
