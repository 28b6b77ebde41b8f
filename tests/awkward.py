"""Generate a small random shop dataset with a high rate of edge cases and invalid data.

IDs come from narrow ranges that include zero and negatives, so requests often share keys. The data
is skewed: one customer, order and book account for about a third of the rows. All personal details,
passwords and malformed CSV records here are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

from retailflow.operators.records import CSV_FIELDS
from retailflow.operators.requests import REQUIRED_ARGUMENTS, ORDER_KINDS
from retailflow.schema import (
    MONEY,
    ORDER_STATUSES,
    PARENT_TABLES,
    PAYMENT_METHODS,
    SHIPMENT_STATUSES,
    SHOP_TABLES,
    YEAR,
    Field,
)
from tests.shops import NOW, PERSON_FIELDS, make_request, make_row

_EDGE_CASE_STRINGS = {
    "bigint": [
        "007",
        "-0",
        "+1",
        " 1",
        "1.0",
        "٣",
        "9223372036854775807",
        "9223372036854775808",
    ],
    "int": ["-3", "0", "1e3", "2147483648", "x"],
    YEAR: ["0", "1900", "1901", "2155", "2156", "02000", "99999"],
    MONEY: [
        "0.005",
        "-0.005",
        "2.",
        ".5",
        "1,5",
        "99999999.994",
        "99999999.995",
        "1e2",
        "$3",
    ],
    "date": [
        "1000-01-01",
        "0999-12-31",
        "2023-02-29",
        "2024-02-29",
        "2024-1-5",
        "2024-01-05 ",
    ],
}


class _RandomDataGenerator(random.Random):
    def sometimes(self, value, probability: float = 0.9):
        return value if self.random() < probability else None

    def id_up_to(self, max_id: int) -> int:
        return 1 if self.random() < 0.33 else self.randint(-1, max_id)

    def stored_ids(self, upper_bound: int) -> list[int]:
        return [
            key for key in range(-1, upper_bound) if key == 1 or self.random() < 0.85
        ]

    def quantity(self) -> int:
        return self.choice([1, 1, 2, 3, 7, 0, -2])

    def amount(self) -> Decimal:
        return (
            Decimal(self.choice([0, -1250, 1, 999, 1000, self.randint(1, 99_999)]))
            / 100
        )

    def day(self) -> date:
        age_days = self.choice([5, 35, 36, 65, 66, 95, 96, self.randint(0, 700)])
        return date(2025, 10, 5) - timedelta(age_days)

    def spelling(self, text: str) -> str:
        accented = text.replace("a", "á")
        decomposed = text.replace("n", "n\u0303")
        return self.choice(
            [
                text,
                text,
                text,
                text.upper(),
                accented,
                decomposed,
                text + "  ",
                " " + text,
            ]
        )

    def person(self) -> list[str | None]:
        phone = self.choice(["{}", "+({})", "n/a"]).format(self.randint(100, 160))
        address = self.choice(
            [self.spelling(f"calle nueva {self.randint(1, 40)}"), "", "  "]
        )
        email = self.spelling(f"ana{self.randint(1, 40)}@shop.example")
        return [
            self.choice(["Ana", "ana", ""]),
            "Núñez",
            email,
            self.sometimes(phone, 0.4),
            self.sometimes(address, 0.4),
        ]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        """Simulate feed delivery: set arrival times, duplicate some rows and shuffle the result."""
        for row in rows:
            row["received_at"] = NOW + timedelta(hours=self.randint(0, 200))
        rows = rows + self.sample(rows, len(rows) // 10)
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)

    def make_line_items(
        table_name: str, count: int, max_header_id: int, max_book_id: int
    ) -> list[dict]:
        return [
            make_row(
                table_name,
                key,
                rng.id_up_to(max_header_id),
                rng.id_up_to(max_book_id),
                rng.quantity(),
                rng.amount(),
            )
            for key in rng.stored_ids(count)
        ]

    def make_book(key: int) -> dict:
        parent_ids = [rng.sometimes(rng.id_up_to(8)), rng.sometimes(rng.id_up_to(4))]
        return make_row(
            "books",
            key,
            f"本 {key % 9}",
            None,
            rng.amount(),
            rng.randint(-2, 12),
            *parent_ids,
        )

    def make_order(key: int) -> dict:
        status = rng.choice(ORDER_STATUSES)
        return make_row(
            "sales_orders", key, rng.id_up_to(30), rng.day(), status, rng.amount()
        )

    def make_payment(key: int) -> dict:
        method = rng.choice(PAYMENT_METHODS)
        return make_row(
            "payments", key, rng.id_up_to(60), rng.day(), rng.amount(), method
        )

    def make_shipment(key: int) -> dict:
        ship_date = rng.sometimes(rng.day())
        status = rng.spelling(rng.choice(SHIPMENT_STATUSES))
        return make_row(
            "shipments", key, rng.id_up_to(62), "Calle 1", ship_date, status
        )

    return {
        "publishers": [
            make_row("publishers", key, rng.spelling(f"luna {key % 4}"))
            for key in rng.stored_ids(8)
        ],
        "categories": [
            make_row("categories", key, f"Kind {key}") for key in rng.stored_ids(4)
        ],
        "customers": [
            make_row("customers", key, *rng.person(), NOW, None)
            for key in rng.stored_ids(40)
        ],
        "books": [make_book(key) for key in rng.stored_ids(40)],
        "sales_orders": [make_order(key) for key in rng.stored_ids(60)],
        "order_lines": make_line_items("order_lines", 260, 60, 30),
        "payments": [make_payment(key) for key in rng.stored_ids(90)],
        "purchases": [
            make_row("purchases", key, key % 3, rng.day(), rng.amount())
            for key in rng.stored_ids(12)
        ],
        "purchase_lines": make_line_items("purchase_lines", 40, 12, 12),
        "line_changes": rng.with_copies(
            [_random_line_change(rng, seq * 7 - 50) for seq in range(250)]
        ),
        "shop_requests": rng.with_copies(
            [_random_request(rng, seq) for seq in range(-5, 600)]
        ),
        "import_lines": _random_import_lines(rng),
        "partners": [
            make_row(
                "partners",
                key,
                rng.choice(["supplier", "author"] * 3 + ["Author"]),
                f"P{key}",
                "A",
            )
            for key in rng.stored_ids(14)
        ],
        "book_authors": [
            make_row("book_authors", rng.id_up_to(44), rng.id_up_to(15))
            for _ in range(70)
        ],
        "shipments": [make_shipment(key) for key in rng.stored_ids(25)],
        "linked_requests": rng.with_copies(
            [_random_linked_request(rng, seq) for seq in range(590, 1300)]
            + [_random_key_request(rng, seq) for seq in range(1300, 2100)]
        ),
    }


def _random_linked_request(rng: _RandomDataGenerator, seq: int) -> dict:
    """Generate a request that usually references its order and customer by a recent request's seq."""
    lifecycle_kinds = [
        "create_order",
        "create_order",
        "save_customer",
        "delete_order",
        "delete_customer",
    ]
    request = _random_request(rng, seq) | {
        "kind": rng.choice([*REQUIRED_ARGUMENTS, *lifecycle_kinds * 3])
    }
    for id_column, seq_column in (
        ("order_id", "order_seq"),
        ("customer_id", "customer_seq"),
    ):
        request |= {
            id_column: rng.sometimes(request[id_column], 0.25),
            seq_column: seq - rng.randint(0, 4),
        }
    return request | (
        {"book_id": rng.id_up_to(30)} if request["kind"] in ORDER_KINDS else {}
    )


def _random_key_request(rng: _RandomDataGenerator, seq: int) -> dict:
    max_ids = {"sales_orders": 64, "books": 48, "customers": 44}
    ids = {
        prefix
        + SHOP_TABLES[name].id_column: rng.sometimes(
            rng.randint(-1, max_ids.get(name, 16))
        )
        for name in PARENT_TABLES
        for prefix in ("", "new_")
    }
    table_name = rng.choice([*PARENT_TABLES, *max_ids, *max_ids, "Books", None])
    return make_request(
        seq, rng.choice(["delete", "rekey"]), table_name=table_name, **ids
    )


def _random_line_change(rng: _RandomDataGenerator, seq: int) -> dict:
    side = rng.choices(["sale", "purchase", "Sale"], [12, 6, 1])[0]
    op = rng.choices(["insert", "update", "delete", "merge"], [6, 8, 4, 1])[0]
    image_values = [
        rng.sometimes(generate(), 0.95) for generate in (rng.quantity, rng.amount) * 2
    ]
    if rng.random() < 0.03:
        image_values[0], image_values[2] = -(2**31), 2**31 - 1
    ids = [rng.id_up_to(45), rng.id_up_to(14), rng.id_up_to(42)]
    return make_row(
        "line_changes", seq, side, op, *ids, *image_values, NOW + timedelta(seq % 3)
    )


def _random_request(rng: _RandomDataGenerator, seq: int) -> dict:
    """Generate a request with all arguments, including those its kind does not require."""
    kind = rng.choice([*REQUIRED_ARGUMENTS, *ORDER_KINDS, *ORDER_KINDS, "Create_Order"])
    person = dict(zip(PERSON_FIELDS, rng.person()))
    if rng.random() < 0.2:
        person[rng.choice(PERSON_FIELDS)] = rng.choice(
            [None, "𝒜" * 20, "é" * 100, "x" * 201]
        )
    arguments = {
        "order_id": rng.randint(2, 62) if kind == "delete_order" else rng.id_up_to(62),
        "customer_id": rng.id_up_to(42),
        "book_id": rng.id_up_to(48) if kind in ORDER_KINDS else rng.randint(15, 48),
        "new_book_id": rng.randint(25, 55),
        "publisher_id": rng.randint(4, 9),
        "order_date": rng.day(),
        "quantity": rng.quantity(),
        "unit_price": rng.amount(),
        "amount": rng.choices([rng.amount(), Decimal("-99999999.99")], [9, 1])[0],
        "method": rng.spelling(rng.choice([*PAYMENT_METHODS, "cheque"])),
        "status": rng.spelling(rng.choice([*ORDER_STATUSES, ""])),
        "person": person,
    }
    arguments = {name: rng.sometimes(value, 0.96) for name, value in arguments.items()}
    if rng.random() < 0.4:
        arguments["order_seq"] = seq - rng.randint(-1, 6)
        if kind in ORDER_KINDS:
            arguments["order_id"] = rng.sometimes(arguments["order_id"], 0.15)
    return make_request(seq, kind, **arguments)


def _random_import_lines(rng: _RandomDataGenerator) -> list[dict]:
    lines = []
    for target, fields in {**CSV_FIELDS, "Books": CSV_FIELDS["books"]}.items():
        for file_name in (f"{target}_b.csv", f"{target}_a.csv"):
            header = "\ufeff" + ",".join(field.name for field in fields)
            contents = [
                header,
                *(_random_csv_record(rng, fields) for _ in range(25)),
                header,
                "",
            ]
            for line_no, content in enumerate(contents, start=1):
                line_ending = rng.choices(["\r", "", "\r\r"], [20, 8, 1])[0]
                lines.append((target, file_name, line_no, content + line_ending))
    rng.shuffle(lines)
    return [
        make_row("import_lines", index * 10**9 - 5, *line)
        for index, line in enumerate(lines)
    ]


def _random_csv_record(rng: _RandomDataGenerator, fields: list[Field]) -> str:
    def maybe_quote(text: str) -> str:
        should_quote = rng.random() < 0.1 or set(text) & set(',"')
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    values = [_random_csv_field(rng, field) for field in fields]
    values = [maybe_quote(text) for text in values]
    malformed = [
        values[:-1],
        values[:-2],
        [*values, ""],
        [*values[:-1], 'a"b'],
        [*values[:-1], '"a"b'],
    ]
    return ",".join(rng.choice(malformed) if rng.random() < 0.15 else values)


def _random_csv_field(rng: _RandomDataGenerator, field: Field) -> str:
    if rng.random() < 0.08:
        max_length = field.max_length or 1
        edge_cases = _EDGE_CASE_STRINGS.get(
            field.type,
            ["𝒜" * max_length, "x" * (max_length + 1), 'a "b", c', "a\rb", "\\n"],
        )
        return rng.choice([*edge_cases, "", "\\N"])
    if field.listed:
        return rng.spelling(rng.choice(field.listed))
    typical_values = {
        "bigint": rng.randint(1, 45),
        "int": rng.quantity(),
        YEAR: 1999,
        MONEY: rng.amount(),
        "date": rng.day(),
    }
    return str(
        typical_values.get(field.type, rng.spelling(f"ana {rng.randint(1, 60)}"))
    )
