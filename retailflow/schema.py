"""Schemas for every table the library reads or writes: types, keys and column constraints.

Parquet does not enforce these constraints, so the jobs do, using the definitions in this module.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

MONEY = "decimal(10,2)"
ENTERED_TOTAL = "decimal(12,2)"
MONEY_SUM = "decimal(22,2)"
YEAR = "smallint"
FIRST_YEAR, LAST_YEAR = 1901, 2155

# Allowed values for enum columns, spelled as the shop stores them.
ORDER_STATUSES = ("pendiente", "enviado", "entregado")
PAYMENT_METHODS = ("tarjeta", "transferencia", "efectivo")
SHIPMENT_STATUSES = ("preparando", "enviado", "entregado")
USER_ROLES = ("admin", "vendedor", "cliente")
STOCK_IN, STOCK_OUT = MOVEMENT_KINDS = ("entrada", "salida")
NEW_ORDER_STATUS = "pendiente"
NEW_SHIPMENT_STATUS = "preparando"

# ON DELETE actions for foreign keys. KEEP is only allowed for a job's own bookkeeping tables.
RESTRICT = "restrict"
CASCADE = "cascade"
SET_NULL = "set null"
KEEP = "keep"

_HEADER_KEYS = ("order_id", "purchase_id")


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    `parent` names the table that a foreign key references. `derived_type` marks a running
    aggregate: the jobs that maintain it store it in that wider type to prevent overflow.
    `secret` values never appear in reports or quarantine tables.
    """

    name: str
    type: str
    optional: bool = False
    max_length: int | None = None
    listed: tuple[str, ...] = ()
    default: str | None = None
    unique: bool = False
    secret: bool = False
    parent: str | None = None
    on_delete: str = RESTRICT
    derived_type: str | None = None

    @property
    def store_type(self) -> str:
        return self.derived_type or self.type


@dataclass(frozen=True)
class Table:
    """A table keyed by its first `key_size` fields and optionally partitioned by `partition_by`."""

    name: str
    fields: tuple[Field, ...]
    key_size: int = 1
    partition_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_size]

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def sort_order(self) -> list[str]:
        """Sort columns after compaction: the parent order or purchase id, if any, then the key."""
        required_foreign_keys = [
            field.name for field in self.references if not field.optional
        ]
        return [
            name for name in _HEADER_KEYS if name in required_foreign_keys
        ] + self.key

    @property
    def probed_columns(self) -> list[str]:
        """Id columns used for batch lookups: the table's own id and any order or purchase id."""
        id_columns = (self.id_column, *_HEADER_KEYS)
        return [
            name for name in self.columns if name in id_columns and name.endswith("_id")
        ]

    @property
    def references(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def unique_field(self) -> Field | None:
        return next((field for field in self.fields if field.unique), None)

    @property
    def input_schema(self) -> str:
        """The DDL schema expected of input data."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def store_schema(self) -> str:
        """The DDL schema used to persist the table in a store."""
        return ", ".join(f"{field.name} {field.store_type}" for field in self.fields)


def _table(name: str, *fields: Field, **options) -> Table:
    return Table(name, fields, **options)


def _index_by_name(*tables: Table) -> dict[str, Table]:
    return {table.name: table for table in tables}


def _id(name: str, parent: str | None = None, **constraints) -> Field:
    return Field(name, "bigint", parent=parent, **constraints)


def _text_field(name: str, max_length: int | None = None, **constraints) -> Field:
    return Field(name, "string", max_length=max_length, **constraints)


_PERSON_NAME_FIELDS = (_text_field("first_name", 100), _text_field("last_name", 100))
_LINE_VALUE_FIELDS = (
    _id("book_id", "books"),
    Field("quantity", "int"),
    Field("unit_price", MONEY),
)
_TOTAL_FIELD = Field("total", ENTERED_TOTAL, default="0", derived_type=MONEY_SUM)

# Core shop tables in dependency order: parents come before their children.
SHOP_TABLES = _index_by_name(
    _table("publishers", _id("publisher_id"), _text_field("name", 150, unique=True)),
    _table("categories", _id("category_id"), _text_field("name", 100, unique=True)),
    _table("authors", _id("author_id"), *_PERSON_NAME_FIELDS),
    _table(
        "customers",
        _id("customer_id"),
        *_PERSON_NAME_FIELDS,
        _text_field("email", 150, unique=True),
        _text_field("phone", 20, optional=True),
        _text_field("address", 200, optional=True),
        Field("created_at", "timestamp"),
        Field("updated_at", "timestamp", optional=True),
    ),
    _table(
        "books",
        _id("book_id"),
        _text_field("title", 200),
        Field("publication_year", YEAR, optional=True),
        Field("price", MONEY, default="0"),
        Field("stock", "int", default="0", derived_type="bigint"),
        _id("publisher_id", "publishers", optional=True, on_delete=SET_NULL),
        _id("category_id", "categories", optional=True),
    ),
    _table(
        "book_authors",
        _id("book_id", "books", on_delete=CASCADE),
        _id("author_id", "authors", on_delete=CASCADE),
        key_size=2,
    ),
    _table(
        "sales_orders",
        _id("order_id"),
        _id("customer_id", "customers"),
        Field("order_date", "date"),
        _text_field("status", listed=ORDER_STATUSES, default=NEW_ORDER_STATUS),
        _TOTAL_FIELD,
    ),
    _table(
        "order_lines",
        _id("line_id"),
        _id("order_id", "sales_orders", on_delete=CASCADE),
        *_LINE_VALUE_FIELDS,
    ),
    _table(
        "payments",
        _id("payment_id"),
        _id("order_id", "sales_orders", on_delete=CASCADE),
        Field("payment_date", "date"),
        Field("amount", MONEY),
        _text_field("method", listed=PAYMENT_METHODS),
    ),
    _table(
        "suppliers",
        _id("supplier_id"),
        _text_field("name", 150),
        _text_field("contact", 100, optional=True),
    ),
    _table(
        "purchases",
        _id("purchase_id"),
        _id("supplier_id", "suppliers"),
        Field("purchase_date", "date"),
        _TOTAL_FIELD,
    ),
    _table(
        "purchase_lines",
        _id("line_id"),
        _id("purchase_id", "purchases"),
        *_LINE_VALUE_FIELDS,
    ),
    _table(
        "branches",
        _id("branch_id"),
        _text_field("name", 100),
        _text_field("address", 200),
    ),
    _table(
        "employees",
        _id("employee_id"),
        *_PERSON_NAME_FIELDS,
        _id("branch_id", "branches"),
    ),
    _table(
        "app_users",
        _id("user_id"),
        _text_field("username", 50, unique=True),
        _text_field("password", 100, secret=True),
        _text_field("role", listed=USER_ROLES),
    ),
    _table(
        "shipments",
        _id("shipment_id"),
        _id("order_id", "sales_orders"),
        _text_field("address", 200),
        Field("ship_date", "date", optional=True),
        _text_field("status", listed=SHIPMENT_STATUSES, default=NEW_SHIPMENT_STATUS),
    ),
    _table(
        "stock_movements",
        _id("movement_id"),
        _id("book_id", "books"),
        _text_field("kind", listed=MOVEMENT_KINDS),
        Field("quantity", "bigint"),
        Field("moved_at", "timestamp"),
        _text_field("source", optional=True),
        _id("seq", optional=True),
    ),
)

# Tables used by day-to-day sales and purchase transactions.
TRADE_TABLES = (
    "publishers",
    "categories",
    "customers",
    "books",
    "sales_orders",
    "order_lines",
    "payments",
    "purchases",
    "purchase_lines",
)

# Tables referenced by foreign keys, whose rows can be deleted or rekeyed by key requests.
PARENT_TABLES = (
    "publishers",
    "categories",
    "suppliers",
    "authors",
    "books",
    "customers",
    "sales_orders",
    "purchases",
)

# A plain folder may combine suppliers and authors in this table, with `kind` as the discriminator.
PARTNERS = _table(
    "partners",
    _id("partner_id"),
    _text_field("kind"),
    _text_field("name", 150),
    _text_field("first_name", 100, optional=True),
    _text_field("contact", 100, optional=True),
)

_PERSON_STRUCT = "struct<first_name:string,last_name:string,email:string,phone:string,address:string>"

# External inputs. In the change and request feeds, `seq` defines the event order, and rows with
# the same `seq` are duplicates.
FEED_TABLES = _index_by_name(
    _table(
        "line_changes",
        _id("seq"),
        _text_field("side"),
        _text_field("op"),
        _id("line_id"),
        _id("header_id"),
        _id("book_id"),
        Field("old_quantity", "int", optional=True),
        Field("old_unit_price", MONEY, optional=True),
        Field("new_quantity", "int", optional=True),
        Field("new_unit_price", MONEY, optional=True),
        Field("changed_at", "timestamp"),
        Field("received_at", "timestamp"),
    ),
    _table(
        "shop_requests",
        _id("seq"),
        _text_field("kind"),
        Field("requested_at", "timestamp"),
        Field("received_at", "timestamp"),
        _id("order_id", optional=True),
        _id("order_seq", optional=True),
        _id("customer_id", optional=True),
        _id("book_id", optional=True),
        _id("new_book_id", optional=True),
        _id("publisher_id", optional=True),
        Field("order_date", "date", optional=True),
        Field("quantity", "int", optional=True),
        Field("unit_price", MONEY, optional=True),
        Field("amount", MONEY, optional=True),
        _text_field("method", optional=True),
        _text_field("status", optional=True),
        Field("person", _PERSON_STRUCT, optional=True),
    ),
    _table(
        "import_lines",
        _id("line_seq"),
        _text_field("table_name"),
        _text_field("file_name"),
        Field("line_no", "bigint"),
        _text_field("content"),
    ),
)
# Requests that can reference a customer by the request that saved it, or specify a target table.
FEED_TABLES["linked_requests"] = _table(
    "linked_requests",
    *dict.fromkeys(
        [
            *FEED_TABLES["shop_requests"].fields,
            _id("customer_seq", optional=True),
            _text_field("table_name", optional=True),
            *(
                _id(prefix + SHOP_TABLES[name].id_column, optional=True)
                for name in PARENT_TABLES
                for prefix in ("", "new_")
            ),
        ]
    ),
)


def _fields_for_copy(name: str) -> list[Field]:
    """Return a shop table's fields without foreign keys, for a copy only its own job may modify."""
    return [replace(field, parent=None) for field in SHOP_TABLES[name].fields]


_REJECTED_RECORD_FIELDS = (
    _id("line_seq"),
    _text_field("table_name"),
    _text_field("file_name"),
    Field("line_no", "bigint"),
    _text_field("rule"),
    _text_field("column_name", optional=True),
    _text_field("content", optional=True),
)
_ORDER_COUNT = Field("order_count", "bigint")
_TOTAL_SALES = Field("total_sales", MONEY_SUM)

# Job-owned tables stored alongside the shop tables: journals that make reruns idempotent,
# quarantine tables, partial imports, date-partitioned copies and streaming aggregates. Deletes and
# id changes in a shop table propagate to the job tables that reference it in the same version.
JOB_TABLES = _index_by_name(
    _table(
        "handled_changes",
        _id("seq"),
        Field("sound", "boolean"),
        _text_field("side"),
        _id("line_id"),
        _id("header_id"),
        _id("former_header_id", optional=True),
        _id("book_id"),
    ),
    _table(
        "handled_requests",
        _id("seq"),
        _text_field("kind"),
        _text_field("outcome"),
        _id("order_id", "sales_orders", optional=True, on_delete=SET_NULL),
    ),
    # Maps the request that created an order to its original and current id (null once deleted).
    _table(
        "order_links",
        _id("seq"),
        _id("created_id"),
        _id("order_id", "sales_orders", optional=True, on_delete=SET_NULL),
        Field("streamed", "boolean"),
    ),
    # Maps an accepted customer form to the customer's saved and current id (null once deleted).
    _table(
        "customer_links",
        _id("seq"),
        _id("saved_id"),
        _id("customer_id", "customers", optional=True, on_delete=SET_NULL),
    ),
    _table("waiting_requests", *FEED_TABLES["shop_requests"].fields),
    _table("passed_requests", _id("seq")),
    _table(
        "issued_lines",
        _id("line_id"),
        _text_field("side"),
        _id("order_id", "sales_orders", optional=True, on_delete=KEEP),
        _id("purchase_id", "purchases", optional=True, on_delete=KEEP),
        _id("book_id", "books", on_delete=KEEP),
        key_size=2,
    ),
    _table(
        "handled_key_requests",
        _id("seq"),
        _text_field("kind"),
        _text_field("table_name"),
        _id("row_id", optional=True),
        _id("new_id", optional=True),
        _text_field("outcome"),
    ),
    _table(
        "rejected_changes", *FEED_TABLES["line_changes"].fields, _text_field("reason")
    ),
    _table(
        "rejected_requests", *FEED_TABLES["shop_requests"].fields, _text_field("reason")
    ),
    _table("rejected_records", *_REJECTED_RECORD_FIELDS, partition_by="table_name"),
    _table(
        "unmerged_records",
        _text_field("delivery"),
        *_REJECTED_RECORD_FIELDS,
        key_size=2,
    ),
    _table(
        "merged_records",
        _text_field("delivery"),
        _id("line_seq"),
        _text_field("table_name"),
        _text_field("outcome"),
        *(
            _id(name, optional=True)
            for name in ("given_id", "row_id", "first_ref", "second_ref")
        ),
        Field("final_value", MONEY_SUM, optional=True),
        key_size=2,
    ),
    _table(
        "rejected_rows",
        _text_field("table_name"),
        _id("row_id", optional=True),
        _text_field("rule"),
        _text_field("column_name", optional=True),
        _text_field("content"),
        key_size=2,
    ),
    _table("imported_orders", *_fields_for_copy("sales_orders")),
    _table(
        "imported_order_lines",
        *_fields_for_copy("order_lines"),
        Field("subtotal", MONEY_SUM),
    ),
    _table("imported_payments", *_fields_for_copy("payments"), _id("line_seq")),
    _table(
        "dated_sales_orders",
        *_fields_for_copy("sales_orders"),
        Field("data_year", "int"),
        partition_by="data_year",
    ),
    _table(
        "dated_payments",
        *_fields_for_copy("payments"),
        Field("data_year", "int"),
        partition_by="data_year",
    ),
    _table(
        "keyed_order_lines",
        *_fields_for_copy("order_lines"),
        _id("order_range"),
        partition_by="order_range",
    ),
    _table(
        "line_history",
        _text_field("side"),
        _id("line_id"),
        Field("version", "bigint"),
        _id("header_id"),
        *_fields_for_copy("order_lines")[2:],
        _id("from_seq", optional=True),
        _id("to_seq", optional=True),
        Field("valid_from", "timestamp", optional=True),
        Field("valid_to", "timestamp", optional=True),
        key_size=3,
    ),
    _table("running_monthly_sales", _text_field("period"), _ORDER_COUNT, _TOTAL_SALES),
    _table("current_monthly_sales", _text_field("period"), _ORDER_COUNT, _TOTAL_SALES),
    _table("current_sales_by_publisher", _text_field("publisher"), _TOTAL_SALES),
    _table(
        "current_top_books",
        _id("book_id"),
        _text_field("title"),
        Field("units_sold", "bigint"),
    ),
    _table(
        "current_sales_by_customer",
        _id("customer_id"),
        _text_field("customer"),
        _ORDER_COUNT,
        Field("total_spent", MONEY_SUM),
    ),
    _table(
        "current_book_sales",
        _id("book_id"),
        Field("line_count", "bigint"),
        Field("units", "bigint"),
        Field("line_sum", MONEY_SUM),
    ),
    _table(
        "running_order_balances",
        _id("order_id"),
        Field("payment_count", "bigint"),
        Field("paid", MONEY_SUM),
        Field("last_payment_date", "date"),
        Field("balance", MONEY_SUM, optional=True),
    ),
    _table(
        "running_stock_changes",
        _id("book_id"),
        Field("net_change", "bigint"),
        Field("change_count", "bigint"),
        Field("last_changed_at", "timestamp"),
    ),
)

TABLES = SHOP_TABLES | _index_by_name(PARTNERS) | FEED_TABLES | JOB_TABLES


def get_child_references(
    parent: str, tables: dict[str, Table] = SHOP_TABLES
) -> list[tuple[Table, Field]]:
    """Return a (table, field) pair for each foreign key that references `parent`."""
    return [
        (table, field)
        for table in tables.values()
        for field in table.references
        if field.parent == parent
    ]


@dataclass(frozen=True)
class Side:
    """A transaction type (sale or purchase): a header table with a derived total, and its lines."""

    name: str
    headers: str
    lines: str
    header_key: str


SALE = Side("sale", "sales_orders", "order_lines", "order_id")
PURCHASE = Side("purchase", "purchases", "purchase_lines", "purchase_id")
SIDES = (SALE, PURCHASE)
