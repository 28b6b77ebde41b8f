"""Write request kinds and validation rules for order requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from retailflow.functions.text import match_enum_value
from retailflow.operators.joins import flag_key_exists, lookup_join
from retailflow.schema import MONEY, ORDER_STATUSES, PAYMENT_METHODS

CREATE_ORDER, ADD_LINE, REGISTER_PAYMENT, SET_STATUS = ORDER_KINDS = (
    "create_order",
    "add_line",
    "register_payment",
    "set_status",
)
PAY_REMAINDER = "pay_remainder"
SALE_KINDS = (CREATE_ORDER, ADD_LINE)
PAYMENT_KINDS = (REGISTER_PAYMENT, PAY_REMAINDER)
UPDATE_LINE, DELETE_LINE, DELETE_LAST_LINE = EDIT_KINDS = (
    "update_line",
    "delete_line",
    "delete_last_line",
)
ADD_CUSTOMER, SAVE_CUSTOMER = FORM_KINDS = ("add_customer", "save_customer")
DELETE_ORDER = "delete_order"
DELETE_CUSTOMER = "delete_customer"
DELETE_BOOK = "delete_book"
DELETE_PUBLISHER = "delete_publisher"
REKEY_BOOK = "rekey_book"
DELETE_ROW, REKEY_ROW = KEY_KINDS = ("delete", "rekey")

ACCEPTED = "accepted"
MISSING_VALUE = "missing_value"
UNKNOWN_ORDER = "unknown_order"
UNKNOWN_BOOK = "unknown_book"
DELETED = "deleted"
BLOCKED = "blocked"
UNKNOWN = "unknown"
ID_IN_USE = "id_in_use"
ORDER_DELETED = "order_deleted"

# Sentinel that sorts after every request's `seq`.
MAX_SEQ = 2**63 - 1

_ORDER_REF_EXPR = "coalesce(order_id, order_seq)"
_LINK_FALLBACK_EXPRS = {
    "order_id": _ORDER_REF_EXPR,
    "customer_id": "coalesce(customer_id, customer_seq)",
}
_REQUIRED_PERSON_FIELDS = ("person.first_name", "person.last_name", "person.email")

# Required arguments per request kind. Any other arguments on a request are ignored.
REQUIRED_ARGUMENTS = {
    CREATE_ORDER: ("customer_id", "order_date", "book_id", "quantity", "unit_price"),
    ADD_LINE: (_ORDER_REF_EXPR, "book_id", "quantity", "unit_price"),
    REGISTER_PAYMENT: (_ORDER_REF_EXPR, "amount", "method"),
    SET_STATUS: (_ORDER_REF_EXPR, "status"),
    PAY_REMAINDER: ("order_id", "amount", "method"),
    UPDATE_LINE: ("order_id", "quantity", "unit_price"),
    DELETE_LINE: ("order_id",),
    DELETE_LAST_LINE: ("order_id",),
    ADD_CUSTOMER: _REQUIRED_PERSON_FIELDS,
    SAVE_CUSTOMER: _REQUIRED_PERSON_FIELDS,
    DELETE_ORDER: ("order_id",),
    DELETE_CUSTOMER: ("customer_id",),
    DELETE_BOOK: ("book_id",),
    DELETE_PUBLISHER: ("publisher_id",),
    REKEY_BOOK: ("book_id", "new_book_id"),
}

# All columns used by order, line, payment and status requests.
ORDER_COLUMNS = (
    "requested_at",
    "order_id",
    "order_seq",
    "customer_id",
    "order_date",
    "book_id",
    "quantity",
    "unit_price",
    "amount",
    "method",
    "status",
)


def is_kind(*kinds: str) -> Column:
    """Return whether a request's kind is one of `kinds`."""
    return col("kind").isin(*kinds)


def is_accepted() -> Column:
    """Return whether a validated request was accepted."""
    return col("outcome") == ACCEPTED


def is_missing_argument(*kinds: str, linked: bool = False) -> Column:
    """Return whether a request of one of `kinds` has a null required argument.

    With `linked`, any kind may provide `order_seq` or `customer_seq` instead of the id.
    """

    def build_null_check(name: str) -> str:
        return f"{_LINK_FALLBACK_EXPRS.get(name, name) if linked else name} IS NULL"

    cases = " ".join(
        f"WHEN '{kind}' THEN "
        + " OR ".join(map(build_null_check, REQUIRED_ARGUMENTS[kind]))
        for kind in kinds
    )
    return expr(f"CASE kind {cases} ELSE false END")


def flag_known_references(
    requests: DataFrame, customers: DataFrame, books: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add `customer_known`, `book_known` and `order_known` by looking up the stored tables."""
    requests = flag_key_exists(requests, customers, "customer_id", "customer_known")
    requests = flag_key_exists(requests, books, "book_id", "book_known")
    return flag_key_exists(requests, orders, "order_id", "order_known")


def validate_order_requests(flagged_df: DataFrame, linked: bool = False) -> DataFrame:
    """Add `outcome` to flagged order requests: the first failed check, or "accepted".

    Negative values, insufficient stock and overpayment are allowed. Method and status are
    normalized to their enum spelling. A request on a new order gets the `creating_seq` of the
    request expected to create it, and passes the order check provisionally;
    `resolve_target_orders` determines its final outcome.
    """
    is_create = is_kind(CREATE_ORDER)
    references_earlier_request = expr("order_id IS NULL AND order_seq < seq")
    normalized_df = flagged_df.withColumns(
        {
            "listed_method": match_enum_value(col("method"), PAYMENT_METHODS),
            "listed_status": match_enum_value(col("status"), ORDER_STATUSES),
            "creating_seq": when(is_create, col("seq")).when(
                references_earlier_request, col("order_seq")
            ),
        }
    )
    is_invalid_method = expr("method IS NOT NULL AND listed_method IS NULL")
    is_invalid_status = expr("status IS NOT NULL AND listed_status IS NULL")
    outcome = (
        when(is_kind(*PAYMENT_KINDS) & is_invalid_method, "invalid_method")
        .when(is_kind(SET_STATUS) & is_invalid_status, "invalid_status")
        .when(
            is_missing_argument(*ORDER_KINDS, PAY_REMAINDER, linked=linked),
            MISSING_VALUE,
        )
        .when(is_create & ~col("customer_known"), "unknown_customer")
        .when(expr("creating_seq IS NULL AND NOT order_known"), UNKNOWN_ORDER)
        .when(is_kind(*SALE_KINDS) & ~col("book_known"), UNKNOWN_BOOK)
        .otherwise(ACCEPTED)
    )
    return (
        normalized_df.withColumn("outcome", outcome)
        .drop(
            "method",
            "status",
            "order_seq",
            "customer_known",
            "order_known",
            "book_known",
        )
        .withColumnsRenamed({"listed_method": "method", "listed_status": "status"})
    )


def resolve_target_orders(validated_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Reject validated requests whose order was not created, and add the order id as `target_id`.

    `history_df` has one row per request seen so far: its `seq`, whether it `created` an order, and
    its `order_id`. `creation_unseen` flags requests that are rejected only because the request
    creating their order has not arrived.
    """
    creations = history_df.selectExpr(
        "seq AS followed", "created", "order_id AS created_id"
    )
    passed_order_check = col("outcome").isin(ACCEPTED, UNKNOWN_BOOK)
    is_orphan = passed_order_check & expr(
        "(creating_seq < seq) IS TRUE AND created IS NOT TRUE"
    )
    target_id = expr("IF(creating_seq IS NULL, order_id, created_id)")
    resolved_columns = {
        "outcome": when(is_orphan, UNKNOWN_ORDER).otherwise(col("outcome")),
        "target_id": when(is_accepted(), target_id),
        "creation_unseen": is_orphan & col("created").isNull(),
    }
    # Fall back to the request's own seq to avoid skew: null join keys would all go to one task.
    keyed_df = validated_df.withColumn("followed", coalesce("creating_seq", "seq"))
    joined_df = lookup_join(keyed_df, creations, "followed")
    return joined_df.withColumns(resolved_columns).drop(
        "followed", "creating_seq", "created", "created_id"
    )


def with_remainder(validated_df: DataFrame) -> DataFrame:
    """Add `remainder`, the order's `total` minus the first instalment, to pay_remainder requests.

    A request is rejected if its remainder overflows the payment amount type.
    """
    pays_remainder = is_accepted() & is_kind(PAY_REMAINDER)
    remainder = (col("total") - col("amount")).try_cast(MONEY)
    is_overflow = pays_remainder & remainder.isNull()
    return validated_df.withColumns(
        {
            "remainder": when(pays_remainder, remainder),
            "outcome": when(is_overflow, "out_of_range").otherwise(col("outcome")),
            "target_id": when(~is_overflow, col("target_id")),
        }
    )


def validate_deletes_in_order(
    deletes: DataFrame, key: str, deletable_expr: str
) -> DataFrame:
    """Return the `seq`, `key` and `outcome` of delete requests, which must have a `known` flag.

    For each key, the first request whose row exists and that satisfies `deletable_expr` is
    accepted. Earlier requests are blocked, and later ones are unknown because the row is gone.
    """
    first_deletes = (
        deletes.filter(f"known AND {deletable_expr}")
        .groupBy(key)
        .agg(F.min("seq").alias("end"))
    )
    outcome = (
        when(col(key).isNull(), MISSING_VALUE)
        .when(col("seq") == col("end"), ACCEPTED)
        .when(~col("known") | (col("seq") > col("end")), UNKNOWN)
        .otherwise(BLOCKED)
    )
    return lookup_join(deletes, first_deletes, key).select(
        "seq", key, outcome.alias("outcome")
    )
