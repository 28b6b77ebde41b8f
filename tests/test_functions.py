"""Edge-case tests for the text, money and date column functions."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col, to_timestamp

from retailflow.functions.dates import month_label, to_utc_date
from retailflow.functions.money import to_money, prorate, subtotal
from retailflow.functions.text import (
    full_name,
    is_invalid_enum,
    match_enum_value,
    text_key,
)
from retailflow.schema import PAYMENT_METHODS, TABLES
from tests.serial_shop import normalize_text


def evaluate(spark, expression, schema: str, rows: list) -> list:
    rows = [values if isinstance(values, tuple) else (values,) for values in rows]
    return [
        result[0]
        for result in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_text_key_ignores_only_case_accents_and_trailing_spaces(spark):
    equal_pairs = [
        ("Ñandú  ", "nandu"),
        ("n\u0303", "Ñ"),
        ("", " "),
        ("ΟΔΌΣ", "οδοσ"),
        ("İệ", "iE"),
    ]
    unequal_pairs = [
        (" a", "a"),
        ("a\t", "a"),
        ("a b", "ab"),
        ("a.b", "ab"),
        ("本", "木"),
    ]
    matches = evaluate(
        spark,
        text_key("a") == text_key("b"),
        "a string, b string",
        equal_pairs + unequal_pairs,
    )
    assert matches == [True] * len(equal_pairs) + [False] * len(unequal_pairs)


def test_enum_values_are_canonicalized_or_flagged_invalid(spark):
    inputs = ["TARJETA", "éfectivo ", " tarjeta", "cheque", "", None]
    method = col("method")
    canonical = evaluate(
        spark, match_enum_value(method, PAYMENT_METHODS), "method string", inputs
    )
    assert canonical == ["tarjeta", "efectivo", None, None, None, None]
    is_invalid = evaluate(
        spark, is_invalid_enum(method, PAYMENT_METHODS), "method string", inputs
    )
    assert is_invalid == [False, False, True, True, True, False]


def test_schema_enum_values_are_already_normalized():
    enum_values = {
        value
        for table in TABLES.values()
        for field in table.fields
        for value in field.listed
    }
    assert all(normalize_text(value) == value for value in enum_values)


def test_full_name_is_null_when_a_part_is_null(spark):
    names = evaluate(
        spark,
        full_name(),
        "first_name string, last_name string",
        [("", "Sol"), ("A", None)],
    )
    assert names == [" Sol", None]


def test_subtotal_is_exact_at_extreme_quantity_and_price(spark):
    price = Decimal("99999999.99")
    actual = evaluate(
        spark, subtotal(), "quantity int, unit_price decimal(10,2)", [(-(2**31), price)]
    )
    assert actual == [-(2**31) * price]


def test_money_rounds_half_away_from_zero(spark):
    amounts = [Decimal("0.125"), Decimal("-0.125")]
    assert evaluate(spark, to_money(col("a")), "a decimal(9,3)", amounts) == [
        Decimal("0.13"),
        Decimal("-0.13"),
    ]


def test_prorate_rounds_only_once(spark):
    cases = {
        (Decimal("0.01"), 1, 2): Decimal("0.01"),
        (Decimal("0.01"), -1, 2): Decimal("-0.01"),
        (Decimal("0.01"), 10**12, 2 * 10**12 + 1): Decimal("0.00"),
        (Decimal(10**15), 2 * 10**12, 3 * 10**12): Decimal("666666666666666.67"),
        (Decimal(5), 1, 0): None,
        (Decimal(5), 1, -1): None,
    }
    share = prorate(col("amount"), col("part"), col("whole"))
    actual = evaluate(
        spark, share, "amount decimal(22,2), part bigint, whole bigint", list(cases)
    )
    assert actual == list(cases.values())


def test_dates_and_month_labels_ignore_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "America/Los_Angeles"})
    timestamps = [
        "2025-10-01T00:00:00Z",
        "2025-09-30T23:59:59.999999Z",
        "1969-12-31T23:59:59.5Z",
    ]
    utc_date = to_utc_date(to_timestamp("at"))
    assert evaluate(spark, utc_date, "at string", timestamps) == [
        date(2025, 10, 1),
        date(2025, 9, 30),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, month_label(utc_date), "at string", timestamps) == [
        "2025-10",
        "2025-09",
        "1969-12",
    ]
