"""Column expressions that split CSV records into fields and validate them.

Spark's CSV reader silently repairs malformed quotes and cannot distinguish a missing field from an
empty one. The loader must report both cases, so records are read as lines and parsed here.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_position,
    char_length,
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from retailflow.functions.text import text_key
from retailflow.schema import FIRST_YEAR, LAST_YEAR, MONEY, YEAR, Field

NULL_MARKER = "\\N"
# Type of a skipped field: it is never validated and always takes its default value.
DISCARDED = "discarded"

# Matches a quoted or unquoted field and its trailing comma. The quantifiers are possessive, so
# records of any length are matched without backtracking.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+),'
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_DATE_PATTERN = r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"

# Per-type patterns for valid values that need no normalization. Other values may still be valid.
_CANONICAL_PATTERNS = {
    "bigint": "[1-9][0-9]{0,17}+",
    "int": "0|-?[1-9][0-9]{0,8}+",
    MONEY: r"-?[0-9]{1,8}+(?:\.[0-9]{1,2})?",
    YEAR: "19[1-9][0-9]|20[0-9]{2}",
    "date": "[1-9][0-9]{3}-(?!02-29|02-30)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|30)",
    DISCARDED: '[^",]*+',
}

_RULE_SCHEMA = (
    "struct<name:string, type:string, optional:boolean, max_length:int, listed:array<string>,"
    " default:string, secret:boolean>"
)


def build_field_rules(
    fields_by_target: Mapping[str, Sequence[Field]], target: Column
) -> Column:
    """Look up the field rules for each record's target, so all targets validate in one pass."""
    rules = {
        name: [asdict(field) for field in fields]
        for name, fields in fields_by_target.items()
    }
    return from_json(lit(json.dumps(rules)), f"map<string, array<{_RULE_SCHEMA}>>")[
        target
    ]


def split_fields(record: Column) -> Column:
    """Split a record into unquoted field values, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        content = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), content).otherwise(field)

    terminated = concat(record, lit(","))
    fields = transform(
        regexp_extract_all(terminated, lit(rf"\G{_FIELD_PATTERN}"), 1), unquote
    )
    is_well_formed = terminated.rlike(rf"\A(?:{_FIELD_PATTERN})++\z")
    return when(~record.contains('"'), split(record, ",")).when(is_well_formed, fields)


def ends_in_quoted_field(text: Column) -> Column:
    """Check whether text that begins at a record boundary ends inside a quoted field.

    A quote only opens a field if it is the first character, so a misplaced quote invalidates only
    its own record.
    """
    return text.contains('"') & text.rlike(_UNCLOSED_QUOTE_PATTERN)


def validate_fields(rules: Column, raw_values: Column) -> Column:
    """Validate each field, returning structs of `value`, `column_name`, `rule` and `field_value`.

    `value` is a string that can be cast to the field's type; a missing field takes its default.
    `rule` is the violated rule, if any: "required", "enum" or "type". `field_value` is the input
    text, or null if the field is marked secret.
    """

    def resolve_text(rule: Column, raw_value: Column) -> Column:
        use_default = raw_value.isNull() | (rule["type"] == DISCARDED)
        return when(use_default, rule["default"]).when(
            raw_value != NULL_MARKER, raw_value
        )

    def convert(rule: Column, text: Column) -> Column:
        return struct(text.alias("text"), _normalize_value(rule, text).alias("value"))

    def validate(rule: Column, field: Column) -> Column:
        violation = when(
            field["text"].isNull(), when(~rule["optional"], "required")
        ).when(
            field["value"].isNull(),
            when(size(rule["listed"]) > 0, "enum").otherwise("type"),
        )
        return struct(
            field["value"].alias("value"),
            rule["name"].alias("column_name"),
            violation.alias("rule"),
            when(~rule["secret"], field["text"]).alias("field_value"),
        )

    return zip_with(
        rules,
        zip_with(rules, zip_with(rules, raw_values, resolve_text), convert),
        validate,
    )


def build_canonical_record_pattern(fields: Sequence[Field]) -> str:
    """Build a regex for records whose fields are all present, valid and canonical once unquoted.

    This is the fast path: most records match and can skip the much slower `validate_fields`.
    """

    def build_field_pattern(field: Field) -> str:
        if field.listed:
            return "|".join(field.listed)
        if field.type == "string":
            quantifier = f"{{0,{field.max_length or ''}}}+"
            return rf'"(?:[^"\\]|""){quantifier}"|[^",\\]{quantifier}'
        return _CANONICAL_PATTERNS[field.type]

    return (
        r"\A"
        + ",".join(f"(?:{build_field_pattern(field)})" for field in fields)
        + r"\z"
    )


def is_valid_year(year: Column) -> Column:
    """Check whether a publication year is in the accepted range or is 0, meaning "unknown"."""
    return year.between(FIRST_YEAR, LAST_YEAR) | (year == 0)


def _normalize_value(rule: Column, text: Column) -> Column:
    """Return the canonical form or matching enum value, or null if the text violates the rule."""

    def try_parse(pattern: str, data_type: str) -> Column:
        return when(text.rlike(pattern), text.try_cast(data_type))

    field_type = rule["type"]
    enum_values = rule["listed"]
    year = try_parse(_INTEGER_PATTERN, YEAR)
    enum_match = get(
        enum_values, array_position(enum_values, text_key(text)).cast("int") - 1
    )
    return (
        when(
            field_type == "bigint", try_parse(_INTEGER_PATTERN, "bigint").cast("string")
        )
        .when(field_type == "int", try_parse(_INTEGER_PATTERN, "int").cast("string"))
        .when(field_type == MONEY, try_parse(_DECIMAL_PATTERN, MONEY).cast("string"))
        .when(
            field_type == "date",
            when(try_parse(_DATE_PATTERN, "date").isNotNull(), text),
        )
        .when(field_type == YEAR, when(is_valid_year(year), text))
        .when((field_type == DISCARDED) | array_contains(enum_values, text), text)
        .when(size(enum_values) > 0, enum_match)
        .when(
            rule["max_length"].isNull() | (char_length(text) <= rule["max_length"]),
            text,
        )
    )
