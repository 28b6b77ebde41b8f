"""Validate typed DataFrames against the schema's column and key constraints."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    inline,
    isnull,
    lit,
    when,
)

from retailflow.functions.csv_fields import is_valid_year
from retailflow.functions.text import match_enum_value, unique_key
from retailflow.operators.joins import lookup_join, union_by_name
from retailflow.schema import YEAR, Field, Table

_INSERT_TIMESTAMP_COLUMNS = ("created_at", "moved_at")


def with_defaults(df: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Add missing table columns with their default values. Existing nulls are never replaced."""

    def get_default(field: Field) -> Column:
        value = now if field.name in _INSERT_TIMESTAMP_COLUMNS else field.default
        return lit(value).cast(field.store_type)

    missing_fields = [field for field in table.fields if field.name not in df.columns]
    return df.withColumns({field.name: get_default(field) for field in missing_fields})


def cast_to_field_type(field: Field) -> Column:
    """Cast a column to its declared type and normalize enum values. Invalid values become null."""
    value = col(field.name).try_cast(field.store_type)
    if field.listed:
        return match_enum_value(value, field.listed)
    if field.max_length:
        return when(char_length(value) <= field.max_length, value)
    return when(is_valid_year(value), value) if field.type == YEAR else value


def build_column_checks(fields: Sequence[Field]) -> list[Column]:
    """Build one check per field, which is null if the value is valid.

    Otherwise it is a struct of `column_name` and the violated `rule`: "required", "enum" or "type".
    """

    def build_check(field: Field) -> Column:
        def build_violation(rule: str) -> Column:
            return expr(
                f"named_struct('rule', '{rule}', 'column_name', '{field.name}')"
            )

        null_check = when(
            isnull(field.name), None if field.optional else build_violation("required")
        )
        return null_check.when(
            isnull(cast_to_field_type(field)),
            build_violation("enum" if field.listed else "type"),
        )

    return [build_check(field) for field in fields]


def find_duplicates(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the `keys` and `order_by` columns of rows that duplicate an earlier row's keys."""
    df = df.select(*keys, order_by)
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(F.min(order_by).alias("earliest"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    duplicates = lookup_join(df, duplicate_keys, keys, "inner").filter(
        col(order_by) > col("earliest")
    )
    return duplicates.select(*keys, order_by)


def find_violations(df: DataFrame, table: Table, collated: bool = False) -> DataFrame:
    """Return `row_key`, `rule` and `column_name` for each column, key or uniqueness violation.

    A duplicate key is reported once. When rows share a value in a unique text column, all but the
    row with the lowest key are reported.
    """
    row_key = concat_ws(",", *table.key).alias("row_key")
    duplicate_keys = (
        df.dropna(subset=table.key).groupBy(table.key).count().filter("count > 1")
    )
    checks = build_column_checks(table.fields)
    invalid_rows = df.filter(coalesce(*checks).isNotNull())
    violations = [
        invalid_rows.select(row_key, inline(array(checks))).filter("rule IS NOT NULL"),
        duplicate_keys.select(row_key, lit("key").alias("rule")),
    ]
    if field := table.unique_field:
        normalized = df.withColumn(field.name, unique_key(field.name, collated))
        violations.append(
            find_duplicates(normalized, [field.name], table.id_column).select(
                row_key,
                lit("unique").alias("rule"),
                lit(field.name).alias("column_name"),
            )
        )
    return union_by_name(violations).select(lit(table.name).alias("table_name"), "*")
