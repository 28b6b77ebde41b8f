"""Parse the text lines of a CSV delivery into typed rows and rejected records.

A record is valid if it is well formed and all its fields pass validation. Valid records are
deduplicated first by key and then by unique column, keeping the earliest record each time.
Foreign keys are not checked here: a bulk load keeps orphan rows and reports them afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode_outer,
    expr,
    lit,
    nvl,
    size,
    when,
)

from retailflow.functions.csv_fields import (
    DISCARDED,
    validate_fields,
    build_field_rules,
    build_canonical_record_pattern,
    split_fields,
)
from retailflow.functions.text import unique_key
from retailflow.operators.constraints import find_duplicates
from retailflow.operators.joins import union_by_name
from retailflow.schema import SHOP_TABLES, Field
from retailflow.sources.scratch import materialize

CORE_TARGETS = (
    "publishers",
    "authors",
    "books",
    "customers",
    "book_authors",
    "sales_orders",
    "order_lines",
    "payments",
)
BACK_OFFICE_TARGETS = ("suppliers", "branches", "employees", "app_users", "shipments")
TARGETS = CORE_TARGETS + BACK_OFFICE_TARGETS

_NON_CSV_COLUMNS = ("category_id", "created_at", "updated_at")

# CSV fields of each target table, by position. Incoming order totals are discarded and recomputed.
CSV_FIELDS: dict[str, list[Field]] = {
    target: [
        replace(field, type=DISCARDED) if field.name == "total" else field
        for field in SHOP_TABLES[target].fields
        if field.name not in _NON_CSV_COLUMNS
    ]
    for target in TARGETS
}
UNIQUE_COLUMNS = {
    target: field.name
    for target, fields in CSV_FIELDS.items()
    for field in fields
    if field.unique
}

POSITION_COLUMNS = ["line_seq", "table_name", "file_name", "line_no"]


def is_record() -> Column:
    """Return whether a line is neither a header nor empty."""
    return expr(r"line_no <> 1 AND content NOT IN ('', '\r')")


def split_records(
    lines: DataFrame, schemas: Mapping[str, Sequence[Field]]
) -> DataFrame:
    """Split lines into field `values` and validation `faults`, both null for a malformed record.

    `schemas` maps each target table to read to its fields. An invalid field has a null value.
    Headers and empty lines are skipped.
    """
    record = expr(
        r"IF(endswith(content, '\r'), left(content, length(content) - 1), content)"
    )
    records = lines.filter(col("table_name").isin(*schemas) & is_record())
    records = records.withColumn("record", record)
    patterns = {
        target: build_canonical_record_pattern(fields)
        for target, fields in schemas.items()
    }
    is_canonical = _case_by_target(
        {target: f"record RLIKE r'{patterns[target]}'" for target in schemas}
    )
    split_df = records.withColumns(
        {"plain": is_canonical, "texts": split_fields(col("record"))}
    )

    rules = build_field_rules(schemas, col("table_name"))
    raw_values = col("texts")
    needs_validation = ~col("plain") & (array_size(raw_values) <= size(rules))
    # Use a generator expression so that downstream filters cannot inline and re-run the validation.
    fields = explode_outer(
        array(when(needs_validation, validate_fields(rules, raw_values)))
    )
    return split_df.withColumn("fields", fields).selectExpr(
        *POSITION_COLUMNS,
        "content",
        "IF(plain, texts, fields.value) AS values",
        "IF(plain, array(), filter(fields, field -> field.rule IS NOT NULL)) AS faults",
    )


def parse_records(lines: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Run `split_records` with each target's `CSV_FIELDS` and add the deduplication keys.

    `row_key` is the primary key in canonical digits, or null if invalid. `unique_value` is the
    value of the target's unique column.
    """
    key_exprs = {
        target: " || ',' || ".join(
            f"values[{i}]" for i in range(SHOP_TABLES[target].key_size)
        )
        for target in targets
    }
    unique_exprs = {
        target: f"values[{SHOP_TABLES[target].columns.index(column)}]"
        for target, column in UNIQUE_COLUMNS.items()
    }
    records = split_records(lines, {target: CSV_FIELDS[target] for target in targets})
    return records.withColumns(
        {
            "row_key": _case_by_target(key_exprs),
            "unique_value": _case_by_target(unique_exprs),
        }
    )


def with_first_error(records: DataFrame) -> DataFrame:
    """Replace `faults` with the `rule` and `column_name` of each record's first error."""
    return records.selectExpr(
        "* EXCEPT (faults)",
        "IF(faults IS NULL, 'shape', get(faults, 0).rule) AS rule",
        "get(faults, 0).column_name AS column_name",
    )


def validate_record_fields(
    lines: DataFrame, targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Run `parse_records` and keep only the first error of each record."""
    return with_first_error(parse_records(lines, targets))


def unique_column_name() -> Column:
    """Return the name of the unique column in a record's target table."""
    return _case_by_target(
        {target: f"'{column}'" for target, column in UNIQUE_COLUMNS.items()}
    )


def validate_records(
    lines: DataFrame, targets: Sequence[str] = TARGETS, collated: bool = False
) -> DataFrame:
    """Validate fields, then the "key" and "unique" rules. Records with a null `rule` are loaded."""
    return reject_duplicates(validate_record_fields(lines, targets), targets, collated)


def reject_duplicates(
    records: DataFrame, targets: Sequence[str], collated: bool = False
) -> DataFrame:
    """Reject valid records that duplicate an earlier one, by `row_key` and then by `unique_value`.

    The records are materialized so that lines are parsed once, and partitioned by target so that
    each table reads only its own partition. Only keys are shuffled to find the duplicates, which
    are expected to be few.
    """
    write_options = {"partitionBy": "table_name"} if len(targets) > 1 else {}
    records = materialize(records, **write_options)
    valid_df = records.filter("rule IS NULL")
    key_duplicates = find_duplicates(valid_df, ["table_name", "row_key"], "line_seq")
    duplicate_dfs = [
        key_duplicates.selectExpr(
            "line_seq", "'key' AS lost_by", "string(NULL) AS lost_in"
        )
    ]
    if UNIQUE_COLUMNS.keys() & set(targets):
        deduped_df = valid_df.filter("unique_value IS NOT NULL").join(
            key_duplicates, "line_seq", "left_anti"
        )
        deduped_df = deduped_df.withColumn(
            "unique_value", unique_key("unique_value", collated)
        )
        value_duplicates = find_duplicates(
            deduped_df, ["table_name", "unique_value"], "line_seq"
        )
        violated_column = unique_column_name().alias("lost_in")
        duplicate_dfs.append(
            value_duplicates.select(
                "line_seq", lit("unique").alias("lost_by"), violated_column
            )
        )
    return (
        records.join(materialize(union_by_name(duplicate_dfs)), "line_seq", "left")
        .withColumns(
            {
                "rule": coalesce("rule", "lost_by"),
                "column_name": nvl("column_name", "lost_in"),
            }
        )
        .drop("lost_by", "lost_in")
    )


def build_cast_expressions(fields: Sequence[Field]) -> list[str]:
    """Build SQL expressions that cast `values` to named columns, skipping discarded fields."""
    # Use try_cast and get because Spark may evaluate a downstream filter before the target filter.
    return [
        f"try_cast(get(values, {position}) AS {field.type}) AS {field.name}"
        for position, field in enumerate(fields)
        if field.type != DISCARDED
    ]


def get_valid_rows(records: DataFrame, target: str, *extra_columns: str) -> DataFrame:
    """Return the valid records of a target table as typed rows, plus any `extra_columns`."""
    valid_df = records.filter(f"table_name = '{target}' AND rule IS NULL")
    return valid_df.selectExpr(
        *build_cast_expressions(CSV_FIELDS[target]), *extra_columns
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the invalid records to quarantine, redacting content that may contain a secret."""
    sensitive_targets = [
        t for t in TARGETS if any(field.secret for field in CSV_FIELDS[t])
    ]
    content = when(~col("table_name").isin(sensitive_targets), col("content"))
    rejected_df = records.filter("rule IS NOT NULL")
    return rejected_df.select(
        *POSITION_COLUMNS, "rule", "column_name", content.alias("content")
    )


def _case_by_target(expressions: Mapping[str, str]) -> Column:
    cases = " ".join(
        f"WHEN '{target}' THEN {sql}" for target, sql in expressions.items()
    )
    return expr(f"CASE table_name {cases} END")
