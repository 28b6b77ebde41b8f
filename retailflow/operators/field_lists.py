"""Parse CSV records with a caller-supplied field list and compute derived columns."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, expr, isnull, lit, when

from retailflow.errors import BatchRejectedError
from retailflow.functions.csv_fields import DISCARDED
from retailflow.operators.constraints import (
    build_column_checks,
    cast_to_field_type,
    with_defaults,
)
from retailflow.operators.records import (
    POSITION_COLUMNS,
    TARGETS,
    split_records,
    build_cast_expressions,
    with_first_error,
)
from retailflow.schema import MONEY, SHOP_TABLES, TABLES, YEAR, Field, Table

_DISCARD_MARKER = "-"
_VARIABLE_TYPES = {
    "text": "string",
    "id": "bigint",
    "int": "int",
    "year": YEAR,
    "money": MONEY,
    "date": "date",
}
_VARIABLE_PATTERN = re.compile(
    rf"@([a-z][a-z0-9_]*)(?::({'|'.join(_VARIABLE_TYPES)}))?"
)


@dataclass(frozen=True)
class FieldList:
    """Positional field mapping for a file, with Spark SQL `formulas` for derived columns.

    A field is a table column, "-" to discard the value without validation, or a variable such as
    "@street" or "@net:money", which is nullable and has no default. The types are text, id, int,
    year, money and date. Formulas can reference the input values of variables and listed columns.
    """

    fields: Sequence[str]
    formulas: Mapping[str, str] = field(default_factory=dict)

    def sets(self, column: str) -> bool:
        """Return whether a column is read or computed, rather than left to its default."""
        return column in self.fields or column in self.formulas

    def rules(self, table: Table) -> list[Field]:
        """Return the definition of each field. Raise if the list is invalid for the table."""
        readable_fields = {
            f.name: f for f in table.fields if f.type in _VARIABLE_TYPES.values()
        }

        def resolve_field(name: str) -> Field:
            if name == _DISCARD_MARKER:
                return Field(name, DISCARDED, optional=True)
            if (variable := _VARIABLE_PATTERN.fullmatch(name)) and variable[
                1
            ] not in table.columns:
                return Field(
                    variable[1], _VARIABLE_TYPES[variable[2] or "text"], optional=True
                )
            if name not in readable_fields:
                raise BatchRejectedError(
                    f"{name} is no new variable or field of {table.name}"
                )
            return readable_fields[name]

        input_fields = [resolve_field(name) for name in self.fields]
        names = [f.name for f in input_fields if f.type != DISCARDED]
        if not input_fields or len(set(names)) < len(names):
            raise BatchRejectedError(
                f"The list for {table.name} is empty or has a field twice"
            )
        if unknown_columns := self.formulas.keys() - set(table.columns):
            raise BatchRejectedError(
                f"{table.name} has no column {', '.join(sorted(unknown_columns))}"
            )
        return input_fields


FieldLists = Mapping[str, FieldList]


def validate_field_lists(
    spark: SparkSession, field_lists: FieldLists, now: datetime
) -> None:
    """Raise if a field list or formula has an unresolved reference. Does not read any data."""
    empty_lines = spark.createDataFrame([], TABLES["import_lines"].input_schema)
    for target, field_list in field_lists.items():
        if target not in TARGETS:
            raise BatchRejectedError(f"{target} is no table that can be loaded")
        try:
            validate_mapped_records(empty_lines, target, field_list, now)
        except AnalysisException as error:
            raise BatchRejectedError(
                f"Wrong formula for {target}: {error.getMessage()}"
            ) from error


def validate_mapped_records(
    lines: DataFrame, target: str, field_list: FieldList, now: datetime
) -> DataFrame:
    """Validate records like `validate_record_fields`, returning typed columns instead of `values`.

    Input fields are validated first. Then formulas are evaluated, the remaining columns get their
    defaults, and the column constraints are checked again on the complete row.
    """
    table = SHOP_TABLES[target]
    input_fields = field_list.rules(SHOP_TABLES[target])
    source_columns_sql = ", ".join([*POSITION_COLUMNS, "content"])
    parsed_df = with_first_error(
        split_records(lines, {target: input_fields})
    ).selectExpr(
        f"struct({source_columns_sql}) AS _place",
        "IF(rule IS NULL, NULL, struct(rule, column_name)) AS _fault",
        *build_cast_expressions(input_fields),
    )
    derived_columns = {
        name: when(isnull("_fault"), expr(sql))
        for name, sql in field_list.formulas.items()
    }
    first_error = coalesce("_fault", *build_column_checks(table.fields))
    unique_field = table.unique_field
    validated_df = with_defaults(
        parsed_df.withColumns(derived_columns), table, now
    ).select(
        "_place.*",
        first_error["rule"].alias("rule"),
        first_error["column_name"].alias("column_name"),
        *(cast_to_field_type(f).alias(f.name) for f in table.fields),
    )
    key_columns = {
        "row_key": concat_ws(",", *table.key),
        "unique_value": (
            col(unique_field.name) if unique_field else lit(None).cast("string")
        ),
    }
    return validated_df.withColumns(key_columns)
