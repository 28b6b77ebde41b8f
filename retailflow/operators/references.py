"""Referential integrity checks. A null foreign key is not a violation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from retailflow.operators.joins import flag_key_exists, union_by_name
from retailflow.schema import SHOP_TABLES, Field, Table


def get_checkable_references(
    table: Table, parents: Mapping[str, DataFrame]
) -> list[Field]:
    """Return the foreign key fields of `table` whose parent table is in `parents`."""
    return [field for field in table.references if field.parent in parents]


def find_broken_references(
    children: Mapping[str, DataFrame], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return `table_name`, `row_id`, `column_name` and `missing_id` per foreign key violation."""

    def find_orphans(table: Table, field: Field) -> DataFrame:
        non_null_df = children[table.name].filter(col(field.name).isNotNull())
        return non_null_df.join(
            parents[field.parent], field.name, "left_anti"
        ).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id_column} AS row_id",
            f"'{field.name}' AS column_name",
            f"{field.name} AS missing_id",
        )

    tables = [SHOP_TABLES[name] for name in children]
    return union_by_name(
        find_orphans(table, field)
        for table in tables
        for field in get_checkable_references(table, parents)
    )


def with_broken_reference(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add `broken_reference`: the first foreign key column with no matching parent, or null."""
    df = df.withColumn("broken_reference", lit(None).cast("string"))
    for field in get_checkable_references(table, parents):
        violated_column = when(
            expr(f"{field.name} IS NOT NULL AND NOT parent_known"), field.name
        )
        df = (
            flag_key_exists(df, parents[field.parent], field.name, "parent_known")
            .withColumn(
                "broken_reference", coalesce("broken_reference", violated_column)
            )
            .drop("parent_known")
        )
    return df
