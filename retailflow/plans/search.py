"""Search rows by name, title or email using the Unicode collation.

Can also be used to check whether a value that must be unique is already in use.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from retailflow.functions.text import collation_key
from retailflow.operators.joins import lookup_join
from retailflow.schema import SHOP_TABLES
from retailflow.sources.tables import Source, read_table

# All non-secret text fields, as "table.column".
SEARCHABLE_FIELDS = tuple(
    f"{table.name}.{field.name}"
    for table in SHOP_TABLES.values()
    for field in table.fields
    if field.max_length and not field.secret
)


def find(
    spark: SparkSession, source: Source, field: str, terms: list[str]
) -> DataFrame:
    """Look up a short list of terms in a field such as `customers.email`, matching by collation."""
    terms_df = spark.createDataFrame(pa.table({"term": pa.array(terms, pa.string())}))
    return match_terms(spark, source, field, terms_df)


def match_terms(
    spark: SparkSession, source: Source, field: str, terms: DataFrame
) -> DataFrame:
    """For each distinct `term`, summarize the rows whose full `field` value collates equal to it.

    `match_count` is the number of matching rows, `spelling_count` the number of distinct values
    among them, and `first_id` their lowest id, or null if none match. The empty string is a valid
    value; null terms are dropped. Rows are pre-aggregated by exact value, so the collation key of
    a value shared by many rows is computed only once.
    """
    if field not in SEARCHABLE_FIELDS:
        raise ValueError(f"{field} is none of {', '.join(SEARCHABLE_FIELDS)}")
    table_name, column = field.split(".")
    value_counts = (
        read_table(spark, source, table_name)
        .groupBy(column)
        .agg(
            count("*").alias("rows"),
            F.min(SHOP_TABLES[table_name].id_column).alias("id"),
        )
    )
    matches = value_counts.groupBy(collation_key(column).alias("collated")).agg(
        F.sum("rows").alias("match_count"),
        count("*").alias("spelling_count"),
        F.min("id").alias("first_id"),
    )
    distinct_terms = (
        terms.select("term")
        .dropna()
        .distinct()
        .withColumn("collated", collation_key("term"))
    )
    results = lookup_join(distinct_terms, matches, "collated").fillna(
        0, ["match_count", "spelling_count"]
    )
    return results.select(lit(field).alias("field"), *results.drop("collated").columns)
