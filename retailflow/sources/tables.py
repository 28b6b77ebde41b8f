"""Read tables by name using their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from retailflow.schema import FEED_TABLES, PARTNERS, SHOP_TABLES, TABLES
from retailflow.sources import files
from retailflow.sources.store import Store

# A table source: a store folder, a plain folder with one `<name>.parquet` per table, or a mapping
# of table names to DataFrames loaded from any other source.
Source = str | Mapping[str, DataFrame]

# Tables derived from `partners`, mapped to their `kind` value and source columns.
_PARTNER_TABLE_MAPPINGS = {
    "suppliers": ("supplier", ["partner_id", "name", "contact"]),
    "authors": ("author", ["partner_id", "first_name", "name"]),
}


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read the named tables. Store tables share one version; feed tables are not versioned."""
    if isinstance(source, Mapping):
        return [source[name] for name in names]
    store = Store.open(spark, source)

    def read(name: str) -> DataFrame:
        if store.version and name not in FEED_TABLES:
            return store.read(name)
        if _is_stored_in_partners(spark, source, name):
            kind, columns = _PARTNER_TABLE_MAPPINGS[name]
            partners_df = read(PARTNERS.name).filter(f"kind = '{kind}'")
            return partners_df.select(columns).toDF(*TABLES[name].columns)
        return spark.read.schema(TABLES[name].input_schema).parquet(
            f"{source}/{name}.parquet"
        )

    return [read(name) for name in names]


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a single table by name."""
    return read_tables(spark, source, name)[0]


def read_snapshot(
    spark: SparkSession, source: Source, *names: str
) -> dict[str, DataFrame]:
    """Read the named tables into a reusable source, so multiple reports see the same version."""
    return dict(zip(names, read_tables(spark, source, *names)))


def read_shop_tables(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Read a snapshot of all shop tables in the source, with parent tables before child tables."""
    available_tables = list_tables(spark, source)
    names = [name for name in SHOP_TABLES if name in available_tables]
    if not names:
        raise FileNotFoundError(f"{source} holds no shop tables")
    return read_snapshot(spark, source, *names)


def list_tables(spark: SparkSession, source: Source) -> list[str]:
    """List the declared tables available in the source."""
    if isinstance(source, Mapping):
        return list(source)
    store = Store.open(spark, source)
    if store.version:
        return list(store.tables)
    return [
        name
        for name in TABLES
        if files.exists(spark, f"{source}/{name}.parquet")
        or _is_stored_in_partners(spark, source, name)
    ]


def _is_stored_in_partners(spark: SparkSession, folder: str, name: str) -> bool:
    return (
        name in _PARTNER_TABLE_MAPPINGS
        and not files.exists(spark, f"{folder}/{name}.parquet")
        and files.exists(spark, f"{folder}/{PARTNERS.name}.parquet")
    )
