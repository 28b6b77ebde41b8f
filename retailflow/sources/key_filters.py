"""Parquet options that let lookups of scattered ids read only the row groups containing them.

A table can be sorted by only one id, but lines are looked up by both line id and order id. Each
lookup column therefore gets a Parquet Bloom filter per row group, which is used by
`operators.joins.prune_by_keys`. A row group is tested against thousands of ids at once, so the
false positive rate must be about one in a million or lower. This costs up to eight bytes per
distinct id, which full scans never read.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from retailflow.schema import Table

# Session config for the number of rows per row group, which determines the cost of one id lookup.
ROW_GROUP_SETTING = "spark.retailflow.rowGroupRows"
_DEFAULT_ROW_GROUP_ROWS = 2**17
_BYTES_PER_ID, _FALSE_POSITIVES = 8, 1e-7
_MIN_BLOOM_FILTER_SIZE = 2**11

# Dictionary filtering decodes the dictionary again for every id, which costs more than the scan.
READ_OPTIONS = {"parquet.filter.dictionary.enabled": False}


def get_write_options(spark: SparkSession, table: Table) -> dict[str, object]:
    """Return write options that cap row group size and enable adaptively sized Bloom filters."""
    if not table.probed_columns:
        return {}
    row_group_rows = int(
        spark.conf.get(ROW_GROUP_SETTING, str(_DEFAULT_ROW_GROUP_ROWS))
    )
    max_filter_bytes = max(
        1 << (row_group_rows * _BYTES_PER_ID - 1).bit_length(), _MIN_BLOOM_FILTER_SIZE
    )
    options = {
        "parquet.block.row.count.limit": row_group_rows,
        "parquet.bloom.filter.max.bytes": max_filter_bytes,
        "parquet.bloom.filter.adaptive.enabled": True,
    }
    for column in table.probed_columns:
        column_options = {
            "parquet.enable.dictionary": False,
            "parquet.bloom.filter.enabled": True,
            "parquet.bloom.filter.fpp": _FALSE_POSITIVES,
            "parquet.bloom.filter.candidates.number": (
                max_filter_bytes // _MIN_BLOOM_FILTER_SIZE
            ).bit_length(),
        }
        options |= {f"{name}#{column}": value for name, value in column_options.items()}
    return options
