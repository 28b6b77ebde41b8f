"""Run Python functions in Spark tasks via Arrow, holding few Python objects in memory at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

import retailflow

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(retailflow)

_ROWS_PER_CHUNK = 512
_IDS_AT_ONCE = 1_000_000
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size, unless it has been configured explicitly.

    The JVM (off-heap) and the Python worker each use several times the batch size, so with Spark's
    default, executors that read long strings exceed their memory overhead.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches.

    `func` must yield tuples that match the DDL string `output_schema`.
    """
    limit_arrow_batch_size(df.sparkSession)
    spark_schema = DataType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches):
        output_rows = iter(func(batches))
        while chunk := list(islice(output_rows, _ROWS_PER_CHUNK)):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    """Like `map_batches`, but `func` receives each partition's rows as tuples."""
    return map_batches(df, lambda batches: func(_iter_tuples(batches)), output_schema)


def compute_partial_counts(df: DataFrame, key: str) -> DataFrame:
    """Return partial counts of the non-null ids in `key`. Sum `rows` per id for the full count.

    Spark's own partial aggregation keeps all of a task's ids in one hash table. This version
    flushes after a fixed number of rows, so it pre-aggregates hot keys in bounded memory.
    """

    def count_partition(batches):
        for first_batch in batches:
            buffer = [first_batch]
            while (
                sum(map(len, buffer)) < _IDS_AT_ONCE
                and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
            ids = pa.Table.from_batches(buffer)[0].to_numpy()
            yield pa.record_batch(
                list(np.unique(ids, return_counts=True)), names=[key, "rows"]
            )

    ids = df.selectExpr(f"bigint({key}) AS {key}").where(f"{key} IS NOT NULL")
    return ids.mapInArrow(count_partition, f"{key} long, rows long")


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_CHUNK):
            columns = batch.slice(start, _ROWS_PER_CHUNK).columns
            yield from zip(*(column.to_pylist() for column in columns))
