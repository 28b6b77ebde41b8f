"""Word tokenization and text UDF helpers. A word is a lowercased run of letters, marks and digits."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, lower, regexp_extract_all
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from retailflow.operators.tasks import limit_arrow_batch_size

WORD_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def split_words(text: str) -> list[str]:
    """Split a Python string into lowercase words, for use inside a task."""
    return WORD_PATTERN.findall(text.lower())


def split_words_column(text: str | Column) -> Column:
    """Split a text column into an array of lowercase words. Null text yields an empty array."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(WORD_PATTERN.pattern), 0
    )


def apply_text_udf(
    func: Callable[[str], object], text: str | Column, return_type: str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF with the DDL type `return_type`.

    Null text is passed as an empty string.
    """
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts):
        return pa.array([func(value.as_py() or "") for value in texts], arrow_type)

    return arrow_udf(apply, spark_type)(text)


def apply_row_udf(
    func: Callable[..., object], return_type: str, *columns: str | Column
) -> Column:
    """Apply `func` to multiple columns, like `apply_text_udf`. Nulls are passed as None."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays):
        rows = ([value.as_py() for value in row] for row in zip(*arrays))
        return pa.array([func(*row) for row in rows], arrow_type)

    return arrow_udf(apply, spark_type)(*columns)
