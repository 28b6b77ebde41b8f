"""Control totals: counts and sums per table or check, including rows where all are zero."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import DecimalType

from retailflow.functions.money import money_sum, coalesce_zero
from retailflow.operators.joins import union_by_name
from retailflow.schema import MONEY_SUM


def sum_metrics_by_label(
    label_column: str, labels: Sequence[str], metric_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Return one row per label with the sum of each metric column.

    Each input has `label_column` and any subset of the metrics. The inputs are unioned and
    aggregated once, since aggregating them separately would cost one stage per table.
    """
    combined_df = union_by_name(metric_dfs)
    labels_df = combined_df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(labels))).alias(label_column)
    )

    def sum_metric(name: str) -> Column:
        is_money = isinstance(combined_df.schema[name].dataType, DecimalType)
        return (money_sum(name) if is_money else coalesce_zero(F.sum(name))).alias(name)

    aggregates = [
        sum_metric(name) for name in combined_df.columns if name != label_column
    ]
    return (
        union_by_name([combined_df, labels_df]).groupBy(label_column).agg(*aggregates)
    )


def build_row_metrics(
    df: DataFrame, table_name: str, control_expr: str = "0", *extra_exprs: str
) -> DataFrame:
    """Select per-row metrics: `row_count`, `control_expr` as `control_sum`, and `extra_exprs`."""
    control_sum = f"CAST({control_expr} AS {MONEY_SUM}) AS control_sum"
    return df.selectExpr(
        f"'{table_name}' AS table_name", "1 AS row_count", control_sum, *extra_exprs
    )
