"""Reassemble CSV records whose quoted fields contain line breaks.

Spark's `multiLine` reader assigns a whole file to one task and silently repairs malformed quotes.
This module keeps files splittable. Each line either preserves the in-quotes state, toggles it, or
resets it to a value independent of earlier lines. The state after a line is therefore given by the
last reset and the number of toggles since, both of which are running aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from retailflow.functions.csv_fields import ends_in_quoted_field
from retailflow.operators.joins import lookup_join
from retailflow.operators.running import previous_non_null, running_count, with_running
from retailflow.sources.scratch import materialize

OPEN_QUOTE = "open_quote"

# Exceeds the number of line breaks that the fields of any table can hold.
MAX_LINES = 1000

_FILE_KEY = ["table_name", "file_name"]


def merge_multiline_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge the lines of each record and return (well-formed records, malformed records).

    A record takes the position of its first line, and a header is always one line. A record fails
    the "open_quote" `rule` if the file ends inside it, or otherwise "shape" if it exceeds
    `MAX_LINES` lines. Oversized records are returned in chunks of `MAX_LINES` lines, each with its
    own position, so no task has to hold the entire record.
    """
    content = col("content")
    opens_quote = ends_in_quoted_field(content)
    stays_open = ends_in_quoted_field(concat(lit('"'), content))
    quote_flags = {"opens": opens_quote, "stays_open": stays_open}
    flagged_lines = lines.withColumns(
        {name: (col("line_no") != 1) & flag for name, flag in quote_flags.items()}
    )
    is_toggle = expr("opens AND NOT stays_open")
    has_odd_toggles = col("flips") % 2 == 1
    reset_state = when(expr("opens = stays_open"), col("opens") != has_odd_toggles)
    is_continuation = coalesce("settled", lit(False)) != (has_odd_toggles != is_toggle)
    annotated_lines = with_running(
        materialize(flagged_lines),
        _FILE_KEY,
        ["line_seq"],
        {"flips": running_count(is_toggle)},
        {"settled": previous_non_null(reset_state)},
        {"last_start": previous_non_null(when(~is_continuation, col("line_no")))},
    )
    annotated_lines = materialize(
        annotated_lines.select(
            *lines.columns,
            when(is_continuation, col("last_start"))
            .otherwise(col("line_no"))
            .alias("start"),
            when(is_continuation, col("stays_open"))
            .otherwise(col("opens"))
            .alias("is_open"),
        )
    )

    record_key = [*_FILE_KEY, "start"]
    is_multiline = expr("is_open OR line_no <> start")
    is_unterminated = max_by("is_open", "line_no")
    failed_rule = when(is_unterminated, OPEN_QUOTE).when(
        count("*") > MAX_LINES, "shape"
    )
    errors = (
        annotated_lines.filter(is_multiline)
        .groupBy(record_key)
        .agg(failed_rule.alias("rule"))
        .dropna()
    )
    ordered_content = sort_array(collect_list(struct("line_no", "content")))["content"]
    chunks = annotated_lines.filter(is_multiline).groupBy(
        *record_key, expr(f"(line_no - start) DIV {MAX_LINES}")
    )
    chunks = chunks.agg(
        F.min("line_seq").alias("line_seq"),
        F.min("line_no").alias("line_no"),
        array_join(ordered_content, "\n").alias("content"),
    )
    merged_records = materialize(
        lookup_join(chunks, errors, record_key).select(*lines.columns, "rule")
    )
    single_line_records = annotated_lines.filter(~is_multiline).select(lines.columns)
    malformed_records = merged_records.filter("rule IS NOT NULL").withColumn(
        "column_name", lit(None).cast("string")
    )
    return (
        single_line_records.union(merged_records.filter("rule IS NULL").drop("rule")),
        malformed_records,
    )
