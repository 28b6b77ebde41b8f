"""CSV deliveries, given as a folder of files or as an `import_lines` table with one row per line.

Bindings route files to target tables. Each maps a path pattern, relative to the folder and with `*`
as a wildcard, to a table, and the first match wins. Without bindings, the target is inferred from
the name of the file or a parent folder: `books.csv`, `books_0002.csv` and `books/monday.csv` all
load into `books`. Files are loaded in path order.

The folder is listed up front, and that inventory determines what is read. This way empty files are
tracked too, as are files that Spark would skip because of their names.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    format_string,
    from_json,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
)

from retailflow.errors import BatchRejectedError
from retailflow.operators.joins import lookup_join, union_by_name
from retailflow.operators.records import CSV_FIELDS, TARGETS, is_record
from retailflow.operators.running import with_slice_index
from retailflow.schema import TABLES
from retailflow.sources import files
from retailflow.sources.scratch import materialize, new_scratch_path
from retailflow.sources.tables import read_table

Bindings = Mapping[str, str]

FILE_KEY = ["table_name", "file_name"]

# File names that Spark's readers skip. These files are read from copies, up to a total size limit.
_HIDDEN_FILE_PATTERN = re.compile(r"(^|/)[_.][^/]*$|\._COPYING_$")
_MAX_COPIED_BYTES = 2**32
# Temporary and metadata files left by writers, which are never bound to a target by folder name.
_WRITER_ARTIFACT_PATTERN = re.compile(
    r"(^|/)(_temporary/|[_.][^/]*(?<!\.csv)$)|\._COPYING_$"
)
_TABLE_NAME_AFFIX_PATTERN = re.compile(r"(?i)^table_name=|([_-][0-9]+)?\.csv$")
_BLOCK_SCHEMA = pa.schema(
    dict.fromkeys(("path", *FILE_KEY), pa.string())
    | dict.fromkeys(("block", "seq_shift", "no_shift"), pa.int64())
)


class DeliveredFile(NamedTuple):
    """A file's path relative to the delivery folder, its size in bytes and its target table."""

    name: str
    size: int
    target: str | None


@dataclass(frozen=True)
class Delivery:
    """A delivery folder. `inventory` lists its files in load order, or is None for a table."""

    spark: SparkSession
    folder: str
    inventory: Sequence[DeliveredFile] | None = None
    idle_bindings: Sequence[str] = ()

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, bindings: Bindings | None = None
    ) -> Delivery:
        """List the files, resolve their targets and record any bindings that match no file.

        An `import_lines` table already specifies its targets, so bindings do not apply to it.
        """
        if files.exists(spark, f"{folder}/import_lines.parquet"):
            return cls(spark, str(folder))
        sizes = files.list_file_sizes(spark, folder)
        inventory = [
            DeliveredFile(name, sizes[name], _resolve_target(name, bindings))
            for name in sorted(sizes)
        ]
        unmatched_bindings = [
            pattern
            for pattern in bindings or ()
            if not any(_matches_glob(pattern, name) for name in sizes)
        ]
        return cls(spark, str(folder), inventory, unmatched_bindings)

    def lines(self, targets: Collection[str] | None = None) -> DataFrame:
        """Read the UTF-8 files into the `import_lines` schema, optionally only for `targets`.

        Lines from files with no target have a null `table_name`.
        """
        if self.inventory is None:
            lines = read_table(self.spark, self.folder, "import_lines")
            return (
                lines
                if targets is None
                else lines.filter(col("table_name").isin(*targets))
            )
        selected_files = [
            file for file in self.inventory if targets is None or file.target in targets
        ]
        if non_empty_files := [file for file in selected_files if file.size]:
            return self._numbered_lines(non_empty_files)
        return self.spark.createDataFrame(
            [], TABLES["import_lines"].input_schema
        ).limit(0)

    def per_file(self, lines: DataFrame) -> DataFrame:
        """Return each file's `line_count` and `skipped_count` (headers and empty lines)."""
        dfs = [lines.select(*FILE_KEY, "line_no", (~is_record()).alias("skipped"))]
        if empty_files := [file for file in self.inventory or () if not file.size]:
            names, _, targets = zip(*empty_files)
            empty_files_table = pa.table(
                [pa.array(targets, pa.string()), pa.array(names)], FILE_KEY
            )
            dfs.append(self.spark.createDataFrame(empty_files_table))
        return (
            union_by_name(dfs)
            .groupBy(FILE_KEY)
            .agg(
                count("line_no").alias("line_count"),
                count_if("skipped").alias("skipped_count"),
            )
        )

    def fed(self, targets: Sequence[str]) -> list[str]:
        """Return the targets that have a non-empty file, even if it only contains a header."""
        if self.inventory is None:
            present_targets = (
                self.lines(targets).agg(collect_set("table_name")).first()[0]
            )
        else:
            present_targets = {file.target for file in self.inventory if file.size}
        return [target for target in targets if target in present_targets]

    def _numbered_lines(self, listed: Sequence[DeliveredFile]) -> DataFrame:
        """Read files in parallel blocks and derive line numbers from the per-block line counts."""
        paths = self._readable_paths(listed)
        reader = self.spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
        text_df = reader.text(escaped_paths, lineSep="\n", recursiveFileLookup=True)
        if (num_input_files := len(text_df.inputFiles())) != len(listed):
            raise BatchRejectedError(
                f"Only {num_input_files} of {len(listed)} files can be read"
            )
        path = replace(expr("parse_url(path, 'PATH')"), lit("+"), lit("%2B"))
        # Materialize, because the ids that order the lines in a block are not stable across scans.
        lines = materialize(
            text_df.select(
                col("_metadata.file_path").alias("path"),
                col("_metadata.file_block_start").alias("block"),
                monotonically_increasing_id().alias("position"),
                col("value").alias("content"),
            )
        )
        # Safe to collect: one row per block, as many as Spark itself lists to plan the scan.
        block_stats_df = lines.groupBy("path", "block").agg(
            count("*"), F.min("position")
        )
        index_by_path = {
            files.get_absolute_path(self.spark, file_path): file_index
            for file_index, file_path in enumerate(paths)
        }
        block_stats = block_stats_df.select(url_decode(path), "*").collect()
        blocks, total_lines, file_offsets = [], 0, {}
        for file_index, url, block, line_count, min_position in sorted(
            (index_by_path[file_path], *rest) for file_path, *rest in block_stats
        ):
            seq_offset = total_lines - min_position + 1
            file = listed[file_index]
            offsets = seq_offset, seq_offset - file_offsets.setdefault(
                file_index, total_lines
            )
            blocks.append(
                dict(
                    zip(
                        _BLOCK_SCHEMA.names,
                        (url, file.target, file.name, block, *offsets),
                    )
                )
            )
            total_lines += line_count
        offsets_df = self.spark.createDataFrame(
            pa.Table.from_pylist(blocks, _BLOCK_SCHEMA)
        )
        return lookup_join(lines, offsets_df, ["path", "block"], "inner").selectExpr(
            "position + seq_shift AS line_seq",
            *FILE_KEY,
            "position + no_shift AS line_no",
            "content",
        )

    def _readable_paths(self, listed: Sequence[DeliveredFile]) -> list[str]:
        hidden_files = [
            file for file in listed if _HIDDEN_FILE_PATTERN.search(file.name)
        ]
        if sum(file.size for file in hidden_files) > _MAX_COPIED_BYTES:
            raise BatchRejectedError(
                f"Rename the files that Spark skips, such as {hidden_files[0].name}"
            )
        paths = {file: f"{self.folder}/{file.name}" for file in listed}
        for file in hidden_files:
            # Keep the file extension, since Spark uses it to detect compression.
            scratch_path = (
                new_scratch_path(self.spark, "file")
                + re.search(r"(\.[a-z0-9]+)?$", file.name)[0]
            )
            files.copy(self.spark, paths[file], scratch_path)
            paths[file] = scratch_path
        return list(paths.values())


def read_delivery(
    spark: SparkSession, folder: str, bindings: Bindings | None = None
) -> DataFrame:
    """Read a delivery's lines for all targets, from either CSV files or an `import_lines` table."""
    return Delivery.open(spark, folder, bindings).lines(TARGETS)


def write_csv_folder(
    lines: DataFrame, folder: str, targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Write delivery lines to a new folder as CSV files, preserving their load order.

    Each target is split into evenly sized files with their own headers, so no single task has to
    write an entire oversized source file. Returns each written line's `file_name` and `line_no`,
    plus a `delivered` struct with its original `line_seq`, `file_name` and `line_no` in `lines`.
    """
    records_df = lines.filter(col("table_name").isin(*targets) & (col("line_no") != 1))
    sliced_df = with_slice_index(records_df, ["table_name"], ["line_seq"], "piece")
    sliced_df = sliced_df.withColumn(
        "file", expr("lpad(string(piece), 5, '0') || '.csv'")
    )
    partition_columns = ["table_name", "file"]
    row_number = F.row_number().over(
        Window.partitionBy(*partition_columns).orderBy("line_seq")
    )
    headers = {
        t: ",".join(field.name for field in CSV_FIELDS[t]) + "\n" for t in targets
    }
    header = when(
        row_number == 1, _to_map_literal(headers)[col("table_name")]
    ).otherwise("")
    text_df = sliced_df.withColumn("text", concat(header, "content"))
    sorted_df = text_df.sortWithinPartitions(*partition_columns, "line_seq").select(
        *partition_columns, "text"
    )
    sorted_df.write.partitionBy(partition_columns).text(str(folder))
    return sliced_df.select(
        struct("line_seq", "file_name", "line_no").alias("delivered"),
        format_string("table_name=%s/file=%s", *partition_columns).alias("file_name"),
        (row_number + 1).alias("line_no"),
    )


def restore_original_positions(
    records_df: DataFrame, positions_df: DataFrame
) -> DataFrame:
    """Restore records' original positions using the mapping returned by `write_csv_folder`."""
    written_df = records_df.withColumn(
        "file_name", substring_index("file_name", "/", 2)
    )
    original_columns = {
        name: col("delivered")[name] for name in ("line_seq", "file_name", "line_no")
    }
    return (
        written_df.join(positions_df, ["file_name", "line_no"])
        .withColumns(original_columns)
        .drop("delivered")
    )


def _to_map_literal(texts: Mapping[str, str]) -> Column:
    return from_json(lit(json.dumps(texts)), "map<string, string>")


def _matches_glob(path: str, name: str) -> bool:
    return bool(
        re.fullmatch(".*".join(map(re.escape, path.split("*"))), name, re.DOTALL)
    )


def _resolve_target(name: str, bindings: Bindings | None) -> str | None:
    """Return the target table of the first binding that matches the file.

    If `bindings` is None, use the last path segment that names a target.
    """
    if bindings is not None:
        return next(
            (
                target
                for pattern, target in bindings.items()
                if _matches_glob(pattern, name)
            ),
            None,
        )
    segments = (
        [] if _WRITER_ARTIFACT_PATTERN.search(name) else reversed(name.split("/"))
    )
    return next(
        (
            table_name
            for segment in segments
            if (table_name := _TABLE_NAME_AFFIX_PATTERN.sub("", segment)) in TARGETS
        ),
        None,
    )
