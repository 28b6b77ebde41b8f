"""A versioned store of Parquet tables with atomic multi-table commits.

Readers must never see a partial update across lines, totals, stock and ledger. A job therefore
writes only new Parquet folders (parts), then commits a numbered JSON manifest listing the parts of
every table. Readers use the latest manifest, so output from an interrupted job is never visible.

A job writes only the rows it changes. Updates and deletes go into a small patch part that is
applied at read time (merge-on-read) until `compact` rewrites the table.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from retailflow.operators.joins import (
    estimate_size_bytes,
    is_broadcastable,
    last_per_key,
    lookup_join,
    union_by_name,
    estimate_task_count,
)
from retailflow.schema import SHOP_TABLES, TABLES, Table
from retailflow.session import map_concurrently
from retailflow.sources import files, key_filters
from retailflow.sources.scratch import new_scratch_path

# Once a table has this many parts in one tier, publishing compacts them into the next tier.
MAX_PARTS = 32


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with `rows`. `last_id` is its id high-water mark, if known.

    Set `measured` to collect the maximum id during the write, which saves `Store.last_ids` a scan.
    """

    table: str
    rows: DataFrame
    last_id: int | None = None
    measured: bool = False


@dataclass(frozen=True)
class Append:
    """Append rows whose keys have never existed in the table."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Merge:
    """Upsert rows by key, or delete them where `removed` is true. Requires one row per key.

    Set `folded` to rewrite the table immediately (copy-on-write) when the merge affects much of
    it. Otherwise every read would join the table with a patch of nearly the same size.
    """

    table: str
    rows: DataFrame
    removed: Column | bool = False
    folded: bool = False


@dataclass(frozen=True)
class SwapPartitions:
    """Remove the `dropped` partitions and add those in `rows`, leaving all others unchanged."""

    table: str
    rows: DataFrame
    dropped: Collection[int]


Write = Replace | Append | Merge | SwapPartitions
MarkerValue = int | list | dict


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. None of this job's writes are visible; it is safe to retry."""


@dataclass
class TablePart:
    """One Parquet folder of a table. `last_id` is computed lazily.

    For tables written with `SwapPartitions`, `partitions` lists the part's active partitions.
    """

    path: str
    patch: bool = False
    measured: bool = False
    last_id: int | None = None
    tier: int = 0
    partitions: list[int] | None = None

    @property
    def seeded(self) -> bool:
        """Whether the part comes from a seed. Seed paths are full URIs; others are relative."""
        return ":/" in self.path


@dataclass(frozen=True)
class Store:
    """A snapshot of one store version. Writes return a new `Store` and leave this one unchanged.

    `marks` holds small metadata values that jobs commit with a version and read back later.
    """

    spark: SparkSession
    folder: str
    version: int = 0
    tables: Mapping[str, Sequence[TablePart]] = field(default_factory=dict)
    marks: Mapping[str, MarkerValue] = field(default_factory=dict)

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str | None, seed: str | None = None
    ) -> Store:
        """Open the latest version in `folder`, or a temporary dry-run store if it is None.

        A store with no versions is initialized from the shop tables in `seed`, a store or a plain
        folder. Seed tables are read in place, so they must not change until `compact` has run.
        """
        folder = str(folder or new_scratch_path(spark, "store"))
        version = _find_latest_version(spark, folder)
        if version:
            manifest = json.loads(
                files.read_text(spark, _manifest_path(folder, version))
            )
            tables = {
                name: [TablePart(**part) for part in parts]
                for name, parts in manifest["tables"].items()
            }
            return cls(spark, folder, version, tables, manifest["marks"])
        if seed is None:
            return cls(spark, folder)
        seed_store = cls.open(spark, files.qualify_path(spark, seed))
        tables = {
            name: [replace(part, path=seed_store._locate(part)) for part in parts]
            for name, parts in (seed_store.tables or seed_store._plain_tables()).items()
        }
        return cls(spark, folder, 0, tables, seed_store.marks)

    def read(self, name: str) -> DataFrame:
        """Return a table's current rows, or an empty DataFrame if it was never written."""
        if name not in self._frames:
            self._frames[name] = self._patched(TABLES[name], self.tables.get(name, []))
        return self._frames[name]

    def written_rows(self, name: str) -> int:
        """Count the rows in all parts, including patches: a cheap upper bound on table size."""
        return self._scan(TABLES[name], self.tables.get(name, [])).count()

    def written_bytes(self, name: str) -> int:
        """Estimate the size in bytes of a table's parts, including patches."""
        return estimate_size_bytes(self._scan(TABLES[name], self.tables.get(name, [])))

    def has_unique_keys(self, name: str) -> bool:
        """Check that keys are non-null and unique across base parts and within each patch."""
        table = TABLES[name]
        # Base rows have a null `_position`, so one scan separates them from each patch's rows.
        df = self._scan(table, self.tables.get(name, []), ", _position int")
        partitioned = df.repartition(
            estimate_task_count(self.spark, self.written_bytes(name)), *table.key
        )
        row_num = row_number().over(
            Window.partitionBy(*table.key, "_position").orderBy(*table.key)
        )
        is_invalid = " OR ".join(
            ["nth > 1", *(f"{column} IS NULL" for column in table.key)]
        )
        return not partitioned.withColumn("nth", row_num).filter(is_invalid).count()

    def last_ids(self, *names: str) -> dict[str, int]:
        """Return each table's id high-water mark, or 0 if none. Deleted ids are not reused.

        Each part is scanned only once, because the next manifest records the result.
        """

        def compute_last_id(item: tuple[Table, TablePart]) -> None:
            table, part = item
            part.last_id = (
                self._scan(table, [part]).agg(F.max(table.id_column)).first()[0]
            )
            part.measured = True

        def get_max_id(parts: Sequence[TablePart]) -> int:
            return max(
                (part.last_id for part in parts if part.last_id is not None), default=0
            )

        table_parts = [
            (TABLES[name], part) for name in names for part in self.tables.get(name, [])
        ]
        map_concurrently(
            self.spark,
            compute_last_id,
            [item for item in table_parts if not item[1].measured],
        )
        return {name: get_max_id(self.tables.get(name, [])) for name in names}

    def reserve_ids(self, last_ids: Mapping[str, int]) -> None:
        """Raise the id high-water marks of tables with a staged `Replace` to at least these ids."""
        for name, current_last_id in self.last_ids(*last_ids).items():
            self.tables[name][0].last_id = max(current_last_id, last_ids[name])

    def state(self, name: str) -> list[str]:
        """Return a table's part names, which change if and only if the table is written."""
        return [part.path.rpartition("/")[2] for part in self.tables.get(name, [])]

    def keys_written_since(self, name: str, state: Sequence[str]) -> DataFrame | None:
        """Return the keys inserted, updated or deleted since `state`, or None after a rewrite."""
        if self.state(name)[: len(state)] != state:
            return None
        table = TABLES[name]
        return self._scan(table, self.tables.get(name, [])[len(state) :]).select(
            table.key
        )

    def read_since(self, name: str, state: Sequence[str]) -> DataFrame:
        """Return a superset of the current rows for `keys_written_since`, without a full scan."""
        parts = enumerate(self.tables.get(name, []))
        parts_to_read = [
            part for index, part in parts if part.patch or index >= len(state)
        ]
        return self._patched(TABLES[name], parts_to_read)

    def appended_since(self, name: str, state: Sequence[str]) -> DataFrame | None:
        """Return the rows appended since `state`, or None if the writes were not append-only."""
        new_parts = self.tables.get(name, [])[len(state) :]
        if self.state(name)[: len(state)] != state or any(
            part.patch for part in new_parts
        ):
            return None
        return self._scan(TABLES[name], new_parts)

    def partitions(self, name: str) -> list[int]:
        """Return the active partitions written by `SwapPartitions`, in ascending order."""
        return sorted(
            value
            for part in self.tables.get(name, [])
            for value in part.partitions or ()
        )

    def emptied(self) -> Store:
        """Return a copy with no tables and a new `build` marker, for a full rebuild."""
        return replace(self, tables={}, marks={"build": self.version + 1})

    def unseeded(self, name: str) -> Store:
        """Exclude a seed table from an unpublished store. A published store is returned as is."""
        tables = {other: parts for other, parts in self.tables.items() if other != name}
        return self if self.version else replace(self, tables=tables)

    def stage(self, writes: Iterable[Write]) -> Store:
        """Stage writes, visible only to the returned store. Allows at most one merge per table."""
        writes = list(writes)
        tables = dict(self.tables)
        for write, part in zip(
            writes, map_concurrently(self.spark, self._write, writes)
        ):
            old_parts = (
                [] if isinstance(write, Replace) else tables.get(write.table, [])
            )
            if isinstance(write, SwapPartitions):
                remaining = (
                    (old, set(old.partitions or ()) - set(write.dropped))
                    for old in old_parts
                )
                old_parts = [
                    replace(old, partitions=sorted(active))
                    for old, active in remaining
                    if active
                ]
            tables[write.table] = [*old_parts, part]
        staged = replace(self, tables=tables)
        to_rewrite = [
            write.table for write in writes if isinstance(write, Merge) and write.folded
        ]
        return (
            staged._rewritten({name: staged.read(name) for name in to_rewrite})
            if to_rewrite
            else staged
        )

    def publish(self, writes: Iterable[Write] = (), **marks: MarkerValue) -> Store:
        """Atomically commit these writes and all staged writes as the next version."""
        staged = self.stage(writes)._with_small_parts_gathered()
        published = replace(
            staged, version=self.version + 1, marks={**self.marks, **marks}
        )
        tables = {
            name: [asdict(part) for part in parts]
            for name, parts in staged.tables.items()
        }
        manifest = json.dumps({"tables": tables, "marks": published.marks}, indent=1)
        try:
            files.create_text(
                self.spark, _manifest_path(self.folder, published.version), manifest
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.folder} has changed since it was opened"
            ) from error
        return published

    def compact(self, *table_names: str) -> Store:
        """Compact the given tables (default: all) into one sorted, seed-independent part each.

        The table contents do not change.
        """

        def read_sorted(name: str) -> DataFrame:
            sort_cols = TABLES[name].sort_order
            return (
                self.read(name)
                .repartitionByRange(*sort_cols)
                .sortWithinPartitions(sort_cols)
            )

        candidates = [
            name
            for name, parts in self.tables.items()
            if len(parts) > 1 or parts[0].seeded
        ]
        names = [
            name
            for name in table_names or candidates
            if name in candidates and not self.partitions(name)
        ]
        return self._rewritten({name: read_sorted(name) for name in names}).publish()

    def _rewritten(self, tables: Mapping[str, DataFrame]) -> Store:
        """Stage a rewrite of each table as a single part, preserving id high-water marks."""
        staged = self.stage(Replace(name, df) for name, df in tables.items())
        for name, last_id in self.last_ids(*(set(tables) & set(SHOP_TABLES))).items():
            (part,) = staged.tables[name]
            part.last_id, part.measured = last_id, True
        return staged

    @cached_property
    def _frames(self) -> dict[str, DataFrame]:
        """DataFrames cached by table name, so that a job lists each table's files only once."""
        return {}

    def _patched(self, table: Table, parts: Sequence[TablePart]) -> DataFrame:
        base_df = self._scan(table, [part for part in parts if not part.patch])
        patches = [part for part in parts if part.patch]
        if not patches:
            return base_df
        patch_df = self._scan(table, patches)
        num_tasks = None
        if is_broadcastable(patch_keys := patch_df.select(table.key)):
            unchanged_df = base_df.join(patch_keys, table.key, "left_anti")
        else:
            # Spark would size tasks by compressed bytes, leaving millions of rows to sort in each.
            num_tasks = estimate_task_count(
                self.spark, estimate_size_bytes(base_df) + estimate_size_bytes(patch_df)
            )
            # Use an outer join, as the optimizer would push an anti join below the repartition.
            patch_keys = patch_keys.withColumn("_patched", lit(True))
            flagged_df = lookup_join(
                base_df.repartition(num_tasks, *table.key), patch_keys, table.key
            )
            unchanged_df = flagged_df.filter("_patched IS NULL").drop("_patched")
        upserts_df = self._latest(table, patches, num_tasks).filter("NOT _removed")
        return unchanged_df.unionByName(upserts_df.select(table.columns))

    def _with_small_parts_gathered(self) -> Store:
        """Compact small parts by tier to limit their number. A row is rewritten once per tier."""
        store = self
        for name in self.tables:
            while (compacted := store._with_last_tier_gathered(name)) is not store:
                store = compacted
        return store

    def _with_last_tier_gathered(self, name: str) -> Store:
        table, parts = TABLES[name], self.tables[name]
        tier_parts = [part for part in parts[1:] if part.tier == parts[-1].tier]
        if len(tier_parts) < MAX_PARTS or self.partitions(name):
            return self
        retained_parts = parts[: -len(tier_parts)]
        store = replace(self, tables={**self.tables, name: retained_parts})
        if base_parts := [part for part in tier_parts if not part.patch]:
            store = store.stage([Append(name, self._scan(table, base_parts))])
        if patches := [part for part in tier_parts if part.patch]:
            store = store.stage(
                [Merge(name, self._latest(table, patches), col("_removed"))]
            )
        for part in store.tables[name][len(retained_parts) :]:
            part.tier = tier_parts[0].tier + 1
        return store

    def _plain_tables(self) -> dict[str, list[TablePart]]:
        return {
            name: [TablePart(f"{name}.parquet")]
            for name in SHOP_TABLES
            if files.exists(self.spark, f"{self.folder}/{name}.parquet")
        }

    def _locate(self, part: TablePart) -> str:
        return part.path if part.seeded else f"{self.folder}/{part.path}"

    def _scan(
        self, table: Table, parts: Sequence[TablePart], extra_ddl: str = ""
    ) -> DataFrame:
        schema = table.store_schema + extra_ddl
        if not parts:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins.
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).options(**key_filters.READ_OPTIONS)
        if not table.partition_by:
            return reader.parquet(*map(self._locate, parts))

        def read_active_partitions(part: TablePart) -> DataFrame:
            part_df = reader.parquet(self._locate(part))
            partition_col = col(table.partition_by)
            return (
                part_df
                if part.partitions is None
                else part_df.filter(partition_col.isin(part.partitions))
            )

        # Partition discovery handles one root path at a time and puts the partition column last.
        df = union_by_name(map(read_active_partitions, parts))
        return df.select(*dict.fromkeys([*table.columns, *df.columns]))

    def _latest(
        self, table: Table, patches: Sequence[TablePart], num_tasks: int | None = None
    ) -> DataFrame:
        df = self._scan(table, patches, ", _removed boolean, _position int")
        if len(patches) == 1:
            return df
        partitioned = df.repartition(num_tasks, *table.key) if num_tasks else df
        return last_per_key(partitioned, table.key, "_position")

    def _write(self, write: Write) -> TablePart:
        table, df = TABLES[write.table], write.rows
        part = TablePart(
            f"{table.name}/{self.version + 1}-{uuid4().hex}", isinstance(write, Merge)
        )
        select_exprs = [
            f"CAST({f.name} AS {f.store_type}) AS {f.name}" for f in table.fields
        ]
        if part.patch:
            df = df.withColumn("_removed", lit(write.removed))
            select_exprs += [
                "_removed",
                f"{len(self.tables.get(table.name, []))} AS _position",
            ]
        path = self._locate(part)
        options = key_filters.get_write_options(self.spark, table)
        df = df.selectExpr(*select_exprs)
        observation = Observation()
        if observe_last_id := isinstance(write, Replace) and write.measured:
            df = df.observe(observation, F.max(table.id_column).alias("last_id"))
        df.write.save(path, "parquet", None, table.partition_by, **options)
        if observe_last_id:
            part.last_id, part.measured = observation.get["last_id"], True
        elif isinstance(write, Replace) and write.last_id is not None:
            part.last_id, part.measured = write.last_id, True
        if isinstance(write, SwapPartitions):
            partition_dirs = files.list_subfolders(self.spark, path)
            part.partitions = sorted(
                int(name.partition("=")[2]) for name in partition_dirs
            )
        return part


def _manifest_path(folder: str, version: int) -> str:
    return f"{folder}/_versions/{version:010d}.json"


def _find_latest_version(spark: SparkSession, folder: str) -> int:
    """Return the latest version (0 if none), using binary search to avoid a directory listing."""
    low, high = 0, 1
    while files.exists(spark, _manifest_path(folder, high)):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        if files.exists(spark, _manifest_path(folder, mid)):
            low = mid
        else:
            high = mid
    return low
