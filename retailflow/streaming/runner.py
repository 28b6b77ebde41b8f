"""Read a table as a stream and run the query until all available data is processed.

Every streaming job takes the same three folder arguments:

- `folder` holds the input feed, `<folder>/<table>.parquet`, a directory where new Parquet files
  land. Its tables also seed a new store.
- `store_folder` holds the store, which gets one new version per micro-batch. If omitted, the job
  does a dry run against a temporary store.
- `progress_folder` holds the checkpoint that tracks processed files. It defaults to a location
  inside the store.

A run stops once it has caught up. The next run resumes from the checkpoint, or starts from the
beginning if the store has since been rebuilt.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from retailflow.schema import TABLES
from retailflow.sources import files
from retailflow.sources.scratch import scratch_scope
from retailflow.sources.store import Store

# Split a backlog into at least this many batches, so an interruption loses only part of the work.
_BACKLOG_BATCHES = 3
_MAX_FILES_PER_BATCH = 2_000
_BYTES_PER_TASK = 32 * 2**20

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the RocksDB settings for off-heap state, excluding any already set on the session."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    return {key: _ROCKSDB_STATE_SETTINGS[key] for key in unset_keys}


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query copies them when it starts."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class StreamRunner:
    """Manages the input, store and checkpoint for a single run of a streaming job."""

    def __init__(
        self,
        spark: SparkSession,
        job_name: str,
        folder: str,
        store_folder: str | None,
        progress_folder: str | None,
    ):
        self.spark = spark
        self.folder = folder
        self.store = Store.open(spark, store_folder, seed=folder)
        self._progress = str(
            progress_folder or f"{self.store.folder}/_progress/{job_name}"
        )
        if build_id := self.store.marks.get("build"):
            self._progress += f"/build-{build_id}"

    def read(self, name: str, arrival_col: str) -> DataFrame:
        """Read a table as a stream. A single-file table is replayed in `arrival_col` order."""
        schema = TABLES[name].input_schema
        path = f"{self.folder}/{name}.parquet"
        if size_bytes := files.file_size(self.spark, path):
            path = self._cut_into_files(
                self.spark.read.schema(schema).parquet(path), size_bytes, arrival_col
            )
        num_files = len(self.spark.read.schema(schema).parquet(path).inputFiles())
        files_per_batch = min(
            max(math.ceil(num_files / _BACKLOG_BATCHES), 1), _MAX_FILES_PER_BATCH
        )
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(path)

    def catch_up(
        self,
        stream: DataFrame,
        publish_batch: Callable[[Store, DataFrame], Store],
        output_mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> Store:
        """Call `publish_batch` for every available micro-batch and return the resulting store.

        Spark replays an interrupted batch, so `publish_batch` must be idempotent.
        """

        def process_batch(batch: DataFrame, _batch_id: int) -> None:
            with scratch_scope(self.spark):
                latest_store = Store.open(
                    self.spark, self.store.folder, seed=self.folder
                )
                self.store = publish_batch(latest_store, batch)

        writer = (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{self._progress}/checkpoint")
            .trigger(availableNow=True)
        )
        with _override_session_settings(self.spark, settings or {}):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.store

    def _cut_into_files(self, df: DataFrame, size_bytes: int, arrival_col: str) -> str:
        """Split a single file, since Spark streams whole files. Resumed runs reuse the output."""
        marker_path = f"{self._progress}/arrivals.txt"
        if not files.exists(self.spark, marker_path):
            dir_name = f"arrivals-{uuid4().hex}"
            num_files = _BACKLOG_BATCHES * math.ceil(size_bytes / _BYTES_PER_TASK)
            df.repartitionByRange(num_files, arrival_col).write.parquet(
                f"{self._progress}/{dir_name}"
            )
            # Spark reads files in modification time order, but write tasks finish in any order.
            files.set_mtimes_in_name_order(self.spark, f"{self._progress}/{dir_name}")
            files.create_text(self.spark, marker_path, dir_name)
        return f"{self._progress}/{files.read_text(self.spark, marker_path)}"
