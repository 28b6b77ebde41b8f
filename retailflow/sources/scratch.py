"""Intermediate results, stored in the cluster's shared directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from retailflow.session import map_concurrently
from retailflow.sources.files import ManagedFolder

_application_folders: dict[str, ManagedFolder] = {}
_scope_folder: ContextVar[ManagedFolder | None] = ContextVar(
    "scope_folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> ManagedFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = ManagedFolder(spark, get_checkpoint_dir(spark), "retailflow")
        folder.remove_at_exit()
        _application_folders[app_id] = folder
    return _application_folders[app_id]


def _get_current_folder(spark: SparkSession) -> ManagedFolder:
    return _scope_folder.get() or _get_application_folder(spark)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up when the enclosing `scratch_scope` or application ends."""
    return f"{_get_current_folder(spark).path}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in the block on exit. Streams use one scope per micro-batch."""
    folder = ManagedFolder(spark, _get_application_folder(spark).path, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, **layout: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. `layout` holds Parquet writer options.

    Uses Parquet rather than `checkpoint()` so that downstream steps can prune columns and Spark
    has accurate size statistics when planning broadcast joins.
    """
    return _write_and_read_back(
        rows, new_scratch_path(rows.sparkSession, "step"), **layout
    )


def repeat_until(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply `step` until `is_done` is true, materializing each iteration and keeping the last."""
    spark, previous_folder = rows.sparkSession, None
    while True:
        folder = ManagedFolder(spark, _get_current_folder(spark).path, "pass")
        rows = _write_and_read_back(rows, f"{folder.path}/rows")
        if previous_folder:
            previous_folder.remove()
        if is_done(rows):
            return rows
        rows, previous_folder = step(rows), folder


def _write_and_read_back(rows: DataFrame, path: str, **layout: str) -> DataFrame:
    rows.write.parquet(path, **layout)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return map_concurrently(dfs[0].sparkSession, materialize, dfs)
