"""File utilities for any Hadoop-compatible file system: HDFS, object storage or local disk."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme, independent of the working directory."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None if the path is a folder."""
    file_system, hadoop_path = _locate(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return status.getLen() if status.isFile() else None


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without scheme and host."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's immediate subfolders."""
    file_system, hadoop_path = _locate(spark, folder)
    statuses = file_system.listStatus(hadoop_path)
    return [status.getPath().getName() for status in statuses if status.isDirectory()]


def list_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Recursively map each file's relative path to its size in bytes, including hidden files."""
    file_system, root = _locate(spark, folder)
    sizes, pending_folders = {}, [("", root)]
    while pending_folders:
        prefix, hadoop_path = pending_folders.pop()
        for status in file_system.listStatus(hadoop_path):
            path = status.getPath()
            if status.isDirectory():
                pending_folders.append((f"{prefix}{path.getName()}/", path))
            else:
                sizes[prefix + path.getName()] = status.getLen()
    return sizes


def set_mtimes_in_name_order(spark: SparkSession, folder: str) -> None:
    """Set file modification times one second apart in name order, if the file system allows it."""
    file_system, hadoop_path = _locate(spark, folder)
    statuses = sorted(
        file_system.listStatus(hadoop_path),
        key=lambda status: status.getPath().getName(),
    )
    latest_mtime = max(status.getModificationTime() for status in statuses)
    for age_seconds, status in enumerate(reversed(statuses)):
        file_system.setTimes(status.getPath(), latest_mtime - 1000 * age_seconds, -1)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a target path that must not already exist."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    file_util.copy(
        *_locate(spark, source), *_locate(spark, target), False, False, hadoop_conf
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
    file_system, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        file_system.delete(temp_path, False)
        raise FileExistsError(path)


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents. Raise `FileExistsError` if it already exists."""
    file_system, hadoop_path = _locate(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)


class ManagedFolder:
    """A uniquely named folder owned by the library, which never deletes any other folders."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{label}-{uuid4().hex}"
        self._file_system, self._location = _locate(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)
