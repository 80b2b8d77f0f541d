"""Helpers for folders and small files (fitted state, reports, markers) on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    names = (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def _numbered(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    matches = (re.fullmatch(r"(\d+)(-.*)?", name) for name in list_names(spark, folder))
    return sorted((int(match[1]), match[0]) for match in matches if match)


def next_subfolder_number(spark: SparkSession, folder: str) -> int:
    """Return the next sequence number: the highest numeric subfolder prefix plus one."""
    return 1 + max((number for number, _ in _numbered(spark, folder)), default=0)


def complete_subfolders(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the paths of the fully written numbered subfolders, latest first."""
    paths = (f"{folder}/{name}" for _, name in reversed(_numbered(spark, folder)))
    return (path for path in paths if is_write_complete(spark, path))


def safe_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise ``FileExistsError`` if the folder holds anything but Spark output."""
    unexpected_names = [
        name
        for name in list_names(df.sparkSession, folder)
        if not re.match(r"part-|\w+=", name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{folder} holds files that are not an earlier result, such as {unexpected_names[0]}"
        )
    return df.write.mode("overwrite")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a file, overwriting it if it exists."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_bytes(spark, temp_path, content)
    fs, source_path = _locate(spark, temp_path)
    if not fs.rename(source_path, _locate(spark, path)[1]):
        raise OSError(f"Could not publish {path}")


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    """Read a whole file, or its first ``limit`` bytes."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a single-line JSON document, compatible with ``spark.read.json``."""
    write_bytes(spark, path, (json.dumps(content) + "\n").encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document."""
    return json.loads(read_bytes(spark, path))


def record_or_validate_settings(
    spark: SparkSession, path: str, **settings: Any
) -> None:
    """Record the settings that saved state depends on. Raise ``ValueError`` if different ones are already recorded."""
    if not exists(spark, path):
        write_bytes_atomically(spark, path, json.dumps(settings).encode())
    elif (saved_settings := read_json(spark, path)) != json.loads(json.dumps(settings)):
        raise ValueError(
            f"The saved state was made with {saved_settings}, not {settings}; use a new name or folder"
        )
