"""Utilities for folders and small metadata files on any Hadoop-compatible file system."""

import json
import posixpath
import re
import uuid
from contextlib import closing
from functools import lru_cache
from typing import Any

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

HEAD_BYTES = 65_536


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[Any, Any]:
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, target = _get_filesystem_and_path(spark, path)
    return file_system.exists(target)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    file_system, target = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(target).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not already exist."""
    file_system, target = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(target)


def move(spark: SparkSession, path: str, target_path: str) -> None:
    """Rename a file or folder.

    Raises:
        FileExistsError: if `target_path` already exists or the file system rejects the rename.
    """
    file_system, source = _get_filesystem_and_path(spark, path)
    _, target = _get_filesystem_and_path(spark, target_path)
    if file_system.exists(target) or not file_system.rename(source, target):
        raise FileExistsError(target_path)


def list_file_metadata(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return the path, size and modification time of each non-empty data file currently under `paths`."""
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "path", "length", "unix_millis(modificationTime) AS modified"
    )


def list_data_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """Return the sorted, distinct file paths from `list_file_metadata`."""
    return sorted({row.path for row in list_file_metadata(spark, paths).collect()})


def entries(spark: SparkSession, folder: str) -> dict[str, bool]:
    """Map each entry in `folder` to whether it is a folder, sorted by name and skipping Spark's hidden entries."""
    file_system, target = _get_filesystem_and_path(spark, folder)
    is_dir_by_name = {
        status.getPath().getName(): status.isDirectory()
        for status in file_system.listStatus(target)
    }
    return {
        name: is_dir_by_name[name]
        for name in sorted(is_dir_by_name)
        if not name.startswith(("_", "."))
    }


def literally(path: str) -> str:
    """Escape glob characters in `path` so that Spark readers treat it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_head_bytes(spark: SparkSession, path: str) -> bytes:
    """Read up to `HEAD_BYTES` from the start of a file, decompressing it if needed."""
    file_system, target = _get_filesystem_and_path(spark, path)
    codec_factory_class = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory_class(spark._jsc.hadoopConfiguration()).getCodec(target)
    stream = file_system.open(target)
    try:
        return bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(
                HEAD_BYTES
            )
        )
    finally:
        stream.close()


def concatenate(spark: SparkSession, paths: list[str], target_path: str) -> None:
    """Concatenate `paths` in order into a new file, streaming the bytes through a small buffer."""
    file_system, target = _get_filesystem_and_path(spark, target_path)
    with closing(file_system.create(target, False)) as output_stream:
        for path in paths:
            source_file_system, source = _get_filesystem_and_path(spark, path)
            with closing(source_file_system.open(source)) as input_stream:
                input_stream.transferTo(output_stream)


class TemporaryFolder:
    """A new, uniquely named folder under `parent`, deleted on `discard` or application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{uuid.uuid4().hex}"
        self._file_system, self._folder = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._folder)
        self._file_system.deleteOnExit(self._folder)

    def discard(self) -> None:
        """Delete the folder and its contents."""
        self._file_system.delete(self._folder, True)
        self._file_system.cancelDeleteOnExit(self._folder)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    file_system, target = _get_filesystem_and_path(spark, path)
    stream = file_system.open(target)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON file atomically by writing a temporary file and renaming it.

    Raises:
        FileExistsError: if the file already exists.
    """
    file_system, target = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.tmp"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()
    if file_system.exists(target) or not file_system.rename(temp_path, target):
        raise FileExistsError(path)
