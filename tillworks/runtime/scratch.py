"""Materialize intermediate tables in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillworks.runtime import files
from tillworks.runtime.session import is_local

_SCOPED_FOLDERS: ContextVar[list[files.TemporaryFolder]] = ContextVar("scoped_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """The library's folder inside the one that `spark.checkpoint.dir` names.

    Only a local session may go without the setting: there, a temporary folder is shared by all tasks.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/tillworks"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when the application or the enclosing `scratch_scope` exits."""
    folder = files.TemporaryFolder(spark, f"{get_shared_folder(spark)}/scratch")
    _SCOPED_FOLDERS.get([]).append(folder)
    return folder.path


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back, so it is computed once and its lineage is truncated.

    The data is stored in a folder from `create_scratch_folder`. Pass `spark` to read it in a different
    session from the one that computes it.
    """
    spark = spark or df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block. Required for long-running jobs."""
    folders: list[files.TemporaryFolder] = []
    token = _SCOPED_FOLDERS.set(folders)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for folder in folders:
            folder.discard()
