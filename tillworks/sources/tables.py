"""Load a job's input tables."""

from collections.abc import Iterable, Iterator, Mapping
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession

from tillworks.model.schemas import SCHEMAS
from tillworks.model.views import Tables
from tillworks.runtime import files
from tillworks.runtime.session import tune_partition_sizes
from tillworks.sources.delivery import read_strict
from tillworks.sources.destination import Destination
from tillworks.sources.formats import FILE_FORMATS, read_files

# The input to every job: a folder path, or a mapping of table names to DataFrames.
Source = str | Tables


class FolderCatalog(Mapping[str, DataFrame]):
    """A catalog of the tables in a folder. Tables published by jobs take precedence over extracts.

    An extract is a `<table>.parquet`, `.csv` or `.json` file or folder, read with its declared schema. An
    extract with no declared schema can also be loaded by name, and its schema is inferred. Loading a large
    table adjusts the session's partition sizes; see `tune_partition_sizes`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.published = Destination(spark, root).current()
        self._root = root
        self._extracts: dict[str, str | None] = {}
        self._opened: dict[str, DataFrame] = {}
        # Data materialized while loading a table must live as long as this catalog, whichever `scratch_scope` loads it first.
        self._context = copy_context()

    def __getitem__(self, name: str) -> DataFrame:
        # Loading a table lists its files, so load lazily and only once.
        if name not in self._opened:
            if name in self.published:
                self._opened[name] = self.published[name]
            elif path := self.extract(name):
                self._opened[name] = self._context.copy().run(
                    self.read_extract, name, [path]
                )
            else:
                raise KeyError(f"There is no table {name} in {self._root}")
            tune_partition_sizes(self._opened[name])
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self.published or self.extract(name) is not None

    def __iter__(self) -> Iterator[str]:
        return (
            name for name in dict.fromkeys([*self.published, *SCHEMAS]) if name in self
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def extract(self, name: str) -> str | None:
        """Return the path of the table's extract, or None if it is missing or shadowed by a published table."""
        if name in self.published:
            return None
        if not self._extracts.get(name):
            paths = (
                f"{self._root}/{name}.{file_format}" for file_format in FILE_FORMATS
            )
            self._extracts[name] = next(
                (path for path in paths if files.exists(self.spark, path)), None
            )
        return self._extracts[name]

    def read_extract(self, name: str, paths: list[str]) -> DataFrame:
        """Read the given files or folders of an extract."""
        file_format = self.extract(name).rpartition(".")[2]
        if file_format == "csv":
            return read_strict(self.spark, paths, SCHEMAS.get(name))
        if name not in SCHEMAS:
            return self.spark.read.load(paths, file_format, mode="FAILFAST")
        return read_files(self.spark, paths, file_format, SCHEMAS[name])


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return a `FolderCatalog` for a path, or `source` itself if it is already a mapping of DataFrames."""
    return source if isinstance(source, Mapping) else FolderCatalog(spark, str(source))


def open_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Load a single table from `source`."""
    return open_tables(spark, source)[name]


def select_tables(tables: Tables, names: Iterable[str]) -> dict[str, DataFrame]:
    """Return the named tables in the given order."""
    return {name: tables[name] for name in names}


def read_changed_files(
    tables: Tables, name: str, processed_files: DataFrame | None
) -> tuple[DataFrame | None, DataFrame | None]:
    """Return the rows of a table's new or modified files (None if there are none) and those files' metadata.

    A job stores this metadata (see `list_file_metadata`) and passes it as `processed_files` on its next run.
    Only extracts are tracked by file; any other table has no file metadata and is read in full every time.
    """
    if not (
        path := tables.extract(name) if isinstance(tables, FolderCatalog) else None
    ):
        return tables[name], None
    file_metadata = files.list_file_metadata(tables.spark, [path])
    if processed_files is None:
        return tables[name], file_metadata
    file_metadata = file_metadata.join(processed_files, file_metadata.columns, "anti")
    changed_paths = [files.literally(row.path) for row in file_metadata.collect()]
    return (
        tables.read_extract(name, changed_paths) if changed_paths else None
    ), file_metadata
