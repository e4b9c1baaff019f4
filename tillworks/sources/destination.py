"""Versioned table storage with atomic multi-table commits.

A job writes its tables to new subfolders through a `PendingSnapshot`, then publishes a small manifest that
lists them. Readers only follow the latest manifest, so a failed or rejected job has no visible effect,
a rerun replaces its previous output, and no file is ever overwritten or deleted.

Exports serve consumers that do not read manifests. On publish, an export is moved to `<table>.<format>`,
and the previous export is moved back to the archive where both were originally written.
"""

import hashlib
import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.functions.columns import quoted
from tillworks.operators.colocation import HEAVY_KEYS, Step
from tillworks.operators.ranking import last_per_key
from tillworks.runtime import files
from tillworks.runtime.scratch import get_shared_folder
from tillworks.runtime.threads import run_in_parallel
from tillworks.sources.formats import read_files, write_files

logger = logging.getLogger(__name__)

# Incrementally written tables compact this many similarly sized folders into one, which keeps both the
# folder count and the write amplification logarithmic in the number of batches.
FOLDERS_PER_MERGE = 16

_WRITTEN_IN = "_written_in"
_ROUTE = "route"
_ARCHIVE = "_exports"
# Marker file in each export folder that records its archive path.
_EXPORT_MARKER = "_archived_as"


@dataclass(frozen=True)
class StoredTable:
    """A table's entry in a manifest."""

    schema: str
    # Maps each data folder, oldest first, to the number of writes it contains.
    folders: dict[str, int]
    file_format: str = "parquet"
    # Upsert key. If set, a row replaces older rows with the same values in these columns.
    key: list[str] = field(default_factory=list)
    # Names of the changes already applied to the table.
    applied: list[str] = field(default_factory=list)
    # Bucketing spec, if any: `catalog_name`, `key`, number of `buckets` and skewed (`heavy`) keys.
    layout: dict[str, Any] = field(default_factory=dict)
    # Each file is sorted by these columns to enable data skipping when filtering on them.
    sorted_by: list[str] = field(default_factory=list)

    def fields(self) -> StructType:
        """Deserialize the stored JSON schema."""
        return StructType.fromJson(json.loads(self.schema))


class Snapshot(Mapping[str, DataFrame]):
    """A point-in-time view of a destination's tables, keyed by name, with job metadata in `notes`."""

    def __init__(
        self,
        destination: "Destination",
        version: int,
        stored_tables: Mapping[str, StoredTable],
        notes: Mapping[str, Any],
    ):
        self.home = destination
        self.number = version
        self.stored = dict(stored_tables)
        self.notes = dict(notes)

    def __getitem__(self, name: str) -> DataFrame:
        table = self.stored[name]
        return (
            self._from_catalog(name, **table.layout)
            if table.layout
            else self.as_files(name)
        )

    def __contains__(self, name: object) -> bool:
        return name in self.stored

    def __iter__(self) -> Iterator[str]:
        return iter(self.stored)

    def __len__(self) -> int:
        return len(self.stored)

    def as_files(self, name: str, key_filter: Step = lambda rows: rows) -> DataFrame:
        """Read a table's files directly, ignoring bucketing, so large buckets can be split across tasks.

        `key_filter` filters rows by key before the shuffle that selects the latest row per key.
        """
        return self._scan(self.stored[name], key_filter).drop(_WRITTEN_IN)

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's data folders, for external readers."""
        return [self.home.locate(folder) for folder in self.stored[name].folders]

    def applied(self, name: str) -> list[str]:
        """Return the changes already applied to a table, or an empty list if it does not exist."""
        return self.stored[name].applied if name in self.stored else []

    def _from_catalog(
        self, name: str, catalog_name: str, key: str, buckets: int, heavy: Sequence = ()
    ) -> DataFrame:
        """Read a bucketed table, registering it if needed, since Spark only gets bucketing from the catalog."""
        spark = self.home.spark
        folder = next(iter(self.stored[name].folders))
        if (
            spark.catalog.tableExists(catalog_name)
            and spark.catalog.getTable(catalog_name).description != folder
        ):
            # The table is external, so dropping it does not delete its files.
            spark.sql(f"DROP TABLE {catalog_name}")
        spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {catalog_name} ({self.stored[name].fields().toDDL()}) USING parquet
            OPTIONS (path :path) CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS
            COMMENT '{folder}'
            """,
            {"path": self.paths(name)[0]},
        )
        df = spark.table(catalog_name)
        return df.withMetadata(key, {HEAVY_KEYS: json.dumps(heavy)}) if heavy else df

    def _scan(
        self, table: StoredTable, key_filter: Step = lambda rows: rows
    ) -> DataFrame:
        paths = [files.literally(self.home.locate(folder)) for folder in table.folders]
        schema = table.fields()
        rows = key_filter(
            read_files(self.home.spark, paths, table.file_format, schema).select(
                *map(quoted, schema.names)
            )
        )
        return (
            last_per_key(rows, table.key, _WRITTEN_IN)
            if table.key and len(paths) > 1
            else rows
        )


class PendingSnapshot(Snapshot):
    """The uncommitted next version of a destination. Staged writes are visible only to the writer."""

    def write(
        self,
        name: str,
        rows: DataFrame,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        remarks: Sequence[str] = (),
        export: bool = False,
    ) -> DataFrame:
        """Replace a table and return the rows read back from the new files.

        `remarks` lists metadata columns for this write only: they are returned but are not part of the table.

        Raises:
            FileExistsError: if `export` is set and the export path holds something other than a previous export.
        """
        export_name = f"{name}.{file_format}"
        if (
            export
            and files.exists(self.home.spark, self.home.path(export_name))
            and not self.home.export_at(export_name)
        ):
            raise FileExistsError(self.home.path(export_name))
        folder = self._new_folder(f"{_ARCHIVE}/{export_name}" if export else name)
        write_files(rows, self.home.path(folder), file_format, partition_by)
        if export:
            files.create_json(
                self.home.spark, self.home.path(f"{folder}/{_EXPORT_MARKER}"), folder
            )
        self.stored[name] = StoredTable(
            rows.drop(*remarks).schema.json(), {folder: 1}, file_format
        )
        return self._scan(replace(self.stored[name], schema=rows.schema.json()))

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        file_format: str = "parquet",
        export: bool = False,
    ) -> None:
        """Replace several independent tables in parallel."""
        spark = self.home.spark
        run_in_parallel(
            spark,
            lambda name: self.write(
                name, tables[name], file_format=file_format, export=export
            ),
            tables,
        )

    def write_bucketed(
        self, name: str, rows: DataFrame, key: str, buckets: int, heavy: Sequence = ()
    ) -> None:
        """Replace a table with one bucketed and sorted by `key`, for shuffle-free joins.

        Each task writes one file per bucket it holds, so `rows` should already be partitioned by the key.
        The catalog name is specific to this destination and stable across versions. Bloom filters let point
        lookups skip row groups. `heavy` lists skewed keys that exceed a bucket's size and is exposed to readers.
        """
        folder = self._new_folder(name)
        staging_table = f"{name}_{uuid.uuid4().hex}"
        bloom_filter_options = {
            f"parquet.bloom.filter.enabled#{key}": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
        }
        writer = (
            rows.write.options(**bloom_filter_options)
            .bucketBy(buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(staging_table, "parquet", path=self.home.path(folder))
        self.home.spark.sql(f"DROP TABLE {staging_table}")
        catalog_name = f"{name}_by_{key}_{hashlib.sha256(self.home.root.encode()).hexdigest()[:16]}"
        layout = {
            "catalog_name": catalog_name,
            "key": key,
            "buckets": buckets,
            "heavy": list(heavy),
        }
        self.stored[name] = StoredTable(rows.schema.json(), {folder: 1}, layout=layout)

    def route(
        self,
        rows: DataFrame,
        target_table: Column,
        tables: Mapping[str, Sequence[str]],
        append_to: Collection[str] = (),
    ) -> None:
        """Write each row to the table named by `target_table`, in a single pass.

        `tables` maps each table to its columns. Tables in `append_to` are appended to; the rest are replaced.
        """
        parent_folder = self._new_folder(next(iter(tables)))
        write_files(
            rows.withColumn(_ROUTE, target_table),
            self.home.path(parent_folder),
            "parquet",
            [_ROUTE],
        )
        for name, columns in tables.items():
            folder = f"{parent_folder}/{_ROUTE}={name}"
            files.make_folder(self.home.spark, self.home.path(folder))
            new_entry = StoredTable(rows.select(*columns).schema.json(), {folder: 1})
            self.stored[name] = (
                self._extended(name, new_entry) if name in append_to else new_entry
            )

    def append(
        self, name: str, rows: DataFrame, sorted_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return them as read back from the new files."""
        return self._add(name, rows, [], sorted_by)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        sorted_by: Sequence[str] = (),
    ) -> None:
        """Upsert rows, one per `key`. Only these rows are written, not the whole table (merge-on-read)."""
        self._add(
            name,
            rows.withColumn(_WRITTEN_IN, F.lit(self.number).cast("bigint")),
            list(key),
            sorted_by,
        )

    def mark_applied(self, name: str, *changes: str) -> None:
        """Mark changes as applied to a table so that reruns can skip them."""
        self.stored[name] = replace(
            self.stored[name], applied=[*self.applied(name), *changes]
        )

    def publish(self) -> Snapshot:
        """Commit this snapshot as the current version.

        Raises:
            FileExistsError: if another writer has published since this snapshot was created.
        """
        tables = {name: asdict(table) for name, table in self.stored.items()}
        manifest = {"tables": tables, "notes": self.notes}
        files.create_json(
            self.home.spark, self.home.manifest_path(self.number), manifest
        )
        self.home.show_exports(self)
        logger.info("Published version %d of %s", self.number, self.home.root)
        return Snapshot(self.home, self.number, self.stored, self.notes)

    def _new_folder(self, name: str) -> str:
        return f"{name}/v{self.number}-{uuid.uuid4().hex}"

    def _add(
        self, name: str, rows: DataFrame, key: list[str], sorted_by: Sequence[str]
    ) -> DataFrame:
        folder = self._write_sorted(name, rows, sorted_by)
        new_entry = StoredTable(
            rows.schema.json(), {folder: 1}, key=key, sorted_by=list(sorted_by)
        )
        self.stored[name] = self._extended(name, new_entry)
        return self._scan(new_entry)

    def _write_sorted(
        self, name: str, rows: DataFrame, sorted_by: Sequence[str]
    ) -> str:
        folder = self._new_folder(name)
        write_files(
            rows.sortWithinPartitions(*sorted_by) if sorted_by else rows,
            self.home.path(folder),
            "parquet",
        )
        return folder

    def _extended(self, name: str, new_entry: StoredTable) -> StoredTable:
        if name not in self.stored:
            return new_entry
        table = self.stored[name]
        folders = [*table.folders.items(), *new_entry.folders.items()]
        while (
            len(folders) >= FOLDERS_PER_MERGE
            and folders[-FOLDERS_PER_MERGE][1] == folders[-1][1]
        ):
            folders_to_compact = dict(folders[-FOLDERS_PER_MERGE:])
            compacted_folder = self._write_sorted(
                name,
                self._scan(replace(table, folders=folders_to_compact)),
                table.sorted_by,
            )
            folders[-FOLDERS_PER_MERGE:] = [
                (compacted_folder, sum(folders_to_compact.values()))
            ]
        return replace(table, folders=dict(folders))


class Destination:
    """A versioned table store at `root`, which defaults to a new folder under the cluster's shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(
            spark, str(root or f"{get_shared_folder(spark)}/output/{uuid.uuid4().hex}")
        )

    def path(self, folder: str) -> str:
        """Return the full path of a folder inside the destination."""
        return f"{self.root}/{folder}"

    def locate(self, folder: str) -> str:
        """Resolve a folder listed in a manifest to its current path."""
        export_name = _get_export_name(folder)
        return self.path(
            export_name
            if export_name and self.export_at(export_name) == folder
            else folder
        )

    def export_at(self, export_name: str) -> str | None:
        """Return the archive folder of the export currently at `<table>.<format>`, or None if there is none."""
        marker_path = self.path(f"{export_name}/{_EXPORT_MARKER}")
        return (
            files.read_json(self.spark, marker_path)
            if files.exists(self.spark, marker_path)
            else None
        )

    def show_exports(self, snapshot: Snapshot) -> None:
        """Move the snapshot's exports to their published paths and archive the exports they replace."""
        for folder in (
            folder for table in snapshot.stored.values() for folder in table.folders
        ):
            if (export_name := _get_export_name(folder)) and (
                previous_folder := self.export_at(export_name)
            ) != folder:
                if previous_folder:
                    files.move(
                        self.spark, self.path(export_name), self.path(previous_folder)
                    )
                files.move(self.spark, self.path(folder), self.path(export_name))

    def manifest_path(self, version: int) -> str:
        """Return the path of a version's manifest."""
        return self.path(f"_versions/{version:012d}.json")

    def current(self) -> Snapshot:
        """Return the latest published snapshot, or an empty version 0 if nothing has been published."""
        return self.version(self._latest_number())

    def version(self, version: int) -> Snapshot:
        """Load a published snapshot by its 1-based version number."""
        if not version:
            return Snapshot(self, 0, {}, {})
        manifest = files.read_json(self.spark, self.manifest_path(version))
        stored_tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self, version, stored_tables, manifest["notes"])

    def superseded_paths(self, keep_versions: int = 2) -> list[str]:
        """Return the folders referenced only by versions older than the last `keep_versions`, for retention."""
        if keep_versions < 1:
            raise ValueError("The current version must be kept")
        snapshots = map(self.version, range(1, self._latest_number() + 1))
        paths_per_version = [
            {path for name in snapshot for path in snapshot.paths(name)}
            for snapshot in snapshots
        ]
        return sorted(
            set()
            .union(*paths_per_version[:-keep_versions])
            .difference(*paths_per_version[-keep_versions:])
        )

    def draft(self) -> PendingSnapshot:
        """Create a pending snapshot that inherits the current version's tables and `notes`."""
        current = self.current()
        return PendingSnapshot(self, current.number + 1, current.stored, current.notes)

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        file_format: str = "parquet",
        export: bool = False,
    ) -> Snapshot:
        """Write and publish these tables as one version."""
        pending_snapshot = self.draft()
        pending_snapshot.write_all(tables, file_format, export)
        return pending_snapshot.publish()

    def _latest_number(self) -> int:
        """Find the latest version by binary search. Versions are consecutive, so no file listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self.manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound + 1), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _get_export_name(folder: str) -> str | None:
    return folder.split("/")[1] if folder.startswith(f"{_ARCHIVE}/") else None
