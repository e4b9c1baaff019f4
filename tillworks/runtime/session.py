"""Spark session creation, configuration and partition tuning."""

import math
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# These settings do not affect results, so jobs can run in any session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Batched and iterative jobs repeatedly generate the same code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Keys with more rows than this threshold are hot keys, which operators distribute across multiple tasks.
HOT_KEY_ROWS_SETTING = "spark.tillworks.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Spark sizes partitions by compressed bytes. Narrow rows of IDs and codes expand about 20x in a hash table
# or sort, so the defaults (64 MB for shuffles, 128 MB for file scans) need gigabytes of memory per task.
TASK_SIZE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "32m",
    # Below this threshold (256 MB by default), a single task sorts all rows for a hot join key.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
}
# AQE coalesces shuffle partitions but never splits them for aggregations, so start with small partitions.
STORED_BYTES_PER_PARTITION = 4 << 20

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_SETTINGS_LOCK = threading.RLock()
_SIZING_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; `master` is left to spark-submit when omitted."""
    builder = SparkSession.builder.appName("tillworks").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_initial_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, which `tune_partition_sizes` increases for large tables."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or get_shuffle_partitions(spark)
    )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count threshold for hot key detection."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def fits_broadcast_threshold(rows: DataFrame) -> bool:
    """Return whether the estimated total input size of `rows` is within the auto-broadcast join threshold.

    At this size every key fits in a single task, so hot key detection would only add an unnecessary job.
    """
    return (
        _estimate_input_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def tune_partition_sizes(table: DataFrame) -> None:
    """Tune partition sizes so that a large stored table uses more tasks rather than more memory per task.

    Applies any `TASK_SIZE_SETTINGS` not already set on the session, and starts shuffles with at least one
    partition per `STORED_BYTES_PER_PARTITION`. The settings are not restored, because DataFrames are evaluated
    lazily after the job that built them returns. This is a no-op for small tables and tables of unknown size.
    """
    spark = table.sparkSession
    input_bytes = _estimate_input_bytes(table)
    if not STORED_BYTES_PER_PARTITION < input_bytes < spark._jconf.defaultSizeInBytes():
        return
    with _SIZING_LOCK:
        for name, value in TASK_SIZE_SETTINGS.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
        num_partitions = math.ceil(input_bytes / STORED_BYTES_PER_PARTITION)
        if num_partitions > get_initial_partitions(spark):
            spark.conf.set(_INITIAL_PARTITIONS_SETTING, num_partitions)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    with _SETTINGS_LOCK:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def _estimate_input_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
