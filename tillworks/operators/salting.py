"""A salted equi-join that keeps tasks balanced when keys are skewed on either or both sides.

Each key's output is a matrix of its left rows by its right rows. Sampling detects the keys whose matrix is
too large for one task, and each of those is split into a grid. A left row is salted into one grid row
(`_band`) and replicated to every cell in it; a right row is likewise salted into one grid column (`_lane`).
Every pair is therefore joined in exactly one cell, and near-square cells minimize replication (Okcan and
Riedewald, "Processing theta-joins using MapReduce", 2011). All other keys use a 1x1 grid, so a single
shuffle join handles every key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import all_not_null, quoted
from tillworks.operators.joins import union_tagged
from tillworks.runtime.scratch import materialize
from tillworks.runtime.session import get_hot_key_threshold, get_shuffle_partitions

# Only the hottest keys are salted; any other key accounts for less than 1 / MAX_HOT_KEYS of the work.
MAX_HOT_KEYS = 100_000
# Expected sample count for a key right at the hot key threshold.
SAMPLES_PER_HOT_KEY = 32
# Cells are hash partitioned, which is balanced only if each partition gets several.
CELLS_PER_PARTITION = 8

# This many sampled rows per key may be noise, so they are excluded from its size estimate.
_SAMPLE_NOISE_COUNT = 2
_JOIN_TYPES = ("inner", "left", "right", "full", "semi", "anti")


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return the same rows as `left.join(right, keys, how)`, with the left columns first in their original order.

    Keys containing nulls never match. Both inputs are sampled eagerly and read again later, so they should be
    scans and must be deterministic. Sampling affects only load balancing, never the result.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {', '.join(_JOIN_TYPES)}; got {how}")
    keys = list(keys)
    if how in ("semi", "anti"):
        right = right.select(*keys).distinct()
    grids = F.broadcast(materialize(plan_salt_grids(left, right, keys)))
    salted_left = _salt_and_replicate(
        left, grids, keys, "_band", "_lane"
    ).withColumnRenamed("_copied", "_left_copied")
    salted_right = _salt_and_replicate(
        right, grids, keys, "_lane", "_band"
    ).withColumnRenamed("_copied", "_right_copied")
    joined = salted_left.join(salted_right, [*keys, "_band", "_lane"], how)
    if how in ("left", "right", "full"):
        # Drop unmatched replicas. A row is replicated only if its key was sampled on the other side,
        # so it has a match in some cell.
        joined = joined.where(
            all_not_null("_left_copied", "_right_copied")
            | ~F.coalesce("_left_copied", "_right_copied")
        )
    return joined.select(
        *map(
            quoted,
            [*left.columns, *(name for name in right.columns if name not in keys)],
        )
    )


def plan_salt_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return up to `MAX_HOT_KEYS` hot keys with their salt bucket counts: `_bands` (left) and `_lanes` (right)."""
    spark = left.sparkSession
    threshold = get_hot_key_threshold(spark)
    rate = min(1.0, SAMPLES_PER_HOT_KEY / threshold)
    samples = {
        i: df.select(*keys).where(all_not_null(*keys)).sample(rate, seed=i)
        for i, df in enumerate([left, right])
    }
    sample_counts = (F.count_if(F.col("_side") == side) for side in samples)
    n_left, n_right = (
        F.greatest((count - _SAMPLE_NOISE_COUNT) / rate, F.lit(1))
        for count in sample_counts
    )
    n_cells = F.least(
        F.ceil(n_left * n_right / threshold),
        F.lit(CELLS_PER_PARTITION * get_shuffle_partitions(spark)),
    )
    left_buckets = F.greatest(
        F.least(F.round(F.sqrt(n_cells * n_left / n_right)), n_cells, n_left), F.lit(1)
    ).cast("int")
    right_buckets = F.least(F.ceil(n_cells / left_buckets), n_right).cast("int")
    return (
        union_tagged(samples, "_side")
        .groupBy(*keys)
        .agg(
            left_buckets.alias("_bands"),
            right_buckets.alias("_lanes"),
            (n_left * n_right).alias("_pairs"),
        )
        .where("_bands * _lanes > 1")
        .orderBy(F.desc("_pairs"))
        .limit(MAX_HOT_KEYS)
        .drop("_pairs")
    )


def _salt_and_replicate(
    df: DataFrame, grids: DataFrame, keys: list[str], salt_col: str, replica_col: str
) -> DataFrame:
    """Give each row one `salt_col` value and replicate it for every `replica_col` value.

    Rows with a null key are spread across partitions.
    """
    n_buckets, n_replicas = (
        F.coalesce(f"{axis}s", F.lit(1)) for axis in (salt_col, replica_col)
    )
    return (
        df.withColumn("_salt", salt(df))
        .join(grids, keys, "left")
        .withColumn(
            salt_col,
            F.when(all_not_null(*keys), F.pmod("_salt", n_buckets)).otherwise(
                F.col("_salt")
            ),
        )
        .withColumn("_copied", n_replicas > 1)
        .withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), n_replicas - 1).cast("array<long>")),
        )
        .drop("_salt", "_bands", "_lanes")
    )


def salt(df: DataFrame) -> Column:
    """Return a row salt that is stable across task retries and differs for duplicates in different partitions."""
    hashable_cols = (
        quoted(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return F.xxhash64(F.spark_partition_id(), *hashable_cols)
