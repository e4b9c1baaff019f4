"""Skew-tolerant join and union helpers."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import all_not_null

MAX_BROADCAST_IDS = 2_000_000

JoinKeys = Sequence[str] | Mapping[str, str]


def key_pairs(on: JoinKeys) -> dict[str, str]:
    """Normalize join keys to a mapping from left to right column names."""
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Join `df`, which may be skewed on any key, to a lookup table with few rows per key.

    `how` is "left", "inner", "semi" or "anti". Keys containing a null never match, and the lookup
    table's key columns are dropped from the result.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions across tasks, but only when both sides come directly from a shuffle, which
    is not the case for a table just grouped by the join key. Null-safe equality (`<=>`) gives the join a
    partitioning that no upstream or downstream aggregation shares, so AQE can still split them.
    """
    key_map = key_pairs(on)
    aliases = {right: f"_lookup_{right}" for right in key_map.values()}
    aliased_df = lookup_df.where(all_not_null(*aliases)).withColumnsRenamed(aliases)
    join_condition = " AND ".join(
        f"`{left}` <=> `{aliases[right]}`" for left, right in key_map.items()
    )
    if how in ("inner", "semi"):
        df = df.where(all_not_null(*key_map))
    return df.join(aliased_df, F.expr(join_condition), how).drop(*aliases.values())


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the join is broadcast.

    Spark chooses the broadcast side from the compressed size of the source files. That estimate is
    unreliable for narrow numeric rows, and ignores any row fan-out after the scan.
    """
    return df.hint("merge")


def mark_matches(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, flag_col: str
) -> DataFrame:
    """Add the boolean column `flag_col`, true if the row's key appears at least once in `lookup_df`."""
    keys_df = (
        lookup_df.select(*key_pairs(on).values())
        .distinct()
        .withColumn(flag_col, F.lit(True))
    )
    return lookup_join(df, keys_df, on).withColumn(flag_col, all_not_null(flag_col))


def build_batch_prefilter(
    batch_df: DataFrame, *id_cols: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large table, without a shuffle, to rows that may match the batch.

    Range predicates on the batch's ids enable file skipping. If there are at most `MAX_BROADCAST_IDS`
    ids, a broadcast semi join filters the table further.
    """
    ids_df = batch_df.select(*id_cols).where(all_not_null(*id_cols))
    id_count, *ranges = ids_df.agg(
        F.count("*"), *(F.struct(F.min(name), F.max(name)) for name in id_cols)
    ).first()

    def prefilter(df: DataFrame) -> DataFrame:
        for name, (min_id, max_id) in zip(id_cols, ranges):
            df = df.where(F.col(name).between(min_id, max_id))
        if id_count > MAX_BROADCAST_IDS:
            return df
        return df.join(F.broadcast(ids_df), list(id_cols), "semi").select(*df.columns)

    return prefilter


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str | int, DataFrame], tag_col: str) -> DataFrame:
    """Union like `union_all`, adding a leading `tag_col` that identifies each row's source DataFrame."""
    return union_all(
        df.select(F.lit(label).alias(tag_col), "*") for label, df in dfs.items()
    )
