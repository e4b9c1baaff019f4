"""Run several operations on the same key with a single shuffle, handling skewed keys separately.

Deduplication, joins and aggregations can share a shuffle if the rows are partitioned by their
common key. Because that sends all rows for a key to one task, a small sample is first used to detect
hot keys. Their rows follow a separate path, where they are partially aggregated before any shuffle
and joined by broadcast or, if the other table's matching rows are too large to broadcast, with a salted
join. All paths produce the same result.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnLike, key_hash, key_hash_in, all_not_null
from tillworks.operators.joins import lookup_join
from tillworks.operators.reduction import fits_broadcast, align_key_types
from tillworks.operators.salting import (
    MAX_HOT_KEYS,
    SAMPLES_PER_HOT_KEY,
    salt,
    salted_join,
)
from tillworks.runtime.scratch import materialize
from tillworks.runtime.session import get_hot_key_threshold, fits_broadcast_threshold

# Metadata entry on a bucketed table's key column that lists the values with more than a bucket's share of rows.
HEAVY_KEYS = "heavy_keys"

Step = Callable[[DataFrame], DataFrame]


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the keys with too many rows for one task, or None if there are none."""
    if fits_broadcast_threshold(rows):
        return None
    threshold = get_hot_key_threshold(rows.sparkSession)
    min_samples = min(SAMPLES_PER_HOT_KEY, threshold)
    sample_counts = (
        rows.select(*keys)
        .sample(min_samples / threshold, seed=0)
        .groupBy(key_hash(keys))
        .count()
    )
    hot_counts = sample_counts.where(F.col("count") >= min_samples)
    hot_keys = hot_counts.take(MAX_HOT_KEYS)
    if len(hot_keys) == MAX_HOT_KEYS:
        hot_keys = hot_counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    return key_hash_in(keys, (row[0] for row in hot_keys)) if hot_keys else None


@dataclass(frozen=True)
class Colocated:
    """Rows split into regular and hot keys, for chaining operations that process each value of `keys` independently."""

    keys: list[str]
    usual: DataFrame
    hot: DataFrame | None = None
    is_hot: Column | None = None

    @classmethod
    def by(
        cls, rows: DataFrame, keys: Sequence[str], like: DataFrame | None = None
    ) -> "Colocated":
        """Split `rows` into regular and hot keys. Pass `like` to detect hot keys on a cheaper proxy DataFrame."""
        if len(keys) == 1 and (
            heavy_keys_json := rows.schema[keys[0]].metadata.get(HEAVY_KEYS)
        ):
            return cls._by_bucket_key(rows, keys[0], json.loads(heavy_keys_json))
        is_hot = find_hot_keys(rows if like is None else like, keys)
        if is_hot is None:
            return cls(list(keys), rows)
        return cls(list(keys), rows.where(~is_hot), rows.where(is_hot), is_hot)

    @classmethod
    def _by_bucket_key(cls, rows: DataFrame, key: str, heavy: list) -> "Colocated":
        """Read heavy keys separately, since one task reads a whole bucket unless a shuffle follows the scan.

        Their predicate uses literal values, which lets the bucketed scan skip their sorted runs.
        """
        is_heavy = F.isnull(key) | F.col(key).isin(
            [value for value in heavy if value is not None]
        )
        is_sampled_hot = find_hot_keys(rows.where(~is_heavy), [key])
        is_hot = is_heavy if is_sampled_hot is None else is_heavy | is_sampled_hot
        return cls(
            [key],
            rows.where(~is_hot),
            rows.where(is_hot).repartition(salt(rows)),
            is_hot,
        )

    def distinct(self) -> "Colocated":
        """Remove exact duplicates."""
        return self.step(
            lambda rows: rows.repartition(*self.keys).distinct(),
            lambda rows: rows.distinct(),
        )

    def where(self, condition: ColumnLike) -> "Colocated":
        """Keep the rows that meet the condition."""
        return self.step(lambda rows: rows.where(condition))

    def aggregate(
        self, *aggregates: Column, also_by: Sequence[ColumnLike] = ()
    ) -> "Colocated":
        """Group by the keys and `also_by`, and compute the aggregates."""
        return self.step(
            lambda rows: rows.groupBy(*self.keys, *also_by).agg(*aggregates)
        )

    def join(self, other: DataFrame, how: str = "inner") -> "Colocated":
        """Run an "inner", "left", "semi" or "anti" join with `other`, which may have any number of rows per key."""
        if how in ("semi", "anti"):
            other = other.select(*self.keys)
        columns = [
            *self.usual.columns,
            *(name for name in other.columns if name not in self.keys),
        ]
        if self.is_hot is None:
            return self.step(
                lambda rows: rows.join(other, self.keys, how).select(*columns)
            )
        other = align_key_types(other, self.usual, self.keys)
        return self.step(
            lambda rows: rows.join(other.where(~self.is_hot), self.keys, how).select(
                *columns
            ),
            lambda rows: self._join_hot(rows, other, how).select(*columns),
        )

    def with_totals(self, also_by: Sequence[str] = (), **totals: Column) -> "Colocated":
        """Add aggregates over the keys and `also_by` to each row. They are null if any grouping column is null."""
        group_keys = [*self.keys, *also_by]
        window = Window.partitionBy(*group_keys)
        window_totals = {
            name: F.when(all_not_null(*group_keys), total.over(window))
            for name, total in totals.items()
        }
        aggregates = [total.alias(name) for name, total in totals.items()]
        return self.step(
            lambda rows: rows.repartition(*self.keys).withColumns(window_totals),
            lambda rows: lookup_join(
                rows, rows.groupBy(*group_keys).agg(*aggregates), group_keys
            ),
        )

    def step(self, usual: Step, hot: Step | None = None) -> "Colocated":
        """Apply a custom transformation. Pass a skew-safe `hot` variant if `usual` sends a key's rows to one task."""
        hot_rows = None if self.hot is None else (hot or usual)(self.hot)
        return replace(self, usual=usual(self.usual), hot=hot_rows)

    def rows(self) -> DataFrame:
        """Return the union of the regular and hot key rows."""
        return self.usual if self.hot is None else self.usual.unionByName(self.hot)

    def _join_hot(self, rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
        """Broadcast join the hot key rows of `other` if their measured size allows; otherwise use a salted join."""
        other_hot = other.where(self.is_hot & all_not_null(*self.keys))
        if how in ("semi", "anti"):
            return rows.join(F.broadcast(other_hot.distinct()), self.keys, how)
        other_hot = materialize(other_hot)
        if fits_broadcast(other_hot):
            return rows.join(F.broadcast(other_hot), self.keys, how)
        return salted_join(materialize(rows), other_hot, self.keys, how)
