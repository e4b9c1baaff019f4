"""Skew-tolerant window functions over ordered groups of any size.

A standard window processes each group in a single task. Here, oversized groups are range-partitioned
into slices by sort order. Each slice gets its own window, and state is carried between slices through
a summary with one row per slice. Other groups are not split and use a single standard window.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillworks.functions.columns import ColumnLike, as_column, key_hash, key_hash_in
from tillworks.operators.colocation import Step
from tillworks.operators.joins import union_all
from tillworks.runtime.session import (
    get_hot_key_threshold,
    get_initial_partitions,
    fits_broadcast_threshold,
)

# Limits all collected or broadcast data to about this many slice boundaries, and two summaries per boundary.
MAX_SLICES = 100_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 32

_SLICE = "_slice"

Columns = dict[str, Column]


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a group, with a function to merge two partial results."""

    value: Column
    aggregate: Callable[[ColumnLike], Column]
    combine: Callable[[Column, Column], Column]
    # Values of unbounded size get no broadcast hint; Spark decides from their measured size.
    unbounded: bool = False


def running_sum(value: ColumnLike) -> RunningAggregate:
    """Return a running sum that ignores nulls."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda left, right: F.coalesce(left + right, left, right),
    )


def running_count(condition: Column) -> RunningAggregate:
    """Return a running count of the rows that match the condition."""
    return running_sum(F.when(condition, 1).otherwise(0))


def running_min(value: ColumnLike, unbounded: bool = False) -> RunningAggregate:
    """Return a running minimum that ignores nulls."""
    return RunningAggregate(as_column(value), F.min, F.least, unbounded)


def running_max(value: ColumnLike) -> RunningAggregate:
    """Return a running maximum that ignores nulls."""
    return RunningAggregate(as_column(value), F.max, F.greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` (empty for a single group) and sorted by `order`, ascending, nulls first."""

    keys: list[str]
    order: list[str]
    whole: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Create ordered groups from `df`. Rows that tie on `order` stay in the same slice.

        Large input is eagerly counted and sampled to choose slice boundaries, then read again several times,
        so it should be a plain scan. The boundaries affect load balancing only, never the result.
        """
        keys, order = list(keys), list(order)
        slice_plan = _plan_slices(df, keys, order)
        if slice_plan is None:
            return cls(keys, order, df, None)
        is_sliced, slice_id = slice_plan
        sliced_df = df.where(is_sliced).withColumn(_SLICE, slice_id)
        return cls(keys, order, df.where(~is_sliced) if keys else None, sliced_df)

    def distinct(self) -> "OrderedGroups":
        """Drop duplicate rows. Unsliced groups share one shuffle between this and their windows."""
        return self._step(
            lambda df: (df.repartition(*self.keys) if self.keys else df).distinct(),
            lambda df: df.distinct(),
        )

    def where(self, condition: ColumnLike) -> "OrderedGroups":
        """Filter rows by the condition."""
        return self._step(
            lambda df: df.where(condition), lambda df: df.where(condition)
        )

    def running(self, **aggs: RunningAggregate) -> "OrderedGroups":
        """Add running aggregates, each from the group's first row to the current one."""
        agg_exprs = {name: agg.aggregate(agg.value) for name, agg in aggs.items()}

        def running_columns(window: WindowSpec) -> Columns:
            frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            return {name: expr.over(frame) for name, expr in agg_exprs.items()}

        def transform_sliced(df: DataFrame) -> DataFrame:
            preceding_slices = self._across_slices().rowsBetween(
                Window.unboundedPreceding, -1
            )
            carried = {
                name: agg.aggregate(name).over(preceding_slices)
                for name, agg in aggs.items()
            }
            combined = {
                name: agg.combine(F.col(name), F.col(f"_carried_{name}"))
                for name, agg in aggs.items()
            }
            unbounded = any(agg.unbounded for agg in aggs.values())
            return self._with_carried(
                df,
                running_columns(self._within(_SLICE)),
                agg_exprs,
                carried,
                combined,
                unbounded,
            )

        return self._step(
            lambda df: df.withColumns(running_columns(self._within())), transform_sliced
        )

    def numbered(self, name: str) -> "OrderedGroups":
        """Add the 1-based row number within each group as a bigint."""
        return self.running(**{name: running_sum(F.lit(1))})

    def with_previous(self, name: str, columns: Sequence[str]) -> "OrderedGroups":
        """Add a struct of the previous row's `columns` (lag); null for the group's first row."""
        return self._with_neighbour(name, F.struct(*columns), F.lag, F.max_by)

    def with_next(self, name: str, columns: Sequence[str]) -> "OrderedGroups":
        """Add a struct of the next row's `columns` (lead); null for the group's last row."""
        return self._with_neighbour(name, F.struct(*columns), F.lead, F.min_by)

    def rows(self) -> DataFrame:
        """Return the rows of all groups as a single DataFrame."""
        return union_all(
            df.drop(_SLICE) for df in (self.whole, self.sliced) if df is not None
        )

    def _with_neighbour(
        self,
        name: str,
        value: Column,
        offset_fn: Callable[[ColumnLike], Column],
        boundary_agg: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        def transform_sliced(df: DataFrame) -> DataFrame:
            return self._with_carried(
                df,
                local={name: offset_fn(value).over(self._within(_SLICE))},
                summary={name: boundary_agg(value, F.struct(*self.order))},
                carried={name: offset_fn(name).over(self._across_slices())},
                combined={name: F.coalesce(name, f"_carried_{name}")},
            )

        return self._step(
            lambda df: df.withColumn(name, offset_fn(value).over(self._within())),
            transform_sliced,
        )

    def _with_carried(
        self,
        df: DataFrame,
        local: Columns,
        summary: Columns,
        carried: Columns,
        combined: Columns,
        unbounded: bool = False,
    ) -> DataFrame:
        """Add window columns to sliced rows, carrying state across slice boundaries.

        Each column has four expressions: `local` computes it within a slice, `summary` aggregates a slice,
        `carried` derives the carry-over from the other slices' summaries, and `combined` merges the local
        value with the carry-over, which is available as `_carried_<name>`.
        """
        slice_key = [*self.keys, _SLICE]
        summary_df = df.groupBy(*slice_key).agg(
            *(value.alias(name) for name, value in summary.items())
        )
        carry_df = summary_df.withColumns(carried).toDF(
            *(f"_carried_{name}" for name in summary_df.columns)
        )
        join_condition = F.expr(
            " AND ".join(f"`{name}` <=> `_carried_{name}`" for name in slice_key)
        )
        joined_df = df.withColumns(local).join(
            carry_df if unbounded else F.broadcast(carry_df), join_condition, "left"
        )
        return joined_df.withColumns(combined).drop(*carry_df.columns)

    def _step(self, transform_whole: Step, transform_sliced: Step) -> "OrderedGroups":
        return replace(
            self,
            whole=None if self.whole is None else transform_whole(self.whole),
            sliced=None if self.sliced is None else transform_sliced(self.sliced),
        )

    def _within(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)


def _plan_slices(
    df: DataFrame, keys: list[str], order: list[str]
) -> tuple[Column, Column] | None:
    """Return expressions for whether a row's group is sliced and for its slice id, or None if no group is."""
    sort_keys_df = df.select(*keys, *order)
    if fits_broadcast_threshold(sort_keys_df):
        return None
    row_count = sort_keys_df.count()
    # Each slice must fit in one task, so scale the number of slices, not their size, with the partition count.
    num_slices = min(
        MAX_SLICES, SLICES_PER_PARTITION * get_initial_partitions(df.sparkSession)
    )
    rows_per_slice = max(
        get_hot_key_threshold(df.sparkSession), math.ceil(row_count / num_slices)
    )
    if row_count <= rows_per_slice:
        return None

    # The sample is only used to choose boundaries: one for every `stride` sampled rows of a group.
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    sort_key = F.struct(*sort_keys_df.columns)
    num_bounds, bounds_json, hot_key_hashes = (
        sort_keys_df.sample(stride / rows_per_slice, seed=0)
        .withColumn(
            "_position", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .where(F.col("_position") % stride == 0)
        .agg(
            F.count("*"),
            F.to_json(F.collect_list(sort_key)),
            F.collect_set(key_hash(keys) if keys else F.lit(0)),
        )
        .first()
    )
    if not num_bounds:
        return None
    bounds = F.sort_array(
        F.from_json(F.lit(bounds_json), ArrayType(sort_keys_df.schema))
    )
    return key_hash_in(keys, hot_key_hashes) if keys else F.lit(True), _bisect_right(
        sort_key, bounds, num_bounds
    )


def _bisect_right(value: Column, sorted_array: Column, size: int) -> Column:
    """Count the elements <= `value` in a sorted array of known size, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    steps = [2**power for power in reversed(range(size.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)
