"""Deletes that apply foreign key ON DELETE actions: CASCADE, RESTRICT, NO ACTION and SET NULL."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import holds
from tillworks.operators.colocation import Colocated
from tillworks.operators.joins import JoinKeys, mark_matches, union_all
from tillworks.operators.rules import (
    ForeignKey,
    OnDelete,
    RulesByTable,
    topological_levels,
    rules_of_kind,
)
from tillworks.runtime.scratch import materialize
from tillworks.runtime.threads import run_in_parallel

CLEARED = "cleared"


@dataclass(frozen=True)
class Deletion:
    """The removed and remaining rows of each table affected by a delete.

    Rows removed from a parent table by a cascade keep only the columns that child tables reference.
    """

    removed: Mapping[str, DataFrame]
    remaining: Mapping[str, DataFrame]


def cascade_delete(
    tables: Mapping[str, DataFrame], rules: RulesByTable, table: str, condition: Column
) -> Deletion:
    """Delete the rows of `table` that meet the condition, and their children through CASCADE foreign keys.

    A child row is removed only when its parent is deleted; existing orphans are kept. Keys removed from a
    table that has children of its own are materialized, so that no level is computed twice.
    """
    removed = {table: tables[table].where(condition)}
    remaining = {table: tables[table].where(~holds(condition))}
    # Only CASCADE foreign keys count as dependencies when ordering the tables.
    referenced_columns = defaultdict(dict)
    cascade_fks = {name: [] for name in rules}
    for child, fk in rules_of_kind(rules, ForeignKey):
        referenced_columns[fk.parent] |= dict.fromkeys(fk.on.values())
        if fk.on_delete is OnDelete.CASCADE:
            cascade_fks[child].append(fk)

    def cascade_to_child(child: str) -> None:
        removed_dfs = []
        for fk in cascade_fks[child]:
            if fk.parent in removed:
                by_parent = Colocated.by(
                    remaining.get(child, tables[child]), fk.columns, like=tables[child]
                )
                deleted_keys = _removed_keys(removed, fk)
                removed_dfs.append(by_parent.join(deleted_keys, "semi").rows())
                remaining[child] = by_parent.join(deleted_keys, "anti").rows()
        if removed_dfs:
            df = union_all(removed_dfs)
            removed[child] = (
                materialize(df.select(*referenced_columns[child]))
                if child in referenced_columns
                else df
            )

    for level in topological_levels(cascade_fks):
        run_in_parallel(tables[table].sparkSession, cascade_to_child, level)
    return Deletion(removed, remaining)


def find_blocking_references(
    tables: Mapping[str, DataFrame], rules: RulesByTable, deletion: Deletion
) -> Iterator[tuple[str, ForeignKey, DataFrame]]:
    """Yield (child table, foreign key, blocked parents) for each foreign key that can block the deletion.

    The DataFrame has the key's columns and `blocking_rows`, the number of child rows still referencing each parent.
    """
    for child, fk in rules_of_kind(rules, ForeignKey):
        if fk.parent not in deletion.removed or fk.on_delete in (
            OnDelete.CASCADE,
            OnDelete.SET_NULL,
        ):
            continue
        child_df = tables[child]
        if fk.on_delete is OnDelete.NO_ACTION:
            child_df = deletion.remaining.get(child, child_df)
        reference_counts = child_df.groupBy(*fk.columns).agg(
            F.count("*").alias("blocking_rows")
        )
        yield child, fk, reference_counts.join(
            _removed_keys(deletion.removed, fk), list(fk.columns), "semi"
        )


def clear_references(
    df: DataFrame, removed: DataFrame, on: JoinKeys, columns: Sequence[str]
) -> DataFrame:
    """Set `columns` to null in the rows that reference a `removed` row, and flag those as `cleared`."""
    flagged = mark_matches(df, removed, on, CLEARED)
    return flagged.withColumns(
        {name: F.when(~F.col(CLEARED), F.col(name)) for name in columns}
    )


def apply_set_null(
    tables: Mapping[str, DataFrame], rules: RulesByTable, deletion: Deletion
) -> dict[str, DataFrame]:
    """Apply the deletion's SET_NULL actions and return the affected tables, each with a `cleared` flag."""
    updated_tables: dict[str, DataFrame] = {}
    for child, fk in rules_of_kind(rules, ForeignKey):
        if fk.on_delete is OnDelete.SET_NULL and fk.parent in deletion.removed:
            initial_df = deletion.remaining.get(child, tables[child]).withColumn(
                CLEARED, F.lit(False)
            )
            df = updated_tables.get(child, initial_df).withColumnRenamed(
                CLEARED, "_earlier"
            )
            df = clear_references(
                df, deletion.removed[fk.parent], fk.on, fk.cleared or fk.columns
            )
            updated_tables[child] = df.withColumn(
                CLEARED, F.col(CLEARED) | F.col("_earlier")
            ).drop("_earlier")
    return updated_tables


def _removed_keys(removed: Mapping[str, DataFrame], fk: ForeignKey) -> DataFrame:
    return removed[fk.parent].select(*fk.on.values()).toDF(*fk.columns)
