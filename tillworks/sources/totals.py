"""Incrementally maintained aggregate tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import build_batch_prefilter
from tillworks.runtime.scratch import materialize
from tillworks.sources.destination import PendingSnapshot


def upsert_totals(
    draft: PendingSnapshot,
    table_name: str,
    updates_df: DataFrame,
    key_columns: Sequence[str],
    agg_functions: Mapping[str, Callable[[str], Column]] | None = None,
) -> None:
    """Merge a batch's totals, one row per non-null key, into a stored table.

    Columns are summed unless `agg_functions` specifies another aggregate. The last key column is a period,
    such as a day. Files are sorted by it, so only the batch's periods are read, and only the affected rows
    are shuffled and written.
    """
    period_column = key_columns[-1]
    if table_name in draft:
        updates_df = materialize(updates_df, draft.home.spark)
        in_periods = F.col(period_column).isin(
            updates_df.agg(F.collect_set(period_column)).first()[0]
        )
        prefilter = build_batch_prefilter(updates_df, *key_columns)
        existing_df = draft.as_files(
            table_name, lambda df: prefilter(df.where(in_periods))
        ).join(updates_df, list(key_columns), "semi")
        agg_exprs = [
            (agg_functions or {})
            .get(field.name, F.sum)(field.name)
            .cast(field.dataType)
            .alias(field.name)
            for field in updates_df.schema
            if field.name not in key_columns
        ]
        updates_df = (
            updates_df.unionByName(existing_df).groupBy(*key_columns).agg(*agg_exprs)
        )
    draft.upsert(
        table_name, updates_df.sortWithinPartitions(period_column), key_columns
    )
