"""Insert helpers: id assignment, group caps, type validation and upserts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import any_of, true_condition_names, all_not_null
from tillworks.functions.text import parse_date
from tillworks.operators.joins import lookup_join
from tillworks.operators.ordered import OrderedGroups

OUTCOME = "outcome"


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum id, or 0 for an empty table."""
    return df.agg(F.max(id_col)).first()[0] or 0


def with_new_ids(incoming: OrderedGroups, id_col: str, last_id: int) -> DataFrame:
    """Assign consecutive ids, starting at `last_id + 1`, to the rows of a single ordered group."""
    return incoming.numbered(id_col).rows().withColumn(id_col, F.col(id_col) + last_id)


def with_cap_admission(
    incoming: OrderedGroups, existing_df: DataFrame, limit: int
) -> DataFrame:
    """Flag the incoming rows that fit within the per-group `limit` as `admitted`.

    Also adds `seat_no`, the row number within the group, offset by the group's row count in `existing_df`.
    """
    existing_counts_df = existing_df.groupBy(*incoming.keys).agg(
        F.count("*").alias("_taken")
    )
    return (
        lookup_join(
            incoming.numbered("seat_no").rows(), existing_counts_df, incoming.keys
        )
        .withColumn("seat_no", F.col("seat_no") + F.coalesce("_taken", F.lit(0)))
        .withColumn("admitted", F.col("seat_no") <= limit)
        .drop("_taken")
    )


def cast_and_validate(
    df: DataFrame, types: Mapping[str, str], max_lengths: Mapping[str, int]
) -> DataFrame:
    """Cast columns to `types` and list those that fail validation in `bad_fields`.

    Extra decimal places are rounded half away from zero. A value that overflows, is not finite or is not a
    valid YYYY-MM-DD date becomes null. Strings over their maximum length are reported but not truncated.
    """

    def cast_column(name: str) -> Column:
        return (
            parse_date(name)
            if types[name] == "date"
            else F.col(name).try_cast(types[name])
        )

    cast_values = {name: cast_column(name) for name in types}
    violations = {
        name: all_not_null(name) & value.isNull() for name, value in cast_values.items()
    }
    violations |= {
        name: F.length(name) > limit
        for name, limit in max_lengths.items()
        if name in df.columns
    }
    return df.withColumns(
        {
            **cast_values,
            "bad_fields": true_condition_names(dict(sorted(violations.items()))),
        }
    )


def upsert_fields(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `changes_df` (one row per key) into `target_df`. Null fields keep their existing value.

    A row with a new key is inserted only if all its non-key fields are non-null. Adds `outcome`:
    'inserted', 'updated' if any value changed, or 'unchanged'.
    """
    aliases = {name: f"_new_{name}" for name in changes_df.columns if name not in keys}
    merged = {name: F.coalesce(alias, name) for name, alias in aliases.items()}
    has_changed = any_of(
        ~value.eqNullSafe(F.col(name)) for name, value in merged.items()
    )
    outcome = (
        F.when(~all_not_null("_known"), "inserted")
        .when(has_changed, "updated")
        .otherwise("unchanged")
    )
    return (
        target_df.withColumn("_known", F.lit(True))
        .join(changes_df.withColumnsRenamed(aliases), list(keys), "full")
        .where(all_not_null("_known") | all_not_null(*aliases.values()))
        .withColumns({**merged, OUTCOME: outcome})
        .select(*target_df.columns, OUTCOME)
    )
