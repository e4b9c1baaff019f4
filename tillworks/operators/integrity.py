"""Integrity constraint checks. An empty `find_*` result means that the constraint is satisfied."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import (
    any_of,
    holds,
    true_condition_names,
    all_not_null,
)
from tillworks.operators.colocation import Colocated
from tillworks.operators.joins import lookup_join, union_tagged
from tillworks.operators.ordered import OrderedGroups, running_count
from tillworks.operators.reduction import bloom_filtered_lookup
from tillworks.operators.rules import (
    Check,
    ForeignKey,
    GroupCap,
    Required,
    Rule,
    Unique,
)
from tillworks.runtime.scratch import materialize
from tillworks.runtime.session import fits_broadcast_threshold

FAILED_RULES = "failed_rules"


def find_oversized_groups(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the keys with more than `limit` rows and their `row_count`. Keys containing a null are skipped."""
    return _group_sizes(df.where(all_not_null(*keys)), keys).where(
        F.col("row_count") > limit
    )


def find_duplicate_keys(df: DataFrame, rule: Unique) -> DataFrame:
    """Return the keys that violate a unique or primary key constraint, with their `row_count`."""
    if rule.per:
        df = (
            df.select(*rule.columns, *rule.per)
            .where(all_not_null(*rule.per))
            .distinct()
        )
    if not rule.primary:
        return find_oversized_groups(df, rule.columns, 1)
    return _group_sizes(df, rule.columns).where(
        (F.col("row_count") > 1) | ~all_not_null(*rule.columns)
    )


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, fk: ForeignKey
) -> DataFrame:
    """Return the child rows whose foreign key has no matching parent."""
    return lookup_join(
        _referencing_rows(child_df, fk), _parent_keys(parent_df, fk), fk.columns, "anti"
    )


def find_missing_parents(
    child_df: DataFrame, parent_df: DataFrame, fk: ForeignKey
) -> DataFrame:
    """Return the foreign key values that have no matching parent, with their child `row_count`."""
    references_df = _group_sizes(_referencing_rows(child_df, fk), fk.columns)
    return references_df.join(_parent_keys(parent_df, fk), list(fk.columns), "anti")


def with_reference_counts(
    df: DataFrame, keys: Sequence[str], child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a column named after each child table, counting its references to the row's key."""
    references_df = union_tagged(
        {name: table.select(*keys) for name, table in child_tables.items()}, "_referrer"
    )
    counts_df = references_df.groupBy(*keys).agg(
        *(F.count_if(F.col("_referrer") == name).alias(name) for name in child_tables)
    )
    return df.join(counts_df, list(keys), "left").fillna(0, list(child_tables))


def find_row_violations(df: DataFrame, rules: Sequence[Required | Check]) -> DataFrame:
    """Return each row once per rule it violates, with `column_name` and `problem` added."""
    conditions = [F.expr(rule.broken_when) for rule in rules]
    violations = [
        F.struct(
            F.lit(rule.column).alias("column_name"),
            F.when(
                is_violated, rule.problem if isinstance(rule, Check) else "missing"
            ).alias("problem"),
        )
        for rule, is_violated in zip(rules, conditions)
    ]
    return (
        df.where(any_of(conditions))
        .select("*", F.inline(F.array(*violations)))
        .where(all_not_null("problem"))
    )


def with_failed_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    parents: Mapping[str, DataFrame],
    drop_copies: bool = False,
) -> DataFrame:
    """Add `failed_rules`, the names of the rules that each row violates (empty for a valid row).

    Foreign keys are validated against `parents`. All rows that share a duplicate key fail. With
    `drop_copies`, identical rows are deduplicated before validation.

    Valid rows are shuffled at most once, by primary key. Rules on other columns are evaluated on those
    columns alone, and only the violating keys are joined back.
    """
    input_df = df.distinct() if drop_copies else df
    violations: dict[str, Column] = {}
    flag_lookups: dict[tuple[str, ...], DataFrame] = {}
    primary_key = next(
        (rule.columns for rule in rules if isinstance(rule, Unique) and rule.primary),
        (),
    )
    is_large = not fits_broadcast_threshold(df)

    def register_flag(
        keys_df: DataFrame, rule: Unique | ForeignKey | GroupCap
    ) -> Column:
        flags_df = keys_df.select(*rule.columns, F.lit(True).alias(f"_{rule.name}"))
        if rule.columns in flag_lookups:
            # Combine rules on the same columns so that the table is joined only once.
            flags_df = flags_df.join(
                flag_lookups[rule.columns], list(rule.columns), "full"
            )
        flag_lookups[rule.columns] = flags_df
        return all_not_null(f"_{rule.name}")

    for rule in rules:
        match rule:
            case Required() | Check():
                violations[rule.name] = F.expr(rule.broken_when)
            case ForeignKey() if (
                is_large
                and rule.columns != primary_key[:1]
                and not fits_broadcast_threshold(parents[rule.parent])
            ):
                is_orphan = register_flag(
                    find_missing_parents(df, parents[rule.parent], rule), rule
                )
                violations[rule.name] = F.expr(rule.only_where) & is_orphan
            case ForeignKey():
                has_parent = register_flag(
                    _parent_keys(parents[rule.parent], rule), rule
                )
                violations[rule.name] = (
                    F.expr(rule.only_where) & all_not_null(*rule.columns) & ~has_parent
                )
            case Unique(primary=True):
                violations[f"{rule.name}_repeated"] = F.col("_sharers") > 1
                violations[f"{rule.name}_key_incomplete"] = ~all_not_null(*rule.columns)
            case Unique():
                violations[f"{rule.name}_repeated"] = register_flag(
                    find_duplicate_keys(input_df, rule), rule
                )
            case GroupCap(admit_by=()):
                violations[rule.name] = register_flag(
                    find_oversized_groups(input_df, rule.columns, rule.limit), rule
                )

    # Run the lookups before the shuffle: they may read their input twice, and their broadcast tables would
    # increase memory usage in the tasks that deduplicate and sort.
    flagged_df = df if primary_key else input_df
    pk_flags_df = flag_lookups.pop(primary_key[:1], None)
    if is_large:
        flagged_df = bloom_filtered_lookup(flagged_df, flag_lookups)
    else:
        for columns, flags_df in flag_lookups.items():
            flagged_df = lookup_join(flagged_df, flags_df, columns)
    if primary_key:
        flagged_df = _check_primary_key(
            flagged_df, primary_key, pk_flags_df, drop_copies, like=df
        )

    for cap in (rule for rule in rules if isinstance(rule, GroupCap) and rule.admit_by):
        is_eligible = all_not_null(*cap.columns) & ~holds(
            any_of([F.lit(False), *violations.values()])
        )
        counts = {f"_{cap.name}": running_count(is_eligible)}
        flagged_df = (
            OrderedGroups.of(materialize(flagged_df), cap.columns, cap.admit_by)
            .running(**counts)
            .rows()
        )
        violations[cap.name] = is_eligible & (F.col(f"_{cap.name}") > cap.limit)

    return flagged_df.select(
        *df.columns, true_condition_names(violations).alias(FAILED_RULES)
    )


def is_valid() -> Column:
    """Return a condition matching the rows of `with_failed_rules` that pass all rules."""
    return F.size(FAILED_RULES) == 0


def filter_valid_rows(
    df: DataFrame, rules: Sequence[Rule], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the rows that pass all rules."""
    return with_failed_rules(df, rules, parents).where(is_valid()).drop(FAILED_RULES)


def _check_primary_key(
    df: DataFrame,
    key: Sequence[str],
    flags_df: DataFrame | None,
    drop_copies: bool,
    like: DataFrame,
) -> DataFrame:
    """Optionally deduplicate, add the row count per key as `_sharers`, and join `flags_df` if given.

    All steps share a single shuffle on the key's first column.
    """
    colocated = Colocated.by(df, key[:1], like)
    with_counts = (colocated.distinct() if drop_copies else colocated).with_totals(
        key[1:], _sharers=F.count("*")
    )
    return (
        with_counts if flags_df is None else with_counts.join(flags_df, "left")
    ).rows()


def _group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("row_count"))


def _referencing_rows(child_df: DataFrame, fk: ForeignKey) -> DataFrame:
    return child_df.where(all_not_null(*fk.columns)).where(fk.only_where)


def _parent_keys(parent_df: DataFrame, fk: ForeignKey) -> DataFrame:
    return parent_df.select(*fk.on.values()).toDF(*fk.columns).distinct()
