"""Helpers for referencing columns and combining predicates."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name with backticks so special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*names: str) -> Column:
    """Check that all named columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def holds(condition: Column) -> Column:
    """Treat a null condition as false, so negating the result keeps rows where it was null."""
    return condition.eqNullSafe(True)


def key_hash(keys: Sequence[str]) -> Column:
    """Return a non-null 64-bit hash of one or more key columns of any type."""
    return F.xxhash64(*keys)


def key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Check whether `key_hash` is in `hashes`. Uses SQL so a long list is sent to the JVM in one call."""
    columns_sql = ", ".join(f"`{key}`" for key in keys)
    hashes_sql = ", ".join(f"{value}L" for value in hashes)
    return F.expr(f"xxhash64({columns_sql}) IN ({hashes_sql})")


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    labels = [F.when(condition, name) for name, condition in conditions.items()]
    return F.array_compact(F.array(*labels).cast("array<string>"))
