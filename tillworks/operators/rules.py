"""Declarative table constraints shared by validation, loads and deletes."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from graphlib import TopologicalSorter
from typing import TypeVar


class ConstraintViolation(Exception):
    """Raised when a job in strict mode finds a row that violates a constraint. No data is modified."""


class OnDelete(Enum):
    """The referential action applied to child rows when their parent row is deleted."""

    CASCADE = auto()
    SET_NULL = auto()
    # Any child row blocks the delete.
    RESTRICT = auto()
    # A child row blocks the delete unless the same delete removes it.
    NO_ACTION = auto()


@dataclass(frozen=True)
class Required:
    """A NOT NULL constraint on the rows that match the SQL predicate `only_where`."""

    column: str
    only_where: str = "true"

    @property
    def name(self) -> str:
        return f"{self.column}_missing"

    @property
    def broken_when(self) -> str:
        return f"({self.only_where}) AND `{self.column}` IS NULL"


@dataclass(frozen=True)
class Check:
    """A CHECK constraint on a column: `condition` must not be false. As in SQL, a null result passes."""

    column: str
    condition: str
    only_where: str = "true"
    problem: str = "invalid"

    @property
    def name(self) -> str:
        return f"{self.column}_{self.problem}"

    @property
    def broken_when(self) -> str:
        return f"({self.only_where}) AND NOT ({self.condition})"


@dataclass(frozen=True)
class Unique:
    """A UNIQUE constraint. Keys containing nulls never conflict, but a primary key disallows nulls.

    For denormalized tables that repeat an entity across rows, such as the district on each street, rows
    with the same values in the `per` columns count as one.
    """

    name: str
    columns: tuple[str, ...]
    primary: bool = False
    per: tuple[str, ...] = ()


@dataclass(frozen=True)
class ForeignKey:
    """A FOREIGN KEY constraint: `columns` must reference a row in `parent` unless any of them is null.

    `parent_columns` defaults to `columns`. `cleared` lists the columns that SET_NULL sets to null,
    and defaults to all of `columns`.
    """

    columns: tuple[str, ...]
    parent: str
    on_delete: OnDelete = OnDelete.NO_ACTION
    parent_columns: tuple[str, ...] = ()
    cleared: tuple[str, ...] = ()
    only_where: str = "true"

    @property
    def name(self) -> str:
        return f"{self.columns[-1]}_not_in_{self.parent}"

    @property
    def on(self) -> dict[str, str]:
        """A mapping from each child column to the parent column it references."""
        return dict(zip(self.columns, self.parent_columns or self.columns, strict=True))


@dataclass(frozen=True)
class GroupCap:
    """A cardinality constraint: at most `limit` rows may have the same values in `columns`.

    A load rejects the entire group if it exceeds the limit. With `admit_by`, it instead accepts
    otherwise valid rows in that order until the limit is reached.
    """

    name: str
    columns: tuple[str, ...]
    limit: int
    admit_by: tuple[str, ...] = ()


Rule = Required | Check | Unique | ForeignKey | GroupCap
RulesByTable = Mapping[str, Sequence[Rule]]
Kind = TypeVar("Kind")


def rules_of_kind(rules: RulesByTable, kind: type[Kind]) -> Iterator[tuple[str, Kind]]:
    """Return a (table name, rule) pair for every rule of the given type."""
    return (
        (table, rule)
        for table, table_rules in rules.items()
        for rule in table_rules
        if isinstance(rule, kind)
    )


def topological_levels(rules: RulesByTable) -> Iterator[list[str]]:
    """Yield the tables in `rules` by dependency level, so each table comes after all those it references.

    Raises:
        graphlib.CycleError: if the foreign keys form a cycle.
    """
    sorter = TopologicalSorter({table: () for table in rules})
    for table, foreign_key in rules_of_kind(rules, ForeignKey):
        if foreign_key.parent in rules:
            sorter.add(table, foreign_key.parent)
    sorter.prepare()
    while sorter.is_active():
        ready_tables = list(sorter.get_ready())
        yield ready_tables
        sorter.done(*ready_tables)
