"""Atomic replacement of a set of related tables."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.model.constraints import PRIMARY_KEYS, build_constraints
from tillworks.model.schemas import SALES_TABLES
from tillworks.model.views import Tables
from tillworks.operators.integrity import is_valid, with_failed_rules
from tillworks.operators.profiling import row_counts
from tillworks.operators.rules import ForeignKey, Required, RulesByTable, rules_of_kind
from tillworks.plans.loads.screening import validate_and_quarantine
from tillworks.runtime.threads import run_in_parallel
from tillworks.sources.destination import Destination
from tillworks.sources.tables import Source, open_tables, select_tables

SALES_DATASET = ("stores", *SALES_TABLES)


@dataclass(frozen=True)
class LoadCounts:
    """Total and invalid row counts for a table submitted to a load."""

    rows: int
    bad_rows: int


def dataset_load_atomic(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish stores, customers, purchases and lines atomically, or keep the previous snapshot.

    Load 1 quarantines invalid rows first, so readers always get a consistent dataset.
    Load 2 submits the raw tables and commits only if every row is valid. Returns the submitted and
    invalid row counts per load and table, and the row count visible to readers afterwards.
    """
    raw_tables = select_tables(open_tables(spark, data), SALES_DATASET)
    rules = key_rules(SALES_DATASET)
    destination = Destination(spark, output_dir)
    report = []
    for load_no, repair in [(1, True), (2, False)]:
        load_counts = load_atomically(raw_tables, rules, destination, repair)
        visible_counts = dict(
            row_counts(select_tables(destination.current(), SALES_DATASET)).collect()
        )
        report += [
            {
                "load_no": load_no,
                "table_name": name,
                "rows_offered": counts.rows,
                "bad_rows": counts.bad_rows,
                "rows_visible": visible_counts[name],
            }
            for name, counts in load_counts.items()
        ]
    schema = "load_no int, table_name string, rows_offered bigint, bad_rows bigint, rows_visible bigint"
    return spark.createDataFrame(pa.Table.from_pylist(report), schema)


def load_atomically(
    tables: Tables, rules: RulesByTable, destination: Destination, repair: bool = False
) -> dict[str, LoadCounts]:
    """Publish the tables named in `rules` as one snapshot if all rows are valid; otherwise publish nothing.

    With `repair`, the input is deduplicated and invalid rows are quarantined first, then the staged
    tables are validated again.
    """
    pending = destination.draft()
    if repair:
        validate_and_quarantine(tables, rules, pending)
    tables_to_load = {**tables, **select_tables(pending, rules)} if repair else tables

    def count_rows(name: str) -> LoadCounts:
        validated = with_failed_rules(tables_to_load[name], rules[name], tables_to_load)
        return LoadCounts(*validated.agg(F.count("*"), F.count_if(~is_valid())).first())

    load_counts = dict(
        zip(rules, run_in_parallel(destination.spark, count_rows, rules))
    )
    if any(counts.bad_rows for counts in load_counts.values()):
        return load_counts
    if not repair:
        pending.write_all(select_tables(tables, rules))
    pending.publish()
    return load_counts


def key_rules(table_names: tuple[str, ...]) -> RulesByTable:
    """Return the tables' primary key rules, plus non-null foreign key rules for references between them."""
    rules = {name: [PRIMARY_KEYS[name]] for name in table_names}
    for name, foreign_key in rules_of_kind(build_constraints(), ForeignKey):
        if name in table_names and foreign_key.parent in table_names:
            rules[name] += [*map(Required, foreign_key.columns), foreign_key]
    return rules
