"""One-time initial load of the relational database from its extracts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.model.constraints import (
    BUSINESS_DATE,
    EMBEDDED_ENTITY_RULES,
    FILLED_COMPLETENESS_RULES,
    TEXT_LIMITS,
    build_constraints,
)
from tillworks.model.schemas import DRY, FILLED, ID_COUNTERS, RELATIONAL_TABLES
from tillworks.model.views import Tables
from tillworks.operators.joins import union_all, union_tagged
from tillworks.operators.profiling import aggregate_per_column, row_counts
from tillworks.operators.rules import Check, ConstraintViolation, RulesByTable
from tillworks.plans.checks.validation import find_violations_by_check
from tillworks.plans.loads.screening import quarantine_of, validate_and_quarantine
from tillworks.sources.destination import Destination
from tillworks.sources.tables import Source, open_tables, select_tables

REPORT = "bootstrap_report"

# Sequentially assigned ID columns, keyed by the table that defines them.
ID_COUNTER_COLUMNS = {
    "streets": ("district_id", "street_id"),
    "addresses": ("address_id",),
    "recipe_lines": ("filling_id", "ingredient_id"),
    "store_customers": ("customer_id",),
    "purchases": ("purchase_id",),
}


def database_bootstrap(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
    strict: bool = False,
) -> DataFrame:
    """Load all nine tables with every constraint enforced, initialize ID counters, run checks and report.

    Tables, quarantine tables, counters, check results and the report are published atomically. If the
    destination already has them, nothing is loaded and the stored report is returned. With `strict`,
    any invalid row raises `ConstraintViolation` instead of being quarantined.

    The report has a `figure` per `section` and `subject`: 'rows_loaded' and 'rows_quarantined' per
    table, 'next_id' per counter and 'violations' per check.
    """
    pending = Destination(spark, output_dir).draft()
    if REPORT in pending:
        return pending[REPORT]

    raw_tables = open_tables(spark, data)
    validate_and_quarantine(raw_tables, all_rules(raw_tables, as_of), pending)
    loaded_tables = select_tables(pending, RELATIONAL_TABLES)
    quarantine_counts = row_counts(
        {name: pending[quarantine_of(name)] for name in loaded_tables}
    )
    if strict and (
        rejected_counts := dict(quarantine_counts.where("row_count > 0").collect())
    ):
        raise ConstraintViolation(
            f"Rows that break a constraint, by table: {rejected_counts}"
        )

    violations = find_violations_by_check(spark, loaded_tables)
    pending.write_all({**violations, ID_COUNTERS: _next_ids(raw_tables)})
    sections = {
        "rows_loaded": row_counts(loaded_tables),
        "rows_quarantined": quarantine_counts,
        "next_id": pending[ID_COUNTERS],
        "violations": row_counts(select_tables(pending, violations)),
    }
    metrics = {name: df.toDF("subject", "figure") for name, df in sections.items()}
    pending.write(REPORT, union_tagged(metrics, "section").hint("rebalance"))
    return pending.publish()[REPORT]


def all_rules(tables: Tables, as_of: date) -> RulesByTable:
    """Return every constraint of the relational database, including those omitted from the routine checks."""
    rules = {
        name: [*table_rules, *EMBEDDED_ENTITY_RULES.get(name, ())]
        for name, table_rules in build_constraints(as_of).items()
    }
    rules["product_subtypes"] += [
        *FILLED_COMPLETENESS_RULES,
        Check("subtype", f"subtype IN ('{DRY}', '{FILLED}')"),
    ]
    for name, table_rules in rules.items():
        max_lengths = {
            column: TEXT_LIMITS[column]
            for column in tables[name].columns
            if column in TEXT_LIMITS
        }
        table_rules += [
            Check(column, f"length({column}) <= {n}", problem="too_long")
            for column, n in max_lengths.items()
        ]
    return rules


def _next_ids(raw_tables: Tables) -> DataFrame:
    """Compute each counter's next ID from the raw tables, so quarantined rows can be fixed and keep their IDs."""

    def build_next_id_aggregate(id_column: str) -> dict[str, Column]:
        return {"next_id": F.coalesce(F.max(id_column), F.lit(0)) + 1}

    return union_all(
        aggregate_per_column(
            raw_tables[table],
            {name: build_next_id_aggregate(name) for name in id_columns},
        )
        for table, id_columns in ID_COUNTER_COLUMNS.items()
    )
