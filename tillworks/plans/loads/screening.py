"""Jobs that load valid rows and quarantine invalid rows along with their failed rules."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.model import constraints
from tillworks.model.constraints import BUSINESS_DATE
from tillworks.model.schemas import CATALOG_TABLES, SALES_TABLES, TABLES_WITH_DUPLICATES
from tillworks.model.views import Tables
from tillworks.operators.integrity import is_valid, with_failed_rules
from tillworks.operators.profiling import row_counts_by_stage
from tillworks.operators.rules import ForeignKey, Rule, RulesByTable, topological_levels
from tillworks.runtime.threads import run_in_parallel
from tillworks.sources.destination import Destination, PendingSnapshot, Snapshot
from tillworks.sources.tables import Source, open_tables, select_tables


def catalog_load(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Load geography, stores, recipes and products, quarantining invalid rows and their child rows.

    Writes each table and its `<table>_quarantine`, and returns the row counts per table.
    """
    raw_tables = open_tables(spark, data)
    listing_rules = [
        constraints.LISTING_PRODUCT_FK,
        *constraints.FILLED_COMPLETENESS_RULES,
        *constraints.FILLED_VALIDITY_RULES,
    ]
    draft = Destination(spark, output_dir).draft()
    validate_and_quarantine(
        raw_tables,
        {**_get_active_rules(CATALOG_TABLES, as_of), "product_subtypes": listing_rules},
        draft,
    )
    counts = compute_load_counts(raw_tables, draft.publish(), CATALOG_TABLES)
    return counts.select("table_name", "rows_read", "rows_loaded", "rows_quarantined")


def sales_load(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Load customers, purchases and lines, dropping duplicates and quarantining invalid rows and their child rows.

    Writes each table and its `<table>_quarantine`, and returns the row counts per table. The per-store customer
    cap and address uniqueness are left to the data quality checks, so they don't quarantine a customer's sales.
    """
    raw_tables = open_tables(spark, data)
    excluded_rules = (
        constraints.CUSTOMERS_PER_STORE_CAP,
        constraints.UNIQUE_CUSTOMER_ADDRESS,
    )
    draft = Destination(spark, output_dir).draft()
    validate_and_quarantine(
        raw_tables, _get_active_rules(SALES_TABLES, as_of, excluded_rules), draft
    )
    return compute_load_counts(raw_tables, draft.publish(), SALES_TABLES)


def validate_and_quarantine(
    raw_tables: Tables, rules: RulesByTable, draft: PendingSnapshot
) -> None:
    """Write each table in `rules` and its quarantine table to the draft, in dependency order.

    Foreign keys are checked against the loaded parent table if it is in `rules`, otherwise against the raw one.
    Each table is validated and written in a single pass.
    """

    def load_table(name: str) -> None:
        df = raw_tables[name]
        parent_names = {
            rule.parent for rule in rules[name] if isinstance(rule, ForeignKey)
        }
        parents = {
            parent: draft[parent] if parent in rules else raw_tables[parent]
            for parent in parent_names
        }
        validated = with_failed_rules(
            df, rules[name], parents, drop_copies=name in TABLES_WITH_DUPLICATES
        )
        target_table = F.when(is_valid(), name).otherwise(quarantine_of(name))
        draft.route(
            validated,
            target_table,
            {name: df.columns, quarantine_of(name): validated.columns},
        )

    for level in topological_levels(rules):
        run_in_parallel(draft.home.spark, load_table, level)


def quarantine_of(table: str) -> str:
    """Return the name of the quarantine table for `table`."""
    return f"{table}_quarantine"


def compute_load_counts(
    raw_tables: Tables, snapshot: Snapshot, table_names: Sequence[str]
) -> DataFrame:
    """Count the rows read, dropped as duplicates, quarantined and loaded for each table."""
    stages = {
        "rows_read": select_tables(raw_tables, table_names),
        "rows_quarantined": {
            name: snapshot[quarantine_of(name)] for name in table_names
        },
        "rows_loaded": select_tables(snapshot, table_names),
    }
    return row_counts_by_stage(stages).selectExpr(
        "table_name",
        "rows_read",
        "rows_read - rows_quarantined - rows_loaded AS copies_dropped",
        "rows_quarantined",
        "rows_loaded",
    )


def _get_active_rules(
    table_names: Sequence[str], as_of: date, excluded_rules: Collection[Rule] = ()
) -> RulesByTable:
    skipped_rules = {*constraints.SOURCE_ENFORCED_KEYS, *excluded_rules}
    rules = constraints.build_constraints(as_of)
    return {
        table: [rule for rule in rules[table] if rule not in skipped_rules]
        for table in table_names
    }
