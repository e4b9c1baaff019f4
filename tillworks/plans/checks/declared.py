"""Checks of the declared constraints. Each returns its violations, so an empty result means it passed."""

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.text import key_text
from tillworks.model.constraints import (
    BUSINESS_DATE,
    SOURCE_ENFORCED_KEYS,
    PRIMARY_KEYS,
    build_constraints,
)
from tillworks.model.schemas import PRODUCT_KEY
from tillworks.operators import integrity
from tillworks.operators.joins import union_all, union_tagged
from tillworks.operators.rules import (
    Check,
    ForeignKey,
    GroupCap,
    Required,
    Unique,
    rules_of_kind,
)
from tillworks.sources.tables import Source, open_tables


def check_group_caps(spark: SparkSession, data: Source) -> DataFrame:
    """Find stores with too many customers and fillings with too many ingredients."""
    tables = open_tables(spark, data)
    violations = {
        cap.name: integrity.find_oversized_groups(
            tables[table], cap.columns, cap.limit
        ).select(
            key_text(cap.columns).alias("group_key"),
            F.col("row_count").alias("members"),
        )
        for table, cap in rules_of_kind(build_constraints(), GroupCap)
    }
    return union_tagged(violations, "rule_name")


def check_foreign_keys(spark: SparkSession, data: Source) -> DataFrame:
    """Find foreign key values with no parent row, and count the child rows for each."""
    tables = open_tables(spark, data)
    violations = union_all(
        integrity.find_missing_parents(tables[table], tables[fk.parent], fk).select(
            F.lit(table).alias("child_table"),
            F.lit(fk.parent).alias("parent_table"),
            key_text(fk.columns).alias("missing_key"),
            "row_count",
        )
        for table, fk in rules_of_kind(build_constraints(), ForeignKey)
    )
    # Different foreign key values can serialize to the same string if they contain the separator.
    by_key_text = violations.groupBy("child_table", "parent_table", "missing_key")
    return by_key_text.agg(F.sum("row_count").alias("child_rows"))


def check_unique_keys(
    spark: SparkSession, data: Source, distrust_source: bool = False
) -> DataFrame:
    """Find duplicate primary and unique keys, and primary keys that contain a null.

    Keys already enforced by the source systems are checked only if `distrust_source` is set.
    """
    tables = open_tables(spark, data)
    violations = {
        key.name: integrity.find_duplicate_keys(tables[table], key).select(
            key_text(key.columns, null_as="<null>").alias("key_text"), "row_count"
        )
        for table, key in rules_of_kind(build_constraints(), Unique)
        if distrust_source or key not in SOURCE_ENFORCED_KEYS
    }
    # Different key values can serialize to the same string if they contain the separator.
    by_key_text = union_tagged(violations, "rule_name").groupBy("rule_name", "key_text")
    return by_key_text.agg(F.sum("row_count").alias("row_count"))


def check_row_rules(
    spark: SparkSession, data: Source, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Find rows that lack a required value or violate a range, allowed-values or no-future-date rule.

    Streets are checked separately by `check_geography`.
    """
    tables = open_tables(spark, data)
    row_rules = defaultdict(list)
    for table, rule in rules_of_kind(build_constraints(as_of), Required | Check):
        if table != "streets":
            row_rules[table].append(rule)
    # Identify subtype rows by product key, so a product has the same row key regardless of subtype.
    row_keys = {table: key.columns for table, key in PRIMARY_KEYS.items()} | {
        "product_subtypes": PRODUCT_KEY
    }
    violations = {
        table: integrity.find_row_violations(tables[table], rules).select(
            key_text(row_keys[table]).alias("row_key"), "column_name", "problem"
        )
        for table, rules in row_rules.items()
    }
    all_violations = union_tagged(violations, "table_name")
    return all_violations.groupBy(*all_violations.columns).agg(
        F.count("*").alias("bad_rows")
    )
