"""Exact profiles of the raw data, computed over all rows including duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.model.schemas import COLLECTIONS, PRODUCT_KEY, RELATIONAL_TABLES
from tillworks.operators import profiling
from tillworks.operators.ranking import top_k
from tillworks.sources.tables import Source, open_table, open_tables, select_tables

NUMERIC_COLUMNS = ("quantity_kg", "unit_price")
CATEGORICAL_COLUMNS = ("store_id", "product_code", "purchase_id")


def profile_completeness(spark: SparkSession, data: Source) -> DataFrame:
    """Count rows, non-null values and distinct values for each purchase line column."""
    lines = open_table(spark, data, "purchase_lines")
    return profiling.completeness(lines, lines.columns)


def profile_numeric(spark: SparkSession, data: Source) -> DataFrame:
    """Summarize quantities and prices: dispersion, exact percentiles, zeros, negatives and outliers."""
    summary = profiling.numeric_summary(
        open_table(spark, data, "purchase_lines"), NUMERIC_COLUMNS
    )
    decimal_casts = {
        name: F.col(name).cast("decimal(12,2)") for name in ("mean_value", "std_dev")
    }
    return summary.withColumns(decimal_casts)


def profile_frequencies(
    spark: SparkSession, data: Source, places: int = 10, rest_label: str = "Otros"
) -> DataFrame:
    """Return the most frequent values of each categorical purchase line column, grouping the rest into one row."""
    lines = open_table(spark, data, "purchase_lines")
    return profiling.most_frequent_values(
        lines, CATEGORICAL_COLUMNS, places, rest_label
    )


def iqr_outlier_lines(spark: SparkSession, data: Source) -> DataFrame:
    """Return the lines whose quantity or price is more than 1.5 * IQR below Q1 or above Q3."""
    lines = open_table(spark, data, "purchase_lines")
    return profiling.outliers(lines, NUMERIC_COLUMNS, ["purchase_id", *PRODUCT_KEY])


def table_row_counts(spark: SparkSession, data: Source) -> DataFrame:
    """Return the row count of each table and document collection, largest first."""
    all_tables = open_tables(spark, data)
    tables = select_tables(
        all_tables,
        [name for name in all_tables if name in RELATIONAL_TABLES + COLLECTIONS],
    )
    return top_k(
        profiling.row_counts(tables), [F.desc("row_count"), "table_name"], len(tables)
    )
