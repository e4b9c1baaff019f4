"""Approximate data profiles for tables too large to profile exactly."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import sketches
from tillworks.plans.profiles.exact import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tillworks.sources.tables import Source, open_table

PERCENTS = (5, 25, 50, 75, 95)


def approx_profile_distinct(spark: SparkSession, data: Source) -> DataFrame:
    """Estimate the distinct count of each purchase line column, with a relative error of about 1%."""
    lines = open_table(spark, data, "purchase_lines")
    return sketches.estimate_distinct_counts(lines, lines.columns)


def approx_profile_percentiles(spark: SparkSession, data: Source) -> DataFrame:
    """Estimate quantity and price percentiles, with a rank error of at most 0.1% of the row count."""
    return sketches.estimate_percentiles(
        open_table(spark, data, "purchase_lines"), NUMERIC_COLUMNS, PERCENTS
    )


def approx_frequent_values(
    spark: SparkSession, data: Source, min_share: float = 0.01
) -> DataFrame:
    """Find the frequent values of each categorical purchase line column without counting every value."""
    return sketches.frequent_values(
        open_table(spark, data, "purchase_lines"), CATEGORICAL_COLUMNS, min_share
    )
