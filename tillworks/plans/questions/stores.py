"""Queries that compare stores."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import all_not_null
from tillworks.functions.numbers import share_percent
from tillworks.model import views
from tillworks.model.constraints import BUSINESS_DATE
from tillworks.operators.ranking import with_count_rank
from tillworks.sources.tables import Source, open_table, open_tables


def store_revenue(spark: SparkSession, data: Source) -> DataFrame:
    """Return each store's priced line count and revenue, or zeros if it has no sales."""
    tables = open_tables(spark, data)
    agg_exprs = F.count("*").alias("line_count"), F.sum(views.line_amount()).alias(
        "revenue"
    )
    return _aggregate_by_store(
        tables, views.priced_lines(tables).distinct(), *agg_exprs
    )


def store_line_shares(spark: SparkSession, data: Source) -> DataFrame:
    """Return each store's share of all raw lines. The denominator includes lines from unknown stores."""
    tables = open_tables(spark, data)
    lines = tables["purchase_lines"]
    return (
        _aggregate_by_store(tables, lines, F.count("*").alias("line_count"))
        .withColumn("all_lines", lines.agg(F.count("*")).scalar())
        .withColumn("share_pct", share_percent("line_count", "all_lines"))
    )


def store_variety(spark: SparkSession, data: Source) -> DataFrame:
    """Count the distinct purchases and product codes in each store's lines."""
    counts = F.count_distinct("purchase_id").alias("purchases"), F.count_distinct(
        "product_code"
    ).alias("codes")
    return open_table(spark, data, "purchase_lines").groupBy("store_id").agg(*counts)


def till_faults(spark: SparkSession, data: Source) -> DataFrame:
    """Count each store's raw lines with a null, zero or negative quantity."""
    return (
        open_table(spark, data, "purchase_lines")
        .groupBy("store_id")
        .agg(
            F.count_if(~all_not_null("quantity_kg")).alias("missing"),
            F.count_if(F.col("quantity_kg") == 0).alias("zeros"),
            F.count_if(F.col("quantity_kg") < 0).alias("negatives"),
        )
    )


def store_size_ranks(spark: SparkSession, data: Source) -> DataFrame:
    """Rank all stores by customer count. Ties share a rank."""
    tables = open_tables(spark, data)
    customer_counts = _aggregate_by_store(
        tables, tables["store_customers"], F.count("*").alias("customers")
    )
    return with_count_rank(customer_counts, "customers")


def store_histories(
    spark: SparkSession,
    data: Source,
    as_of: date = BUSINESS_DATE,
    lookback_days: int = 730,
) -> DataFrame:
    """Return how long each store has been open and the start date of its sales lookback window."""
    as_of_date = F.lit(as_of)
    return open_table(spark, data, "stores").select(
        "store_id",
        (F.col("opened_on") <= as_of_date).alias("is_open"),
        F.datediff(as_of_date, "opened_on").alias("days_open"),
        F.greatest("opened_on", F.date_sub(as_of_date, lookback_days)).alias(
            "history_from"
        ),
    )


def _aggregate_by_store(
    tables: views.Tables, df: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Aggregate `df` by store, with zeros for stores without rows. Rows with an unknown store ID are excluded."""
    store_metrics = df.groupBy("store_id").agg(*agg_exprs)
    return (
        tables["stores"]
        .select("store_id")
        .join(store_metrics, "store_id", "left")
        .fillna(0)
    )
