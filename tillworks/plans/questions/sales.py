"""Queries on individual purchases and purchase lines."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import all_not_null
from tillworks.functions.times import (
    to_calendar_date,
    timestamp_ntz_literal,
    month_label,
    month_of_year,
)
from tillworks.model import views
from tillworks.model.schemas import PRODUCT_KEY
from tillworks.operators.colocation import Colocated
from tillworks.operators.joins import lookup_join
from tillworks.operators.ranking import rows_at_maximum, with_row_number
from tillworks.sources.tables import Source, open_table, open_tables


def purchases_in_period(
    spark: SparkSession,
    data: Source,
    start: datetime = datetime(2025, 5, 1),
    end: datetime = datetime(2026, 6, 1),
) -> DataFrame:
    """Return the purchases made between `start` and `end`, inclusive."""
    purchases = open_table(spark, data, "purchases")
    return purchases.where(
        F.col("purchased_at").between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        )
    ).distinct()


def latest_purchases(spark: SparkSession, data: Source, top_n: int = 12) -> DataFrame:
    """Return the `top_n` most recently received purchases."""
    order_by = [F.desc("received_at"), F.desc("purchase_id")]
    # Duplicates share a rank, and Spark applies the limit within each task, so only the top rows are shuffled.
    ranked = open_table(spark, data, "purchases").withColumn(
        "place", F.dense_rank().over(Window.orderBy(*order_by))
    )
    return ranked.where(F.col("place") <= top_n).distinct()


def purchase_calendar(spark: SparkSession, data: Source) -> DataFrame:
    """Derive the reporting date, month and month of year for each purchase."""
    return views.deduplicate_purchases(
        open_table(spark, data, "purchases"), "purchased_at"
    ).select(
        "purchase_id",
        to_calendar_date("purchased_at").alias("sale_date"),
        month_label("purchased_at").alias("sale_month"),
        month_of_year("purchased_at").alias("month_of_year"),
    )


def purchase_districts(spark: SparkSession, data: Source) -> DataFrame:
    """Join purchases to the customer's store and its district, dropping unmatched purchases."""
    tables = open_tables(spark, data)
    districts = views.store_districts(tables).where(all_not_null("store_district"))
    return lookup_join(
        views.purchases_with_store(tables), districts, ["store_id"], "inner"
    )


def refund_lines(spark: SparkSession, data: Source) -> DataFrame:
    """Return the refund lines, where quantity and price have opposite signs."""
    quantity = F.col("quantity_kg")
    price = F.col("unit_price")
    lines = open_table(spark, data, "purchase_lines")
    return lines.where(
        ((quantity < 0) & (price > 0)) | ((quantity > 0) & (price < 0))
    ).distinct()


def discounted_lines(spark: SparkSession, data: Source) -> DataFrame:
    """Return the lines that were sold below their product's list price."""
    tables = open_tables(spark, data)
    list_prices = tables["products"].select(*PRODUCT_KEY, "price_per_kg")
    return (
        views.with_product(tables["purchase_lines"], list_prices)
        .where("unit_price < price_per_kg")
        .distinct()
    )


def purchases_by_size(spark: SparkSession, data: Source) -> DataFrame:
    """Assign row numbers to purchase IDs by descending line count, breaking ties by ID."""
    basket_sizes = _compute_basket_sizes(spark, data).withColumn(
        "most_first", -F.col("line_count")
    )
    return with_row_number(basket_sizes, ["most_first", "purchase_id"]).drop(
        "most_first"
    )


def largest_baskets(spark: SparkSession, data: Source) -> DataFrame:
    """Return the purchase ID with the most lines, including any ties."""
    return rows_at_maximum(_compute_basket_sizes(spark, data), "line_count")


def _compute_basket_sizes(spark: SparkSession, data: Source) -> DataFrame:
    lines = Colocated.by(open_table(spark, data, "purchase_lines"), ["purchase_id"])
    return lines.distinct().aggregate(F.count("*").alias("line_count")).rows()
