"""Sales reports by store, product and month."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import all_not_null
from tillworks.functions.numbers import rounded_ratio
from tillworks.functions.times import timestamp_ntz_literal, month_label, month_of_year
from tillworks.model import views
from tillworks.model.schemas import PRODUCT_KEY
from tillworks.operators.colocation import Colocated
from tillworks.operators.joins import lookup_join
from tillworks.operators.ranking import (
    with_period_growth,
    rows_at_maximum,
    top_and_bottom,
    top_k,
    with_row_number,
)
from tillworks.sources.tables import Source, open_table, open_tables

MONTHS_IN_YEAR = 12


def monthly_revenue_growth(
    spark: SparkSession,
    data: Source,
    district: str = "Belmora",
    start: datetime = datetime(2025, 5, 1),
    end: datetime = datetime(2026, 6, 1),
) -> DataFrame:
    """Compute month-over-month revenue growth for the stores in a district.

    Includes purchases between `start` and `end` (inclusive) by customers whose store is in the
    district. Revenue is attributed to the store on the purchase line, and each month is compared with
    that store's most recent prior month with sales.
    """
    tables = open_tables(spark, data)
    stores = views.store_districts(tables).where(F.col("store_district") == district)
    customers = lookup_join(tables["store_customers"], stores, ["store_id"], "semi")
    period_purchases = tables["purchases"].where(
        F.col("purchased_at").between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        )
    )
    purchases_by_customer = Colocated.by(
        period_purchases, ["customer_id"], like=tables["purchases"]
    )
    purchases = purchases_by_customer.join(customers.select("customer_id")).rows()
    revenue = (
        views.join_purchase_lines(views.priced_lines(tables), purchases, "purchased_at")
        .rows()
        .groupBy("store_id", month_label("purchased_at").alias("sale_month"))
        .agg(F.sum(views.line_amount()).cast("decimal(38,5)").alias("revenue"))
    )
    return with_period_growth(revenue, ["store_id"], "sale_month", "revenue")


def best_worst_sellers(spark: SparkSession, data: Source, ranks: int = 3) -> DataFrame:
    """Return each store's top and bottom product names by kilograms sold, including unsold products."""
    tables = open_tables(spark, data)
    totals = (
        tables["products"]
        .join(views.kilos_per_product(tables), list(PRODUCT_KEY), "left")
        .groupBy("store_id", "product_name")
        .agg(
            F.coalesce(F.sum("total_kg"), F.lit(0))
            .cast("decimal(38,3)")
            .alias("total_kg")
        )
    )
    return top_and_bottom(
        totals, ["store_id"], "total_kg", ranks, like=tables["products"]
    )


def widest_reach(
    spark: SparkSession, data: Source, by_stores: bool = False
) -> DataFrame:
    """Return the product name with the widest reach across the chain, including ties.

    Reach is the number of `listings` with sales, so two product codes in the same store count twice.
    If `by_stores` is set, it is the number of distinct stores instead.
    """
    tables = open_tables(spark, data)
    sold_product_keys = tables["purchase_lines"].select(*PRODUCT_KEY).distinct()
    reach = (
        tables["products"]
        .join(sold_product_keys, list(PRODUCT_KEY))
        .groupBy("product_name")
        .agg(
            F.count("*").alias("listings"),
            F.count_distinct("store_id").alias("store_count"),
        )
    )
    return rows_at_maximum(reach, "store_count" if by_stores else "listings")


def average_ticket(spark: SparkSession, data: Source) -> DataFrame:
    """Rank stores by their customers' average spend per purchase, in ascending order."""
    return with_row_number(
        compute_store_ticket_stats(open_tables(spark, data)),
        ["average_ticket", "store_id"],
    )


def compute_store_ticket_stats(tables: views.Tables) -> DataFrame:
    """Compute `purchase_count` and `average_ticket` by the customer's `store_id`, for purchases with priced lines."""
    # Pre-aggregate by customer to avoid skew in the join that looks up the store.
    return (
        views.spend_per_customer(tables)
        .join(tables["store_customers"], "customer_id")
        .groupBy("store_id")
        .agg(
            F.sum("purchase_count").alias("purchase_count"),
            rounded_ratio(F.sum("spend"), F.sum("purchase_count")).alias(
                "average_ticket"
            ),
        )
    )


def top_by_volume(spark: SparkSession, data: Source, places: int = 10) -> DataFrame:
    """Rank the top product names by kilograms sold across all stores."""
    tables = open_tables(spark, data)
    volumes = (
        views.kilos_per_product(tables)
        .join(tables["products"], list(PRODUCT_KEY))
        .groupBy("product_name")
        .agg(F.sum("total_kg").cast("decimal(38,3)").alias("total_kg"))
    )
    return top_k(volumes, [F.desc("total_kg"), "product_name"], places)


def seasonality(spark: SparkSession, data: Source) -> DataFrame:
    """Rank the months of the year by number of purchases, all years together."""
    timestamped_purchases = open_table(spark, data, "purchases").where(
        all_not_null("purchased_at")
    )
    counts = (
        views.deduplicate_purchases(timestamped_purchases, "purchased_at")
        .groupBy(month_of_year("purchased_at").alias("month_of_year"))
        .agg(F.count("*").alias("purchase_count"))
    )
    return top_k(counts, [F.desc("purchase_count"), "month_of_year"], MONTHS_IN_YEAR)
