"""Ingredient demand and market basket analysis."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import all_not_null
from tillworks.functions.times import month_label
from tillworks.model import views
from tillworks.model.schemas import PRODUCT_KEY
from tillworks.operators.baskets import find_frequent_pairs
from tillworks.operators.joins import lookup_join
from tillworks.sources.tables import Source, open_tables


def ingredient_demand(spark: SparkSession, data: Source) -> DataFrame:
    """Compute monthly usage per ingredient from filled product sales and recipes.

    Recipe quantities are per kilogram sold. Sales are aggregated before the join fans out to ingredients.
    """
    tables = open_tables(spark, data)
    fillings = (
        views.filled_listings(tables)
        .where(all_not_null("filling_id"))
        .select(*PRODUCT_KEY, "filling_id")
    )
    lines = views.with_product(
        tables["purchase_lines"].where(all_not_null("quantity_kg")), fillings
    )
    dated_purchases = tables["purchases"].where(all_not_null("purchased_at"))
    monthly_sales = (
        views.join_purchase_lines(
            lines, dated_purchases, "purchased_at", like=tables["purchase_lines"]
        )
        .rows()
        .groupBy(
            "filling_id", "store_id", month_label("purchased_at").alias("sale_month")
        )
        .agg(F.sum("quantity_kg").alias("sold_kg"))
    )
    return (
        lookup_join(monthly_sales, tables["recipe_lines"], ["filling_id"], "inner")
        .groupBy("ingredient_id", "sale_month")
        .agg(
            F.sum(F.col("sold_kg") * F.col("quantity_kg"))
            .cast("decimal(38,6)")
            .alias("used_kg"),
            F.count_distinct("store_id").alias("store_count"),
        )
    )


def basket_pairs(
    spark: SparkSession,
    data: Source,
    min_baskets: int = 2,
    min_share: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find pairs of product names that are frequently bought together, with their lift."""
    tables = open_tables(spark, data)
    product_lines = views.with_product(tables["purchase_lines"], tables["products"])
    pairs = find_frequent_pairs(
        product_lines, "purchase_id", "product_name", min_baskets, min_share
    )
    return pairs.withColumnsRenamed({"item_a": "name_a", "item_b": "name_b"})
