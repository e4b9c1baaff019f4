"""Customer purchase behaviour and identity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import all_not_null
from tillworks.functions.numbers import share_percent
from tillworks.functions.times import month_label
from tillworks.model import views
from tillworks.model.schemas import PRODUCT_KEY
from tillworks.operators.components import find_linked_groups
from tillworks.operators.sketches import distinct_sketch, merged_distinct_estimate
from tillworks.sources.tables import Source, open_table, open_tables

# Grain names for a cube over store and month, indexed by Spark's grouping ID.
GRAINS = ["store_month", "store", "month", "chain"]


def purchase_frequency(spark: SparkSession, data: Source) -> DataFrame:
    """Return the number and percentage of customers for each purchase count."""
    tables = open_tables(spark, data)
    customers = tables["store_customers"]
    return (
        customers.join(views.purchases_per_customer(tables), "customer_id", "left")
        .groupBy(F.coalesce("purchase_count", F.lit(0)).alias("purchase_count"))
        .agg(F.count("*").alias("customers"))
        .withColumn("total", customers.agg(F.count("*")).scalar())
        .select(
            "purchase_count",
            "customers",
            share_percent("customers", "total").alias("share_pct"),
        )
    )


def favorite_vs_bought(spark: SparkSession, data: Source) -> DataFrame:
    """Count customers per store who stated a favourite, who bought it, and whose top product by weight it is."""
    tables = open_tables(spark, data)
    customers = tables["store_customers"]
    favorites = customers.where(all_not_null("favorite_code")).selectExpr(
        "customer_id", "store_id", "favorite_code AS product_code", "true AS favorite"
    )
    valid_lines = tables["purchase_lines"].where(
        "product_code IS NOT NULL AND quantity_kg > 0"
    )
    purchases = tables["purchases"].where(all_not_null("customer_id"))
    product_quantities = (
        views.join_purchase_lines(valid_lines, purchases, "customer_id")
        .rows()
        .groupBy("customer_id", *PRODUCT_KEY)
        .agg(F.sum("quantity_kg").alias("kg"))
    )
    customer_stats = (
        product_quantities.join(favorites, ["customer_id", *PRODUCT_KEY], "left")
        .groupBy("customer_id")
        .agg(
            F.max(F.when(F.col("favorite"), F.col("kg"))).alias("favorite_kg"),
            F.max("kg").alias("top_kg"),
        )
    )
    return (
        customers.join(customer_stats, "customer_id", "left")
        .groupBy("store_id")
        .agg(
            F.count("favorite_code").alias("with_favorite"),
            F.count("favorite_kg").alias("bought_favorite"),
            F.count_if(F.col("favorite_kg") == F.col("top_kg")).alias(
                "favorite_on_top"
            ),
        )
    )


def approx_active_buyers(spark: SparkSession, data: Source) -> DataFrame:
    """Estimate distinct buyers per store and month, with totals across months and across the chain.

    Distinct-count sketches are built once per store and month, then merged to compute the totals.
    """
    purchases = views.purchases_with_store(open_tables(spark, data), "purchased_at")
    return (
        purchases.where(all_not_null("purchased_at"))
        .groupBy("store_id", month_label("purchased_at").alias("sale_month"))
        .agg(
            F.count("*").alias("purchases"),
            distinct_sketch("customer_id").alias("buyers"),
        )
        .cube("store_id", "sale_month")
        .agg(
            F.get(F.lit(GRAINS), F.grouping_id().cast("int")).alias("grain"),
            F.sum("purchases").alias("purchase_count"),
            merged_distinct_estimate("buyers").alias("buyers_estimate"),
        )
        .select("grain", "store_id", "sale_month", "purchase_count", "buyers_estimate")
    )


def customer_identity_groups(spark: SparkSession, data: Source) -> DataFrame:
    """Group customer records that refer to the same person across independent stores.

    Records are linked by a matching identity number or email. Both are trimmed, and emails are compared
    case-insensitively. Each connected component is treated as one person.
    """
    empty_string = F.lit("")
    identifiers = open_table(spark, data, "store_customers").select(
        "customer_id",
        F.nullif(F.trim("document_no"), empty_string).alias("document_no"),
        F.nullif(F.lower(F.trim("email")), empty_string).alias("email"),
    )
    components = find_linked_groups(
        identifiers, "customer_id", ["document_no", "email"]
    )
    return components.toDF("customer_id", "person_id", "record_count")
