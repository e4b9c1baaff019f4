"""Queries on products and their prices."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.numbers import percent, rounded_ratio
from tillworks.functions.text import cache_key, parse_price
from tillworks.model import views
from tillworks.model.schemas import DRY, FILLED, PRODUCT_KEY
from tillworks.operators import profiling
from tillworks.operators.keyed_state import latest_values
from tillworks.operators.ranking import with_count_below, with_dense_rank
from tillworks.runtime.scratch import materialize
from tillworks.sources.tables import Source, open_table, open_tables

BUDGET_PRICE_THRESHOLD = Decimal(3000)
PREMIUM_PRICE_THRESHOLD = Decimal(6000)


def portion_prices(spark: SparkSession, data: Source, grams: int = 250) -> DataFrame:
    """Compute each product's price per portion for shelf labels."""
    return open_table(spark, data, "products").select(
        *PRODUCT_KEY,
        F.col("product_name").alias("label"),
        F.lit(grams).alias("portion_grams"),
        rounded_ratio(F.col("price_per_kg") * grams, F.lit(1000)).alias(
            "portion_price"
        ),
    )


def mid_priced_products(
    spark: SparkSession,
    data: Source,
    low: Decimal = BUDGET_PRICE_THRESHOLD,
    high: Decimal = PREMIUM_PRICE_THRESHOLD,
) -> DataFrame:
    """Return the dry and filled products priced from `low` (inclusive) to `high` (exclusive)."""
    price = F.col("price_per_kg")
    products = open_table(spark, data, "products")
    return products.where(
        F.col("kind").isin(DRY, FILLED) & (price >= low) & (price < high)
    )


def price_bands(spark: SparkSession, data: Source) -> DataFrame:
    """Classify each product as budget, regular or premium. The band is null unless the price is positive."""
    price = F.col("price_per_kg")
    band = F.when(price >= PREMIUM_PRICE_THRESHOLD, "premium").when(
        price >= BUDGET_PRICE_THRESHOLD, "regular"
    )
    return open_table(spark, data, "products").select(
        *PRODUCT_KEY,
        F.coalesce("kind", F.lit("unknown")).alias("kind"),
        band.when(price > 0, "budget").alias("price_band"),
    )


def price_rise_effects(
    spark: SparkSession, data: Source, price_increase: Decimal = Decimal(500)
) -> DataFrame:
    """Return each product's new price and percentage change after a flat price increase."""
    return open_table(spark, data, "products").select(
        *PRODUCT_KEY,
        "price_per_kg",
        (F.col("price_per_kg") + price_increase).alias("raised_price"),
        percent(F.lit(price_increase), "price_per_kg").alias("rise_pct"),
    )


def sorted_price_list(spark: SparkSession, data: Source) -> DataFrame:
    """Return the price list sorted for printing: by store, then by descending price with nulls last."""
    products = open_table(spark, data, "products")
    return products.orderBy(
        "store_id", F.desc_nulls_last("price_per_kg"), "product_code"
    )


def price_ranks(spark: SparkSession, data: Source) -> DataFrame:
    """Dense-rank each store's products by descending price."""
    prices = open_table(spark, data, "products").select(*PRODUCT_KEY, "price_per_kg")
    return with_dense_rank(prices, "price_per_kg", ["store_id"])


def price_spread_per_kind(spark: SparkSession, data: Source) -> DataFrame:
    """Compute the min, max, mean and sample standard deviation of list prices per product kind."""
    return (
        open_table(spark, data, "products")
        .groupBy("kind")
        .agg(
            F.min("price_per_kg").alias("min_price"),
            F.max("price_per_kg").alias("max_price"),
            rounded_ratio(F.sum("price_per_kg"), F.count("price_per_kg")).alias(
                "mean_price"
            ),
            F.stddev_samp("price_per_kg").cast("decimal(12,2)").alias("std_dev"),
        )
    )


def list_price_percentiles(spark: SparkSession, data: Source) -> DataFrame:
    """Compute exact list price percentiles. The result is empty if no product has a price."""
    counts = materialize(
        profiling.value_counts(open_table(spark, data, "products"), ["price_per_kg"])
    )
    percentiles = profiling.percentiles(counts, profiling.PROFILE_PERCENTILES)
    return percentiles.select(
        *(F.col(name).cast("double") for name in profiling.PROFILE_PERCENTILES)
    )


def cheaper_sales(spark: SparkSession, data: Source) -> DataFrame:
    """For each product, count the lines across all stores and products that sold below its list price."""
    tables = open_tables(spark, data)
    list_prices = tables["products"].select(*PRODUCT_KEY, "price_per_kg")
    unit_prices = tables["purchase_lines"].distinct().select("unit_price")
    return with_count_below(list_prices, "price_per_kg", unit_prices, "cheaper_lines")


def filled_product_listings(spark: SparkSession, data: Source) -> DataFrame:
    """Return the products listed as filled, with their filling and declared kg per day."""
    tables = open_tables(spark, data)
    return tables["products"].join(views.filled_listings(tables), list(PRODUCT_KEY))


def product_sales(spark: SparkSession, data: Source) -> DataFrame:
    """Return each product's total kg sold, or null if it has no lines with a quantity."""
    tables = open_tables(spark, data)
    products = tables["products"].select(*PRODUCT_KEY, "product_name")
    return products.join(views.kilos_per_product(tables), list(PRODUCT_KEY), "left")


def sold_listings(spark: SparkSession, data: Source) -> DataFrame:
    """Return the distinct store and product code pairs in the purchase lines."""
    return open_table(spark, data, "purchase_lines").select(*PRODUCT_KEY).distinct()


def unsold_products(spark: SparkSession, data: Source) -> DataFrame:
    """Return the products that have no purchase lines."""
    tables = open_tables(spark, data)
    return tables["products"].join(
        sold_listings(spark, tables), list(PRODUCT_KEY), "anti"
    )


def product_messages(spark: SparkSession, data: Source) -> DataFrame:
    """Serialize each product as a JSON message with its cache key, omitting null fields."""
    return open_table(spark, data, "products").select(
        cache_key("product", *PRODUCT_KEY).alias("entry_key"),
        F.to_json(F.struct("product_name", "kind", "price_per_kg")).alias("message"),
    )


def cached_prices(spark: SparkSession, data: Source) -> DataFrame:
    """Parse the current value of each `price:` cache entry as a number. Invalid prices become null."""
    price_commands = open_table(spark, data, "kv_commands").where(
        F.col("entry_key").startswith("price:")
    )
    price = parse_price("payload")
    return latest_values(price_commands).select(
        "entry_key",
        "payload",
        price.alias("price_per_kg"),
        (price * 100).cast("bigint").alias("cents"),
    )
