"""Generate synthetic customers, purchases and baskets for existing stores.

Values are derived from a hash of the seed and row key, so the output is deterministic regardless of
input order or partitioning.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import all_not_null
from tillworks.functions.draws import RowRandom
from tillworks.functions.text import email_address
from tillworks.functions.times import timestamp_ntz_literal, add_seconds
from tillworks.model import views
from tillworks.model.constraints import BUSINESS_DATE
from tillworks.operators.joins import lookup_join
from tillworks.operators.sampling import SamplingPool, fan_out
from tillworks.runtime.session import get_shuffle_partitions
from tillworks.sources.tables import Source, open_tables

SEED = 42

# Distribution parameters for customers. Ranges are inclusive.
CUSTOMERS_PER_STORE = (300, 700)
DOCUMENT_NUMBER_RANGE = (20_000_000, 45_000_000)
BIRTH_DATE_RANGE = (date(1950, 1, 1), date(2007, 12, 31))
SHARE_WITH_FAVORITE = 0.8

# Distribution parameters for purchases: weights for 0 to 12 purchases per customer, time window and basket size.
PURCHASE_COUNT_WEIGHTS = (5, 16, 20, 18, 14, 10, 7, 5, 3, 2, 1.5, 1, 0.5)
PURCHASE_HISTORY_DURATION = timedelta(days=730)
OPENING_HOUR, CLOSING_HOUR = 9, 21
PRODUCTS_PER_PURCHASE = (1, 4)


def generate_customers(
    spark: SparkSession, data: Source, seed: int = SEED
) -> DataFrame:
    """Generate test customers for every store, with identity numbers unique per store and optional favorites."""
    tables = open_tables(spark, data)
    product_pool = SamplingPool(tables["products"], ["store_id"], "product_code")
    # Each store explodes into hundreds of rows, so use more partitions than the input size alone would need.
    stores = product_pool.sized(tables["stores"].select("store_id")).repartition(
        get_shuffle_partitions(spark), "store_id"
    )
    rng = create_customer_sampler(seed)
    favorite_count = rng.chance("has favorite", SHARE_WITH_FAVORITE).cast("int")
    return product_pool.draw(
        explode_customers(stores, seed), rng, favorite_count
    ).select(
        "store_id",
        "customer_no",
        *generate_personal_details(seed),
        # Store IDs may differ only in case or whitespace, so hex-encode them to keep emails unique.
        email_address(
            [F.lit("customer")], ["customer_no", F.hex("store_id")], "mail.example"
        ).alias("email"),
        F.col("product_code").alias("favorite_code"),
    )


def generate_purchases(
    spark: SparkSession, data: Source, seed: int = SEED, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Generate test purchases for customers of open stores, with a long-tailed purchase count distribution."""
    tables = open_tables(spark, data)
    open_stores = (
        tables["stores"]
        .where(F.col("opened_on") <= as_of)
        .select("store_id", "opened_on")
    )
    customers = lookup_join(
        tables["store_customers"], open_stores, ["store_id"], "inner"
    )
    return explode_purchases(customers, seed, as_of).select(
        "customer_id", "purchase_no", "purchased_at"
    )


def sample_basket_products(
    spark: SparkSession, data: Source, seed: int = SEED
) -> DataFrame:
    """Sample a test basket of distinct products from the customer's store for each purchase."""
    tables = open_tables(spark, data)
    purchases = views.purchases_with_store(tables)
    rng = RowRandom(seed, "purchase_id")
    basket_size = rng.integer("basket size", *PRODUCTS_PER_PURCHASE)
    return (
        SamplingPool(tables["products"], ["store_id"], "product_code")
        .draw(purchases, rng, basket_size)
        .where(all_not_null("product_code"))
        .groupBy("purchase_id", "store_id")
        .agg(F.sort_array(F.collect_list("product_code")).alias("product_codes"))
    )


def create_customer_sampler(seed: int) -> RowRandom:
    """Create a random value generator keyed on each row of `explode_customers`."""
    return RowRandom(seed, "store_id", "customer_no")


def explode_customers(stores: DataFrame, seed: int) -> DataFrame:
    """Explode each store into one row per customer, adding `customer_no`."""
    return fan_out(
        stores,
        RowRandom(seed, "store_id").integer("customers", *CUSTOMERS_PER_STORE),
        "customer_no",
    )


def generate_personal_details(seed: int) -> list[Column]:
    """Return `document_no` (unique per store) and `birth_date` columns for the output of `explode_customers`."""
    document_no = RowRandom(seed, "store_id").unique_integer(
        "document", "customer_no", *DOCUMENT_NUMBER_RANGE
    )
    birth_date = create_customer_sampler(seed).day("birth", *BIRTH_DATE_RANGE)
    return [
        document_no.cast("string").alias("document_no"),
        birth_date.alias("birth_date"),
    ]


def explode_purchases(customers: DataFrame, seed: int, as_of: date) -> DataFrame:
    """Explode each customer into one row per purchase, adding `purchase_no` and `purchased_at`.

    `customers` must contain `customer_id` and the store's `opened_on`, which must be on or before `as_of`.
    """
    purchase_count = RowRandom(seed, "customer_id").weighted_index(
        "purchases", PURCHASE_COUNT_WEIGHTS
    )
    start_date = F.greatest("opened_on", F.lit(as_of - PURCHASE_HISTORY_DURATION))
    start_ts = add_seconds(start_date.cast("timestamp_ntz"), F.lit(OPENING_HOUR * 3600))
    end_ts = timestamp_ntz_literal(datetime.combine(as_of, time(CLOSING_HOUR)))
    purchased_at = RowRandom(seed, "customer_id", "purchase_no").second(
        "time", start_ts, end_ts
    )
    return fan_out(customers, purchase_count, "purchase_no").withColumn(
        "purchased_at", purchased_at
    )
