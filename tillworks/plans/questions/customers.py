"""Queries on customers and their contact details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import all_not_null
from tillworks.functions.text import cache_key, email_address
from tillworks.functions.times import to_calendar_date
from tillworks.model import views
from tillworks.model.schemas import FAVORITE_TO_PRODUCT, PRODUCT_KEY
from tillworks.operators import documents
from tillworks.operators.joins import lookup_join, union_tagged
from tillworks.operators.ordered import OrderedGroups
from tillworks.operators.ranking import first_per_key, top_k
from tillworks.sources.tables import Source, open_table, open_tables


def contact_coverage(spark: SparkSession, data: Source) -> DataFrame:
    """Count all customers and their non-null emails, phone numbers and birth dates."""
    non_null_counts = [
        F.count(name).alias(f"with_{name}") for name in ("email", "phone", "birth_date")
    ]
    return open_table(spark, data, "store_customers").agg(
        F.count("*").alias("customers"), *non_null_counts
    )


def phone_only_customers(spark: SparkSession, data: Source) -> DataFrame:
    """Return the customer documents that have a phone number but no email."""
    customers = open_table(spark, data, "customer_docs")
    return documents.find(
        customers,
        all_not_null("phone") & ~all_not_null("email"),
        ["doc_id", "last_name", "phone"],
    )


def district_mailing_list(
    spark: SparkSession, data: Source, district: str = "Quintalba"
) -> DataFrame:
    """Return the ID, last name and postal address of each customer document in `district`."""
    field_paths = [
        "doc_id",
        "last_name",
        "address.street_name",
        "address.door_number",
        "address.postal_code",
    ]
    customers = open_table(spark, data, "customer_docs")
    return documents.find(
        customers, F.col("address.district_name") == district, field_paths
    )


def email_directory(spark: SparkSession, data: Source) -> DataFrame:
    """Return all emails from stores, customers and customer documents, each with its owner's ID."""
    tables = open_tables(spark, data)
    key_by_table = {
        "stores": "store_id",
        "store_customers": "customer_id",
        "customer_docs": "doc_id",
    }
    emails = {
        name: tables[name]
        .where(all_not_null("email"))
        .select(F.col(key).cast("string").alias("holder"), "email")
        for name, key in key_by_table.items()
    }
    return union_tagged(emails, "table_name")


def customer_handles(
    spark: SparkSession, data: Source, domain: str = "members.example"
) -> DataFrame:
    """Generate a card number, email alias and cache key for each customer."""
    return open_table(spark, data, "store_customers").select(
        "customer_id",
        F.format_string("C%09d", "customer_id").alias("card_no"),
        email_address(["first_name", "last_name"], ["customer_id"], domain).alias(
            "mail_alias"
        ),
        cache_key("customer", "customer_id").alias("entry_key"),
    )


def customers_with_cheap_favorite(
    spark: SparkSession, data: Source, price_threshold: float = 3000.0
) -> DataFrame:
    """Return the customer documents whose favorite product is priced below `price_threshold`."""
    tables = open_tables(spark, data)
    cheap_products = (
        tables["product_docs"]
        .where(F.col("price_per_kg") < price_threshold)
        .select(*PRODUCT_KEY)
        .distinct()
    )
    matched_customers = lookup_join(
        tables["customer_docs"], cheap_products, FAVORITE_TO_PRODUCT, "semi"
    )
    return matched_customers.select("doc_id", "store_id", "favorite_code")


def frequent_buyers(
    spark: SparkSession, data: Source, min_purchases: int = 10
) -> DataFrame:
    """Return the customer IDs with at least `min_purchases` purchases."""
    return views.purchases_per_customer(open_tables(spark, data)).where(
        F.col("purchase_count") >= min_purchases
    )


def top_spenders(spark: SparkSession, data: Source, top_n: int = 15) -> DataFrame:
    """Return the `top_n` customer IDs ranked by total spend."""
    return top_k(
        views.spend_per_customer(open_tables(spark, data)),
        [F.desc("spend"), "customer_id"],
        top_n,
    )


def first_purchases(spark: SparkSession, data: Source) -> DataFrame:
    """Return the earliest purchase for each customer."""
    sort_key = F.struct("purchased_at", "purchase_id")
    return first_per_key(
        _load_purchase_timestamps(spark, data), ["customer_id"], sort_key
    )


def purchase_gaps(spark: SparkSession, data: Source) -> DataFrame:
    """Return each purchase with the customer's previous purchase ID and the days between the two."""
    purchases = _load_purchase_timestamps(spark, data)
    order_by = ["purchased_at", "purchase_id"]
    by_customer = OrderedGroups.of(purchases, ["customer_id"], order_by).distinct()
    lagged = by_customer.with_previous("previous", order_by).rows()
    return lagged.select(
        *purchases.columns,
        F.col("previous.purchase_id").alias("previous_purchase_id"),
        F.datediff(
            to_calendar_date("purchased_at"), to_calendar_date("previous.purchased_at")
        ).alias("gap_days"),
    )


def _load_purchase_timestamps(spark: SparkSession, data: Source) -> DataFrame:
    purchases = open_table(spark, data, "purchases").where(
        all_not_null("customer_id", "purchased_at")
    )
    return purchases.select("customer_id", "purchase_id", "purchased_at")
