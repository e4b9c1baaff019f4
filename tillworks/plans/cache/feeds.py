"""Jobs that build cache entries from the relational tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import all_not_null
from tillworks.functions.text import cache_key
from tillworks.model import views
from tillworks.model.schemas import PRODUCT_KEY
from tillworks.operators.documents import collect_ordered_list
from tillworks.operators.joins import union_all
from tillworks.operators.ordered import OrderedGroups
from tillworks.operators.ranking import top_k_per_group
from tillworks.sources.destination import Destination
from tillworks.sources.tables import Source, open_table, open_tables

CUSTOMER_FIELDS = ("first_name", "last_name", "email", "phone", "store_id")
PRODUCT_FIELDS = ("product_name", "kind", "price_per_kg")


def cache_warm_load(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Build the initial cache entries: a record per customer and product, and a scalar price per product.

    Exports `cache_entries` with one row per key and field. Scalar values have an empty field name.
    """
    tables = open_tables(spark, data)
    products = tables["products"]
    prices = _to_cache_entries(
        products, cache_key("price", *PRODUCT_KEY), ["price_per_kg"]
    )
    entries = [
        _to_cache_entries(
            tables["store_customers"],
            cache_key("customer", "customer_id"),
            CUSTOMER_FIELDS,
        ),
        _to_cache_entries(products, cache_key("product", *PRODUCT_KEY), PRODUCT_FIELDS),
        prices.withColumn("field_name", F.lit("")),
    ]
    published = Destination(spark, output_dir).replace(
        {"cache_entries": union_all(entries)}, file_format, export=True
    )
    return published["cache_entries"]


def production_queue_feed(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Convert purchase lines to JSON production orders, queued per store in purchase order.

    Exports `queue_messages`, replacing any previously exported messages.
    """
    lines = open_table(spark, data, "purchase_lines").where(
        all_not_null("product_code", "quantity_kg")
    )
    queues = OrderedGroups.of(
        lines,
        ["store_id"],
        ["purchase_id", "product_code", "quantity_kg", "unit_price"],
    )
    orders = (
        queues.distinct()
        .numbered("order_no")
        .rows()
        .withColumnRenamed("quantity_kg", "kg")
    )
    message_fields = ["purchase_id", "product_code", "kg"]
    messages = orders.select(
        cache_key("queue", "store_id").alias("entry_key"),
        (F.col("order_no") - 1).alias("queue_position"),
        F.to_json(F.struct(*message_fields)).alias("message"),
        *message_fields,
    )
    return Destination(spark, output_dir).replace(
        {"queue_messages": messages}, export=True
    )["queue_messages"]


def ranking_cache_refresh(
    spark: SparkSession, data: Source, top_n: int = 3, ttl_seconds: int = 300
) -> DataFrame:
    """Return each store's top product codes by total kilograms as cache entries with a TTL."""
    product_totals = views.kilos_per_product(open_tables(spark, data))
    return (
        top_k_per_group(
            product_totals, ["store_id"], [F.desc("total_kg"), "product_code"], top_n
        )
        .groupBy("store_id")
        .agg(collect_ordered_list(F.col("product_code"), "place").alias("top_codes"))
        .select(cache_key("ranking", "store_id").alias("entry_key"), "top_codes")
        .withColumn("ttl_seconds", F.lit(ttl_seconds))
    )


def _to_cache_entries(df: DataFrame, key: Column, fields: Sequence[str]) -> DataFrame:
    string_df = df.select(
        key.alias("entry_key"), *(F.col(name).cast("string") for name in fields)
    )
    return string_df.unpivot("entry_key", list(fields), "field_name", "payload").where(
        all_not_null("payload")
    )
