"""Customers and purchases bucketed by customer_id, for the many reports that join them."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import all_not_null
from tillworks.operators.sketches import frequent_values
from tillworks.runtime.session import get_shuffle_partitions
from tillworks.runtime.threads import run_in_parallel
from tillworks.sources.destination import Destination, Snapshot
from tillworks.sources.tables import Source, open_tables

HEAVY_BUYERS = "heavy_buyers"
# A heavy buyer (skewed key) has at least as many purchases as an average bucket, and at least this share of the total.
# The minimum share keeps the number of heavy buyers under 2,000.
MIN_HEAVY_BUYER_SHARE = 0.001


def customer_key_layout(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write customers and purchases bucketed by customer_id, and summarize each store's activity from them.

    Jobs that read from `output_dir` can join the tables on customer_id without a shuffle, scan a heavy
    buyer's purchases in parallel, and look up one customer's purchases by reading a few pages of one bucket.
    `buckets` defaults to the session's number of shuffle partitions.
    """
    tables = open_tables(spark, data)
    buckets = buckets or get_shuffle_partitions(spark)
    draft = Destination(spark, output_dir).draft()
    purchases = tables["purchases"]
    heavy_buyers = frequent_values(
        purchases, ["customer_id"], max(1 / buckets, MIN_HEAVY_BUYER_SHARE)
    )
    draft.notes[HEAVY_BUYERS] = heavy_buyer_ids = [
        int(row.category) for row in heavy_buyers.collect()
    ]
    is_skewed = F.isnull("customer_id") | F.col("customer_id").isin(heavy_buyer_ids)
    skewed_share = purchases.agg(F.avg(is_skewed.cast("int"))).first()[0] or 0
    # A null customer_id can be a skewed key too.
    skewed_keys = (
        [*heavy_buyer_ids, None]
        if heavy_buyer_ids or skewed_share * buckets >= 1
        else []
    )
    write_specs = [
        (
            "store_customers",
            tables["store_customers"].repartition(buckets, "customer_id"),
            "customer_id",
            buckets,
        ),
        (
            "purchases",
            _repartition_for_write(purchases, is_skewed, skewed_share, buckets),
            "customer_id",
            buckets,
            skewed_keys,
        ),
    ]
    run_in_parallel(spark, lambda spec: draft.write_bucketed(*spec), write_specs)
    return summarize_store_activity(draft.publish())


def summarize_store_activity(snapshot: Snapshot) -> DataFrame:
    """Return each store's customer, buyer and purchase counts and its latest purchase timestamp.

    A bucketed scan uses one task per bucket, so the few heavy buyers are filtered out of it, which skips
    their sorted row ranges. They are aggregated separately in a parallel, non-bucketed scan of the same files.
    """
    is_heavy_buyer = F.col("customer_id").isin(snapshot.notes[HEAVY_BUYERS])
    regular_buyer_stats = _aggregate_by_customer(
        snapshot["purchases"].where(~is_heavy_buyer), "usual"
    )
    heavy_buyer_stats = _aggregate_by_customer(
        snapshot.as_files("purchases").where(is_heavy_buyer), "heavy"
    )
    return (
        snapshot["store_customers"]
        .join(regular_buyer_stats, "customer_id", "left")
        .join(F.broadcast(heavy_buyer_stats), "customer_id", "left")
        .withColumn("activity", F.coalesce("usual", "heavy"))
        .groupBy("store_id")
        .agg(
            F.count("*").alias("customers"),
            F.count("activity").alias("buyers"),
            F.coalesce(F.sum("activity.purchases"), F.lit(0)).alias("purchase_count"),
            F.max("activity.latest").alias("last_purchased_at"),
        )
    )


def _repartition_for_write(
    purchases: DataFrame, is_skewed: Column, skewed_share: float, buckets: int
) -> DataFrame:
    """Repartition to one partition per bucket, plus extra partitions for skewed rows in proportion to their share."""
    non_skewed = purchases.where(~is_skewed).repartition(buckets, "customer_id")
    return (
        non_skewed.union(
            purchases.where(is_skewed).repartition(math.ceil(skewed_share * buckets))
        )
        if skewed_share
        else non_skewed
    )


def _aggregate_by_customer(purchases: DataFrame, output_col: str) -> DataFrame:
    agg_exprs = F.count_distinct("purchase_id").alias("purchases"), F.max(
        "purchased_at"
    ).alias("latest")
    return (
        purchases.where(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(F.struct(*agg_exprs).alias(output_col))
    )
