"""Streaming ingestion of purchases and purchase lines from point-of-sale systems.

Records can be duplicated or arrive arbitrarily late, and none may be dropped, so no watermark could
safely evict Spark's streaming state: it would grow to the size of the data on the executors' disks.
These streams track processed records in their output tables instead. IDs increase over time, so
each micro-batch reads only the part of those tables that overlaps its own ID range.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.columns import all_not_null
from tillworks.functions.times import to_calendar_date
from tillworks.model import views
from tillworks.model.constraints import BUSINESS_DATE
from tillworks.operators.colocation import Colocated
from tillworks.operators.joins import lookup_join, build_batch_prefilter
from tillworks.sources.destination import Destination, PendingSnapshot
from tillworks.sources.tables import Source, open_tables, select_tables
from tillworks.sources.totals import upsert_totals
from tillworks.streaming.replay import DEFAULT_BATCHES, ReplaySource, replay
from tillworks.streaming.runner import start_stream

ACCEPTED_PURCHASES = "accepted_purchases"
REJECTED_PURCHASES = "refused_purchases"
SEEN_HEADERS = "seen_headers"
SEEN_LINES = "seen_lines"
DAILY_REVENUE = "daily_revenue"


def stream_purchase_intake(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Ingest a stream of purchases: deduplicate, validate, and quarantine invalid records.

    Returns one row per purchase, accepted or rejected, with its validation status in `verdict`.
    """
    tables = open_tables(spark, data)
    destination = Destination(spark, output_dir)
    source = ReplaySource(tables, "purchases", destination, batches, "received_at")
    replay(
        [source],
        lambda purchases: start_purchase_validation_stream(
            purchases, tables, destination, as_of
        ),
    )
    snapshot = destination.current()
    validated_df = snapshot[ACCEPTED_PURCHASES].unionByName(
        snapshot[REJECTED_PURCHASES]
    )
    return validated_df.select("purchase_id", "purchased_at", "store_id", "verdict")


def stream_daily_revenue(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update daily store revenue from separate purchase header and line streams."""
    tables = open_tables(spark, data)
    destination = Destination(spark, output_dir)
    sources = [
        ReplaySource(
            tables,
            "purchases",
            destination,
            batches,
            "received_at",
            lambda df: df.drop("customer_id"),
        ),
        ReplaySource(tables, "purchase_lines", destination, batches, "purchase_id"),
    ]
    replay(
        sources,
        lambda purchases, lines: start_daily_revenue_stream(
            purchases, lines, destination
        ),
    )
    return destination.current()[DAILY_REVENUE]


def start_purchase_validation_stream(
    purchases: DataFrame,
    data: Source,
    destination: Destination,
    as_of: date | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each new purchase to `accepted_purchases`, or to `refused_purchases` with the rejection reason.

    Customers and stores are reloaded from `data` for every micro-batch. If `as_of` is not set, the
    processing date is used as the cutoff for future-dated purchases.
    """

    def process_batch(batch_df: DataFrame, pending_snapshot: PendingSnapshot) -> None:
        new_df = batch_df.dropDuplicates(["purchase_id"])
        if ACCEPTED_PURCHASES in pending_snapshot:
            existing_df = (
                pending_snapshot[ACCEPTED_PURCHASES]
                .unionByName(pending_snapshot[REJECTED_PURCHASES])
                .transform(build_batch_prefilter(batch_df, "purchase_id"))
            )
            new_df = new_df.join(existing_df, "purchase_id", "anti")
        tables = select_tables(
            open_tables(destination.spark, data), ["store_customers", "stores"]
        )
        tables["store_customers"] = build_batch_prefilter(batch_df, "customer_id")(
            tables["store_customers"]
        )
        validated_df = with_validation_status(
            new_df, tables, as_of or date.today(), like=batch_df
        )
        target_table = F.when(
            F.col("verdict") == "accepted", ACCEPTED_PURCHASES
        ).otherwise(REJECTED_PURCHASES)
        columns_by_table = {
            ACCEPTED_PURCHASES: validated_df.columns,
            REJECTED_PURCHASES: validated_df.columns,
        }
        pending_snapshot.route(
            validated_df, target_table, columns_by_table, append_to=columns_by_table
        )

    return start_stream(
        ACCEPTED_PURCHASES, purchases, destination, process_batch, trigger_interval
    )


def with_validation_status(
    purchases: DataFrame,
    tables: views.Tables,
    as_of: date,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the customer's `store_id` and a `verdict` column: the first failed check, or 'accepted'.

    Pass `like` to detect skewed customer keys from a DataFrame that is cheaper to compute than `purchases`.
    """
    customers = tables["store_customers"].selectExpr(
        "customer_id", "store_id", "true AS has_customer"
    )
    stores = tables["stores"].selectExpr("store_id", "opened_on", "true AS has_store")
    purchase_date = to_calendar_date("purchased_at")
    validation_status = (
        F.when(~all_not_null("has_customer"), "no_customer")
        .when(~all_not_null("has_store"), "no_store")
        .when(purchase_date.isNull(), "no_time")
        .when(purchase_date > as_of, "future")
        .when(purchase_date < F.col("opened_on"), "before_opening")
        .otherwise("accepted")
    )
    customers_with_stores = lookup_join(customers, stores, ["store_id"])
    enriched_df = (
        Colocated.by(purchases, ["customer_id"], like)
        .join(customers_with_stores, "left")
        .rows()
    )
    return enriched_df.select(
        *purchases.columns, "store_id", validation_status.alias("verdict")
    )


def start_daily_revenue_stream(
    purchases: DataFrame,
    lines: DataFrame,
    destination: Destination,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Aggregate each line into `daily_revenue` by store and day once both it and its header have arrived."""
    dated_purchases = purchases.where(all_not_null("purchased_at"))
    headers = dated_purchases.select(
        "purchase_id", to_calendar_date("purchased_at").alias("sale_date")
    )
    priced_lines = lines.where(all_not_null("quantity_kg", "unit_price"))
    columns_by_table = {
        SEEN_HEADERS: [*headers.columns, "came_in"],
        SEEN_LINES: [*priced_lines.columns, "came_in"],
    }

    def process_batch(batch_df: DataFrame, pending_snapshot: PendingSnapshot) -> None:
        prefilter = build_batch_prefilter(batch_df, "purchase_id")
        combined_df = batch_df.withColumn(
            "came_in", F.lit(pending_snapshot.number).cast("bigint")
        )
        for table_name in columns_by_table.keys() & pending_snapshot.keys():
            combined_df = combined_df.unionByName(
                prefilter(pending_snapshot[table_name]), allowMissingColumns=True
            )
        first_seen_df = combined_df.groupBy(*batch_df.columns).agg(
            F.min("came_in").alias("came_in")
        )
        target_table = F.when(all_not_null("sale_date"), SEEN_HEADERS).otherwise(
            SEEN_LINES
        )
        pending_snapshot.route(
            first_seen_df.where(F.col("came_in") == pending_snapshot.number),
            target_table,
            columns_by_table,
            append_to=columns_by_table,
        )
        upsert_totals(
            pending_snapshot,
            DAILY_REVENUE,
            _aggregate_newly_matched_lines(pending_snapshot, prefilter),
            ["store_id", "sale_date"],
        )

    lines_and_headers = priced_lines.unionByName(headers, allowMissingColumns=True)
    return start_stream(
        DAILY_REVENUE, lines_and_headers, destination, process_batch, trigger_interval
    )


def _aggregate_newly_matched_lines(
    pending_snapshot: PendingSnapshot, prefilter: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return totals by store and day for the lines first matched to their header in this micro-batch."""
    headers = prefilter(pending_snapshot[SEEN_HEADERS]).withColumnRenamed(
        "came_in", "header_came_in"
    )
    return (
        Colocated.by(prefilter(pending_snapshot[SEEN_LINES]), ["purchase_id"])
        .join(headers)
        .rows()
        .where(F.greatest("came_in", "header_came_in") == pending_snapshot.number)
        .groupBy("store_id", "sale_date")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity_kg").cast("decimal(38,3)").alias("total_kg"),
            F.sum(views.line_amount()).cast("decimal(38,5)").alias("revenue"),
        )
    )
