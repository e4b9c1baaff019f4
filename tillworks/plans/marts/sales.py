"""The denormalized sales fact table and aggregates maintained from sales data."""

import uuid
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import all_not_null
from tillworks.functions.numbers import rounded_ratio
from tillworks.functions.times import (
    to_calendar_date,
    timestamp_ntz_literal,
    month_label,
    in_date_range,
)
from tillworks.model import views
from tillworks.model.constraints import BUSINESS_DATE
from tillworks.model.schemas import PRODUCT_KEY
from tillworks.operators.colocation import Colocated
from tillworks.operators.joins import lookup_join, build_batch_prefilter, union_all
from tillworks.sources.destination import Destination
from tillworks.sources.tables import Source, open_tables, read_changed_files
from tillworks.sources.totals import upsert_totals

SALES_FACT = "sales_fact"
MONTHLY_REVENUE = "monthly_revenue"
MERGED_TICKETS = "merged_tickets"
MERGED_FILES = "merged_files"


def sales_fact_build(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Build the sales fact table by joining each line to its purchase, customer's store, district and product.

    Only duplicate lines are dropped; unmatched join keys leave the joined columns null. The table is
    published as `sales_fact`, partitioned by sale_month.
    """
    tables = open_tables(spark, data)
    customers = lookup_join(
        tables["store_customers"], views.store_districts(tables), ["store_id"]
    ).selectExpr("customer_id", "store_id AS customer_store_id", "store_district")
    # Enrich the purchase headers first, since there are fewer headers than lines.
    headers = (
        Colocated.by(tables["purchases"].drop("received_at"), ["customer_id"])
        .distinct()
        .join(customers, "left")
    )
    # Join products before headers: they add fewer bytes per line, which keeps the next shuffle smaller.
    enriched_lines = (
        Colocated.by(tables["purchase_lines"], PRODUCT_KEY)
        .distinct()
        .join(tables["products"], "left")
    )
    lines_by_purchase = Colocated.by(
        enriched_lines.rows(), ["purchase_id"], like=tables["purchase_lines"]
    )
    facts = (
        lines_by_purchase.join(headers.rows(), "left")
        .rows()
        .select(
            *tables["purchase_lines"].columns,
            views.line_amount().alias("amount"),
            "customer_id",
            "purchased_at",
            month_label("purchased_at").alias("sale_month"),
            "customer_store_id",
            "store_district",
            "product_name",
            "kind",
        )
    )
    draft = Destination(spark, output_dir).draft()
    # Rebalance so that output files are well sized and their number scales with each month's volume.
    draft.write(
        SALES_FACT, facts.hint("rebalance", "sale_month"), partition_by=["sale_month"]
    )
    return draft.publish()[SALES_FACT]


def incremental_monthly_revenue(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = (datetime(2026, 1, 1), datetime(2026, 5, 1)),
) -> DataFrame:
    """Incrementally merge batches of purchases, including late arrivals, into monthly store revenue.

    Batch 1 holds purchases received before the first cutoff, and the last batch those received at or after
    the last cutoff. Later runs on the same directory merge data added by new or rewritten files, regardless
    of their cutoffs. Returns the stored `monthly_revenue` table.
    """
    tables = open_tables(spark, data)
    destination = Destination(spark, output_dir)
    merged_files = destination.current().get(MERGED_FILES)
    file_changes = [
        read_changed_files(tables, name, merged_files)
        for name in ("purchases", "purchase_lines")
    ]
    changed_dfs, file_metadata_dfs = (
        [df for df in dfs if df is not None] for dfs in zip(*file_changes)
    )
    if not changed_dfs:
        return destination.current()[MONTHLY_REVENUE]

    incoming_purchases = tables["purchases"]
    if merged_files is not None:
        incoming_purchases = build_batch_prefilter(
            union_all(changed_dfs), "purchase_id"
        )(incoming_purchases)
    all_file_backed = len(file_metadata_dfs) == len(file_changes)
    input_fingerprint = (
        union_all(file_metadata_dfs).selectExpr("bit_xor(xxhash64(*))").first()[0]
        if all_file_backed
        else uuid.uuid4().hex
    )
    for batch_no, (start, end) in enumerate(
        pairwise([None, *sorted(cutoffs), None]), 1
    ):
        purchases = incoming_purchases
        if start:
            purchases = purchases.where(
                F.col("received_at") >= timestamp_ntz_literal(start)
            )
        if end:
            purchases = purchases.where(
                F.col("received_at") < timestamp_ntz_literal(end)
            )
        idempotency_key = (
            f"received from {start} until {end} in files {input_fingerprint}"
        )
        merge_revenue_batch(
            destination,
            batch_no,
            purchases,
            views.priced_lines(tables),
            idempotency_key,
        )

    draft = destination.draft()
    if file_metadata_dfs:
        draft.append(MERGED_FILES, union_all(file_metadata_dfs))
    return draft.publish()[MONTHLY_REVENUE]


def merge_revenue_batch(
    destination: Destination,
    batch_no: int,
    purchases: DataFrame,
    priced_lines: DataFrame,
    idempotency_key: str,
) -> None:
    """Upsert a batch's unmerged revenue into the stored totals by store and purchase month.

    `merged_tickets` tracks how much of each purchase is already in the totals, so a redelivered purchase
    contributes only its new lines, if any. `idempotency_key` identifies the batch by its bounds and inputs;
    an already applied batch is skipped without being read. Both tables are published atomically.
    """
    draft = destination.draft()
    if idempotency_key in draft.applied(MONTHLY_REVENUE):
        return
    dated_purchases = purchases.where(all_not_null("purchased_at"))
    ticket_key = ["purchase_id", "store_id"]
    # Purchase IDs increase over time, so filtering on their range lets scans skip most other batches.
    prefilter = build_batch_prefilter(dated_purchases, "purchase_id")
    agg_exprs = [
        F.sum(views.line_amount()).alias("amount"),
        F.count("*").alias("lines"),
    ]
    lines = views.join_purchase_lines(
        prefilter(priced_lines), dated_purchases, "purchased_at"
    )
    tickets = lines.aggregate(*agg_exprs, also_by=["store_id", "purchased_at"]).rows()
    merged_tickets = (
        prefilter(draft[MERGED_TICKETS])
        if MERGED_TICKETS in draft
        else tickets.limit(0)
    )
    merged_totals = merged_tickets.groupBy(*ticket_key).agg(
        F.sum("amount").alias("old_amount"), F.sum("lines").alias("old_lines")
    )
    ticket_deltas = tickets.join(merged_totals, ticket_key, "left").selectExpr(
        *ticket_key,
        "purchased_at",
        "CAST(amount - coalesce(old_amount, 0) AS DECIMAL(31, 5)) AS amount",
        "lines - coalesce(old_lines, 0) AS lines",
        "old_lines IS NULL AS is_new",
    )
    monthly_deltas = (
        draft.append(MERGED_TICKETS, ticket_deltas.where("lines > 0"))
        .groupBy("store_id", month_label("purchased_at").alias("sale_month"))
        .agg(
            F.sum("amount").cast("decimal(38,5)").alias("revenue"),
            F.count_if("is_new").alias("purchase_count"),
        )
        .withColumn("last_batch", F.lit(batch_no))
    )
    upsert_totals(
        draft,
        MONTHLY_REVENUE,
        monthly_deltas,
        ["store_id", "sale_month"],
        {"last_batch": F.max},
    )
    draft.mark_applied(MONTHLY_REVENUE, idempotency_key)
    draft.publish()


def daily_kilos_refresh(
    spark: SparkSession,
    data: Source,
    as_of: date = BUSINESS_DATE,
    lookback_days: int = 730,
) -> DataFrame:
    """Recompute each filled product's average daily sales in kg and return it alongside the declared value.

    The period ends on `as_of` and starts `lookback_days` days earlier, or on the store's opening date if later.
    """
    tables = open_tables(spark, data)
    lookback_start = as_of - timedelta(days=lookback_days)
    open_stores = tables["stores"].where(F.col("opened_on") <= as_of)
    period_starts = open_stores.select(
        "store_id", F.greatest("opened_on", F.lit(lookback_start)).alias("period_start")
    )
    listings = lookup_join(
        views.filled_listings(tables), period_starts, ["store_id"], "inner"
    )

    lines_with_quantity = tables["purchase_lines"].where(all_not_null("quantity_kg"))
    filled_lines = views.with_product(
        lines_with_quantity, listings.select(*PRODUCT_KEY, "period_start")
    )
    purchases = tables["purchases"].where(
        in_date_range("purchased_at", lookback_start, as_of)
    )
    product_totals = (
        views.join_purchase_lines(
            filled_lines, purchases, "purchased_at", like=lines_with_quantity
        )
        .rows()
        .where(to_calendar_date("purchased_at") >= F.col("period_start"))
        .groupBy(*PRODUCT_KEY)
        .agg(F.sum("quantity_kg").alias("sold_kg"))
    )
    period_days = F.datediff(F.lit(as_of), "period_start") + 1
    sold_kg = F.coalesce("sold_kg", F.lit(0)).cast("decimal(38,3)")
    return listings.join(product_totals, list(PRODUCT_KEY), "left").select(
        *PRODUCT_KEY,
        "period_start",
        period_days.alias("period_days"),
        sold_kg.alias("sold_kg"),
        F.col("avg_daily_kg").alias("declared_kg"),
        rounded_ratio(sold_kg, period_days).alias("measured_kg"),
    )
