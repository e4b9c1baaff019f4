"""Price history and offer mailing jobs, built from the cache command log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import all_not_null
from tillworks.functions.text import cache_key_part, is_cache_key, parse_price
from tillworks.functions.times import timestamp_ntz_literal
from tillworks.model.schemas import PRODUCT_KEY
from tillworks.model.views import join_purchase_lines
from tillworks.operators.history import with_event_counts, build_validity_periods
from tillworks.operators.keyed_state import log_end_time, key_states_at, op_is
from tillworks.operators.salting import salted_join
from tillworks.runtime.scratch import materialize
from tillworks.sources.destination import Destination
from tillworks.sources.tables import Source, open_tables

PRICE_HISTORY = "price_history"


def price_history_build(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 price history from the cache log and compare each sale with the price then in effect.

    A SET of 'price:STORE:CODE' to a valid price starts a validity period, unless the price is unchanged.
    Any other SET, or a DEL, leaves the product without a price; TTLs are ignored. Periods are numbered
    by `version_no` in command order and run from `valid_from` (inclusive) to `valid_to` (exclusive), which
    is null for the current period.

    `line_count` is the number of deduplicated purchase lines for the product in the period, and
    `mispriced_lines` is how many of those were sold at a different price.
    """
    tables = open_tables(spark, data)
    changes = tables["kv_commands"].where(
        op_is("SET", "DEL") & is_cache_key("entry_key", "price", 2)
    )
    price = F.when(op_is("SET"), parse_price("payload")).alias("price_per_kg")
    changes = changes.select(*_parse_product_key(), "seq", "issued_at", price)
    periods = materialize(
        build_validity_periods(changes, PRODUCT_KEY, "seq", "issued_at", "price_per_kg")
    )

    lines = join_purchase_lines(
        tables["purchase_lines"],
        tables["purchases"].where(all_not_null("purchased_at")),
        "purchased_at",
    )
    sales = materialize(
        lines.rows().select(
            *PRODUCT_KEY, "purchased_at", F.col("unit_price").alias("price_per_kg")
        )
    )
    match_all = F.lit(True)
    count_filters = {"line_count": match_all, "priced": all_not_null("price_per_kg")}
    totals = with_event_counts(
        periods, sales, PRODUCT_KEY, "purchased_at", **count_filters
    )
    price_matches = with_event_counts(
        periods,
        sales,
        [*PRODUCT_KEY, "price_per_kg"],
        "purchased_at",
        at_price=match_all,
    )
    version_key = [*PRODUCT_KEY, "version_no"]
    history = totals.join(
        price_matches.select(*version_key, "at_price"), version_key
    ).select(
        *periods.columns, "line_count", F.expr("priced - at_price AS mispriced_lines")
    )
    return Destination(spark, output_dir).replace({PRICE_HISTORY: history})[
        PRICE_HISTORY
    ]


def offer_mailing(
    spark: SparkSession, data: Source, at: datetime | None = None
) -> DataFrame:
    """Join each active offer to every customer of its store who has an email address.

    An offer is a value of 'offer:STORE:CODE' that is readable at `at` (default: the end of the log).
    `is_favorite` flags offers for the customer's favourite product. The join is salted to handle skew, since
    one store may have a large share of all customers and any number of offers.
    """
    tables = open_tables(spark, data)
    log = tables["kv_commands"]
    key_states = key_states_at(
        log.where(is_cache_key("entry_key", "offer", 2)),
        timestamp_ntz_literal(at) if at else log_end_time(log),
    )
    active_entries = key_states.where("key_state IN ('live', 'permanent')")
    offers = active_entries.select(
        *_parse_product_key(), F.col("payload").alias("offer")
    )
    recipients = (
        tables["store_customers"]
        .where("email <> ''")
        .select("customer_id", "email", "store_id", "favorite_code")
    )
    mailings = salted_join(recipients, materialize(offers), ["store_id"])
    return mailings.withColumn(
        "is_favorite", F.expr("favorite_code <=> product_code")
    ).drop("favorite_code")


def _parse_product_key() -> list[Column]:
    return [
        cache_key_part("entry_key", position).alias(name)
        for position, name in enumerate(PRODUCT_KEY, 1)
    ]
