"""Jobs that reconstruct cache state and read results from the command log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import holds, all_not_null
from tillworks.functions.text import (
    cache_key,
    cache_key_part,
    is_cache_key,
    parse_price,
)
from tillworks.functions.times import timestamp_ntz_literal
from tillworks.model.schemas import PRODUCT_KEY
from tillworks.operators import keyed_state, queues
from tillworks.operators.joins import union_tagged
from tillworks.sources.destination import Destination
from tillworks.sources.tables import Source, open_table, open_tables

# Maps the end state of a value with a TTL to its reservation status.
RESERVATION_STATUS_BY_END_STATE = {
    "deleted": "confirmed",
    "replaced": "renewed",
    "lapsed": "lapsed",
    "open": "still_open",
}


def kv_latest(spark: SparkSession, data: Source) -> DataFrame:
    """Return the current plain value of every key: the last write wins and a delete removes the key."""
    return keyed_state.latest_values(open_table(spark, data, "kv_commands")).drop(
        "expires_at"
    )


def hash_snapshot(spark: SparkSession, data: Source) -> DataFrame:
    """Merge field-level writes into one current record per key."""
    return keyed_state.records(
        keyed_state.current_fields(open_table(spark, data, "kv_commands"))
    )


def hash_lookup(spark: SparkSession, data: Source) -> DataFrame:
    """Resolve every logged hash lookup, for one field or all fields, against the current records."""
    log = open_table(spark, data, "kv_commands")
    return keyed_state.answer_record_reads(log, keyed_state.current_fields(log))


def kv_get_replay(spark: SparkSession, data: Source) -> DataFrame:
    """Replay each read of a plain value and return its result: a hit, an expired key or an absent key."""
    return keyed_state.replay_reads(open_table(spark, data, "kv_commands"))


def ttl_status(
    spark: SparkSession, data: Source, at: datetime = datetime(2026, 6, 9, 18)
) -> DataFrame:
    """Return the value and remaining TTL of every plain key as of `at`."""
    return keyed_state.key_states_at(
        open_table(spark, data, "kv_commands"), timestamp_ntz_literal(at)
    )


def kv_keyspace_restore(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the cache keyspace as of the end of the log: plain values, records and queues.

    Publishes `plain_values`, `record_fields` and `queue_items` as one snapshot, and returns each
    entry's size and last write sequence number.
    """
    log = open_table(spark, data, "kv_commands")
    is_expired = holds(F.col("expires_at") <= keyed_state.log_end_time(log))
    snapshot = Destination(spark, output_dir).replace(
        {
            "plain_values": keyed_state.latest_values(log).where(~is_expired),
            "record_fields": keyed_state.current_fields(log),
            "queue_items": queues.waiting_items(queues.trace_queues(log, "payload")),
        }
    )
    entries_by_type = {
        "plain": snapshot["plain_values"].select("entry_key", "last_seq"),
        "record": snapshot["record_fields"].select("entry_key", "last_seq"),
        "queue": snapshot["queue_items"].selectExpr(
            "entry_key", "push_seq AS last_seq"
        ),
    }
    return (
        union_tagged(entries_by_type, "entry_type")
        .groupBy("entry_key", "entry_type")
        .agg(
            F.count("*").alias("entry_size"), F.max("last_seq").alias("last_write_seq")
        )
    )


def price_cache_drift(spark: SparkSession, data: Source) -> DataFrame:
    """Find products whose cached price, in the record or as a plain value, differs from the catalogue price.

    A malformed cached price counts as a mismatch.
    """
    tables = open_tables(spark, data)
    log = tables["kv_commands"]
    key = F.col("entry_key")
    affects_price = keyed_state.op_is("DEL") | (F.col("field_name") == "price_per_kg")
    price_sources = {
        "record_price": (
            "product",
            keyed_state.current_fields(log.where(affects_price)),
        ),
        "plain_price": ("price", keyed_state.latest_values(log)),
    }
    products = tables["products"].select(*PRODUCT_KEY, "price_per_kg")
    for name, (prefix, entries) in price_sources.items():
        prices = entries.where(key.startswith(f"{prefix}:")).select(
            key, F.col("payload").alias(name)
        )
        keyed_products = products.withColumn(
            "entry_key", cache_key(prefix, *PRODUCT_KEY)
        )
        products = keyed_products.join(prices, "entry_key", "left").drop("entry_key")

    def has_drift(price_col: str) -> Column:
        return all_not_null(price_col) & ~holds(
            parse_price(price_col) == F.col("price_per_kg")
        )

    record_drift = has_drift("record_price")
    plain_drift = has_drift("plain_price")
    drift = (
        F.when(record_drift & plain_drift, "both")
        .when(record_drift, "record")
        .otherwise("plain")
    )
    return products.where(record_drift | plain_drift).withColumn("drift", drift)


def reservation_outcomes(spark: SparkSession, data: Source) -> DataFrame:
    """Count each store's reservations by status: confirmed, renewed, lapsed or still open.

    A delete before expiry confirms a reservation, and a new write renews it.
    """
    log = open_table(spark, data, "kv_commands")
    writes = keyed_state.plain_writes(
        log.where(is_cache_key("entry_key", "reservation", 2))
    ).drop("payload")
    status_counts = [
        F.count_if(F.col("ending") == end_state).alias(status)
        for end_state, status in RESERVATION_STATUS_BY_END_STATE.items()
    ]
    return (
        keyed_state.with_end_states(writes, keyed_state.log_end_time(log))
        .where(keyed_state.op_is("SET"))
        .groupBy(cache_key_part("entry_key", 1).alias("store_id"))
        .agg(F.count("*").alias("holds"), *status_counts)
    )
