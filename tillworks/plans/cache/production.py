"""Jobs that reconstruct the kitchens' production queues from the cache command log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import all_not_null
from tillworks.functions.messages import (
    variant_as_number,
    parse_json_object,
    variant_as_string,
)
from tillworks.operators import queues
from tillworks.operators.keyed_state import op_is
from tillworks.sources.destination import Destination
from tillworks.sources.tables import Source, open_table

# Parse fields as variants to preserve their JSON types: "2" is not coerced to a number, nor 2 to a string.
ORDER_SCHEMA = "product_code: variant, kg: variant"
ORDER_KG_LIMIT = 10_000_000


def queue_dispatch(spark: SparkSession, data: Source) -> DataFrame:
    """Match each pop from a production queue to the oldest order pending at that time (FIFO)."""
    return queues.dispatches(
        queues.trace_queues(open_table(spark, data, "kv_commands"), "payload")
    )


def queue_pending(
    spark: SparkSession, data: Source, start: int = 0, stop: int = -1
) -> DataFrame:
    """List the pending orders in every queue, with position and queue length.

    `start` and `stop` are zero-based, inclusive positions; -1 is the last position.
    """
    trace = queues.trace_queues(open_table(spark, data, "kv_commands"), "payload")
    return queues.waiting_items(trace, start, stop)


def queue_service_report(spark: SparkSession, data: Source) -> DataFrame:
    """Report each production queue's throughput, backlog and waiting times."""
    return queues.queue_service_metrics(
        queues.trace_queues(open_table(spark, data, "kv_commands"), "issued_at")
    )


def queue_order_demand(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Decode the queued JSON orders and sum the ordered kilograms per kitchen queue and product.

    Publishes the decoded rows to `orders` and invalid messages, with their payloads, to `unreadable_orders`.
    In the result, each queue's invalid messages are grouped into one row with a null `product_code`.
    """
    log = open_table(spark, data, "kv_commands")
    decoded = decode_orders(
        log.where(op_is("RPUSH")).select("seq", "entry_key", "payload").distinct()
    )
    is_valid = all_not_null("product_code")
    draft = Destination(spark, output_dir).draft()
    draft.route(
        decoded.withColumn("payload", F.when(~is_valid, F.col("payload"))),
        F.when(is_valid, "orders").otherwise("unreadable_orders"),
        {
            "orders": ["seq", "entry_key", "product_code", "kg"],
            "unreadable_orders": ["seq", "entry_key", "payload"],
        },
    )
    published = draft.publish()
    return (
        published["orders"]
        .unionByName(published["unreadable_orders"], allowMissingColumns=True)
        .groupBy("entry_key", "product_code")
        .agg(
            F.count("*").alias("messages"),
            F.sum("kg").cast("decimal(38,3)").alias("ordered_kg"),
        )
    )


def decode_orders(messages: DataFrame) -> DataFrame:
    """Add `product_code` and `kg` (3 decimal places) from each payload; both are null if it is invalid."""
    parsed = messages.withColumn("order", parse_json_object("payload", ORDER_SCHEMA))
    product_code = variant_as_string(F.col("order.product_code"))
    kg = F.col("order.kg")
    is_valid = product_code.isNotNull() & (
        F.abs(variant_as_number(kg, "decimal(38,28)")) < ORDER_KG_LIMIT
    )
    return parsed.select(
        *messages.columns,
        F.when(is_valid, product_code).alias("product_code"),
        F.when(is_valid, variant_as_number(kg, "decimal(11,3)")).alias("kg"),
    )
