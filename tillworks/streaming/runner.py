"""Write a stream to a destination with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks.runtime.scratch import scratch_scope
from tillworks.runtime.session import is_local, overridden, get_shuffle_partitions
from tillworks.sources.destination import Destination, PendingSnapshot

# Keep state on disk in RocksDB with changelog checkpointing, unless the session overrides these settings.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    name: str,
    stream_df: DataFrame,
    destination: Destination,
    apply_batch: Callable[[DataFrame, PendingSnapshot], None],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that publishes one snapshot of the destination per micro-batch.

    A batch's tables and its batch ID are published atomically, so a batch that Spark retries after a restart
    is detected and changes nothing. With a `trigger_interval`, such as "1 minute", the query keeps running;
    otherwise it stops after processing all available data.
    """
    last_batch_key = f"last_batch_of {name}"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = destination.draft()
        if batch_id <= draft.notes.get(last_batch_key, -1):
            # Spark's state store advances only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            apply_batch(batch_df, draft)
        draft.notes[last_batch_key] = batch_id
        draft.publish()

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", destination.path(f"_streams/{name}"))
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(publish_batch)
    )
    # A query captures the session config at startup, so a temporary override is enough.
    with overridden(stream_df.sparkSession, _stream_settings(stream_df.sparkSession)):
        return writer.start()


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    settings = {
        name: spark.conf.get(name, None) or value
        for name, value in STATE_STORE_DEFAULTS.items()
    }
    if is_local(spark):
        # Every partition commits state in every batch, so in local mode more than one per core only adds overhead.
        num_partitions = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    return settings
