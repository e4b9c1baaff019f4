"""Streaming jobs over the cache command log: latest values, hash records, queue dispatches and expirations."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.operators import keyed_state, queues
from tillworks.operators.colocation import Step
from tillworks.operators.joins import build_batch_prefilter
from tillworks.operators.keyed_state import op_is
from tillworks.sources.destination import Destination, PendingSnapshot, Snapshot
from tillworks.sources.tables import Source, open_tables
from tillworks.streaming.deadlines import (
    EXPIRATIONS,
    REVOKED_EXPIRATIONS,
    announce_lapses,
)
from tillworks.streaming.ordering import (
    ReorderPolicy,
    start_ordered_stream,
    flush_buffered_commands,
)
from tillworks.streaming.replay import (
    DEFAULT_BATCHES,
    ReplaySource,
    replay,
    replay_live,
)
from tillworks.streaming.runner import start_stream

VALUES = "latest_values"
FIELD_WRITES = "latest_field_writes"
DISPATCHES = "dispatches"
ITEMS = "queued_items"
COUNTERS = "queue_counters"


def stream_latest(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain each key's latest plain value as writes and deletes arrive. Deletes are kept as tombstones."""
    return _replay_log(
        spark, data, output_dir, batches, follow_values, _make_op_filter("SET", "DEL")
    )[VALUES]


def stream_hash_records(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Keep customer and product records up to date as single-field updates and deletes arrive."""
    return read_stored_fields(
        _replay_log(
            spark,
            data,
            output_dir,
            batches,
            follow_records,
            _make_op_filter("HSET", "DEL"),
        )
    )


def stream_queue(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Dispatch production orders in FIFO order as pushes and pops arrive."""
    return _replay_log(
        spark, data, output_dir, batches, follow_queues, _filter_queue_commands
    )[DISPATCHES]


def stream_expiry(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Emit an event whenever a reservation, offer or cached ranking expires, based on event time."""
    return read_expirations(
        _replay_log(
            spark,
            data,
            output_dir,
            batches,
            follow_deadlines,
            _prune_non_write_payloads,
        )
    )


def follow_values(
    commands: DataFrame, destination: Destination, every: str | None = None
) -> StreamingQuery:
    """Upsert changed keys into `latest_values`. Tolerates out-of-order and duplicate commands."""
    write_struct = F.struct(
        op_is("DEL").alias("deleted"),
        F.when(op_is("SET"), F.col("payload")).alias("payload"),
    )
    latest_df = (
        keyed_state.plain_writes(commands)
        .groupBy("entry_key")
        .agg(
            F.max("seq").alias("last_seq"), F.max_by(write_struct, "seq").alias("write")
        )
        .select("entry_key", "last_seq", "write.*")
    )

    def upsert_batch(batch_df: DataFrame, draft: PendingSnapshot) -> None:
        draft.upsert(VALUES, batch_df, ["entry_key"])

    return start_stream(VALUES, latest_df, destination, upsert_batch, every, "update")


def follow_records(
    commands: DataFrame, destination: Destination, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest write per field and the latest delete per key, for use by `read_stored_fields`.

    Tolerates out-of-order and duplicate commands: a delete is kept as a tombstone, so it also applies to
    older field writes that arrive after it.
    """

    def upsert_batch(batch_df: DataFrame, draft: PendingSnapshot) -> None:
        draft.upsert(FIELD_WRITES, batch_df, ["entry_key", "field_name"])

    latest_df = keyed_state.latest_field_writes(commands)
    return start_stream(
        FIELD_WRITES, latest_df, destination, upsert_batch, every, "update"
    )


def read_stored_fields(snapshot: Snapshot) -> DataFrame:
    """Return the current fields of the records maintained by `follow_records`."""
    return keyed_state.drop_deleted_fields(snapshot[FIELD_WRITES])


def follow_queues(
    commands: DataFrame,
    destination: Destination,
    every: str | None = None,
    reordering: ReorderPolicy = ReorderPolicy(),
) -> StreamingQuery:
    """Append each pop and its dequeued item to `dispatches`. `reordering` sets the tolerance for out-of-order commands.

    Items are appended once to a table instead of being kept as per-key state, so a long queue is spread over
    many tasks. Two counters per queue track the pending items; a batch touches only its own queues' counters.
    """
    return start_ordered_stream(
        DISPATCHES,
        _filter_queue_commands(commands),
        destination,
        _append_dispatches,
        every,
        reordering,
    )


def flush_queues(destination: Destination) -> Snapshot:
    """Finalize a `follow_queues` stream by processing its remaining buffered commands."""
    return flush_buffered_commands(destination, _append_dispatches)


def read_backlog(snapshot: Snapshot) -> DataFrame:
    """Return the pending items in the queues maintained by `follow_queues`."""
    return queues.backlog(snapshot[ITEMS], snapshot[COUNTERS])


def follow_deadlines(
    commands: DataFrame,
    destination: Destination,
    every: str | None = None,
    reordering: ReorderPolicy = ReorderPolicy(),
) -> StreamingQuery:
    """Append each expiration to `lapses` once event time reaches it. `reordering` works as in `follow_queues`.

    The event-time clock is the maximum issued_at seen so far. If the server's clock jumps back, a later command
    can show that a value was renewed before it expired; that expiration is then recorded in `revoked_lapses`.
    """
    return start_ordered_stream(
        EXPIRATIONS,
        _prune_non_write_payloads(commands),
        destination,
        announce_lapses,
        every,
        reordering,
    )


def flush_deadlines(destination: Destination) -> Snapshot:
    """Finalize a `follow_deadlines` stream by processing its remaining buffered commands."""
    return flush_buffered_commands(destination, announce_lapses)


def read_expirations(snapshot: Snapshot) -> DataFrame:
    """Return the expirations that `follow_deadlines` has emitted and not revoked."""
    return (
        snapshot[EXPIRATIONS]
        .join(snapshot[REVOKED_EXPIRATIONS], "seq", "anti")
        .withColumnRenamed("seq", "set_seq")
    )


def _append_dispatches(log: DataFrame, draft: PendingSnapshot) -> None:
    previous_counters = (
        draft.as_files(COUNTERS, build_batch_prefilter(log, "entry_key"))
        if COUNTERS in draft
        else None
    )
    trace_df = queues.trace_queues(log, "payload", resuming=previous_counters)
    draft.append(ITEMS, queues.pushed_items(trace_df))
    draft.upsert(
        COUNTERS, queues.queue_counters(trace_df).where("all_pushes > 0"), ["entry_key"]
    )
    candidate_items = draft.as_files(
        ITEMS,
        build_batch_prefilter(trace_df.where(op_is("LPOP")), "entry_key", "item_no"),
    )
    draft.append(DISPATCHES, queues.dispatches(trace_df, candidate_items))


def _filter_queue_commands(log: DataFrame) -> DataFrame:
    return log.where(op_is("RPUSH", "LPOP", "DEL"))


def _make_op_filter(*ops: str) -> Step:
    return lambda log: log.where(op_is(*ops))


def _prune_non_write_payloads(log: DataFrame) -> DataFrame:
    """Null out the text columns of commands other than SET and DEL, as those commands only advance the clock."""
    text_columns = ("entry_key", "field_name", "payload")
    return log.withColumns(
        {name: F.when(op_is("SET", "DEL"), F.col(name)) for name in text_columns}
    )


def _replay_log(
    spark: SparkSession,
    data: Source,
    output_dir: str | None,
    batches: int,
    start_query: Callable[..., StreamingQuery],
    preprocess: Step,
) -> Snapshot:
    destination = Destination(spark, output_dir)
    enforce_order = start_query in (follow_queues, follow_deadlines)
    source = ReplaySource(
        open_tables(spark, data),
        "kv_commands",
        destination,
        batches,
        "seq",
        preprocess,
        enforce_order,
    )
    run_replay = replay if enforce_order else replay_live
    run_replay([source], partial(start_query, destination=destination))
    return destination.current()
