"""Deduplicate out-of-order commands and restore their execution order.

Sequence numbers have gaps, so a missing command cannot be detected. Instead, every command is buffered for a set
number of batches. The watermark is the highest seq that has been buffered that long; all commands up to it are
emitted. A seq that later arrives at or below the watermark is a duplicate if it was seen before, and late otherwise.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.columns import holds
from tillworks.operators.joins import (
    mark_matches,
    build_batch_prefilter,
    union_all,
    union_tagged,
)
from tillworks.operators.ordered import OrderedGroups
from tillworks.runtime.scratch import materialize, scratch_scope
from tillworks.sources.destination import Destination, PendingSnapshot, Snapshot
from tillworks.sources.tables import Source, open_tables
from tillworks.streaming.replay import DEFAULT_BATCHES, ReplaySource, OutOfOrder, replay
from tillworks.streaming.runner import start_stream

logger = logging.getLogger(__name__)

ORDERED_COMMANDS = "ordered_commands"
BUFFERED_COMMANDS = "held_commands"
LATE_COMMANDS = "late_commands"
DUPLICATE_COMMANDS = "repeated_commands"
# Optional log column with the zero-based number of the batch in which each row arrived.
ARRIVAL_BATCH = "arrival_batch"

# Snapshot metadata keys: the highest seq emitted, the highest seq seen as of each buffered batch, and the late count.
WATERMARK = "seq_watermark"
_WAITING_MARKS = "waiting_marks"
LATE_COUNT = "late_command_count"

Consumer = Callable[[DataFrame, PendingSnapshot], None]


@dataclass(frozen=True)
class ReorderPolicy:
    """Settings for how a stream handles out-of-order commands.

    A command may arrive up to `hold_batches` batches after one with a higher seq. Anything later fails the
    stream with `OutOfOrder`, or is quarantined in `late_commands` if `set_late_aside` is enabled. A stream that
    failed this way can be resumed with that option.
    """

    hold_batches: int = 0
    set_late_aside: bool = False

    def __post_init__(self) -> None:
        if self.hold_batches < 0:
            raise ValueError("hold_batches cannot be negative")


def stream_command_ordering(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    hold_batches: int = 1,
) -> DataFrame:
    """Deduplicate and reorder commands, distinguishing duplicates from late arrivals.

    The log is replayed in `batches` batches by issued_at, unless it is a DataFrame with an `arrival_batch` column,
    which then defines the batches. The buffer is flushed at the end. Returns the result of `read_command_statuses`.
    """
    tables = open_tables(spark, data)
    destination = Destination(spark, output_dir)
    batching_args = (
        (None, ARRIVAL_BATCH)
        if ARRIVAL_BATCH in tables["kv_commands"].columns
        else (batches, "issued_at")
    )
    reordering = ReorderPolicy(hold_batches, set_late_aside=True)
    replay(
        [ReplaySource(tables, "kv_commands", destination, *batching_args)],
        lambda commands: follow_order(
            commands.drop(ARRIVAL_BATCH), destination, reordering=reordering
        ),
    )
    return read_command_statuses(flush_ordering(destination))


def follow_order(
    commands: DataFrame,
    destination: Destination,
    every: str | None = None,
    reordering: ReorderPolicy = ReorderPolicy(hold_batches=1, set_late_aside=True),
) -> StreamingQuery:
    """Append each command, with all its columns, to `ordered_commands` exactly once and in seq order."""
    return start_ordered_stream(
        ORDERED_COMMANDS, commands, destination, None, every, reordering
    )


def flush_ordering(destination: Destination) -> Snapshot:
    """Finalize a `follow_order` stream by emitting its remaining buffered commands."""
    return flush_buffered_commands(destination, None)


def read_command_statuses(snapshot: Snapshot) -> DataFrame:
    """Return each seq that is no longer buffered, with its entry_key and a `verdict` of 'released' or 'late'.

    `repeats` is its number of duplicates, and `key_position` is its 1-based position among the key's released commands.
    """
    released_df, late_df = (
        snapshot[name].select("seq", "entry_key")
        for name in (ORDERED_COMMANDS, LATE_COMMANDS)
    )
    numbered_df = (
        OrderedGroups.of(released_df, ["entry_key"], ["seq"])
        .numbered("key_position")
        .rows()
    )
    duplicate_counts = (
        snapshot[DUPLICATE_COMMANDS]
        .groupBy("seq")
        .agg(F.sum("repeats").alias("repeats"))
    )
    statuses_df = union_tagged(
        {"released": numbered_df, "late": late_df}, "verdict"
    ).join(duplicate_counts, "seq", "left")
    return statuses_df.selectExpr(
        "seq", "entry_key", "verdict", "coalesce(repeats, 0) AS repeats", "key_position"
    )


def start_ordered_stream(
    name: str,
    commands: DataFrame,
    destination: Destination,
    consumer: Consumer | None,
    every: str | None,
    reordering: ReorderPolicy,
) -> StreamingQuery:
    """Start a stream that passes each command to `consumer` exactly once, in batches ordered by seq.

    The buffer and the consumer's tables are published atomically, so a restart causes no data loss or duplicates.
    With a consumer, `ordered_commands` stores only each command's seq, which is enough to detect duplicates.
    """

    def process_batch(batch_df: DataFrame, draft: PendingSnapshot) -> None:
        on_time_df, max_seq = _filter_duplicate_and_late_commands(
            batch_df, draft, reordering.set_late_aside
        )
        pending_watermarks = draft.notes.get(_WAITING_MARKS, [])
        pending_watermarks = [
            *pending_watermarks,
            _max_or_none([draft.notes.get(WATERMARK), *pending_watermarks, max_seq]),
        ]
        pending_df = (
            union_all([on_time_df, draft[BUFFERED_COMMANDS]])
            if BUFFERED_COMMANDS in draft
            else on_time_df
        )
        _emit_ready_commands(
            pending_df, draft, consumer, pending_watermarks, reordering.hold_batches
        )

    return start_stream(name, commands, destination, process_batch, every)


def flush_buffered_commands(
    destination: Destination, consumer: Consumer | None
) -> Snapshot:
    """Emit the commands still buffered by a `start_ordered_stream` query. Call only while that query is stopped."""
    draft = destination.draft()
    if not (pending_watermarks := draft.notes.get(_WAITING_MARKS)):
        return destination.current()
    with scratch_scope():
        _emit_ready_commands(
            draft[BUFFERED_COMMANDS],
            draft,
            consumer,
            pending_watermarks,
            hold_batches=0,
        )
    return draft.publish()


def _filter_duplicate_and_late_commands(
    batch_df: DataFrame, draft: PendingSnapshot, quarantine_late: bool
) -> tuple[DataFrame, int | None]:
    """Record duplicate and late commands. Return the remaining commands, deduplicated, and the batch's highest seq."""
    spark, seq = draft.home.spark, F.col("seq")
    commands = materialize(
        batch_df.groupBy(*batch_df.columns).agg(F.count("*").alias("_copies")), spark
    )
    below_watermark = holds(seq <= draft.notes.get(WATERMARK)) | seq.isNull()
    max_seen_seq = _max_or_none(
        [draft.notes.get(WATERMARK), *draft.notes.get(_WAITING_MARKS, [])]
    )
    min_seq, max_seq, late_count = commands.agg(
        F.min(seq), F.max(seq), F.count_if(below_watermark)
    ).first()

    if None in (min_seq, max_seen_seq) or min_seq > max_seen_seq:
        commands = commands.withColumn("_seen", F.lit(False))
    else:
        prefilter = build_batch_prefilter(commands.where(seq <= max_seen_seq), "seq")
        seen_df = union_all(
            prefilter(draft[name].select("seq"))
            for name in (ORDERED_COMMANDS, BUFFERED_COMMANDS, LATE_COMMANDS)
            if name in draft
        )
        commands = materialize(mark_matches(commands, seen_df, ["seq"], "_seen"))
        late_count = commands.where(below_watermark & ~F.col("_seen")).count()

    new_df = commands.where("NOT _seen").select(*batch_df.columns)
    if late_count and not quarantine_late:
        min_late_seq = new_df.where(below_watermark).agg(F.min(seq)).first()[0]
        raise OutOfOrder(
            f"{late_count} commands, from seq {min_late_seq} on, have come after later ones were processed."
        )
    if late_count or (quarantine_late and LATE_COMMANDS not in draft):
        draft.append(LATE_COMMANDS, new_df.where(below_watermark), sorted_by=["seq"])
        draft.notes[LATE_COUNT] = draft.notes.get(LATE_COUNT, 0) + late_count
        logger.log(
            logging.WARNING if late_count else logging.INFO,
            "Late commands so far: %d",
            draft.notes[LATE_COUNT],
        )
    draft.append(
        DUPLICATE_COMMANDS,
        commands.selectExpr("seq", "_copies - int(NOT _seen) AS repeats").where(
            "repeats > 0"
        ),
    )
    return new_df.where(~below_watermark), max_seq


def _emit_ready_commands(
    pending_df: DataFrame,
    draft: PendingSnapshot,
    consumer: Consumer | None,
    pending_watermarks: list[int | None],
    hold_batches: int,
) -> None:
    num_ready_batches = max(len(pending_watermarks) - hold_batches, 0)
    watermark = _max_or_none(
        [draft.notes.get(WATERMARK), *pending_watermarks[:num_ready_batches]]
    )
    draft.notes |= {
        WATERMARK: watermark,
        _WAITING_MARKS: pending_watermarks[num_ready_batches:],
    }
    is_ready = holds(F.col("seq") <= watermark)
    if hold_batches or BUFFERED_COMMANDS in draft:
        draft.write(BUFFERED_COMMANDS, pending_df.where(~is_ready))
    ready_df = pending_df.where(is_ready)
    draft.append(
        ORDERED_COMMANDS,
        ready_df.select("seq") if consumer else ready_df.repartitionByRange("seq"),
        sorted_by=["seq"],
    )
    if consumer:
        consumer(ready_df, draft)


def _max_or_none(numbers: list[int | None]) -> int | None:
    return max((number for number in numbers if number is not None), default=None)
