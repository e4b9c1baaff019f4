"""Emit expiration events incrementally from state that is sorted by time.

A batch can affect a stored write in two ways: its event-time clock passes the expiry time, or it contains the
key's next write, issued before the expiry time. Either way, the expiry time is after the earlier of the previous
clock and the batch's first write. Each stored write therefore has a `horizon`, the last second at which it is
relevant. Files are sorted by horizon and a batch skips those that are too old, so the amount of data read scales
with the number of live keys rather than the full history.

A key's horizon never decreases from one write to the next, so a batch that reads a write also reads the one that
superseded it. A command with a very old timestamp is still handled correctly; its batch just reads more data.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnLike, holds
from tillworks.functions.times import timestamp_ntz_literal, seconds_between
from tillworks.operators import keyed_state
from tillworks.operators.joins import build_batch_prefilter, union_all
from tillworks.operators.keyed_state import op_is
from tillworks.runtime.scratch import materialize
from tillworks.sources.destination import PendingSnapshot

EXPIRATIONS = "lapses"
REVOKED_EXPIRATIONS = "revoked_lapses"
LAST_WRITES = "last_writes"

_CLOCK_KEY = "clock"
_EPOCH = datetime(1970, 1, 1)


def announce_lapses(commands: DataFrame, draft: PendingSnapshot) -> None:
    """Emit or revoke expirations for the next commands in seq order, using each affected key's last stored write."""
    prev_clock = (
        datetime.fromisoformat(draft.notes[_CLOCK_KEY])
        if _CLOCK_KEY in draft.notes
        else datetime.min
    )
    written_at = F.when(op_is("SET", "DEL"), F.col("issued_at"))
    first_write_at, last_command_at = commands.agg(
        F.min(written_at), F.max("issued_at")
    ).first()
    clock = max(prev_clock, last_command_at or prev_clock)
    draft.notes[_CLOCK_KEY] = clock.isoformat()

    # `announced` is null for writes from the current batch.
    writes = keyed_state.plain_writes(commands).withColumns(
        {
            "announced": F.lit(None).cast("boolean"),
            "horizon": _to_epoch_seconds(F.greatest("issued_at", "expires_at")),
        }
    )
    if LAST_WRITES in draft:
        writes = _read_affected_writes(
            draft,
            writes,
            min(prev_clock, first_write_at or prev_clock),
            prev_clock,
            clock,
        ).unionByName(writes)
    end_states_df = materialize(
        keyed_state.with_end_states(writes, timestamp_ntz_literal(clock)),
        draft.home.spark,
    )

    is_expired = holds(F.col("ending") == "lapsed")
    columns_by_table = {
        EXPIRATIONS: ["seq", "entry_key", "payload", "expires_at"],
        REVOKED_EXPIRATIONS: ["seq"],
    }
    changes_df = end_states_df.where(is_expired != holds(F.col("announced")))
    draft.route(
        changes_df,
        F.when(is_expired, EXPIRATIONS).otherwise(REVOKED_EXPIRATIONS),
        columns_by_table,
        append_to=columns_by_table,
    )
    draft.upsert(
        LAST_WRITES,
        _get_last_writes(end_states_df),
        ["entry_key"],
        sorted_by=["horizon"],
    )


def _read_affected_writes(
    draft: PendingSnapshot,
    writes: DataFrame,
    min_horizon: datetime,
    prev_clock: datetime,
    clock: datetime,
) -> DataFrame:
    """Read the stored writes that `writes` may supersede before expiry, or that expire between `prev_clock` and `clock`."""
    was_expired, is_expired = (
        F.col("expires_at") <= timestamp_ntz_literal(timestamp)
        for timestamp in (prev_clock, clock)
    )
    in_time_range = F.col("due_second").between(
        _to_epoch_seconds(timestamp_ntz_literal(prev_clock)),
        _to_epoch_seconds(timestamp_ntz_literal(clock)),
    )
    expiring_writes = draft.as_files(
        LAST_WRITES, lambda df: df.where(in_time_range & is_expired & ~was_expired)
    )
    prefilter = build_batch_prefilter(union_all([writes, expiring_writes]), "entry_key")
    stored_writes = draft.as_files(
        LAST_WRITES,
        lambda df: prefilter(
            df.where(
                F.col("horizon")
                >= _to_epoch_seconds(timestamp_ntz_literal(min_horizon))
            )
        ),
    )
    return stored_writes.withColumn("announced", holds(was_expired)).drop("due_second")


def _get_last_writes(end_states_df: DataFrame) -> DataFrame:
    """Return the new state of each key written in this batch. Only values with an expiry time keep their payload."""
    write_struct = F.struct(
        "seq",
        "op",
        "issued_at",
        F.expr("if(expires_at IS NULL, NULL, payload) AS payload"),
        "expires_at",
    )
    seq_if_new = F.when(F.isnull("announced"), F.col("seq"))
    return (
        end_states_df.groupBy("entry_key")
        .agg(
            F.max_by(write_struct, seq_if_new).alias("last"),
            F.max("horizon").alias("horizon"),
        )
        .where("last IS NOT NULL")
        .select(
            "entry_key",
            "last.*",
            "horizon",
            _to_epoch_seconds("last.expires_at").alias("due_second"),
        )
    )


def _to_epoch_seconds(timestamp: ColumnLike) -> Column:
    """Convert to epoch seconds, since Spark pushes predicates down to Parquet for integers but not timestamp_ntz."""
    return F.floor(seconds_between(timestamp_ntz_literal(_EPOCH), timestamp)).cast(
        "long"
    )
