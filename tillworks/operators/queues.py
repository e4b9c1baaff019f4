"""Replay FIFO queues from a command log without processing it sequentially.

RPUSH enqueues an item, LPOP dequeues the oldest item if there is one, and DEL clears the queue.

Define a queue's balance as cumulative pushes minus cumulative pops. Popping an empty queue takes
the balance to a new minimum, so the queue length is the balance minus the minimum balance since the
last clear. This needs only running sums and a running minimum, which can be computed in slices
regardless of the size of a queue's log. The head item is then identified by its push number.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import all_not_null
from tillworks.functions.times import seconds_between
from tillworks.operators.joins import lookup_join
from tillworks.operators.keyed_state import op_is
from tillworks.operators.ordered import OrderedGroups, running_count, running_min
from tillworks.runtime.scratch import materialize


def trace_queues(
    log: DataFrame, *extra_cols: str, resuming: DataFrame | None = None
) -> DataFrame:
    """Deduplicate queue commands and compute their effects, as input for the other operators in this module.

    The output has entry_key, seq, op, the log's `extra_cols`, `pushes` (cumulative), `length` (after
    the command) and `item_no` (the push number of the item enqueued or dequeued, or null if there is
    none). To resume from an earlier part of the log, pass its `queue_counters` as `resuming`.
    """
    commands = log.where(op_is("RPUSH", "LPOP", "DEL")).select(
        "entry_key", "seq", "op", *extra_cols
    )
    queues = OrderedGroups.of(commands, ["entry_key"], ["seq"]).distinct()
    is_push = op_is("RPUSH")
    is_pop = op_is("LPOP")
    is_clear = op_is("DEL")
    counted = queues.running(
        pushes=running_count(is_push),
        pops=running_count(is_pop),
        clears=running_count(is_clear),
    )

    delta = is_push.cast("int") - is_pop.cast("int")
    balance_before = F.col("pushes") - F.col("pops") - delta
    # Comparing the negated clear count first resets the running minimum at each clear.
    balance_key = F.struct(
        (-F.col("clears")).alias("age"), balance_before.alias("balance")
    )
    trace = counted.running(low=running_min(balance_key)).rows()

    trace = trace.withColumns({"balance": balance_before, "low": F.col("low.balance")})
    if resuming is not None:
        # Until the first clear, starting with n items is equivalent to an earlier minimum balance of -n.
        initial_length = F.when(F.col("clears") == 0, F.col("queue_length"))
        trace = lookup_join(trace, resuming, ["entry_key"]).withColumns(
            {
                "low": F.least("low", -initial_length),
                "pushes": F.expr("pushes + coalesce(all_pushes, 0)"),
            }
        )

    length_before = F.col("balance") - F.col("low")
    head_item_no = F.col("pushes") - length_before + 1
    item_no = F.when(is_push, F.col("pushes")).when(
        is_pop & (length_before > 0), head_item_no
    )
    length = F.greatest(length_before + delta, F.lit(0))
    return materialize(
        trace.select(
            *commands.columns,
            "pushes",
            length.alias("length"),
            item_no.alias("item_no")
        )
    )


def pushed_items(trace: DataFrame) -> DataFrame:
    """Return entry_key, item_no, push_seq and payload for every enqueued item."""
    return trace.where(op_is("RPUSH")).selectExpr(
        "entry_key", "item_no", "seq AS push_seq", "payload"
    )


def queue_counters(trace: DataFrame) -> DataFrame:
    """Return each queue's final `all_pushes` and `queue_length`, which locate its tail and head."""
    return trace.groupBy("entry_key").agg(
        F.max("pushes").alias("all_pushes"),
        F.max_by("length", "seq").alias("queue_length"),
    )


def dispatches(trace: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Join each pop to its dequeued item, returning pop_seq, entry_key, push_seq, payload and `waiting_after`.

    `items` is required for a resumed trace, which lacks some of the `pushed_items`.
    """
    pops = trace.where(op_is("LPOP")).selectExpr(
        "entry_key", "item_no", "seq AS pop_seq", "length"
    )
    # Pops on an empty queue all have a null item_no, so they form a single hot join key.
    joined = lookup_join(
        pops, pushed_items(trace) if items is None else items, ["entry_key", "item_no"]
    )
    return joined.selectExpr(
        "pop_seq", "entry_key", "push_seq", "payload", "length AS waiting_after"
    )


def waiting_items(trace: DataFrame, start: int = 0, stop: int = -1) -> DataFrame:
    """Return the final `backlog` from index `start` to `stop` inclusive. Negative indexes count from the tail."""
    first, last = (
        F.lit(index) if index >= 0 else F.col("queue_length") + index
        for index in (start, stop)
    )
    return backlog(pushed_items(trace), queue_counters(trace)).where(
        F.col("queue_position").between(first, last)
    )


def backlog(items: DataFrame, counters: DataFrame) -> DataFrame:
    """Return entry_key, 0-based queue_position, push_seq, payload and queue_length for items still queued."""
    return (
        lookup_join(items, counters.where("queue_length > 0"), ["entry_key"], "inner")
        .withColumn(
            "queue_position", F.expr("item_no - (all_pushes - queue_length) - 1")
        )
        .where("queue_position >= 0")
        .select("entry_key", "queue_position", "push_seq", "payload", "queue_length")
    )


def queue_service_metrics(trace: DataFrame) -> DataFrame:
    """Return each queue's item counts by outcome, peak length and wait times for served items."""
    push_times = trace.where(op_is("RPUSH")).selectExpr(
        "entry_key", "item_no", "issued_at AS pushed_at"
    )
    wait_seconds = seconds_between("pushed_at", "issued_at")
    wait_stats = (
        trace.where(op_is("LPOP"))
        .join(push_times, ["entry_key", "item_no"])
        .groupBy("entry_key")
        .agg(
            (F.sum(wait_seconds).cast("double") / F.count("*")).alias(
                "mean_wait_seconds"
            ),
            F.max(wait_seconds).cast("double").alias("max_wait_seconds"),
        )
    )
    pushed = F.max("pushes")
    served = F.count_if(op_is("LPOP") & all_not_null("item_no"))
    waiting = F.max_by("length", "seq")
    totals = trace.groupBy("entry_key").agg(
        pushed.alias("pushed"),
        served.alias("served"),
        (pushed - served - waiting).alias("discarded"),
        waiting.alias("waiting"),
        F.count_if(op_is("LPOP") & ~all_not_null("item_no")).alias("empty_pops"),
        F.max("length").alias("peak_length"),
    )
    return totals.where("pushed + empty_pops > 0").join(wait_stats, "entry_key", "left")
