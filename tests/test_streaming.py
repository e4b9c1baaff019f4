"""Tests that streaming jobs match their batch equivalents regardless of micro-batch boundaries or interruptions."""

import random
import shutil
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support.awkward import generate_command_log
from tests.support.cache_model import START_TIME, make_command, simulate_queues
from tests.support.plans import measure_execution
from tests.support.results import records, collect_sorted_tuples
from tests.support.tables import make_df, write_tables
from tillworks.model.schemas import SCHEMAS
from tillworks.plans.marts.sales import incremental_monthly_revenue
from tillworks.runtime.session import overridden
from tillworks.sources.destination import Destination
from tillworks.sources.tables import open_tables
from tillworks.streaming import cache, replay, sales


class FileStreamSource:
    """A Parquet streaming source for one table, which tests append to one batch at a time."""

    def __init__(self, spark, base_dir, table):
        self.spark = spark
        self.table = table
        self.path = base_dir / f"{table}.parquet"
        self.path.mkdir()

    def add(self, rows):
        make_df(self.spark, self.table, rows).coalesce(1).write.mode("append").parquet(
            str(self.path)
        )
        return self.spark.readStream.schema(SCHEMAS[self.table]).parquet(str(self.path))


def collect_versions_per_batch(spark, base_dir, start_query, batches):
    source = FileStreamSource(spark, base_dir, "kv_commands")
    destination = Destination(spark, str(base_dir / "output"))
    versions = []
    for batch in batches:
        start_query(source.add(batch), destination).awaitTermination()
        versions.append(destination.current())
    return versions


STREAMS = [
    cache.stream_latest,
    cache.stream_hash_records,
    cache.stream_queue,
    cache.stream_expiry,
    sales.stream_purchase_intake,
    sales.stream_daily_revenue,
]


def test_queue_stream_rejects_out_of_order_command(spark, tmp_path, output_dir):
    log = [make_command(1, "queue", "RPUSH", "first"), make_command(3, "queue", "LPOP")]
    cache.stream_queue(
        spark, write_tables(tmp_path, {"kv_commands": log}), output_dir, batches=1
    )
    with pytest.raises(replay.OutOfOrder, match="seq 2"):
        cache.stream_queue(
            spark,
            write_tables(
                tmp_path, {"kv_commands": [*log, make_command(2, "queue", "DEL")]}
            ),
            output_dir,
        )


def test_restart_processes_previously_staged_and_new_rows(spark, tmp_path, output_dir):
    headers = FileStreamSource(spark, tmp_path, "purchases")
    headers.add([(1, 1, START_TIME, START_TIME)])
    FileStreamSource(spark, tmp_path, "purchase_lines").add(
        [(1, "A", "N1", 1, 10), (2, "A", "N1", 2, 10)]
    )
    tables = open_tables(spark, str(tmp_path))
    destination = Destination(spark, output_dir)
    replay.ReplaySource(tables, "purchases", destination, 1, "received_at").stage()
    headers.add([(2, 1, START_TIME, START_TIME)])
    assert collect_sorted_tuples(
        sales.stream_daily_revenue(spark, str(tmp_path), output_dir, 1)
    ) == [("A", START_TIME.date(), 2, 3, 30)]


def prime_stream_with_history(spark, base_dir, stream_name):
    """Run a stream over a large initial batch and return a callable that processes one more row."""
    history_ids = range(3000)
    destination = Destination(spark, str(base_dir / "output"))
    commands, headers, lines = (
        FileStreamSource(spark, base_dir, table)
        for table in ("kv_commands", "purchases", "purchase_lines")
    )
    static_data = write_tables(
        base_dir / "static", {"store_customers": [(n, "A") for n in history_ids]}
    )

    def start_query(row_ids):
        purchases = [(n, n - 1, START_TIME - timedelta(days=n % 700)) for n in row_ids]
        if stream_name == "queues":
            log = [
                make_command(
                    n,
                    f"queue:{n % 2 * n}",
                    "RPUSH" if n in history_ids else "LPOP",
                    "item",
                )
                for n in row_ids
            ]
            return cache.follow_queues(commands.add(log), destination)
        if stream_name == "lapses":
            log = [
                make_command(n, f"key:{n % 3000}", "SET", second=n % 3000, ttl=1000)
                for n in row_ids
            ]
            return cache.follow_deadlines(commands.add(log), destination)
        if stream_name == "intake":
            return sales.start_purchase_validation_stream(
                headers.add(purchases), static_data, destination
            )
        return sales.start_daily_revenue_stream(
            headers.add(purchases),
            lines.add([(n, "A", "N1", 1, 1) for n in row_ids]),
            destination,
        )

    start_query(history_ids).awaitTermination()
    return lambda: start_query([len(history_ids)]).awaitTermination()


@pytest.mark.parametrize("name", ["queues", "lapses", "intake", "revenue"])
def test_single_row_batch_does_not_shuffle_or_rewrite_history(spark, tmp_path, name):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        metrics = measure_execution(
            spark, tmp_path, prime_stream_with_history(spark, tmp_path, name)
        )
    assert 0 < metrics.rows_written < 20 and metrics.rows_shuffled < 50


def test_late_write_does_not_overwrite_newer_value_or_tombstone(spark, tmp_path):
    newer = [make_command(5, "kept", "SET", "new"), make_command(6, "gone", "DEL")]
    older = [
        make_command(1, "kept", "SET", "old"),
        make_command(2, "gone", "SET", "old"),
        *newer,
    ]
    *_, latest = collect_versions_per_batch(
        spark, tmp_path, cache.follow_values, [newer, older]
    )
    assert collect_sorted_tuples(latest[cache.VALUES]) == [
        ("gone", 6, True, None),
        ("kept", 5, False, "new"),
    ]


def test_delete_applies_to_late_arriving_older_fields(spark, tmp_path):
    first_batch = [
        make_command(7, "k", "HSET", "newer", field="a"),
        make_command(5, "k", "DEL"),
    ]
    late_batch = [
        make_command(1, "k", "HSET", "older", field="a"),
        make_command(2, "k", "HSET", "older", field="b"),
    ]
    *_, latest = collect_versions_per_batch(
        spark, tmp_path, cache.follow_records, [first_batch, late_batch]
    )
    assert collect_sorted_tuples(cache.read_stored_fields(latest)) == [
        ("k", "a", "newer", 7)
    ]


def test_redelivered_commands_are_deduplicated_across_batches(spark, tmp_path):
    log = generate_command_log(random.Random(11), 300)
    *_, latest = collect_versions_per_batch(
        spark, tmp_path, cache.follow_queues, [log[:200], [], log[150:]]
    )
    assert (
        collect_sorted_tuples(latest[cache.DISPATCHES]),
        collect_sorted_tuples(cache.read_backlog(latest)),
    ) == simulate_queues(log)


def test_expiration_is_emitted_at_event_time_deadline_and_retracted_by_backdated_write(
    spark, tmp_path
):
    batches = [
        [
            make_command(seq, key, "SET", "x", ttl=60)
            for seq, key in enumerate(["renewed", "untouched", "too late"])
        ],
        [
            make_command(3, "other", "GET", second=60),
            make_command(4, "too late", "DEL", second=60),
        ],
        [
            make_command(5, "renewed", "SET", "y", second=59),
            make_command(6, "too late", "DEL", second=59),
        ],
    ]
    versions = collect_versions_per_batch(
        spark, tmp_path, cache.follow_deadlines, batches
    )
    expired_keys = [
        [row[1] for row in collect_sorted_tuples(cache.read_expirations(version))]
        for version in versions
    ]
    assert expired_keys == [
        [],
        ["renewed", "untouched", "too late"],
        ["untouched", "too late"],
    ]
    assert collect_sorted_tuples(cache.read_expirations(versions[-1]))[0] == (
        1,
        "untouched",
        "x",
        START_TIME + timedelta(seconds=60),
    )


def test_purchase_line_is_counted_once_regardless_of_header_arrival_order(
    spark, tmp_path, output_dir
):
    headers = FileStreamSource(spark, tmp_path, "purchases")
    lines = FileStreamSource(spark, tmp_path, "purchase_lines")
    destination = Destination(spark, output_dir)
    header_1, header_2 = ((n, 1, datetime(2026, 1, 5, 23, 59)) for n in (1, 2))
    line_1 = (1, "A", None, 1, 10)
    line_2 = (2, "A", "N1", 2, 10)
    totals = []
    for new_headers, new_lines in [
        ([header_1], [line_2]),
        ([header_2], [line_1]),
        ([header_1], [line_1]),
    ]:
        sales.start_daily_revenue_stream(
            headers.add(new_headers), lines.add(new_lines), destination
        ).awaitTermination()
        totals.append(collect_sorted_tuples(destination.current()[sales.DAILY_REVENUE]))
    expected = [("A", date(2026, 1, 5), 2, 3, 30)]
    assert totals == [[], expected, expected]


def test_running_query_processes_new_files_and_preserves_session_conf(
    spark, tmp_path, output_dir
):
    source = FileStreamSource(spark, tmp_path, "kv_commands")
    destination = Destination(spark, output_dir)
    original_conf = spark.conf.getAll
    query = cache.follow_values(
        source.add([make_command(1, "k", "SET", "a")]),
        destination,
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        source.add([make_command(2, "k", "SET", "b")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(destination.current()[cache.VALUES]) == [
        ("k", 2, False, "b")
    ]
    assert spark.conf.getAll == original_conf
