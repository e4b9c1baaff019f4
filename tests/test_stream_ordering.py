"""Tests that out-of-order commands give the batch result or fail, and that expiry cost does not grow with history."""

import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.awkward import generate_command_log
from tests.support.cache_model import make_command, simulate_queues
from tests.support.plans import measure_execution
from tests.support.results import records, collect_sorted_tuples
from tests.support.tables import make_df
from tests.test_streaming import FileStreamSource, collect_versions_per_batch
from tillworks.model.schemas import SCHEMAS
from tillworks.sources import destination as publishing
from tillworks.sources.destination import Destination, PendingSnapshot
from tillworks.streaming import cache, ordering
from tillworks.streaming.ordering import ReorderPolicy


def brute_force_verdicts(batches, hold_batches):
    """Compute each command's expected verdict (late or released) by scanning the earlier batches."""
    first_seen_batch = {}
    for batch_no, batch in enumerate(batches):
        first_seen_batch = dict.fromkeys(batch, batch_no) | first_seen_batch
    delivery_counts = Counter(row for batch in batches for row in batch)
    positions = Counter()
    verdicts = []
    for row in sorted(first_seen_batch, key=lambda row: row[0]):
        seq, _, key, *_ = row
        is_late = any(
            other[0] > seq
            for batch in batches[: max(first_seen_batch[row] - hold_batches, 0)]
            for other in batch
        )
        positions[key] += not is_late
        verdict, position = ("late", None) if is_late else ("released", positions[key])
        verdicts.append((seq, key, verdict, delivery_counts[row] - 1, position))
    return verdicts


def make_out_of_order_batches(seed, delays):
    rng = random.Random(seed)
    batches = [[] for _ in range(3 + max(delays))]
    log = generate_command_log(rng, 240)
    for index, row in enumerate(log):
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            batches[3 * index // len(log) + rng.choice(delays)].append(row)
    return log, batches


@pytest.mark.parametrize("hold_batches", [0, 2])
def test_verdicts_match_reference_model_across_restarts(
    spark, output_dir, monkeypatch, hold_batches
):
    _, batches = make_out_of_order_batches(hold_batches, [0, 0, 0, 0, 1, 2])
    batches.insert(1, [])
    arrivals = [
        (*row, batch_no) for batch_no, batch in enumerate(batches) for row in batch
    ]
    data = {
        "kv_commands": make_df(
            spark, SCHEMAS["kv_commands"] + ", arrival_batch int", arrivals
        )
    }
    original_publish = PendingSnapshot.publish
    failure_points = iter([None, None, "before", None, "after"])

    def publish_with_failures(snapshot):
        version = (
            None
            if (failure_point := next(failure_points, None)) == "before"
            else original_publish(snapshot)
        )
        if failure_point:
            raise RuntimeError("stopped")
        return version

    monkeypatch.setattr(PendingSnapshot, "publish", publish_with_failures)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped"):
            ordering.stream_command_ordering(
                spark, data, output_dir, hold_batches=hold_batches
            )
    actual = collect_sorted_tuples(
        ordering.stream_command_ordering(
            spark, data, output_dir, hold_batches=hold_batches
        )
    )
    assert actual == brute_force_verdicts(batches, hold_batches)
    assert len(actual) + sum(row[3] for row in actual) == len(arrivals)
    late_count = Destination(spark, output_dir).current().notes[ordering.LATE_COUNT]
    assert late_count == sum(row[2] == "late" for row in actual) > 0


def test_ordered_log_is_append_only_and_stores_complete_commands(spark, tmp_path):
    log, batches = make_out_of_order_batches(5, [0, 0, 1])
    versions = collect_versions_per_batch(
        spark, tmp_path, ordering.follow_order, batches
    )
    logs = [
        collect_sorted_tuples(version[ordering.ORDERED_COMMANDS])
        for version in [*versions, ordering.flush_ordering(versions[0].home)]
    ]
    assert (
        logs[0] == []
        and logs[1]
        and all(
            later[: len(earlier)] == earlier for earlier, later in zip(logs, logs[1:])
        )
    )
    assert logs[-1] == sorted(set(log), key=lambda row: row[0])


def test_out_of_order_files_fail_queue_stream_unless_late_commands_are_quarantined(
    spark, tmp_path, output_dir
):
    source = FileStreamSource(spark, tmp_path, "kv_commands")
    destination = Destination(spark, output_dir)
    older = [make_command(1, "queue", "RPUSH", "order")]
    newer = [make_command(2, "queue", "LPOP")]
    cache.follow_queues(source.add(newer), destination).awaitTermination()
    commands_df = source.add(older + newer)
    with pytest.raises(
        StreamingQueryException, match="OutOfOrder: 1 commands, from seq 1"
    ):
        cache.follow_queues(commands_df, destination).awaitTermination()
    cache.follow_queues(
        commands_df, destination, reordering=ReorderPolicy(set_late_aside=True)
    ).awaitTermination()
    assert collect_sorted_tuples(destination.current()[ordering.LATE_COMMANDS]) == older
    assert (
        collect_sorted_tuples(destination.current()[cache.DISPATCHES])
        == simulate_queues(newer)[0]
    )


def test_backdated_command_retracts_expiration_only_if_it_is_the_next_write(
    spark, tmp_path
):
    first_writes = [(1, "settled", 60), (2, "open", 60), (3, "long", 9000)]
    batches = [
        [make_command(seq, key, "SET", ttl=ttl) for seq, key, ttl in first_writes],
        [make_command(4, "other", "GET", second=5000)],
        [
            make_command(5, "settled", "DEL", second=6000),
            make_command(6, "long", "DEL", second=6000),
        ],
        [make_command(7, "other", "GET", second=8000)],
        [make_command(8, "other", "SET", second=9500)],
        [
            make_command(9, "settled", "DEL", second=1),
            make_command(10, "open", "DEL", second=1),
        ],
    ]
    *_, previous, latest = collect_versions_per_batch(
        spark, tmp_path, cache.follow_deadlines, batches
    )
    expired_keys = [
        [row[1] for row in collect_sorted_tuples(cache.read_expirations(version))]
        for version in (previous, latest)
    ]
    assert expired_keys == [["settled", "open"], ["settled"]]


def test_rows_read_per_expiry_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(publishing, "FOLDERS_PER_MERGE", 2)
    session = spark.newSession()
    session.conf.set("parquet.page.row.count.limit", "100")

    def measure_rows_read(history_size):
        (run_dir := tmp_path / str(history_size)).mkdir()
        source = FileStreamSource(session, run_dir, "kv_commands")
        destination = Destination(session, str(run_dir / "output"))

        def process_batch(seqs):
            log = [
                make_command(
                    n, f"key:{n * 7919 % 100_003}", "SET", "x", second=n, ttl=300
                )
                for n in seqs
            ]
            cache.follow_deadlines(source.add(log), destination).awaitTermination()

        process_batch(range(history_size // 2))
        process_batch(range(history_size // 2, history_size))
        metrics = measure_execution(
            session,
            run_dir,
            lambda: process_batch(range(history_size, history_size + 100)),
        )
        assert (
            cache.read_expirations(destination.current()).count()
            == history_size + 100 - 300
        )
        return metrics.rows_read

    assert measure_rows_read(50_000) < 1.2 * measure_rows_read(5000) < 5000
