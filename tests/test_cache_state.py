"""Tests for reconstructing queues, values and hashes from a command log."""

import json
import random
from datetime import timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.awkward import generate_command_log
from tests.support.cache_model import START_TIME, make_command, simulate_queues
from tests.support.results import records, collect_sorted_tuples
from tests.support.tables import make_df
from tillworks.operators import queues
from tillworks.plans.cache import feeds, production, state
from tillworks.sources.destination import Destination

QUEUE_STEP_STRATEGY = st.tuples(
    st.sampled_from("aaab"), st.sampled_from(["RPUSH", "LPOP"] * 5 + ["DEL", "GET"])
)


def make_command_tables(spark, *commands):
    return {"kv_commands": make_df(spark, "kv_commands", commands)}


def assert_queues_match_model(spark, commands):
    trace = queues.trace_queues(make_df(spark, "kv_commands", commands), "payload")
    assert (
        collect_sorted_tuples(queues.dispatches(trace)),
        collect_sorted_tuples(queues.waiting_items(trace)),
    ) == simulate_queues(commands)


def test_queues_match_deque_model_on_long_log(either_spark):
    assert_queues_match_model(
        either_spark, generate_command_log(random.Random(5), 2000)
    )


@settings(max_examples=3, deadline=None, database=None)
@given(st.lists(QUEUE_STEP_STRATEGY, min_size=40, max_size=120))
def test_queues_match_deque_model_across_split_boundaries(splitting_spark, steps):
    commands = [
        make_command(seq, key, op, f"item {seq}") for seq, (key, op) in enumerate(steps)
    ]
    assert_queues_match_model(splitting_spark, commands + commands[::7])


@pytest.mark.parametrize(
    ("start", "stop", "expected"),
    [(1, 2, "cd"), (-2, -1, "de"), (-9, 0, "b"), (3, 1, "")],
)
def test_queue_pending_returns_requested_range(spark, start, stop, expected):
    pushes = [make_command(seq, "q", "RPUSH", item) for seq, item in enumerate("abcde")]
    pending_df = production.queue_pending(
        spark,
        make_command_tables(spark, *pushes, make_command(9, "q", "LPOP")),
        start,
        stop,
    )
    assert "".join(row[3] for row in collect_sorted_tuples(pending_df)) == expected


def test_value_expires_exactly_at_ttl(spark):
    tables = make_command_tables(
        spark,
        make_command(1, "due", "SET", "x", ttl=60),
        make_command(2, "nearly due", "SET", "x", second=0.5, ttl=60),
        make_command(3, "rewritten", "SET", "x", ttl=10),
        make_command(4, "rewritten", "SET", "y", second=30),
        make_command(5, "rewritten", "DEL", second=61),
        make_command(6, "never set", "DEL"),
    )
    assert collect_sorted_tuples(
        state.ttl_status(spark, tables, START_TIME + timedelta(seconds=60))
    ) == [
        ("due", "expired", -2, None),
        ("nearly due", "live", 0, "x"),
        ("rewritten", "permanent", -1, "y"),
    ]


def test_restored_snapshot_preserves_expiry_fields_and_queue_order(spark, output_dir):
    tables = make_command_tables(
        spark,
        make_command(1, "k", "HSET", "old", field="gone"),
        make_command(2, "k", "DEL"),
        make_command(3, "k", "SET", "v", ttl=60),
        make_command(4, "k", "HSET", None, field="f"),
        make_command(5, "k", "RPUSH", "first"),
        make_command(6, "k", "RPUSH", "second"),
    )
    state.kv_keyspace_restore(
        spark, make_command_tables(spark, make_command(1, "earlier", "SET")), output_dir
    )
    state.kv_keyspace_restore(spark, tables, output_dir)
    snapshot = Destination(spark, output_dir).current()
    assert collect_sorted_tuples(snapshot["plain_values"]) == [
        ("k", "v", 3, START_TIME + timedelta(seconds=60))
    ]
    assert collect_sorted_tuples(snapshot["record_fields"]) == [("k", "f", None, 4)]
    assert collect_sorted_tuples(snapshot["queue_items"]) == [
        ("k", 0, 5, "first", 2),
        ("k", 1, 6, "second", 2),
    ]


def test_malformed_orders_are_quarantined_with_raw_payload(spark, output_dir):
    # Synthetic message with truncated JSON.
    truncated_json = '{"product_code": "N0'
    tables = make_command_tables(
        spark,
        make_command(1, "q", "RPUSH", '{"product_code": "N1", "kg": 2}'),
        make_command(2, "q", "RPUSH", truncated_json),
    )
    assert collect_sorted_tuples(
        production.queue_order_demand(spark, tables, output_dir)
    ) == [("q", None, 1, None), ("q", "N1", 1, 2)]
    assert collect_sorted_tuples(
        Destination(spark, output_dir).current()["unreadable_orders"]
    ) == [(2, "q", truncated_json)]


def test_queue_feed_is_idempotent_and_messages_match_purchase_lines(
    spark, awkward_data, output_dir
):
    first_run_count = feeds.production_queue_feed(
        spark, awkward_data, output_dir
    ).count()
    orders = records(feeds.production_queue_feed(spark, awkward_data, output_dir))
    assert len(orders) == first_run_count
    for order in orders:
        expected_payload = {
            name: order[name] for name in ("purchase_id", "product_code", "kg")
        }
        assert json.loads(order["message"], parse_float=Decimal) == expected_payload
