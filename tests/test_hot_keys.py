"""Tests that skew-aware operators match their plain equivalents and distribute hot keys across tasks."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.plans import get_final_plan, measure_execution
from tests.support.results import collect_sorted_tuples
from tests.support.tables import make_df
from tillworks.operators import colocation, reduction
from tillworks.operators.colocation import Colocated, find_hot_keys
from tillworks.operators.joins import lookup_join
from tillworks.operators.ordered import (
    OrderedGroups,
    running_max,
    running_min,
    running_sum,
)
from tillworks.operators.salting import salted_join
from tillworks.runtime.session import HOT_KEY_ROWS_SETTING

SCHEMA = "key string, step bigint, value bigint"


@pytest.fixture(scope="module")
def events():
    rng = random.Random(3)
    keys = ["hot"] * 40 + [None] * 20 + [""] * 10 + [f"k{n}" for n in range(50)]
    return [
        (rng.choice(keys), step, rng.randint(-9, 9))
        for step in rng.sample(range(-999, 999), 300)
    ]


@pytest.fixture(scope="module")
def cluster_like(spark):
    """Return a session configured so that a few thousand rows trigger cluster-scale execution plans."""
    session = spark.newSession()
    for name, value in {
        HOT_KEY_ROWS_SETTING: "500",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }.items():
        session.conf.set(name, value)
    return session


def make_skewed_df(spark):
    return spark.range(0, 30_000, 1, 10).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS step"
    )


def max_partition_share(df):
    # Collect full rows to prevent column pruning.
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_lag_and_lead_match_reference(either_spark, events, keys):
    df = make_df(either_spark, SCHEMA, events + events[::5] + events[:1] * 40)
    aggregates = {
        "total": running_sum("value"),
        "low": running_min("value"),
        "high": running_max("value"),
    }
    groups = OrderedGroups.of(df, keys, ["step"]).distinct().running(**aggregates)
    result_df = (
        groups.with_previous("before", ["step"]).with_next("after", ["step"]).rows()
    )

    expected = []
    for key in {row[0] for row in events} if keys else [None]:
        steps, amounts = zip(
            *sorted(row[1:] for row in events if not keys or row[0] == key)
        )
        running_values = (
            accumulate(amounts),
            accumulate(amounts, min),
            accumulate(amounts, max),
        )
        expected += zip(steps, *running_values, [None, *steps], [*steps[1:], None])
    columns = ["step", *aggregates, "before.step AS before", "after.step AS after"]
    assert collect_sorted_tuples(result_df.selectExpr(*columns)) == sorted(expected)


def test_truncated_or_null_range_boundaries_preserve_row_numbers(splitting_spark):
    # Range boundaries are serialized as JSON, which truncates timestamps to milliseconds.
    times = [None] * 20 + [
        datetime(2026, 1, 1) + timedelta(microseconds=70 * n) for n in range(80)
    ]
    df = make_df(
        splitting_spark,
        "time timestamp_ntz, n int",
        [(time, n) for n, time in enumerate(times, 1)],
    )
    numbered_df = OrderedGroups.of(df, [], ["time", "n"]).numbered("place").rows()
    assert collect_sorted_tuples(numbered_df.select("n", "place")) == [
        (n, n) for n in range(1, 101)
    ]


def test_ordered_groups_distribute_hot_key_across_partitions(cluster_like):
    df = make_skewed_df(cluster_like)
    assert (
        max_partition_share(
            OrderedGroups.of(df, ["key"], ["step"]).numbered("place").rows()
        )
        < 0.12
    )


def test_lookup_join_with_aggregated_table_distributes_hot_key(cluster_like):
    df = make_skewed_df(cluster_like)
    counts_df = df.groupBy("key").count()
    assert max_partition_share(df.join(counts_df, "key", "left")) > 0.33
    assert max_partition_share(lookup_join(df, counts_df, ["key"])) < 0.12


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_does_not_match_null_keys(spark, how):
    df = make_df(spark, "a int, b int", [(1, 1), (1, None), (None, None), (2, 2)])
    lookup_df = make_df(
        spark,
        "a int, b int, found string",
        [(1, 1, "x"), (1, None, "y"), (None, None, "z")],
    )
    assert collect_sorted_tuples(
        lookup_join(df, lookup_df, ["a", "b"], how)
    ) == collect_sorted_tuples(df.join(lookup_df, ["a", "b"], how))


def test_colocated_operations_match_reference(either_spark, events):
    df = make_df(either_spark, SCHEMA, events * 2).drop("step")
    lookup_df = make_df(
        either_spark,
        "key string, label string",
        [("hot", "h"), ("k1", "one"), (None, "none")],
    )
    colocated = (
        Colocated.by(df, ["key"])
        .distinct()
        .with_totals(size=F.count("*"))
        .join(lookup_df, "left")
    )
    result_df = colocated.aggregate(
        F.sum("value").alias("total"), also_by=["size", "label"]
    ).rows()

    distinct_rows = {(key, value) for key, _, value in events}
    group_sizes = Counter(key for key, _ in distinct_rows)
    labels = {"hot": "h", "k1": "one"}
    assert set(collect_sorted_tuples(result_df)) == {
        (
            key,
            None if key is None else size,
            labels.get(key),
            sum(v for k, v in distinct_rows if k == key),
        )
        for key, size in group_sizes.items()
    }


def test_colocated_operations_share_one_shuffle_and_distribute_hot_key(cluster_like):
    lookup_df = cluster_like.range(30_000).selectExpr("id AS key", "id * 2 AS double")
    colocated = (
        Colocated.by(make_skewed_df(cluster_like), ["key"]).distinct().join(lookup_df)
    )
    assert max_partition_share(colocated.rows()) < 0.12
    assert (
        get_final_plan(colocated.aggregate(F.max("step")).usual).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, reduction.MAX_BROADCAST_BYTES])
def test_colocated_join_supports_many_to_many_matches(
    splitting_spark, events, monkeypatch, how, broadcast_bytes
):
    monkeypatch.setattr(reduction, "MAX_BROADCAST_BYTES", broadcast_bytes)
    left_df = make_df(splitting_spark, SCHEMA, events)
    labels = [(key, n) for key in ("hot", "k1", None) for n in range(30)]
    right_df = make_df(splitting_spark, "key string, label int", labels)
    assert collect_sorted_tuples(
        Colocated.by(left_df, ["key"]).join(right_df, how).rows()
    ) == collect_sorted_tuples(left_df.join(right_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "right", "full", "semi", "anti"])
def test_salted_join_matches_plain_join(either_spark, events, how):
    left_df = make_df(
        either_spark, SCHEMA, events + [("copies", 1, 1)] * 30
    ).withColumn("also", F.lit(1))
    keys = (
        ["hot"] * 25
        + ["copies"] * 9
        + ["k1"] * 40
        + ["only here"] * 20
        + [None] * 20
        + ["k2", "k3", "rare"]
    )
    right_df = make_df(
        either_spark,
        "key string, also int, label int",
        [(key, 1, n % 4) for n, key in enumerate(keys)],
    )
    left_with_map_df = left_df.withColumn("tags", F.create_map(F.lit(1), "step"))
    joined_df = salted_join(left_with_map_df, right_df, ["key", "also"], how).drop(
        "tags"
    )
    assert joined_df.columns[:4] == left_df.columns
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, ["key", "also"], how).select(*joined_df.columns)
    )


def test_salted_join_balances_tasks_when_both_sides_are_skewed(cluster_like, tmp_path):
    ids_df = cluster_like.range(0, 3000, 1, 6)
    left_df, right_df = (
        ids_df.selectExpr("if(id % 3 = 0, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )

    def measure_join(name, join_fn):
        (folder := tmp_path / name).mkdir()
        return measure_execution(
            cluster_like,
            folder,
            lambda: join_fn(left_df, right_df, ["key"]).write.parquet(
                str(folder / "pairs")
            ),
        )

    plain_metrics = measure_join("plain", DataFrame.join)
    salted_metrics = measure_join("salted", salted_join)
    assert (
        plain_metrics.rows_written
        == 1000 * 1000 + 2000
        == salted_metrics.rows_written - 1
    )
    assert plain_metrics.most_written_by_one_task > 0.9 * plain_metrics.rows_written
    assert salted_metrics.most_written_by_one_task < 0.07 * salted_metrics.rows_written
    # Replicating one entire side across the same number of salt buckets would shuffle 320,000 rows.
    assert salted_metrics.rows_shuffled < 50_000


def test_salted_outer_join_distributes_null_keys(cluster_like):
    df = make_skewed_df(cluster_like).withColumn("key", F.expr("nullif(key, 0)"))
    assert (
        max_partition_share(
            salted_join(df, df.withColumnRenamed("step", "other"), ["key"], "full")
        )
        < 0.05
    )


def test_colocated_join_matches_hot_key_of_narrower_type(cluster_like):
    lookup_df = cluster_like.range(2).selectExpr("int(id) AS key")
    assert (
        Colocated.by(make_skewed_df(cluster_like), ["key"])
        .join(lookup_df)
        .rows()
        .count()
        == 10_001
    )


def test_find_hot_keys_keeps_only_most_frequent_keys(
    splitting_spark, events, monkeypatch
):
    monkeypatch.setattr(colocation, "MAX_HOT_KEYS", 2)
    df = make_df(splitting_spark, SCHEMA, events)
    assert collect_sorted_tuples(
        df.where(find_hot_keys(df, ["key"])).select("key").distinct()
    ) == [(None,), ("hot",)]
