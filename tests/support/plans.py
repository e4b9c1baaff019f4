"""Helpers for inspecting Spark physical plans and execution metrics."""

import contextlib
import io
import json
import re
from collections import Counter
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]


class ExecutionMetrics(NamedTuple):
    """Metrics for a Spark action. `scans` counts, per table, the Parquet scans that read at least one column."""

    rows_shuffled: int
    rows_written: int
    most_written_by_one_task: int
    scans: Counter
    rows_read: int
    most_read_by_one_task: int
    most_fetched_by_one_task: int
    most_rows_broadcast: int
    rows_fetched: int


def measure_execution(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> ExecutionMetrics:
    """Run the action with event logging to `log_dir` and return the metrics parsed from the log."""
    sc, jvm = spark._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()

    events = list(map(json.loads, (log_dir / "events").read_bytes().splitlines()))
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    plans = "\n".join(
        event["physicalPlanDescription"]
        for event in events
        if event["Event"].endswith("ExecutionStart")
    )
    records_written = [task["Output Metrics"]["Records Written"] for task in tasks]
    records_read = [task["Input Metrics"]["Records Read"] for task in tasks]
    return ExecutionMetrics(
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks),
        sum(records_written),
        max(records_written, default=0),
        Counter(re.findall(r"FileScan parquet \[\w.*?/(\w+)\.parquet\]", plans)),
        sum(records_read),
        max(records_read, default=0),
        max(
            (task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks),
            default=0,
        ),
        _max_broadcast_rows(events),
        sum(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks),
    )


def _max_broadcast_rows(events: list[dict]) -> int:
    nodes, accumulator_ids = [
        event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event
    ], set()
    while nodes:
        node = nodes.pop()
        nodes += node["children"]
        if node["nodeName"] == "BroadcastExchange":
            accumulator_ids |= {
                metric["accumulatorId"]
                for metric in node["metrics"]
                if metric["name"] == "number of output rows"
            }
    updates = (update for event in events for update in event.get("accumUpdates", []))
    return max(
        (
            value
            for accumulator_id, value in updates
            if accumulator_id in accumulator_ids
        ),
        default=0,
    )
