"""Tests for partitioning, bucketing and incremental updates of data mart tables."""

import re
from collections import Counter
from datetime import datetime

import pytest

from tests.support.plans import get_final_plan
from tests.support.results import (
    assert_same_rows,
    records,
    query_duckdb,
    collect_sorted_tuples,
)
from tests.support.tables import make_df
from tillworks.jobs import equivalent_sql
from tillworks.plans.insights.customers import purchase_frequency
from tillworks.plans.marts import customer_layout, sales
from tillworks.runtime.session import overridden
from tillworks.sources.destination import Destination
from tillworks.sources.tables import open_tables


def test_month_filter_prunes_sales_fact_partitions(spark, tiny_data, output_dir):
    sales.sales_fact_build(spark, tiny_data, output_dir)
    july_df = (
        Destination(spark, output_dir)
        .current()[sales.SALES_FACT]
        .where("sale_month = '2025-07'")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*= 2025-07", get_final_plan(july_df))
    assert july_df.count()


def test_revenue_merge_adds_late_purchase_to_its_month_and_skips_replayed_batches(
    spark, output_dir
):
    destination = Destination(spark, output_dir)
    january = datetime(2026, 1, 5)
    february = datetime(2026, 2, 5)
    lines_df = make_df(
        spark,
        "purchase_lines",
        [(n, "A", code, 1, 10) for n in (1, 2, 3) for code in "xy"],
    )
    first_batch_df = make_df(spark, "purchases", [(1, 1, january), (2, 1, february)])
    second_batch_df = make_df(spark, "purchases", [(3, 1, january)])
    for batch_no, purchases_df in [
        (1, first_batch_df),
        (2, second_batch_df),
        (1, first_batch_df),
        (2, second_batch_df),
    ]:
        sales.merge_revenue_batch(
            destination, batch_no, purchases_df, lines_df, f"delivery {batch_no}"
        )

    snapshot = destination.current()
    assert collect_sorted_tuples(snapshot[sales.MONTHLY_REVENUE]) == [
        ("A", "2026-01", 40, 2, 2),
        ("A", "2026-02", 20, 1, 1),
    ]
    assert [
        spark.read.parquet(path).count()
        for path in snapshot.paths(sales.MONTHLY_REVENUE)
    ] == [2, 1]


@pytest.fixture(scope="module")
def layout(spark, awkward_data, tmp_path_factory):
    layout_dir = str(tmp_path_factory.mktemp("layout"))
    customer_layout.customer_key_layout(spark, awkward_data, layout_dir, buckets=20)
    return Destination(spark, layout_dir).current()


def test_skewed_customer_keys_are_detected_and_fully_aggregated(layout, awkward_data):
    purchase_counts = Counter(
        row["customer_id"] for row in query_duckdb(awkward_data, "FROM purchases")
    )
    skewed_keys = {
        key
        for key, count in purchase_counts.items()
        if count >= purchase_counts.total() / 20
    } - {None}
    assert (
        skewed_keys and set(layout.notes[customer_layout.HEAVY_BUYERS]) == skewed_keys
    )
    expected = query_duckdb(
        awkward_data, equivalent_sql(customer_layout.customer_key_layout)
    )
    assert_same_rows(
        records(customer_layout.summarize_store_activity(layout)), expected
    )


def test_bucketed_join_avoids_shuffle_after_catalog_entries_are_dropped(spark, layout):
    for table in layout.stored.values():
        spark.sql(f"DROP TABLE {table.layout['catalog_name']}")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = layout["purchases"].join(layout["store_customers"], "customer_id")
        assert "Exchange" not in get_final_plan(joined_df)
        expected_df = layout.as_files("purchases").join(
            layout.as_files("store_customers"), "customer_id"
        )
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(expected_df)


def test_reports_on_bucketed_tables_do_not_shuffle_by_customer(
    spark, tiny_data, output_dir
):
    customer_layout.customer_key_layout(spark, tiny_data, output_dir)
    unbucketed = open_tables(spark, tiny_data)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for tables, expect_shuffle in [
            (unbucketed, True),
            ({**unbucketed, **open_tables(spark, output_dir)}, False),
        ]:
            plan = get_final_plan(purchase_frequency(spark, tables))
            assert ("hashpartitioning(customer_id" in plan) == expect_shuffle
