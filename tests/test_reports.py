"""Tests for reports and data profiling, using inputs small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support.plans import get_final_plan
from tests.support.results import (
    assert_same_rows,
    records,
    query_duckdb,
    collect_sorted_tuples,
)
from tests.support.tables import make_df, write_tables
from tillworks.jobs import equivalent_sql
from tillworks.operators import profiling
from tillworks.operators.ranking import top_and_bottom
from tillworks.plans.documents.finds import find_customers_nested
from tillworks.plans.questions.products import sorted_price_list
from tillworks.plans.questions.sales import purchases_in_period
from tillworks.plans.reports import sales
from tillworks.plans.reports.runs import ANALYSIS_REPORTS, analysis_report_run
from tillworks.runtime.session import overridden
from tillworks.sources.destination import Destination


def test_revenue_growth_handles_gaps_zero_revenue_and_midnight_cutoff(spark, tmp_path):
    times_and_kilos = [
        (datetime(2025, 5, 1), 0),
        (datetime(2025, 6, 15), 8),
        (datetime(2026, 6, 1), 9),
        (datetime(2026, 6, 1, 0, 0, 1), 500),
    ]
    tables = {
        "streets": [(1, "Via", 1, "Belmora")],
        "addresses": [(1, 1, 1)],
        "stores": [("A", 1, "a@x.example", None, date(2020, 1, 1))],
        "store_customers": [(1, "A", 2, "Ana", "Eli")],
        "purchases": [(n, 1, time, time) for n, (time, _) in enumerate(times_and_kilos)]
        * 2,
        "purchase_lines": [
            (n, "A", "N1", kilos, 10) for n, (_, kilos) in enumerate(times_and_kilos)
        ]
        * 2,
    }
    assert collect_sorted_tuples(
        sales.monthly_revenue_growth(spark, write_tables(tmp_path, tables))
    ) == [
        ("A", "2025-06", 80, 0, 80, None),
        ("A", "2026-06", 90, 80, 10, Decimal("12.50")),
    ]


def test_top_and_bottom_ranks_ties_equally_and_allows_overlap(either_spark):
    df = make_df(
        either_spark,
        "store string, kg int",
        [("A", kg) for kg in (9, 9, 7, 5, 3, 0)] + [("B", 1)],
    )
    assert collect_sorted_tuples(top_and_bottom(df, ["store"], "kg", 2)) == [
        ("A", 0, None, 1),
        ("A", 3, None, 2),
        ("A", 7, 2, None),
        ("A", 9, 1, None),
        ("A", 9, 1, None),
        ("B", 1, 1, 1),
    ]


def test_widest_reach_counts_listings_or_distinct_stores(spark):
    products = [
        ("A", "1", "Twice"),
        ("A", "2", "Twice"),
        ("A", "3", "Twice"),
        ("A", "4", "Wide"),
        ("B", "1", "Wide"),
    ]
    tables = {
        "products": make_df(spark, "products", products),
        "purchase_lines": make_df(
            spark, "purchase_lines", [(1, *product[:2]) for product in products]
        ),
    }
    assert collect_sorted_tuples(sales.widest_reach(spark, tables)) == [("Twice", 3, 1)]
    assert collect_sorted_tuples(sales.widest_reach(spark, tables, by_stores=True)) == [
        ("Wide", 2, 2)
    ]


def test_numeric_profile_handles_iqr_boundary_values_and_sparse_columns(spark):
    rows = [
        (1, -1, 5),
        (2, 2, None),
        (3, 3, None),
        (4, 4, None),
        (5, Decimal("7.01"), None),
        (6, None, None),
    ]
    df = make_df(
        spark, "id int, x decimal(10,2), single decimal(10,2), none decimal(10,2)", rows
    )
    summary = {
        row.column_name: row
        for row in profiling.numeric_summary(df, df.columns[1:]).collect()
    }

    x = summary["x"]
    single_value = summary["single"]
    all_null = summary["none"]
    assert (x.q1, x.q3, x.p05, x.outliers, x.negatives_pct) == (
        2,
        4,
        -0.4,
        1,
        Decimal("16.67"),
    )
    assert (single_value.p95, single_value.mean_value, single_value.std_dev) == (
        5,
        5,
        None,
    )
    assert (all_null.total_rows, all_null.p50, all_null.zeros, all_null.outliers) == (
        6,
        None,
        0,
        0,
    )
    assert collect_sorted_tuples(profiling.outliers(df, ["x", "none"], ["id"])) == [
        ("x", 5, Decimal("7.01"), "high", 7)
    ]


def test_remainder_bucket_is_omitted_when_empty_and_not_merged_with_same_named_value(
    spark,
):
    df = make_df(
        spark,
        "two string, three string",
        [("Rest", "Rest"), ("Rest", "b"), (None, None)],
    )
    assert collect_sorted_tuples(
        profiling.most_frequent_values(df, df.columns, 2, "Rest").drop("share_pct")
    ) == [
        ("three", 1, "Rest", 1),
        ("three", 2, "b", 1),
        ("three", 3, "Rest", 1),
        ("two", 1, "Rest", 2),
        ("two", 2, None, 1),
    ]


def test_price_list_order_matches_reference_sql(spark, awkward_data):
    expected = query_duckdb(awkward_data, equivalent_sql(sorted_price_list))
    assert records(sorted_price_list(spark, awkward_data)) == expected


def test_analysis_run_overwrites_previous_reports(spark, tiny_data, output_dir):
    destination = Destination(spark, output_dir)
    destination.replace({"profile_numeric": spark.range(99)})
    counts = dict(analysis_report_run(spark, tiny_data, output_dir).collect())
    for report in ANALYSIS_REPORTS:
        expected = query_duckdb(tiny_data, equivalent_sql(report))
        assert_same_rows(records(destination.current()[report.__name__]), expected)
        assert counts[report.__name__] == len(expected)


def test_scan_uses_predicate_pushdown_and_nested_schema_pruning(spark, tiny_data):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(purchased_at," in get_final_plan(
            purchases_in_period(spark, tiny_data)
        )
        nested_plan = get_final_plan(find_customers_nested(spark, tiny_data))
    assert "EqualTo(address.district_name," in nested_plan
    assert "address:struct<district_name:string>" in nested_plan


def test_completeness_profile_scans_table_once(spark, tiny_data):
    lines_df = spark.read.parquet(f"{tiny_data}/purchase_lines.parquet").withColumn(
        "extra", F.lit(1)
    )
    assert (
        get_final_plan(profiling.completeness(lines_df, lines_df.columns)).count(
            "FileScan"
        )
        == 1
    )
