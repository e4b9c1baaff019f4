"""Tests that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support.results import records, query_duckdb
from tillworks.operators import sketches
from tillworks.plans.insights.customers import approx_active_buyers
from tillworks.plans.profiles import approximate
from tillworks.sources.tables import open_table

EXACT_BUYERS_SQL = """
    SELECT store_id, strftime(purchased_at, '%Y-%m') AS sale_month,
           count(DISTINCT purchase_id) AS purchases, count(DISTINCT customer_id) AS buyers
    FROM purchases JOIN store_customers USING (customer_id)
    WHERE purchased_at IS NOT NULL
    GROUP BY CUBE (store_id, sale_month)
    HAVING purchases > 0
"""
GRAIN_BY_PRESENCE = {
    (1, 1): "store_month",
    (1, 0): "store",
    (0, 1): "month",
    (0, 0): "chain",
}


@pytest.fixture(scope="module", params=["sample_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def uneven(spark, data, monkeypatch):
    """Range-partition purchase lines so that sketch merge groups differ in size and value range."""
    monkeypatch.setattr(sketches, "PARTITIONS_PER_MERGE", 3)
    return {
        "purchase_lines": open_table(spark, data, "purchase_lines").repartitionByRange(
            7, "quantity_kg"
        )
    }


@pytest.fixture(scope="module")
def lines(data):
    return query_duckdb(data, "FROM purchase_lines")


def filled(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def test_distinct_values(spark, uneven, lines):
    estimates = approximate.approx_profile_distinct(spark, uneven).collect()
    assert len(estimates) == 5
    for column, non_null_count, estimate in estimates:
        values = filled(lines, column)
        assert non_null_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.03)


def test_percentiles(spark, uneven, lines):
    estimates = approximate.approx_profile_percentiles(spark, uneven).collect()
    assert len(estimates) == 10
    for column, percentile, count, estimate in estimates:
        values = sorted(filled(lines, column))
        assert count == len(values)
        assert estimate in (values or [None])
        if values:
            rank_tolerance = 0.001 * count + 1
            assert (
                bisect_left(values, estimate) + 1 - rank_tolerance
                <= count * percentile / 100
            )
            assert (
                bisect_right(values, estimate) + rank_tolerance
                >= count * percentile / 100
            )


def test_frequent_values(spark, uneven, lines):
    exact_counts = Counter(
        (column, str(v))
        for column in approximate.CATEGORICAL_COLUMNS
        for v in filled(lines, column)
    )
    estimates = {
        (row[0], row[1]): row[2]
        for row in approximate.approx_frequent_values(spark, uneven).collect()
    }
    assert estimates.keys() >= {
        value for value, count in exact_counts.items() if count >= 0.01 * len(lines)
    }
    for value, estimate in estimates.items():
        assert exact_counts[value] >= 0.005 * len(lines)
        assert abs(estimate - exact_counts[value]) <= 0.0025 * len(lines)


def test_active_buyers(spark, data):
    expected_by_group = {
        (row["store_id"], row["sale_month"]): row
        for row in query_duckdb(data, EXACT_BUYERS_SQL)
    }
    for row in records(approx_active_buyers(spark, data)):
        group_key = row["store_id"], row["sale_month"]
        expected = expected_by_group.pop(group_key)
        assert (
            row["grain"]
            == GRAIN_BY_PRESENCE[tuple(part is not None for part in group_key)]
        )
        assert row["purchase_count"] == expected["purchases"]
        assert row["buyers_estimate"] == pytest.approx(
            expected["buyers"], rel=0.03, abs=1
        )
    assert not expected_by_group
