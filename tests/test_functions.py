"""Tests for column expressions."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from math import floor, sqrt

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.awkward import MALFORMED_MESSAGES, EDGE_CASE_MESSAGES
from tests.support.tables import make_df
from tillworks.functions import text, times
from tillworks.functions.draws import RowRandom
from tillworks.functions.numbers import percent
from tillworks.plans.cache.production import decode_orders

AMOUNT_STRATEGY = st.decimals(-(10**15), 10**15, places=5)


def values(df, expression):
    return [row[0] for row in df.select(expression).collect()]


@settings(max_examples=6, deadline=None, database=None)
@given(st.lists(st.tuples(AMOUNT_STRATEGY, AMOUNT_STRATEGY), min_size=30, max_size=60))
@example(
    [
        (Decimal(a), Decimal(b))
        for a, b in [(123449999996, 10**12), (1, 800), (-1, 800), (1, -800), (5, 0)]
    ]
)
def test_percent_rounds_half_away_from_zero_without_double_rounding(spark, pairs):
    def compute_expected_percent(numerator, denominator):
        percentage = 100 * Fraction(numerator) / Fraction(denominator)
        return Fraction(
            floor(abs(percentage) * 100 + Fraction(1, 2)),
            100 if percentage > 0 else -100,
        )

    df = make_df(spark, "part decimal(38,5), whole decimal(38,5)", pairs)
    assert values(df, percent("part", "whole")) == [
        compute_expected_percent(*pair) if pair[1] else None for pair in pairs
    ]


def test_timestamp_arithmetic_ignores_session_timezone_dst_gap(spark):
    before_gap = times.timestamp_ntz_literal(datetime(2026, 3, 8, 1, 30))
    after_gap = times.timestamp_ntz_literal(datetime(2026, 3, 8, 3, 30))
    result_df = spark.range(1).select(
        times.add_seconds(before_gap, F.lit(3600)),
        times.seconds_between(before_gap, after_gap),
    )
    assert tuple(result_df.first()) == (datetime(2026, 3, 8, 2, 30), 7200)


def test_dates_and_prices_are_parsed_strictly(spark):
    # Synthetic inputs; only the first value in each list is valid.
    dates = [
        "2000-02-29",
        "1900-02-29",
        "2000-2-9",
        "2000-02-29\n",
        " 2000-02-29",
        "0000-01-01",
        "２000-02-29",
    ]
    prices = ["0012.5", "12.", ".5", "12.505", "123456789", "-1", "1e2", "12\n", "١٢"]
    parsed_dates = values(
        make_df(spark, "text string", [(v,) for v in dates]), text.parse_date("text")
    )
    parsed_prices = values(
        make_df(spark, "text string", [(v,) for v in prices]), text.parse_price("text")
    )
    assert parsed_dates == [date(2000, 2, 29)] + [None] * 6
    assert parsed_prices == [Decimal("12.50")] + [None] * 8


def test_decode_orders_requires_single_complete_json_object(spark):
    messages_df = make_df(
        spark,
        "payload string",
        [(message,) for message in EDGE_CASE_MESSAGES + MALFORMED_MESSAGES],
    )
    decoded = [
        (row.product_code, row.kg) for row in decode_orders(messages_df).collect()
    ]
    assert decoded[:3] == [
        ("N001", Decimal("1.001")),
        ("", Decimal("-0.003")),
        ("N002", 10_000_000),
    ]
    assert set(decoded[3:]) == {(None, None)}


def test_random_values_cover_exact_inclusive_range(spark):
    rng, df = RowRandom(1, "id"), spark.range(400)
    start_date = date(2020, 2, 28)
    end_date = date(2020, 3, 1)
    assert set(values(df, rng.integer("n", -1, 2))) == {-1, 0, 1, 2}
    assert set(values(df, rng.day("d", start_date, end_date))) == {
        start_date,
        date(2020, 2, 29),
        end_date,
    }
    assert set(values(df, rng.decimal("x", Decimal("0.99"), Decimal("1.00")))) == {
        Decimal("0.99"),
        1,
    }
    assert set(values(df, rng.weighted_index("w", [1, 0, 3]))) == {0, 2}


def test_unique_integers_exhaust_range_before_repeating(spark):
    samples = values(
        spark.range(360), RowRandom(1, F.lit("store")).unique_integer("n", "id", 1, 360)
    )
    assert sorted(samples) == list(range(1, 361))


def test_distinct_positions_samples_subsets_uniformly(spark):
    positions = RowRandom(1, "id").distinct_positions("p", F.lit(3), F.lit(5))
    subset_counts = Counter(
        frozenset(sample) for sample in values(spark.range(10_000), positions)
    )
    assert len(subset_counts) == 10 and all(
        len(subset) == 3 for subset in subset_counts
    )
    assert all(abs(count - 1000) < 5 * sqrt(900) for count in subset_counts.values())
