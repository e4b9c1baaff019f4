"""Test price history, offers and document validation against hand-computed rows, and event counts against Python."""

import random
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support.cache_model import START_TIME, make_command
from tests.support.results import collect_sorted_tuples
from tests.support.tables import make_df, write_tables
from tillworks.operators.history import with_event_counts
from tillworks.plans.cache.prices import offer_mailing, price_history_build
from tillworks.plans.checks.documents import validate_documents


def timestamp_at(second):
    return START_TIME + timedelta(seconds=second)


def test_event_counts_match_reference_for_overlapping_open_and_reversed_periods(
    either_spark,
):
    rng = random.Random(4)
    keys = ["hot"] * 6 + ["a", "b", None]
    periods = [
        (rng.choice(keys), n, rng.randint(0, 30), rng.choice([None, *range(30)]))
        for n in range(60)
    ]
    events = [
        (rng.choice(keys), rng.choice([None, *range(30)]), rng.randint(0, 1))
        for _ in range(500)
    ]
    counts_df = with_event_counts(
        make_df(
            either_spark, "key string, n int, valid_from int, valid_to int", periods
        ),
        make_df(either_spark, "key string, time int, odd int", events),
        ["key"],
        "time",
        odd_ones=F.col("odd") == 1,
    )
    non_null_events = [event for event in events if None not in event]
    assert collect_sorted_tuples(counts_df.select("n", "odd_ones")) == [
        (
            n,
            sum(
                odd
                for event_key, time, odd in non_null_events
                if event_key == key and start <= time and (end is None or time < end)
            ),
        )
        for key, n, start, end in periods
    ]


def test_price_is_valid_until_changed_or_deleted(spark, tmp_path, output_dir):
    changes = zip(
        ["SET", "SET", "GET", "SET", "SET", "DEL", "SET"],
        ["5", "5.00", None, "6.5", "n/a", None, "6.5"],
    )
    commands = [
        make_command(n, "price:A:N1", op, payload, second=10 * n, ttl=1)
        for n, (op, payload) in enumerate(changes)
    ]
    sale_prices = {
        0: Decimal(5),
        29: Decimal(4),
        30: None,
        40: Decimal(1),
        999: Decimal(7),
    }
    tables = {
        "kv_commands": [
            *commands,
            *commands,
            make_command(9, "price:A:N1:extra", "SET", "1"),
        ],
        "purchases": [
            (second, 1, timestamp_at(second), START_TIME) for second in sale_prices
        ]
        * 2,
        "purchase_lines": [
            (second, "A", "N1", 1, price) for second, price in sale_prices.items()
        ]
        * 2,
    }
    for _ in range(2):
        assert collect_sorted_tuples(
            price_history_build(spark, write_tables(tmp_path, tables), output_dir)
        ) == [
            ("A", "N1", 1, 5, timestamp_at(0), timestamp_at(30), 2, 1),
            ("A", "N1", 2, 6.5, timestamp_at(30), timestamp_at(40), 1, 0),
            ("A", "N1", 3, 6.5, timestamp_at(60), None, 1, 1),
        ]


def test_mailing_includes_only_active_offers_from_customer_store(spark, tmp_path):
    commands = [
        make_command(1, "offer:A:N1", "SET", "running", ttl=101),
        make_command(2, "offer:A:N2", "SET", "lapsed", ttl=100),
        make_command(3, "offer:A:N3", "SET", "withdrawn"),
        make_command(4, "offer:A:N3", "DEL", second=100),
    ]
    customers = [
        {"customer_id": n, "store_id": store_id, "email": email, "favorite_code": "N1"}
        for n, (store_id, email) in enumerate(
            zip("AAAB", ["one@post.example", "", None, "two@post.example"])
        )
    ]
    data_dir = write_tables(
        tmp_path, {"kv_commands": commands, "store_customers": customers}
    )
    assert collect_sorted_tuples(offer_mailing(spark, data_dir)) == [
        (0, "one@post.example", "A", "N1", "running", True)
    ]
    assert [
        row[4]
        for row in collect_sorted_tuples(
            offer_mailing(spark, data_dir, timestamp_at(99))
        )
    ] == ["running", "lapsed", "withdrawn"]


def test_document_validation_reports_one_violation_per_field_and_problem(
    spark, tmp_path
):
    product = {"store_id": "A", "product_name": "", "price_per_kg": 1.0}
    customer = {"first_name": "", "last_name": "", "email": "", "document_no": "7"}
    tables = {
        "stores": [("A",)],
        "product_docs": [
            {**product, "doc_id": 1, "product_code": "D", "kind": "S"},
            {**product, "doc_id": 2, "product_code": "F", "kind": "R"},
            {
                **product,
                "doc_id": 3,
                "product_code": "F",
                "kind": "S",
                "filling": {"ingredients": [None] * 7},
            },
            {
                **product,
                "doc_id": 4,
                "product_code": "D",
                "kind": "s",
                "store_id": None,
            },
        ],
        "customer_docs": [
            {
                **customer,
                "doc_id": 5,
                "store_id": "A",
                "favorite_code": "D",
                "birth_date": "2023-02-29",
            },
            {
                **customer,
                "doc_id": 6,
                "store_id": "a",
                "favorite_code": "D",
                "address": ("Via", 1, None, None),
            },
        ],
    }
    violations_by_doc = {}
    for _, doc_id, field_path, problem in collect_sorted_tuples(
        validate_documents(spark, write_tables(tmp_path, tables))
    ):
        violations_by_doc.setdefault(doc_id, {})[field_path] = problem
    assert violations_by_doc == {
        2: {"filling": "missing", "product_code": "repeated"},
        3: {
            "filling": "invalid",
            "filling.filling_name": "missing",
            "filling.ingredients": "invalid",
            "filling.ingredients.ingredient_name": "missing",
            "filling.ingredients.quantity_kg": "missing",
            "product_code": "repeated",
        },
        4: {"kind": "invalid", "store_id": "missing"},
        5: {"address": "missing", "birth_date": "invalid", "document_no": "repeated"},
        6: {
            "address.district_name": "missing",
            "address.postal_code": "missing",
            "document_no": "repeated",
            "favorite_code": "unknown",
            "store_id": "unknown",
        },
    }
