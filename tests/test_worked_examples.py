"""Tests that run jobs on small synthetic tables and compare against hand-computed results."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.cache_model import make_command
from tests.support.plans import get_final_plan
from tests.support.results import collect_sorted_tuples
from tests.support.tables import write_tables
from tillworks.jobs import all_jobs
from tillworks.operators.ranking import rows_at_maximum, with_dense_rank
from tillworks.plans.changes.erasure import customer_erasure
from tillworks.plans.questions.sales import latest_purchases
from tillworks.sources.tables import open_tables

JOBS = all_jobs()
MAY = datetime(2025, 5, 31, 23)
JUNE = datetime(2025, 6, 2, 1)
NEXT_JUNE = datetime(2026, 6, 9, 23)

SALES = {
    "streets": [(1, "High", 1, "Belmora")],
    "addresses": [(1, 1)],
    "stores": [
        (name, n, f"{n}@chain.example", "", date(2026, 6, 6))
        for n, name in enumerate(["A", "B", "Idle"], 1)
    ],
    "recipe_lines": [(1, 2, "Curd", "Salt", 1), (1, 1, "Curd", "Milk", 3)],
    "products": [
        ("A", "N1", "Ondine", 10, "S"),
        ("A", "N2", "Borselli", 30, "R"),
        ("B", "N1", "Ondine", 10, "S"),
        ("B", "N2", "Lunette", 10, "S"),
    ],
    "product_subtypes": [("A", "N2", "R", 1, 5)],
    "store_customers": [
        (1, "A", 1, "José Luis", "O'Neil,\n", "07", None, None, None, "N1"),
        (2, "A", 2, "🙂", "Sol", "7", None, " ", "555", "N2"),
        (3, "B", 3, "x" * 99, "y", " 07", None, "X@mail.example", None, "N1"),
        (4, "a", 4, "A", "B", None, None, "x@mail.example"),
    ],
    "purchases": [
        *[(1, 1, MAY, MAY)] * 2,
        (2, 1, NEXT_JUNE, NEXT_JUNE),
        (3, 3, JUNE, JUNE),
        (4, 2, None, JUNE),
    ],
    "purchase_lines": [
        *[(1, "A", "N1", 1, 10)] * 2,
        (1, "A", "N2", 2, 25),
        (2, "A", "N2", 1, 31),
        (3, "B", "N1", -1, 10),
        (3, "B", "N9", None, 10),
        *[(9, "Gone", "N1", 0, 10)] * 2,
    ],
}
COMMANDS = [
    make_command(1, "k", "GET"),
    *[make_command(2, "k", "SET", "a", ttl=10)] * 2,
    make_command(3, "k", "GET", second=9),
    make_command(4, "k", "GET", second=10),
    make_command(5, "k", "DEL", second=11),
    make_command(6, "k", "GET", second=5),
    make_command(7, "price:A:N1", "SET", "10", second=9),
    make_command(8, "price:A:N1", "SET", "12.5", second=1),
    make_command(9, "q", "LPOP"),
    make_command(10, "q", "RPUSH", "x"),
    make_command(11, "q", "RPUSH", "y"),
    make_command(12, "q", "LPOP", second=4),
    make_command(13, "product:A:N1", "HSET", "S", field="kind"),
    make_command(14, "product:A:N1", "HGET", field="price_per_kg"),
    make_command(15, "product:A:N1", "DEL"),
    make_command(16, "product:A:N1", "HSET", "10.00", field="price_per_kg"),
    make_command(17, "absent", "HGETALL"),
    *(
        make_command(18 + n, f"reservation:A:{n}", "SET", ttl=ttl)
        for n, ttl in enumerate([5, 6, 12])
    ),
    *(make_command(21 + n, f"reservation:A:{n}", "DEL", second=5) for n in (0, 1)),
]
DOCUMENTS = {
    "product_docs": [
        (1, "A", "D", "Ondine", 2.675, "S"),
        (2, "A", "D", "Ondine", 99_999_999.995, "dry"),
        (3, "B", "F", "Borselli", None, "R", ("Brasalino", [("Beef", 0.5)])),
        (4, "A", "F", "Borselli", 3000.0, "R", ("Hortelán", [])),
    ],
    "customer_docs": [
        (
            1,
            "A",
            "Ana",
            "Sol",
            "7",
            None,
            "555",
            "2024-02-29",
            ("High", 1, "Quintalba", "01"),
            "D",
        ),
        (2, "A", "Ana", "Sol", "7", "a@mail.example", "556", "2023-02-29", None, "F"),
    ],
}


def example(job, expected, columns="*", **options):
    """Build a test case from a job, its options and the expected rows for the comma-separated columns."""
    return pytest.param(job, options, columns.split(", "), expected, id=job)


EXAMPLES = [
    example("store_revenue", [("A", 3, 91), ("B", 1, -10), ("Idle", 0, 0)]),
    example("store_line_shares", [("A", 4, 8, 50), ("B", 2, 8, 25), ("Idle", 0, 8, 0)]),
    example("store_size_ranks", [("A", 2, 1), ("B", 1, 2), ("Idle", 0, 3)]),
    example("store_variety", [("A", 2, 2), ("B", 1, 2), ("Gone", 1, 1)]),
    example("till_faults", [("A", 0, 0, 0), ("B", 1, 0, 1), ("Gone", 0, 2, 0)]),
    example(
        "customer_handles",
        [
            (1, "joseluis.oneil.1@m.example"),
            (2, "sol.2@m.example"),
            (3, "3@m.example"),
            (4, "a.b.4@m.example"),
        ],
        "customer_id, mail_alias",
        domain="m.example",
    ),
    example("contact_coverage", [(4, 3, 1, 0)]),
    example(
        "email_directory",
        [("2",), ("2",), ("3",), ("4",), ("A",), ("B",), ("Idle",)],
        "holder",
    ),
    example("customer_identity_groups", [(1, 1, 3), (2, 2, 1), (3, 1, 3), (4, 1, 3)]),
    example("favorite_vs_bought", [("A", 2, 1, 0), ("B", 1, 0, 0), ("a", 0, 0, 0)]),
    example("frequent_buyers", [(1, 2)], at_least=2),
    example("top_spenders", [(1, 2, 91, 1), (3, 1, -10, 2)]),
    example("first_purchases", [(1, 1), (3, 3)], "customer_id, purchase_id"),
    example("purchase_gaps", [(1, None), (2, 374), (3, None)], "purchase_id, gap_days"),
    example(
        "latest_purchases", [(2, 1), (3, 3), (4, 2)], "purchase_id, place", places=3
    ),
    example(
        "purchase_calendar",
        [(1, "05"), (2, "06"), (3, "06"), (4, None)],
        "purchase_id, month_of_year",
    ),
    example(
        "purchase_districts",
        [(1, "Belmora"), (2, "Belmora"), (4, "Belmora")],
        "purchase_id, store_district",
    ),
    example("refund_lines", [(3, "B", "N1", -1, 10)]),
    example("discounted_lines", [(1, "A", "N2", 2, 25, 30)]),
    example("purchases_by_size", [(1, 2, 1), (2, 1, 3), (3, 2, 2), (9, 1, 4)]),
    example("largest_baskets", [(1, 2), (3, 2)]),
    example("average_ticket", [("A", 2, 45.5, 2), ("B", 1, -10, 1)]),
    example("top_by_volume", [("Borselli", 3, 1), ("Ondine", 0, 2)]),
    example("seasonality", [("05", 1, 2), ("06", 2, 1)]),
    example("widest_reach", [("Ondine", 2, 2)]),
    example(
        "best_worst_sellers",
        [
            ("A", "Borselli", 3, 1, 2),
            ("A", "Ondine", 1, 2, 1),
            ("B", "Lunette", 0, 1, 2),
            ("B", "Ondine", -1, 2, 1),
        ],
    ),
    example(
        "csv_sales_reports",
        [
            ("05", 1),
            ("06", 2),
            ("A", 45.5),
            ("B", -10),
            ("Borselli", 3),
            ("Ondine", 0),
            ("Ondine", 2),
        ],
        "label, figure",
    ),
    example(
        "ingredient_demand", [(1, 3), (1, 6), (2, 1), (2, 2)], "ingredient_id, used_kg"
    ),
    example("daily_kilos_refresh", [("A", "N2", date(2026, 6, 6), 4, 1, 5, 0.25)]),
    example("portion_prices", [(2.5,), (2.5,), (2.5,), (7.5,)], "portion_price"),
    example(
        "mid_priced_products",
        [("A", "N1"), ("B", "N1"), ("B", "N2")],
        "store_id, product_code",
        low=10,
        high=30,
    ),
    example("price_bands", [("budget",)] * 4, "price_band"),
    example(
        "price_rise_effects",
        [*[(15, 50)] * 3, (35, Decimal("16.67"))],
        "raised_price, rise_pct",
        rise=Decimal(5),
    ),
    example(
        "price_ranks",
        [
            ("A", "N1", 10, 2),
            ("A", "N2", 30, 1),
            ("B", "N1", 10, 1),
            ("B", "N2", 10, 1),
        ],
    ),
    example("price_spread_per_kind", [("R", 30, 30, 30, None), ("S", 10, 10, 10, 0)]),
    example("list_price_percentiles", [(10, 10, 10, 15, 27)]),
    example(
        "cheaper_sales",
        [
            ("A", "N1", 10, 0),
            ("A", "N2", 30, 5),
            ("B", "N1", 10, 0),
            ("B", "N2", 10, 0),
        ],
    ),
    example("filled_product_listings", [("A", "N2", "Borselli", 30, "R", 1, 5)]),
    example(
        "product_sales",
        [("A", 1), ("A", 3), ("B", None), ("B", -1)],
        "store_id, total_kg",
    ),
    example(
        "sold_listings",
        [("A", "N1"), ("A", "N2"), ("B", "N1"), ("B", "N9"), ("Gone", "N1")],
    ),
    example("unsold_products", [("B", "N2", "Lunette", 10, "S")]),
    example(
        "product_messages",
        [('{"product_name":"Borselli","kind":"R","price_per_kg":30.00}',)],
        "min(message)",
    ),
    example(
        "embed_product_documents",
        [*[(None,)] * 3, (("Curd", [("Milk", 3), ("Salt", 1)]),)],
        "filling",
    ),
    example(
        "profile_completeness",
        [(87.5, 4), (100, 3), (100, 3), (100, 3), (100, 4)],
        "filled_pct, distinct_values",
    ),
    example(
        "profile_frequencies",
        [(10, 24, "N1")],
        "count(*), sum(frequency), max_by(category,frequency)",
    ),
    example(
        "iqr_outlier_lines",
        [(25, "high", 19.375), (31, "high", 19.375)],
        "observed, side, fence",
    ),
    example(
        "table_row_counts",
        [(11, 35, "purchase_lines")],
        "count(*), sum(row_count), min_by(table_name,place)",
    ),
    example(
        "csv_infer_types",
        [(4, 3)],
        "count_if(inferred_type='integer'), count_if(inferred_type='decimal')",
    ),
    example(
        "dataset_load_atomic",
        [
            *[(1, 3, 0, 3)] * 2,
            (1, 4, 0, 4),
            (1, 5, 0, 5),
            (2, 3, 0, 3),
            (2, 4, 1, 3),
            (2, 5, 2, 4),
            (2, 8, 4, 5),
        ],
        "load_no, rows_offered, bad_rows, rows_visible",
    ),
    example(
        "ranking_cache_refresh", [(["N1"],), (["N1"],), (["N2", "N1"],)], "top_codes"
    ),
    example("kv_latest", [("price:A:N1", "12.5", 8), ("reservation:A:2", None, 20)]),
    example(
        "kv_get_replay",
        [
            (1, "absent", None, None),
            (3, "hit", "a", 2),
            (4, "expired", None, 2),
            (6, "absent", None, 5),
        ],
        "seq, outcome, reply, source_seq",
    ),
    example("cached_prices", [("price:A:N1", "12.5", 12.5, 1250)]),
    example("price_cache_drift", [("A", "N1", 10, "10.00", "12.5", "plain")]),
    example("hash_snapshot", [("product:A:N1", [("price_per_kg", "10.00")], 16)]),
    example(
        "hash_lookup",
        [(14, "10.00", None), (17, None, [])],
        "seq, reply, record_fields",
    ),
    example("reservation_outcomes", [("A", 3, 1, 0, 1, 1)]),
    example("queue_dispatch", [(9, "q", None, None, 0), (12, "q", 10, "x", 1)]),
    example("queue_pending", [("q", 0, 11, "y", 1)]),
    example("queue_service_report", [("q", 2, 1, 0, 1, 1, 2, 4, 4)]),
    example(
        "conform_types",
        [
            ("customer_docs", 1, None, date(2024, 2, 29), []),
            ("customer_docs", 2, None, None, ["birth_date"]),
            ("product_docs", 1, Decimal("2.68"), None, []),
            ("product_docs", 2, None, None, ["kind", "price_per_kg"]),
            ("product_docs", 3, None, None, []),
            ("product_docs", 4, 3000, None, []),
        ],
    ),
    example("find_products_price_band", [("A", "F", "Borselli")]),
    example("project_ingredient_names", [(3, ([("Beef",)],))]),
    example("unwind_ingredients", [(3, 0, "Brasalino", "Beef", 0.5)]),
    example(
        "lookup_favorite_products",
        [("D", [1, 2]), ("F", [4])],
        "favorite_code, favorites.doc_id",
    ),
    example("filling_ranking", [("Brasalino", ["Beef"], 1, 1), ("Hortelán", [], 1, 1)]),
    example(
        "add_ingredient",
        [(None,), (None,), ([],), (["Beef", "Pimarel"],)],
        "filling.ingredients.ingredient_name",
    ),
    example(
        "raise_filled_prices",
        [(1, 2.675), (2, 99_999_999.995), (3, 500), (4, 3500)],
        "doc_id, price_per_kg",
    ),
    example("withdraw_cheap_products", [(2,), (3,), (4,)], "doc_id"),
    example("clear_cheap_favorites", [(1, None), (2, "F")], "doc_id, favorite_code"),
    example("customers_with_cheap_favorite", [(1, "A", "D")]),
    example(
        "set_favorite",
        [(1, "F-02"), (2, "F")],
        "doc_id, favorite_code",
        document_no="7",
    ),
    example(
        "move_customer",
        [(1, ("High", 1, "Orvesán", "01")), (2, None)],
        "doc_id, address",
        document_no="7",
    ),
    example("remove_customer", [(2,)], "doc_id", first_name="Ana", last_name="Sol"),
    example("find_customer", [(1, "Ana", "Sol", "Quintalba")], document_no="7"),
    example("phone_only_customers", [(1, "Sol", "555")]),
    example("district_mailing_list", [(1, "Sol", ("High", 1, "01"))]),
]


@pytest.fixture(scope="module")
def examples(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("examples"),
        {**SALES, **DOCUMENTS, "kv_commands": COMMANDS},
    )


@pytest.mark.parametrize(("job", "options", "columns", "expected"), EXAMPLES)
def test_job_returns_expected_rows(spark, examples, job, options, columns, expected):
    result_df = JOBS[job](spark, examples, **options).selectExpr(*columns)
    assert (
        collect_sorted_tuples(
            result_df.toDF(*(f"column_{n}" for n in range(len(result_df.columns))))
        )
        == expected
    )


def test_basket_pairs_returns_products_cooccurring_in_two_baskets(spark, tmp_path):
    baskets = {1: ["N1", "N1", "N2"], 2: ["N2", "N1"], 3: ["N1"], 4: ["N9"]}
    lines = [
        (purchase_id, "A", code)
        for purchase_id, codes in baskets.items()
        for code in codes
    ] + [(5, "B", "N2")]
    data = write_tables(tmp_path, SALES | {"purchase_lines": lines})
    assert collect_sorted_tuples(JOBS["basket_pairs"](spark, data)) == [
        ("Borselli", "Ondine", 2, 2, 3, pytest.approx(4 / 3))
    ]


def test_latest_purchases_applies_window_limit_before_shuffle(spark, examples):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_final_plan(latest_purchases(spark, examples)),
    )


def test_rankings_sort_only_distinct_values_even_for_small_input(spark):
    df = spark.range(100).selectExpr("id", "id % 3 AS points")
    assert "Window" not in get_final_plan(rows_at_maximum(df, "points"))
    assert re.search(
        r"(?s)Window.*HashAggregate\(keys=\[_level",
        get_final_plan(with_dense_rank(df, "points")),
    )


def test_erasure_deletes_only_requested_customers_data(
    either_spark, tmp_path, output_dir
):
    customers = [
        (1, "A", 10, "", "", "77"),
        (2, "A", 10, "", "", "77"),
        (3, "A", 11, "", "", ""),
        (4, "B", 11, "", "", "77"),
    ]
    tables = {
        "stores": [("A", 12)],
        "addresses": [(10,), (11,), (12,)],
        "store_customers": [*customers, (5, "A", 12), (6, "A", 99)],
        "purchases": [(1, 1), (1, 1), (2, 4), (3, None), (4, 404)],
        "purchase_lines": [(1, "A"), (1, "B"), (1, "B"), (2, "B"), (8, "A")],
        "customer_docs": [
            (1, "A", "", "", "77"),
            (2, "B", "", "", "77"),
            (3, "A", "", "", ""),
            (4, "A"),
        ],
        "kv_commands": [
            make_command(1, "customer:1", "HGETALL"),
            make_command(2, "customer:01", "DEL"),
        ],
    }
    data = write_tables(tmp_path, tables)
    requests_path = f"{tmp_path}/erasure_requests.parquet"
    either_spark.sql(
        "SELECT explode(array(1L, 1, 2, 3, 5, 6, 404, NULL)) AS customer_id"
    ).write.parquet(requests_path)
    assert collect_sorted_tuples(customer_erasure(either_spark, data, output_dir)) == [
        (1, 2, 3, 1, 1, True),
        (2, 0, 0, 1, 0, True),
        *((customer_id, 0, 0, 0, 0, False) for customer_id in (3, 5, 6)),
    ]

    updated_tables = {
        **open_tables(either_spark, data),
        **open_tables(either_spark, output_dir),
    }
    assert customer_erasure(
        either_spark, updated_tables, output_dir, requests_path
    ).isEmpty()
    assert {
        name: [row[0] for row in collect_sorted_tuples(df)]
        for name, df in open_tables(either_spark, output_dir).items()
    } == {
        "store_customers": [4],
        "addresses": [11, 12],
        "purchases": [2, 3, 4],
        "purchase_lines": [2, 8],
        "customer_docs": [2, 3, 4],
        "kv_commands": [2],
        "erasure_receipts": [],
    }
