"""Tests for data quality checks and loads on a small synthetic retail dataset with one injected violation per check."""

from datetime import date, datetime

import duckdb
import pytest

from tests.support.plans import measure_execution
from tests.support.results import collect_sorted_tuples
from tests.support.tables import write_tables
from tillworks.plans.changes.deletes import delete_cascade, delete_restrict
from tillworks.plans.checks import consistency, declared
from tillworks.plans.checks.validation import validate_dataset
from tillworks.plans.loads.bootstrap import database_bootstrap
from tillworks.plans.loads.exchange import normalized_export
from tillworks.plans.loads.screening import catalog_load, sales_load
from tillworks.runtime.session import overridden
from tillworks.sources.tables import open_tables

NOON = datetime(2025, 3, 1, 12)
TOO_EARLY = datetime(2008, 12, 31, 23, 59)


def customer(customer_id, store_id, address_id, favorite_code=None):
    return (
        customer_id,
        store_id,
        address_id,
        "Ana",
        "Sol",
        f"{customer_id}",
        None,
        f"{customer_id}@mail.example",
        None,
        favorite_code,
    )


VALID_TABLES = {
    "streets": [(1, "High", 1, "Quintalba", "0100"), (2, "Low", 2, "Belmora", "0200")],
    "addresses": [(1, 1, 10), (2, 2, 20), (3, 2, 30), (4, 2, 40)],
    "stores": [
        ("A", 1, "a@chain.example", "1", date(2009, 1, 1)),
        ("B", 2, "b@chain.example", "2", date(2020, 1, 1)),
    ],
    "recipe_lines": [(1, 1, "Curd", "Milk", 1)],
    "products": [("A", "N1", "Ondine", 10, "S"), ("B", "N1", "Borselli", 20, "R")],
    "product_subtypes": [("A", "N1", "S"), ("B", "N1", "R", 1, 5)],
    "store_customers": [customer(1, "A", 3, "N1"), customer(2, "B", 4)],
    "purchases": [(1, 1, NOON, NOON), (2, 2, NOON, NOON)],
    "purchase_lines": [(1, "A", "N1", 1, 10), (2, "B", "N1", 2, 20)],
}
# Keyed by the number of the check expected to detect each violation.
VIOLATION_CASES = {
    1: {
        "addresses": [(n, 2, 1) for n in range(100, 1100)],
        "store_customers": [customer(n, "B", n) for n in range(100, 1100)],
    },
    2: {"recipe_lines": [(2, n, "Mixed", f"Herb {n}", 1) for n in range(2, 9)]},
    3: {"products": [("A", "N2", "Lunette", 10, "S")]},
    4: {"addresses": [(5, 2, 50)], "store_customers": [customer(3, "B", 5, "N9")]},
    5: {"purchase_lines": [(2, "A", "N1", 1, 10)] * 2},
    6: {"purchases": [(3, 1, NOON, NOON)] * 2},
    7: {
        "purchases": [(4, 1, TOO_EARLY, NOON)],
        "purchase_lines": [(4, "A", "N1", 1, 10)],
    },
    8: {"addresses": [(6, 2, 60)]},
    9: {"store_customers": [customer(4, "B", 2)]},
    10: {"streets": [(3, "Lost", 9, None, None)]},
    11: {"addresses": [(7, 2, 0)], "store_customers": [customer(5, "B", 7)]},
}


def chain(data_dir, *extra_tables):
    return write_tables(
        data_dir,
        {
            name: sum((extra.get(name, []) for extra in extra_tables), rows)
            for name, rows in VALID_TABLES.items()
        },
    )


@pytest.fixture(scope="module")
def faulty(spark, tmp_path_factory):
    return chain(tmp_path_factory.mktemp("faulty"), *VIOLATION_CASES.values())


@pytest.mark.parametrize(
    "planted",
    [(), (1, 3, 5, 7, 9, 11), (2, 3, 6, 7, 10, 11), (4, 5, 6, 7), (8, 9, 10, 11)],
)
def test_each_violation_is_counted_once_by_matching_check(spark, tmp_path, planted):
    result_df = validate_dataset(
        spark, chain(tmp_path, *(VIOLATION_CASES[check_no] for check_no in planted))
    )
    assert collect_sorted_tuples(result_df) == [
        (check_no, int(check_no in planted)) for check_no in VIOLATION_CASES
    ]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (consistency.check_subtypes, [("A", "N2", "S", "neither")]),
        (consistency.check_line_store, [(2, "A", "B", 1)]),
        (consistency.check_empty_purchases, [(3, 1, NOON)]),
        (
            consistency.check_purchase_before_opening,
            [(4, "A", TOO_EARLY, date(2009, 1, 1))],
        ),
        (consistency.check_unowned_addresses, [(6, 2, 60)]),
        (consistency.check_shared_addresses, [(2, 1, 1)]),
        (consistency.check_geography, [("street", 3, 9)]),
        (
            declared.check_group_caps,
            [("customers_per_store", "B", 1004), ("ingredients_per_filling", "2", 7)],
        ),
        (declared.check_foreign_keys, [("store_customers", "products", "B:N9", 1)]),
        (declared.check_unique_keys, [("line", "2:A:N1", 2), ("purchase", "3", 2)]),
        (declared.check_row_rules, [("addresses", "7", "door_number", "invalid", 1)]),
        (
            delete_restrict,
            [
                ("address", "store_customers", "7", 1),
                ("district", "addresses", "1", 1),
                ("store", "purchase_lines", "A:N1", 2),
            ],
        ),
        (
            delete_cascade,
            [
                ("product_subtypes", 2, 1, 1),
                ("products", 3, 2, 1),
                ("purchase_lines", 5, 2, 3),
                ("purchases", 5, 4, 1),
                ("store_customers", 1005, 1, 1004),
                ("stores", 2, 1, 1),
            ],
        ),
        (
            catalog_load,
            [
                ("addresses", 1007, 1006, 1),
                ("product_subtypes", 2, 2, 0),
                ("products", 3, 3, 0),
                ("recipe_lines", 8, 1, 7),
                ("stores", 2, 2, 0),
                ("streets", 3, 2, 1),
            ],
        ),
        (
            sales_load,
            [
                ("purchase_lines", 5, 1, 0, 4),
                ("purchases", 5, 1, 0, 4),
                ("store_customers", 1005, 0, 1, 1004),
            ],
        ),
    ],
)
def test_job_reports_exactly_the_injected_violations(spark, faulty, job, expected):
    assert collect_sorted_tuples(job(spark, faulty)) == expected


def test_keys_with_same_string_representation_are_reported_in_one_row(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"purchase_lines": [(1, "A:B", "C"), (1, "A", "B:C")] * 2}
    )
    assert collect_sorted_tuples(declared.check_unique_keys(spark, data_dir)) == [
        ("line", "1:A:B:C", 4)
    ]


def test_bootstrap_quarantines_duplicate_names_and_missing_postal_code(
    spark, tmp_path, output_dir
):
    streets = [
        (3, "One", 3, "Twin", "03"),
        (4, "Two", 4, "Twin", "04"),
        (5, "Far", 5, "Alone"),
        (6, "Mid", 2, "Belmora", "0200"),
    ]
    recipes = [
        (2, 2, "Twin", "Egg", 1),
        (3, 3, "Twin", "Ham", 1),
        (4, 4, "Four", "Salt", 1),
        (5, 5, "Five", "Salt", 1),
    ]
    database_bootstrap(
        spark,
        chain(tmp_path / "raw", {"streets": streets, "recipe_lines": recipes}),
        output_dir,
    )
    output_tables = open_tables(spark, output_dir)
    assert collect_sorted_tuples(
        output_tables["streets_quarantine"].select("street_id", "failed_rules")
    ) == [
        (3, ["district_name_repeated"]),
        (4, ["district_name_repeated"]),
        (5, ["postal_code_missing"]),
    ]
    assert collect_sorted_tuples(
        output_tables["recipe_lines_quarantine"].select("failed_rules")
    ) == [
        *[(["filling_name_repeated"],)] * 2,
        *[(["ingredient_name_repeated"],)] * 2,
    ]


def test_normalized_export_satisfies_key_constraints_and_reports_quarantine_counts(
    spark, faulty, output_dir
):
    counts = dict(normalized_export(spark, faulty, output_dir).collect())
    assert {
        name: count
        for name, count in counts.items()
        if count and name.endswith("_quarantine")
    } == {
        "streets_quarantine": 1,
        "addresses_quarantine": 1,
        "recipe_lines_quarantine": 7,
        "store_customers_quarantine": 4,
    }
    key_definitions = {
        "districts": ["district_id INT PRIMARY KEY"],
        "streets": [
            "street_id INT PRIMARY KEY",
            "district_id INT REFERENCES districts",
        ],
        "addresses": ["address_id INT PRIMARY KEY", "street_id INT REFERENCES streets"],
        "store_customers": [
            "customer_id INT PRIMARY KEY",
            "address_id INT REFERENCES addresses",
        ],
        "purchases": [
            "purchase_id INT PRIMARY KEY",
            "customer_id INT REFERENCES store_customers",
        ],
        "purchase_lines": ["purchase_id INT REFERENCES purchases"],
    }
    with duckdb.connect() as conn:
        for name, column_defs in key_definitions.items():
            column_names = ", ".join(
                column_def.split()[0] for column_def in column_defs
            )
            conn.execute(f"CREATE TABLE {name} ({', '.join(column_defs)})")
            insert_result = conn.execute(
                f"INSERT INTO {name} SELECT {column_names} FROM '{output_dir}/{name}.csv/*.csv'"
            )
            assert insert_result.fetchone() == (counts[name],)


@pytest.mark.parametrize(
    ("job", "purchase_scans"), [(validate_dataset, 2), (delete_cascade, 3)]
)
def test_large_tables_are_not_rescanned_for_each_step(
    spark, faulty, tmp_path, job, purchase_scans
):
    # The expected counts include one sampling scan per table to detect hot keys.
    with overridden(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        scans = measure_execution(
            spark, tmp_path, lambda: job(spark, faulty).collect()
        ).scans
    assert (scans["purchases"], scans["purchase_lines"]) == (purchase_scans, 2)
