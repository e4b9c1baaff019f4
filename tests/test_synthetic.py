"""Tests that synthetic data has the expected distributions, satisfies constraints and is independent of partitioning."""

from collections import Counter, defaultdict
from datetime import date, datetime, time
from math import sqrt
from statistics import fmean

import pytest

from tests.support.results import records, query_duckdb, collect_sorted_tuples
from tillworks.model.constraints import BUSINESS_DATE
from tillworks.model.schemas import RELATIONAL_TABLES
from tillworks.model.views import store_districts
from tillworks.plans.loads.bootstrap import database_bootstrap
from tillworks.plans.synthetic import dataset, sales
from tillworks.sources.tables import open_tables, select_tables


def assert_count_near_expected(observed, probabilities):
    """Assert that a count of independent events is within five standard deviations of its expected value."""
    assert abs(observed - sum(probabilities)) <= 5 * sqrt(
        sum(p * (1 - p) for p in probabilities)
    )


def group_values_by_key(rows, key_column, value_column):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key_column]].append(row[value_column])
    return groups


def codes_by_store(data_dir):
    return group_values_by_key(
        query_duckdb(data_dir, "FROM products"), "store_id", "product_code"
    )


def test_generated_customers(either_spark, awkward_data):
    customers = records(sales.generate_customers(either_spark, awkward_data))
    codes = codes_by_store(awkward_data)
    numbers_by_store = group_values_by_key(customers, "store_id", "customer_no")
    assert len(numbers_by_store) == len(query_duckdb(awkward_data, "FROM stores"))
    assert all(
        sorted(numbers) == list(range(1, len(numbers) + 1))
        and 300 <= len(numbers) <= 700
        for numbers in numbers_by_store.values()
    )
    assert len({(row["store_id"], row["document_no"]) for row in customers}) == len(
        customers
    )
    assert len({row["email"] for row in customers}) == len(customers)
    for row in customers:
        assert 20_000_000 <= int(row["document_no"]) <= 45_000_000
        assert row["email"] == row["email"].lower().replace(" ", "") and row[
            "email"
        ].endswith(".example")
        assert row["favorite_code"] in [None, *codes[row["store_id"]]]

    favorite_count = sum(row["favorite_code"] is not None for row in customers)
    assert_count_near_expected(
        favorite_count, [0.8 for row in customers if codes[row["store_id"]]]
    )
    birth_ordinals = [row["birth_date"].toordinal() for row in customers]
    earliest = date(1950, 1, 1).toordinal()
    latest = date(2007, 12, 31).toordinal()
    assert earliest <= min(birth_ordinals) and max(birth_ordinals) <= latest
    assert abs(fmean(birth_ordinals) - (earliest + latest) / 2) <= 5 * (
        latest - earliest
    ) / sqrt(12 * len(birth_ordinals))


def test_generated_purchases(spark, sample_data):
    query = "FROM store_customers JOIN stores USING (store_id) WHERE opened_on <= '2026-06-09'"
    store_opened_on = {
        row["customer_id"]: row["opened_on"] for row in query_duckdb(sample_data, query)
    }
    purchases = records(sales.generate_purchases(spark, sample_data))
    numbers_by_customer = group_values_by_key(purchases, "customer_id", "purchase_no")
    assert all(
        sorted(numbers) == list(range(1, len(numbers) + 1))
        for numbers in numbers_by_customer.values()
    )

    histogram = Counter(
        len(numbers_by_customer[customer_id]) for customer_id in store_opened_on
    )
    for count, weight in enumerate(sales.PURCHASE_COUNT_WEIGHTS):
        assert_count_near_expected(
            histogram[count], [weight / 103] * len(store_opened_on)
        )

    first_half_count = 0
    period_end = datetime(2026, 6, 9, 21)
    for row in purchases:
        period_start = datetime.combine(
            max(store_opened_on[row["customer_id"]], date(2024, 6, 9)), time(9)
        )
        assert (
            period_start <= row["purchased_at"] <= period_end
            and not row["purchased_at"].microsecond
        )
        first_half_count += (
            row["purchased_at"] - period_start < period_end - row["purchased_at"]
        )
    assert_count_near_expected(first_half_count, [0.5] * len(purchases))


def test_sampled_baskets(spark, sample_data):
    baskets = records(sales.sample_basket_products(spark, sample_data))
    codes = codes_by_store(sample_data)
    query = "SELECT DISTINCT purchase_id, store_id FROM purchases JOIN store_customers USING (customer_id)"
    expected = [
        tuple(row.values())
        for row in query_duckdb(sample_data, query)
        if codes[row["store_id"]]
    ]
    assert sorted((row["purchase_id"], row["store_id"]) for row in baskets) == sorted(
        expected
    )

    samples = [(row["product_codes"], codes[row["store_id"]]) for row in baskets]
    assert all(basket == sorted(set(basket) & set(pool)) for basket, pool in samples)
    for size in (1, 2, 3, 4):
        assert_count_near_expected(
            sum(len(basket) == size for basket, _ in samples), [0.25] * len(samples)
        )
    for bound_fn in (min, max):
        assert_count_near_expected(
            sum(bound_fn(pool) in basket for basket, pool in samples),
            [2.5 / len(pool) for _, pool in samples],
        )


@pytest.mark.parametrize(
    "job",
    [sales.generate_customers, sales.generate_purchases, sales.sample_basket_products],
)
def test_generated_rows_depend_on_seed_but_not_partitioning(
    spark, splitting_spark, awkward_data, job
):
    repartitioned = {
        name: df.repartition(5)
        for name, df in open_tables(splitting_spark, awkward_data).items()
    }
    baseline = collect_sorted_tuples(job(spark, awkward_data))
    assert collect_sorted_tuples(job(splitting_spark, repartitioned)) == baseline
    assert collect_sorted_tuples(job(spark, awkward_data, seed=43)) != baseline


def test_generated_dataset_passes_strict_load_and_all_checks(
    spark, tiny_data, output_dir
):
    counts = dict(
        dataset.generate_dataset(spark, tiny_data, output_dir, stores=5).collect()
    )
    assert counts["stores"] == 5 and all(counts[name] for name in RELATIONAL_TABLES)
    generated = open_tables(spark, output_dir)
    raw = open_tables(spark, tiny_data)
    assert all(generated[name].schema == raw[name].schema for name in RELATIONAL_TABLES)

    report_df = database_bootstrap(spark, output_dir, strict=True)
    assert [
        row.figure for row in report_df.where("section = 'violations'").collect()
    ] == [0] * 11
    assert sorted(
        Counter(
            row.store_district for row in store_districts(generated).collect()
        ).values()
    ) == [2, 3]
    sales_df = generated["purchase_lines"].join(
        generated["products"], ["store_id", "product_code"]
    )
    assert sales_df.where("unit_price <> price_per_kg").isEmpty()


def test_generated_dataset_is_independent_of_task_count(spark, tiny_data):
    reference_tables = select_tables(
        open_tables(spark, tiny_data), ["streets", "recipe_lines"]
    )
    single_task, multi_task = (
        dataset.SyntheticStoreChain(spark, 3, 42, BUSINESS_DATE, num_tasks).tables(
            reference_tables
        )
        for num_tasks in (1, 3)
    )
    assert all(
        collect_sorted_tuples(single_task[name])
        == collect_sorted_tuples(multi_task[name])
        for name in single_task
    )
