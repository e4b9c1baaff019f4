"""Tests that synthetic documents have the expected structure and distributions regardless of input partitioning."""

import re
import shutil
from statistics import mean

import pytest

from tests.support.results import assert_same_rows, records
from tests.support.tables import make_df
from tillworks.plans.documents.rankings import favorite_ranking
from tillworks.plans.synthetic.dataset import generate_dataset
from tillworks.plans.synthetic.documents import generate_documents

STORES = [(f"S{n}",) for n in range(200)]


def test_documents_match_expected_distributions(spark, splitting_spark, output_dir):
    rows = records(
        generate_documents(
            spark, {"stores": make_df(spark, "stores", STORES)}, output_dir
        )
    )
    repartitioned_tables = {
        "stores": make_df(splitting_spark, "stores", STORES[::-1]).repartition(5)
    }
    assert_same_rows(
        records(generate_documents(splitting_spark, repartitioned_tables, output_dir)),
        rows,
    )
    assert favorite_ranking(spark, output_dir).count() == 10

    products, customers = (
        [row for row in rows if row["collection"] == name]
        for name in ("product_docs", "customer_docs")
    )
    for docs in (products, customers):
        assert sorted(doc["doc_id"] for doc in docs) == list(range(1, 4001))
        assert {(doc["store_id"],) for doc in docs} == set(STORES)
    for kind, low, high in [("S", 2500, 4500), ("R", 5000, 8500)]:
        prices = [doc["price_per_kg"] for doc in products if doc["kind"] == kind]
        assert len(prices) == pytest.approx(2000, abs=150) and mean(
            prices
        ) == pytest.approx((low + high) / 2, abs=60)
        assert all(low <= price == round(price, 2) <= high for price in prices)
    assert all((doc["kind"] == "R") == bool(doc["filling"]) for doc in products)
    variants = {
        (doc["product_code"], doc["product_name"], str(doc["filling"]))
        for doc in products
    }
    assert (
        len(variants)
        == len({code for code, *_ in variants})
        == len({variant[1:] for variant in variants})
        == 25
    )

    assert (
        len(
            {
                doc["document_no"]
                for doc in customers
                if re.fullmatch(r"[1-9]\d{7}", doc["document_no"])
            }
        )
        == 4000
    )
    for field, non_null_rate in [
        ("phone", 0.5),
        ("birth_date", 0.3),
        ("favorite_code", 0.7),
    ]:
        assert mean(doc[field] is not None for doc in customers) == pytest.approx(
            non_null_rate, abs=0.035
        )
    assert all(
        "1936-06-09" <= doc["birth_date"] <= "2008-06-09"
        for doc in customers
        if doc["birth_date"]
    )
    assert (
        len(
            {
                (doc["address"]["district_name"], doc["address"]["postal_code"])
                for doc in customers
            }
        )
        == 4
    )


def test_empty_stores_table_generates_no_documents(spark, empty_data):
    assert generate_documents(spark, empty_data).isEmpty()


def test_generating_from_reference_tables_alone_requires_store_count(
    spark, tiny_data, tmp_path
):
    for name in ("streets", "recipe_lines"):
        shutil.copy(f"{tiny_data}/{name}.parquet", tmp_path)
    with pytest.raises(ValueError, match="stores"):
        generate_dataset(spark, str(tmp_path))
