"""Tests for inserts, updates and deletes on tables and documents, including idempotency."""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.support.results import (
    assert_same_rows,
    records,
    query_duckdb,
    collect_sorted_tuples,
)
from tests.support.tables import make_df
from tillworks.jobs import equivalent_sql
from tillworks.operators import deletes, documents
from tillworks.operators.rules import ConstraintViolation, ForeignKey, OnDelete
from tillworks.plans.changes.deletes import delete_cascade, delete_set_null
from tillworks.plans.changes.inserts import (
    admit_with_cap,
    assign_surrogate_keys,
    product_upsert,
)
from tillworks.plans.documents import maintenance
from tillworks.plans.documents.building import customer_docs_upsert
from tillworks.plans.documents.rankings import favorite_ranking
from tillworks.sources.destination import Destination
from tillworks.sources.tables import open_tables


def open_tables_with_overlay(spark, data_dir, output_dir):
    return {**open_tables(spark, data_dir), **open_tables(spark, output_dir)}


def make_parent_child_tables(spark):
    return {
        "parents": spark.range(1, 3),
        "children": make_df(
            spark,
            "first bigint, second bigint",
            [(1, 1), (2, 1), (1, 2), (2, 2), (None, 9)],
        ),
    }


def references(first_on_delete, second_on_delete):
    actions = {"first": first_on_delete, "second": second_on_delete}
    return {
        "parents": [],
        "children": [
            ForeignKey((name,), "parents", action, ("id",))
            for name, action in actions.items()
        ],
    }


def test_row_matched_by_two_cascades_is_deleted_once(spark):
    rules = references(OnDelete.CASCADE, OnDelete.CASCADE)
    deletion = deletes.cascade_delete(
        make_parent_child_tables(spark), rules, "parents", F.col("id") == 1
    )
    assert collect_sorted_tuples(deletion.removed["children"]) == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]
    assert collect_sorted_tuples(deletion.remaining["children"]) == [(None, 9), (2, 2)]


def test_cascade_order_ignores_non_cascading_foreign_keys(spark):
    rules = references(OnDelete.CASCADE, OnDelete.RESTRICT)
    rules["parents"] = [ForeignKey(("id",), "children", OnDelete.SET_NULL, ("second",))]
    deletion = deletes.cascade_delete(
        make_parent_child_tables(spark), rules, "parents", F.col("id") == 1
    )
    assert collect_sorted_tuples(deletion.remaining["children"]) == [
        (None, 9),
        (2, 1),
        (2, 2),
    ]


@pytest.mark.parametrize(
    ("rule", "blocking_rows"), [(OnDelete.RESTRICT, 2), (OnDelete.NO_ACTION, 1)]
)
def test_only_restrict_counts_cascade_deleted_children_as_blocking(
    spark, rule, blocking_rows
):
    tables = make_parent_child_tables(spark)
    rules = references(OnDelete.CASCADE, rule)
    [(_, _, blocked_df)] = deletes.find_blocking_references(
        tables,
        rules,
        deletes.cascade_delete(tables, rules, "parents", F.col("id") == 1),
    )
    assert collect_sorted_tuples(blocked_df) == [(1, blocking_rows)]


def test_set_null_clears_all_references_to_deleted_row(spark):
    tables = make_parent_child_tables(spark)
    rules = references(OnDelete.SET_NULL, OnDelete.SET_NULL)
    updated_tables = deletes.apply_set_null(
        tables,
        rules,
        deletes.cascade_delete(tables, rules, "parents", F.col("id") == 1),
    )
    assert collect_sorted_tuples(updated_tables["children"]) == [
        (None, None, True),
        (None, 2, True),
        (None, 9, False),
        (2, None, True),
        (2, 2, False),
    ]


def test_delete_cascade_is_idempotent(spark, awkward_data, output_dir):
    first_run = collect_sorted_tuples(delete_cascade(spark, awkward_data, output_dir))
    assert all(deleted for _, _, deleted, _ in first_run)
    assert collect_sorted_tuples(delete_cascade(spark, output_dir, output_dir)) == [
        (name, n, 0, n) for name, _, _, n in first_run
    ]


def test_delete_set_null_publishes_products_and_customers_together(
    spark, awkward_data, output_dir
):
    assert delete_set_null(spark, awkward_data, output_dir).where("cleared").count()
    published = open_tables(spark, output_dir)
    assert (
        published["store_customers"].columns
        == open_tables(spark, awkward_data)["store_customers"].columns
    )
    expected_products = query_duckdb(
        awkward_data, "FROM products WHERE price_per_kg >= 3000 OR price_per_kg IS NULL"
    )
    assert_same_rows(records(published["products"]), expected_products)


@pytest.mark.parametrize(
    ("merge", "outcomes"),
    [(product_upsert, {"unchanged"}), (customer_docs_upsert, {"kept", "updated"})],
)
def test_upsert_is_idempotent(spark, tiny_data, output_dir, merge, outcomes):
    first_run_df = merge(spark, tiny_data, output_dir)
    second_run_df = merge(
        spark, open_tables_with_overlay(spark, tiny_data, output_dir), output_dir
    )
    assert_same_rows(
        records(second_run_df.drop("outcome")), records(first_run_df.drop("outcome"))
    )
    assert {row.outcome for row in second_run_df.collect()} == outcomes


@pytest.mark.parametrize(
    "job",
    [
        maintenance.product_docs_maintenance,
        maintenance.customer_docs_maintenance,
        maintenance.rankings_after_maintenance,
    ],
)
def test_in_place_maintenance_is_idempotent(spark, awkward_data, output_dir, job):
    raw_tables = open_tables(spark, awkward_data)
    Destination(spark, output_dir).replace(
        {name: raw_tables[name] for name in ("customer_docs", "product_docs")}
    )
    job(spark, output_dir, output_dir)
    assert_same_rows(
        records(job(spark, output_dir, output_dir)),
        query_duckdb(awkward_data, equivalent_sql(job)),
    )


@pytest.mark.parametrize(("next_id", "first_new"), [(3, 8), (20, 20)])
def test_surrogate_keys_respect_max_existing_id_and_counter(spark, next_id, first_new):
    tables = {
        "store_customers": make_df(spark, "store_customers", [(7,)]),
        "customer_docs": make_df(spark, "customer_docs", [(50,), (-1,)]),
        "id_counters": make_df(
            spark,
            "column_name string, next_id bigint",
            [("customer_id", next_id), ("x", 99)],
        ),
    }
    assert collect_sorted_tuples(assign_surrogate_keys(spark, tables)) == [
        (-1, first_new),
        (50, first_new + 1),
    ]


def test_admit_with_cap_enforces_store_limit_and_strict_mode_is_atomic(spark):
    tables = {
        "store_customers": make_df(
            spark, "store_customers", [{"store_id": "A", "document_no": "1"}]
        ),
        "customer_docs": make_df(
            spark,
            "customer_docs",
            [(9, "A"), (4, "A"), (1, "A", None, None, "1"), (2,)],
        ),
    }
    assert collect_sorted_tuples(admit_with_cap(spark, tables, limit=2)) == [
        (4, "A", 2, True),
        (9, "A", 3, False),
    ]
    assert admit_with_cap(spark, tables, limit=3, strict=True).count() == 2
    with pytest.raises(ConstraintViolation):
        admit_with_cap(spark, tables, limit=2, strict=True)


@pytest.mark.parametrize(
    ("own_store", "once", "pairs"),
    [(False, False, 6), (True, False, 2), (False, True, 2), (True, True, 1)],
)
def test_favorite_ranking_supports_same_store_join_and_deduplication(
    spark, own_store, once, pairs
):
    customers = [{"store_id": store, "favorite_code": "D-01"} for store in ("A", None)]
    products = [(n, store, "D-01", "Uno") for n, store in enumerate("AAB")]
    tables = {
        "customer_docs": make_df(spark, "customer_docs", customers),
        "product_docs": make_df(spark, "product_docs", products),
    }
    assert collect_sorted_tuples(favorite_ranking(spark, tables, own_store, once)) == [
        ("Uno", None, "D-01", pairs, 1)
    ]


def test_push_creates_missing_parent_structs_only_in_matching_documents(spark):
    docs_df = make_df(spark, "product_docs", [(1,), (2,)])
    updated_df = documents.push(
        docs_df, F.col("doc_id") == 1, "filling.ingredients", {"ingredient_name": "Sal"}
    )
    salt = Row(ingredient_name="Sal", quantity_kg=None)
    assert collect_sorted_tuples(updated_df.select("doc_id", "filling")) == [
        (1, Row(filling_name=None, ingredients=[salt])),
        (2, None),
    ]


def test_first_match_condition_selects_lowest_matching_id_if_any(spark):
    docs_df = make_df(spark, "product_docs", [(7, "A"), (3, "A"), (1, None)])
    for store, remaining_ids in [("A", [(1,), (7,)]), ("B", [(1,), (3,), (7,)])]:
        condition = documents.first_match_condition(docs_df, F.col("store_id") == store)
        assert (
            collect_sorted_tuples(documents.delete(docs_df, condition).select("doc_id"))
            == remaining_ids
        )


def test_insert_allows_missing_and_reordered_fields_but_rejects_unknown_fields(spark):
    docs_df = make_df(spark, "product_docs", [(7,)])
    result_df = documents.insert(
        docs_df, [{"kind": "S", "store_id": "A"}, {"filling": {"ingredients": []}}]
    )
    assert collect_sorted_tuples(
        result_df.select("doc_id", "store_id", "filling.ingredients")
    ) == [
        (7, None, None),
        (8, "A", None),
        (9, None, []),
    ]
    with pytest.raises(ValueError, match="grams"):
        documents.insert(docs_df, [{"filling": {"ingredients": [{"grams": 5}]}}])
