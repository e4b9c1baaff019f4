"""Tests for the output that load and export jobs write to their destination."""

import csv
import json
from datetime import date
from graphlib import CycleError
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support.results import query_duckdb, collect_sorted_tuples
from tests.support.tables import make_df
from tillworks.model.schemas import RELATIONAL_TABLES
from tillworks.operators.integrity import with_failed_rules
from tillworks.operators.rules import (
    Check,
    ConstraintViolation,
    ForeignKey,
    GroupCap,
    Required,
    Unique,
    topological_levels,
)
from tillworks.plans.checks import declared
from tillworks.plans.loads import exchange
from tillworks.plans.loads.atomic import LoadCounts, load_atomically
from tillworks.plans.loads.bootstrap import database_bootstrap
from tillworks.plans.loads.screening import sales_load
from tillworks.sources.destination import Destination, PendingSnapshot


def list_table_files(version, table, suffix):
    return [
        file
        for path in version.paths(table)
        for file in Path(urlparse(path).path).glob(f"*.{suffix}")
    ]


def test_with_failed_rules_lists_all_violations_per_row(either_spark):
    people = [
        (1, "a", 5, "x"),
        (1, "a", 5, "x"),
        (2, "a", None, "y"),
        (3, "a", 1, None),
        (4, "a", 1, None),
    ]
    people += [(5, "b", -1, "z"), (5, None, 1, "z"), (None, None, 1, None)]
    rules = [
        Unique("id", ("id",), primary=True),
        Required("age"),
        Check("age", "age > 0"),
        Unique("mail", ("mail",)),
        ForeignKey(("club",), "clubs", parent_columns=("name",)),
        GroupCap("club_full", ("club",), 2, admit_by=("id",)),
    ]
    people_df = make_df(
        either_spark, "id int, club string, age int, mail string", people
    )
    parents = {"clubs": make_df(either_spark, "name string", [("a",), ("a",), (None,)])}
    assert [
        (row[0], row[-1])
        for row in collect_sorted_tuples(
            with_failed_rules(people_df, rules, parents, drop_copies=True)
        )
    ] == [
        (None, ["id_key_incomplete"]),
        (1, []),
        (2, ["age_missing"]),
        (3, []),
        (4, ["club_full"]),
        (5, ["id_repeated", "mail_repeated"]),
        (5, ["id_repeated", "age_invalid", "mail_repeated", "club_not_in_clubs"]),
    ]


def test_cyclic_foreign_keys_raise_cycle_error():
    with pytest.raises(CycleError):
        list(
            topological_levels(
                {"a": [ForeignKey(("id",), "b")], "b": [ForeignKey(("id",), "a")]}
            )
        )


def test_rejected_or_interrupted_load_preserves_previous_tables(
    spark, output_dir, monkeypatch
):
    rules = {
        "parents": [Unique("id", ("id",), primary=True)],
        "children": [ForeignKey(("id",), "parents")],
    }
    destination = Destination(spark, output_dir)
    load_atomically(
        {"parents": spark.range(2), "children": spark.range(1)}, rules, destination
    )

    load_counts = load_atomically(
        {"parents": spark.range(3), "children": spark.range(5)}, rules, destination
    )
    assert load_counts == {"parents": LoadCounts(3, 0), "children": LoadCounts(5, 2)}

    monkeypatch.setattr(PendingSnapshot, "publish", lambda snapshot: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        load_atomically(
            {"parents": spark.range(9), "children": spark.range(9)}, rules, destination
        )
    assert {name: df.count() for name, df in destination.current().items()} == {
        "parents": 2,
        "children": 1,
    }


def test_sales_load_is_idempotent_and_records_quarantine_reasons(
    spark, tiny_data, output_dir
):
    assert collect_sorted_tuples(
        sales_load(spark, tiny_data, output_dir)
    ) == collect_sorted_tuples(sales_load(spark, tiny_data, output_dir))
    loaded = Destination(spark, output_dir).current()
    reasons = [
        row.failed_rules for row in loaded["purchase_lines_quarantine"].collect()
    ]
    assert all(reasons) and ["purchase_id_not_in_purchases"] in reasons
    assert "failed_rules" not in loaded["purchase_lines"].columns


def test_bootstrap_loads_only_valid_rows_and_skips_rerun(
    spark, awkward_data, empty_data, output_dir
):
    report = collect_sorted_tuples(database_bootstrap(spark, awkward_data, output_dir))
    metrics = {(section, subject): value for section, subject, value in report}
    assert all(
        metrics["rows_loaded", name] and metrics["rows_quarantined", name]
        for name in RELATIONAL_TABLES
    )
    assert metrics["next_id", "customer_id"] == 1200
    assert sum(section == "violations" for section, _ in metrics) == 11
    for check in (
        declared.check_group_caps,
        declared.check_foreign_keys,
        declared.check_row_rules,
    ):
        assert collect_sorted_tuples(check(spark, output_dir)) == []
    assert (
        collect_sorted_tuples(
            declared.check_unique_keys(spark, output_dir, distrust_source=True)
        )
        == []
    )

    assert (
        collect_sorted_tuples(database_bootstrap(spark, empty_data, output_dir))
        == report
    )
    assert Destination(spark, output_dir).current().number == 1


def test_strict_bootstrap_loads_nothing_on_constraint_violation(spark, output_dir):
    tables = {name: make_df(spark, name, []) for name in RELATIONAL_TABLES}
    tables["streets"] = make_df(spark, "streets", [(1, "Via", 1, "Belmora", "0310")])
    tables["stores"] = make_df(
        spark, "stores", [("A", 404, "a@x.example", "1", date(2020, 1, 1))]
    )
    with pytest.raises(ConstraintViolation, match="'stores': 1"):
        database_bootstrap(spark, tables, output_dir, strict=True)
    assert not Destination(spark, output_dir).current()


def test_csv_export_is_readable_by_standard_csv_parser(spark, awkward_data, output_dir):
    exchange.dataset_csv_export(spark, awkward_data, output_dir)
    exported = Destination(spark, output_dir).current()
    assert set(exported) == set(RELATIONAL_TABLES)
    last_names = {}
    for file in list_table_files(exported, "store_customers", "csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            last_names |= {
                int(row["customer_id"]): row["last_name"]
                for row in csv.DictReader(csv_file)
            }
    assert last_names == {
        row["customer_id"]: row["last_name"]
        for row in query_duckdb(awkward_data, "FROM store_customers")
    }


def test_export_with_row_count_mismatch_is_not_published(spark, output_dir):
    # A row whose only column is null is written as a blank line, which CSV readers skip.
    destination = Destination(spark, output_dir)
    with pytest.raises(exchange.ExportRowCountMismatch):
        exchange.export_with_validation(
            {"t": make_df(spark, "only string", [("a",), (None,)])}, destination, "csv"
        )
    assert not destination.current()


def test_json_export_omits_null_fields(spark, awkward_data, output_dir):
    def assert_no_nulls(json_object):
        assert None not in json_object.values()
        return json_object

    exchange.document_collections_load(spark, awkward_data, output_dir)
    exported = Destination(spark, output_dir).current()
    for name in exported:
        lines = [
            line
            for file in list_table_files(exported, name, "json")
            for line in file.read_bytes().splitlines()
        ]
        documents = [json.loads(line, object_hook=assert_no_nulls) for line in lines]
        assert len(documents) == len(query_duckdb(awkward_data, f"FROM {name}"))
