"""Tests for the output that version-unaware readers see after a job is rerun."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support.plans import measure_execution
from tests.support.results import assert_same_rows, records, collect_sorted_tuples
from tests.support.tables import write_tables
from tillworks.plans.cache import feeds
from tillworks.plans.documents.maintenance import product_docs_maintenance
from tillworks.plans.documents.rankings import favorite_ranking
from tillworks.plans.loads import exchange
from tillworks.plans.marts.customer_layout import customer_key_layout
from tillworks.plans.questions.customers import frequent_buyers
from tillworks.sources.destination import Destination
from tillworks.sources.formats import read_files
from tillworks.sources.tables import open_table


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (exchange.dataset_csv_export, "store_customers.csv"),
        (exchange.document_collections_load, "product_docs.json"),
        (feeds.cache_warm_load, "cache_entries.parquet"),
        (feeds.production_queue_feed, "queue_messages.parquet"),
    ],
)
def test_folder_contains_only_latest_export(
    spark, tiny_data, awkward_data, output_dir, job, folder
):
    job(spark, tiny_data, output_dir)
    latest_df = job(spark, awkward_data, output_dir)
    files = [str(path) for path in Path(output_dir, folder).rglob("part-*")]
    assert_same_rows(
        records(read_files(spark, files, folder.partition(".")[2], latest_df.schema)),
        records(latest_df),
    )


def test_interrupted_export_preserves_previous_export(spark, output_dir, monkeypatch):
    destination = Destination(spark, output_dir)

    def count_exported_and_published_rows():
        return (
            len(pq.read_table(f"{output_dir}/t.parquet")),
            destination.current()["t"].count(),
        )

    first_version = destination.replace({"t": spark.range(1)}, export=True)
    destination.draft().write("t", spark.range(2), export=True)
    assert count_exported_and_published_rows() == (1, 1)
    with monkeypatch.context() as crash_after_manifest:
        crash_after_manifest.setattr(Destination, "show_exports", lambda *_: None)
        destination.replace({"t": spark.range(3)}, export=True)
    assert count_exported_and_published_rows() == (1, 3)
    destination.replace({"t": spark.range(4)}, export=True)
    assert (
        count_exported_and_published_rows() == (4, 4)
        and first_version["t"].count() == 1
    )


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "t.csv").write_text("kept")
    with pytest.raises(FileExistsError):
        Destination(spark, str(tmp_path)).replace(
            {"t": spark.range(1)}, "csv", export=True
        )
    assert (tmp_path / "t.csv").read_text() == "kept"


def test_layout_keeps_two_catalog_tables_and_splits_hot_key_across_files(
    spark, tmp_path, output_dir
):
    purchases = [(n, n) if n % 3 else (0, 0) for n in range(12_000)]
    data_dir = write_tables(
        tmp_path, {"purchases": purchases, "store_customers": [(0, "A"), (1, "A")]}
    )
    initial_table_count = len(spark.catalog.listTables())
    for num_buckets in (5, 12):
        assert collect_sorted_tuples(
            customer_key_layout(spark, data_dir, output_dir, num_buckets)
        ) == [("A", 2, 2, 2, None)]
    assert len(spark.catalog.listTables()) == initial_table_count + 2
    table_path = Path(
        urlparse(Destination(spark, output_dir).current().paths("purchases")[0]).path
    )
    assert (
        max(pq.read_metadata(file).num_rows for file in table_path.glob("part-*"))
        <= 1.1 * len(purchases) / 12
    )


def test_layout_write_tasks_are_balanced(spark, tmp_path, output_dir):
    purchases = [(n, n if n % 3 else 0) for n in range(12_000)]
    data_dir = write_tables(
        tmp_path / "data", {"purchases": purchases, "store_customers": [(0, "A")]}
    )
    metrics = measure_execution(
        spark, tmp_path, lambda: customer_key_layout(spark, data_dir, output_dir, 12)
    )
    assert metrics.rows_written >= len(purchases)
    assert metrics.most_written_by_one_task <= 1.5 * len(purchases) / 12


def test_layout_balances_scan_tasks_and_skips_pages_on_point_lookups(
    spark, tmp_path, output_dir
):
    session = spark.newSession()
    for name, value in {
        "spark.sql.files.maxPartitionBytes": "64k",
        "parquet.page.row.count.limit": "200",
    }.items():
        session.conf.set(name, value)
    purchases = [(n, 2 * n if n % 3 else 0) for n in range(48_000)]
    customers = [
        (customer_id, "A")
        for customer_id in {customer_id for _, customer_id in purchases}
    ]
    data_dir = write_tables(
        tmp_path / "data", {"purchases": purchases, "store_customers": customers}
    )
    customer_key_layout(session, data_dir, output_dir, 12)

    def measure_query(name, build_df):
        (tmp_path / name).mkdir()
        return measure_execution(session, tmp_path / name, lambda: build_df().collect())

    def make_customer_query(customer_id):
        return lambda: open_table(session, output_dir, "purchases").where(
            f"customer_id = {customer_id}"
        )

    assert (
        measure_query(
            "report", lambda: frequent_buyers(session, output_dir)
        ).most_read_by_one_task
        < len(purchases) / 10
    )
    assert (
        collect_sorted_tuples(frequent_buyers(session, output_dir))
        == collect_sorted_tuples(frequent_buyers(session, data_dir))
        == [(0, 16_000)]
    )
    assert 0 < measure_query("known", make_customer_query(40_000)).rows_read <= 400
    assert measure_query("unknown", make_customer_query(40_001)).rows_read == 0


def test_publishing_to_extract_folder_shadows_only_published_table(
    spark, awkward_data, tmp_path, output_dir
):
    extracts_dir = str(shutil.copytree(awkward_data, tmp_path / "extracts"))
    updated_docs = records(product_docs_maintenance(spark, extracts_dir, extracts_dir))
    assert_same_rows(
        records(open_table(spark, extracts_dir, "product_docs")), updated_docs
    )
    assert favorite_ranking(spark, extracts_dir).count()

    product_docs_maintenance(spark, extracts_dir, output_dir)
    assert_same_rows(
        records(open_table(spark, output_dir, "product_docs")), updated_docs
    )
