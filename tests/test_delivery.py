"""Tests for ingesting CSV from external systems. All files are synthetic, and malformed data is intentional."""

import csv
import gzip
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests.support.results import collect_sorted_tuples
from tests.test_destination import EDGE_CASE_TEXTS
from tillworks.plans.loads.delivered import DELIVERED_TABLES, csv_delivery_load
from tillworks.plans.reports import sales
from tillworks.runtime.scratch import scratch_scope
from tillworks.sources.delivery import MissingColumn, read_delivery, read_strict
from tillworks.sources.destination import Destination
from tillworks.sources.tables import open_tables


def write_csv(path, rows, opener=open, encoding="utf-8", **dialect):
    path.parent.mkdir(exist_ok=True)
    with opener(path, "wt", newline="", encoding=encoding) as file:
        csv.writer(file, **dialect).writerows(rows)


@pytest.fixture
def delivery(tiny_data, tmp_path):
    for name in DELIVERED_TABLES:
        table = pq.read_table(f"{tiny_data}/{name}.parquet")
        rows = [table.column_names, *(list(row.values()) for row in table.to_pylist())]
        write_csv(tmp_path / "delivery" / f"{name}.csv", (row[::-1] for row in rows))
    return tmp_path / "delivery"


def test_resolves_columns_by_file_header_and_preserves_text(spark, tmp_path):
    rows = [
        (n, text, text) for n, text in enumerate([*EDGE_CASE_TEXTS, "ends\r", None])
    ]
    write_csv(
        tmp_path / "first part.csv",
        [("id", "head", "tail"), *rows],
        encoding="utf-8-sig",
    )
    reordered = [
        ("tail", "extra", "id", "head"),
        *((tail, "x", n, head) for n, head, tail in rows),
    ]
    write_csv(
        tmp_path / "second.csv.gz",
        reordered,
        gzip.open,
        lineterminator="\n",
        quoting=csv.QUOTE_ALL,
    )
    result_df = read_strict(spark, [str(tmp_path)], "id int, head string, tail string")
    assert collect_sorted_tuples(result_df) == [row for row in rows for _ in range(2)]


def test_malformed_records_are_flagged_regardless_of_column_pruning(spark, tmp_path):
    lines = [
        "id,price,time",
        "1,2.50,2026-01-02 03:04:05.5",
        "2,,",
        "3,1",
        "4,1,,",
        "5,n/a,2026",
        " 6,1.005,",
        "7,123456789,",
    ]
    (tmp_path / "sales.csv").write_bytes(
        "".join(f"{line}\r\n" for line in lines).encode()
    )
    schema = "id bigint, price decimal(10,2), time timestamp_ntz"
    records_df = read_delivery(spark, [str(tmp_path)], schema)
    assert collect_sorted_tuples(
        records_df.where("reason IS NULL").select("id", "price", "time")
    ) == [
        (1, Decimal("2.50"), datetime(2026, 1, 2, 3, 4, 5, 500_000)),
        (2, None, None),
    ]
    assert collect_sorted_tuples(
        records_df.where("reason IS NOT NULL").select("record_text", "reason")
    ) == [
        (" 6,1.005,", "unconvertible id, price"),
        ("3,1", "wrong field count"),
        ("4,1,,", "wrong field count"),
        ("5,n/a,2026", "unconvertible price, time"),
        ("7,123456789,", "unconvertible price"),
    ]
    with pytest.raises(SparkRuntimeException, match="wrong field count"):
        read_strict(spark, [str(tmp_path)], schema).count()


@pytest.mark.parametrize("condition", ["price IS NOT NULL", "price > 0", "id = 1"])
def test_strict_read_fails_on_malformed_record_even_when_filtered_out(
    spark, tmp_path, condition
):
    write_csv(tmp_path / "prices.csv", [("id", "price"), (1, 2), (2, "n/a")])
    with pytest.raises(SparkRuntimeException, match="unconvertible price"):
        read_strict(spark, [str(tmp_path)], "id int, price decimal(10,2)").where(
            condition
        ).count()


def test_reports_match_across_source_csv_delivery_and_loaded_tables(
    spark, tiny_data, delivery, output_dir
):
    control_totals = collect_sorted_tuples(
        csv_delivery_load(spark, str(delivery), output_dir)
    )
    assert (
        collect_sorted_tuples(csv_delivery_load(spark, str(delivery), output_dir))
        == control_totals
    )
    ids = pq.read_table(f"{tiny_data}/purchases.parquet")["purchase_id"].to_pylist()
    assert (
        "purchases",
        "purchase_id",
        len(ids),
        0,
        len(ids),
        sum(ids),
    ) in control_totals
    for report in (sales.top_by_volume, sales.average_ticket):
        original, loaded, delivered = (
            collect_sorted_tuples(report(spark, data_dir))
            for data_dir in (tiny_data, output_dir, delivery)
        )
        assert original == loaded == delivered


def test_table_opened_in_scratch_scope_is_readable_after_scope_exits(spark, delivery):
    tables = open_tables(spark, delivery)
    with scratch_scope():
        product_count = tables["products"].count()
    assert tables["products"].count() == product_count


def test_missing_declared_column_aborts_entire_load(spark, delivery, output_dir):
    write_csv(
        delivery / "purchases.csv", [("purchase_id", "customer_id", "received_at")]
    )
    with pytest.raises(MissingColumn, match="purchases.csv lacks purchased_at"):
        csv_delivery_load(spark, str(delivery), output_dir)
    assert not Destination(spark, output_dir).current()
