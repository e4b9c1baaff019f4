"""Tests for loading CSV with schema inference. All files are synthetic, and malformed data is intentional."""

import gzip
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support.results import collect_sorted_tuples
from tests.test_delivery import write_csv
from tillworks.plans.loads.delivered import csv_schemaless_load
from tillworks.plans.reports.sales import seasonality, top_by_volume
from tillworks.sources.formats import read_csv_by_name
from tillworks.sources.tables import open_table, open_tables

# Each case is (value in the first file, value in the second file, expected merged type).
TYPE_MERGE_CASES = [
    ("1", "-9223372036854775808", "bigint"),
    ("1", "9223372036854775808", "string"),
    ("-12345", "0.125", "decimal(8,3)"),
    ("9223372036854775807", "0." + "1" * 19, "decimal(38,19)"),
    ("9223372036854775807", "0." + "1" * 20, "string"),
    ("1", "007", "string"),
    ("1", " 2", "string"),
    ("1", "2\n", "string"),
    ("1", "+2", "string"),
    ("1", "1e3", "string"),
    ("1.5", "2.", "string"),
    ("1", "٣", "string"),
    ("2024-02-29", "", "date"),
    ("2024-02-29", "2023-02-29", "string"),
    ("2024-02-29", "2024", "string"),
    ("2026-03-08 02:30:00", "2026-01-02T03:04:05.000006", "timestamp_ntz"),
    ("2026-03-08 02:30:00", "2026-01-02 03:04:05.0000006", "string"),
    ("2026-03-08 02:30:00", "2026-01-02", "string"),
    ("", "", "string"),
]


def test_merges_types_losslessly_across_files_with_different_headers(spark, tmp_path):
    columns = [f"c{i}" for i in range(len(TYPE_MERGE_CASES))]
    first_row, second_row, types = zip(*TYPE_MERGE_CASES)
    write_csv(tmp_path / "one.csv", [["file", *columns], [1, *first_row]])
    write_csv(
        tmp_path / "deeper" / "two.csv",
        [[*columns[-2::-1], "file"], [*second_row[-2::-1], 2]],
    )
    df = read_csv_by_name(spark, str(tmp_path))
    assert df.dtypes == [("file", "bigint"), *zip(columns, types)]
    parsers = {
        "bigint": int,
        "decimal": Decimal,
        "date": date.fromisoformat,
        "string": str,
    }
    parsers["timestamp_ntz"] = datetime.fromisoformat
    assert collect_sorted_tuples(df) == [
        (
            file_no,
            *(
                parsers[dtype.partition("(")[0]](text) if text else None
                for text, dtype in zip(raw_row, types)
            ),
        )
        for file_no, raw_row in enumerate([first_row, second_row], 1)
    ]


def test_load_accepts_arbitrary_table_and_column_names_and_overwrites_on_rerun(
    spark, tmp_path, output_dir
):
    input_dir = tmp_path / "delivery"
    prices = [
        ["a.b", "`", "reason", "fields"],
        ["0.0004", "é", "x", "2"],
        ["0.0004", "", "", "3"],
    ]
    write_csv(input_dir / "Price list [2].CSV.gz", prices, gzip.open)
    write_csv(
        input_dir / "visits" / "a.csv",
        [["id", "ID", "id", ""], [1, "1970-01-03", "x", 5], ["too short"]],
    )
    write_csv(input_dir / "visits" / "b.csv", [["ID"], ["1969-12-31"], [""]])
    (input_dir / "no files").mkdir()
    (input_dir / "read me.txt").write_text("not a table")
    expected = [
        ("Price list [2]", "`", "text", 2, 1, 1),
        ("Price list [2]", "a.b", "decimal", 2, 2, Decimal("0.001")),
        ("Price list [2]", "fields", "integer", 2, 2, 5),
        ("Price list [2]", "reason", "text", 2, 1, 1),
        ("visits", "", "integer", 3, 1, 5),
        ("visits", "ID", "date", 3, 2, 1),
        ("visits", "id", "integer", 3, 1, 1),
        ("visits", "id_3", "text", 3, 1, 1),
    ]
    for _ in range(2):
        assert (
            collect_sorted_tuples(
                csv_schemaless_load(spark, str(input_dir), output_dir)
            )
            == expected
        )
    output_tables = open_tables(spark, output_dir)
    assert output_tables["visits"].columns == ["id", "ID_2", "id_3", "_2"]
    assert collect_sorted_tuples(
        output_tables["visits_quarantine"].drop("source_file")
    ) == [("too short", "wrong field count")]


def test_empty_directory_and_header_only_file_load_no_rows(spark, tmp_path):
    assert read_csv_by_name(spark, str(tmp_path), "id int").collect() == []
    assert csv_schemaless_load(spark, str(tmp_path)).collect() == []
    write_csv(tmp_path / "visits.csv", [["id"]])
    assert collect_sorted_tuples(csv_schemaless_load(spark, str(tmp_path))) == [
        ("visits", "id", "text", 0, 0, 0)
    ]


def test_loads_wide_table(spark, tmp_path):
    write_csv(tmp_path / "wide.csv", [[f"c{n}" for n in range(300)], range(300)])
    assert sorted(
        row.control_total for row in csv_schemaless_load(spark, str(tmp_path)).collect()
    ) == list(range(300))


def test_rejects_table_name_that_collides_with_quarantine_table(spark, tmp_path):
    for name in ("visits", "visits_quarantine"):
        write_csv(tmp_path / f"{name}.csv", [["id"], [1]])
    with pytest.raises(ValueError, match="visits_quarantine"):
        csv_schemaless_load(spark, str(tmp_path))


def test_reports_match_on_inferred_and_declared_schemas(
    spark, tiny_data, tmp_path, output_dir
):
    for name in ("products", "purchases", "purchase_lines"):
        table = pq.read_table(f"{tiny_data}/{name}.parquet")
        rows = [table.column_names, *(row.values() for row in table.to_pylist())]
        write_csv(tmp_path / "delivery" / f"{name}.csv", rows)
    csv_schemaless_load(spark, str(tmp_path / "delivery"), output_dir, find_times=True)
    for report in (top_by_volume, seasonality):
        assert collect_sorted_tuples(
            report(spark, output_dir)
        ) == collect_sorted_tuples(report(spark, tiny_data))


def test_open_table_infers_schema_for_undeclared_table(spark, tmp_path):
    write_csv(
        tmp_path / "suppliers.csv",
        [["id", "since", "postal_code"], [1, "2020-01-02", "0310"]],
    )
    spark.range(1).write.parquet(str(tmp_path / "numbers.parquet"))
    assert collect_sorted_tuples(open_table(spark, tmp_path, "suppliers")) == [
        (1, date(2020, 1, 2), "0310")
    ]
    assert collect_sorted_tuples(open_table(spark, tmp_path, "numbers")) == [(0,)]
