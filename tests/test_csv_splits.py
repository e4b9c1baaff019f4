"""Tests for reading one CSV file in parallel splits. All files are synthetic, and malformed data is intentional."""

import csv
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tests.support.plans import measure_execution
from tests.support.results import collect_sorted_tuples
from tests.test_destination import EDGE_CASE_TEXTS
from tillworks.plans.loads.delivered import csv_large_file_load
from tillworks.sources.csv_files import CsvFiles, UnreadableHeader
from tillworks.sources.csv_framing import LineReader
from tillworks.sources.delivery import read_delivery, read_strict
from tillworks.sources.tables import open_tables

SCHEMA = "id bigint, name string, code string, note string"
TEXTS = [
    *EDGE_CASE_TEXTS[:-1],
    "a\n\nb\n",
    ",\n",
    '"\n"',
    "7,looks,like,a record",
    *["plain"] * 25,
]
FIELD_STRATEGY = st.text('a,"\r\n', max_size=6)


def session_with_split_size(spark, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    return session


def to_csv_record(fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def parse_unsplit(lines, num_fields, max_record_bytes):
    return list(
        LineReader(lines, num_fields, max_record_bytes, ends_file=True).records()
    )


def write_malformed_csv(path, num_records, seed):
    """Write a CSV with about one in six records truncated in the third field, and return the expected load results."""
    rng = random.Random(seed)
    lines = ["id,name,code,note"]
    expected = []
    for record_no in range(1, num_records + 1):
        fields = [record_no, *rng.choices(TEXTS, k=3)]
        is_truncated = rng.random() < 1 / 6
        lines.append(
            to_csv_record(fields[:2]) + ',"?' if is_truncated else to_csv_record(fields)
        )
        expected.append(
            (record_no, "quarantined", *[None] * 4)
            if is_truncated
            else (record_no, "loaded", *fields)
        )
    path.write_bytes(
        "".join(line + rng.choice(["\n", "\r\n"]) for line in lines).encode()
    )
    return expected


@settings(max_examples=500, deadline=None)
@given(
    st.integers(1, 3).flatmap(
        lambda num_fields: st.lists(
            st.tuples(*[FIELD_STRATEGY] * num_fields), min_size=1
        )
    )
)
def test_valid_csv_records_round_trip(rows):
    records = [to_csv_record(row).encode() for row in rows]
    assert (
        parse_unsplit(b"\r\n".join(records).split(b"\n"), len(rows[0]), 1000) == records
    )


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.text('a,"', max_size=5), max_size=30),
    st.integers(1, 3),
    st.integers(1, 40),
    st.data(),
)
def test_unambiguous_record_boundary_matches_unsplit_parse(
    text_lines, num_fields, max_record_bytes, data
):
    lines = [text.encode() for text in text_lines]
    split_start, split_end = sorted(
        data.draw(st.integers(0, len(lines))) for _ in range(2)
    )
    all_records = parse_unsplit(lines, num_fields, max_record_bytes)
    record_starts = [0]
    for record in all_records:
        record_starts.append(record_starts[-1] + 1 + record.count(b"\n"))
    assert record_starts[-1] == len(lines)

    reader = LineReader(
        lines[split_start:split_end], num_fields, max_record_bytes, ends_file=False
    )
    if (offset := reader.certain_start()) is not None:
        record_index = record_starts.index(split_start + offset)
        assert (
            parse_unsplit(
                lines[: split_start + len(reader.ahead)], num_fields, max_record_bytes
            )[:record_index]
            == all_records[:record_index]
        )
        reader.take(offset)
        split_records = list(reader.records())
        assert (
            split_records
            == all_records[record_index : record_index + len(split_records)]
        )


def test_truncated_record_followed_by_malformed_record_preserves_valid_records():
    records = [b'1,"cut', b"too short", b"3,good,good", b'4,"\n",good', b"5,good,good"]
    assert parse_unsplit(b"\n".join(records).split(b"\n"), 3, 1000) == records


@pytest.mark.parametrize(
    "split_bytes, records", [(160, 50), (900, 400), (1 << 20, 400)]
)
def test_result_is_independent_of_split_size(
    spark, tmp_path, output_dir, split_bytes, records
):
    expected = write_malformed_csv(tmp_path / "large [1].csv", records, seed=records)
    session = session_with_split_size(spark, split_bytes)
    path = str(tmp_path / "large*.csv")
    result_df = csv_large_file_load(
        session, path, output_dir, "things", SCHEMA, max_record_bytes=200
    )
    assert collect_sorted_tuples(result_df) == expected
    output_tables = open_tables(spark, output_dir)
    assert output_tables["things"].columns == ["id", "name", "code", "note"]
    assert all(
        text.startswith(f"{record_no},")
        and text.endswith(',"?')
        and reason == "broken quote"
        for record_no, _, text, reason in output_tables["things_quarantine"].collect()
    )


def test_file_is_read_in_parallel_and_only_split_boundaries_are_shuffled(
    spark, tmp_path, output_dir
):
    path = tmp_path / "large.csv"
    session = session_with_split_size(spark, 40_000)
    expected = write_malformed_csv(path, 20_000, seed=1)
    original_bytes = path.read_bytes()

    def load():
        return csv_large_file_load(session, str(path), output_dir, "things", SCHEMA)

    metrics = measure_execution(session, tmp_path, load)
    assert metrics.most_read_by_one_task < len(expected) / 6
    assert metrics.rows_shuffled < len(expected) / 20
    assert collect_sorted_tuples(load()) == expected
    assert path.read_bytes() == original_bytes


def test_unclosed_quote_in_last_column_invalidates_only_that_record(spark, tmp_path):
    lines = ["id,note", *(f'{i},"open' if i == 1 else f"{i},fine" for i in range(1000))]
    (tmp_path / "notes.csv").write_text("\n".join(lines))
    records_df = read_delivery(
        session_with_split_size(spark, 2000), [str(tmp_path)], "id int, note string"
    )
    counts_df = records_df.groupBy("record_text", "reason").count()
    assert collect_sorted_tuples(counts_df) == [
        (None, None, 999),
        ('1,"open', "broken quote", 1),
    ]
    with pytest.raises(SparkRuntimeException, match="broken quote"):
        read_strict(spark, [str(tmp_path)], "id int, note string").count()


def test_reads_multiline_header_with_different_line_ending(spark, tmp_path):
    records = b"".join(b'%d,x,5" pipe\n\n' % n for n in range(100))
    (tmp_path / "mixed.csv").write_bytes(b'id,"two\nlines",note\r\n' + records)
    assert collect_sorted_tuples(
        read_strict(spark, [str(tmp_path)], "id int, note string")
    ) == [(n, '5" pipe') for n in range(100)]


def test_malformed_records_report_reason_and_record_number(spark, tmp_path):
    oversized_record = b'5,"' + b"x\n" + b"y" * 60 + b'"'
    lines = [
        b"id,note",
        b"1,caf\xe9",
        b'2,"a"b',
        b'3,"a\nb",surplus',
        b"4,fine",
        oversized_record,
        b"6,fine",
    ]
    (tmp_path / "faults.csv").write_bytes(b"\n".join(lines))
    records_df = read_delivery(
        spark,
        [str(tmp_path)],
        "id int, note string",
        numbered=True,
        max_record_bytes=50,
    )
    reasons = [
        "not UTF-8",
        "broken quote",
        "wrong field count",
        None,
        "broken quote",
        "wrong field count",
        None,
    ]
    assert collect_sorted_tuples(records_df.select("record_no", "reason")) == list(
        enumerate(reasons, 1)
    )


@pytest.mark.parametrize(
    "content",
    [
        b"id,note\r1,a\r2,b\r",
        b'id,"note\n1,a\n',
        b"\nid\n1\n",
        b"caf\xe9\n1\n",
        b"a," * 40_000,
    ],
    ids=len,
)
def test_rejects_file_with_unreadable_header(spark, tmp_path, content):
    (tmp_path / "odd.csv").write_bytes(content)
    with pytest.raises(UnreadableHeader, match="odd.csv"):
        CsvFiles(spark, [str(tmp_path)])
