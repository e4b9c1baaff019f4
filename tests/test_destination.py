"""Tests for table publishing, file formats and scratch storage."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.support.results import collect_sorted_tuples
from tests.support.tables import make_df
from tillworks.runtime.scratch import materialize, scratch_scope, get_shared_folder
from tillworks.sources import destination as destination_module
from tillworks.sources import formats
from tillworks.sources.destination import Destination

# Synthetic values that break naive CSV handling.
EDGE_CASE_TEXTS = [
    "a\r\nb",
    "a\rb",
    "\n",
    " x ",
    "#c",
    '"',
    '""',
    "\\",
    '\\"',
    ",",
    "\x00",
    "null",
    "007",
    "é" * 9999,
]


def test_readers_get_snapshot_isolation(spark, output_dir):
    destination = Destination(spark, output_dir)
    first_version = destination.replace({"a": spark.range(1), "b": spark.range(2)})
    draft = destination.draft()
    draft.write("a", spark.range(10))
    assert destination.current()["a"].count() == 1

    draft.publish()
    assert {name: df.count() for name, df in destination.current().items()} == {
        "a": 10,
        "b": 2,
    }
    assert first_version["a"].count() == 1
    assert (destination.superseded_paths(1), destination.superseded_paths(2)) == (
        first_version.paths("a"),
        [],
    )


def test_conflicting_publish_is_rejected(spark, output_dir):
    destination = Destination(spark, output_dir)
    slower_draft = destination.draft()
    faster_draft = destination.draft()
    faster_draft.notes["writer"] = "faster"
    faster_draft.publish()
    with pytest.raises(FileExistsError):
        slower_draft.publish()
    assert destination.current().notes == {"writer": "faster"}


def test_publish_increments_latest_version_number(spark, output_dir):
    destination = Destination(spark, output_dir)
    assert [destination.draft().publish().number for _ in range(18)] == list(
        range(1, 19)
    )


def test_compaction_preserves_rows(spark, output_dir, monkeypatch):
    monkeypatch.setattr(destination_module, "FOLDERS_PER_MERGE", 2)
    destination = Destination(spark, output_dir)
    batches = [[(None, n), (f"k{n % 3}", n)] for n in range(5)]
    for batch in batches:
        draft = destination.draft()
        batch_df = make_df(spark, "key string, n int", batch)
        draft.append("log", batch_df)
        draft.upsert("latest", batch_df, ["key"])
        version = draft.publish()
    assert list(version.stored["log"].folders.values()) == [4, 1]
    assert version["log"].count() == 10
    assert collect_sorted_tuples(version["latest"]) == [
        (None, 4),
        ("k0", 3),
        ("k1", 4),
        ("k2", 2),
    ]


def test_route_with_no_rows_creates_empty_table(spark, output_dir):
    draft = Destination(spark, output_dir).draft()
    draft.route(
        spark.range(3).withColumn("why", F.lit("")),
        F.lit("good"),
        {"good": ["id"], "bad": ["id", "why"]},
    )
    assert (
        collect_sorted_tuples(draft["good"]),
        collect_sorted_tuples(draft["bad"]),
    ) == ([(0,), (1,), (2,)], [])


@pytest.mark.parametrize("file_format", formats.FILE_FORMATS)
def test_edge_case_values_round_trip_in_every_format(spark, output_dir, file_format):
    rows = [
        (text, n, datetime(2026, 3, 8, 2, 30, 0, n), text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, None])
    ]
    df = make_df(spark, "head string, n int, time timestamp_ntz, tail string", rows)
    assert collect_sorted_tuples(
        Destination(spark, output_dir).replace({"t": df}, file_format)["t"]
    ) == collect_sorted_tuples(df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_external_csv_columns_are_resolved_by_header(spark, tmp_path, line_end):
    path = tmp_path / "places.csv"
    path.write_bytes(
        line_end.join(["name,postal,id", '"Ñ ""1"", b",0310,7', ",0001,8", ""]).encode()
    )
    schema = "id int, postal string, name string"
    assert collect_sorted_tuples(
        formats.read_csv_by_name(spark, str(path), schema)
    ) == [(7, "0310", 'Ñ "1", b'), (8, "0001", None)]
    with pytest.raises(Py4JJavaError, match="header"):
        formats.read_files(spark, str(path), "csv", schema).collect()


def test_scratch_uses_shared_folder_and_is_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert inner_path.exists() and inner_path.is_relative_to(
            urlparse(get_shared_folder(spark)).path
        )
    assert not inner_path.exists()
    assert outer_df.count() == 3


def test_cluster_requires_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
