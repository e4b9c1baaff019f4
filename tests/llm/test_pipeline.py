"""End-to-end tests for the corpus pipeline. The insults and the credential are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support.tables import make_df


@pytest.fixture
def folder(spark, tmp_path):
    make_df(spark, "doc_id long, quality int, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    make_df(
        spark, "item_id long, text string", [(1, generate_text(30, seed=99))]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    texts = {n: generate_text(600, seed=n) for n in range(5)} | {
        10: "you stup1d worthless m0ron",
        11: generate_text(600, seed=0),
        12: generate_text(600, seed=1) + " again",
        13: f"{generate_text(50, seed=13)} {generate_text(30, seed=99)} {generate_text(50, seed=14)}",
        14: "log in with password=hunter2hunter2 today",
    }
    docs = make_df(
        spark,
        "doc_id long, text string, n_chars long",
        [(n, text, len(text)) for n, text in texts.items()],
    )
    input_dtypes, dropped_ids = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        rows_by_id = {row.doc_id: row for row in docs.collect()}
        dropped_ids.append(sorted(texts.keys() - rows_by_id.keys()))

    assert dropped_ids == [[10], [10, 11, 12], *[[10, 11, 12, 13]] * 3]
    assert (rows_by_id[14].text, rows_by_id[14].n_chars) == (
        "log in with password=[SECRET] today",
        35,
    )
    assert all(rows_by_id[n].text == texts[n] for n in range(5))
    assert all(row.round_trip and row.token_ids for row in rows_by_id.values())


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, folder):
    make_edge_case_documents(spark).write.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder).orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == [
        None,
        None,
        -(2**63),
        1,
        4,
        5,
        6,
        7,
        8,
        9,
        9,
    ]
    assert all(row.round_trip and row.score == row.id_key == "extra" for row in rows)


def test_empty_corpus_returns_no_rows(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
