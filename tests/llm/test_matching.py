"""Tests that joins above the broadcast limit match broadcast results and avoid shuffling most of the corpus."""

from collections import Counter

import pytest

from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support.plans import measure_execution
from tests.support.results import collect_sorted_tuples
from tests.support.tables import make_df
from tillworks.llm.common import matching
from tillworks.llm.common.matching import BloomFilter, filter_by_key
from tillworks.llm.common.rows import row_key, stored
from tillworks.llm.decontamination.search import find_benchmark_overlaps
from tillworks.llm.simhash import drop_near_duplicates


def make_hashes_df(spark, num_rows):
    return spark.range(num_rows).selectExpr("id", "xxhash64(id) AS hash")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter(make_hashes_df(spark, 20_000), "hash", 20_000)
    df = make_hashes_df(spark, 220_000)
    candidates_df = bloom_filter.sift(df, df["hash"])
    assert candidates_df.where("id < 20000").count() == 20_000
    assert candidates_df.count() < 20_200
    assert (
        candidates_df.count() + bloom_filter.sift(df, df["hash"], "anti").count()
        == 220_000
    )


@pytest.mark.parametrize(
    "how, expected", [("semi", range(0, 4000, 2)), ("anti", range(1, 4000, 2))]
)
def test_saturated_bloom_filter_does_not_change_results(
    splitting_spark, monkeypatch, how, expected
):
    monkeypatch.setattr(matching, "MAX_BROADCAST_ROWS", 10)
    docs = splitting_spark.range(4000).selectExpr(
        "id AS doc_id", "string(id) AS text", "0 AS block", "0 AS word_0"
    )
    keys_df = stored(docs.where("doc_id % 2 = 0").select(*row_key(docs)))
    assert sorted(
        row.doc_id for row in filter_by_key(docs, keys_df, how).collect()
    ) == list(expected)


def test_anti_join_avoids_shuffling_unmatched_documents(
    splitting_spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(matching, "MAX_BROADCAST_ROWS", 100)
    docs = splitting_spark.range(50_000).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    unmatched_df = filter_by_key(
        docs, stored(docs.where("doc_id < 1000").select(*row_key(docs))), "anti"
    )
    metrics = measure_execution(
        splitting_spark,
        tmp_path,
        lambda: unmatched_df.write.parquet(f"{tmp_path}/kept"),
    )
    assert metrics.rows_written == 49_000
    assert metrics.rows_shuffled < 2100


def test_edge_case_deduplication_matches_with_and_without_broadcast(
    splitting_spark, monkeypatch
):
    def collect_deduplicated_rows():
        return Counter(
            map(
                tuple,
                drop_near_duplicates(
                    make_edge_case_documents(splitting_spark)
                ).collect(),
            )
        )

    broadcast_result = collect_deduplicated_rows()
    monkeypatch.setattr(matching, "MAX_BROADCAST_ROWS", 1)
    assert collect_deduplicated_rows() == broadcast_result


def test_finds_all_overlaps_when_benchmark_exceeds_broadcast_limit(
    splitting_spark, monkeypatch
):
    monkeypatch.setattr(matching, "MAX_BROADCAST_ROWS", 5)
    items = [(n, generate_text(30, seed=100 + n)) for n in range(10)]
    docs = [
        (n, f"{generate_text(80, seed=n)} {items[n // 3][1] if n % 3 == 0 else ''}")
        for n in range(30)
    ]
    benchmark_df = make_df(splitting_spark, "item_id long, text string", items)
    overlaps_df = find_benchmark_overlaps(
        documents(splitting_spark, docs), benchmark_df
    )
    assert collect_sorted_tuples(
        overlaps_df.select("doc_id", "item_id", "coverage")
    ) == [(3 * n, n, 1.0) for n in range(10)]
