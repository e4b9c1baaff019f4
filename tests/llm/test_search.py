"""Tests for ranked search, checked against brute-force BM25 scoring. All texts are synthetic."""

import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import make_df
from tillworks.llm.search import index as searching
from tillworks.llm.search.dealing import ShardNumbers
from tillworks.llm.search.index import LexicalIndex, TaskLimits
from tillworks.llm.search.maxscore import top_k_in_shard, remaining_score_bounds
from tillworks.llm.search.postings import SHARD_BITS, CorpusStats, Shard

TINY_TASKS = TaskLimits(shard_bytes=1500, shards=3, query_terms=40, wave_growth=6)


def count_terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_search(rows, queries, k):
    docs = [(doc_id, terms) for doc_id, text in rows if (terms := count_terms(text))]
    total_terms = sum(terms.total() for _, terms in docs)
    doc_freqs = Counter(term for _, terms in docs for term in terms)

    def bm25_score(query, terms):
        length_norm = 75 + 25 * terms.total() * len(docs) // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query
        }
        return sum(
            idf[term] * (10**9 * terms[term] // (1000 * terms[term] + 12 * length_norm))
            for term in query.elements()
        )

    results = Counter()
    for item_id, text in set(queries):
        hits = [
            (doc_id, score)
            for doc_id, terms in docs
            if (score := bm25_score(count_terms(text), terms))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        results.update((item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1))
    return results


def make_queries_df(spark, queries):
    return with_conflicting_columns(
        make_df(spark, "item_id long, text string", queries)
    )


def make_shard(texts):
    docs = [Counter(text) for text in texts]
    doc_ids = list(range(len(docs)))
    lengths = list(map(len, texts))
    posting_lists = [
        {"shard": 0, "term": "", "docs": doc_ids, "counts": lengths, "doc_ids": doc_ids}
    ]
    for term in set().union(*docs):
        matching_ids = [doc_id for doc_id, doc in enumerate(docs) if term in doc]
        posting_lists.append(
            {
                "term": term,
                "docs": matching_ids,
                "counts": [docs[i][term] for i in matching_ids],
            }
        )
    return Shard(
        pa.Table.from_pylist(posting_lists), CorpusStats(len(docs), sum(lengths))
    )


def pair_lists(shard, query):
    rows = shard.intersect(
        [
            tuple(sorted([left, right]))
            for (left, _), (right, _) in zip(query, query[1:])
        ]
    ).to_pylist()
    return {
        (row["term"], row["partner"]): list(zip(row["impacts"], row["partner_impacts"]))
        for row in rows
    }


def brute_force_scores(shard, query):
    scores = Counter()
    for term, weight in query:
        scores.update(
            {
                doc: weight * impact
                for doc, impact in zip(
                    *(array.tolist() for array in shard.postings(term))
                )
            }
        )
    return scores


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abcdef", min_size=1, max_size=9), min_size=1, max_size=25),
    st.dictionaries(st.sampled_from("abcdef"), st.integers(1, 9), min_size=1),
    st.integers(1, 4),
    st.integers(1, 9_000_000),
)
def test_score_bounds_hold_and_pruning_preserves_top_k(texts, weights, k, min_score):
    shard = make_shard(texts)
    query = [entry for entry in weights.items() if entry[0] in shard.list_of]
    pairs = pair_lists(shard, query)
    bounds = zip(
        remaining_score_bounds(query, shard, pairs),
        remaining_score_bounds(query, shard, {}),
    )
    for position, (pair_bound, single_term_bound) in enumerate(bounds):
        max_score = max(brute_force_scores(shard, query[position:]).values(), default=0)
        assert max_score <= pair_bound <= single_term_bound
        assert max_score == pair_bound or len(query) - position > 2

    scores = brute_force_scores(shard, query)
    threshold = max([min_score, *sorted(scores.values(), reverse=True)[k - 1 : k]])
    actual = top_k_in_shard(list(weights.items()), shard, pairs, k, min_score)
    assert dict(zip(*actual)) == {
        doc: score for doc, score in scores.items() if score >= threshold
    }


def test_pair_bounds_prune_shard_that_single_term_bounds_cannot(monkeypatch):
    shard = make_shard(["ax", "bx"])
    query = [("a", 10), ("b", 10)]
    terms_read = []
    pairs = pair_lists(shard, query)
    original_postings = shard.postings
    min_score = max(brute_force_scores(shard, query).values()) + 1
    monkeypatch.setattr(
        shard,
        "postings",
        lambda term: terms_read.append(term) or original_postings(term),
    )
    top_k_in_shard(query, shard, pairs, 1, min_score)
    assert terms_read == []
    top_k_in_shard(query, shard, {}, 1, min_score)
    assert terms_read == ["a", "b"]


def test_sharded_search_matches_brute_force_with_and_without_pair_lists(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng.randint(1, 120), seed=rng.randint(0, 150)))
        for n in range(240)
    ]
    rows += [(1000 - n, generate_text(25, seed=3)) for n in range(120)]
    queries = [
        (n, generate_text(rng.randint(1, 25), seed=n).upper()) for n in range(14)
    ]
    index = LexicalIndex.build(documents(spark, rows), TINY_TASKS)
    expected = brute_force_search(rows, queries, 7)
    for index_variant in (index, index.with_pairs(make_queries_df(spark, queries[:9]))):
        assert (
            Counter(
                map(
                    tuple,
                    index_variant.search(make_queries_df(spark, queries), 7).collect(),
                )
            )
            == expected
        )


@given(st.lists(st.integers(0, 300), min_size=1, max_size=9), st.integers(2, 20))
def test_waves_cover_each_shard_once_with_bounded_growth(shard_counts, growth_factor):
    waves = ShardNumbers(np.cumsum([0, *shard_counts])).waves(growth_factor)
    assert [shard_index for wave in waves for shard_index in wave] == list(
        range(sum(shard_counts))
    )
    assert all(wave.stop < growth_factor * (wave.start + 1) for wave in waves)


def test_shards_from_skewed_and_empty_partitions_are_distributed_evenly(spark):
    shard_ids = [
        (partition << SHARD_BITS) + n
        for partition, size in enumerate([0, 30, 1, 0, 0, 2, 17])
        for n in range(size)
    ]
    postings_df = make_df(
        spark, "shard long, block long", [(shard_id, 0) for shard_id in shard_ids]
    )

    def with_partition_id(shards, _):
        return pa.table(
            {
                "shard": shards["shard"],
                "partition": [TaskContext.get().partitionId()] * len(shards),
            }
        )

    tasks = ShardNumbers.of(postings_df).tasks(
        range(7, 47), 5, postings_df, spark.range(1).toDF("block")
    )
    assignments = tasks.applyInArrow(
        with_partition_id, "shard long, partition long"
    ).collect()
    assert sorted(row.shard for row in assignments) == shard_ids[7:47]
    assert Counter(row.partition for row in assignments) == dict.fromkeys(range(4), 10)


def test_later_waves_prune_hits_below_top_k_threshold(spark, monkeypatch):
    rows = [(n, generate_text(30 + n % 50, seed=n)) for n in range(400)]
    queries = [(n, generate_text(15, seed=n)) for n in range(5)]
    index = LexicalIndex.build(documents(spark, rows), TINY_TASKS)
    original_top_k = searching.top_k_per_group
    hit_counts = []
    monkeypatch.setattr(
        searching,
        "top_k_per_group",
        lambda df, *args: hit_counts.append(df.count()) or original_top_k(df, *args),
    )
    for growth_factor in (1000, 12):
        result_df = replace(
            index, size=replace(TINY_TASKS, wave_growth=growth_factor)
        ).search(make_queries_df(spark, queries), 3)
        assert Counter(map(tuple, result_df.collect())) == brute_force_search(
            rows, queries, 3
        )
    single_wave_count, *multi_wave_counts = hit_counts
    assert sum(multi_wave_counts) < single_wave_count / 2


def test_handles_edge_case_documents_and_queries(spark):
    queries = [
        (1, None),
        (2, "!?"),
        (3, "unknown"),
        (4, "ONE one straße İ 漢字"),
        (4, "Àb àb"),
        (None, generate_text(9, seed=11)),
    ]
    queries += [(5, generate_text(20, seed=8))] * 2 + [(6, generate_text(5000, seed=6))]
    result_df = (
        LexicalIndex.build(make_edge_case_documents(spark))
        .with_pairs(make_queries_df(spark, queries))
        .search(make_queries_df(spark, queries), 5)
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_search(
        EDGE_CASE_ROWS, queries, 5
    )


def test_term_in_every_document_has_zero_weight(spark):
    rows = [(doc_id, "everywhere") for doc_id in range(1200)] + [
        (-1, "everywhere here")
    ]
    queries = [(1, "everywhere"), (2, "here everywhere")]
    result_df = LexicalIndex.build(documents(spark, rows)).search(
        make_queries_df(spark, queries)
    )
    assert [row[:3] for row in result_df.collect()] == [(2, 1, -1)]


@pytest.mark.parametrize(
    "rows, items",
    [([], [(1, "word")]), ([(1, "word")], []), ([(1, None)], [(1, "word")])],
)
def test_empty_inputs_return_no_results(spark, rows, items):
    queries_df = make_queries_df(spark, items)
    assert (
        LexicalIndex.build(documents(spark, rows))
        .with_pairs(queries_df)
        .search(queries_df)
        .collect()
        == []
    )
