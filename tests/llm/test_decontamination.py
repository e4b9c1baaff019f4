"""Tests for greedy string tiling and benchmark overlap search against a brute-force reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.results import collect_sorted_tuples
from tests.support.tables import make_df
from tillworks.llm.decontamination.search import (
    find_benchmark_overlaps,
    drop_contaminated,
)
from tillworks.llm.decontamination.tiling import greedy_tiles, tiles_from_hits


def brute_force_tiles(item, doc, min_length):
    item, doc, tiles = list(item), list(doc), []

    def get_match_length(a, b):
        return next(
            (
                n
                for n, (x, y) in enumerate(zip(item[a:] + [None], doc[b:] + [None]))
                if x is None or x != y
            )
        )

    while True:
        matches = [
            (a, b, get_match_length(a, b))
            for a in range(len(item))
            for b in range(len(doc))
            if item[a] == doc[b]
        ]
        a, b, length = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if length < min_length:
            return tiles
        tiles.append((a, b, length))
        item[a : a + length] = doc[b : b + length] = [None] * length


def items(spark, rows):
    return make_df(spark, "item_id long, text string", list(rows))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(-1, 1), max_size=20),
    st.lists(st.integers(-1, 1), max_size=30),
    st.integers(1, 4),
)
def test_tiles_match_brute_force(item, doc, min_length):
    tiles = greedy_tiles(np.array(item, np.int64), np.array(doc, np.int64), min_length)
    assert tiles == brute_force_tiles(item, doc, min_length)

    seeds = {
        tuple(item[pos : pos + min_length]): pos
        for pos in range(len(item) - min_length + 1)
    }
    hits = [
        (pos, seeds[seed])
        for pos in range(len(doc))
        if (seed := tuple(doc[pos : pos + min_length])) in seeds
    ]
    assert (
        tiles_from_hits(
            np.array(item, np.int64), np.array(hits, int).reshape(-1, 2), min_length
        )
        == tiles
    )


def test_coverage_counts_reordered_passages_but_not_repeated_fragments(spark):
    first = "red fox jumps high today"
    second = "cold rain falls all night"
    third = "old boats drift out slowly"
    docs = [
        (
            1,
            f"{generate_text(500, seed=1)} {third.upper()}! {generate_text(9, seed=2)} {first}, so {second}",
        ),
        (2, f"{first} " * 20),
        (3, " ".join(reversed(f"{first} {second} {third}".split()))),
        (4, f"{second} but {first}"),
    ]
    overlaps_df = find_benchmark_overlaps(
        documents(spark, docs), items(spark, [(7, f"{first}. {second}. {third}.")])
    )
    overlaps_df = overlaps_df.selectExpr(
        "doc_id", "item_id", "coverage", "size(tiles) AS tiles"
    )
    assert collect_sorted_tuples(overlaps_df) == [(1, 7, 1.0, 3), (4, 7, 2 / 3, 2)]


@pytest.mark.parametrize("min_coverage", [0.3, 0.6])
def test_finds_all_overlaps_when_items_share_boilerplate(splitting_spark, min_coverage):
    rng = random.Random(0)

    def generate_question(num_words):
        return f"which of these is right {' '.join(rng.choices('abcd', k=num_words))}"

    benchmark_rows = [(n, generate_question(rng.randint(1, 16))) for n in range(20)]
    docs = [(n, generate_question(rng.randint(0, 40))) for n in range(25)]
    coverage_by_pair = {
        (doc_id, item_id): sum(
            tile[2] for tile in brute_force_tiles(item.split(), doc.split(), 4)
        )
        / len(item.split())
        for doc_id, doc in docs
        for item_id, item in benchmark_rows
    }
    overlaps_df = find_benchmark_overlaps(
        documents(splitting_spark, docs),
        items(splitting_spark, benchmark_rows),
        min_coverage,
    )
    expected = [
        (*pair, coverage)
        for pair, coverage in coverage_by_pair.items()
        if coverage >= min_coverage
    ]
    assert (
        collect_sorted_tuples(overlaps_df.select("doc_id", "item_id", "coverage"))
        == expected
    )


def test_finds_verbatim_matches_of_short_and_unsegmented_items(spark):
    benchmark_rows = [
        (1, "Who wrote Hamlet?"),
        (2, "水的沸点是多少摄氏度"),
        (3, "Define entropy"),
    ]
    docs = [(1, "Quiz: who wrote Hamlet, and when?"), (2, "请问水的沸点是多少摄氏度呢")]
    docs += [(3, "Who wrote it? Hamlet. Entropy: define 水的")]
    overlaps_df = find_benchmark_overlaps(
        documents(spark, [*docs, (4, "define entropy")]), items(spark, benchmark_rows)
    )
    assert collect_sorted_tuples(
        overlaps_df.select("doc_id", "item_id", "coverage")
    ) == [(1, 1, 1.0), (2, 2, 1.0), (4, 3, 1.0)]


def test_handles_edge_case_rows_and_empty_tables(spark):
    edge_case_items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, generate_text(30, seed=8)),
        (4, generate_text(30, seed=8)),
        (None, generate_text(30, seed=11)),
    ]
    benchmark_df = with_conflicting_columns(
        items(spark, [*edge_case_items, (4, generate_text(30, seed=10))])
    )
    clean_df = drop_contaminated(make_edge_case_documents(spark), benchmark_df)
    contaminated = {"one", *(generate_text(90, seed) for seed in (8, 10, 11))}
    assert clean_df.columns == make_edge_case_documents(spark).columns
    assert sorted(row.text or "" for row in clean_df.collect()) == sorted(
        t or "" for _, t in EDGE_CASE_ROWS if t not in contaminated
    )
    assert drop_contaminated(
        make_edge_case_documents(spark), items(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert find_benchmark_overlaps(documents(spark, []), benchmark_df).isEmpty()
