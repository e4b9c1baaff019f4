"""Tests for count transducers and collocations against brute-force counts. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, with_conflicting_columns
from tests.support.tables import make_df
from tillworks.llm.phrases.automaton import (
    NO_WORD,
    Automaton,
    Paths,
    compose,
    phrase_counts,
    union,
)
from tillworks.llm.phrases.collocations import find_collocations, top_collocations
from tillworks.llm.phrases.counts import MergeConfig

LETTERS = "abc"
PATHS_STRATEGY = st.lists(
    st.text(LETTERS, min_size=1, max_size=4), min_size=1, max_size=30
)


def automaton_of(paths, weight=1):
    labels = np.array(
        [[*map(LETTERS.index, path), *[NO_WORD] * (4 - len(path))] for path in paths],
        np.int32,
    )
    automaton = Automaton.of(
        Paths(
            pa.array(LETTERS, pa.binary()), labels, np.full(len(paths), weight)
        ).ascending()
    )
    return Automaton.from_bytes(automaton.to_bytes())


def prefix_counts(paths):
    return Counter(path[:end] for path in paths for end in range(1, len(path) + 1))


def decode_phrase_counts(phrases):
    texts = (b"".join(words).decode() for words in phrases.as_lists().to_pylist())
    return dict(zip(texts, phrases.counts.tolist()))


def brute_force_collocations(rows, min_count, max_words=4):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\n\v\f\r]", (text or "").encode().lower()):
            words = tuple(word.decode() for word in re.findall(rb"[^ \t]+", segment))
            spans = (
                (start, start + width)
                for start in range(len(words))
                for width in range(max_words + 1)
            )
            phrases = (words[start:end] for start, end in spans if end <= len(words))
            counts.update(
                ("und" if lang is None else lang, phrase) for phrase in phrases
            )
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + 1)
        if end - start < len(words)
        and 100 * count >= 80 * counts[lang, words[start:end]]
    }
    collocations = []
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (2_000_000 * count // (left + right), k, left, right)
            for k, left, right in splits
        )
        collocations.append(
            (lang, " ".join(words), count, left, right, counts[lang, ()], score)
        )
    return sorted(collocations)


def make_texts_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "lang string, text string", rows))


@settings(max_examples=200, deadline=None)
@given(PATHS_STRATEGY)
def test_transducer_counts_all_prefixes_and_is_minimal(paths):
    counts = prefix_counts(paths)
    automaton = automaton_of(paths)
    assert decode_phrase_counts(phrase_counts(automaton)) == counts
    right_languages = {
        frozenset(
            (extension[len(phrase) :], n)
            for extension, n in counts.items()
            if re.match(f"{phrase}.", extension)
        )
        for phrase in ["", *counts]
    }
    assert len(automaton.degrees) == len(right_languages)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(PATHS_STRATEGY, min_size=1, max_size=4), PATHS_STRATEGY, st.integers(1, 5)
)
def test_union_sums_counts_and_composition_looks_them_up(shards, queries, min_count):
    counts = prefix_counts(sum(shards, []))
    automata = list(map(automaton_of, shards))
    assert decode_phrase_counts(phrase_counts(Automaton.of(union(automata)))) == counts
    pruned = Automaton.of(union(automata, min_count))
    retained = decode_phrase_counts(phrase_counts(pruned))
    frequent = {phrase for phrase, count in counts.items() if count >= min_count}
    matched = decode_phrase_counts(compose([automaton_of(queries)], pruned))
    assert matched.items() <= retained.items() <= counts.items()
    assert (
        frequent <= retained.keys()
        and frequent & prefix_counts(queries).keys() <= matched.keys()
    )
    # The only extra entries are the first and last phrase for each of the four phrase lengths.
    assert (
        len(retained.keys() - frequent) <= 8
        and len(matched.keys() - prefix_counts(queries).keys()) <= 8
    )


def test_counts_stay_exact_beyond_double_precision():
    merged = union([automaton_of(["ab"], 2**60), automaton_of(["ab", "a"])])
    assert decode_phrase_counts(phrase_counts(Automaton.of(merged))) == {
        "a": 2**60 + 2,
        "ab": 2**60 + 1,
    }


@pytest.mark.parametrize(
    "size", [MergeConfig(), MergeConfig(shard_bytes=2000, task_bytes=2500, fan_out=3)]
)
def test_single_and_multi_level_merges_match_brute_force(either_spark, size):
    rng = random.Random(2)
    words = [
        "a",
        "B",
        "b",
        "c",
        "É",
        "é",
        "d\x00",
        "New York",
        "on the other hand",
        "e.",
        "f,g",
        "\t",
        "h\n",
    ]
    langs = ["en", "a", "", "und", None]
    rows = [
        (rng.choice(langs), " ".join(rng.choices(words, k=rng.randint(0, 90))))
        for _ in range(250)
    ]
    collocations_df = find_collocations(
        make_texts_df(either_spark, rows).repartition(3), min_count=5, size=size
    )
    assert sorted(map(tuple, collocations_df.collect())) == brute_force_collocations(
        rows, 5
    )


def test_top_collocations_ranks_per_language_and_breaks_ties_by_byte_order(spark):
    rows = [
        (lang, f"{'zé😀￿'[n % 4]} {n}", n % 3, n % 2)
        for lang in ("en", "fr")
        for n in range(300)
    ]
    sorted_rows = sorted(
        (row for row in rows if row[0] == "en"),
        key=lambda row: (-row[3], -row[2], row[1].encode()),
    )
    ranked_df = top_collocations(
        make_df(spark, "lang string, phrase string, a long, score long", rows), 4
    )
    expected = [
        (lang, rank, *row[1:])
        for lang in ("en", "fr")
        for rank, row in enumerate(sorted_rows[:4], 1)
    ]
    assert sorted(map(tuple, ranked_df.collect())) == expected


def test_edge_case_rows_match_brute_force(spark):
    rows = [(None, text) for _, text in EDGE_CASE_ROWS] + [("xx", "la " * 40_000)]
    assert sorted(
        map(tuple, find_collocations(make_texts_df(spark, rows), 2).collect())
    ) == brute_force_collocations(rows, 2)


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " . ")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert (
        top_collocations(find_collocations(make_texts_df(spark, rows)), 10).collect()
        == []
    )
