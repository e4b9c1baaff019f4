"""Tests for substring deduplication, checked against a brute-force sliding-window index. All texts are synthetic."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tillworks.llm.substrings.parsing import ReferenceBlock
from tillworks.llm.substrings.removal import remove_copied_passages


def sliding_windows(words, width):
    return [
        (start, tuple(words[start : start + width]))
        for start in range(len(words) - width + 1)
    ]


def brute_force_dedup(rows, width):
    docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, words in sorted(doc for doc in docs if doc[0] is not None):
        for _, window in sliding_windows(words, width):
            min_doc_id_by_window.setdefault(window, doc_id)
    results = Counter()
    for doc_id, words in docs:
        windows = [] if doc_id is None else sliding_windows(words, width)
        duplicate_starts = [
            start for start, window in windows if min_doc_id_by_window[window] < doc_id
        ]
        removed_positions = frozenset(
            start + offset for start in duplicate_starts for offset in range(width)
        )
        kept_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id, len(words), removed_positions, kept_words] += 1
    return results


def outcomes(deduped_df):
    results = Counter()
    for doc_id, n_words, removed_spans, text in deduped_df.collect():
        assert all(
            left.end < right.start
            for left, right in zip(removed_spans, removed_spans[1:])
        )
        removed_positions = frozenset(
            position for span in removed_spans for position in range(*span)
        )
        results[doc_id, n_words, removed_positions, tuple(text.encode().split())] += 1
    return results


@settings(max_examples=500, deadline=None)
@given(
    st.text("abc", min_size=1, max_size=40),
    st.text("abcd", max_size=40),
    st.integers(1, 6),
)
def test_factorization_is_greedy_and_spans_match_shared_windows(
    reference_text, text, width
):
    reference = ReferenceBlock(" ".join(reference_text).encode())
    spaced_text = " ".join(text).encode()
    for start, end in reference.factors(reference.encode(spaced_text.split())):
        assert text[start:end] in reference_text and (
            end == len(text) or text[start : end + 1] not in reference_text
        )
    shared_starts = [
        start
        for start, window in sliding_windows(text, width)
        if "".join(window) in reference_text
    ]
    covered = {
        position
        for span in reference.shared_spans(spaced_text, width)
        for position in range(*span)
    }
    assert covered == {
        start + offset for start in shared_starts for offset in range(width)
    }


def test_finds_window_spanning_two_short_factors():
    reference = ReferenceBlock(b"a b c x b c d e")
    text = b"a b c d e"
    assert list(reference.factors(reference.encode(text.split()))) == [(0, 3), (3, 5)]
    assert reference.shared_spans(text, 4) == [(1, 5)]


@pytest.mark.parametrize(
    "width, block_windows, letters",
    [(1, 3, "abcdefghijklmnop"), (4, 1, "abcde"), (13, 9, "ab")],
)
def test_small_vocabulary_texts_match_brute_force(spark, width, block_windows, letters):
    rng = random.Random(width)
    rows = [
        (rng.randint(-20, 20), " ".join(rng.choices(letters, k=rng.randint(0, 150))))
        for _ in range(60)
    ]
    deduped_df = remove_copied_passages(
        documents(spark, rows).repartition(5), width, block_windows
    )
    assert outcomes(deduped_df) == brute_force_dedup(rows, width)


def test_only_lowest_doc_id_keeps_duplicated_passage(splitting_spark):
    passage = generate_text(40, seed=-1)
    rows = [
        (
            n,
            f"{generate_text(n % 7, seed=n + 9)} {passage}\n{generate_text(5, seed=n + 999)}",
        )
        for n in range(400)
    ]
    deduped_df = remove_copied_passages(
        documents(splitting_spark, rows[::-1]).repartition(6)
    )
    assert outcomes(deduped_df) == brute_force_dedup(rows, 13)


def test_preserves_whitespace_between_kept_words(spark):
    rows = [(1, "a b c"), (2, " x\n\na\tb  c y\r\nz a b c")]
    assert (
        remove_copied_passages(documents(spark, rows), 3)
        .where("doc_id = 2")
        .first()
        .text
        == " x\n\ny\r\nz a b c"
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    extra_rows = [(20, EDGE_CASE_ROWS[5][1]), (21, "x " * 50_000), (22, "x " * 20)]
    extra_rows += [(23, generate_text(90, seed=10)), (24, generate_text(90, seed=11))]
    extra_rows += [
        (None, generate_text(90, seed=8)),
        (25, generate_text(30, seed=9)),
        (25, generate_text(30, seed=9)),
    ]
    docs_df = make_edge_case_documents(spark).unionByName(
        documents(spark, extra_rows), allowMissingColumns=True
    )
    assert outcomes(remove_copied_passages(docs_df)) == brute_force_dedup(
        EDGE_CASE_ROWS + extra_rows, 13
    )
    assert remove_copied_passages(documents(spark, [])).collect() == []
