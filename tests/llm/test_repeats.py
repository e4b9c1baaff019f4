"""Tests for suffix sorting and repeated substring removal, checked against brute-force implementations."""

import hashlib
import heapq
import random
import re
import tracemalloc
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tillworks.llm.repeats.external import DiskQueue, MemoryBudget
from tillworks.llm.repeats.induction import iter_sorted_suffixes
from tillworks.llm.repeats.removal import remove_repeats


def brute_force_remove_repeats(rows, min_bytes):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[i : i + min_bytes]
        for _, data in texts
        for i in range(len(data) - min_bytes + 1)
    )
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - min_bytes + 1):
            if window_counts[data[i : i + min_bytes]] > 1:
                removal_mask[i : i + min_bytes] = b"x" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), kept_bytes, tuple(
            match.span() for match in re.finditer(b"x+", removal_mask)
        )


def outcome(docs_df, min_bytes, **options):
    rows = remove_repeats(docs_df, min_bytes, **options).collect()
    return Counter(
        (row.doc_id, row.n_bytes, bytes(row.kept), tuple(map(tuple, row.removed)))
        for row in rows
    )


@settings(max_examples=120, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=50),
    st.integers(1, 4),
    st.sampled_from([1, 5, 64]),
)
def test_suffix_array_and_lcp_match_naive_sort(symbols, repetitions, block_size):
    text = [*symbols * repetitions, 0]
    order = sorted(range(len(text)), key=lambda start: text[start:])
    expected = [
        (start, len(commonprefix([text[prev:], text[start:]])))
        for prev, start in zip(order, order[1:])
    ]
    blocks = iter_sorted_suffixes(
        np.array(text, np.int32), MemoryBudget(spill_bytes=32, block=block_size)
    )
    assert [
        pair for starts, lcp_lengths in blocks for pair in zip(starts, lcp_lengths)
    ] == expected


def test_suffix_sort_bounds_peak_memory_when_shard_exceeds_budget():
    text = np.append(
        np.frombuffer(generate_text(60_000, seed=1).encode(), np.uint8), 0
    ).astype(np.int32)
    tracemalloc.start()
    count = sum(
        len(starts)
        for starts, _ in iter_sorted_suffixes(
            text, MemoryBudget(spill_bytes=4096, block=1024)
        )
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == len(text) - 1
    # Materializing the result alone would take eight bytes per suffix.
    assert peak_bytes < 8 * len(text)


def test_disk_queue_matches_heapq():
    rng, heap = random.Random(0), []
    priorities = rng.sample(range(10**6), 3000)
    with DiskQueue(MemoryBudget(spill_bytes=64, block=40), 1) as queue:
        while priorities or heap:
            batch = [
                priorities.pop()
                for _ in range(min(rng.randint(0, 120), len(priorities)))
            ]
            queue.push(np.array(batch, np.int64).reshape(-1, 1))
            for priority in batch:
                heapq.heappush(heap, priority)
            popped = queue.front()[: rng.randint(1, 30), 0].tolist()
            queue.drop(len(popped))
            assert popped or not heap
            assert popped == [heapq.heappop(heap) for _ in popped]


@pytest.mark.parametrize("min_bytes", [1, 9, 16])
def test_random_texts_match_brute_force(either_spark, min_bytes):
    rng = random.Random(min_bytes)
    rows = [(n, "".join(rng.choices("aé", k=rng.randint(0, 70)))) for n in range(60)]
    budget = MemoryBudget(spill_bytes=256, block=64)
    assert outcome(documents(either_spark, rows), min_bytes, space=budget) == Counter(
        brute_force_remove_repeats(rows, min_bytes)
    )


def test_sort_all_matches_brute_force(either_spark):
    rng = random.Random(2)
    rows = [
        (n, " ".join(generate_text(3, seed=rng.randrange(25)) for _ in range(n % 5)))
        for n in range(70)
    ]
    assert outcome(documents(either_spark, rows), 20, sort_all=True) == Counter(
        brute_force_remove_repeats(rows, 20)
    )


def test_repeats_respect_min_length_and_document_boundaries(either_spark):
    passage = generate_text(200, seed=1).replace("é", "e")
    rows = [
        (
            n,
            f"{generate_text(n % 7, seed=n)}{n}{passage[:400]}{n}{generate_text(n % 5, seed=-n)}",
        )
        for n in range(40)
    ]
    rows += [(100, f"A{passage[400:799]}B"), (101, f"C{passage[400:799]}D")]
    rows += [
        (102, passage[800:1000]),
        (103, passage[1000:1200]),
        (104, passage[800:1200]),
    ]
    actual = outcome(documents(either_spark, rows), 400)
    assert actual == Counter(brute_force_remove_repeats(rows, 400))
    assert {doc_id for doc_id, _, _, removed in actual if removed} == set(range(40))


def test_long_single_byte_run_is_removed_as_one_span(spark):
    assert list(outcome(documents(spark, [(1, f"<{'a' * 300_000}>")]), 400)) == [
        (1, 300_002, b"<>", ((1, 300_001),))
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    assert outcome(make_edge_case_documents(spark), 400) == Counter(
        brute_force_remove_repeats(EDGE_CASE_ROWS, 400)
    )
    assert outcome(documents(spark, []), 400) == Counter()
