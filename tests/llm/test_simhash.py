"""Tests for SimHash fingerprints and near-duplicate clustering, checked against brute-force implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support.plans import measure_execution
from tests.support.tables import make_df
from tillworks.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_edges(fingerprints, radius=4):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_clusters(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in set(rows)]
    fingerprints = [value for _, value in doc_fingerprints]
    components = find_components(fingerprints, brute_force_edges(fingerprints))
    return Counter(
        (
            doc_id,
            value,
            min(
                (
                    n
                    for n, other in doc_fingerprints
                    if other in components[value] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in doc_fingerprints
    )


def test_masks_cover_every_four_bit_difference():
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], 4)],
        np.uint64,
    )
    covered = np.zeros(len(differences), bool)
    for mask in covering_masks(4):
        covered |= differences & np.uint64(mask) == 0
    assert covered.all()


@pytest.mark.parametrize(("radius", "max_bucket"), [(4, 1024), (2, 5), (0, 1)])
def test_connected_components_match_brute_force(spark, radius, max_bucket):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(6)]
    for _ in range(300):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 2)))
        )
    signed = set(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    edges_df = build_fingerprint_edges(
        make_df(spark, "fingerprint long", [(value,) for value in signed]),
        radius,
        max_bucket,
    )
    assert find_components(signed, edges_df.collect()) == find_components(
        signed, brute_force_edges(signed, radius)
    )


def test_building_edges_does_not_broadcast_fingerprints(spark, tmp_path):
    nodes_df = spark.range(2000).selectExpr(
        "xxhash64(id DIV 2) ^ (id % 2) AS fingerprint"
    )
    edges = []
    metrics = measure_execution(
        spark,
        tmp_path,
        lambda: edges.extend(build_fingerprint_edges(nodes_df, 4, 1024).collect()),
    )
    assert len(edges) == 1000
    assert metrics.most_rows_broadcast == 0


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = find_near_duplicate_groups(make_edge_case_documents(spark)).collect()
    assert Counter(
        (doc_id, value % 2**64, group_id) for doc_id, value, group_id in rows
    ) == brute_force_clusters(EDGE_CASE_ROWS)
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(2000, seed=1)
    other_text = generate_text(50, seed=2)
    rows = [
        (None, text),
        (5, text),
        (3, f"{text} more"),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, ""),
    ]
    assert sorted(
        row.doc_id for row in drop_near_duplicates(documents(spark, rows)).collect()
    ) == [3, 7, 8]


def test_assigns_group_ids_without_broadcast(spark, tmp_path):
    rows = [
        (2 * n + variant, generate_text(600, seed=n) + " more" * variant)
        for n in range(20)
        for variant in (0, 1)
    ]
    actual = []
    metrics = measure_execution(
        spark,
        tmp_path,
        lambda: actual.extend(
            find_near_duplicate_groups(documents(spark, rows)).collect()
        ),
    )
    assert Counter(
        (doc_id, value % 2**64, group_id) for doc_id, value, group_id in actual
    ) == brute_force_clusters(rows)
    assert metrics.most_rows_broadcast == 0
