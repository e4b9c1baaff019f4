"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

Two fingerprints match if their Hamming distance is at most `radius`. Each is bucketed by a family of bit
masks, built so that for any `radius` differing bits, some mask excludes them all. Matching fingerprints
therefore collide in at least one bucket, so there are no false negatives (Pagh, "Locality-sensitive
hashing without false negatives", 2016).
"""

import string
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.common.matching import filter_by_key
from tillworks.llm.common.rows import ROW_KEY, row_key, stored
from tillworks.llm.common.texts import null_to_empty, window_words, word_windows
from tillworks.operators.components import connected_components
from tillworks.operators.joins import lookup_join, with_shuffle_hint, union_all

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The number of masks doubles with each increment of the radius.
MAX_RADIUS = 8

_BUCKETING_BATCH_SIZE = 500_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Return each document's `doc_id`, 64-bit `fingerprint` and `component_id` (the lowest id in its group).

    Groups are connected components of matches; an unmatched document forms its own group. Texts with no
    words, including nulls, have fingerprint 0 and are matched normally. Exact duplicate rows produce one
    row. A null id belongs to its component but is never chosen to identify it. Other columns are ignored.

    Buckets with more than `max_bucket_size` distinct fingerprints are split by another family of masks,
    which does not affect the result. Long texts are fingerprinted in full. Empty input returns no rows.
    """
    return _assign_duplicate_groups(
        docs, shingle_words, radius, max_bucket_size
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row, the one with the lowest id, per group from `find_near_duplicate_groups`."""
    members = _assign_duplicate_groups(docs, shingle_words, radius, max_bucket_size)
    duplicates = stored(members.where("NOT is_first OR copies > 1"))
    unique_docs = filter_by_key(docs, duplicates, "anti")
    repeated_representatives = duplicates.where("is_first")
    if repeated_representatives.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        filter_by_key(docs, repeated_representatives, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the row key, `doc_id`, number of `copies` and `fingerprint` for each distinct row.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of `shingle_words` words, or the
    whole text if it is shorter, is joined with spaces and hashed with XXH64. A fingerprint bit is set
    if it is set in more than half of the hashes.
    """
    lowercased = F.translate(
        null_to_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    shingle = F.concat_ws(" ", *window_words("window", shingle_words))
    shingle_hashes = (
        docs.select(
            *row_key(docs),
            "doc_id",
            F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words"),
        )
        .select(
            *ROW_KEY,
            "doc_id",
            F.posexplode_outer(word_windows("words", shingle_words)).alias(
                "place", "window"
            ),
        )
        .withColumn(
            "hash", F.when(F.isnotnull("place"), F.xxhash64(shingle)).otherwise(0)
        )
    )
    # Each sum packs two counters, for bit positions 32 apart.
    packed_counts = [
        F.expr(f"sum(hash >>> {bit} & {2**32 + 1}) AS tally_{bit}") for bit in range(32)
    ]
    bit_counts = {
        bit: f"(tally_{bit % 32} >>> {bit // 32 * 32} & {2**32 - 1})"
        for bit in range(64)
    }
    bits = [
        F.expr(f"shiftleft(CAST(2 * {count} > shingles AS BIGINT), {bit})")
        for bit, count in bit_counts.items()
    ]
    return (
        shingle_hashes.groupBy(*ROW_KEY, "doc_id")
        .agg(
            F.count("*").alias("shingles"),
            F.expr("count_if(coalesce(place, 0) = 0) AS copies"),
            *packed_counts,
        )
        .select(
            *ROW_KEY,
            "doc_id",
            "copies",
            reduce(Column.bitwiseOR, bits).alias("fingerprint"),
        )
    )


def build_fingerprint_edges(
    nodes: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Return (`node`, `neighbour`) edges between distinct fingerprints, preserving the match graph's components.

    Fingerprints in a bucket agree on the bits of its mask. Oversized buckets are split using masks over
    the remaining bits, about half of which are left after each round. Every other bucket is searched in
    a single task and emits a spanning forest rather than all pairs.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be from 0 to {MAX_RADIUS}.")
    # With too few free bits the masks cannot split a bucket further, and it is small anyway.
    is_oversized = (F.col("count") > max_bucket_size) & (
        F.bit_count(F.bitwise_not("mask")) > radius + 1
    )
    pending = nodes.select(F.lit(0).cast("long").alias("mask"), "fingerprint")
    edges = []
    while True:
        bucketed = pending.mapInArrow(
            partial(_bucket_by_masks, radius=radius), "mask long, fingerprint long"
        )
        bucketed = bucketed.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        bucket_sizes = bucketed.groupBy("mask", "bits").count().where("count > 1")
        collisions = stored(
            lookup_join(
                bucketed, with_shuffle_hint(bucket_sizes), ["mask", "bits"], "inner"
            )
        )
        buckets = (
            collisions.where(~is_oversized)
            .groupBy("mask", "bits")
            .agg(F.collect_set("fingerprint").alias("members"))
        )
        edges.append(
            buckets.mapInArrow(
                partial(_spanning_forest_batches, radius=radius),
                "node long, neighbour long",
            )
        )
        pending = collisions.where(is_oversized).select("mask", "fingerprint")
        if pending.isEmpty():
            return union_all(edges).distinct()
        pending = pending.distinct()


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return unsigned masks that all include `fixed_bits`, such that any `radius` other bits are excluded by some mask.

    Each free bit is assigned a non-zero binary vector of length `radius + 1`. Each such vector also
    defines a mask: the bits whose own vector has an odd inner product with it. For any `radius` vectors,
    some non-zero vector is orthogonal to all of them, and its mask includes none of their bits.
    """
    # Put unit vectors first, so every mask gains a bit as long as more than `radius` bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not fixed_bits >> bit & 1]
    return [
        fixed_bits
        | sum(
            ((vectors[n % len(vectors)] & vector).bit_count() & 1) << bit
            for n, bit in enumerate(free_bits)
        )
        for vector in vectors
    ]


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, max_bucket_size: int
) -> DataFrame:
    fingerprints = stored(compute_fingerprints(docs, shingle_words))
    # All documents with the same fingerprint collapse into a single node.
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    nodes = stored(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        build_fingerprint_edges(nodes, radius, max_bucket_size)
    ).toDF("fingerprint", "component")
    nodes = nodes.join(with_shuffle_hint(components), "fingerprint", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "fingerprint"))
    representatives = nodes.groupBy("component").agg(F.min("first").alias("first"))
    labelled_nodes = lookup_join(
        nodes.drop("first"), with_shuffle_hint(representatives), ["component"]
    )
    members = lookup_join(
        fingerprints, with_shuffle_hint(labelled_nodes), ["fingerprint"]
    )
    return members.withColumns(
        {"component_id": F.col("first.doc_id"), "is_first": sort_key == F.col("first")}
    )


def _bucket_by_masks(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parent_masks = batch["mask"].to_numpy().view(np.uint64)
        fingerprints = batch["fingerprint"].to_numpy()
        for parent_mask in np.unique(parent_masks):
            masks = np.unique(
                np.array(covering_masks(radius, int(parent_mask)), np.uint64)
            ).view(np.int64)
            members = fingerprints[parent_masks == parent_mask]
            for chunk in np.array_split(
                members, len(members) * len(masks) // _BUCKETING_BATCH_SIZE + 1
            ):
                yield pa.record_batch(
                    [np.tile(masks, len(chunk)), chunk.repeat(len(masks))],
                    ["mask", "fingerprint"],
                )


def _spanning_forest_batches(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = {
            edge
            for members in batch["members"].to_pylist()
            for edge in _star_edges(members, radius)
        }
        yield pa.record_batch(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T),
            ["node", "neighbour"],
        )


def _star_edges(members: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Connect each fingerprint to the smallest one in its connected component within the bucket."""
    unvisited = np.sort(np.array(members, np.int64))
    while len(unvisited) > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            within_radius = (
                np.bitwise_count((unvisited ^ frontier.pop()).view(np.uint64)) <= radius
            )
            neighbours, unvisited = (
                unvisited[within_radius].tolist(),
                unvisited[~within_radius],
            )
            frontier += neighbours
            yield from ((member, root) for member in neighbours)
