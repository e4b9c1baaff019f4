"""Posting lists for one index shard: the documents containing each term, and the joint impacts of term pairs.

A shard is a few megabytes of documents, numbered from 0. A term's impact in a document is its BM25 term
frequency saturation in millionths, computed in integer arithmetic with k1 = 1.2 and b = 0.25.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from tillworks.llm.common.batches import (
    as_lists,
    byte_chunks,
    flatten_lists,
    lengths_to_offsets,
    run_start_mask,
    expand_ranges,
)
from tillworks.llm.common.words import split_words

TERM_POSTINGS_SCHEMA = "shard long, term string, holders int, docs array<int>, counts array<int>, doc_ids array<long>"
PAIR_POSTINGS_SCHEMA = "shard long, term string, partner string, impacts array<int>, partner_impacts array<int>"

# Sentinel term (real terms are never empty). Its row holds the shard's `doc_ids`, with their lengths in `counts`.
DIRECTORY_TERM = ""
# A shard ID is its input partition ID, followed by its index within that partition in this many low bits.
SHARD_BITS = 32

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_MAX_IMPACT = 1_000_000


@dataclass(frozen=True)
class CorpusStats:
    """The number of documents with at least one term, and the total number of term occurrences."""

    documents: int
    terms: int

    def impacts(
        self, term_freqs: np.ndarray, docs: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Compute the impact of each posting from its term frequency. `docs` holds indices into `doc_lengths`."""
        length_norms = np.array(
            [
                75 + 25 * length * self.documents // self.terms
                for length in doc_lengths.tolist()
            ]
        )
        term_freqs = term_freqs.astype(np.int64)
        return (
            1000
            * _MAX_IMPACT
            * term_freqs
            // (1000 * term_freqs + 12 * length_norms[docs])
        )


def invert(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Build posting lists (`TERM_POSTINGS_SCHEMA`) from rows of `doc_id` and `text`."""
    chunks = (
        batch[part]
        for batch in batches
        for part in byte_chunks(batch["text"], shard_bytes)
    )
    for shard_id, chunk in enumerate(
        chunks, TaskContext.get().partitionId() << SHARD_BITS
    ):
        words = split_words(chunk["text"], _SEPARATORS, lower=True)
        non_empty_rows = np.flatnonzero(words.lengths)
        if not (num_docs := len(non_empty_rows)):
            continue
        occurrences = words.ids.astype(np.int64) * num_docs + np.repeat(
            np.arange(num_docs), words.lengths[non_empty_rows]
        )
        postings, term_freqs = np.unique(occurrences, return_counts=True)
        doc_freqs = np.append(np.bincount(postings // num_docs), num_docs)
        offsets = lengths_to_offsets(doc_freqs)
        yield pa.record_batch(
            {
                "shard": np.full(len(doc_freqs), shard_id),
                "term": pa.concat_arrays(
                    [words.vocabulary.cast(pa.string()), pa.array([DIRECTORY_TERM])]
                ),
                "holders": doc_freqs.astype(np.int32),
                "docs": as_lists(
                    np.append(postings % num_docs, np.arange(num_docs)).astype(
                        np.int32
                    ),
                    offsets,
                ),
                "counts": as_lists(
                    np.append(term_freqs, words.lengths[non_empty_rows]).astype(
                        np.int32
                    ),
                    offsets,
                ),
                "doc_ids": as_lists(
                    chunk["doc_id"].take(non_empty_rows),
                    np.append(np.zeros(len(doc_freqs), int), num_docs),
                ),
            }
        )


class Shard:
    """A subset of a shard's posting lists in flat arrays, with term frequencies converted to impacts."""

    def __init__(self, postings: pa.Table, corpus: CorpusStats):
        self.number = postings["shard"][0].as_py()
        self.list_of = {
            term: list_index
            for list_index, term in enumerate(postings["term"].to_pylist())
        }
        self.docs, self.offsets = flatten_lists(postings["docs"])
        counts = flatten_lists(postings["counts"])[0]
        directory_index = self.list_of.pop(DIRECTORY_TERM)
        self.doc_ids = postings["doc_ids"][directory_index].values
        self.impacts = corpus.impacts(
            counts,
            self.docs,
            counts[self.offsets[directory_index] : self.offsets[directory_index + 1]],
        )
        self.max_impacts = np.maximum.reduceat(self.impacts, self.offsets[:-1]).tolist()

    def postings(self, term: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents containing `term` in ascending order, and its impact in each."""
        list_index = self.list_of[term]
        term_slice = slice(self.offsets[list_index], self.offsets[list_index + 1])
        return self.docs[term_slice], self.impacts[term_slice]

    def intersect(self, pairs: list[tuple[str, str]]) -> pa.Table:
        """Build pair lists (`PAIR_POSTINGS_SCHEMA`) for the pairs whose terms both occur in the shard.

        A pair list is the Pareto frontier of the two terms' impacts over the documents containing both,
        so for any term weights, one of its entries attains their joint maximum. The list is empty if
        the terms never co-occur.
        """
        pairs = [
            pair
            for pair in pairs
            if pair[0] in self.list_of and pair[1] in self.list_of
        ]
        list_indices = np.array(
            [[self.list_of[term] for term in pair] for pair in pairs], np.int64
        ).reshape(-1, 2)
        pair_indices, impacts, partner_impacts = _pareto_frontier(
            *self._shared_documents(*list_indices.T)
        )
        offsets = lengths_to_offsets(np.bincount(pair_indices, minlength=len(pairs)))
        return pa.table(
            {
                "shard": np.full(len(pairs), self.number),
                "term": pa.array([term for term, _ in pairs], pa.string()),
                "partner": pa.array([partner for _, partner in pairs], pa.string()),
                "impacts": as_lists(impacts.astype(np.int32), offsets),
                "partner_impacts": as_lists(partner_impacts.astype(np.int32), offsets),
            }
        )

    def _shared_documents(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Intersect each pair of posting lists, returning the pair index and both impacts per matching document."""
        sizes = np.diff(self.offsets)
        num_docs = len(self.doc_ids)
        keys = np.repeat(np.arange(len(sizes)), sizes) * num_docs + self.docs
        is_swapped = sizes[left_indices] > sizes[right_indices]
        shorter = np.where(is_swapped, right_indices, left_indices)
        longer = np.where(is_swapped, left_indices, right_indices)
        probes, pair_indices = expand_ranges(self.offsets[shorter], sizes[shorter])
        lookup_keys = longer[pair_indices] * num_docs + self.docs[probes]
        targets = keys[:-1].searchsorted(lookup_keys)
        matches = np.flatnonzero(keys[targets] == lookup_keys)
        pair_indices = pair_indices[matches]
        probes = self.impacts[probes[matches]]
        targets = self.impacts[targets[matches]]
        return (
            pair_indices,
            np.where(is_swapped[pair_indices], targets, probes),
            np.where(is_swapped[pair_indices], probes, targets),
        )


def iter_shards(postings: pa.Table, corpus: CorpusStats) -> Iterator[Shard]:
    """Yield a `Shard` for each distinct shard ID in a table of posting lists."""
    for shard_id in pc.unique(postings["shard"]):
        yield Shard(postings.filter(pc.equal(postings["shard"], shard_id)), corpus)


def _pareto_frontier(
    group_ids: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each group's non-dominated points: by descending `x`, those that raise the running maximum of `y`."""
    radix = _MAX_IMPACT + 1
    order = np.argsort((group_ids * radix - x) * radix - y)
    frontier = order[
        run_start_mask(np.maximum.accumulate((group_ids * radix + y)[order]))
    ]
    return group_ids[frontier], x[frontier], y[frontier]
