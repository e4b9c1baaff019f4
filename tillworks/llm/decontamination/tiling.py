"""Greedy string tiling of two token sequences, using Running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


class Tile(NamedTuple):
    """A contiguous run of tokens common to both sequences."""

    item_start: int
    doc_start: int
    length: int


def greedy_tiles(item: np.ndarray, doc: np.ndarray, min_length: int) -> list[Tile]:
    """Find tiles by repeatedly marking the longest common run of unmarked tokens, down to `min_length`.

    Tokens are 64-bit hashes. Ties are broken by the earliest position in the item, then by the earliest
    position in the document. Tiles never overlap.
    """
    item_seq = _HashedSequence(item)
    doc_seq = _HashedSequence(doc)
    tiles: list[Tile] = []
    max_length = min(len(item), len(doc))
    while (
        length := _longest_common_run(item_seq, doc_seq, min_length, max_length)
    ) >= min_length:
        tiles += _mark_runs(item_seq, doc_seq, length)
        max_length = length - 1
    return tiles


def tiles_from_hits(item: np.ndarray, hits: np.ndarray, min_length: int) -> list[Tile]:
    """Compute `greedy_tiles` from a document's seed `hits` instead of its full token sequence.

    Each hit is a (document start, item start) row for a match of `min_length` tokens. The matched document
    spans are reconstructed from the item, separated by a sentinel token that does not occur in the item.
    """
    doc_positions, item_positions = (
        hits.T[:, :, None] + np.arange(min_length)
    ).reshape(2, -1)
    positions, first_indices = np.unique(doc_positions, return_index=True)
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    sentinel = np.setdiff1d(np.arange(len(item) + 1), item)[0]
    doc_tokens, positions = np.insert(
        item[item_positions[first_indices]], gaps, sentinel
    ), np.insert(positions, gaps, -1)
    return [
        tile._replace(doc_start=int(positions[tile.doc_start]))
        for tile in greedy_tiles(item, doc_tokens, min_length)
    ]


class _HashedSequence:
    """A token sequence with a mask of marked tokens, and prefix sums for hashing any run in constant time."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        self._sums[1:] = np.cumsum(
            tokens.view(np.uint64)
            * np.full(len(tokens), _HASH_BASE, np.uint64).cumprod()
        )
        self._inverse_powers = np.full(
            len(tokens), _INVERSE_HASH_BASE, np.uint64
        ).cumprod()

    def free_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all runs of `length` unmarked tokens."""
        marked_counts = np.concatenate([[0], self.marked.cumsum()])
        starts = (marked_counts[length:] == marked_counts[:-length]).nonzero()[0]
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts])
            * self._inverse_powers[starts],
        )


def _longest_common_run(
    item: _HashedSequence, doc: _HashedSequence, min_length: int, max_length: int
) -> int:
    """Binary search for the length of the longest common unmarked run.

    Tries `max_length` first, as it is the most likely result. Returns less than `min_length` if there is no match.
    """
    best_length, length = min_length - 1, max_length
    while best_length < max_length:
        if set(item.free_runs(length)[1].tolist()).isdisjoint(
            doc.free_runs(length)[1].tolist()
        ):
            max_length = length - 1
        else:
            best_length = length
        length = (best_length + max_length + 1) // 2
    return best_length


def _mark_runs(
    item: _HashedSequence, doc: _HashedSequence, length: int
) -> Iterator[Tile]:
    (item_starts, item_hashes), (doc_starts, doc_hashes) = item.free_runs(
        length
    ), doc.free_runs(length)
    is_shared = np.isin(doc_hashes, item_hashes)
    doc_spans_by_hash = defaultdict(deque)
    for start, run_hash in zip(
        doc_starts[is_shared].tolist(), doc_hashes[is_shared].tolist()
    ):
        doc_spans_by_hash[run_hash].append(slice(start, start + length))
    for start, run_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        item_span = slice(start, start + length)
        while doc_spans_by_hash[run_hash] and not item.marked[item_span].any():
            doc_span = doc_spans_by_hash[run_hash].popleft()
            if not doc.marked[doc_span].any() and np.array_equal(
                item.tokens[item_span], doc.tokens[doc_span]
            ):
                item.marked[item_span] = doc.marked[doc_span] = True
                yield Tile(start, doc_span.start, length)
