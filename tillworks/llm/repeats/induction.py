"""External-memory induced sorting (SA-IS) of one shard's suffixes, with longest common prefix (LCP) values.

A suffix is L-type if it is larger than the next suffix, and S-type otherwise. An LMS (leftmost S-type)
suffix is an S-type suffix directly after an L-type one. Given the sorted LMS suffixes, one sweep through a
priority queue induces the order of the L-type suffixes, and a second that of the S-type suffixes. The LMS
suffixes are sorted by ranking the LMS substrings and recursively sorting the suffixes of the reduced text.

Suffix tuples and LCP values are stored in disk queues and spill buffers. The text needs random access and
is memory-mapped when large. See Nong, Zhang and Chan, "Two efficient algorithms for linear time
suffix array construction", 2011, and Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in
external memory", 2013.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tillworks.llm.repeats.external import DiskQueue, SpillBuffer, MemoryBudget

MAX_SYMBOLS = 2**30

# A block of sorted suffixes: their start positions, and each one's LCP with its predecessor.
Suffixes = tuple[np.ndarray, np.ndarray]

_NEVER = np.iinfo(np.int64).max


def iter_sorted_suffixes(text: np.ndarray, space: MemoryBudget) -> Iterator[Suffixes]:
    """Yield the suffixes of `text` in ascending order, one block at a time.

    `text` must contain positive symbols followed by a single 0 sentinel. The sentinel's suffix is omitted.
    """
    if len(text) > MAX_SYMBOLS:
        raise ValueError(f"A shard may hold at most {MAX_SYMBOLS} symbols.")
    if len(text) < 2:
        return
    bucketed_text = _BucketedText(text, space)
    with SpillBuffer(space, 2) as descending:
        for batch in _induced_sort(
            bucketed_text,
            _sort_lms_suffixes(bucketed_text, space),
            space,
            with_prefixes=True,
        ):
            descending.append(batch.starts, batch.shared)
        yield from _reverse_suffixes(descending)


def shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    """Shift `values` right by one position, inserting `fill_value` at the start."""
    return np.concatenate([[fill_value], values[:-1]])


class _BucketedText:
    """A text with precomputed run lengths and bucket boundaries.

    Suffixes with the same type and first symbol are ordered by that symbol's run length. Each symbol therefore
    has one bucket per depth in its longest run, followed by one for seeds.
    """

    def __init__(self, symbols: np.ndarray, space: MemoryBudget):
        self.symbols = symbols
        self._run_lengths = space.array(len(symbols), np.int32)
        self._bounds = space.array(symbols.max() + 2, np.int64)
        run_start = 0
        for offset in range(0, len(symbols), space.block):
            block = symbols[offset : offset + space.block]
            positions = np.arange(offset, offset + len(block))
            run_starts = np.maximum.accumulate(
                np.where(block != symbols[positions - 1], positions, run_start)
            )
            self._run_lengths[positions], run_start = (
                positions - run_starts + 1,
                run_starts[-1],
            )
            np.maximum.at(self._bounds, block + 1, positions - run_starts + 2)
        self.bucket_count = np.cumsum(self._bounds, out=self._bounds)[-1]

    def first_bucket(self, starts: np.ndarray, descending: bool) -> np.ndarray:
        """Return the first bucket, in sweep order, for the symbol at each start position."""
        symbols = self.symbols.take(starts)
        return (
            self.bucket_count - self._bounds[1:].take(symbols)
            if descending
            else self._bounds.take(symbols)
        )

    def seed_bucket(self, starts: np.ndarray, descending: bool) -> np.ndarray:
        """Return the last bucket, in sweep order, for the symbol at each start position."""
        return self.bucket_count - 1 - self.first_bucket(starts, not descending)

    def runs_before(
        self, starts: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each index repeated once per symbol in the run before its start, along with zero-based depths."""
        repeated = indices.repeat(self._run_lengths.take(starts[indices] - 1))
        if len(repeated) == len(indices):
            return indices, np.zeros(len(indices), np.int64)
        return repeated, np.arange(len(repeated)) - repeated.searchsorted(repeated)


class _SuffixBatch(NamedTuple):
    """Consecutive suffixes from a sweep. `turning` flags the `induced` suffixes preceded by the opposite type."""

    starts: np.ndarray
    shared: np.ndarray
    induced: np.ndarray
    turning: np.ndarray


def _sort_lms_suffixes(text: _BucketedText, space: MemoryBudget) -> Iterator[Suffixes]:
    lms_starts = _find_lms_positions(text.symbols, space)
    with SpillBuffer(space, 2) as lms_order:
        ranks, all_unique = _rank_lms_substrings(text, lms_starts, lms_order, space)
        prev_idx = len(lms_starts) - 1
        yield lms_starts[prev_idx:], np.zeros(1, np.int32)
        for indices, reduced_lcp in (
            _reverse_suffixes(lms_order)
            if all_unique
            else iter_sorted_suffixes(ranks, space)
        ):
            # After their matching LMS substrings, adjacent suffixes differ within roughly one more substring.
            pos, prev_pos = (
                lms_starts[indices + reduced_lcp],
                lms_starts[shift_right(indices, prev_idx) + reduced_lcp],
            )
            starts = lms_starts[indices]
            yield starts, pos - starts + _common_prefix_lengths(
                text.symbols, pos, prev_pos
            )
            prev_idx = indices[-1]


def _find_lms_positions(text: np.ndarray, space: MemoryBudget) -> np.ndarray:
    """Return the LMS positions (the start of each local minimum), including the trailing sentinel."""
    with SpillBuffer(space) as lms_starts:
        run_starts = np.empty(0, np.int64)
        for offset in range(0, len(text) - 1, space.block):
            run_starts = np.concatenate(
                [
                    run_starts[-1:],
                    offset
                    + 1
                    + np.flatnonzero(np.diff(text[offset:][: space.block + 1])),
                ]
            )
            is_descent = text[run_starts] < text[run_starts - 1]
            lms_starts.append(run_starts[:-1][is_descent[:-1] & ~is_descent[1:]])
        lms_starts.append(run_starts[-1:])
        return lms_starts.to_array()


def _rank_lms_substrings(
    text: _BucketedText,
    lms_starts: np.ndarray,
    lms_order: SpillBuffer,
    space: MemoryBudget,
) -> tuple[np.ndarray, bool]:
    """Return the rank of each LMS substring and whether all ranks are unique.

    Inducing from unsorted LMS positions sorts only the LMS substrings. Their indices are written to
    `lms_order` in descending substring order.
    """
    blocks = (
        lms_starts[offset : offset + space.block]
        for offset in range(0, len(lms_starts), space.block)
    )
    for batch in _induced_sort(
        text,
        ((starts, np.zeros_like(starts)) for starts in blocks),
        space,
        with_prefixes=False,
    ):
        batch_lms_starts = batch.starts[batch.turning].astype(lms_starts.dtype)
        lms_order.append(
            lms_starts.searchsorted(batch_lms_starts), np.zeros_like(batch_lms_starts)
        )

    ranks = space.array(len(lms_starts), np.int32)
    last_rank = 0
    last_start = lms_starts[-1]
    last_length = 1
    for indices, _ in lms_order.blocks(backwards=True):
        starts = lms_starts[indices]
        lengths = lms_starts[indices + 1] - starts + 1
        matches_prev = lengths == shift_right(lengths, last_length)
        prev_starts = shift_right(starts, last_start)[matches_prev]
        limits = lengths[matches_prev]
        matches_prev[matches_prev] = (
            _common_prefix_lengths(
                text.symbols, starts[matches_prev], prev_starts, limits
            )
            >= limits
        )
        ranks[indices] = last_rank + np.cumsum(~matches_prev)
        last_rank = ranks[indices[-1]]
        last_start = starts[-1]
        last_length = lengths[-1]
    return ranks, last_rank == len(lms_starts) - 1


def _induced_sort(
    text: _BucketedText,
    lms_suffixes: Iterable[Suffixes],
    space: MemoryBudget,
    with_prefixes: bool,
) -> Iterator[_SuffixBatch]:
    """Run an ascending sweep from the LMS suffixes, then yield a descending sweep from the L-type suffixes.

    When `with_prefixes` is false, only the LMS order is needed, so L-type suffixes that induce no
    S-type suffix are skipped.
    """
    with SpillBuffer(space, 2) as l_suffixes:
        for batch in _sweep(text, lms_suffixes, space, with_prefixes, descending=False):
            mask = batch.induced if with_prefixes else batch.turning
            l_suffixes.append(batch.starts[mask], batch.shared[mask])
        yield from _sweep(
            text, _reverse_suffixes(l_suffixes), space, with_prefixes, descending=True
        )


def _sweep(
    text: _BucketedText,
    seeds: Iterable[Suffixes],
    space: MemoryBudget,
    with_prefixes: bool,
    descending: bool,
) -> Iterator[_SuffixBatch]:
    """Yield the sorted seeds merged with all the suffixes they induce.

    Each queue record is (priority, start, LCP), where the priority orders by bucket and then by insertion
    order. A dequeued suffix induces the entire run of equal symbols before it, provided the sweep has not
    yet reached that symbol's buckets.
    """
    lcp_tracker = _InducedLcp(text, space) if with_prefixes else None
    with DiskQueue(space, 3) as queue:
        enqueued_count = 0

        def enqueue(buckets: np.ndarray, starts: np.ndarray, lcp: np.ndarray) -> None:
            nonlocal enqueued_count
            records = np.empty((len(starts), 3), np.int64)
            records[:, 0] = (buckets << 32) + np.arange(
                enqueued_count, enqueued_count + len(starts)
            )
            records[:, 1], records[:, 2] = starts, lcp
            queue.push(records)
            enqueued_count += len(starts)

        for starts, lcp in seeds:
            enqueue(text.seed_bucket(starts, descending), starts, lcp)

        seed_count, lookahead = enqueued_count, space.block
        while len(front := queue.front()[:lookahead]):
            buckets, targets = front[:, 0] >> 32, text.first_bucket(
                front[:, 1] - 1, descending
            )
            can_induce = (targets > buckets) & (front[:, 1] > 0)
            # Dequeue in bulk, stopping at the first record that a newly induced suffix would precede.
            count = np.count_nonzero(
                buckets <= np.minimum.accumulate(np.where(can_induce, targets, _NEVER))
            )
            lookahead = 3 * count + 256
            queue.drop(count)

            priorities, starts, lcp = front[:count].T
            is_induced = priorities & 0xFFFFFFFF >= seed_count
            sources, depths = text.runs_before(starts, can_induce[:count].nonzero()[0])
            new_buckets, induced_lcp = targets[sources] + depths, depths
            if lcp_tracker:
                lcp = lcp_tracker.mend_seams(starts, lcp, is_induced)
                induced_lcp = depths + lcp_tracker.induce(lcp, sources, new_buckets)
            enqueue(new_buckets, starts[sources] - 1 - depths, induced_lcp)
            is_type_boundary = (
                is_induced
                & (targets[:count] < text.first_bucket(starts, descending))
                & (starts > 0)
            )
            yield _SuffixBatch(starts, lcp, is_induced, is_type_boundary)


class _InducedLcp:
    """Computes LCP values for the suffixes induced during one sweep.

    The LCP of two adjacent suffixes in a bucket is the length of their first run plus the LCP of their source
    suffixes, which is the minimum LCP seen between those sources. Only the minima that later range
    queries can still need are retained.
    """

    def __init__(self, text: _BucketedText, space: MemoryBudget):
        self._symbols = text.symbols
        self._after_last_source = space.array(text.bucket_count, np.int32)
        self._ranks = np.empty(0, np.int64)
        self._minima = np.empty(0, np.int32)
        self._passed = 0
        self._last_start, self._last_induced = 0, False

    def mend_seams(
        self, starts: np.ndarray, lcp: np.ndarray, is_induced: np.ndarray
    ) -> np.ndarray:
        """Recompute the LCP of each seed that follows an induced suffix. The two differ within their first runs."""
        boundaries = (
            shift_right(is_induced, self._last_induced) & ~is_induced
        ).nonzero()[0]
        lcp = lcp.astype(np.int32)
        lcp[boundaries] = _common_prefix_lengths(
            self._symbols,
            starts[boundaries],
            shift_right(starts, self._last_start)[boundaries],
        )
        self._last_start, self._last_induced = starts[-1], is_induced[-1]
        return lcp

    def induce(
        self, lcp: np.ndarray, sources: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        """Consume a batch and return the LCP minus the run depth for each suffix `sources` induce into `buckets`."""
        values = np.concatenate([self._minima, lcp])
        ranks = np.concatenate(
            [self._ranks, np.arange(self._passed, self._passed + len(lcp))]
        )
        induced_lcp = np.zeros(len(sources), np.int64)
        if len(sources):
            order = ((buckets << 32) + sources).argsort()
            buckets = buckets[order]
            stop_ranks = sources[order] + (self._passed + 1)
            is_bucket_start = buckets != shift_right(buckets, -1)
            start_ranks = np.where(
                is_bucket_start,
                self._after_last_source[buckets],
                shift_right(stop_ranks, 0),
            )
            np.maximum.at(self._after_last_source, buckets, stop_ranks.astype(np.int32))
            offset = len(self._minima) - self._passed
            starts = start_ranks + offset
            starts[is_bucket_start] = self._ranks.searchsorted(
                start_ranks[is_bucket_start]
            )
            induced_lcp[order] = np.where(
                start_ranks > 0,
                _range_minima(values, starts, stop_ranks + offset) + 1,
                0,
            )

        suffix_minima = np.minimum.accumulate(values[::-1])[::-1]
        keep_mask = np.concatenate([suffix_minima[:-1] < suffix_minima[1:], [True]])
        self._ranks, self._minima = ranks[keep_mask], values[keep_mask]
        self._passed += len(lcp)
        return induced_lcp


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of `values[start:stop]` for each non-empty range, using a sparse table."""
    levels = np.frexp(stops - starts)[1] - 1
    table = np.empty((levels.max() + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + stops - (1 << levels)),
    )


def _common_prefix_lengths(
    text: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    limits: np.ndarray | None = None,
) -> np.ndarray:
    """Compute the LCP of pairs of distinct suffixes by direct comparison, optionally stopping at `limits`."""
    lengths = np.zeros(len(left_starts), np.int64)
    pending, length = np.arange(len(left_starts)), 0
    while len(pending):
        pending = pending[
            text.take(left_starts[pending] + length)
            == text.take(right_starts[pending] + length)
        ]
        length += 1
        lengths[pending] = length
        if limits is not None:
            pending = pending[limits[pending] > length]
    return lengths


def _reverse_suffixes(suffixes: SpillBuffer) -> Iterator[Suffixes]:
    """Yield the buffered suffixes in reverse order, with each LCP relative to the suffix's new predecessor."""
    last_lcp = 0
    for starts, lcp in suffixes.blocks(backwards=True):
        yield starts, shift_right(lcp, last_lcp)
        last_lcp = lcp[-1]
