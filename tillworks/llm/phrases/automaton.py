"""Count transducers: weighted acyclic automata that map a phrase to its occurrence count.

Each arc consumes one word, and its weight is the count of the prefix consumed so far. A single path per
text position therefore counts every phrase that starts at that position.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.common.batches import (
    as_lists,
    lengths_to_offsets,
    run_start_mask,
    expand_ranges,
)

# Padding label for positions past the end of a path.
NO_WORD = -1

_UNFINISHED = -1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Paths:
    """Word sequences and their counts. Each row of `labels` holds indices into the sorted vocabulary `words`."""

    words: pa.Array
    labels: np.ndarray
    counts: np.ndarray

    def ascending(self) -> "Paths":
        """Return the paths sorted lexicographically."""
        bits = len(self.words).bit_length() or 1
        sort_keys = []
        for position, column in enumerate(self.labels.T):
            digits = column.astype(np.int64) - NO_WORD
            sort_keys.append(
                sort_keys.pop() << bits | digits if position % (63 // bits) else digits
            )
        return self._part(np.lexsort(sort_keys[::-1]))

    def split(self, cuts: Sequence[list[bytes]]) -> Iterator[tuple[int, "Paths"]]:
        """Split sorted paths at the sorted boundaries `cuts`, yielding (range index, paths) for non-empty ranges."""

        def decode_path(row: int) -> list[bytes]:
            return [
                self.words[label].as_py()
                for label in self.labels[row].tolist()
                if label != NO_WORD
            ]

        rows = range(len(self.counts))
        bounds = pairwise(
            [
                0,
                *(bisect_left(rows, boundary, key=decode_path) for boundary in cuts),
                len(rows),
            ]
        )
        return (
            (index, self._part(slice(start, stop)))
            for index, (start, stop) in enumerate(bounds)
            if start < stop
        )

    def as_lists(self) -> pa.ListArray:
        """Decode each path to a list of words."""
        is_word = self.labels != NO_WORD
        return as_lists(
            self.words.take(self.labels[is_word]),
            lengths_to_offsets(is_word.sum(axis=1)),
        )

    def _part(self, rows: np.ndarray | slice) -> "Paths":
        return Paths(self.words, self.labels[rows], self.counts[rows])


@dataclass(frozen=True)
class Automaton:
    """A deterministic automaton. State 0 has no outgoing arcs, and the last state is the start state."""

    words: pa.Array
    # The out-degree of each state, followed by the arc arrays ordered by source state.
    degrees: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, paths: Paths) -> "Automaton":
        """Build the minimal transducer for one or more sorted paths.

        Each path adds arcs only after its common prefix with the previous path, and a finished state is replaced
        by an equivalent registered state (Daciuk, Mihov, Watson and Watson, "Incremental construction of minimal
        acyclic finite-state automata", 2000). Both steps are vectorised across all paths, one level at a time.
        """
        used_labels, local_labels = np.unique(
            np.append(paths.labels, NO_WORD), return_inverse=True
        )
        sources, labels, weights = _build_trie(
            local_labels[:-1].reshape(paths.labels.shape) + NO_WORD, paths.counts
        )
        states = np.zeros(len(sources) + 1, np.int64)
        all_degrees = [np.zeros(1, np.int64)]
        all_arcs = []
        states[sources] = _UNFINISHED
        while states[0] == _UNFINISHED:
            is_ready = states == _UNFINISHED
            is_ready[sources[is_ready[1:]]] = False
            ready_arcs = np.flatnonzero(is_ready[sources])
            starts = np.flatnonzero(run_start_mask(sources[ready_arcs]))
            state_ids, degrees, arcs = _merge_equivalent_states(
                np.stack(
                    [labels[ready_arcs], weights[ready_arcs], states[ready_arcs + 1]]
                ),
                starts,
            )
            states[sources[ready_arcs[starts]]] = sum(map(len, all_degrees)) + state_ids
            all_degrees.append(degrees)
            all_arcs.append(arcs)
        return cls(
            paths.words.take(used_labels[1:]),
            np.concatenate(all_degrees),
            *np.concatenate(all_arcs, axis=1),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Automaton":
        """Deserialize an automaton written by `to_bytes`."""
        words, *int_arrays = (
            column.values for column in pa.ipc.open_stream(data).read_next_batch()
        )
        degrees, labels, weights, target_deltas = (
            column.to_numpy() for column in int_arrays
        )
        return cls(
            words, degrees, labels, weights, target_deltas.cumsum(dtype=np.int32)
        )

    def to_bytes(self) -> bytes:
        """Serialize the automaton as a compressed Arrow record batch."""
        int_arrays = [
            self.degrees,
            self.labels,
            self.weights,
            np.diff(self.targets, prepend=0),
        ]
        downcast_arrays = [
            values.astype(np.min_scalar_type(-int(np.abs(values).max()) - 1))
            for values in int_arrays
        ]
        columns = [
            as_lists(values, [0, len(values)])
            for values in (self.words, *downcast_arrays)
        ]
        batch = pa.record_batch(
            columns, ["words", "degrees", "labels", "weights", "steps"]
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write(batch)
        return sink.getvalue().to_pybytes()


def alphabet(*word_lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted vocabulary of distinct words and the vocabulary index of each input word."""
    encoded = pa.concat_arrays(word_lists).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    word_ids = np.empty(len(order), np.int32)
    word_ids[order] = np.arange(len(order))
    return encoded.dictionary.take(order), word_ids[encoded.indices.to_numpy()]


def union(automata: Sequence[Automaton], min_count: int = 1) -> Paths:
    """Sum the transducers' counts and return the sorted paths, pruned where a sum falls below `min_count`.

    Phrases that may continue in an adjacent prefix range are kept regardless of their count in this range.
    """
    phrases, residual_counts = _traverse_automata(automata, [], min_count)
    is_terminal = residual_counts > 0
    return Paths(
        phrases.words, phrases.labels[is_terminal], residual_counts[is_terminal]
    ).ascending()


def phrase_counts(transducer: Automaton) -> Paths:
    """Return every phrase in the transducer with its count."""
    return _traverse_automata([transducer], [], 1)[0]


def compose(acceptors: Sequence[Automaton], transducer: Automaton) -> Paths:
    """Return the transducer's counts for phrases that match an acceptor or may continue in another range."""
    return _traverse_automata([transducer], acceptors, np.inf)[0]


def _traverse_automata(
    transducers: Sequence[Automaton], acceptors: Sequence[Automaton], min_count: float
) -> tuple[Paths, np.ndarray]:
    """Traverse all automata together using breadth-first subset construction.

    A phrase is expanded if its total count reaches `min_count`, it matches an acceptor, or it sorts first or
    last for its length. Returns those phrases and their residual counts (the part no longer phrase accounts for).
    """
    automata = [*transducers, *acceptors]
    words, word_ids = alphabet(*(automaton.words for automaton in automata))
    word_offsets = lengths_to_offsets([len(automaton.words) for automaton in automata])
    state_offsets = lengths_to_offsets(
        [len(automaton.degrees) for automaton in automata]
    )
    labels = np.concatenate(
        [
            word_ids[offset + automaton.labels]
            for automaton, offset in zip(automata, word_offsets)
        ]
    )
    targets = np.concatenate(
        [
            offset + automaton.targets
            for automaton, offset in zip(automata, state_offsets)
        ]
    )
    weights = np.concatenate([automaton.weights for automaton in transducers])
    degrees = np.concatenate([automaton.degrees for automaton in automata])
    arc_offsets = lengths_to_offsets(degrees)

    states = state_offsets[1:] - 1
    state_to_phrase = np.zeros(len(automata), np.int64)
    phrase_labels = [np.empty((1, 0), np.int32)]
    counts = []
    residuals = [np.zeros(1, np.int64)]
    while True:
        arcs, sources = expand_ranges(arc_offsets[states], degrees[states])
        keys, arc_to_key = np.unique(
            state_to_phrase[sources] * len(words) + labels[arcs], return_inverse=True
        )
        is_transducer_arc = arcs < len(weights)
        totals = np.zeros(len(keys), np.int64)
        np.add.at(
            totals,
            arc_to_key[is_transducer_arc],
            weights[arcs[is_transducer_arc]].astype(np.int64),
        )
        if not len(nonzero_indices := np.flatnonzero(totals)):
            break
        keep_mask = totals >= min_count
        keep_mask[arc_to_key[~is_transducer_arc]] = keep_mask[
            nonzero_indices[[0, -1]]
        ] = True
        keep_mask &= totals > 0

        prefixes, last_words = np.divmod(keys[keep_mask], len(words))
        np.subtract.at(residuals[-1], prefixes, totals[keep_mask])
        phrase_labels.append(
            np.column_stack([phrase_labels[-1][prefixes], last_words.astype(np.int32)])
        )
        counts.append(totals[keep_mask])
        residuals.append(totals[keep_mask])
        arc_mask = keep_mask[arc_to_key]
        states = targets[arcs[arc_mask]]
        state_to_phrase = (np.cumsum(keep_mask) - 1)[arc_to_key[arc_mask]]

    padded = [
        np.pad(
            rows, [(0, 0), (0, len(counts) - rows.shape[1])], constant_values=NO_WORD
        )
        for rows in phrase_labels
    ]
    return Paths(
        words, np.concatenate(padded[1:]), np.concatenate(counts)
    ), np.concatenate(residuals[1:])


def _build_trie(labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return trie arcs (sources, labels, weights) for sorted paths. Node 0 is the root; arc i leads to node i + 1."""
    prefix_sums = lengths_to_offsets(counts)
    nodes = np.zeros(len(counts), np.int64)
    levels = []
    is_new_prefix = run_start_mask(nodes)
    for column in labels.T:
        is_new_prefix |= run_start_mask(column)
        starts = np.flatnonzero(is_new_prefix)
        is_word = column[starts] != NO_WORD
        targets = sum(arcs.shape[1] for arcs in levels) + np.cumsum(is_word)
        levels.append(
            np.stack(
                [
                    nodes[starts],
                    column[starts],
                    np.diff(prefix_sums[starts], append=prefix_sums[-1]),
                ]
            )[:, is_word]
        )
        nodes = targets[np.cumsum(is_new_prefix) - 1]
    return np.concatenate(levels, axis=1)


def _merge_equivalent_states(
    arcs: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge states with identical arcs. Return each state's new id and the remaining states' degrees and arcs."""
    degrees = np.diff(starts, append=arcs.shape[1])
    states = np.arange(len(starts))
    hashes = np.ones(arcs.shape[1], np.uint64)
    for values in arcs:
        hashes = (hashes + values.astype(np.uint64)) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    _, first_indices, group_ids = np.unique(
        np.add.reduceat(hashes, starts), return_index=True, return_inverse=True
    )
    # Hashes can collide, so compare the arcs before merging a state into its canonical state.
    canonical = first_indices[group_ids]
    arcs_match = (arcs == arcs[:, expand_ranges(starts[canonical], degrees)[0]]).all(
        axis=0
    )
    canonical = np.where(
        (degrees == degrees[canonical]) & np.logical_and.reduceat(arcs_match, starts),
        canonical,
        states,
    )
    is_canonical = canonical == states
    return (
        (np.cumsum(is_canonical) - 1)[canonical],
        degrees[is_canonical],
        arcs[:, np.repeat(is_canonical, degrees)],
    )
