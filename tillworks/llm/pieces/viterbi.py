"""Vectorized Viterbi segmentation for batches of equal-length words.

For a unigram model, the best path is the one with the highest sum of piece scores. BPE scores are
merge priorities, so their sum is meaningless. However, the BPE encoding is the only path on which
every pair of adjacent pieces is unchanged when re-encoded in isolation (Berglund and van der
Merwe, "Formalizing BPE tokenization", 2023). Scoring those transitions 0 and all others -inf lets
the same search reproduce the model's encoding exactly.
"""

import math

import numpy as np

from tillworks.llm.pieces.vocabulary import UNKNOWN, Vocabulary

NO_PIECE = -1

_HASH_BASE = 0x9E3779B97F4A7C15
_UNKNOWN_PENALTY = 10
_SLOT_BITS = 20


class Segmenter:
    """Viterbi segmenter that looks up vocabulary pieces in a sorted array of hashes."""

    def __init__(self, vocabulary: Vocabulary):
        self.unknown = vocabulary.kinds.index(UNKNOWN)
        ids = vocabulary.normal()
        self._merges = (
            _MergeHistories(ids, vocabulary.scores, self.unknown)
            if vocabulary.merges_pairs
            else None
        )
        if self._merges:
            ids = self._merges.reachable

        # The extra trailing element is the score for NO_PIECE (index -1).
        self._scores = np.array([*vocabulary.scores, -math.inf])
        self._scores[self.unknown] = min(vocabulary.scores) - _UNKNOWN_PENALTY
        self._hashes = np.array(
            [_hash_piece(piece) for piece in vocabulary.pieces], np.uint64
        )
        self._shifts = np.array(
            [pow(_HASH_BASE, len(piece), 2**64) for piece in vocabulary.pieces],
            np.uint64,
        )
        self._ids = np.array(
            sorted(ids.values(), key=self._hashes.__getitem__), np.int32
        )
        self._keys = self._hashes[self._ids]
        self._occupied = (
            np.bincount(_hash_slots(self._keys), minlength=2**_SLOT_BITS) > 0
        )
        # Initialize the cache lazily so it is not serialized and sent to the tasks.
        self._answers: np.ndarray | None = None
        self._longest = max(map(len, ids))
        self._joints = np.unique(
            [ord(a) << 32 | ord(b) for piece in ids for a, b in zip(piece, piece[1:])]
        )

    def can_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair of code points is adjacent in any piece. If not, a word can be split there."""
        return np.isin(left.astype(np.int64) << 32 | right, self._joints)

    def segment(self, words: np.ndarray) -> np.ndarray:
        """Return the id of the piece ending at each position of a code point matrix with one word per row."""
        num_words, length = words.shape
        rows = np.arange(num_words)
        best_scores = np.zeros((num_words, length + 1))
        last_piece = np.full((num_words, length + 1), NO_PIECE, np.int32)
        backpointer = np.zeros((num_words, length + 1), np.int32)
        # Column i holds the rolling hash of the substring from i to the current end.
        hashes = np.zeros((num_words, length), np.uint64)
        for end in range(1, length + 1):
            starts = slice(max(end - self._longest, 0), end)
            hashes[:, starts] = hashes[:, starts] * np.uint64(_HASH_BASE) + (
                words[:, end - 1 : end] + np.uint64(1)
            )
            pieces = self._find(hashes[:, starts])
            pieces[pieces[:, -1] == NO_PIECE, -1] = self.unknown
            path_scores = best_scores[:, starts] + self._step_scores(
                last_piece[:, starts], pieces
            )
            best_idx = path_scores.argmax(axis=1)
            best_scores[:, end], last_piece[:, end] = (
                path_scores[rows, best_idx],
                pieces[rows, best_idx],
            )
            backpointer[:, end] = starts.start + best_idx

        best_paths = np.full((num_words, length), NO_PIECE, np.int32)
        ends = np.full(num_words, length)
        while len(rows):
            best_paths[rows, ends - 1] = last_piece[rows, ends]
            ends = backpointer[rows, ends]
            rows, ends = rows[ends > 0], ends[ends > 0]
        return best_paths

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the piece id for each hash. A bitmap prefilter skips the binary search for most misses."""
        pieces = np.full(hashes.size, NO_PIECE, np.int32)
        candidates = np.flatnonzero(self._occupied.take(_hash_slots(hashes)))
        candidate_hashes = hashes.take(candidates)
        positions = self._keys[:-1].searchsorted(candidate_hashes)
        pieces[candidates] = np.where(
            self._keys[positions] == candidate_hashes, self._ids[positions], NO_PIECE
        )
        return pieces.reshape(hashes.shape)

    def _step_scores(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if not self._merges:
            return self._scores[pieces]
        allowed = pieces != NO_PIECE
        is_pair = allowed & (prev_pieces != NO_PIECE)
        allowed[is_pair] = self._may_follow(
            prev_pieces[is_pair].astype(np.int64) << 32 | pieces[is_pair]
        )
        return np.where(allowed, 0, -math.inf)

    def _may_follow(self, pairs: np.ndarray) -> np.ndarray:
        """Evaluate `_stay_apart` with caching. Each cache entry packs a pair with its result in the lowest bit."""
        if self._answers is None:
            self._answers = np.full(2**_SLOT_BITS, -1)
        slots = _hash_slots(pairs.view(np.uint64))
        entries = self._answers[slots]
        misses = (entries >> 1 != pairs).nonzero()[0]
        if len(misses):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            new_entries = new_pairs << 1 | self._stay_apart(
                *np.divmod(new_pairs, 2**32)
            )
            entries[misses] = self._answers[slots[misses]] = new_entries[inverse]
        return entries & 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in priority order and check that no merge across the boundary comes first."""
        merges = self._merges
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_state = merges.first_state[left]
        right_state = merges.first_state[right]
        while len(pending):
            left_id = merges.last_part[left_state]
            right_id = merges.first_part[right_state]
            cross_score = self._scores[
                self._find(
                    self._hashes[left_id] * self._shifts[right_id]
                    + self._hashes[right_id]
                )
            ]
            left_score = merges.next_score[left_state]
            right_score = merges.next_score[right_state]
            # Ties in priority go to the leftmost merge.
            merged = (cross_score > left_score) & (cross_score >= right_score)
            is_valid[pending[merged]] = False
            active = ~merged & (np.maximum(left_score, right_score) > -math.inf)
            advance_left = left_score >= right_score
            pending = pending[active]
            left_state = (left_state + advance_left)[active]
            right_state = (right_state + ~advance_left)[active]
        return is_valid


class _MergeHistories:
    """The sequence of merges that builds each BPE piece from its characters.

    A piece has one state per merge step: its first and last part, and the score of the next merge.
    """

    def __init__(self, ids: dict[str, int], scores: list[float], unknown_id: int):
        self.reachable: dict[str, int] = {}
        self.first_state = np.zeros(len(scores), np.int32)
        priority = {piece: scores[piece_id] for piece, piece_id in ids.items()}
        states = [(unknown_id, unknown_id, -math.inf)]
        for piece, piece_id in ids.items():
            parts, history = list(piece), []
            while all(part in ids for part in parts):
                merge_scores = [
                    priority.get(left + right, -math.inf)
                    for left, right in zip(parts, parts[1:])
                ]
                best_score = max(merge_scores, default=-math.inf)
                history.append((ids[parts[0]], ids[parts[-1]], best_score))
                if best_score == -math.inf:
                    break
                pos = merge_scores.index(best_score)
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            if len(parts) == 1:
                self.reachable[piece], self.first_state[piece_id] = piece_id, len(
                    states
                )
                states += history
        first_parts, last_parts, next_scores = zip(*states)
        self.first_part = np.array(first_parts, np.int32)
        self.last_part = np.array(last_parts, np.int32)
        self.next_score = np.array(next_scores, np.float32)


def _hash_slots(values: np.ndarray) -> np.ndarray:
    return (values * np.uint64(_HASH_BASE) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _hash_piece(piece: str) -> int:
    value = 0
    for character in piece:
        value = (value * _HASH_BASE + ord(character) + 1) % 2**64
    return value
