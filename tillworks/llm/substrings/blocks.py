"""Executor-side functions that find candidate text blocks to parse and the references for each.

A window is a sequence of `min_words` words, the shortest that counts as a duplicate. Its seed is its
minimizer: the half-length n-gram with the lowest hash. Equal windows therefore have equal seeds, and
about one position in four has a seed.

Hashes only select which pairs of blocks are parsed. Occurrences of a hash are combined map-side within
each batch, and only the first is shuffled by that hash. This limits skew: even a passage that makes up a
third of the corpus sends one row per batch to its task, and no block is the reference for all its copies.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillworks.llm.common.batches import (
    as_lists,
    to_struct_array,
    lengths_to_offsets,
    run_start_mask,
)
from tillworks.llm.common.words import WHITESPACE, WordBatch, split_words

SEEDS_SCHEMA = "key long, doc_id long, position int, shared boolean"
BLOCKS_SCHEMA = "id_key long, text_key long, start long, text binary"
OCCURRENCES_SCHEMA = "key long, doc_id long, block long, reference long"
REMAINDER_SCHEMA = (
    "n_words long, text binary, removed array<struct<start: int, end: int>>"
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS = np.uint64(2**32 - 1)
_WORD_MASK = bytes(code not in WHITESPACE for code in range(256))


def seed_length(min_words: int) -> int:
    """Return the seed length in words."""
    return (min_words + 1) // 2


def find_seeds(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds (`SEEDS_SCHEMA`) for batches with `id_key` and `text` columns.

    A seed that repeats within the batch is marked as `shared`. Its first row uses the seed hash as its
    `key`, and the others get salted keys.
    """
    for batch in batches:
        words = split_words(batch["text"])
        row_indices = words.owners
        seeds = _window_hashes(words, seed_length(min_words))
        # Pack each position into the low 32 bits of its hash, so the minimum also gives the argmin.
        minimizers = seeds & ~_LOW_32_BITS | np.arange(len(seeds), dtype=np.uint64)
        for _ in range(min_words - seed_length(min_words)):
            minimizers = np.minimum(minimizers[:-1], minimizers[1:])
        seed_starts = (
            minimizers[_window_starts(row_indices, min_words)] & _LOW_32_BITS
        ).astype(np.int64)
        seed_starts = seed_starts[run_start_mask(seed_starts)]
        seeds = seeds[seed_starts]
        row_indices = row_indices[seed_starts]

        _, first_indices, inverse, counts = np.unique(
            seeds, return_index=True, return_inverse=True, return_counts=True
        )
        doc_ids = batch["id_key"].to_numpy()[row_indices]
        positions = seed_starts - words.offsets[row_indices]
        keys = _mix_hashes(
            _mix_hashes(seeds, doc_ids.view(np.uint64)), seed_starts.view(np.uint64)
        )
        keys[first_indices] = seeds[first_indices]
        columns = [
            keys.view(np.int64),
            doc_ids,
            positions.astype(np.int32),
            counts[inverse] > 1,
        ]
        yield pa.record_batch(columns, ["key", "doc_id", "position", "shared"])


def cut_blocks(
    batches: Iterator[pa.RecordBatch], min_words: int, block_windows: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks (`BLOCKS_SCHEMA`) covering every window around each text's seed `positions` (sorted ascending)."""
    for batch in batches:
        row_indices, starts, texts = [], [], []
        for row_index, (text, seeds) in enumerate(
            zip(batch["text"].to_pylist(), batch["positions"])
        ):
            words = text.split()
            positions = seeds.values.to_numpy()
            ranges = _merge_ranges(
                positions + seed_length(min_words) - min_words, positions + min_words
            )
            for range_start, range_end in ranges.clip(0, len(words)).T.tolist():
                for start in range(
                    range_start, range_end - min_words + 1, block_windows
                ):
                    row_indices.append(row_index)
                    starts.append(start)
                    texts.append(
                        b" ".join(
                            words[
                                start : min(
                                    range_end, start + block_windows + min_words - 1
                                )
                            ]
                        )
                    )
        keys = batch.select(["id_key", "text_key"]).take(
            pa.array(row_indices, pa.int64())
        )
        columns = [
            *keys.columns,
            pa.array(starts, pa.int64()),
            pa.array(texts, pa.binary()),
        ]
        yield pa.record_batch(columns, ["id_key", "text_key", "start", "text"])


def find_holders(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield window occurrences (`OCCURRENCES_SCHEMA`) for batches with `id_key`, `block` and `text` columns.

    Within a batch, blocks from the first document containing a window use the window hash as their `key`.
    Blocks from later documents get one of those as their `reference` and are keyed by their own block id.
    """
    for batch in batches:
        words = split_words(batch["text"])
        starts = _window_starts(words.owners, min_words)
        doc_ids = batch["id_key"].to_numpy()
        block_ids = batch["block"].to_numpy()
        hashes = _window_hashes(words, min_words)[starts]
        rows = words.owners[starts]
        order = np.lexsort([np.argsort(np.lexsort([block_ids, doc_ids]))[rows], hashes])
        order = order[run_start_mask(hashes[order], block_ids[rows[order]])]
        hashes, rows = hashes[order], rows[order]
        first_rows = rows[
            np.maximum.accumulate(np.arange(len(rows)) * run_start_mask(hashes))
        ]

        is_later = doc_ids[rows] > doc_ids[first_rows]
        target_rows, reference_rows = np.divmod(
            np.unique(rows[is_later] * len(batch) + first_rows[is_later]), len(batch)
        )
        unresolved_rows = rows[~is_later]
        column_names = ["key", "doc_id", "block", "reference"]
        yield pa.record_batch(
            [
                block_ids[target_rows],
                doc_ids[target_rows],
                block_ids[target_rows],
                block_ids[reference_rows],
            ],
            column_names,
        )
        null_references = pa.nulls(len(unresolved_rows), pa.int64())
        yield pa.record_batch(
            [
                hashes[~is_later].view(np.int64),
                doc_ids[unresolved_rows],
                block_ids[unresolved_rows],
                null_references,
            ],
            column_names,
        )


def remove_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the given word spans from each text and return `REMAINDER_SCHEMA` structs.

    Spans must be packed as `start << 32 | length` and sorted in ascending order.
    """
    word_counts = []
    remaining_texts = []
    removed_ranges = []
    for text, packed_spans in zip(texts.to_pylist(), spans):
        is_word_byte = np.frombuffer(b"\0" + text.translate(_WORD_MASK), np.bool_)
        word_starts, merged = np.flatnonzero(
            is_word_byte[1:] > is_word_byte[:-1]
        ), np.empty((2, 0), np.int64)
        if packed_spans.is_valid:
            starts, lengths = np.divmod(packed_spans.values.to_numpy(), 2**32)
            merged = _merge_ranges(starts, starts + lengths)
            byte_starts, byte_ends = np.append(word_starts, len(text))[merged].tolist()
            text = b"".join(
                text[start:stop]
                for start, stop in zip([0, *byte_ends], [*byte_starts, len(text)])
            )
        word_counts.append(len(word_starts))
        remaining_texts.append(text)
        removed_ranges.append(merged)
    starts, ends = np.concatenate(removed_ranges, axis=1).astype(np.int32)
    ranges = as_lists(
        to_struct_array(start=starts, end=ends),
        lengths_to_offsets([merged.shape[1] for merged in removed_ranges]),
    )
    return to_struct_array(
        n_words=pa.array(word_counts, pa.int64()),
        text=pa.array(remaining_texts, pa.binary()),
        removed=ranges,
    )


def _window_hashes(words: WordBatch, width: int) -> np.ndarray:
    """Hash each sliding window of `width` words, ignoring document boundaries."""
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.ids]
    hashes = word_hashes
    for shift in range(1, width):
        hashes = _mix_hashes(hashes[:-1], word_hashes[shift:])
    return hashes


def _mix_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    mixed = hashes * _HASH_MULTIPLIER
    return (mixed ^ mixed >> np.uint64(29)) + values


def _window_starts(row_indices: np.ndarray, width: int) -> np.ndarray:
    end_row_indices = row_indices[width - 1 :]
    return np.flatnonzero(row_indices[: len(end_row_indices)] == end_row_indices)


def _merge_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent ranges and return their starts and ends. Input must be sorted by start."""
    ends = np.maximum.accumulate(ends)
    gaps = starts[1:] > ends[:-1]
    return np.array(
        [starts[np.append(True, gaps)], ends[np.append(gaps, True)]], np.int64
    )
