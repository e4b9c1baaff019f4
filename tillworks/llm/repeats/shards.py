"""Executor-side byte processing: split texts into segments, search a shard and remove repeated ranges.

A window is a substring of the minimum length that counts as a repeat. Its anchor starts at its
minimum-hash position and spans three quarters of its length, so equal windows have equal anchors at
equal offsets. A segment is a run of consecutive windows that share one anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillworks.llm.common.batches import (
    as_lists,
    to_struct_array,
    flatten_bytes,
    lengths_to_offsets,
)
from tillworks.llm.repeats.external import SpillBuffer, MemoryBudget
from tillworks.llm.repeats.induction import shift_right, iter_sorted_suffixes

SEGMENT_SCHEMA = "id_key long, text_key long, start int, windows int, pivot int, anchor long, digest long"
RANGE_SCHEMA = "id_key long, text_key long, start long, end long"
REMAINDER_SCHEMA = "kept binary, removed array<struct<start: int, end: int>>"

# Symbol codes in a shard's concatenated text. 0 is reserved for the end-of-text sentinel.
_SEGMENT_END = 1
_FIRST_BYTE = 2
_FIRST_ANCHOR = 258

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_WINDOWS_PER_BATCH = 1 << 20
_SEGMENTS_PER_BATCH = 100_000


@dataclass(frozen=True)
class WindowSizes:
    """Sizes derived from the window `length` and the number of times its anchor was `lengthened`."""

    length: int
    lengthened: int = 0

    @property
    def anchor_length(self) -> int:
        return self.length - self.length // 4 ** (1 + self.lengthened)

    @property
    def symbols(self) -> int:
        """The window length when its anchor is encoded as a single symbol."""
        return self.length - self.anchor_length + 1


def cut_into_segments(
    batches: Iterator[pa.RecordBatch], windows: WindowSizes
) -> Iterator[pa.RecordBatch]:
    """Split keyed `bytes` rows into `SEGMENT_SCHEMA` rows. `pivot` is the anchor's offset in the segment."""
    for batch in batches:
        row_indices = []
        segment_arrays = []
        num_segments = 0
        for row_index, value in enumerate(batch["bytes"]):
            data = value.as_py()
            for offset in range(0, len(data) - windows.length + 1, _WINDOWS_PER_BATCH):
                row_indices.append(row_index)
                segment_arrays.append(
                    _find_segments(
                        data[offset : offset + _WINDOWS_PER_BATCH + windows.length - 1],
                        offset,
                        windows,
                    )
                )
                num_segments += segment_arrays[-1].shape[1]
                if num_segments >= _SEGMENTS_PER_BATCH:
                    yield _build_segment_batch(batch, row_indices, segment_arrays)
                    row_indices = []
                    segment_arrays = []
                    num_segments = 0
        if segment_arrays:
            yield _build_segment_batch(batch, row_indices, segment_arrays)


def _find_segments(data: bytes, offset: int, windows: WindowSizes) -> np.ndarray:
    anchor_length = windows.anchor_length
    overlap = windows.length - 1
    ngrams = np.ndarray(
        len(data) - anchor_length + 1, "<u8", data + bytes(7), strides=(1,)
    )
    # Pack the hash into the high bits and the position into the low bits, so each minimum carries its position.
    minimizers = ngrams << np.uint64(8 * max(8 - anchor_length, 0))
    minimizers *= _HASH_MULTIPLIER
    minimizers &= ~_LOW_32_BITS_MASK
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    span = 1
    while span < windows.symbols:
        step = min(span, windows.symbols - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step

    bounds = np.concatenate(
        [[True], minimizers[1:] != minimizers[:-1], [True]]
    ).nonzero()[0]
    starts, stops = bounds[:-1], bounds[1:]
    anchor_positions = (minimizers[starts] & _LOW_32_BITS_MASK).astype(np.int64)
    hashes = [
        [
            xxh3_64_intdigest(data[pos : pos + anchor_length])
            for pos in anchor_positions.tolist()
        ],
        [
            xxh3_64_intdigest(data[start : stop + overlap])
            for start, stop in zip(starts.tolist(), stops.tolist())
        ],
    ]
    return np.array(
        [
            starts + offset,
            stops - starts,
            anchor_positions - starts,
            *np.array(hashes, np.uint64).view(np.int64),
        ]
    )


def _build_segment_batch(
    batch: pa.RecordBatch, row_indices: list[int], segment_arrays: list[np.ndarray]
) -> pa.RecordBatch:
    source_rows = np.repeat(
        row_indices, [segments.shape[1] for segments in segment_arrays]
    )
    fields = np.concatenate(segment_arrays, axis=1)
    keys = [batch["id_key"].take(source_rows), batch["text_key"].take(source_rows)]
    names = ["id_key", "text_key", "start", "windows", "pivot", "anchor", "digest"]
    return pa.record_batch([*keys, *fields[:3].astype(np.int32), *fields[3:]], names)


def search_shard(
    batches: Iterator[pa.RecordBatch], windows: WindowSizes, space: MemoryBudget
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges (`RANGE_SCHEMA`) of repeated windows in one shard of segments sorted by anchor.

    A segment's `context` is its bytes with one placeholder for the anchor and another at the end.
    """
    with SpillBuffer(space, 5, np.int64) as segments:
        text = _concat_segments(batches, segments, space)
        is_repeated, previous_start = space.array(len(text), np.bool_), 0
        for starts, lcp_lengths in iter_sorted_suffixes(text, space):
            is_full_match = lcp_lengths >= windows.symbols
            is_repeated[starts[is_full_match]] = is_repeated[
                shift_right(starts, previous_start)[is_full_match]
            ] = True
            previous_start = starts[-1]

        for id_keys, text_keys, starts, window_counts, offsets in segments.blocks():
            positions = offsets[0] + np.flatnonzero(
                is_repeated[offsets[0] : offsets[-1] + window_counts[-1]]
            )
            segment_indices = offsets.searchsorted(positions, "right") - 1
            # Skip suffixes that start after a segment's last window, since they extend into the next segment.
            is_window = (
                positions - offsets[segment_indices] < window_counts[segment_indices]
            )
            positions, segment_indices = (
                positions[is_window],
                segment_indices[is_window],
            )
            is_run_start, is_run_end = (
                np.diff(positions, prepend=-2) != 1,
                np.diff(positions, append=-2) != 1,
            )
            doc_offsets = positions - offsets[segment_indices] + starts[segment_indices]
            keys = [
                id_keys[segment_indices[is_run_start]],
                text_keys[segment_indices[is_run_start]],
            ]
            bounds = [
                doc_offsets[is_run_start],
                doc_offsets[is_run_end] + windows.length,
            ]
            yield pa.record_batch(
                [*keys, *bounds], ["id_key", "text_key", "start", "end"]
            )


def _concat_segments(
    batches: Iterator[pa.RecordBatch], segments: SpillBuffer, space: MemoryBudget
) -> np.ndarray:
    """Concatenate all segments into one symbol array, recording each one's source and offset in `segments`."""
    with SpillBuffer(space) as text:
        last_anchor, last_symbol = 0, _FIRST_ANCHOR
        for batch in filter(len, batches):
            data, offsets = flatten_bytes(batch["context"])
            anchors = batch["anchor"].to_numpy()
            anchor_symbols = last_symbol + np.cumsum(
                anchors != shift_right(anchors, last_anchor)
            )
            last_anchor, last_symbol = anchors[-1], anchor_symbols[-1]

            symbols = data.astype(np.int32) + _FIRST_BYTE
            symbols[offsets[:-1] + batch["pivot"].to_numpy()] = anchor_symbols
            symbols[offsets[1:] - 1] = _SEGMENT_END
            source_columns = (
                batch[name].to_numpy()
                for name in ("id_key", "text_key", "start", "windows")
            )
            segments.append(*source_columns, text.size + offsets[:-1])
            text.append(symbols)
        text.append(np.zeros(1, np.int32))
        return text.to_array()


def remove_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Remove each text's ranges (ascending `start << 32 | length` values) and return `REMAINDER_SCHEMA` structs."""
    kept_texts, merged_ranges = [], []
    for value, packed_ranges in zip(texts, ranges):
        data, merged = value.as_py(), np.empty((2, 0), np.int32)
        if packed_ranges.is_valid:
            starts, lengths = np.divmod(packed_ranges.values.to_numpy(), 2**32)
            ends = np.maximum.accumulate(starts + lengths)
            has_gap = starts[1:] > ends[:-1]
            merged = np.array(
                [starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]],
                np.int32,
            )
            data = b"".join(
                data[start:stop]
                for start, stop in zip([0, *merged[1]], [*merged[0], len(data)])
            )
        kept_texts.append(data)
        merged_ranges.append(merged)
    starts, ends = np.concatenate(merged_ranges, axis=1)
    removed_ranges = as_lists(
        to_struct_array(start=starts, end=ends),
        lengths_to_offsets([merged.shape[1] for merged in merged_ranges]),
    )
    return to_struct_array(
        kept=pa.array(kept_texts, pa.binary()), removed=removed_ranges
    )
