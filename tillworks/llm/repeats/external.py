"""Task-local arrays, buffers and priority queues that spill to disk.

Spill files are anonymous temporary files in the executor's local shuffle directory. Nothing outside the
task reads them, so a retry on another executor simply recreates them.
"""

import heapq
import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import IO

import numpy as np

_NO_LIMIT = np.iinfo(np.int64).max
_PAGES_PER_BLOCK = 32


@dataclass(frozen=True)
class MemoryBudget:
    """Per-task memory limits: `spill_bytes` per data structure and `block` records per processing batch."""

    spill_bytes: int = 8 << 20
    block: int = 8192

    def file(self) -> IO[bytes]:
        """Create a temporary file that stays in memory until it exceeds `spill_bytes`."""
        return tempfile.SpooledTemporaryFile(self.spill_bytes, dir=_get_spill_dir())

    def array(self, size: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled array. Above `spill_bytes` it is memory-mapped, so the OS handles paging."""
        if size * np.dtype(dtype).itemsize <= self.spill_bytes:
            return np.zeros(size, dtype)
        with tempfile.TemporaryFile(dir=_get_spill_dir()) as backing_file:
            return np.asarray(np.memmap(backing_file, dtype, "w+", shape=size))


def _get_spill_dir() -> str | None:
    return os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None


class _RecordFile:
    """A spill file of records with `num_fields` integers each, deleted when its `with` block exits."""

    def __init__(self, space: MemoryBudget, num_fields: int, dtype: type):
        self._space = space
        self._width = num_fields
        self._dtype = dtype
        self._record_bytes = num_fields * np.dtype(dtype).itemsize
        self._file = space.file()

    def __enter__(self):
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def _write(self, offset: int, records: np.ndarray) -> None:
        self._file.seek(offset * self._record_bytes)
        self._file.write(records.astype(self._dtype, copy=False).tobytes())

    def _read(self, offset: int, count: int) -> np.ndarray:
        self._file.seek(offset * self._record_bytes)
        return np.frombuffer(
            self._file.read(count * self._record_bytes), self._dtype
        ).reshape(-1, self._width)


class SpillBuffer(_RecordFile):
    """An append-only record buffer that can be read in blocks, forwards or backwards."""

    def __init__(
        self, space: MemoryBudget, num_fields: int = 1, dtype: type = np.int32
    ):
        super().__init__(space, num_fields, dtype)
        self.size = 0

    def append(self, *fields: np.ndarray) -> None:
        """Append records, given as one array per field."""
        self._write(self.size, np.column_stack(fields))
        self.size += len(fields[0])

    def blocks(self, backwards: bool = False) -> Iterator[np.ndarray]:
        """Yield blocks of records, each as one array per field."""
        step = -1 if backwards else 1
        for offset in range(0, self.size, self._space.block)[::step]:
            yield self._read(offset, self._space.block)[::step].T

    def to_array(self) -> np.ndarray:
        """Return the first field of every record as an array for random access."""
        values = self._space.array(self.size, self._dtype)
        for offset, fields in zip(
            range(0, self.size, self._space.block), self.blocks()
        ):
            values[offset : offset + self._space.block] = fields[0]
        return values


class DiskQueue(_RecordFile):
    """A disk-backed priority queue of int64 records with bulk insertion and removal.

    The first field is the priority and must be unique. Records below a cutoff priority form the head,
    which is kept sorted in memory. The rest are spilled as sorted pages, indexed in memory by their
    minimum priority. When the head is exhausted, it is refilled by merging the pages with the lowest minima.
    """

    def __init__(self, space: MemoryBudget, num_fields: int):
        super().__init__(space, num_fields, np.int64)
        self._page_size = max(space.block // _PAGES_PER_BLOCK, 1)
        self._head = np.empty((0, num_fields), np.int64)
        self._horizon = 0
        self._unsorted: list[np.ndarray] = []
        self._unsorted_count = 0
        self._pages: list[tuple[int, int, int]] = []
        self._free_slots: list[int] = []

    def push(self, records: np.ndarray) -> None:
        """Insert records, one per row."""
        below_cutoff = records[:, 0] < self._horizon
        if below_cutoff.any():
            merged = np.concatenate(
                [self._head, records.compress(below_cutoff, axis=0)]
            )
            self._head = merged.take(merged[:, 0].argsort(kind="stable"), axis=0)
            records = records.compress(~below_cutoff, axis=0)
            if len(self._head) > 2 * self._space.block:
                self._split_head(self._head, self._space.block)
        self._unsorted.append(records)
        self._unsorted_count += len(records)
        if self._unsorted_count >= 8 * self._space.block:
            self._write_pages(self._sorted_with([]))

    def front(self) -> np.ndarray:
        """Peek at a sorted batch of the smallest records. The batch is empty only if the queue is empty."""
        if not len(self._head) and (self._pages or self._unsorted_count):
            merged = self._sorted_with(
                [
                    self._take_page()
                    for _ in range(min(_PAGES_PER_BLOCK, len(self._pages)))
                ]
            )
            self._horizon = self._pages[0][0] if self._pages else _NO_LIMIT
            self._split_head(
                merged, min(merged[:, 0].searchsorted(self._horizon), self._space.block)
            )
        return self._head

    def drop(self, count: int) -> None:
        """Remove the first `count` records of the batch returned by `front`."""
        self._head = self._head[count:]

    def _sorted_with(self, pages: list[np.ndarray]) -> np.ndarray:
        merged = np.concatenate([*pages, *self._unsorted])
        self._unsorted, self._unsorted_count = [], 0
        return merged.take(merged[:, 0].argsort(), axis=0)

    def _split_head(self, sorted_records: np.ndarray, size: int) -> None:
        self._head = sorted_records[:size]
        if size < len(sorted_records):
            self._horizon = min(self._horizon, sorted_records[size, 0])
            self._write_pages(sorted_records[size:])

    def _write_pages(self, sorted_records: np.ndarray) -> None:
        for offset in range(0, len(sorted_records), self._page_size):
            page = sorted_records[offset : offset + self._page_size]
            slot = self._free_slots.pop() if self._free_slots else len(self._pages)
            self._write(slot * self._page_size, page)
            heapq.heappush(self._pages, (int(page[0, 0]), slot, len(page)))

    def _take_page(self) -> np.ndarray:
        _, slot, count = heapq.heappop(self._pages)
        self._free_slots.append(slot)
        return self._read(slot * self._page_size, count)
