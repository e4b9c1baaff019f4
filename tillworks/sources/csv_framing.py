"""CSV record boundary detection for tasks that see only one split of a file.

A line break ends a record unless it is quoted, and a task cannot know whether its split starts inside quotes.
It therefore parses both cases until they converge on a record start, after which parsing is unambiguous.
The lines before that point, and any final record that extends past the split, are deferred to a second pass.
That pass reassembles and parses each boundary region ("seam"): the text between two known record starts.

Valid files always parse correctly. If a quote does not close in a way that gives its record the header's field
count and lets later records parse, the record is treated as truncated at the end of that line, so later
records are not lost. Corruption that still produces valid CSV cannot be detected.
"""

import re
import sys
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lines arrive in file order, tagged with their file's header ID (`header`) and field count (`width`).
SPLIT_METADATA_COLUMNS = ["source_file", "split", "header", "width"]
FRAMED_SCHEMA = "source_file string, split long, header int, width int, role int, place long, text binary"

# Values of the `role` column. CONTEXT duplicates the lines after a HEAD as lookahead for the second pass.
# A COUNT row stores the split's record count in `place`; a split with no known record start has no COUNT row.
RECORD, HEAD, CONTEXT, TAIL, COUNT = range(5)

_BYTES_PER_BATCH = 1 << 20
_ROWS_PER_CHUNK = 128
_LOOKAHEAD_RECORDS = 2
_QUOTED_CONTENT_PATTERN = rb'(?:[^"]++|"")*+'
_FIELD_PATTERN = rb'(?:"%s"|[^",]*+)' % _QUOTED_CONTENT_PATTERN
_STAYS_QUOTED = re.compile(_QUOTED_CONTENT_PATTERN).fullmatch
_ENDS_QUOTED = re.compile(
    rb'(?:%s,)*+"%s' % (_FIELD_PATTERN, _QUOTED_CONTENT_PATTERN)
).fullmatch
_ENDS_CLOSED = re.compile(
    rb"(?:%s,)*+%s\r?" % (_FIELD_PATTERN, _FIELD_PATTERN)
).fullmatch


class _NeedsNextSplit(Exception):
    """Raised when parsing requires lines beyond the current split."""


class LineReader:
    """Buffered reader over lines without line feeds that looks ahead as far as needed to delimit a record."""

    def __init__(
        self,
        lines: Iterable[bytes],
        num_fields: int,
        max_record_bytes: int,
        ends_file: bool,
    ):
        self.unread, self.ahead = iter(lines), deque()
        self._width = num_fields
        self._max_record_bytes = max_record_bytes
        self._ends_file = ends_file

    def certain_start(self) -> int | None:
        """Return the index of the first line that starts a record regardless of what precedes line 0, or None."""
        try:
            cutoffs, end = self._follow_quotes(0)
            candidate_starts = {*cutoffs, end} - {None}
            for start in candidate_starts:
                # Buffer all the lookahead that a record starting before line 0 might need.
                self._support(start)
            while len(candidate_starts) > 1:
                candidate_starts.remove(earliest := min(candidate_starts))
                candidate_starts.add(self._record_end(earliest))
        except _NeedsNextSplit:
            return None
        return candidate_starts.pop()

    def take(self, lines: int) -> list[bytes]:
        """Remove and return the given number of lines from the front of the lookahead buffer."""
        return [self.ahead.popleft() for _ in range(lines)]

    def records(self) -> Iterator[bytes]:
        """Yield records from line 0 without their line endings, stopping at the first that needs the next split."""
        try:
            while (line := self._line(0)) is not None:
                record = (
                    b"\n".join(self.take(self._record_end(0)))
                    if b'"' in line
                    else self.ahead.popleft()
                )
                yield record.removesuffix(b"\r")
        except _NeedsNextSplit:
            return

    def _line(self, index: int) -> bytes | None:
        if index == len(self.ahead):
            if (line := next(self.unread, None)) is None:
                if self._ends_file:
                    return None
                raise _NeedsNextSplit
            self.ahead.append(line)
        return self.ahead[index]

    def _record_end(self, start: int) -> int:
        if not _ENDS_QUOTED(self._line(start)):
            return start + 1
        cutoffs, end = self._follow_quotes(start + 1)
        best_score, best_cutoff = max(
            zip(map(self._support, cutoffs), cutoffs), key=itemgetter(0)
        )
        if self._is_whole(start, end):
            return (
                best_cutoff if best_score and best_score > self._support(end) else end
            )
        # Treat this as one record despite the wrong field count, unless that would consume another record.
        is_single_record = (
            end
            and not best_score
            and not any(
                self._is_whole(index, index + 1) for index in range(start + 1, end)
            )
        )
        return end if is_single_record else best_cutoff

    def _is_whole(self, start: int, end: int | None) -> bool:
        return (
            bool(end)
            and _count_fields(b"".join(islice(self.ahead, start, end))) == self._width
        )

    def _follow_quotes(self, start: int) -> tuple[list[int], int | None]:
        """Scan from a line starting inside quotes; return candidate truncation points and the record end, if any."""
        cutoffs, num_bytes = [start], 0
        for index in count(start):
            line = self._line(index)
            if (
                line is None
                or (num_bytes := num_bytes + len(line) + 1) > self._max_record_bytes
            ):
                return cutoffs, None
            if _STAYS_QUOTED(line):
                continue
            if not _ENDS_QUOTED(b'"' + line):
                return cutoffs, index + 1 if _ENDS_CLOSED(b'"' + line) else None
            cutoffs.append(index + 1)

    def _support(self, start: int) -> float:
        """Score a candidate start by the consecutive valid records from it. An apparently truncated one adds 0.5."""
        for valid_count in range(_LOOKAHEAD_RECORDS):
            start += self._line(start) in (b"", b"\r") and self._width > 1
            if (line := self._line(start)) is None:
                break
            if not _ENDS_QUOTED(line):
                end = start + 1 if _ENDS_CLOSED(line) else None
                looks_truncated = False
            else:
                end = self._follow_quotes(start + 1)[1]
                looks_truncated = 1 < _count_fields(
                    line
                ) <= self._width and not line.startswith(b'",')
            if not self._is_whole(start, end):
                return valid_count + looks_truncated / 2
            start = end
        return _LOOKAHEAD_RECORDS


def frame_splits(
    batches: Iterator[pa.RecordBatch], max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Convert rows of `SPLIT_METADATA_COLUMNS` and `line` into `FRAMED_SCHEMA` rows, one split at a time."""
    for metadata, split_batches in _group_by_split(batches):
        reader = LineReader(
            _iter_column_values(split_batches, "line"),
            metadata["width"],
            max_record_bytes,
            ends_file=False,
        )
        record_count = 0
        start = reader.certain_start() if metadata["split"] else 0
        if start is None:
            yield from _framed(metadata, HEAD, chain(reader.ahead, reader.unread))
            continue
        yield from _framed(metadata, HEAD, reader.take(start))
        yield from _framed(metadata, CONTEXT, reader.ahead, start)
        for batch in _framed(
            metadata, RECORD, _skip_blank_lines(reader.records(), metadata["width"])
        ):
            record_count += len(batch)
            yield batch
        yield from _framed(metadata, TAIL, reader.ahead)
        yield from _framed(metadata, COUNT, [b""], record_count)


def frame_seams(
    batches: Iterator[pa.RecordBatch], max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Parse each boundary region and append its records to the split in which the region starts.

    Input rows have `SPLIT_METADATA_COLUMNS`, `line`, `settled` (the number of records already parsed in that
    split) and `own_lines` (the number of lines in the region). Any further lines are lookahead context.
    """
    for metadata, split_batches in _group_by_split(batches):
        reader = LineReader(
            _iter_column_values(split_batches, "line"),
            metadata["width"],
            max_record_bytes,
            ends_file=True,
        )
        records = _within(reader.records(), metadata["own_lines"])
        yield from _framed(
            metadata,
            RECORD,
            _skip_blank_lines(records, metadata["width"]),
            metadata["settled"],
        )


def _count_fields(text: bytes) -> int:
    return 1 + sum(unquoted.count(b",") for unquoted in text.split(b'"')[::2])


def _within(records: Iterator[bytes], lines: int) -> Iterator[bytes]:
    while lines > 0:
        yield (record := next(records))
        lines -= 1 + record.count(b"\n")


def _skip_blank_lines(records: Iterator[bytes], num_fields: int) -> Iterator[bytes]:
    """Drop empty lines, except in single-column files, where they are valid records."""
    return records if num_fields == 1 else filter(None, records)


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by split, yielding each split's metadata and batches."""

    def slice_by_split(batch: pa.RecordBatch) -> Iterator[tuple[dict, pa.RecordBatch]]:
        key_changes = (
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in ("source_file", "split")
        )
        bounds = [0, *(np.flatnonzero(pc.or_(*key_changes)) + 1).tolist(), len(batch)]
        for start, stop in zip(bounds, bounds[1:]):
            yield batch.drop_columns("line").slice(start, 1).to_pylist()[0], batch[
                start:stop
            ]

    for metadata, slices in groupby(
        chain.from_iterable(map(slice_by_split, filter(len, batches))), itemgetter(0)
    ):
        yield metadata, map(itemgetter(1), slices)


def _iter_column_values(
    batches: Iterable[pa.RecordBatch], column_name: str
) -> Iterator[bytes]:
    return chain.from_iterable(
        batch[column_name].to_numpy(zero_copy_only=False) for batch in batches
    )


def _next_batch(texts: Iterator[bytes]) -> list[bytes]:
    rows, num_bytes = [], 0
    while num_bytes < _BYTES_PER_BATCH and (
        chunk := list(islice(texts, _ROWS_PER_CHUNK))
    ):
        rows += chunk
        num_bytes += len(chunk) + sum(map(len, chunk))
    return rows


def _framed(
    metadata: dict, role: int, texts: Iterable[bytes], offset: int = 0
) -> Iterator[pa.RecordBatch]:
    texts = iter(texts)
    constants = {**metadata, "role": role}
    column_types = dict(
        zip(
            [*SPLIT_METADATA_COLUMNS, "role"],
            [pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.int32()],
        )
    )
    while rows := _next_batch(texts):
        columns = {
            name: pa.repeat(pa.scalar(constants[name], data_type), len(rows))
            for name, data_type in column_types.items()
        }
        yield pa.record_batch(
            {
                **columns,
                "place": offset + np.arange(len(rows)),
                "text": pa.array(rows, pa.binary()),
            }
        )
        offset += len(rows)
