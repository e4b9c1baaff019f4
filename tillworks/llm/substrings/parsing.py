"""Relative Lempel-Ziv parsing of one block of words against another.

The target is greedily split into factors, each the longest remaining prefix that occurs anywhere in
the reference (Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv compression of genomes for large-scale
storage and retrieval", 2010). Internally, each word is encoded as a single character.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa

SPANS_SCHEMA = "id_key long, text_key long, start long, end long"

# Sentinel for words that are not in the reference.
_UNKNOWN_WORD = "\0"

Span = tuple[int, int]


class ReferenceBlock:
    """A block of words indexed by a suffix array."""

    def __init__(self, text: bytes):
        words = text.split()
        self._symbols = {
            word: chr(code) for code, word in enumerate(dict.fromkeys(words), 1)
        }
        self._text = self.encode(words)
        self._suffixes = sorted(range(len(words)), key=self._suffix)

    def encode(self, words: list[bytes]) -> str:
        """Encode each word as one character using this reference's symbol table."""
        return "".join([self._symbols.get(word, _UNKNOWN_WORD) for word in words])

    def longest_match(self, target: str) -> int:
        """Return the length of the longest prefix of `target` that occurs in the reference."""
        if target[0] == _UNKNOWN_WORD:
            return 0
        insertion_point = bisect_left(self._suffixes, target, key=self._suffix)
        neighbours = self._suffixes[max(insertion_point - 1, 0) : insertion_point + 1]
        return max(
            len(commonprefix([target, self._suffix(start)])) for start in neighbours
        )

    def factors(self, target: str) -> Iterator[Span]:
        """Yield the factors of the greedy parse, skipping words that are not in the reference."""
        start = 0
        while start < len(target):
            if length := self.longest_match(target[start:]):
                yield start, start + length
            start += length or 1

    def shared_spans(self, text: bytes, min_words: int) -> list[Span]:
        """Return word ranges that cover exactly the windows of `min_words` words shared with the reference.

        Ranges may overlap. A shared window can cross a factor boundary, but the greedy factor starting
        there then extends at least to the window's end, so looking back from each boundary finds it.
        """
        target = self.encode(text.split())
        factors = list(self.factors(target))
        spans = [(start, end) for start, end in factors if end - start >= min_words]
        for (prev_start, prev_end), (next_start, next_end) in pairwise(factors):
            if next_start == prev_end:
                for start in range(
                    max(prev_start, prev_end - min_words) + 1,
                    min(prev_end, next_end - min_words + 1),
                ):
                    if (
                        length := self.longest_match(target[start:next_end])
                    ) >= min_words:
                        spans.append((start, start + length))
        return spans

    def _suffix(self, start: int) -> str:
        return self._text[start:]


def parse_blocks(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans (`SPANS_SCHEMA`) that blocks share with their references.

    Rows with the same `reference_text` should be adjacent so that the cached suffix array is reused.
    """
    get_reference_block = lru_cache(maxsize=1)(ReferenceBlock)
    for batch in batches:
        pairs = zip(batch["text"].to_pylist(), batch["reference_text"].to_pylist())
        spans_per_row = [
            get_reference_block(reference).shared_spans(text, min_words)
            for text, reference in pairs
        ]
        blocks = batch.select(["id_key", "text_key", "start"]).take(
            np.repeat(range(len(batch)), list(map(len, spans_per_row)))
        )
        spans = np.array(
            [span for spans in spans_per_row for span in spans], np.int64
        ).reshape(-1, 2)
        starts, ends = spans.T + blocks["start"].to_numpy()
        yield pa.record_batch(
            [*blocks.columns[:2], starts, ends], ["id_key", "text_key", "start", "end"]
        )
