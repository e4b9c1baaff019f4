"""Split a batch of texts into words on an executor, without allocating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillworks.llm.common.batches import flatten_bytes

WHITESPACE = b" \t\n\v\f\r"

_SPACE = ord(" ")


@dataclass(frozen=True)
class WordBatch:
    """The flattened, dictionary-encoded words of a batch of texts."""

    # The distinct words as bytes, and each word's index into that vocabulary.
    vocabulary: pa.Array
    ids: np.ndarray
    # The start offset of each word in the `flatten_bytes` output for the texts.
    starts: np.ndarray
    # The index of each text's first word, followed by the total word count.
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
) -> WordBatch:
    """Split texts into non-empty words on spaces and the ASCII `separators`. `lower` lowercases ASCII only."""
    data, text_offsets = flatten_bytes(texts)
    uppercase = string.ascii_uppercase.encode() if lower else b""
    translation = bytes.maketrans(
        separators + uppercase, b" " * len(separators) + uppercase.lower()
    )
    normalized = np.frombuffer(data.tobytes().translate(translation) + b" ", np.uint8)

    in_word = normalized != _SPACE
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    is_word_start[text_offsets] = in_word[text_offsets]
    starts = np.flatnonzero(is_word_start)
    word_bytes = normalized[in_word]
    offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)],
    )
    encoded = words.dictionary_encode()
    return WordBatch(
        encoded.dictionary.cast(pa.binary()),
        encoded.indices.to_numpy(),
        starts,
        starts.searchsorted(text_offsets),
    )
