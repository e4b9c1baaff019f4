"""Locate and load pretrained tokenizer files. Each is read once and shipped to executors with the tasks."""

import base64
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken

DEFAULT_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
DEFAULT_SENTENCEPIECE_FILE = "piece_bpe_32k.model"

# The pre-tokenization pattern that this family of BPE vocabularies applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The regex engine keeps a backtracking entry per character of a whitespace run, so long runs overflow its stack.
_LONG_WHITESPACE_PATTERN = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{10000,}")
_SAFE_CHARS = 100_000


def read_tokenizer(path: str | None, default_name: str) -> bytes:
    """Read the tokenizer file at `path`, defaulting to `default_name` in the TOKENIZER_DIR directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR.")
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()


class BytePairTokenizer:
    """A byte-level BPE tokenizer built from a rank file. Special token strings are encoded as ordinary text."""

    def __init__(self, rank_file: bytes):
        self._rank_file = rank_file
        ranks = _read_ranks(rank_file)
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._byte_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._byte_lengths[list(ranks.values())] = list(map(len, ranks))

    def encode(self, text: str) -> list[int]:
        """Encode the full text as token ids."""
        tokens, position = [], 0
        for match in (
            _LONG_WHITESPACE_PATTERN.finditer(text) if len(text) > _SAFE_CHARS else ()
        ):
            # As in `SPLIT_PATTERN`, the last whitespace character is grouped with the text that follows.
            end = match.end() - (match.end() < len(text))
            tokens += self._encoding.encode_ordinary(text[position : match.start()])
            tokens += self._unsplit.encode_ordinary(text[match.start() : end])
            position = end
        return tokens + self._encoding.encode_ordinary(text[position:])

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets in code points. A token with part of a character spans all of it."""
        lengths = self._byte_lengths[self.encode(text)]
        ends = lengths.cumsum()
        if text.isascii():
            return ends - lengths, ends
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return cumulative_chars[ends - lengths] - 1, cumulative_chars[ends - 1]

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        ranks = _read_ranks(self._rank_file)
        return tiktoken.Encoding(
            "whole", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )


def _read_ranks(rank_file: bytes) -> dict[bytes, int]:
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
