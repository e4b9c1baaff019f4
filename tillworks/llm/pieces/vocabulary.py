"""Parser for SentencePiece model files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BYTE_PAIR = 1, 2

SPACE_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ "


@dataclass(frozen=True)
class Vocabulary:
    """Model settings and pieces indexed by id, with space markers replaced by spaces."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    merges_pairs: bool
    prefix: str

    @classmethod
    def parse(cls, model_bytes: bytes) -> "Vocabulary":
        """Parse a serialized unigram or BPE model.

        Raises:
            ValueError: if the model is unsupported or lossy (it normalizes or trims text, or lacks byte fallback).
        """
        fields = list(_fields(model_bytes))
        entries = [
            dict(_fields(value)) for field_number, value in fields if field_number == 1
        ]
        trainer, normalizer = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        model_type = trainer.get(3, UNIGRAM)
        charsmap = normalizer.get(2)
        trims_whitespace = normalizer.get(4, True)
        vocabulary = cls(
            pieces=[entry[1].decode().replace(SPACE_MARKER, " ") for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(3, NORMAL) for entry in entries],
            merges_pairs=model_type == BYTE_PAIR,
            prefix=" " if normalizer.get(3, True) else "",
        )
        if charsmap or trims_whitespace or vocabulary.kinds.count(BYTE) != 256:
            raise ValueError(
                "The model must have byte fallback, and must neither normalize nor trim text."
            )
        if model_type not in (UNIGRAM, BYTE_PAIR) or USER_DEFINED in vocabulary.kinds:
            raise ValueError(
                "The model must be of the unigram or byte-pair type, without user-defined pieces."
            )
        if any(" " in piece.lstrip(" ") for piece in vocabulary.normal()):
            raise ValueError("The model has pieces that span words.")
        return vocabulary

    def normal(self) -> dict[str, int]:
        """Return a piece-to-id mapping of the NORMAL pieces, which are matched against input text."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == NORMAL
        }

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each id."""
        special_surfaces = {UNKNOWN: UNKNOWN_SURFACE, CONTROL: ""}
        return [
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else special_surfaces.get(kind, piece).encode()
            )
            for piece, kind in zip(self.pieces, self.kinds)
        ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[pos : pos + size]
            pos += size
