"""SentencePiece encoding and decoding on Spark.

Each task processes a few megabytes of text at a time, segments each distinct word once, and
reassembles the documents from the encoded words. No shuffle is required.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.llm.common.batches import (
    as_lists,
    byte_chunks,
    flatten_bytes,
    lengths_to_offsets,
    prefer_small_batches,
)
from tillworks.llm.common.texts import sanitize_utf8
from tillworks.llm.common.tokenizers import DEFAULT_SENTENCEPIECE_FILE, read_tokenizer
from tillworks.llm.pieces.viterbi import NO_PIECE, Segmenter
from tillworks.llm.pieces.vocabulary import Vocabulary

_BYTES_PER_BATCH = 2 << 20
_CHARS_PER_BATCH = 1 << 20
# Longer words are rare, so they are split at positions no piece can span and batched with shorter words.
_LONG_WORD_THRESHOLD = 20


class PieceCodec:
    """Lossless codec between text and SentencePiece token ids.

    The ids match the model's own, with one exception that keeps the round trip exact: a literal
    space marker (U+2581) in the input is encoded with byte fallback.
    """

    def __init__(self, model_path: str | None = None):
        vocabulary = Vocabulary.parse(
            read_tokenizer(model_path, DEFAULT_SENTENCEPIECE_FILE)
        )
        self._segmenter = Segmenter(vocabulary)
        self._prefix = vocabulary.prefix
        self._surfaces = pa.array(vocabulary.surfaces())
        self._byte_ids = np.array(
            [vocabulary.pieces.index(f"<0x{byte:02X}>") for byte in range(256)],
            np.int32,
        )

    def encode(self, text: Column) -> Column:
        """Encode the full text as token ids (empty for null or empty text). Control strings are treated as text."""

        @F.arrow_udf("array<int>")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self.encode_array(texts[chunk])
                    for chunk in byte_chunks(texts, _BYTES_PER_BATCH)
                ]
            )

        return encode_pieces(sanitize_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text. A null array decodes to an empty string.

        Control ids are skipped, null and out-of-range ids become the unknown marker, and invalid UTF-8 becomes U+FFFD.
        """

        @F.arrow_udf("binary")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return self.decode_array(id_lists)

        return F.make_valid_utf8(decode_pieces(ids).cast("string"))

    def encode_array(self, texts: pa.Array) -> pa.Array:
        """Encode one Arrow batch of texts. See `encode`."""
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_replace_slice(texts, 0, 0, self._prefix),
        )
        return _encode(prefixed, self._segmenter, self._byte_ids)

    def decode_array(self, id_lists: pa.Array) -> pa.Array:
        """Decode one Arrow batch of id lists to the raw bytes that `decode` converts to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._segmenter.unknown
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = pc.binary_join(as_lists(self._surfaces.take(valid_ids), offsets), b"")
        stripped = pc.binary_replace_slice(texts, 0, len(self._prefix), b"")
        return pc.if_else(pc.starts_with(texts, self._prefix), stripped, texts)


def with_token_ids(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Tokenize `text`, adding `token_ids`, `n_tokens` and `round_trip` (whether the ids decode back to the text).

    Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently,
    so document ids and duplicate rows have no effect, and empty input returns no rows. Long texts are not
    truncated; a word that cannot be pre-split, such as a single repeated letter, takes about a minute
    per million characters.
    """
    prefer_small_batches(docs.sparkSession)
    token_schema = StructType.fromDDL(
        "token_ids array<int>, n_tokens int, round_trip boolean"
    )
    input_df = docs.drop(*token_schema.names).withColumn(
        "text", F.make_valid_utf8("text")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in byte_chunks(batch["text"], _BYTES_PER_BATCH)
        ):
            texts = rows["text"].fill_null("")
            ids = codec.encode_array(texts)
            round_trip = pc.equal(codec.decode_array(ids), texts.cast(pa.binary()))
            yield pa.record_batch(
                [*rows.columns, ids, ids.value_lengths(), round_trip],
                rows.column_names + token_schema.names,
            )

    return input_df.mapInArrow(
        encode_partition, StructType([*input_df.schema, *token_schema])
    )


def _encode(texts: pa.Array, segmenter: Segmenter, byte_ids: np.ndarray) -> pa.Array:
    data, text_offsets = flatten_bytes(texts)
    # A word is any leading spaces plus everything up to the next space.
    is_word_start = np.ones(len(data) + 1, bool)
    is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    is_word_start[text_offsets] = True
    word_offsets = is_word_start.nonzero()[0]
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    word_tokens = _encode_words(words.dictionary, segmenter, byte_ids).take(
        words.indices
    )
    return as_lists(
        word_tokens.values,
        word_tokens.offsets.to_numpy()[word_offsets.searchsorted(text_offsets)],
    )


def _encode_words(
    words: pa.Array, segmenter: Segmenter, byte_ids: np.ndarray
) -> pa.ListArray:
    data, byte_offsets = flatten_bytes(words)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    is_lead_byte = data & 0xC0 != 0x80
    char_offsets = lengths_to_offsets(is_lead_byte)
    pieces = _segment_by_length(code_points, char_offsets[byte_offsets], segmenter)

    token_ids = pieces[char_offsets[1:] - 1]
    token_ids = np.where(
        token_ids == segmenter.unknown,
        byte_ids[data],
        np.where(is_lead_byte, token_ids, NO_PIECE),
    )
    has_token = token_ids != NO_PIECE
    return as_lists(token_ids[has_token], lengths_to_offsets(has_token)[byte_offsets])


def _segment_by_length(
    code_points: np.ndarray, offsets: np.ndarray, segmenter: Segmenter
) -> np.ndarray:
    """Return the id of the piece ending at each code point, batching words of equal length."""
    lengths = np.diff(offsets)
    long_word_pos = (lengths > _LONG_WORD_THRESHOLD).repeat(lengths).nonzero()[0]
    offsets = np.union1d(
        offsets,
        long_word_pos[
            ~segmenter.can_join(
                code_points[long_word_pos - 1], code_points[long_word_pos]
            )
        ],
    )
    lengths = np.diff(offsets)

    pieces = np.empty(len(code_points), np.int32)
    for length in np.unique(lengths):
        starts = offsets[:-1][lengths == length]
        batch_size = max(_CHARS_PER_BATCH // length, 1)
        for batch_start in range(0, len(starts), batch_size):
            positions = starts[
                batch_start : batch_start + batch_size, None
            ] + np.arange(length)
            pieces[positions] = segmenter.segment(code_points[positions])
    return pieces
