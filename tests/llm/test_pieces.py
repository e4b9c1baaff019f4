"""Tests for the SentencePiece codec: round trips and parity with the sentencepiece library."""

import random
import struct
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support.tables import make_df
from tillworks.llm.common.tokenizers import DEFAULT_SENTENCEPIECE_FILE, read_tokenizer
from tillworks.llm.pieces.codec import PieceCodec, with_token_ids
from tillworks.llm.pieces.vocabulary import BYTE, NORMAL, UNIGRAM, UNKNOWN, Vocabulary


@pytest.fixture(scope="module")
def codec():
    return PieceCodec()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_proto=read_tokenizer(None, DEFAULT_SENTENCEPIECE_FILE)
    )


def encode(spark, codec, texts):
    rows = (
        with_token_ids(documents(spark, enumerate(texts)), codec)
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.round_trip for row in rows)
    return [row.token_ids for row in rows]


def make_unigram_model(scores, trims=False):
    """Build a serialized unigram model with a synthetic vocabulary."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        ("<unk>", 0, UNKNOWN),
        *((f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)),
    ]
    pieces += [(piece, score, NORMAL) for piece, score in scores.items()]
    entries = (
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in pieces
    )
    byte_fallback_spec = encode_field(2, bytes([0x18, UNIGRAM, 0x98, 0x02, 1]))
    return (
        b"".join(entries)
        + byte_fallback_spec
        + encode_field(3, encode_field(1, b"identity") + bytes([0x20, trims]))
    )


def test_token_ids_match_library_for_concatenated_pieces_and_repeated_spaces(
    spark, codec, library
):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(259, library.vocab_size())
    ]
    texts = ["".join(rng.choices(pieces, k=12)) for _ in range(1500)]
    texts += [
        "".join(
            rng.choices(["a", "e", "n", "-", "=", " ", "  ", "\r", "\n", "𝔘"], k=60)
        )
        for _ in range(300)
    ]
    texts += [
        f"{char * length}x{char * length}" for length in range(40) for char in " -a"
    ]
    assert encode(spark, codec, texts) == library.encode(texts)


def test_unigram_model_selects_most_probable_segmentation(spark, tmp_path):
    rng = random.Random(1)
    pieces = {"▁", "a", "b", "c"} | {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=n % 3 + 2))
        for n in range(60)
    }
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        make_unigram_model(
            {piece: -rng.randint(64, 640) / 64 for piece in sorted(pieces)}
        )
    )
    texts = ["".join(rng.choices("aaabbc é", k=40)) for _ in range(200)]
    assert encode(spark, PieceCodec(str(model_path)), texts) == SentencePieceProcessor(
        str(model_path)
    ).encode(texts)


def test_rejects_lossy_model():
    with pytest.raises(ValueError, match="trim"):
        Vocabulary.parse(make_unigram_model({"a": -1}, trims=True))


def test_edge_case_rows_round_trip(spark, codec):
    rows = with_token_ids(make_edge_case_documents(spark), codec).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(row.round_trip for row in rows)
    assert all((row.token_ids == []) == (not row.text) for row in rows)
    assert encode(spark, codec, []) == []
    assert encode(spark, codec, [None]) == [[]]


def test_encode_and_decode_column_functions_round_trip(spark, codec):
    rows = (
        make_edge_case_documents(spark)
        .select("text", codec.decode(codec.encode(F.col("text"))))
        .collect()
    )
    assert all(decoded == (text or "") for text, decoded in rows)


def test_codec_unpickles_without_tillworks_installed(codec):
    worker_script = "import pickle, sys; sys.modules['tillworks'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=cloudpickle.dumps(codec),
        check=True,
    )


def test_invalid_token_ids_decode_to_placeholders(spark, codec, library):
    id_sequences = [
        None,
        [],
        [1, *library.encode("hi"), 2],
        [None],
        [99_999],
        [library.piece_to_id("<0xFF>")],
    ]
    decoded_df = make_df(
        spark, "ids array<int>", [(ids,) for ids in id_sequences]
    ).select(codec.decode(F.col("ids")))
    assert [row[0] for row in decoded_df.collect()] == ["", "", "hi", "⁇ ", "⁇ ", "�"]
