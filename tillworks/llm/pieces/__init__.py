"""Encoding and decoding with a SentencePiece vocabulary."""
