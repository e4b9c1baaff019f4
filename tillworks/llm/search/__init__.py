"""Ranked lexical search over a sharded inverted index, using MaxScore with term-pair upper bounds."""
