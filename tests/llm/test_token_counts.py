"""Tests for token attribution, checked against offsets from the Hugging Face `tokenizers` library."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support.tables import make_df
from tillworks.llm.common.tokenizers import (
    DEFAULT_BPE_RANKS_FILE,
    BytePairTokenizer,
    read_tokenizer,
)
from tillworks.llm.token_counts import (
    concat_fields,
    sections_matching,
    with_token_counts,
)

SECTIONED_TEXT_SCHEMA = (
    "text string, parts array<struct<name: string, start: int, end: int>>"
)


@pytest.fixture(scope="module")
def token_spans():
    tokenizer = Tokenizer.from_buffer(read_tokenizer(None, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def expected_token_allocation(spans, sections, rule):
    section_counts = [0] * len(sections)
    crossing = 0
    unassigned = 0
    for token_start, token_end in spans:
        overlaps = {
            n: min(token_end, end) - max(token_start, start)
            for n, (_, start, end) in enumerate(sections)
        }
        overlapping = sorted(
            (n for n in overlaps if overlaps[n] > 0), key=lambda n: sections[n][1]
        )
        crossing = crossing + (len(overlapping) > 1)
        unassigned = unassigned + (not overlapping)
        if rule == "proportional":
            for n in overlapping:
                section_counts[n] += overlaps[n] / sum(overlaps[i] for i in overlapping)
        elif overlapping:
            priority_key = {
                "first": lambda n: 0,
                "last": lambda n: sections[n][1],
                "largest": overlaps.get,
            }[rule]
            section_counts[max(overlapping, key=priority_key)] += 1
    return [len(spans), crossing, unassigned, *section_counts]


@pytest.mark.parametrize("rule", ["first", "last", "largest", "proportional"])
def test_random_sections_match_brute_force(spark, token_spans, rule):
    rng, rows = random.Random(0), []
    for seed in range(60):
        starts = [rng.randint(0, 90) for _ in range(rng.randint(0, 8))]
        rows.append(
            (
                f"漢字🙂 {generate_text(9, seed)}<|endoftext|>",
                [("part", start, start + rng.randint(-2, 25)) for start in starts],
            )
        )
    counts_df = with_token_counts(
        make_df(spark, SECTIONED_TEXT_SCHEMA, rows), F.col("text"), F.col("parts"), rule
    )
    for text, parts, (total, crossing, unassigned, sections) in counts_df.collect():
        section_counts = [section.tokens for section in sections]
        assert [total, crossing, unassigned, *section_counts] == pytest.approx(
            expected_token_allocation(token_spans(text), parts, rule)
        )


def test_counts_tokens_per_field_in_concatenated_text(spark):
    df = make_df(
        spark,
        "title string, note string, body string",
        [("Hello world", None, "one two three")],
    )
    tokens = with_token_counts(df, *concat_fields(df.columns)).first().tokens
    assert [(section.name, section.tokens) for section in tokens.sections] == [
        ("title", 2),
        ("note", 0),
        ("body", 3),
    ]
    assert (tokens.total, tokens.unassigned) == (7, 2)


def test_null_sections_leave_tokens_unassigned(spark):
    df = make_df(
        spark,
        SECTIONED_TEXT_SCHEMA,
        [("a b", None), ("a b", [None, ("x", None, 3), ("y", 0, None)])],
    )
    rows = with_token_counts(df, F.col("text"), F.col("parts")).collect()
    assert [row.tokens.unassigned for row in rows] == [2, 2]


def test_handles_edge_case_rows_and_empty_input(spark, token_spans):
    text_col = F.col("text")
    rows = with_token_counts(
        make_edge_case_documents(spark), text_col, sections_matching(text_col)
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        r.tokens.total
        == len(token_spans(r.text))
        == sum(s.tokens for s in r.tokens.sections)
        for r in rows
    )
    assert (
        with_token_counts(
            documents(spark, []), text_col, sections_matching(text_col)
        ).collect()
        == []
    )


def test_splitting_long_whitespace_runs_matches_regex_tokenization(monkeypatch):
    tokenizer = BytePairTokenizer(read_tokenizer(None, DEFAULT_BPE_RANKS_FILE))
    text = (
        "\n" * 30_001
        + "one"
        + " \n\u00a0" * 20_000
        + " two\x1c"
        + "\n" * 30_000
        + "\x1d!"
        + "\n" * 30_001
    )
    chunked_tokens = tokenizer.encode(text)
    monkeypatch.setattr("tillworks.llm.common.tokenizers._SAFE_CHARS", len(text))
    assert chunked_tokens == tokenizer.encode(text)


def test_counts_multi_megabyte_character_runs_without_truncation(spark):
    texts = [f"a{character * 2_000_000}z" for character in " \nb"]
    counts_df = with_token_counts(
        documents(spark, enumerate(texts)), F.col("text"), F.array()
    )
    totals = [row.tokens.total for row in counts_df.orderBy("doc_id").collect()]
    assert totals[0] == 2_000_001 and all(
        1_000_000 <= total <= 1_000_003 for total in totals[1:]
    )
