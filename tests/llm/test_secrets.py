"""Tests for secret detection and redaction. All credentials are fake."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tillworks.llm.secrets.randomness import (
    ENCODINGS,
    randomness_p_value,
    randomness_tests,
)
from tillworks.llm.secrets.scan import SECRET_KINDS, redact_secrets, with_secrets

RANDOM_KEY = "q7Rk2ZpX9vLm4TbW8cJe1NhY"
WORDLIKE_TOKENS = [
    "internationalizationalized",
    "AbstractSingletonProxyFactoryBean",
    "MAXIMUM_NUMBER_OF_RETRIES_ALLOWED",
    "/usr/local/share/applications",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "aZ" * 20,
    "-" * 40,
]
SECRET_PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_pattern_matches(text, use_full_match=False):
    spans = [
        (kind, *match.span(0 if use_full_match else group))
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def collect_secrets(spark, texts):
    rows = with_secrets(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    return [list(map(tuple, row.secrets)) for row in rows]


def generate_random_keys(encoding, length, count):
    rng = random.Random(length)
    alphabet = "".join(ENCODINGS[encoding][1:])
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def collect_p_values(spark, tokens):
    return [
        row[0]
        for row in documents(spark, enumerate(tokens))
        .select(randomness_p_value(F.col("text")))
        .collect()
    ]


def test_known_secret_formats_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "api_key",
        "PASSWD",
        "ſecret",
        "=",
        ": ",
        "'",
        " ",
        "🙂",
        "AKIA",
        "0123456789",
        "abcdef12",
        "ab",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(400)]
    texts += [
        "token=token: abcdefgh",
        "🙂 secret=abcdef " * 3000,
        "a" * 23,
        "a" * 24,
        "AKIA" + "Z" * 15,
        "AKIA" + "Z" * 16,
    ]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in collect_secrets(spark, texts)
    ]
    assert actual == [find_pattern_matches(text) for text in texts]


@pytest.mark.parametrize("encoding", ["hex", "base32", "base62", "base64"])
def test_random_keys_have_approximately_uniform_p_values(spark, encoding):
    p_values = collect_p_values(spark, generate_random_keys(encoding, 40, 1500))
    assert sum(p < 0.01 for p in p_values) / len(p_values) < 0.03
    assert sum(p < 0.5 for p in p_values) / len(p_values) == pytest.approx(0.5, abs=0.1)


@pytest.mark.parametrize(
    "alphabet", [digits + "abcdef", digits + ascii_uppercase + ascii_lowercase]
)
def test_p_values_match_reference_formulas(spark, alphabet):
    rng, k = random.Random(8), len(alphabet)
    tokens = [
        alphabet[9:11] + "a" + "".join(rng.choices(alphabet, k=rng.randint(20, 90)))
        for _ in range(60)
    ]

    def chi_squared_tail(statistic, degrees_of_freedom):
        x = statistic / 2 + 1e-12
        shape = degrees_of_freedom / 2
        return 1 - sum(
            math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
            for n in range(400)
        )

    def uniformity_p_value(token, classify):
        expected = {
            label: size * len(token) / k
            for label, size in Counter(map(classify, alphabet)).items()
        }
        observed = Counter(map(classify, token))
        return chi_squared_tail(
            sum(
                (observed[label] - count) ** 2 / count
                for label, count in expected.items()
            ),
            len(expected) - 1,
        )

    for token, actual in (
        documents(spark, enumerate(tokens))
        .select("text", randomness_tests(F.col("text")))
        .collect()
    ):
        pairs = list(pairwise(alphabet.index(symbol) - (k - 1) / 2 for symbol in token))
        runs_stat = sum(1 if left * right < 0 else -1 for left, right in pairs)
        serial_stat = sum(left * right for left, right in pairs) * 12 / (k * k - 1)
        p_values = [
            math.erfc(abs(stat) / math.sqrt(2 * len(pairs)))
            for stat in (runs_stat, serial_stat)
        ]
        assert [actual.symbols, actual.runs, actual.serial] == pytest.approx(
            [uniformity_p_value(token, str), *p_values], abs=0.001
        )
        # The cube-root (Wilson-Hilferty) approximation is less accurate with one or two degrees of freedom.
        class_p_value = uniformity_p_value(
            token, lambda symbol: (symbol.islower(), symbol.isupper())
        )
        assert actual.classes == pytest.approx(class_p_value, abs=0.055)


def test_randomness_tests_detect_their_target_patterns(spark):
    tokens = {
        "symbols": "0a0a00aa0aa0a00a" * 2,
        "runs": "08192a3b4c5d6e7f" * 2,
        "serial": "0123456789abcdeffedcba9876543210",
    }
    for row in (
        documents(spark, enumerate(tokens.values()))
        .select("doc_id", randomness_tests(F.col("text")))
        .collect()
    ):
        assert row[1].encoding == "hex" and row[1][list(tokens)[row.doc_id]] < 1e-4


def test_detects_unknown_format_key_and_ignores_wordlike_tokens(spark):
    assert collect_secrets(
        spark, [f"é {RANDOM_KEY}.", " ".join(WORDLIKE_TOKENS), f"token={RANDOM_KEY}"]
    ) == [
        [("random", 2, 26)],
        [],
        [("assign", 6, 30)],
    ]


def test_applies_benjamini_hochberg_per_length_bucket(spark):
    tokens = generate_random_keys("base62", 21, 300) + generate_random_keys(
        "base62", 50, 300
    )
    tokens += [
        key.lower().replace("1", "e") + "X"
        for key in generate_random_keys("base62", 49, 600)
    ]
    by_length = defaultdict(list)
    for token, p_value in zip(tokens, collect_p_values(spark, tokens)):
        by_length[len(token)].append(
            (10 ** (math.ceil(50 * math.log10(p_value)) / 50), token)
        )
    expected = set()
    for ranked in map(sorted, by_length.values()):
        num_non_random = max(
            (n for n, (p, _) in enumerate(ranked, 1) if p <= 0.02 * n / len(ranked)),
            default=0,
        )
        expected |= {token for _, token in ranked[num_non_random:]}
    assert {
        token for token, spans in zip(tokens, collect_secrets(spark, tokens)) if spans
    } == expected
    assert 570 < len(expected) < 650


def test_redaction_masks_overlapping_spans_once(spark):
    texts = [
        f"🙂 token={'ab12' * 8}, then {RANDOM_KEY}",
        "nothing here",
        None,
        "AKIA" + "0" * 30 + " end",
    ]
    rows = (
        redact_secrets(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.text for row in rows] == [
        "🙂 token=[SECRET], then [SECRET]",
        "nothing here",
        None,
        "[SECRET] end",
    ]


def test_redacts_all_secrets_in_long_text(spark):
    fillers = ["🙂é\n" * (n % 200) for n in range(5000)]
    text, expected = (
        f" secret: {value} ".join(fillers) for value in ("hunter22", "[SECRET]")
    )
    assert redact_secrets(documents(spark, [(1, text)])).first().text == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = with_secrets(make_edge_case_documents(spark)).collect()
    assert Counter((row.doc_id, *map(tuple, row.secrets)) for row in rows) == Counter(
        (doc_id, *find_pattern_matches(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_secrets(spark, []) == []
