"""Tests for the quality and toxicity classifiers. All insults and labels are synthetic."""

import math
import random
import re
import unicodedata
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support.plans import get_final_plan
from tests.support.tables import make_df
from tillworks.llm.common.fitting import fit_logistic, labelled_sample, sigmoid
from tillworks.llm.quality.classifier import fit_quality, with_quality
from tillworks.llm.quality.rules import fit_rules, holds
from tillworks.llm.toxicity import SEED_TERMS, Lexicon, fit_lexicon, with_toxicity

LABELS_SCHEMA = "doc_id long, label int"


def toxicity(spark, lexicon, texts):
    return [
        row.score
        for row in with_toxicity(documents(spark, enumerate(texts)), lexicon)
        .orderBy("doc_id")
        .collect()
    ]


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, with_quality), (fit_lexicon, with_toxicity)]
)
@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(4, 1)],
        [(1, 0), (2, 0), (8, 1), (8, 1), (9, 1), (4, None), (None, 1), (6, 7)],
    ],
)
def test_edge_case_rows_get_valid_scores_for_any_labels(spark, fit, score, labels):
    model = fit(make_edge_case_documents(spark), make_df(spark, LABELS_SCHEMA, labels))
    rows = score(make_edge_case_documents(spark), model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if not row.text}) == 1
    assert score(documents(spark, []), model).isEmpty()


def test_training_sample_respects_max_rows(spark):
    docs = documents(spark, [(n, generate_text(5, seed=n)) for n in range(500)])
    assert (
        labelled_sample(
            docs,
            make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(500)]),
            max_rows=40,
        ).count()
        == 40
    )


def test_lasso_recovers_weights_and_zeroes_irrelevant_features():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 6))
    labels = rng.random(20_000) < sigmoid(0.5 + 2 * features[:, 0] - features[:, 1])
    intercept, weights = fit_logistic(features, labels, lasso=150)
    assert [intercept, *weights[:2]] == pytest.approx([0.5, 2, -1], abs=0.2)
    assert not weights[2:].any()
    assert fit_logistic(features, labels, lasso=150, non_negative=True)[1][1] == 0


def test_rules_learn_conjunction_and_compile_to_equivalent_spark_expression(spark):
    rng = np.random.default_rng(0)
    train, holdout = ({name: rng.random(1500) for name in "abcd"} for _ in range(2))
    model = fit_rules(train, ((train["a"] > 0.4) & (train["b"] <= 0.7)).astype(int))
    assert len(model.weights) < 25

    holdout_df = make_df(
        spark, "a double, b double, c double, d double", list(zip(*holdout.values()))
    )
    scored_df = holdout_df.repartition(1).select(model.score(F.struct(*"abcd")))
    scores = np.array([row[0] for row in scored_df.collect()])
    logits = model.intercept + sum(
        weight * holds(rule, holdout) for rule, weight in model.weights.items()
    )
    assert scores == pytest.approx(sigmoid(logits))
    assert (
        np.mean((scores > 0.5) == ((holdout["a"] > 0.4) & (holdout["b"] <= 0.7))) > 0.98
    )
    assert "Python" not in get_final_plan(scored_df)


def test_text_statistics_match_python_reference(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("aab É7.,'-#😀  \n\t", k=rng.randint(0, 60)))
        for _ in range(150)
    ]

    def compute_expected_statistics(text):
        words = text.split()
        lines = [line for line in text.split("\n") if line]
        num_chars = max(len(text), 1)
        num_words = max(len(words), 1)
        num_lines = max(len(lines), 1)
        return [
            len(text),
            len(words),
            len(text) / num_words,
            len(words) / num_lines,
            sum(len(word) in (2, 3) for word in words) / num_words,
            len(set(words)) / num_words,
            len(set(lines)) / num_lines,
            len("\n".join(set(lines))) / num_chars,
            sum(unicodedata.category(character) == "Lu" for character in text)
            / num_chars,
            sum(map(str.isdigit, text)) / num_chars,
            sum(
                not (character.isalnum() or character.isspace() or character in ".,'-")
                for character in text
            )
            / num_chars,
            text.count(".") / num_words,
        ]

    docs = documents(spark, enumerate(texts))
    for row in with_quality(
        docs, fit_quality(docs, make_df(spark, LABELS_SCHEMA, []))
    ).collect():
        assert list(row.statistics) == pytest.approx(
            compute_expected_statistics(row.text)
        )


def test_toxicity_scores_match_regex_reference(spark):
    rng = random.Random(6)
    words = [
        "bad",
        "b4d",
        "BÁD",
        "badge",
        "apple",
        "apples",
        "so",
        "rude",
        "ruder",
        "crude",
    ]
    fragments = [word + separator for word in words for separator in (" ", ", ", "\n")]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(150)]

    def compute_expected_score(text):
        normalized = " ".join(
            re.findall(r"\w+", text.lower().replace("4", "a").replace("á", "a"))
        )
        weights = {r"\bbad\b(?! apple)": 1.5, r"\brude": 2.0, r"\bso bad\b": 0.5}
        total = sum(
            weight * len(re.findall(pattern, normalized))
            for pattern, weight in weights.items()
        )
        return 1 / (1 + math.exp(2 - total / (1 + len(normalized.split()) / 10)))

    lexicon = Lexicon(
        {"bad": 1.5, "rude*": 2.0, "so bad": 0.5},
        bias=-2,
        exceptions=["bad apple*"],
        pivot_words=10,
    )
    assert toxicity(spark, lexicon, texts) == pytest.approx(
        list(map(compute_expected_score, texts))
    )


def test_detects_terms_with_symbols_and_accents_but_ignores_substrings(spark):
    toxic = [
        "you idiot moron",
        "you @idiot @moron",
        "stop!idiot stop!moron",
        "you ídiot möron",
        "@id!ot $tupid",
    ]
    toxic += ["idi\U000e0041ot jerk"]
    clean = [
        "Shiitake and shitake, Dumbledore and Dumbo",
        "\U00020000trash \U00020000jerk",
    ]
    scores = toxicity(
        spark, Lexicon(dict.fromkeys(SEED_TERMS, 4), bias=-4), toxic + clean
    )
    assert min(scores[: len(toxic)]) > 0.9 > 0.1 > max(scores[len(toxic) :])


def test_detects_obfuscated_terms(spark):
    obfuscated = [
        "idiot",
        "IDIOTS!!",
        "1d10t",
        "іdіоt",
        "ｉｄｉｏｔ",
        "id​iot",
        "𝐢𝐝𝐢𝐨𝐭",
        "id!ot",
        "tr@sh",
        "7r45h$$$",
    ]
    scores = toxicity(
        spark,
        Lexicon({"idiot*": 9, "trash": 9}, bias=-4),
        [*obfuscated, "trashed", "nonidiot", "4 51"],
    )
    assert [score > 0.9 for score in scores] == [True] * len(obfuscated) + [False] * 3


def test_exception_phrase_suppresses_only_matches_within_its_span(spark):
    lexicon = Lexicon(
        {"trash": 6, "scum": 6},
        bias=-3,
        exceptions=["trash can*", "pond scum"],
        pivot_words=4,
    )
    texts = [
        "two trash cans full",
        "green pond  scum here",
        "trash can you trash",
        "pond scum trash now",
    ]
    assert toxicity(spark, lexicon, texts) == pytest.approx(
        [sigmoid(-3), sigmoid(-3), 0.5, 0.5]
    )


def test_term_at_end_of_long_text_is_detected_and_length_normalized(spark):
    lexicon = Lexicon({"moron": 8}, bias=-4)
    short_score, long_score, clean_score = toxicity(
        spark,
        lexicon,
        [
            "you moron",
            generate_text(9000, seed=1) + " moron",
            generate_text(9000, seed=1),
        ],
    )
    assert short_score > 0.9 > 0.1 > long_score > clean_score


def test_learns_new_stem_from_labels(spark):
    suffixes = [generate_text(1, seed=n) for n in range(400)]
    rows = [
        (
            n,
            generate_text(60, seed=n)
            + f" grox{suffixes[n]} grox{suffixes[-n]}" * (n % 5 == 0),
        )
        for n in range(300)
    ]
    lexicon = fit_lexicon(
        documents(spark, rows),
        make_df(spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(300)]),
    )
    toxic_score, clean_score = toxicity(
        spark,
        lexicon,
        [generate_text(60, seed=999) + " gr0xish groxy", generate_text(60, seed=999)],
    )
    assert toxic_score > 0.7 > 0.1 > clean_score
