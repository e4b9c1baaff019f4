"""Toxicity scoring with a weighted lexicon.

Text is normalised so that homoglyphs, accents and digits cannot obfuscate a word. One Aho-Corasick automaton
then matches all terms and exception phrases in a single pass. The weights of the terms matched outside
exception phrases are summed, normalised by text length and converted to a probability.
"""

import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.common.batches import prefer_small_batches
from tillworks.llm.common.fitting import fit_logistic, labelled_sample, sigmoid_column
from tillworks.llm.common.rows import stored
from tillworks.llm.common.texts import sanitize_utf8

# Common insults in English, German, French and Spanish, used as the default seeds for training.
SEED_TERMS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "clown*",
    "cretin*",
    "disgusting",
    "dumb",
    "dumbass*",
    "dumber",
    "dumbest",
    "fuck*",
    "idiot*",
    "imbecil*",
    "jerk",
    "kill yourself",
    "loser*",
    "moron*",
    "pathetic",
    "scum*",
    "shit",
    "shithead*",
    "shits",
    "shitty",
    "shut up",
    "stupid*",
    "trash",
    "worthless",
    "abschaum",
    "arschloch",
    "dummkopf",
    "trottel",
    "versager",
    "abruti*",
    "connard*",
    "salaud*",
    "cabrón",
    "estúpid*",
    "gilipollas",
    "pendej*",
)
# Allowlist of harmless phrases that contain a seed term.
EXCEPTIONS = (
    "circus clown*",
    "clown fish",
    "clownfish*",
    "dumb terminal*",
    "dumb waiter*",
    "idiot proof",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can*",
    "trash collection",
    "winners and losers",
)

# Maps each Latin letter to the Cyrillic and Greek letters and the digits that resemble it.
HOMOGLYPHS = {
    "a": "аАαΑ4",
    "b": "вВΒ8",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ3",
    "g": "9",
    "h": "һнНΗ",
    "i": "іІιΙı1",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ0",
    "p": "рРρΡ",
    "s": "ѕЅ5",
    "t": "тТτΤ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Symbols that can replace a letter when followed by a word character. They may still be plain punctuation.
SYMBOL_SUBSTITUTIONS = {"@": "a", "$": "s", "!": "i"}

# Above the first bound Unicode has only ideographs; above the second, tags and private-use code points.
_FOLDED_CODE_POINTS = 0x20000
_IDEOGRAPHS_END = 0x40000
_INVISIBLE, _SPACE = 0, ord(" ")
_STEM_LENGTHS = range(4, 10)
_MIN_TOXIC_OCCURRENCES = 3
# Fallback weight per seed term occurrence and baseline log odds, used when the labels are insufficient for a fit.
_SEED_WEIGHT, _SEED_BIAS = 4.0, -4.0


@dataclass(frozen=True)
class Lexicon:
    """Term weights in log odds, plus the exception phrases within which matches are ignored.

    Terms and phrases match whole words; a trailing `*` matches any suffix. The weights of the matched
    terms are summed and divided by `1 + words / pivot_words`, which dampens a single match in a long
    text without inflating the score of a short one. `bias` is added to the result.
    """

    weights: Mapping[str, float]
    bias: float
    exceptions: Sequence[str] = EXCEPTIONS
    pivot_words: int = 128


def with_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a toxicity `score` column with values from 0 to 1.

    Each row is scored independently on its full, untruncated text, so ids and duplicate rows have no effect.
    Null text is treated as empty, and an empty input returns no rows.
    """
    prefer_small_batches(docs.sparkSession)
    return docs.withColumn("score", toxicity_score(lexicon))


def toxicity_score(lexicon: Lexicon) -> Column:
    """Return the probability that the `text` column is toxic."""
    frequencies = _term_frequencies(
        list(lexicon.weights), lexicon.exceptions, lexicon.pivot_words
    )
    weights = F.lit([float(weight) for weight in lexicon.weights.values()]).cast(
        "array<double>"
    )
    return sigmoid_column(
        F.aggregate(
            frequencies,
            F.lit(float(lexicon.bias)),
            lambda acc, x: acc + weights[x.term] * x.rate,
        )
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seeds: Sequence[str] = SEED_TERMS,
    exceptions: Sequence[str] = EXCEPTIONS,
    max_training_rows: int = 30_000,
    max_learned_terms: int = 300,
) -> Lexicon:
    """Learn terms and weights from at most `max_training_rows` rows of `labels` (`doc_id`, `label`).

    Spark counts the words and stems in the sample, and the `max_learned_terms` most associated with toxic
    documents are added to the seeds, which bounds the model size. A non-negative lasso then fits the weights
    and drops redundant terms. A second fit adds a weight shared by the seeds and the selected terms, so that
    a term contributes even if it is rare or absent in the sample. If the sample lacks either toxic or clean
    examples, return the seeds (or `SEED_TERMS` if there are none) with a default weight.
    """
    prefer_small_batches(docs.sparkSession)
    sample = stored(labelled_sample(docs, labels, max_training_rows))
    row_count, toxic_count = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if toxic_count in (0, row_count):
        return Lexicon(
            dict.fromkeys(seeds or SEED_TERMS, _SEED_WEIGHT), _SEED_BIAS, exceptions
        )

    terms = _drop_overlapping_terms(
        seeds,
        _rank_toxic_terms(sample, toxic_count / row_count, 10 * max_learned_terms),
    )
    terms = terms[: len(seeds) + max_learned_terms]
    training_df = sample.select(
        _term_frequencies(terms, exceptions, Lexicon.pivot_words).alias("rates"),
        "label",
    )
    table = training_df.toArrow()
    frequencies = table["rates"].combine_chunks()
    features = np.zeros((row_count, len(terms) + 1), np.float32)
    features[
        frequencies.value_parent_indices(), frequencies.flatten().field("term")
    ] = frequencies.flatten().field("rate")

    def fit_with_shared_weight(shared_mask: np.ndarray) -> tuple[float, np.ndarray]:
        features[:, -1] = features[:, :-1] @ shared_mask
        bias, weights = fit_logistic(
            features,
            table["label"].to_numpy(),
            lasso=0.3,
            ridge=0.02,
            non_negative=True,
        )
        return bias, weights[:-1] + weights[-1] * shared_mask

    is_seed = np.arange(len(terms)) < len(seeds)
    bias, weights = fit_with_shared_weight(
        is_seed | (fit_with_shared_weight(is_seed)[1] > 0)
    )
    nonzero_weights = {
        term: weight for term, weight in zip(terms, weights.round(4).tolist()) if weight
    }
    return Lexicon(nonzero_weights, round(bias, 4), exceptions)


class NormalizedText(NamedTuple):
    """Normalised text, padded with a space at each end, and the source offset of each character."""

    text: str
    places: np.ndarray


class TextNormalizer:
    """Normalises text to lower-case words separated by single spaces, mapping homoglyphs to a canonical letter."""

    def __init__(self) -> None:
        canonical = {
            glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
        }

        def normalize_character(character: str) -> int:
            if unicodedata.category(character) in ("Cf", "Mn"):
                return _INVISIBLE
            unaccented = (
                part
                for part in unicodedata.normalize("NFKD", character)
                if not unicodedata.combining(part)
            )
            base_char = (
                unicodedata.normalize("NFC", "".join(unaccented)) or character
            )[0]
            letter = (
                canonical.get(character)
                or canonical.get(base_char)
                or base_char.lower()[0]
            )
            # "1" can replace either "i" or "l", so both letters normalise to "i".
            return ord(letter.replace("l", "i")) if letter.isalnum() else _SPACE

        self._table = np.array(
            [normalize_character(chr(code)) for code in range(_FOLDED_CODE_POINTS)],
            np.uint32,
        )
        self._signs = np.array(
            [ord(SYMBOL_SUBSTITUTIONS.get(chr(code), "\0")) for code in range(128)],
            np.uint8,
        )

    def __call__(self, text: str) -> str:
        """Return the text of the first variant from `readings`."""
        return self.readings(text)[0].text

    def readings(self, text: str) -> list[NormalizedText]:
        """Return the normalised variants of the text.

        The first replaces all substitutable symbols with letters. If there are any such symbols, a second
        variant replaces only those inside words, and a third replaces none.
        """
        codes = np.frombuffer(
            f" {unicodedata.normalize('NFC', text)} ".encode("utf-32-le"), np.uint32
        )
        letters = self._table.take(codes, mode="clip")
        unmapped = np.flatnonzero(codes >= _FOLDED_CODE_POINTS)
        letters[unmapped] = np.where(
            codes[unmapped] < _IDEOGRAPHS_END, codes[unmapped], _INVISIBLE
        )
        symbols = self._signs.take(codes, mode="clip").nonzero()[0]
        symbols = symbols[letters[symbols + 1] > _SPACE]

        def build_variant(symbol_offsets: np.ndarray) -> NormalizedText:
            substituted = letters.copy()
            substituted[symbol_offsets] = self._signs[codes[symbol_offsets]]
            offsets = np.flatnonzero(substituted != _INVISIBLE)
            in_word = substituted[offsets] != _SPACE
            offsets = offsets[np.append(True, in_word[1:] | in_word[:-1])]
            return NormalizedText(
                substituted[offsets].tobytes().decode("utf-32-le"), offsets
            )

        return list(
            map(
                build_variant,
                (
                    [symbols, symbols[letters[symbols - 1] != _SPACE], symbols[:0]]
                    if len(symbols)
                    else [symbols]
                ),
            )
        )

    def pattern(self, term: str) -> str:
        """Return the search pattern that matches a term or phrase in normalised text."""
        return self(term).rstrip() if term.endswith("*") else self(term)


def _term_frequencies(
    terms: Sequence[str], exceptions: Sequence[str], pivot_words: int
) -> Column:
    """Return the index and length-normalised count of each term found in the `text` column."""
    normalizer = TextNormalizer()
    term_ids_by_pattern: dict[str, list[int]] = {}
    for term_id, term in enumerate(terms):
        term_ids_by_pattern.setdefault(normalizer.pattern(term), []).append(term_id)
    # An empty list of term ids marks the pattern as an exception phrase.
    term_ids_by_pattern |= {normalizer.pattern(phrase): [] for phrase in exceptions}

    @F.arrow_udf("array<struct<term: int, rate: double>>")
    def compute_frequencies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for pattern, term_ids in term_ids_by_pattern.items():
            if pattern.strip():
                automaton.add_word(pattern, (len(pattern), term_ids))
        automaton.make_automaton()
        for texts in batches:
            rows = []
            for value in texts:
                variants = normalizer.readings(value.as_py())
                length_norm = 1 + (variants[0].text.count(" ") - 1) / pivot_words
                rows.append(
                    [
                        (term_id, count / length_norm)
                        for term_id, count in _count_terms(automaton, variants).items()
                    ]
                )
            yield pa.array(
                rows,
                pa.list_(pa.struct([("term", pa.int32()), ("rate", pa.float64())])),
            )

    return compute_frequencies(sanitize_utf8())


def _count_terms(
    automaton: ahocorasick.Automaton, variants: list[NormalizedText]
) -> Counter:
    """Count each term once per source offset at which any variant matches it outside an exception phrase."""
    occurrences = set()
    for normalized, offsets in variants if len(automaton) else ():
        # Patterns begin with a space, so the word itself starts one character later.
        matches = [
            (end - length + 2, end, term_ids)
            for end, (length, term_ids) in automaton.iter(normalized)
        ]
        excluded = {
            pos
            for start, end, term_ids in matches
            if not term_ids
            for pos in range(start, end + 1)
        }
        occurrences.update(
            (offsets[start], term_id)
            for start, _, term_ids in matches
            if start not in excluded
            for term_id in term_ids
        )
    return Counter(term_id for _, term_id in sorted(occurrences))


def _rank_toxic_terms(
    sample: DataFrame, toxic_fraction: float, limit: int
) -> list[str]:
    """Return the words and stems most associated with toxic documents, strongest first.

    A word counts once per document, normalised by length as in scoring. Terms are ranked by their weighted
    count in toxic documents times the log odds of occurring in toxic rather than clean documents.
    """
    normalizer = TextNormalizer()

    @F.arrow_udf("string")
    def normalize_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [normalizer(value.as_py()).strip() for value in texts], pa.string()
        )

    totals = [F.sum(name).alias(name) for name in ("uses", "toxic", "clean")]
    doc_weight = 1 / (1 + F.size("words") / Lexicon.pivot_words)
    stems = [
        F.expr(f"if(length(word) >= {size}, left(word, {size}) || '*', NULL)")
        for size in _STEM_LENGTHS
    ]
    odds = (F.col("toxic") + toxic_fraction) / (F.col("clean") + 1 - toxic_fraction)
    ranked_terms = (
        sample.select(
            "label", F.split(normalize_texts(sanitize_utf8()), " ").alias("words")
        )
        .select("label", "words", doc_weight.alias("mass"))
        .select("label", "mass", F.explode(F.array_distinct("words")).alias("word"))
        .selectExpr(
            "word",
            "label AS uses",
            "mass * label AS toxic",
            "mass * (1 - label) AS clean",
        )
        .groupBy("word")
        .agg(*totals)
        .withColumn("term", F.explode(F.array_compact(F.array("word", *stems))))
        .where(F.length("term").between(1, 64))
        .groupBy("term")
        .agg(*totals)
        .where((F.col("uses") >= _MIN_TOXIC_OCCURRENCES) & (odds > 1))
        .orderBy(
            F.round(F.col("toxic") * F.log(odds), 6).desc(),
            F.length("term").desc(),
            "term",
        )
    )
    return [row.term for row in ranked_terms.take(limit)]


def _drop_overlapping_terms(
    seeds: Sequence[str], ranked_terms: Sequence[str]
) -> list[str]:
    """Return the seeds plus each ranked term that cannot match the same word as an already selected term."""
    normalizer, terms = TextNormalizer(), list(seeds)
    patterns = [normalizer.pattern(term) for term in seeds]
    for term in ranked_terms:
        pattern = normalizer.pattern(term)
        if not any(
            pattern.startswith(existing) or existing.startswith(pattern)
            for existing in patterns
        ):
            terms.append(term)
            patterns.append(pattern)
    return terms
