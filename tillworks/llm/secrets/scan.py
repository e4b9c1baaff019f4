"""Detect secrets in text using known patterns and randomness tests.

Every long token that could be an encoded key is run through the tests in `randomness`. Rejecting the null
hypothesis of randomness counts as a discovery and rules the token out. The Benjamini-Hochberg procedure,
applied to the whole corpus, bounds the expected fraction of truly random tokens among those ruled out. It
runs separately for each length class: the tests have far more power on long tokens, whose many strong
discoveries would otherwise loosen the cutoff for short ones. All remaining tokens are reported.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.common.texts import (
    substring_from_blocks,
    bind_once,
    once,
    null_to_empty,
    regex_matches,
    running,
    split_text_blocks,
)
from tillworks.llm.secrets.randomness import randomness_p_value

# Known patterns: a value assigned to a credential keyword, a cloud access key id, and a long hex string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = "[0-9a-f]{24,}"

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "random")

# Below this length, the tests cannot distinguish a key from a word.
CANDIDATE_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"

# p-values are rounded up to log-scale bins, so ranking them only requires a small histogram.
_LEVELS_PER_DECADE = 50
_MIN_P_VALUE = 1e-20

Cutoffs = Mapping[int, int]


def compute_randomness_cutoffs(
    docs: DataFrame, false_discovery_rate: float = 0.02
) -> Cutoffs:
    """Return, per length class, the minimum evidence level at which a token in this corpus is non-random.

    There are two classes per doubling of length, so fewer than 64 in total. Classes with no significant
    tokens are omitted.
    """
    tokens = docs.select(
        F.explode(
            F.regexp_extract_all(null_to_empty(), F.lit(CANDIDATE_PATTERN), 0)
        ).alias("token")
    )
    histogram = tokens.groupBy(
        _length_class(tokens.token).alias("size"), _level(tokens.token).alias("level")
    ).count()
    size_window = Window.partitionBy("size")
    rank_fraction = F.sum("count").over(size_window.orderBy(F.desc("level"))) / F.sum(
        "count"
    ).over(size_window)
    significant = histogram.withColumn(
        "bound", false_discovery_rate * rank_fraction
    ).where(F.pow(10, -F.col("level") / _LEVELS_PER_DECADE) <= F.col("bound"))
    return dict(significant.groupBy("size").agg(F.min("level")).collect())


def with_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.02, whole_assignments: bool = False
) -> DataFrame:
    """Add `secrets`, an array of (`kind`, `start`, `end`) structs sorted by start, then `SECRET_KINDS` order.

    Positions are zero-based code point offsets, and `end` is exclusive. Matches of the same kind are
    leftmost and non-overlapping; different kinds may overlap. An assignment's span covers only its value
    or, with `whole_assignments`, the full match including the keyword. A random token is omitted if a
    known pattern already covers it.

    Null or empty text has no secrets. Duplicate rows each get a result and each count towards the cutoffs.
    Texts of any length are scanned in full twice and never shuffled. Empty input returns no rows.
    """
    cutoffs = compute_randomness_cutoffs(docs, false_discovery_rate)
    return docs.withColumn(
        "secrets", once(secret_spans(null_to_empty(), cutoffs, whole_assignments))
    )


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", false_discovery_rate: float = 0.02
) -> DataFrame:
    """Replace each group of overlapping secrets in `text` with a single `mask`. Null text stays null."""
    text = F.col("text")

    def mask_spans(spans: Column, blocks: Column) -> Column:
        def build_segment(prev_end: Column, span: Column) -> Column:
            masked_segment = F.concat(
                substring_from_blocks(blocks, prev_end, span["start"]), F.lit(mask)
            )
            return F.when(
                span.isNull(), substring_from_blocks(blocks, prev_end, F.length(text))
            ).when(span["start"] >= prev_end, masked_segment)

        return F.array_join(
            F.zip_with(_preceding_max_ends(spans), spans, build_segment), ""
        )

    def redact(spans: Column) -> Column:
        return F.when(F.size(spans) == 0, text).otherwise(
            bind_once(split_text_blocks(text), lambda blocks: mask_spans(spans, blocks))
        )

    detected_spans = secret_spans(
        null_to_empty(), compute_randomness_cutoffs(docs, false_discovery_rate)
    )
    return docs.withColumn("text", once(bind_once(detected_spans, redact)))


def secret_spans(
    text: Column, cutoffs: Cutoffs, whole_assignments: bool = False
) -> Column:
    """Return the secret spans in non-null text using the given cutoffs. See `with_secrets` for the format."""

    def value_length(match: Column) -> Column:
        return F.length(F.regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))

    def trim_to_value(match: Column) -> Column:
        return match.withField("start", match["end"] - value_length(match))

    def is_non_random(token: Column) -> Column:
        cutoffs_by_class = F.lit(
            [cutoffs.get(size) for size in range(max(cutoffs, default=0) + 1)]
        ).cast("array<int>")
        return (
            _level(token) >= F.get(cutoffs_by_class, _length_class(token))
        ).eqNullSafe(True)

    def drop_covered_tokens(spans: Column) -> Column:
        def null_if_covered(span: Column, prev_end: Column) -> Column:
            fields = (span[name].alias(name) for name in ("kind", "start", "end"))
            return F.when(
                (span["kind"] != "random") | (span["end"] > prev_end), F.struct(*fields)
            )

        return F.array_compact(
            F.zip_with(spans, _preceding_max_ends(spans), null_if_covered)
        )

    assignments = F.filter(
        regex_matches(text, ASSIGNMENT_PATTERN),
        lambda match: value_length(match) >= MIN_ASSIGNED_CHARS,
    )
    detected_spans = F.concat(
        _tag_matches(
            (
                assignments
                if whole_assignments
                else F.transform(assignments, trim_to_value)
            ),
            "assign",
        ),
        _tag_matches(regex_matches(text, ACCESS_KEY_PATTERN), "access"),
        _tag_matches(regex_matches(text, HEX_STRING_PATTERN), "hex"),
        _tag_matches(
            F.filter(
                regex_matches(text, CANDIDATE_PATTERN),
                lambda token: ~is_non_random(token["value"]),
            ),
            "random",
        ),
    )
    return bind_once(F.sort_array(detected_spans), drop_covered_tokens)


def _preceding_max_ends(spans: Column) -> Column:
    """Return the maximum `end` preceding each sorted span, plus a final entry for the end of the text."""
    return F.array_prepend(running(spans["end"], F.greatest), 0)


def _tag_matches(matches: Column, kind: str) -> Column:
    tags = [
        F.lit(SECRET_KINDS.index(kind)).alias("precedence"),
        F.lit(kind).alias("kind"),
    ]
    return F.transform(
        matches,
        lambda match: F.struct(
            match["start"].alias("start"), *tags, match["end"].alias("end")
        ),
    )


def _length_class(token: Column) -> Column:
    return F.floor(2 * F.log2(F.length(token))).cast("int")


def _level(token: Column) -> Column:
    """Return the log-scale bin of the token's p-value. Higher levels are stronger evidence against randomness."""
    p_value = F.greatest(
        randomness_p_value(F.replace(token, F.lit("="))), F.lit(_MIN_P_VALUE)
    )
    return F.floor(-_LEVELS_PER_DECADE * F.log10(p_value)).cast("int")
