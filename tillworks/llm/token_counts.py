"""Count a document's tokens and attribute them to its fields or sections.

Tokenizing each section separately would produce different tokens from those a model sees, and counts that
do not add up. Instead, the document is tokenized once and the tokens' character spans are joined to the
section spans. Both are sorted, so the interval join reduces to two binary searches within the row.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.common.batches import (
    as_lists,
    to_struct_array,
    lengths_to_offsets,
    prefer_small_batches,
)
from tillworks.llm.common.texts import sanitize_utf8, once, regex_matches
from tillworks.llm.common.tokenizers import (
    DEFAULT_BPE_RANKS_FILE,
    BytePairTokenizer,
    read_tokenizer,
)

# How to allocate a token that overlaps multiple sections: to the first, to the last, to the one with the
# largest character overlap (ties go to the first), or to each in proportion to its overlap.
AllocationRule = Literal["first", "last", "largest", "proportional"]

# Matches a line including its trailing newline, which is optional on the last line.
LINE_PATTERN = r"[^\n]*+\n|[^\n]+"

_COUNTS_SCHEMA = (
    "total long, crossing long, unassigned long, "
    "sections array<struct<name: string, start: int, end: int, tokens: double>>"
)


def sections_matching(
    text: Column, pattern: str = LINE_PATTERN, name: str = "line"
) -> Column:
    """Return one section for each match of `pattern`."""
    return F.transform(
        regex_matches(sanitize_utf8(text), pattern),
        lambda m: _section(name, m["start"], m["end"]),
    )


def concat_fields(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate columns and return the text with one section per column. Nulls are treated as empty."""
    values = [sanitize_utf8(name) for name in fields]
    starts = accumulate(
        (F.length(value) + len(separator) for value in values), initial=F.lit(0)
    )
    sections = [
        _section(name, start, start + F.length(value))
        for name, value, start in zip(fields, values, starts)
    ]
    return F.concat_ws(separator, *values), F.array(*sections)


def with_token_counts(
    docs: DataFrame,
    text: Column,
    sections: Column,
    rule: AllocationRule = "largest",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Add a `tokens` struct with the `total` token count and the `sections`, each with its own `tokens` count.

    `sections` is an array of `name`, `start` and exclusive `end`, in code points. Sections may be unsorted,
    leave gaps or overlap. A token that overlaps multiple sections counts as `crossing` and is allocated by
    `rule`; one that overlaps none is `unassigned`. Section and unassigned counts always sum to the total.

    Null text and null arrays are treated as empty. A section that is empty or has a null bound gets no
    tokens. Rows are processed independently, so ids and duplicate rows have no effect. Long texts are
    tokenized in full. Empty input returns no rows.
    """
    if rule not in get_args(AllocationRule):
        raise ValueError(f"rule must be one of {get_args(AllocationRule)}.")
    prefer_small_batches(docs.sparkSession)
    rank_file = read_tokenizer(tokenizer_path, DEFAULT_BPE_RANKS_FILE)

    @F.arrow_udf(_COUNTS_SCHEMA)
    def count_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        tokenizer = BytePairTokenizer(rank_file)
        return (
            _count_batch(tokenizer, texts, batch_sections, rule)
            for texts, batch_sections in batches
        )

    typed_sections = sections.cast("array<struct<name: string, start: int, end: int>>")
    # Spark cannot pass nested lambda expressions directly to a Python UDF, so project them into a column first.
    input_df = docs.withColumn(
        "tokens",
        once(
            F.struct(
                sanitize_utf8(text).alias("text"), typed_sections.alias("sections")
            )
        ),
    )
    return input_df.withColumn("tokens", count_tokens("tokens.text", "tokens.sections"))


def _section(name: str, start: Column, end: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))


def _count_batch(
    tokenizer: BytePairTokenizer,
    texts: pa.Array,
    sections: pa.Array,
    rule: AllocationRule,
) -> pa.Array:
    names, starts, ends = sections.flatten().flatten()
    filled_starts = starts.fill_null(2**31 - 1).to_numpy()
    filled_ends = ends.fill_null(0).to_numpy()
    offsets = lengths_to_offsets(sections.value_lengths().fill_null(0).to_numpy())
    tokens_per_section = np.zeros(len(names))
    totals = np.zeros((3, len(texts)), np.int64)
    for row, text in enumerate(texts):
        row_slice = slice(offsets[row], offsets[row + 1])
        tokens_per_section[row_slice], sections_per_token = _allocate_tokens(
            *tokenizer.spans(text.as_py()),
            filled_starts[row_slice],
            filled_ends[row_slice],
            rule,
        )
        totals[:, row] = (
            len(sections_per_token),
            np.count_nonzero(sections_per_token > 1),
            np.count_nonzero(sections_per_token == 0),
        )
    sections_with_counts = as_lists(
        to_struct_array(name=names, start=starts, end=ends, tokens=tokens_per_section),
        offsets,
    )
    return to_struct_array(
        total=totals[0],
        crossing=totals[1],
        unassigned=totals[2],
        sections=sections_with_counts,
    )


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: AllocationRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count allocated to each section and the number of sections each token overlaps."""
    first_tokens = token_ends.searchsorted(starts, "right")
    counts = np.where(starts < ends, token_starts.searchsorted(ends) - first_tokens, 0)
    section_indices = np.arange(len(starts)).repeat(counts)
    token_indices = np.arange(len(section_indices)) + (
        first_tokens - lengths_to_offsets(counts)[:-1]
    ).repeat(counts)
    sections_per_token = np.bincount(token_indices, minlength=len(token_starts))

    weights = np.ones(len(token_indices))
    crossing_pairs = (sections_per_token[token_indices] > 1).nonzero()[0]
    if len(crossing_pairs):
        tokens = token_indices[crossing_pairs]
        sections = section_indices[crossing_pairs]
        overlaps = np.minimum(token_ends[tokens], ends[sections]) - np.maximum(
            token_starts[tokens], starts[sections]
        )
        if rule == "proportional":
            weights[crossing_pairs] = overlaps / np.bincount(tokens, overlaps)[tokens]
        else:
            sort_key = {
                "first": starts[sections],
                "last": -starts[sections],
                "largest": -overlaps,
            }[rule]
            order = np.lexsort([starts[sections], sort_key, tokens])
            weights[crossing_pairs[order]] = np.diff(tokens[order], prepend=-1) != 0
    return np.bincount(section_indices, weights, len(starts)), sections_per_token
