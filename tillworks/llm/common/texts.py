"""Column expressions for document text. All are evaluated per row, entirely in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnLike, as_column

_BLOCK_CHARS = 256


def null_to_empty(text: ColumnLike = "text") -> Column:
    """Cast to string and replace null with an empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def sanitize_utf8(text: ColumnLike = "text") -> Column:
    """Apply `null_to_empty` and replace invalid UTF-8 with U+FFFD, so the text can be passed to Python."""
    return F.make_valid_utf8(null_to_empty(text))


def ascii_lower(text: ColumnLike) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def once(value: Column) -> Column:
    """Wrap `value` so that downstream filters and projections read the column instead of recomputing it."""
    return F.explode(F.array(value))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with `combine`, in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc,
            lambda value, index: F.when(index < stride, value).otherwise(
                combine(acc[index - stride], value)
            ),
        )

    def scan(array: Column) -> Column:
        passes = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(passes, array, scan_step)

    return bind_once(values, scan)


def regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of `start`, `end` and the matched `value`.

    Offsets are zero-based, in code points, and `end` is exclusive. The pattern must not match an empty string.
    """

    def with_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = running(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            lambda a, b: a + b,
        )
        return F.zip_with(
            values,
            F.when(F.size(values) > 0, ends).otherwise(F.array()),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), with_offsets)


def split_text_blocks(text: Column) -> Column:
    """Split the text into fixed-size blocks for repeated `substring_from_blocks` lookups."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)


def substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Return the code points in [`start`, `end`). Unlike `substring`, this does not scan the preceding text."""
    block_indices = F.sequence(
        F.floor(start / _BLOCK_CHARS).cast("int"),
        F.floor(end / _BLOCK_CHARS).cast("int"),
    )
    block_text = F.array_join(
        F.transform(block_indices, lambda index: F.get(blocks, index)), ""
    )
    return F.substring(block_text, start % _BLOCK_CHARS + 1, end - start)


def word_windows(words_col: str, width: int) -> Column:
    """Return all n-grams of `width` words, each as a struct with one field per word.

    A text with fewer words yields a single null-padded struct, and a text with no words yields none.
    """
    count = F.greatest(F.size(words_col) - (width - 1), F.lit(1))
    return F.arrays_zip(
        *(F.slice(words_col, i + 1, count).alias(f"word_{i}") for i in range(width))
    )


def window_words(window_col: str, width: int) -> list[Column]:
    """Return the word fields of one `word_windows` element, in order."""
    return [F.col(window_col)[f"word_{i}"] for i in range(width)]
