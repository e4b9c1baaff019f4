"""Key construction and strict string parsing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnLike, as_column

KEY_SEPARATOR = ":"

# Accepted formats for numbers, prices, dates and timestamps.
INTEGER_PATTERN = "-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
PRICE_PATTERN = r"[0-9]{1,8}(\.[0-9]{1,2})?"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = DATE_PATTERN + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"

# Maximum number of characters before the @ in an email address.
MAX_LOCAL_PART_LENGTH = 64
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
_UNACCENTED = "aaaaaeeeeiiiiooooouuuucn"


def is_full_match(text: ColumnLike, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Unlike `$`, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_date(text: ColumnLike) -> Column:
    """Parse a date in strict YYYY-MM-DD format, or return null if it is malformed or does not exist."""
    return F.when(is_full_match(text, DATE_PATTERN), as_column(text).try_cast("date"))


def parse_price(text: ColumnLike) -> Column:
    """Parse an unsigned price that fits decimal(10,2) without rounding, otherwise return null."""
    return F.when(
        is_full_match(text, PRICE_PATTERN), as_column(text).try_cast("decimal(10,2)")
    )


def key_text(parts: Sequence[ColumnLike], null_as: str = "") -> Column:
    """Concatenate the parts into a colon-separated string, replacing nulls with `null_as`."""
    string_parts = [
        F.coalesce(as_column(part).cast("string"), F.lit(null_as)) for part in parts
    ]
    return F.concat_ws(KEY_SEPARATOR, *string_parts)


def cache_key(prefix: str, *parts: ColumnLike) -> Column:
    """Build a cache key such as 'price:STORE:CODE'."""
    return key_text([F.lit(prefix), *parts])


def is_cache_key(key: ColumnLike, prefix: str, num_parts: int) -> Column:
    """Check whether the key consists of `prefix` followed by exactly `num_parts` parts."""
    key = as_column(key)
    return key.startswith(prefix + KEY_SEPARATOR) & (
        F.size(F.split(key, KEY_SEPARATOR)) == num_parts + 1
    )


def cache_key_part(key: ColumnLike, position: int) -> Column:
    """Extract one part of a cache key. Position 1 is the first part after the prefix."""
    return F.split_part(key, F.lit(KEY_SEPARATOR), F.lit(position + 1))


def email_address(
    names: Sequence[ColumnLike], ids: Sequence[ColumnLike], domain: str
) -> Column:
    """Build an email address whose local part is the names followed by the IDs, joined by dots.

    Parts are normalized to lowercase ASCII letters, digits and hyphens, and empty parts are dropped. If the
    local part would exceed `MAX_LOCAL_PART_LENGTH`, only the IDs are used.
    """

    def build_local_part(parts: Sequence[ColumnLike]) -> Column:
        unaccented = (
            F.translate(F.lower(as_column(part).cast("string")), _ACCENTED, _UNACCENTED)
            for part in parts
        )
        return F.concat_ws(
            ".",
            *(
                F.nullif(F.regexp_replace(text, "[^a-z0-9-]", ""), F.lit(""))
                for text in unaccented
            ),
        )

    local_part = build_local_part([*names, *ids])
    return F.concat(
        F.when(F.length(local_part) <= MAX_LOCAL_PART_LENGTH, local_part).otherwise(
            build_local_part(ids)
        ),
        F.lit(f"@{domain}"),
    )
