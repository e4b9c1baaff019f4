"""Exact decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnLike, as_column

_WIDE_DECIMAL = "decimal(38,6)"


def rounded_ratio(
    numerator: ColumnLike, denominator: ColumnLike, places: int = 2
) -> Column:
    """Divide and round half away from zero to `places` (0-5) decimals. Return null for a zero divisor.

    Spark rounds a quotient of wide decimals to 6 places, so double rounding can change the last digit.
    Subtracting the remainder first makes the division exact, keeping one extra digit for rounding.
    """
    if not 0 <= places <= 5:
        raise ValueError(f"places must be from 0 to 5, got {places}")
    scale_factor = 10 ** (places + 1)
    dividend = as_column(numerator).cast(_WIDE_DECIMAL) * scale_factor
    divisor = as_column(denominator).cast(_WIDE_DECIMAL)
    truncated = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    return F.round(truncated / scale_factor, places).cast(f"decimal(38,{places})")


def percent(part: ColumnLike, total: ColumnLike) -> Column:
    """Return `part` as a percentage of `total` to 2 decimal places, or null if `total` is zero."""
    return rounded_ratio(as_column(part).cast(_WIDE_DECIMAL) * 100, total)


def share_percent(part: ColumnLike, total: ColumnLike) -> Column:
    """Return `percent` as decimal(5,2), assuming `part` does not exceed `total`."""
    return percent(part, total).cast("decimal(5,2)")
