"""Deterministic random values derived from a seed and each row's key.

`rand()` changes with partitioning and task retries. A hash of the seed, a tag and the key
columns does not, so generated data is reproducible regardless of partitioning.
"""

import math
from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from itertools import accumulate, count

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnLike, as_column
from tillworks.functions.times import add_seconds, seconds_between

_MANTISSA_BITS = 53


class RowRandom:
    """Per-row random value generator keyed on `key_columns`. Different tags give independent values."""

    def __init__(self, seed: int, *key_columns: ColumnLike):
        self._seed = seed
        self._identity = key_columns

    def unit(self, tag: str) -> Column:
        """Return a uniform random double in [0, 1)."""
        bits = F.xxhash64(F.lit(f"{self._seed}:{tag}"), *self._identity)
        return F.shiftrightunsigned(bits, 64 - _MANTISSA_BITS) / float(
            2**_MANTISSA_BITS
        )

    def chance(self, tag: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.unit(tag) < probability

    def integer(self, tag: str, low: int, high: int | Column) -> Column:
        """Return a uniform random integer from `low` to `high`, inclusive."""
        return F.floor(self.unit(tag) * (high - low + 1)) + low

    def decimal(self, tag: str, low: Decimal, high: Decimal) -> Column:
        """Return a uniform random decimal from `low` to `high`, inclusive, with the scale of `low`."""
        scale = -low.as_tuple().exponent
        unscaled = self.integer(tag, int(low.scaleb(scale)), int(high.scaleb(scale)))
        return (unscaled.cast("decimal(10,0)") * Decimal(1).scaleb(-scale)).cast(
            f"decimal(10,{scale})"
        )

    def day(self, tag: str, start: date, end: date) -> Column:
        """Return a uniform random date from `start` to `end`, inclusive."""
        return F.date_add(
            F.lit(start), self.integer(tag, 0, (end - start).days).cast("int")
        )

    def second(self, tag: str, start: Column, end: Column) -> Column:
        """Return a uniform random timestamp from `start` to `end`, inclusive, in one-second steps."""
        return add_seconds(
            start, self.integer(tag, 0, seconds_between(start, end).cast("bigint"))
        )

    def choice(self, tag: str, values: Sequence[str]) -> Column:
        """Return one of `values`, chosen uniformly at random."""
        return F.get(
            F.lit(list(values)), self.integer(tag, 0, len(values) - 1).cast("int")
        )

    def weighted_index(self, tag: str, weights: Sequence[float]) -> Column:
        """Return a zero-based index into `weights`, with probability proportional to its weight."""
        sample = self.unit(tag) * sum(weights)
        return sum(
            ((sample >= boundary).cast("int") for boundary in accumulate(weights[:-1])),
            F.lit(0),
        )

    def unique_integer(
        self, tag: str, position: ColumnLike, low: int, high: int
    ) -> Column:
        """Return a pseudorandom integer from `low` to `high`, distinct for each `position` within a key.

        The stride is coprime with the size of the range, so no value repeats until the range
        is exhausted.
        """
        size = high - low + 1
        stride = next(
            step for step in count(size * 5 // 8 + 1) if math.gcd(step, size) == 1
        )
        return (
            self.integer(tag, 0, size - 1) + as_column(position).cast("bigint") * stride
        ) % size + low

    def distinct_positions(self, tag: str, num_samples: Column, size: Column) -> Column:
        """Sample an array of `min(num_samples, size)` integers from 1 to `size` without replacement.

        Every subset is equally likely, and the cost is `num_samples` draws regardless of `size`
        (Floyd's algorithm; Bentley and Floyd, "A sample of brilliance", 1987).
        """

        def add_sample(samples: Column, upper_bound: Column) -> Column:
            candidate = RowRandom(self._seed, *self._identity, upper_bound).integer(
                tag, 1, upper_bound
            )
            sample = F.when(
                F.array_contains(samples, candidate), upper_bound
            ).otherwise(candidate)
            return F.array_append(samples, sample)

        empty = F.array().cast("array<bigint>")
        size = size.cast("bigint")
        upper_bounds = F.sequence(size - F.least(num_samples, size) + 1, size)
        return F.when(
            (num_samples > 0) & (size > 0), F.aggregate(upper_bounds, empty, add_sample)
        ).otherwise(empty)
