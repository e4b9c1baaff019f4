"""Reproducible row fan-out and sampling from per-key pools."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.draws import RowRandom
from tillworks.operators.joins import lookup_join
from tillworks.operators.ordered import OrderedGroups

_SIZE = "_pool_size"
_POSITION = "_position"


def fan_out(df: DataFrame, n_copies: Column, index_col: str) -> DataFrame:
    """Repeat each row `n_copies` times, with a 1-based int index in `index_col`. A count of 0 drops the row."""
    indexes = F.when(n_copies > 0, F.sequence(F.lit(1), n_copies.cast("int")))
    return df.withColumn(index_col, F.explode(indexes))


class SamplingPool:
    """Items to sample from: one pool per value of `keys`, or a single pool if there are no keys.

    `items` must be unique on `keys` and `item_col`. Each row samples positions and looks up only those,
    so the work per row does not grow with the pool size.
    """

    def __init__(self, items: DataFrame, keys: Sequence[str], item_col: str):
        self._keys = list(keys)
        self._item = item_col
        self._items = items.select(*keys, item_col)

    def sized(self, df: DataFrame) -> DataFrame:
        """Add each row's pool size as an internal column. This is cheapest when called before `fan_out`."""
        if _SIZE in df.columns:
            return df
        if not self._keys:
            return df.withColumn(_SIZE, F.lit(self._items.count()))
        return lookup_join(
            df,
            self._items.groupBy(*self._keys).agg(F.count("*").alias(_SIZE)),
            self._keys,
        )

    def draw(
        self, df: DataFrame, rng: RowRandom, sample_size: Column | int = 1
    ) -> DataFrame:
        """Sample `sample_size` items from each row's pool, uniformly and without replacement.

        Returns one row per sampled item. Rows with a sample size of 0 or an empty pool are kept with a null item.
        """
        indexed_items = (
            OrderedGroups.of(self._items, self._keys, [self._item])
            .numbered(_POSITION)
            .rows()
        )
        positions = rng.distinct_positions(self._item, F.lit(sample_size), F.col(_SIZE))
        sampled = self.sized(df).withColumn(_POSITION, F.explode_outer(positions))
        return lookup_join(sampled, indexed_items, [*self._keys, _POSITION]).drop(
            _SIZE, _POSITION
        )
