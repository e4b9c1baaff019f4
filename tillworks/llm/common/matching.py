"""Join a corpus to a table of hashes without shuffling unmatched rows.

The table is broadcast if its row count is small enough. Otherwise a size-bounded Bloom filter is built
from it and broadcast instead, and only rows that pass the filter reach the exact join.
The filter has no false negatives, so both strategies return the same rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.common.rows import ROW_KEY, row_key, stored

# About 50 MB for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 500_000

_WORDS_PER_BLOCK = 8
_HASHES_PER_BLOCK = 24


class BloomFilter:
    """A split block Bloom filter of at most `MAX_BROADCAST_ROWS` blocks. Each hash sets one bit per word of its block.

    The false positive rate is below 0.1% for up to 12 million hashes. Beyond that the size stays fixed
    and the rate increases (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom
    filters", 2007).
    """

    def __init__(self, table: DataFrame, column: str, count: int):
        self._size = min(count // _HASHES_PER_BLOCK + 1, MAX_BROADCAST_ROWS)
        words = [
            F.bit_or(mask).alias(f"word_{i}")
            for i, mask in enumerate(_bloom_bit_masks(table[column]))
        ]
        self._blocks = stored(
            table.groupBy(self._block(table[column]).alias("block")).agg(*words)
        )

    def sift(self, rows: DataFrame, value: Column, how: str = "semi") -> DataFrame:
        """Keep rows whose hash `value` is possibly in ("semi") or definitely not in ("anti") the table."""
        blocks = self._blocks
        bit_checks = [
            blocks[f"word_{i}"].bitwiseAND(mask) != 0
            for i, mask in enumerate(_bloom_bit_masks(value))
        ]
        return rows.join(
            F.broadcast(blocks),
            [self._block(value) == blocks["block"], *bit_checks],
            how,
        )

    def _block(self, value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(self._size))


def join_on_hash(
    rows: DataFrame, table: DataFrame, column: str, how: str = "inner"
) -> DataFrame:
    """Join ("inner" or "semi") on a 64-bit hash to a materialized `table` of fixed-width columns."""
    count = table.count()
    if count <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table), column, how)
    return (
        BloomFilter(table, column, count)
        .sift(rows, rows[column])
        .join(table, column, how)
    )


def filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep documents whose `ROW_KEY` is ("semi") or is not ("anti") in the materialized table `keys`."""
    keys_df, (id_key, text_key) = keys.select(*ROW_KEY), row_key(docs)
    join_condition = [id_key == keys_df["id_key"], text_key == keys_df["text_key"]]
    count = keys_df.count()
    if count <= MAX_BROADCAST_ROWS:
        return docs.join(F.broadcast(keys_df), join_condition, how)
    bloom_filter = BloomFilter(keys_df, "text_key", count)
    joined = bloom_filter.sift(docs, text_key).join(keys_df, join_condition, how)
    return (
        joined
        if how == "semi"
        else joined.union(bloom_filter.sift(docs, text_key, "anti"))
    )


def _bloom_bit_masks(value: Column) -> list[Column]:
    shifts = (
        F.shiftrightunsigned(value, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS_PER_BLOCK)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts
    ]
