"""Selective lookup joins that use broadcasts and Bloom filters to avoid shuffling unmatched rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import any_of, holds, key_hash
from tillworks.operators.joins import lookup_join, union_all
from tillworks.runtime.scratch import materialize

MAX_BROADCAST_BYTES = 64 << 20
# Maximum Bloom filter size in 64-bit words. The false positive rate is within 1 in 60 for up to five million keys.
FILTER_WORDS = 1 << 20

# Approximate per-row overhead in a broadcast table.
_BYTES_PER_ROW = 64
_BITS_PER_KEY = 3


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table's estimated uncompressed size is at most `MAX_BROADCAST_BYTES`."""
    size_bytes = table.agg(
        F.sum(F.octet_length(F.struct("*").cast("string")) + _BYTES_PER_ROW)
    ).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def align_key_types(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the join keys of `table` to their types in `rows`, so that equal keys have equal hashes."""
    dtypes = {name: rows.schema[name].dataType for name in keys}
    casts = {
        key: F.col(key).try_cast(dtype)
        for key, dtype in dtypes.items()
        if dtype != table.schema[key].dataType
    }
    return table.withColumns(casts) if casts else table


def bloom_filtered_lookup(
    rows: DataFrame, tables: Mapping[tuple[str, ...], DataFrame]
) -> DataFrame:
    """Apply a left `lookup_join` for each entry in `tables`, which maps join keys to a lookup table.

    Tables measured to be small are broadcast. The keys of all others go into one fixed-size Bloom filter,
    and only rows that pass it are shuffled. The filter has no false negatives, so the result is exact.
    """
    large_tables = {}
    for keys, table in tables.items():
        table = materialize(align_key_types(table, rows, keys))
        if fits_broadcast(table):
            rows = lookup_join(rows, F.broadcast(table), keys)
        else:
            large_tables[keys] = table
    if not large_tables:
        return rows

    masks = union_all(
        table.select(_bloom_word_index(keys), _bloom_bit_mask(keys)).toDF(
            "word", "bits"
        )
        for keys, table in large_tables.items()
    )
    bloom_filter, bit_checks, probed = (
        materialize(masks.groupBy("word").agg(F.bit_or("bits").alias("bits"))),
        [],
        rows,
    )
    for index, keys in enumerate(large_tables):
        word, bits = f"_word_{index}", f"_bits_{index}"
        probed = probed.join(
            F.broadcast(bloom_filter.toDF(word, bits)),
            _bloom_word_index(keys) == F.col(word),
            "left",
        )
        bit_checks.append(
            holds(
                F.col(bits).bitwiseAND(_bloom_bit_mask(keys)) == _bloom_bit_mask(keys)
            )
        )
    candidates, unmatched = (
        probed.where(any_of(bit_checks) == hit).select(*rows.columns)
        for hit in (True, False)
    )
    for keys, table in large_tables.items():
        candidates = lookup_join(candidates, table, keys)
    return union_all([candidates, unmatched])


def _bloom_word_index(keys: tuple[str, ...]) -> Column:
    return F.pmod(F.shiftright(key_hash(keys), 6 * _BITS_PER_KEY), F.lit(FILTER_WORDS))


def _bloom_bit_mask(keys: tuple[str, ...]) -> Column:
    hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    bit_offsets = (
        f"int(shiftright({hash_expr}, {6 * bit}) & 63)" for bit in range(_BITS_PER_KEY)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {offset})" for offset in bit_offsets))
