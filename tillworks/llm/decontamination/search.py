"""Find overlaps between a corpus and benchmark items.

A seed is a word n-gram of the minimum tile length. Joining document seeds to item seeds gives an upper
bound on a document's coverage of an item. Only candidate pairs whose bound reaches the threshold are
tiled, so the pruning causes no false negatives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.common.matching import filter_by_key, join_on_hash
from tillworks.llm.common.rows import ROW_KEY, row_key, stored
from tillworks.llm.common.texts import null_to_empty, window_words, word_windows
from tillworks.llm.decontamination.tiling import Tile, tiles_from_hits
from tillworks.operators.joins import lookup_join, union_all

# Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = r"฀-໿က-႟ក-៿々-ヿ㐀-鿿豈-﫿ｦ-ﾟ\x{20000}-\x{3FFFF}"
WORD_PATTERN = rf"[a-z[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[\p{{L}}\p{{N}}]"
# A seed that appears in more items than this is boilerplate, such as the wording of a question template.
COMMON_SEED_ITEMS = 8


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_tile_words: int = 4,
) -> DataFrame:
    """Find all pairs of a document and a benchmark item (`item_id`, `text`) with at least `min_coverage`.

    Words are lowercased runs of letters and digits; in scripts without spaces, each character is a word.
    Coverage is the fraction of the item's words that fall in tiles of at least `min_tile_words` words,
    regardless of their order in the document. A shorter item is a single tile and must be quoted in full.
    Returns the document's key and `doc_id`, the `item_id`, the `coverage` and the `tiles`, with word offsets.

    Null text is treated as empty, and an item with no words matches nothing. Exact duplicate rows count
    once on either side. Ids may be null or non-unique, and other columns are ignored. Very long texts are
    searched in full, and empty input on either side produces no rows.
    """
    if not 0 < min_coverage <= 1 or min_tile_words < 1:
        raise ValueError(
            "min_coverage must be above 0 and at most 1, and min_tile_words positive."
        )
    items = benchmark.select(
        F.xxhash64("item_id", "text").alias("item_key"),
        "item_id",
        _extract_words().alias("words"),
    )
    items = stored(items.where(F.size("words") > 0).dropDuplicates(["item_key"]))
    seed_width = F.least(F.size("words"), F.lit(min_tile_words))
    widths = items.agg(F.collect_set(seed_width)).first()[0] or [min_tile_words]
    return union_all(
        _find_overlaps(docs, items.where(seed_width == width), min_coverage, width)
        for width in widths
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_tile_words: int = 4,
) -> DataFrame:
    """Drop the documents matched by `find_benchmark_overlaps` and return the remaining rows unchanged."""
    return filter_by_key(
        docs,
        find_benchmark_overlaps(docs, benchmark, min_coverage, min_tile_words),
        "anti",
    )


def _find_overlaps(
    docs: DataFrame, items: DataFrame, min_coverage: float, min_tile_words: int
) -> DataFrame:
    seeds = _explode_seeds(
        items.select("item_key", F.size("words").alias("size"), "words"), min_tile_words
    )
    pairs = stored(_find_candidate_pairs(docs, seeds, min_coverage, min_tile_words))

    hashed_items = items.withColumn(
        "words", F.transform("words", lambda word: F.xxhash64(word))
    )
    tiled = lookup_join(
        _with_seed_hits(pairs, docs, seeds, min_tile_words),
        hashed_items,
        ["item_key"],
        "inner",
    ).select(
        *ROW_KEY,
        "doc_id",
        "item_id",
        F.size("words").alias("size"),
        _compute_tiles(min_tile_words).alias("tiles"),
    )
    coverage = F.aggregate(
        "tiles", F.lit(0), lambda total, tile: total + tile["length"]
    ) / F.col("size")
    return (
        stored(tiled)
        .select(*ROW_KEY, "doc_id", "item_id", coverage.alias("coverage"), "tiles")
        .where(F.col("coverage") >= min_coverage)
    )


def _find_candidate_pairs(
    docs: DataFrame, item_seeds: DataFrame, min_coverage: float, width: int
) -> DataFrame:
    """Find the document-item pairs that could reach `min_coverage`.

    Every word of a tile is in one of its seeds, so a document covers at most `width` words per seed hit.
    """
    doc_seeds = _explode_seeds(
        docs.select(*row_key(docs), _extract_words().alias("words")), width
    ).drop("place")
    return (
        join_on_hash(
            doc_seeds,
            stored(_select_informative_seeds(item_seeds, min_coverage, width)),
            "seed",
        )
        .groupBy(*ROW_KEY, "item_key", "size", "granted")
        .count()
        .where(
            (F.col("count") * width + F.col("granted")) / F.col("size") >= min_coverage
        )
        .select(*ROW_KEY, "item_key")
    )


def _with_seed_hits(
    pairs: DataFrame, docs: DataFrame, item_seeds: DataFrame, width: int
) -> DataFrame:
    """Add `hits` to each pair: every document position of a shared seed, with its first position in the item.

    Words outside the hits cannot be in a tile, so a document that contains an entire benchmark does not
    have to be replicated for every item.
    """
    first_positions = item_seeds.groupBy("item_key", "seed").agg(
        F.min("place").alias("item_place")
    )
    candidates = filter_by_key(docs, pairs, "semi")
    doc_seeds = _explode_seeds(
        candidates.select(
            *row_key(candidates), "doc_id", _extract_words().alias("words")
        ),
        width,
    )
    doc_seeds = join_on_hash(doc_seeds, item_seeds.select("seed"), "seed", "semi")
    return (
        doc_seeds.join(
            lookup_join(pairs, first_positions, ["item_key"], "inner"),
            [*ROW_KEY, "seed"],
        )
        .groupBy(*ROW_KEY, "doc_id", "item_key")
        .agg(F.collect_list(F.array("place", "item_place")).alias("hits"))
    )


def _select_informative_seeds(
    seeds: DataFrame, min_coverage: float, width: int
) -> DataFrame:
    """Return each item's distinct seeds, along with its word count (`size`).

    A boilerplate seed would join every document that contains it to every item that does. If an item's
    boilerplate cannot reach the threshold on its own, those seeds are dropped and their words are
    assumed to match every document instead (counted in `granted`).
    """
    seed_flags = seeds.groupBy("seed").agg(
        (F.count_distinct("item_key") > COMMON_SEED_ITEMS).alias("common")
    )
    item_window = Window.partitionBy("item_key")
    prev_position = F.lag("place").over(
        Window.partitionBy("item_key", "common").orderBy("place")
    )
    new_words = F.when(
        F.col("common"), F.least(F.col("place") - prev_position, F.lit(width))
    ).otherwise(0)
    return (
        lookup_join(seeds, seed_flags, ["seed"])
        .repartition("item_key")
        .withColumn("new_words", new_words)
        .withColumn("boilerplate", F.sum("new_words").over(item_window))
        .withColumn(
            "granted",
            F.when(
                F.expr("boilerplate / size") < min_coverage, F.col("boilerplate")
            ).otherwise(0),
        )
        .where("NOT common OR granted = 0")
        .select("seed", "item_key", "size", "granted")
        .distinct()
    )


def _explode_seeds(df: DataFrame, width: int) -> DataFrame:
    """Explode to one row per n-gram, with its hash (`seed`) and position (`place`), and drop `words`."""
    ngrams = df.select(
        "*", F.posexplode(word_windows("words", width)).alias("place", "window")
    )
    return ngrams.withColumn("seed", F.xxhash64(*window_words("window", width))).drop(
        "words", "window"
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower(null_to_empty()), F.lit(WORD_PATTERN), 0)


def _compute_tiles(width: int) -> Column:
    @F.arrow_udf("array<struct<item_start: int, doc_start: int, length: int>>")
    def find_tiles(items: pa.Array, all_hits: pa.Array) -> pa.Array:
        tiles = [
            tiles_from_hits(
                np.asarray(item.values),
                np.asarray(hits.values.flatten()).reshape(-1, 2),
                width,
            )
            for item, hits in zip(items, all_hits)
        ]
        return pa.array(
            tiles, pa.list_(pa.struct([(name, pa.int32()) for name in Tile._fields]))
        )

    return find_tiles("words", "hits")
