"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

Texts are split into segments and partitioned by anchor (see `shards`), which colocates all
occurrences of a window in one shard. Each shard then builds its own suffix array in external memory.
Segments are first pruned by hash, so that only the unresolved ones are shuffled and sorted:

- a segment with a unique anchor contains no repeated window;
- identical segments are repeated in full, so only one representative is needed;
- an anchor whose segments all have duplicates needs no sorting.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.common.batches import prefer_small_batches
from tillworks.llm.common.rows import ROW_KEY, row_key, stored
from tillworks.llm.common.texts import null_to_empty
from tillworks.llm.repeats import shards
from tillworks.llm.repeats.external import MemoryBudget
from tillworks.operators.colocation import Colocated
from tillworks.operators.joins import lookup_join
from tillworks.runtime.session import get_shuffle_partitions

# A shard of this size takes a few minutes, which limits the work to redo if its executor is lost.
_SYMBOLS_PER_SHARD = 2**27


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    space: MemoryBudget = MemoryBudget(),
    sort_all: bool = False,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs at another position.

    Texts are read as UTF-8. Occurrences may overlap or be in the same document, but a substring never
    spans documents. All occurrences are removed, including the first.

    Returns one row per input row: `doc_id`, `n_bytes`, the `kept` bytes (a removal may split a multi-byte
    character) and the maximal `removed` byte ranges, with exclusive ends. Null text is treated as empty.
    Duplicate rows are separate documents, so they count as repeats of each other. IDs may be null or
    non-unique, and other columns are ignored. Very long texts are processed in full, and empty input returns
    no rows. `space` limits the memory of each shard's task. With `sort_all`, duplicate segments also go
    through the suffix arrays, which is slower and gives the same result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    prefer_small_batches(docs.sparkSession)
    texts = docs.select(
        *row_key(docs), "doc_id", null_to_empty().cast("binary").alias("bytes")
    )
    # Pack the length rather than the end: start and end would nearly cancel out in collect_set's hash codes.
    packed_range = F.expr("shiftleft(bigint(start), 32) + (end - start)")
    find_ranges = _find_ranges_by_full_sort if sort_all else _find_repeated_ranges
    ranges = find_ranges(texts.drop("doc_id"), shards.WindowSizes(min_bytes), space)
    ranges_per_text = ranges.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set(packed_range)).alias("ranges")
    )
    # Only send a text to Python if it has ranges to remove.
    remainder = F.arrow_udf(shards.remove_ranges, shards.REMAINDER_SCHEMA)(
        F.when(F.isnotnull("ranges"), F.col("bytes")), "ranges"
    )
    return (
        texts.join(stored(ranges_per_text), ROW_KEY, "left")
        .withColumn("cut", remainder)
        .selectExpr(
            "doc_id",
            "bigint(length(bytes)) AS n_bytes",
            "coalesce(cut.kept, bytes) AS kept",
            "cut.removed",
        )
    )


def _find_repeated_ranges(
    texts: DataFrame, windows: shards.WindowSizes, space: MemoryBudget
) -> DataFrame:
    """Return possibly overlapping byte ranges whose union covers exactly the repeated windows."""
    shared_segments = _find_shared_segments(texts, windows)
    matched_ranges = _search_segments(
        _deduplicate_segments(shared_segments.where("in_doubt"), texts), windows, space
    )
    return matched_ranges.unionByName(
        shared_segments.where("copies > 1").select(*ROW_KEY, "start", "end")
    )


def _find_ranges_by_full_sort(
    texts: DataFrame, windows: shards.WindowSizes, space: MemoryBudget
) -> DataFrame:
    """Like `_find_repeated_ranges`, but suffix-sort every distinct shared segment (twice if it has duplicates)."""
    shared_segments = _find_shared_segments(texts, windows)
    # Each variant represents all of its duplicates, so key it by content and reset its offset to 0.
    content_key_columns = {
        "id_key": F.col("anchor"),
        "text_key": F.col("digest"),
        "start": F.lit(0),
    }
    variants = _deduplicate_segments(shared_segments, texts).withColumns(
        content_key_columns
    )
    replicated = variants.withColumn(
        "digest",
        F.expr("explode(slice(array(digest, ~digest), 1, int(least(copies, 2))))"),
    )
    matches = (
        _search_segments(replicated, windows, space)
        .toDF("anchor", "digest", "first", "last")
        .distinct()
    )
    return _to_document_offsets(
        lookup_join(shared_segments, matches, ["anchor", "digest"], "inner")
    )


def _find_shared_segments(texts: DataFrame, windows: shards.WindowSizes) -> DataFrame:
    segments = stored(
        texts.mapInArrow(
            partial(shards.cut_into_segments, windows=windows), shards.SEGMENT_SCHEMA
        )
    )
    return stored(_filter_repeated_anchors(segments)).withColumn(
        "end", F.col("start") + F.col("windows") + (windows.length - 1)
    )


def _deduplicate_segments(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per distinct segment, with its `bytes`."""
    segment_bytes = F.substring(
        "bytes", F.col("start") + 1, F.col("end") - F.col("start")
    )
    return stored(
        texts.join(segments.dropDuplicates(["anchor", "digest"]), ROW_KEY).withColumn(
            "bytes", segment_bytes
        )
    )


def _search_segments(
    variants: DataFrame, windows: shards.WindowSizes, space: MemoryBudget
) -> DataFrame:
    search_regular, search_skewed = (
        partial(search, windows=windows, space=space)
        for search in (_search_shards, _search_skewed_anchors)
    )
    return Colocated.by(variants, ["anchor"]).step(search_regular, search_skewed).rows()


def _to_document_offsets(matches: DataFrame) -> DataFrame:
    return matches.selectExpr(*ROW_KEY, "start + first AS start", "start + last AS end")


def _filter_repeated_anchors(segments: DataFrame) -> DataFrame:
    """Keep segments with a repeated anchor, adding their `copies` count and a per-anchor `in_doubt` flag."""
    anchor_window = Window.partitionBy("anchor")

    def count_with_window(regular_df: DataFrame) -> DataFrame:
        repeated = (
            regular_df.withColumn("holders", F.count("*").over(anchor_window))
            .where("holders > 1")
            .drop("holders")
        )
        counted = repeated.withColumn(
            "copies", F.count("*").over(Window.partitionBy("anchor", "digest"))
        )
        return counted.withColumn("in_doubt", F.min("copies").over(anchor_window) == 1)

    def count_with_join(skewed_df: DataFrame) -> DataFrame:
        copy_counts = skewed_df.groupBy("anchor", "digest").agg(
            F.count("*").alias("copies")
        )
        return lookup_join(skewed_df, copy_counts, ["anchor", "digest"]).withColumn(
            "in_doubt", F.lit(True)
        )

    return (
        Colocated.by(segments, ["anchor"])
        .step(count_with_window, count_with_join)
        .rows()
    )


def _search_shards(
    variants: DataFrame, windows: shards.WindowSizes, space: MemoryBudget
) -> DataFrame:
    before_anchor = F.substring("bytes", 1, F.col("pivot"))
    after_anchor = F.substring(
        "bytes", F.col("pivot") + windows.anchor_length + 1, windows.length
    )
    min_partitions = variants.count() * 2 * windows.symbols // _SYMBOLS_PER_SHARD
    return (
        variants.withColumn(
            "context", F.concat(before_anchor, F.lit(b"\0"), after_anchor, F.lit(b"\0"))
        )
        .select(*ROW_KEY, "start", "windows", "pivot", "anchor", "context")
        .repartition(
            max(min_partitions, get_shuffle_partitions(variants.sparkSession)), "anchor"
        )
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(shards.search_shard, windows=windows, space=space),
            shards.RANGE_SCHEMA,
        )
    )


def _search_skewed_anchors(
    variants: DataFrame, windows: shards.WindowSizes, space: MemoryBudget
) -> DataFrame:
    """Search anchors with too many distinct segments for one shard by resharding on longer anchors."""
    if windows.anchor_length == windows.length:
        return _search_shards(variants, windows, space)
    segment_texts = variants.selectExpr(
        "anchor AS id_key", "digest AS text_key", "bytes"
    )
    segment_ranges = _find_repeated_ranges(
        segment_texts, replace(windows, lengthened=windows.lengthened + 1), space
    )
    return _to_document_offsets(
        segment_ranges.toDF("anchor", "digest", "first", "last").join(
            variants, ["anchor", "digest"]
        )
    )
