"""Remove passages that already appear in an earlier document.

Parsing every document against all earlier text would be quadratic. Two indexes select the candidate
pairs that can produce a long factor, with no false negatives:

1. Seeds identify the text ranges that share content with other text. These ranges are split into blocks.
2. Each window in a block maps to a reference: a block from an earlier document with the same window hash.

Each block is then parsed against each of its references, and only matches confirmed by the parse are removed.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.common.batches import prefer_small_batches
from tillworks.llm.common.rows import ROW_KEY, row_key, stored
from tillworks.llm.common.texts import null_to_empty
from tillworks.llm.substrings import blocks, parsing
from tillworks.operators.joins import lookup_join


def remove_copied_passages(
    docs: DataFrame, min_words: int = 13, block_windows: int = 256
) -> DataFrame:
    """Remove every sequence of `min_words` words that also appears in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and must match exactly. Matching uses the original input, so a
    passage is kept in the first document that contains it. Repeats within a single document are kept.

    Returns one row per input row: `doc_id`, `n_words`, the maximal `removed` word ranges (zero-based,
    end-exclusive), and the `text` without those words and their trailing whitespace.

    Null text is treated as empty. Rows with the same id, including duplicate rows, are not deduplicated
    against each other, and rows with a null id are excluded from matching. Long texts are processed in
    full, in blocks of `block_windows` windows; the block size does not affect the result. Other columns
    are ignored. Empty input returns no rows.
    """
    if min_words < 1 or block_windows < 1:
        raise ValueError("min_words and block_windows must be positive.")
    prefer_small_batches(docs.sparkSession)
    texts = docs.select(
        *row_key(docs), "doc_id", null_to_empty().cast("binary").alias("text")
    )
    shared_blocks = stored(
        _find_shared_blocks(
            texts.where("doc_id IS NOT NULL").drop("doc_id"), min_words, block_windows
        )
    )
    parse_blocks = partial(parsing.parse_blocks, min_words=min_words)
    spans = _with_references(shared_blocks, min_words).mapInArrow(
        parse_blocks, parsing.SPANS_SCHEMA
    )
    packed_span = F.expr("shiftleft(start, 32) + (end - start)")
    spans_per_text = stored(
        spans.groupBy(*ROW_KEY).agg(
            F.sort_array(F.collect_set(packed_span)).alias("spans")
        )
    )
    remainder = F.arrow_udf(blocks.remove_words, blocks.REMAINDER_SCHEMA)(
        "text", "spans"
    )
    return (
        lookup_join(texts, spans_per_text, ROW_KEY)
        .select("doc_id", remainder.alias("cut"))
        .selectExpr("doc_id", "cut.n_words", "cut.removed", "string(cut.text) AS text")
    )


def _find_shared_blocks(
    texts: DataFrame, min_words: int, block_windows: int
) -> DataFrame:
    """Return the blocks around seeds that occur more than once, each with a numeric `block` id."""
    seeds = texts.select("id_key", "text").mapInArrow(
        partial(blocks.find_seeds, min_words=min_words), blocks.SEEDS_SCHEMA
    )
    shared_seeds = seeds.withColumn(
        "holders", F.count("*").over(Window.partitionBy("key"))
    ).where("shared OR holders > 1")
    seed_positions = stored(
        shared_seeds.groupBy("doc_id").agg(
            F.sort_array(F.collect_set("position")).alias("positions")
        )
    )
    cut_blocks = partial(
        blocks.cut_blocks, min_words=min_words, block_windows=block_windows
    )
    candidate_texts = lookup_join(texts, seed_positions, {"id_key": "doc_id"}, "inner")
    return candidate_texts.mapInArrow(cut_blocks, blocks.BLOCKS_SCHEMA).withColumn(
        "block", F.xxhash64(*ROW_KEY, "start")
    )


def _with_references(shared_blocks: DataFrame, min_words: int) -> DataFrame:
    """Join each block to the `reference_text` of each of its references (at most one per window)."""
    find_occurrences = partial(blocks.find_holders, min_words=min_words)
    occurrences = shared_blocks.select("id_key", "block", "text").mapInArrow(
        find_occurrences, blocks.OCCURRENCES_SCHEMA
    )
    key_window = Window.partitionBy("key")
    is_later = F.col("doc_id") > F.min("doc_id").over(key_window)
    first_block = F.when(is_later, F.min_by("block", "doc_id").over(key_window))
    candidate_pairs = occurrences.select(
        "block", F.coalesce("reference", first_block).alias("reference")
    )
    candidate_pairs = stored(candidate_pairs.where("reference IS NOT NULL").distinct())

    distinct_blocks = shared_blocks.distinct()
    references = distinct_blocks.selectExpr(
        "block AS reference", "id_key AS reference_id", "text AS reference_text"
    )
    return (
        lookup_join(
            candidate_pairs.join(distinct_blocks, "block"),
            references,
            ["reference"],
            "inner",
        )
        .where("reference_id < id_key")
        .sortWithinPartitions("reference")
        .select(*ROW_KEY, "start", "text", "reference_text")
    )
