"""Inverted index over a corpus, with exact top-k BM25 search.

The index is sharded by document, so building it needs no shuffle and the shard size bounds every posting list,
however frequent its term. A search shuffles only the posting lists of the query terms. Each task runs one block
of queries against one group of shards and emits at most the top k documents per query.

Shards are searched in waves of increasing size. A query's k-th highest score so far is the score threshold for
the next wave, so every task can prune from its first shard onward, and most emit no hits.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.common.batches import prefer_small_batches, run_start_mask
from tillworks.llm.common.rows import ROW_KEY, row_key, stored
from tillworks.llm.common.texts import ascii_lower, sanitize_utf8
from tillworks.llm.search.dealing import ShardNumbers
from tillworks.llm.search.maxscore import PairLists, top_k_in_shard, kth_highest_score
from tillworks.llm.search.postings import (
    DIRECTORY_TERM,
    PAIR_POSTINGS_SCHEMA,
    TERM_POSTINGS_SCHEMA,
    CorpusStats,
    invert,
    iter_shards,
)
from tillworks.operators.joins import lookup_join, union_all
from tillworks.operators.ranking import top_k_per_group

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Pair each query term with this many subsequent terms, since a shard may not contain the adjacent one.
_MAX_PAIR_DISTANCE = 2
_PAIR_BATCH_SIZE = 2000
_HITS_SCHEMA = "id_key long, text_key long, item_id long, doc_id long, score long"


@dataclass(frozen=True)
class TaskLimits:
    """Limits on how much data a task holds at once. These do not affect results."""

    shard_bytes: int = 4 << 20
    shards: int = 8
    query_terms: int = 20_000
    # Each search wave multiplies the cumulative number of shards searched by this factor.
    wave_growth: int = 16

    def __post_init__(self) -> None:
        if self.wave_growth < 2:
            raise ValueError("wave_growth must be at least 2.")


@dataclass(frozen=True)
class LexicalIndex:
    """Materialized term posting lists, with optional term-pair posting lists for expected queries.

    A term is a maximal run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    term_lists: DataFrame
    corpus: CorpusStats
    shards: ShardNumbers
    size: TaskLimits
    pair_lists: DataFrame | None = None

    @classmethod
    def build(cls, docs: DataFrame, size: TaskLimits = TaskLimits()) -> "LexicalIndex":
        """Build an inverted index of all terms in `docs`.

        Null text has no terms, and documents without terms are excluded from the index and its statistics.
        Each row is a separate document, even if its id is null or duplicated. Very long texts are indexed in
        full and enlarge their shard. Other columns are ignored. Empty input gives an index that matches nothing.
        """
        prefer_small_batches(docs.sparkSession)
        texts = docs.select(F.col("doc_id").cast("long"), sanitize_utf8().alias("text"))
        postings = stored(
            texts.mapInArrow(
                partial(invert, shard_bytes=size.shard_bytes), TERM_POSTINGS_SCHEMA
            )
        )
        shard_token_count = F.aggregate(
            "counts", F.lit(0).cast("long"), lambda acc, count: acc + count
        )
        directories = postings.where(F.col("term") == DIRECTORY_TERM)
        doc_count, token_count = directories.agg(
            F.sum("holders"), F.sum(shard_token_count)
        ).first()
        return cls(
            postings,
            CorpusStats(doc_count or 0, token_count or 0),
            ShardNumbers.of(directories),
            size,
        )

    def with_pairs(self, expected_queries: DataFrame) -> "LexicalIndex":
        """Return a copy of the index with pair postings for query terms that are close in weight order.

        Pair postings are only an optimization: every query returns the same results with or without them.
        """
        weighted_queries = self._weighted(expected_queries)

        def intersect_postings(postings: pa.Table, pairs: pa.Table) -> pa.Table:
            term_pairs = list(
                zip(pairs["term"].to_pylist(), pairs["partner"].to_pylist())
            )
            batches = [
                term_pairs[start : start + _PAIR_BATCH_SIZE]
                for start in range(0, len(term_pairs), _PAIR_BATCH_SIZE)
            ]
            return _concat_tables(
                [
                    shard.intersect(batch)
                    for shard in iter_shards(postings, corpus)
                    for batch in batches
                ]
            )

        corpus = self.corpus
        pairs = _nearby_term_pairs(weighted_queries)
        tasks = self.shards.tasks(
            self.shards.all, self.size.shards, self._lists_for(weighted_queries), pairs
        )
        return replace(
            self,
            pair_lists=stored(
                tasks.applyInArrow(intersect_postings, PAIR_POSTINGS_SCHEMA)
            ),
        )

    def search(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """Return the top `k` documents with a positive `score` per query (`item_id`, `text`), with a 1-based `rank`.

        The score is the sum over query terms, including repeats, of the term's impact in the document
        times its IDF weight, floor(1000 ln((2N + 2) / (2 df + 1))). Ties are broken by ascending
        `doc_id`, nulls last. A query with no indexed terms returns no rows. Identical queries are
        deduplicated, and different texts that share an `item_id` are ranked independently.
        """
        if k < 1:
            raise ValueError("k must be positive.")
        weighted_queries = self._weighted(queries)
        postings = self._lists_for(weighted_queries)
        if self.pair_lists is not None:
            pair_postings = self.pair_lists.join(
                _nearby_term_pairs(weighted_queries), ["term", "partner"]
            )
            postings = union_all([postings, pair_postings])
            # Fill null arrays: Spark takes quadratic time to transfer a long run of them to Python.
            non_null_arrays = {
                name: F.coalesce(name, F.array())
                for name, dtype in postings.dtypes
                if dtype.startswith("array")
            }
            postings = postings.withColumns(non_null_arrays).fillna({"partner": ""})

        def search_group(postings: pa.Table, block: pa.Table) -> pa.Table:
            return _top_k_per_query(
                _concat_tables(list(_search_shards(postings, block, corpus, k))),
                block,
                k,
            )

        def search_wave(wave: range, previous_hits: DataFrame | None) -> DataFrame:
            tasks = self.shards.tasks(
                wave,
                self.size.shards,
                postings,
                _with_score_threshold(weighted_queries, previous_hits, k),
            )
            hits = tasks.applyInArrow(search_group, _HITS_SCHEMA)
            hits = (
                hits
                if previous_hits is None
                else hits.unionByName(previous_hits.drop("place"))
            )
            return top_k_per_group(
                hits, ROW_KEY, [F.desc("score"), F.asc_nulls_last("doc_id")], k
            )

        corpus, top_hits = self.corpus, None
        for wave in self.shards.waves(self.size.wave_growth):
            top_hits = search_wave(wave, None if top_hits is None else stored(top_hits))
        return top_hits.select(
            "item_id", F.col("place").alias("rank"), "doc_id", "score"
        )

    def _weighted(self, queries: DataFrame) -> DataFrame:
        """Return each query with its `block`, and its `terms` and `weights` sorted by descending weight."""
        texts = queries.select(
            *row_key(queries, "item_id"),
            F.col("item_id").cast("long"),
            sanitize_utf8().alias("text"),
        )
        tokens = F.explode(
            F.regexp_extract_all(ascii_lower("text"), F.lit(TERM_PATTERN), 0)
        )
        query_terms = stored(
            texts.distinct()
            .withColumn("term", tokens)
            .groupBy(*ROW_KEY, "item_id", "term")
            .count()
        )

        idf = F.floor(
            1000
            * F.log(F.lit(2.0 * self.corpus.documents + 2) / (2 * F.sum("holders") + 1))
        )
        term_idfs = (
            self.term_lists.join(query_terms, "term", "semi")
            .groupBy("term")
            .agg(idf.alias("rarity"))
        )
        weighted_term = F.struct(
            (F.col("count") * F.col("rarity")).alias("weight"), "term"
        )
        block = F.pmod(
            "text_key", F.lit(query_terms.count() // self.size.query_terms + 1)
        )
        return stored(
            lookup_join(query_terms, term_idfs.where("rarity > 0"), ["term"], "inner")
            .groupBy(*ROW_KEY, "item_id")
            .agg(
                F.sort_array(F.collect_list(weighted_term), asc=False).alias("entries")
            )
            .withColumns(
                {
                    "block": block,
                    "terms": F.col("entries.term"),
                    "weights": F.col("entries.weight"),
                }
            )
            .drop("entries")
        )

    def _lists_for(self, weighted_queries: DataFrame) -> DataFrame:
        """Return, for each query block, every shard's directory row and posting lists for the block's terms."""
        block_terms = weighted_queries.select(
            "block", F.explode(F.array_append("terms", DIRECTORY_TERM)).alias("term")
        ).distinct()
        return self.term_lists.drop("holders").join(stored(block_terms), "term")


def _with_score_threshold(
    weighted_queries: DataFrame, top_hits: DataFrame | None, k: int
) -> DataFrame:
    """Add the score threshold `needed`: each query's k-th highest score so far, or 1 if it has fewer than `k` hits."""
    if top_hits is None:
        return weighted_queries.withColumn("needed", F.lit(1))
    thresholds = top_hits.where(F.col("place") == k).select(
        *ROW_KEY, F.col("score").alias("needed")
    )
    return lookup_join(weighted_queries, thresholds, ROW_KEY).fillna({"needed": 1})


def _nearby_term_pairs(weighted_queries: DataFrame) -> DataFrame:
    """Return each block's distinct pairs of terms that are close in a query's weight order, with `term` < `partner`."""
    term_positions = weighted_queries.select(
        "block", "terms", F.posexplode("terms").alias("place", "one")
    )
    pairs = term_positions.select(
        "block",
        "one",
        F.explode(F.slice("terms", F.col("place") + 2, _MAX_PAIR_DISTANCE)).alias(
            "other"
        ),
    )
    return pairs.selectExpr(
        "block", "least(one, other) AS term", "greatest(one, other) AS partner"
    ).distinct()


def _search_shards(
    postings: pa.Table, block: pa.Table, corpus: CorpusStats, k: int
) -> Iterator[pa.Table]:
    """Yield the hits from each shard. A query's running top-k scores set its score threshold for later shards."""
    queries = [
        list(zip(*entries))
        for entries in zip(block["terms"].to_pylist(), block["weights"].to_pylist())
    ]
    top_scores, thresholds = [np.empty(0, np.int64)] * len(queries), block[
        "needed"
    ].to_pylist()
    is_term_row = pc.greater(pc.list_value_length(postings["docs"]), 0)
    pair_rows = postings.filter(pc.invert(is_term_row))
    for shard in iter_shards(postings.filter(is_term_row), corpus):
        pair_postings = _to_pair_lists(
            pair_rows.filter(pc.equal(pair_rows["shard"], shard.number))
        )
        thresholds = [
            kth_highest_score(best, k, threshold)
            for best, threshold in zip(top_scores, thresholds)
        ]
        docs, scores = zip(
            *(
                top_k_in_shard(query, shard, pair_postings, k, threshold)
                for query, threshold in zip(queries, thresholds)
            )
        )
        top_scores = [
            np.sort(np.append(best, new))[-k:] if len(new) else best
            for best, new in zip(top_scores, scores)
        ]
        yield pa.table(
            {
                "query": np.repeat(np.arange(len(queries)), list(map(len, docs))),
                "doc_id": shard.doc_ids.take(np.concatenate(docs)),
                "score": np.concatenate(scores),
            }
        )


def _to_pair_lists(rows: pa.Table) -> PairLists:
    if not len(rows):
        return {}
    columns = (
        rows[name].to_pylist()
        for name in ("term", "partner", "impacts", "partner_impacts")
    )
    return {
        (term, partner): list(zip(impacts, partner_impacts))
        for term, partner, impacts, partner_impacts in zip(*columns)
    }


def _top_k_per_query(hits: pa.Table, block: pa.Table, k: int) -> pa.Table:
    if not len(hits):
        return pa.table({})
    hits = hits.sort_by(
        [("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")]
    )
    row_indices = np.arange(len(hits))
    hits = hits.filter(
        row_indices
        - np.maximum.accumulate(row_indices * run_start_mask(hits["query"].to_numpy()))
        < k
    )
    query_keys = block.select([*ROW_KEY, "item_id"]).take(hits["query"])
    return query_keys.append_column("doc_id", hits["doc_id"]).append_column(
        "score", hits["score"]
    )


def _concat_tables(tables: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(tables) if tables else pa.table({})
