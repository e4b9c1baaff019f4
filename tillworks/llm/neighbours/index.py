"""Build and search an approximate nearest-neighbour index based on learned partitions.

Vectors and queries are DataFrames with `vec_id` and `embedding` columns. Rows are dropped if the id or
vector is null, or if the vector is all zeros or has a null or non-finite component. Shorter vectors are
zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other columns are
ignored, and the result is empty if either input is empty.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.common.batches import as_lists, lengths_to_offsets
from tillworks.llm.common.rows import bounded_sample, stored
from tillworks.llm.neighbours.router import Router, RouterTree
from tillworks.llm.neighbours.scoring import MATCH_SCHEMA, as_matrix, top_k_matches
from tillworks.operators.ranking import top_k_per_group

_LOG = logging.getLogger(__name__)

_TRAINING_VECTORS_PER_PARTITION = 64
_RANKS_PER_BATCH = 1 << 21
_ROUTER_SCHEMA = "part long, weights array<double>, biases array<double>"


@dataclass(frozen=True)
class PartitionIndex:
    """Vectors labelled with their index partition (`part`), the router that assigned them, and the partition sizes."""

    rows: DataFrame
    router: RouterTree
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        parts: int | None = None,
        max_training_vectors: int = 16_384,
    ) -> "PartitionIndex":
        """Fit each router on at most `max_training_vectors` vectors, then assign every vector to a partition.

        `parts` defaults to about sqrt(row count) / 2. If one sample is too small to train that many partitions,
        each top-level partition is subdivided by a router fitted in a task on a sample of that partition.
        """
        valid_df = stored(select_valid_vectors(vectors))
        row_count, dimensions = valid_df.agg(
            F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
        ).first()
        sample = as_matrix(
            bounded_sample(valid_df, "vec_id", max_training_vectors).toArrow()[
                "embedding"
            ],
            dimensions,
        )
        parts = parts or math.isqrt(row_count) // 2
        max_fan_out = len(sample) // _TRAINING_VECTORS_PER_PARTITION
        root = Router.fit(sample, min(parts, max_fan_out))
        index = cls._filed(
            valid_df,
            RouterTree(root, [Router.undivided(dimensions)] * len(root.biases)),
        )
        if parts <= max_fan_out or row_count == len(sample):
            return index
        subpartition_counts = np.clip(
            np.round(index.sizes * parts / row_count), 1, max(max_fan_out, 1)
        ).astype(int)
        return cls._filed(
            valid_df,
            RouterTree(
                root, index._fit_branches(subpartition_counts, max_training_vectors)
            ),
        )

    @classmethod
    def _filed(cls, df: DataFrame, router: RouterTree) -> "PartitionIndex":
        @F.arrow_udf("int")
        def predict_partition(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                router.likeliest_parts(as_matrix(embeddings, len(router.root.weights))),
                pa.int32(),
            )

        assigned_df = stored(df.withColumn("part", predict_partition("embedding")))
        return cls(
            assigned_df,
            router,
            _count_rows_per_partition(assigned_df, router.offsets[-1]),
        )

    def _fit_branches(
        self, subpartition_counts: np.ndarray, max_training_vectors: int
    ) -> list[Router]:
        """Fit one router per partition that splits it into up to `subpartition_counts[part]` subpartitions."""
        dimensions = self.dimensions

        def fit_branch(sample: pa.Table) -> pa.Table:
            part = sample["part"][0].as_py()
            router = Router.fit(
                as_matrix(sample["embedding"], dimensions), subpartition_counts[part]
            )
            return pa.table(
                {
                    "part": [part],
                    "weights": [router.weights.ravel()],
                    "biases": [router.biases],
                }
            )

        sample_sizes = np.minimum(
            4 * _TRAINING_VECTORS_PER_PARTITION * subpartition_counts,
            max_training_vectors,
        )
        id_hash = F.xxhash64(F.lit(2), "vec_id")
        sampled_df = self.rows.where(
            F.pmod(
                id_hash, _lookup_by_partition(np.maximum(self.sizes // sample_sizes, 1))
            )
            == 0
        )
        samples = top_k_per_group(
            sampled_df, ["part"], [id_hash], max_training_vectors
        ).groupBy("part")
        branches = list(self.router.branches)
        for part, weights, biases in (
            samples.applyInArrow(fit_branch, _ROUTER_SCHEMA)
            .toPandas()
            .itertuples(index=False)
        ):
            branches[part] = Router(
                np.reshape(weights, (dimensions, -1)), np.asarray(biases)
            )
        return branches

    @property
    def dimensions(self) -> int:
        """The length of the longest vector."""
        return len(self.router.root.weights)

    def recall_by_probes(
        self, queries: DataFrame, k: int, max_queries: int = 256
    ) -> np.ndarray:
        """Measure recall against brute-force search on a sample of queries, for 1, 2, ... probed partitions."""
        sample = bounded_sample(
            select_valid_vectors(queries), "vec_id", max_queries, seed=1
        ).toDF("query_id", "query")
        sample, dimensions = sample.toArrow().sort_by("query_id"), self.dimensions

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from top_k_matches(
                    sample, pa.Table.from_batches([batch]), dimensions, k
                ).to_batches()

        ground_truth = _top_k_per_query(
            self.rows.mapInArrow(search_brute_force, MATCH_SCHEMA), k
        ).toArrow()
        if not len(ground_truth):
            return np.ones(len(self.sizes))
        probe_ranks = self.router.ranked_parts(
            as_matrix(sample["query"], dimensions)
        ).argsort(axis=1)
        hit_ranks = probe_ranks[
            sample["query_id"].to_numpy().searchsorted(ground_truth["query_id"]),
            ground_truth["part"],
        ]
        return np.bincount(hit_ranks, minlength=len(self.sizes)).cumsum() / len(
            hit_ranks
        )

    def search(
        self, queries: DataFrame, k: int, probes: int, block_rows: int = 4096
    ) -> DataFrame:
        """Find each query's top `k` matches in its `probes` most probable partitions, excluding its own id.

        Returns `query_id`, a 1-based `rank`, `vec_id` and the exact inner product `score`, with ties broken by
        the smaller id. Extra partitions are probed if the first `probes` contain too few vectors. To handle skew,
        a partition's vectors and queries are cogrouped in blocks of about `block_rows` rows each.
        """
        query_df = select_valid_vectors(queries).toDF("query_id", "query")
        routed_df = stored(
            query_df.withColumn("part", self._probed_parts(k, probes))
        ).withColumn("part", F.explode("part"))
        num_vector_blocks, num_query_blocks = (
            _lookup_by_partition(sizes // block_rows + 1)
            for sizes in (
                self.sizes,
                _count_rows_per_partition(routed_df, len(self.sizes)),
            )
        )
        group_keys = ["part", "vector_block", "query_block"]
        dimensions = self.dimensions
        salted_queries = routed_df.withColumn(
            "query_block", _assign_block(num_query_blocks, "query_id")
        )
        salted_vectors = self.rows.withColumn(
            "vector_block", _assign_block(num_vector_blocks, "vec_id")
        )
        matches = (
            salted_queries.withColumn(
                "vector_block", _explode_blocks(num_vector_blocks)
            )
            .groupBy(*group_keys)
            .cogroup(
                salted_vectors.withColumn(
                    "query_block", _explode_blocks(num_query_blocks)
                ).groupBy(*group_keys)
            )
            .applyInArrow(
                lambda query_block, vector_block: top_k_matches(
                    query_block, vector_block, dimensions, k
                ),
                MATCH_SCHEMA,
            )
        )
        return _top_k_per_query(matches.drop("part"), k).selectExpr(
            "query_id", "place AS rank", "vec_id", "score"
        )

    def _probed_parts(self, k: int, probes: int) -> Column:
        router = self.router
        sizes = self.sizes
        dimensions = self.dimensions

        def route_batch(queries: pa.Array) -> pa.Array:
            ranked = router.ranked_parts(as_matrix(queries, dimensions))
            counts = sizes[ranked]
            is_probed = (counts > 0) & (
                (np.arange(len(sizes)) < probes) | (counts.cumsum(axis=1) - counts <= k)
            )
            return as_lists(
                ranked[is_probed].astype(np.int32),
                lengths_to_offsets(is_probed.sum(axis=1)),
            )

        @F.arrow_udf("array<int>")
        def route_queries(queries: pa.Array) -> pa.Array:
            batch_size = _RANKS_PER_BATCH // len(sizes)
            return pa.concat_arrays(
                [
                    route_batch(queries[start : start + batch_size])
                    for start in range(0, len(queries), batch_size)
                ]
            )

        return route_queries("query")


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.95,
    parts: int | None = None,
) -> DataFrame:
    """Build an index, estimate the number of probes needed to reach `target_recall`, and run `search` with it."""
    index = PartitionIndex.build(vectors, parts)
    recall = index.recall_by_probes(queries, k)
    probes = int(recall[:-1].searchsorted(target_recall)) + 1
    _LOG.info(
        "Probing %d of %d parts, for a measured recall of %.3f.",
        probes,
        len(recall),
        recall[probes - 1],
    )
    return index.search(queries, k, probes)


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the `vec_id` and `embedding` of valid rows, deduplicated by id."""
    is_finite = F.forall(
        "embedding", lambda value: (F.abs(value) < math.inf).eqNullSafe(True)
    )
    valid_df = vectors.where(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)


def _count_rows_per_partition(df: DataFrame, parts: int) -> np.ndarray:
    counts = dict(df.groupBy("part").count().collect())
    return np.array([counts.get(part, 0) for part in range(parts)])


def _lookup_by_partition(values: np.ndarray) -> Column:
    """Look up `values[part]` for each row. JSON encoding sends a long list to the JVM in a single call."""
    return F.from_json(F.lit(str(values.tolist())), "array<long>")[F.col("part")]


def _assign_block(num_blocks: Column, id_column: str) -> Column:
    return F.pmod(F.xxhash64(id_column), num_blocks).cast("int")


def _explode_blocks(num_blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), (num_blocks - 1).cast("int")))
