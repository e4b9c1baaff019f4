"""Compute exact inner products between a block of queries and a block of vectors."""

import numpy as np
import pyarrow as pa

MATCH_SCHEMA = "query_id long, vec_id long, part int, score double"

_SCORES_PER_BATCH = 1 << 21


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row each, zero-padded or truncated to `dimensions` columns."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def top_k_matches(
    queries: pa.Table, block: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each query's top `k` matches in the block as `MATCH_SCHEMA` rows.

    Self-matches are excluded, and ties are broken by the smaller id.
    """
    if not len(queries) or not len(block):
        return _build_match_table(*np.empty((4, 0)))
    block = block.sort_by("vec_id")
    vectors = as_matrix(block["embedding"], dimensions)
    indices = _limit_duplicates(vectors, k + 1)
    vectors = vectors[indices]
    vec_ids = block["vec_id"].to_numpy()[indices]
    parts = block["part"].to_numpy()[indices]

    match_tables = []
    for batch in queries.combine_chunks().to_batches(
        max(_SCORES_PER_BATCH // len(vectors), 1)
    ):
        query_ids = batch["query_id"].to_numpy()
        rows, columns, scores = _top_k_scores(
            as_matrix(batch["query"], dimensions),
            vectors,
            query_ids[:, None] == vec_ids,
            k,
        )
        match_tables.append(
            _build_match_table(
                query_ids[rows], vec_ids[columns], parts[columns], scores
            )
        )
    return pa.concat_tables(match_tables)


def _limit_duplicates(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the row indices of each vector's first `max_copies` occurrences. Later ones always lose the tie-break."""
    row_bytes = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.shape[1] * vectors.itemsize}")
        .ravel()
    )
    group_ids = np.unique(row_bytes, return_inverse=True)[1]
    order = group_ids.argsort(kind="stable")
    return np.sort(
        order[
            np.arange(len(order)) - group_ids[order].searchsorted(group_ids[order])
            < max_copies
        ]
    )


def _top_k_scores(
    queries: np.ndarray, vectors: np.ndarray, is_excluded: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query indices, vector indices and scores of each query's top `k` matches.

    Rounding in a matrix product varies by position, which would break ties arbitrarily. The product is therefore
    only used to select candidates, within an error tolerance, and these are rescored in a fixed summation order.
    """
    approx_scores = queries @ vectors.T
    approx_scores[is_excluded] = -np.inf
    kth = max(len(vectors) - k, 0)
    score_bound = (
        np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    )
    threshold = (
        np.partition(approx_scores, kth, axis=1)[:, kth]
        - 4 * vectors.shape[1] * np.finfo(float).eps * score_bound
    )
    rows, columns = ((approx_scores >= threshold[:, None]) & ~is_excluded).nonzero()

    scores = np.zeros(len(rows))
    for query_component, vector_component in zip(queries.T, vectors.T):
        scores += query_component[rows] * vector_component[columns]
    order = np.lexsort([-scores, rows])
    top_indices = order[np.arange(len(rows)) - rows.searchsorted(rows) < k]
    return rows[top_indices], columns[top_indices], scores[top_indices]


def _build_match_table(
    query_ids: np.ndarray, vec_ids: np.ndarray, parts: np.ndarray, scores: np.ndarray
) -> pa.Table:
    columns = [
        query_ids.astype(np.int64),
        vec_ids.astype(np.int64),
        parts.astype(np.int32),
        scores,
    ]
    return pa.table(columns, ["query_id", "vec_id", "part", "score"])
