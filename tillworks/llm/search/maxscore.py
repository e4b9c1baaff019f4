"""Term-at-a-time MaxScore within one shard, with term-pair upper bounds.

Terms are evaluated in descending weight order. Once the remaining terms together cannot bring an unseen
document up to the score threshold, their posting lists are only probed for existing candidates, which are
pruned as soon as they cannot reach it (Turtle and Flood, "Query evaluation: strategies and
optimizations", 1995). Two terms rarely have their maximum impact in the same document, so bounding a pair
by its joint maximum starts pruning earlier than summing per-term maxima (Kumar, Punera, Suel and
Vassilvitskii, "Top-k aggregation using intersections of ranked inputs", 2009).
"""

from collections.abc import Mapping, Sequence

import numpy as np

from tillworks.llm.search.postings import Shard

# A query's (term, weight) tuples, in evaluation order.
Query = Sequence[tuple[str, int]]
# Maps a sorted pair of terms to the entries of its pair list.
PairLists = Mapping[tuple[str, str], Sequence[tuple[int, int]]]


def remaining_score_bounds(
    query: Query, shard: Shard, pair_lists: PairLists
) -> list[int]:
    """Return an upper bound on the remaining terms' score at each query position, including the end.

    Each bound is the tightest combination of per-term maxima and pair bounds for adjacent terms.
    """
    term_bounds = [
        weight * shard.max_impacts[shard.list_of[term]] for term, weight in query
    ]
    bounds = [0] * (len(query) + 2)
    for pos in reversed(range(len(query))):
        bounds[pos] = term_bounds[pos] + bounds[pos + 1]
        if pos + 1 < len(query):
            (term, weight), (partner, partner_weight) = sorted(query[pos : pos + 2])
            if (entries := pair_lists.get((term, partner))) is not None:
                joint_scores = (
                    weight * impact + partner_weight * partner_impact
                    for impact, partner_impact in entries
                )
                bounds[pos] = min(
                    bounds[pos],
                    max(*term_bounds[pos : pos + 2], *joint_scores) + bounds[pos + 2],
                )
    return bounds[:-1]


def top_k_in_shard(
    query: Query, shard: Shard, pair_lists: PairLists, k: int, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard's top `k` documents (including ties) that score at least `threshold`, and their scores."""
    query = [(term, weight) for term, weight in query if term in shard.list_of]
    bounds = remaining_score_bounds(query, shard, pair_lists)
    scores = np.zeros(len(shard.doc_ids), np.int64)
    num_evaluated = 0
    while bounds[num_evaluated] >= threshold:
        (term, weight), num_evaluated = query[num_evaluated], num_evaluated + 1
        docs, impacts = shard.postings(term)
        scores[docs] += weight * impacts
        if len(docs) >= k:
            threshold = kth_highest_score(scores, k, threshold)

    candidates = np.flatnonzero(scores >= threshold - bounds[num_evaluated])
    scores = scores[candidates]
    for (term, weight), bound in zip(
        query[num_evaluated:], bounds[num_evaluated + 1 :]
    ):
        if not len(candidates):
            break
        docs, impacts = shard.postings(term)
        positions = docs[:-1].searchsorted(candidates)
        scores += weight * impacts[positions] * (docs[positions] == candidates)
        is_competitive = scores >= threshold - bound
        candidates = candidates[is_competitive]
        scores = scores[is_competitive]
    is_top_k = scores >= kth_highest_score(scores, k, threshold)
    return candidates[is_top_k], scores[is_top_k]


def kth_highest_score(scores: np.ndarray, k: int, min_score: int) -> int:
    """Return the `k`-th highest score, or `min_score` if that is higher or there are fewer than `k` scores."""
    higher_scores = scores[scores > min_score]
    return (
        int(np.partition(higher_scores, -k)[-k])
        if len(higher_scores) >= k
        else min_score
    )
