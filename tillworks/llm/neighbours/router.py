"""Learn a partitioning of the vector space from a bounded sample.

The sample's k-nearest-neighbour graph is split into balanced partitions that keep neighbours together. A small
classifier is then trained to predict the partition of any vector (Dong, Indyk, Razenshteyn and Wagner, "Learning
space partitions for nearest neighbor search", 2020).
"""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import cached_property

import numpy as np

GRAPH_DEGREE = 16
# Maximum fraction by which a partition may exceed the mean partition size.
MAX_IMBALANCE = 0.05

_REFINEMENT_STEPS = 20
_TRAINING_STEPS = 60
_GRAPH_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class Router:
    """A softmax classifier that predicts which partitions contain the neighbours of an L2-normalised vector."""

    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_partitions: int) -> "Router":
        """Fit a router with `num_partitions` partitions, capped at the number of distinct normalised vectors."""
        points = np.unique(_l2_normalise(sample), axis=0)
        num_partitions = max(min(num_partitions, len(points)), 1)
        if num_partitions == 1:
            return cls.undivided(sample.shape[1])
        graph = build_knn_graph(points, min(GRAPH_DEGREE, len(points) - 1))
        labels = partition_graph(points, graph, num_partitions)
        # Train on soft labels that include the neighbours' partitions, since those are what a query must probe.
        targets = _count_node_labels(
            np.arange(len(points))[:, None],
            np.column_stack([labels, labels[graph]]),
            num_partitions,
        )
        return cls(
            *_fit_softmax(
                points,
                (targets / targets.sum(axis=1, keepdims=True)).astype(np.float32),
            )
        )

    @classmethod
    def undivided(cls, dimensions: int) -> "Router":
        """Create a router with a single partition."""
        return cls(np.zeros((dimensions, 1)), np.zeros(1))

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return the unnormalised log-probability of each partition for each vector."""
        return _l2_normalise(vectors) @ self.weights + self.biases


@dataclass(frozen=True)
class RouterTree:
    """A two-level router with one branch router per root partition. Leaf partitions are numbered consecutively."""

    root: Router
    branches: Sequence[Router]

    @cached_property
    def offsets(self) -> np.ndarray:
        """The id of each branch's first partition, followed by the total partition count."""
        return np.cumsum([0, *(len(branch.biases) for branch in self.branches)])

    def likeliest_parts(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition within each vector's most probable branch."""
        branch_ids = self.root.logits(vectors).argmax(axis=1)
        partition_ids = self.offsets[branch_ids]
        for i in np.unique(branch_ids):
            partition_ids[branch_ids == i] += (
                self.branches[i].logits(vectors[branch_ids == i]).argmax(axis=1)
            )
        return partition_ids

    def ranked_parts(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, sorted by descending probability."""
        logits = self._all_branches.logits(vectors)
        sizes = np.diff(self.offsets)
        branch_shifts = self.root.logits(vectors) - np.logaddexp.reduceat(
            logits, self.offsets[:-1], axis=1
        )
        return np.argsort(
            -(logits + branch_shifts.repeat(sizes, axis=1)), axis=1, kind="stable"
        )

    @cached_property
    def _all_branches(self) -> Router:
        return Router(
            *(np.hstack(arrays) for arrays in zip(*map(astuple, self.branches)))
        )


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each point's `degree` nearest neighbours by inner product, excluding itself."""
    graph = np.empty((len(points), degree), np.int64)
    for start in range(0, len(points), _GRAPH_ROWS_PER_BATCH):
        scores = points[start : start + _GRAPH_ROWS_PER_BATCH] @ points.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        graph[start : start + len(scores)] = scores.argpartition(-degree, axis=1)[
            :, -degree:
        ]
    return graph


def partition_graph(
    points: np.ndarray, graph: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign points to partitions by recursive bisection, then refine with size-constrained label propagation."""
    labels = np.zeros(len(points), np.int64)
    stack = [(np.arange(len(points)), 0, num_partitions)]
    while stack:
        members, first_label, count = stack.pop()
        labels[members] = first_label
        if count > 1:
            ordered = members[
                np.argsort(
                    points[members] @ _first_principal_axis(points[members]),
                    kind="stable",
                )
            ]
            half = count // 2
            split_index = len(members) * (count // 2) // count
            stack += [
                (ordered[:split_index], first_label, half),
                (ordered[split_index:], first_label + half, count - half),
            ]

    nodes = np.arange(len(points))
    rng = np.random.default_rng(0)
    capacity = math.ceil((1 + MAX_IMBALANCE) * len(points) / num_partitions)
    sources = nodes.repeat(graph.shape[1])
    targets = graph.ravel()
    sources, targets = np.concatenate([sources, targets]), np.concatenate(
        [targets, sources]
    )
    for _ in range(_REFINEMENT_STEPS):
        votes = _count_node_labels(sources, labels[targets], num_partitions)
        best_labels = votes.argmax(axis=1)
        gains = votes[nodes, best_labels] - votes[nodes, labels]
        # Consider only a random half of the nodes per step, so neighbours don't oscillate between partitions.
        candidates = np.flatnonzero((gains > 0) & (rng.random(len(nodes)) < 0.5))
        sizes = np.bincount(labels, minlength=num_partitions)
        for node in candidates[np.argsort(-gains[candidates], kind="stable")]:
            if sizes[best_labels[node]] < capacity:
                sizes[labels[node]] -= 1
                sizes[best_labels[node]] += 1
                labels[node] = best_labels[node]
    return labels


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _first_principal_axis(points: np.ndarray) -> np.ndarray:
    """Approximate the first principal axis by power iteration."""
    centred = points - points.mean(axis=0)
    direction = centred[0]
    for _ in range(10):
        direction = centred.T @ (centred @ direction)
        direction /= np.linalg.norm(direction) + 1e-30
    return direction


def _count_node_labels(
    nodes: np.ndarray, labels: np.ndarray, num_labels: int
) -> np.ndarray:
    """Count the occurrences of each (node, label) pair."""
    return np.bincount(
        (nodes * num_labels + labels).ravel(), minlength=(nodes.max() + 1) * num_labels
    ).reshape(-1, num_labels)


def _fit_softmax(
    points: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit softmax weights and biases by minimising cross-entropy with Adam on standardised points."""
    centre = points.mean(axis=0)
    scale = np.sqrt(points.var(axis=0).sum()) + 1e-12
    features = np.column_stack(
        [
            (points - centre) / scale,
            np.full(len(points), points.shape[1] ** -0.5, np.float32),
        ]
    )
    weights, first_moment, second_moment = np.zeros(
        (3, features.shape[1], targets.shape[1]), np.float32
    )
    for step in range(1, _TRAINING_STEPS + 1):
        logits = features @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = features.T @ (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        )
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        weights -= (
            0.2
            * first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
    coefficients = weights[:-1].astype(np.float64) / scale
    return coefficients, weights[-1] * features[0, -1] - centre @ coefficients
