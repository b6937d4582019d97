"""Learn a vector space partitioning from a bounded sample, using a balanced cut of its k-NN graph and a classifier."""

from dataclasses import dataclass
from math import ceil

import numpy as np

from ledgerpost.llm.batches import positions_in_runs
from ledgerpost.llm.vectors import squared_norms, tile_slices

_GRAPH_NEIGHBOURS = 10
_IMBALANCE = 0.1
_REFINEMENTS = 30

_HIDDEN_UNITS = 128
_TRAINING_STEPS = 1500
_ROWS_PER_STEP = 256
_LEARNING_RATE = 0.1
_MOMENTUM = 0.9
_WEIGHT_DECAY = 1e-3

# Clip standardised features to this magnitude so that a few outliers cannot dominate training.
_FEATURE_LIMIT = 16


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that scores how likely each partition is to contain a vector's neighbours."""

    centre: np.ndarray
    scale: float
    layers: tuple[np.ndarray, np.ndarray]

    @property
    def partitions(self) -> int:
        return self.layers[1].shape[1]

    @property
    def width(self) -> int:
        return len(self.centre)

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return _forward(
            self.layers, _with_bias(_standardise(vectors, self.centre, self.scale))
        )[1]

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return the partition ids for each vector in descending order of probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def fit_router(sample: np.ndarray, num_partitions: int, seed: int = 0) -> Router:
    """Partition the sample's k-NN graph and learn the partition distribution of each point and its neighbours."""
    dim = sample.shape[1]
    if num_partitions == 1:
        return Router(np.zeros(dim), 1.0, (np.zeros((dim + 1, 1)), np.zeros((2, 1))))
    rng = np.random.default_rng(seed)
    centre = np.median(sample, axis=0)
    deviations = np.sqrt(squared_norms(sample - centre) / dim)
    scale = float(np.median(deviations[deviations > 0])) if deviations.any() else 1.0
    points = _standardise(sample, centre, scale).astype(np.float32)

    neighbours = build_neighbour_graph(points, _GRAPH_NEIGHBOURS)
    labels = balanced_cut(
        neighbours, bisect(points, num_partitions), num_partitions, rng
    )
    neighbour_labels = labels[np.column_stack([np.arange(len(points)), neighbours])]
    return Router(
        centre, scale, _train(_with_bias(points), neighbour_labels, num_partitions, rng)
    )


def build_neighbour_graph(points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest neighbours, excluding the point itself."""
    k = min(k, len(points) - 1)
    half_norms = (squared_norms(points) / 2).astype(points.dtype)
    neighbours = np.empty((len(points), k), np.int64)
    for tile in tile_slices(len(points), len(points)):
        cost = half_norms - points[tile] @ points.T
        np.fill_diagonal(cost[:, tile], np.inf)
        neighbours[tile] = np.argpartition(cost, k - 1, axis=1)[:, :k]
    return neighbours


def bisect(points: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign points to equal-sized partitions by recursive bisection along the first principal component."""
    labels = np.zeros(len(points), np.int64)
    if num_partitions > 1:
        centred = points - points.mean(axis=0)
        projections = centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
        lower_partitions = num_partitions // 2
        lower, upper = np.split(
            projections.argsort(kind="stable"),
            [len(points) * lower_partitions // num_partitions],
        )
        labels[lower] = bisect(points[lower], lower_partitions)
        labels[upper] = lower_partitions + bisect(
            points[upper], num_partitions - lower_partitions
        )
    return labels


def balanced_cut(
    neighbours: np.ndarray,
    initial_labels: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Reduce the edge cut by moving nodes to the partition with most of their neighbours, keeping sizes balanced."""
    labels = initial_labels.copy()
    nodes = np.arange(len(initial_labels))
    src = np.repeat(nodes, neighbours.shape[1])
    src, dst = np.concatenate([src, neighbours.ravel()]), np.concatenate(
        [neighbours.ravel(), src]
    )
    min_size = int((1 - _IMBALANCE) * len(nodes) / num_partitions)
    max_size = ceil((1 + _IMBALANCE) * len(nodes) / num_partitions)
    for _ in range(_REFINEMENTS):
        votes = np.bincount(
            src * num_partitions + labels[dst], minlength=len(nodes) * num_partitions
        ).reshape(-1, num_partitions)
        best_labels = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[nodes, labels]
        # Only a random half may move per iteration, otherwise two neighbours could keep swapping partitions.
        candidates = np.flatnonzero((gain > 0) & (rng.random(len(nodes)) < 0.5))
        candidates = candidates[np.argsort(-gain[candidates], kind="stable")]
        sizes = np.bincount(labels, minlength=num_partitions)
        candidates = candidates[
            _within_quota(best_labels[candidates], max_size - sizes)
        ]
        candidates = candidates[_within_quota(labels[candidates], sizes - min_size)]
        labels[candidates] = best_labels[candidates]
    return labels


def _within_quota(partition_ids: np.ndarray, quota: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first ``quota[p]`` entries for each partition ``p``, in input order."""
    ranks = np.empty(len(partition_ids), np.int64)
    ranks[partition_ids.argsort(kind="stable")] = positions_in_runs(
        np.bincount(partition_ids)
    )
    return ranks < quota[partition_ids]


def _train(
    inputs: np.ndarray,
    neighbour_labels: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, ...]:
    """Minimise cross-entropy against each input's ``neighbour_labels`` using mini-batch SGD with momentum."""
    shapes = (inputs.shape[1], _HIDDEN_UNITS), (_HIDDEN_UNITS + 1, num_partitions)
    layers = tuple(
        rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32) for shape in shapes
    )
    velocities = [np.zeros_like(layer) for layer in layers]
    for step in range(_TRAINING_STEPS):
        batch = rng.integers(len(inputs), size=_ROWS_PER_STEP)
        hidden, logits = _forward(layers, inputs[batch])
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        np.subtract.at(
            error,
            (np.arange(len(batch))[:, None], neighbour_labels[batch]),
            1 / neighbour_labels.shape[1],
        )
        hidden_error = (error @ layers[1][:-1].T) * (hidden[:, :-1] > 0)
        for layer, velocity, gradient in zip(
            layers, velocities, (inputs[batch].T @ hidden_error, hidden.T @ error)
        ):
            velocity *= _MOMENTUM
            velocity += gradient / len(batch) + _WEIGHT_DECAY * layer
            layer -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * velocity
    return layers


def _forward(
    layers: tuple[np.ndarray, np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = _with_bias(np.maximum(inputs @ layers[0], 0))
    return hidden, hidden @ layers[1]


def _standardise(vectors: np.ndarray, centre: np.ndarray, scale: float) -> np.ndarray:
    return np.clip((vectors - centre) / scale, -_FEATURE_LIMIT, _FEATURE_LIMIT)


def _with_bias(values: np.ndarray) -> np.ndarray:
    return np.column_stack([values, np.ones(len(values), values.dtype)])
