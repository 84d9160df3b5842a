"""Learns a partitioning of a vector space from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A lightweight classifier
then generalises to the whole space by predicting which partitions contain a given vector's neighbours.
"""

from dataclasses import dataclass

import numpy as np

_ROW_BATCH_SIZE = 256
_SMOOTHING_STEPS, _REFINEMENTS = 12, 8
_TRAINING_STEPS = 600
_LEARNING_RATE = 0.5
_MOMENTUM = 0.9
_WEIGHT_DECAY = 1e-6


@dataclass(frozen=True)
class PartitionRouter:
    """A softmax classifier that routes vectors to partitions."""

    centre: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def log_odds(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) @ self.weights + self.biases

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return the partition ids for each vector in descending order of probability."""
        return np.argsort(-self.log_odds(vectors), axis=1, kind="stable")


def fit_router(sample: np.ndarray, num_partitions: int, degree: int) -> PartitionRouter:
    """Fit a router to a balanced partitioning of the sample's k-NN graph, with k = `degree`."""
    centre = np.median(sample, axis=0)
    scale = np.median(np.linalg.norm(sample - centre, axis=1)) or 1.0
    points = (sample - centre) / scale
    neighbours = build_knn_graph(points, degree)
    assignments = partition_graph(points, neighbours, num_partitions)
    weights = _fit_softmax(
        points, np.column_stack([assignments, assignments[neighbours]]), num_partitions
    )
    return PartitionRouter(centre, weights[:-1] / scale, weights[-1])


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each point's nearest neighbours, excluding the point itself."""
    degree = min(degree, len(points) - 1)
    squared_norms = (points**2).sum(axis=1)
    neighbour_batches = []
    for start in range(0, len(points), _ROW_BATCH_SIZE):
        distances = (
            squared_norms - 2 * points[start : start + _ROW_BATCH_SIZE] @ points.T
        )
        np.fill_diagonal(distances[:, start:], np.inf)
        neighbour_batches.append(
            np.argpartition(distances, degree, axis=1)[:, :degree].copy()
        )
    return np.concatenate(neighbour_batches)


def partition_graph(
    points: np.ndarray, neighbours: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign each point to a partition by recursive graph bisection. Partition sizes differ by at most one."""
    assignments = np.zeros(len(points), int)

    def split_subgraph(
        nodes: np.ndarray, edges: np.ndarray, first_id: int, count: int
    ) -> None:
        if count == 1:
            assignments[nodes] = first_id
            return
        half = count // 2
        is_left = _bisect(points[nodes], edges, len(nodes) * half // count)
        for mask, child_first_id, child_count in (
            (is_left, first_id, half),
            (~is_left, first_id + half, count - half),
        ):
            split_subgraph(
                nodes[mask],
                (mask.cumsum() - 1)[edges[mask[edges].all(axis=1)]],
                child_first_id,
                child_count,
            )

    directed_edges = np.column_stack(
        [np.repeat(np.arange(len(points)), neighbours.shape[1]), neighbours.ravel()]
    )
    split_subgraph(
        np.arange(len(points)),
        np.concatenate([directed_edges, directed_edges[:, ::-1]]),
        0,
        num_partitions,
    )
    return assignments


def _bisect(points: np.ndarray, edges: np.ndarray, left_size: int) -> np.ndarray:
    """Return a boolean mask that selects `left_size` nodes with a small edge cut.

    Smoothing the first principal component over graph neighbours approximates the Fiedler vector. The
    split along that vector is then refined by repeatedly smoothing the assignments and splitting again.
    """
    sources, targets = edges.T
    degrees = np.bincount(sources, minlength=len(points)) + 1
    centred = points - points.mean(axis=0)
    signal = centred[:, centred.var(axis=0).argmax()]
    for _ in range(_SMOOTHING_STEPS):
        signal = centred @ (signal @ centred)
        signal /= np.abs(signal).max() or 1.0
    for steps in (_SMOOTHING_STEPS, *[2] * _REFINEMENTS):
        for _ in range(steps):
            signal = (
                signal + np.bincount(sources, signal[targets], len(points))
            ) / degrees
        order = np.argsort(signal, kind="stable")
        signal[order[:left_size]], signal[order[left_size:]] = 0, 1
    return signal == 0


def _fit_softmax(
    points: np.ndarray, labels: np.ndarray, num_classes: int
) -> np.ndarray:
    """Fit a softmax classifier to each point's label distribution. Return the weights, with biases in the last row."""
    inputs = np.column_stack([points, np.ones(len(points))])
    weights, first_moment, second_moment = np.zeros((3, inputs.shape[1], num_classes))
    rng = np.random.default_rng(0)
    for step in range(_TRAINING_STEPS):
        batch = rng.integers(len(inputs), size=_ROW_BATCH_SIZE)
        logits = inputs[batch] @ weights
        errors = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        np.subtract.at(
            errors, (np.arange(len(batch))[:, None], labels[batch]), 1 / labels.shape[1]
        )
        # Normalise each input to unit length so that outliers cannot dominate the gradient.
        unit_inputs = inputs[batch] / np.linalg.norm(
            inputs[batch], axis=1, keepdims=True
        )
        gradient = unit_inputs.T @ errors / len(batch) + _WEIGHT_DECAY * weights
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (gradient**2 - second_moment) / min(step + 1, 100)
        weights -= (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-12)
        )
    return weights
