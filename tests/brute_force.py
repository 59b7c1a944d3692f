"""Brute-force NumPy reference implementations of the models, written independently of the library."""

import math

import numpy as np


def z_scores(values: np.ndarray) -> np.ndarray:
    has_variance = values.min(axis=0) < values.max(axis=0)
    return np.where(
        has_variance,
        (values - values.mean(axis=0)) / np.where(has_variance, values.std(axis=0), 1),
        0,
    )


def average_path_length(num_rows: int) -> float:
    return (
        num_rows - 1.0
        if num_rows <= 2
        else 2 * (math.log(num_rows - 1) + 0.5772156649015329)
        - 2 * (num_rows - 1) / num_rows
    )


def isolation_forest_scores(
    points: np.ndarray,
    trees: int,
    training_points: np.ndarray | None = None,
    sample_rows: int = 256,
):
    """Score ``points`` with an isolation forest fitted on ``training_points``, which defaults to ``points``."""
    rng = np.random.default_rng(1)
    training_points = points if training_points is None else training_points
    sample_size = min(sample_rows, len(training_points))
    path_lengths = np.zeros(len(points))

    def grow_tree(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        splittable_columns = np.flatnonzero(sample.min(axis=0) < sample.max(axis=0))
        if depth == math.ceil(math.log2(max(sample_size, 2))) or not len(
            splittable_columns
        ):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        column = splittable_columns[rng.integers(len(splittable_columns))]
        low = sample[:, column].min()
        high = sample[:, column].max()
        threshold = min(rng.uniform(low, high), np.nextafter(high, low))
        grow_tree(
            sample[sample[:, column] <= threshold],
            indices[points[indices, column] <= threshold],
            depth + 1,
        )
        grow_tree(
            sample[sample[:, column] > threshold],
            indices[points[indices, column] > threshold],
            depth + 1,
        )

    for _ in range(trees):
        grow_tree(
            training_points[rng.permutation(len(training_points))[:sample_size]],
            np.arange(len(points)),
            0,
        )
    return (
        2 ** (-path_lengths / trees / average_path_length(sample_size))
        if sample_size > 1
        else np.array([0.5])
    )


def find_nearest_neighbors(points: np.ndarray, k: int) -> list[list[int]]:
    """Return the indices of each point's k nearest neighbors, including itself, breaking ties by lowest index."""
    distances = (
        np.sqrt(((points - point) ** 2).sum(axis=1)).round(9) for point in points
    )
    return [np.argsort(row, kind="stable")[:k].tolist() for row in distances]


def best_k_means_cost(points: np.ndarray, k: int, num_runs: int = 10) -> float:
    rng = np.random.default_rng(1)

    def squared_distances(centroids) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    def run_k_means() -> float:
        centroids = [points[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = squared_distances(centroids).min(axis=1)
            centroids.append(points[rng.choice(len(points), p=weights / weights.sum())])
        for _ in range(40):
            labels = squared_distances(centroids).argmin(axis=1)
            centroids = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
        return squared_distances(centroids).min(axis=1).sum()

    return min(run_k_means() for _ in range(num_runs))
