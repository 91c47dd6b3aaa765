"""Tests for pruned nearest-neighbor search against a brute-force baseline."""

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.functions.kernels.dense import find_nearest_centroids
from tallyworks.operators.nearest import TaskSize

TASK_SIZES = [
    TaskSize(),
    TaskSize(targets=25, queries=40),
    TaskSize(targets=4, queries=30),
]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_probes_more_cells_when_nearest_cells_are_too_small():
    centroids = normalize_rows(np.array([[1, 0], [1, 1], [0, 1], [-1, 0.0]]))
    cell_sizes = np.array([1, 0, 9, 9])
    assert find_nearest_centroids(
        pa.array([[1.0, 0.0]]), centroids, cell_sizes, 1, 3
    ).to_pylist() == [[0, 1, 2]]
