"""Batched linear algebra on low-dimensional dense vectors."""

import numpy as np
import pyarrow as pa

_CHUNK_SIZE = 1 << 20


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a float64 matrix."""
    values = pa.chunked_array(vectors).combine_chunks().flatten()
    return values.to_numpy().astype(np.float64).reshape(len(vectors), -1)


def solve_ridge(
    upper_triangles: pa.Array, rhs: pa.Array, penalties: pa.Array
) -> pa.Array:
    """Solve one symmetric linear system per row, with an L2 penalty added to the diagonal."""
    targets = _to_matrix(rhs)
    n_systems, dim = targets.shape
    rows, columns = np.triu_indices(dim)
    systems = np.empty((n_systems, dim, dim))
    systems[:, rows, columns] = systems[:, columns, rows] = _to_matrix(upper_triangles)
    systems += penalties.to_numpy()[:, None, None] * np.eye(dim)
    solutions = np.linalg.solve(systems, targets[:, :, None])
    return pa.array(list(solutions[:, :, 0].astype(np.float32)))


def _row_chunks(matrix: np.ndarray, n_targets: int) -> list[slice]:
    """Return row slices sized so their dot products with all targets fit in a few megabytes."""
    step = max(1, _CHUNK_SIZE // n_targets)
    return [slice(start, start + step) for start in range(0, len(matrix), step)]


def find_nearest_centroid(vectors: pa.Array, centroids: np.ndarray) -> pa.Array:
    """Return the index of each vector's nearest unit-norm centroid by cosine similarity."""
    matrix = _to_matrix(vectors)
    nearest = [
        (matrix[rows] @ centroids.T).argmax(axis=1)
        for rows in _row_chunks(matrix, len(centroids))
    ]
    return pa.array(np.concatenate(nearest), pa.int32())


def fit_centroids(sample: pa.Array, n_centroids: int, n_iter: int = 5) -> np.ndarray:
    """Fit unit-norm centroids with spherical k-means, initialized from the first sample vectors."""
    matrix = _to_matrix(sample)
    centroids = matrix[:n_centroids].copy()
    for _ in range(n_iter):
        np.add.at(
            centroids, find_nearest_centroid(sample, centroids).to_numpy(), matrix
        )
        centroids /= np.maximum(
            np.linalg.norm(centroids, axis=1, keepdims=True), np.finfo(float).tiny
        )
    return centroids


def find_nearest_centroids(
    vectors: pa.Array,
    centroids: np.ndarray,
    sizes: np.ndarray,
    n_probes: int,
    min_candidates: int,
) -> pa.Array:
    """Return the indices of each vector's ``n_probes`` nearest centroids.

    More centroids are added until their cluster ``sizes`` sum to at least ``min_candidates``.
    """
    matrix, results = _to_matrix(vectors), []
    for rows in _row_chunks(matrix, len(centroids)):
        order = np.argsort(-matrix[rows] @ centroids.T, axis=1)
        probe_mask = np.cumsum(sizes[order], axis=1) - sizes[order] < min_candidates
        probe_mask[:, :n_probes] = True
        offsets = np.append(0, np.cumsum(probe_mask.sum(axis=1))).astype(np.int32)
        results.append(
            pa.ListArray.from_arrays(offsets, order[probe_mask].astype(np.int32))
        )
    return pa.concat_arrays(results)


def _top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return (rows, columns) of the top ``k`` finite scores per row; ties prefer lower columns."""
    n_columns = scores.shape[1]
    threshold = np.finfo(float).min
    if n_columns > 4 * k:
        # Filter by the k-th largest of 4k block maxima, leaving little more than k scores to sort.
        maxima = np.maximum.reduceat(
            scores, np.arange(4 * k) * n_columns // (4 * k), axis=1
        )
        threshold = np.maximum(np.sort(maxima, axis=1)[:, -k, None], threshold)
    rows, columns = np.divmod(np.flatnonzero(scores >= threshold), n_columns)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_k], columns[top_k]


def top_dot_products(queries: pa.Table, targets: pa.Table, k: int) -> pa.Table:
    """Return ``(query_id, target_id, score)`` for each query's top ``k`` targets by dot product.

    Ties are broken by lowest id. A query's ``excluded`` ids are skipped and must all be present in
    ``targets``.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if queries.num_rows and targets.num_rows:
        targets = targets.sort_by("target_id")
        query_ids = queries["query_id"].to_numpy()
        target_ids = targets["target_id"].to_numpy()
        query_matrix = _to_matrix(queries["vector"])
        target_matrix = _to_matrix(targets["vector"]).T.copy()
        excluded = queries["excluded"].combine_chunks()
        for chunk in _row_chunks(query_matrix, len(target_ids)):
            scores = query_matrix[chunk] @ target_matrix
            excluded_ids = excluded[chunk]
            query_idx = np.repeat(
                np.arange(len(scores)), excluded_ids.value_lengths().fill_null(0)
            )
            scores[query_idx, np.searchsorted(target_ids, excluded_ids.flatten())] = (
                -np.inf
            )
            rows, columns = _top_k_per_row(scores, k)
            results.append(
                (query_ids[chunk][rows], target_ids[columns], scores[rows, columns])
            )
    columns = [np.concatenate(column) for column in zip(*results)]
    return pa.table(columns, names=["query_id", "target_id", "score"])
