"""Test Jaccard similarity between sets using their differences from a common pivot.

At a threshold of p percent, a set of n shingles with d differences from the pivot has a slack of
``(100 - p) * n - (100 + p) * d``. Two sets are linked if and only if the sum of their slacks, plus
``2 * (100 + p)`` per shared difference, is non-negative.
"""

import numpy as np
import pyarrow as pa

_SHINGLES_PER_CHUNK = 1024


def slack(n_shingles: int, n_differences: int, min_percent: int) -> int:
    return (100 - min_percent) * n_shingles - (100 + min_percent) * n_differences


def _intersection_sizes(lists: pa.ListArray, n_left: int) -> np.ndarray:
    """Return pairwise intersection sizes between the first ``n_left`` lists and the rest."""
    encoded = lists.flatten().dictionary_encode()
    values = encoded.indices.to_numpy()
    list_indices = lists.value_parent_indices().to_numpy()
    common_values = np.intersect1d(
        values[list_indices < n_left], values[list_indices >= n_left]
    )
    positions = np.flatnonzero(np.isin(values, common_values))
    positions = positions[np.argsort(values[positions])]
    list_indices = list_indices[positions]
    columns = np.searchsorted(common_values, values[positions])
    overlaps = np.zeros((n_left, len(lists) - n_left), np.int64)
    for start in range(0, len(common_values), _SHINGLES_PER_CHUNK):
        width = min(_SHINGLES_PER_CHUNK, len(common_values) - start)
        chunk = slice(*np.searchsorted(columns, [start, start + width]))
        membership = np.zeros((len(lists), width), np.float32)
        membership[list_indices[chunk], columns[chunk] - start] = 1
        overlaps += (membership[:n_left] @ membership[n_left:].T).astype(np.int64)
    return overlaps


def count_borderline_links(
    low_slack_sets: pa.Table, candidates: pa.Table, min_percent: int
) -> pa.Table:
    """Return ``(node, n_links)`` for cross-table pairs that only link through shared differences.

    A pair is counted only if its lower set, ordered by slack then node, is in ``low_slack_sets``.
    """
    combined = pa.concat_tables([low_slack_sets, candidates])
    nodes, slacks, n_rows = (
        combined[name].to_numpy() for name in ("node", "slack", "n_rows")
    )
    a = slice(len(low_slack_sets))
    b = slice(len(low_slack_sets), None)
    n_links = np.zeros(len(combined), np.int64)
    if len(low_slack_sets) and len(candidates):
        overlaps = _intersection_sizes(
            combined["differences"].combine_chunks(), len(low_slack_sets)
        )
        slack_sum = slacks[b] + slacks[a, None]
        slack_diff = slacks[b] - slacks[a, None]
        is_ordered = (slack_diff > 0) | (slack_diff == 0) & (nodes[b] > nodes[a, None])
        is_linked = (
            is_ordered
            & (slack_sum < 0)
            & (slack_sum + 2 * (100 + min_percent) * overlaps >= 0)
        )
        n_links[a], n_links[b] = is_linked @ n_rows[b], n_rows[a] @ is_linked
    return pa.table({"node": nodes, "n_links": n_links}).filter(n_links > 0)
