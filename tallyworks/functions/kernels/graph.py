"""Cascading node removal (k-core peeling) within a bounded graph partition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def follow_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Iteratively prune nodes below their minimum degree and yield them as ``(side, id)``.

    The input is a subset of the edges, as ``(user_id, item_id, user_spare, item_spare)``. The
    ``*_spare`` columns hold each node's slack: how many edges it can lose without being pruned.
    """
    if not (batches := list(batches)):
        return
    edges, sides = pa.Table.from_batches(batches), {}
    for side in ("user", "item"):
        ids, rows, node_idx = np.unique(
            edges[f"{side}_id"], return_index=True, return_inverse=True
        )
        sides[side] = ids, node_idx, edges[f"{side}_spare"].to_numpy()[rows]
    active = np.arange(edges.num_rows)
    while (
        drop_mask := np.any(
            [slack[node_idx[active]] < 0 for _, node_idx, slack in sides.values()], 0
        )
    ).any():
        for _, node_idx, slack in sides.values():
            np.subtract.at(slack, node_idx[active[drop_mask]], 1)
        active = active[~drop_mask]
    for side, (ids, _, slack) in sides.items():
        pruned_ids = ids[slack < 0].astype(np.int64)
        yield pa.record_batch(
            [pa.repeat(side, len(pruned_ids)), pruned_ids], names=["side", "id"]
        )
