"""Itemset support counting using bitmaps with one bit per basket."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_WORDS_PER_CHUNK = 1 << 16


def item_bitmaps(likes: pa.Table) -> pa.Table:
    """Encode a group of users as one row of sorted ``item_ids`` and per-item user ``bitmaps``."""
    user_ids, user_idx = np.unique(likes["user_id"].to_numpy(), return_inverse=True)
    item_ids, item_idx = np.unique(likes["item_id"].to_numpy(), return_inverse=True)
    bitmaps = np.zeros((len(item_ids), -(-len(user_ids) // 64)), np.int64)
    np.bitwise_or.at(bitmaps, (item_idx, user_idx // 64), 1 << user_idx % 64)
    item_ids_array = pa.array([item_ids], pa.list_(likes["item_id"].type))
    return pa.table({"item_ids": item_ids_array, "bitmaps": [bitmaps.tobytes()]})


def _popcount_per_row(words: np.ndarray) -> np.ndarray:
    """Count set bits per row (SWAR): sum 2-, 4- and 8-bit groups, then multiply to sum bytes."""
    words = words - (words >> 1 & 0x5555555555555555)
    words = (words & 0x3333333333333333) + (words >> 2 & 0x3333333333333333)
    words = words + (words >> 4) & 0x0F0F0F0F0F0F0F0F
    return (words * 0x0101010101010101 >> 56).sum(axis=1)


def count_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``(items, freq)`` support counts for the candidate itemsets that occur.

    Each input row is an ``item_bitmaps`` row plus ``candidates``, a list of equal-size itemsets.
    """
    for batch in batches:
        for ids, bits, candidates in zip(
            batch["item_ids"], batch["bitmaps"], batch["candidates"]
        ):
            item_ids = ids.values.to_numpy(zero_copy_only=False)
            itemsets = candidates.values
            bitmaps = np.frombuffer(bits.as_py(), np.uint64).reshape(len(item_ids), -1)
            candidate_items = (
                itemsets.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(itemsets), -1)
            )
            rows = np.searchsorted(item_ids, candidate_items).clip(
                max=len(item_ids) - 1
            )
            counts = np.empty(len(itemsets), np.int64)
            step = _WORDS_PER_CHUNK // bitmaps.shape[1] + 1
            for start in range(0, len(itemsets), step):
                intersection = np.bitwise_and.reduce(
                    bitmaps[rows[start : start + step].T]
                )
                counts[start : start + step] = _popcount_per_row(intersection)
            has_support = (item_ids[rows] == candidate_items).all(axis=1) & (counts > 0)
            yield pa.record_batch({"items": itemsets, "freq": counts}).filter(
                has_support
            )
