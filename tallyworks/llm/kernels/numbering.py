"""Incremental assignment of dense IDs to 64-bit keys, without keeping every batch in memory."""

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_SLOT = -1


class KeyIndexer:
    """Hash table that assigns sequential IDs from 0, growing beyond ``expected_size`` as needed."""

    def __init__(self, expected_size: int):
        self._start_afresh(expected_size)

    def __len__(self) -> int:
        return self._size

    @property
    def keys(self) -> np.ndarray:
        """The distinct keys seen so far, ordered by ID."""
        return self._keys[: self._size]

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return the ID of each key, assigning new IDs to unseen keys."""
        if self._size + len(keys) > len(self._keys):
            self._grow(self._size + len(keys))
        slots = self._first_places(keys)
        ids = self._table.take(slots, mode="wrap")
        pending = np.flatnonzero(
            (self._keys.take(ids, mode="clip") != keys) | (ids == _EMPTY_SLOT)
        )
        keys = keys.take(pending)
        slots = slots.take(pending)
        while len(pending):
            self._claim(keys, slots)
            ids[pending] = probed_ids = self._table.take(slots)
            collisions = np.flatnonzero(self._keys.take(probed_ids) != keys)
            pending = pending.take(collisions)
            keys = keys.take(collisions)
            slots = self._next(slots[collisions])
        return ids

    def _start_afresh(self, n_keys: int) -> None:
        # The load factor never exceeds 0.5, which keeps probe sequences short.
        self._bits, self._size = n_keys.bit_length() + 1, 0
        self._table = np.full(1 << self._bits, _EMPTY_SLOT, np.int32)
        self._keys = np.empty(len(self._table) // 2, np.int64)

    def _first_places(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return slots + 1 & len(self._table) - 1

    def _claim(self, keys: np.ndarray, slots: np.ndarray) -> None:
        """Insert keys into empty slots, choosing one key when several probe the same slot."""
        candidates = np.flatnonzero(self._table.take(slots) == _EMPTY_SLOT)
        empty_slots = slots.take(candidates)
        self._table[empty_slots] = candidates
        inserted = candidates[self._table.take(empty_slots) == candidates]
        first_id, self._size = self._size, self._size + len(inserted)
        self._table[slots.take(inserted)] = np.arange(
            first_id, self._size, dtype=np.int32
        )
        self._keys[first_id : self._size] = keys.take(inserted)

    def _grow(self, n_keys: int) -> None:
        keys = self.keys
        self._start_afresh(n_keys)
        self._keys[: len(keys)], self._size = keys, len(keys)
        pending = np.arange(len(keys), dtype=np.int32)
        slots = self._first_places(keys)
        while len(pending):
            is_empty = self._table.take(slots) == _EMPTY_SLOT
            self._table[slots[is_empty]] = pending[is_empty]
            collisions = self._table.take(slots) != pending
            pending = pending[collisions]
            slots = self._next(slots[collisions])
