"""Posting lists and phrase search for a single corpus segment."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyworks.llm.kernels.texts import TokenizedTexts, ragged_indices, slice_by_size

_POSITION_BITS = 32
_CANDIDATES_PER_CHUNK = 1 << 20


def build_inverted_index(tokens: TokenizedTexts) -> pa.ListArray:
    """Return the sorted positions of each vocabulary term."""
    keys = np.sort(
        tokens.codes.astype(np.int64) << _POSITION_BITS | np.arange(len(tokens.codes))
    )
    bounds = np.append(0, np.cumsum(np.bincount(tokens.codes))).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, keys.astype(np.int32))


def phrases_by_length(
    tokens: TokenizedTexts, window: int | None
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct phrases as text indices and term code rows, grouped by length.

    A phrase is ``window`` consecutive words, or the whole text if shorter or ``window`` is None.
    """
    n_words = np.diff(tokens.bounds)
    lengths = np.minimum(n_words, window or n_words)
    groups = []
    for length in set(lengths.tolist()) - {0}:
        text_indices, offsets = ragged_indices(
            np.where(lengths == length, n_words - length + 1, 0)
        )
        terms = tokens.codes[
            (tokens.bounds[text_indices] + offsets)[:, None] + np.arange(length)
        ]
        rows = np.unique(
            np.column_stack([text_indices.astype(np.int32), terms]), axis=0
        )
        groups.append((rows[:, 0], rows[:, 1:]))
    return groups


class Postings:
    """Posting lists for the given term codes in a vocabulary of ``n_terms`` terms."""

    def __init__(self, codes: np.ndarray, positions: pa.ListArray, n_terms: int):
        self._sizes = np.zeros(n_terms, np.int64)
        self._sizes[codes] = positions.value_lengths()
        self._firsts = np.cumsum(self._sizes) - self._sizes
        self._positions = positions.take(np.argsort(codes)).flatten().to_numpy()
        keys = (
            np.repeat(np.arange(n_terms) << _POSITION_BITS, self._sizes)
            + self._positions
        )
        self._keys = np.append(keys, (n_terms + 1) << _POSITION_BITS)

    def _wait(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each position's distance to its term's next occurrence (very large if none)."""
        search_keys = (terms.astype(np.int64) << _POSITION_BITS) + positions
        return self._keys[np.searchsorted(self._keys, search_keys)] - search_keys

    def _intersect(self, terms: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Intersect posting lists, rarest term first, to find candidate phrase starts.

        Every term must occur at most ``slop`` positions after its offset from the start.
        """
        by_rarity = np.argsort(self._sizes[terms], axis=1)
        rarest = terms[np.arange(len(terms)), by_rarity[:, 0]]
        phrase_ids, indices = ragged_indices(self._sizes[rarest] * (slop + 1))
        indices, shifts = np.divmod(indices, slop + 1)
        anchors = self._positions[self._firsts[rarest][phrase_ids] + indices]
        starts = anchors - by_rarity[phrase_ids, 0] - shifts
        phrase_ids = phrase_ids[starts >= 0]
        starts = starts[starts >= 0]
        for offsets in by_rarity.T[1:]:
            within_slop = (
                self._wait(
                    terms[phrase_ids, offsets[phrase_ids]], starts + offsets[phrase_ids]
                )
                <= slop
            )
            phrase_ids = phrase_ids[within_slop]
            starts = starts[within_slop]
        return np.divmod(
            np.unique(phrase_ids << _POSITION_BITS | starts), 1 << _POSITION_BITS
        )

    def search(self, terms: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row in ``terms``, start and end of each phrase match, in chunks.

        Terms must occur in order, with at most ``slop`` intervening words in total.
        """
        n_candidates = self._sizes[terms].min(axis=1) * (slop + 1)
        candidate_rows = np.flatnonzero(n_candidates)
        for chunk in slice_by_size(n_candidates[candidate_rows], _CANDIDATES_PER_CHUNK):
            phrase_ids, starts = self._intersect(terms[candidate_rows[chunk]], slop)
            phrase_ids = candidate_rows[chunk][phrase_ids]
            ends = starts
            for offset, column in enumerate(terms.T):
                ends = ends + self._wait(column[phrase_ids], ends) + 1
                within_slop = ends - starts - offset - 1 <= (slop if offset else 0)
                phrase_ids = phrase_ids[within_slop]
                starts = starts[within_slop]
                ends = ends[within_slop]
            yield phrase_ids, starts, ends
