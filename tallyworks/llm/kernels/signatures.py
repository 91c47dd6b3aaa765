"""Prefix signatures of shingle sets, based on Wang, Xiao, Qin, Wang, Zhang and Ishikawa (2016).

Shingles are ordered from rare to frequent. At similarity threshold t, at most ``n - ceil(t * n)``
of a set's n shingles can be missing from a similar set, so a prefix that tolerates that many
mismatches must share a signature with it. A rare shingle is a signature by itself. Frequent
shingles would produce false positives on their own, so they are combined into pairs or triples
within each hash group.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyworks.llm.kernels.texts import (
    LOWERCASE_ALPHABET,
    distinct,
    tokenize_texts,
    hash_strings,
    combine_hashes,
    ragged_indices,
)

BITMAP_WORDS = 16
# Minimum levels for combining shingles into pairs and triples. Doubling a frequency adds 4 levels.
PAIR_LEVEL, TRIPLE_LEVEL = 24, 48


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    A text with fewer than ``size`` words forms a single shingle.
    """
    tokens = tokenize_texts(texts, LOWERCASE_ALPHABET)
    hashes = hash_strings(tokens.vocabulary)[tokens.codes]
    for start, end in pairwise(tokens.bounds.tolist()):
        width = max(min(size, end - start), 1)
        shifted = (hashes[start + i : end - width + 1 + i] for i in range(width))
        yield distinct(combine_hashes(*shifted))


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Quantize sketch counts into log-scale frequency levels.

    Many rare shingles collide in each counter, so the median is subtracted as a noise estimate.
    """
    excess = counts - np.median(counts)
    return (
        np.copysign(4 * np.log2(1 + np.abs(excess)), excess)
        .clip(-127, 127)
        .astype(np.int8)
    )


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Return the parity bitmap of a shingle set.

    The Hamming distance between two bitmaps is at most the size of the sets' symmetric difference.
    """
    n_bits = 64 * BITMAP_WORDS
    parity = np.bincount((shingles % n_bits).view(np.int64), minlength=n_bits) & 1
    return np.packbits(parity).view(np.int64)


def _min_overlap(size: int, threshold_pct: int) -> int:
    return -(-size * threshold_pct // 100)


def _combination_signatures(
    shingles: np.ndarray, levels: np.ndarray, n_groups: int, max_missing: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield signatures for combinations of frequent shingles.

    The k-combinations of a group of m shingles tolerate m - k missing shingles.
    """
    widths = (
        np.where(levels >= TRIPLE_LEVEL, 3, 2)
        if n_groups
        else np.ones(len(levels), int)
    )
    groups = widths * n_groups + (shingles % max(n_groups, 1)).view(np.int64)
    order = np.argsort(groups, kind="stable")
    shingles = shingles[order]
    widths = widths[order]
    groups = groups[order]
    group_starts = np.searchsorted(groups, groups)
    last_indices = np.flatnonzero(np.arange(len(groups)) - group_starts >= widths - 1)[
        : max_missing + 1
    ]
    for width in set(widths[last_indices].tolist()):
        n_missing = np.flatnonzero(widths[last_indices] == width)
        indices = last_indices[n_missing]
        signatures = shingles[indices]
        for _ in range(width - 1):
            parents, offsets = ragged_indices(indices - group_starts[indices])
            indices = group_starts[indices][parents] + offsets
            n_missing = n_missing[parents]
            signatures = combine_hashes(signatures[parents], shingles[indices])
        yield signatures, n_missing


def prefix_signatures(
    shingles: np.ndarray, levels: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's prefix signatures and a minimum mismatch count for each.

    The count is how many shingles a candidate must lack if that signature is the first one shared.

    The number of groups grows with set size to limit the number of combinations. Two sets are
    matched using the smaller set's grouping, so signatures cover every possible candidate size.
    """
    min_overlap = _min_overlap(len(shingles), threshold_pct)
    max_missing = len(shingles) - min_overlap
    is_rare = levels < PAIR_LEVEL
    singles = shingles[is_rare][
        np.argsort(levels[is_rare], kind="stable")[: max_missing + 1]
    ]
    results = [(singles, np.arange(len(singles)))]
    if len(singles) > max_missing or not len(shingles):
        return results[0]
    for exponent in range(min_overlap.bit_length() - 1, len(shingles).bit_length()):
        # One shingle per pair group and two per triple group add no mismatch tolerance.
        n_groups = (_min_overlap(1 << exponent, threshold_pct) - 1) // 3
        combined = _combination_signatures(
            shingles[~is_rare], levels[~is_rare], n_groups, max_missing - len(singles)
        )
        results += [
            (signatures, n_missing + len(singles)) for signatures, n_missing in combined
        ]
    signatures, n_missing = map(np.concatenate, zip(*results))
    order = np.argsort(n_missing, kind="stable")
    signatures, first_indices = np.unique(signatures[order], return_index=True)
    return signatures, n_missing[order][first_indices]


def exact_shingles(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[i:] for i in range(min(size, len(words))))))
