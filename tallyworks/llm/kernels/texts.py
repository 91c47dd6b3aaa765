"""Vectorized tokenization and array utilities for batches of texts."""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# An alphabet is a byte translation table that maps word delimiters to spaces.
CASE_SENSITIVE_ALPHABET = bytes(
    SPACE if chr(code) in string.whitespace else code for code in range(256)
)
LOWERCASE_ALPHABET = CASE_SENSITIVE_ALPHABET.lower()
ALPHANUMERIC_ALPHABET = bytes(
    c if c > 127 or chr(c).isalnum() else SPACE for c in range(256)
).lower()


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts, stored in flat arrays."""

    vocabulary: pa.Array
    # Each token's vocabulary index and its byte offset in the concatenated texts.
    codes: np.ndarray
    offsets: np.ndarray
    # The tokens of text i are in the range [bounds[i], bounds[i + 1]).
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding their first item, is below ``limit``."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
        if end > start
    )


def text_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slice_by_size(text_sizes(batch["text"]), target_bytes)
        )


def text_bytes(
    texts: pa.Array, alphabet: bytes | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes, translated by ``alphabet``, and the text offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    raw_bytes = data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    return np.frombuffer(raw_bytes.translate(alphabet), np.uint8), offsets - offsets[0]


def tokenize_texts(texts: pa.Array, alphabet: bytes) -> TokenizedTexts:
    data, text_offsets = text_bytes(texts, alphabet)
    in_token = data != SPACE
    is_boundary = np.append(True, ~in_token)
    is_boundary[text_offsets] = True
    is_token_start = in_token & is_boundary[:-1]
    offsets = np.flatnonzero(is_token_start)
    value_offsets = np.flatnonzero(np.append(is_token_start[in_token], True)).astype(
        np.int32
    )
    tokens = pa.StringArray.from_buffers(
        len(offsets), pa.py_buffer(value_offsets), pa.py_buffer(data[in_token])
    )
    encoded = tokens.dictionary_encode()
    bounds = np.searchsorted(offsets, text_offsets)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), offsets, bounds
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return 64-bit hashes that are deterministic across processes."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def combine_hashes(*hash_arrays: np.ndarray) -> np.ndarray:
    """Combine equal-length arrays element-wise into 64-bit hashes. Argument order matters."""
    combined = np.full(len(hash_arrays[0]), _HASH_MULTIPLIER)
    for hashes in hash_arrays:
        combined ^= hashes
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    ordered = np.sort(values)
    return np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < lengths[i]``, in row-major order."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - (np.cumsum(lengths) - lengths)[row_indices],
    )
