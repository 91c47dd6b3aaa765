"""Text shape features that are independent of language and topic."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.kernels.texts import (
    CASE_SENSITIVE_ALPHABET,
    distinct,
    tokenize_texts,
    hash_strings,
    combine_hashes,
)

# Word classes: no letters, all caps, contains digits, contains symbols, ends a sentence.
_WORD_CLASS_PATTERNS = (
    r"^\PL+$",
    r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    r"\pN",
    "["
    + "".join(f"\\{char}" for char in string.punctuation if char not in ".,;:?'\"()-")
    + "]",
    r"[.?!]$",
)
_SHORT_WORD_LENGTH = 3
_REPEAT_WINDOWS = (1, 3)


def shape_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text with word class ratios, repetition ratios and length features."""
    tokens = tokenize_texts(texts, CASE_SENSITIVE_ALPHABET)
    text_indices = tokens.owners()
    n_words = np.diff(tokens.bounds)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values))[tokens.bounds]) / np.maximum(
            n_words, 1
        )

    lengths = pc.utf8_length(tokens.vocabulary).to_numpy()
    class_masks = [
        np.asarray(pc.match_substring_regex(tokens.vocabulary, regex))
        for regex in _WORD_CLASS_PATTERNS
    ]
    ratios = [
        mean_per_text(mask[tokens.codes])
        for mask in (*class_masks, lengths <= _SHORT_WORD_LENGTH)
    ]
    ratios.append(
        mean_per_text(np.diff(text_indices << 32 | tokens.codes, prepend=-1) == 0)
    )
    hashes = hash_strings(tokens.vocabulary)[tokens.codes]
    for width in _REPEAT_WINDOWS:
        starts = np.flatnonzero(
            np.arange(len(text_indices)) + width <= tokens.bounds[1:][text_indices]
        )
        window_hashes = (
            combine_hashes(*(hashes[starts + offset] for offset in range(width))) >> 32
        )
        window_text_indices = (
            distinct(text_indices[starts] << 32 | window_hashes.view(np.int64)) >> 32
        )
        n_windows = np.maximum(n_words - width + 1, 0)
        n_repeats = n_windows - np.bincount(window_text_indices, minlength=len(texts))
        ratios.append(n_repeats / np.maximum(n_words, 1))
    length_features = [
        np.log1p(n_words),
        1 / np.sqrt(n_words + 1),
        np.log1p(mean_per_text(lengths[tokens.codes])),
    ]
    return np.column_stack([*ratios, *np.sqrt(ratios), *length_features])
