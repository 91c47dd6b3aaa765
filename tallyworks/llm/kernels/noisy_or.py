"""Sentence feature extraction and noisy-OR model training from document-level labels."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.kernels.texts import (
    ALPHANUMERIC_ALPHABET,
    SPACE,
    distinct,
    tokenize_texts,
    hash_strings,
    text_bytes,
)

# Prefix features (lengths in characters) let inflections of a word share learned weights.
_PREFIX_LENGTHS = (3, 5, 7)
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))
_N_STEPS = 250


class Sentences(NamedTuple):
    """Sentence spans and known features for a batch of texts, excluding sentences without words."""

    owners: np.ndarray
    # Code point offsets in the parent text, from the first word to just past the terminator.
    starts: np.ndarray
    ends: np.ndarray
    # One entry per distinct (sentence, feature) pair.
    entry_sentences: np.ndarray
    entry_features: np.ndarray


def word_features(vocabulary: pa.Array) -> np.ndarray:
    """Return the hashes of each lowercased word and its prefixes."""
    lower = pc.utf8_lower(vocabulary)
    prefixes = (
        pc.utf8_slice_codeunits(lower, 0, n).dictionary_encode()
        for n in _PREFIX_LENGTHS
    )
    hashes = [
        hash_strings(p.dictionary)[p.indices] + n
        for n, p in zip(_PREFIX_LENGTHS, prefixes)
    ]
    return np.column_stack([hash_strings(lower), *hashes]).view(np.int64)


def feature_presence(
    texts: pa.Array, labels: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Return the document frequency of each word or prefix, overall and among texts labelled 1."""
    tokens = tokenize_texts(texts, ALPHANUMERIC_ALPHABET)
    features = word_features(tokens.vocabulary)
    encoded = pa.array(features.ravel()).dictionary_encode()
    feature_ids = encoded.indices.to_numpy().reshape(features.shape)
    entries = tokens.owners()[:, None] << 32 | feature_ids[tokens.codes]
    text_indices, entry_features = np.divmod(distinct(entries.ravel()), 1 << 32)
    n_docs = np.bincount(entry_features)
    n_toxic = np.bincount(
        entry_features[labels[text_indices] == 1], minlength=len(n_docs)
    )
    is_word = np.bincount(feature_ids[:, 0], minlength=len(n_docs)) > 0
    return {
        "feature": encoded.dictionary,
        "is_word": is_word,
        "n_docs": n_docs,
        "n_toxic": n_toxic,
    }


def find_sentences(
    texts: pa.Array, known_features: np.ndarray, allowlist: np.ndarray
) -> Sentences:
    """Split texts into sentences and extract the known features of each.

    A sentence ends at the end of a line, or at ``.``, ``!`` or ``?`` followed by whitespace.
    Words whose hashes are in ``allowlist`` contribute no features, including prefix features.
    """
    data, offsets = text_bytes(texts)
    tokens = tokenize_texts(texts, ALPHANUMERIC_ALPHABET)
    whitespace = np.flatnonzero(data <= SPACE)
    breaks = whitespace[
        _ENDS_SENTENCE[data[whitespace - 1]] | (data[whitespace] == ord("\n"))
    ]
    breaks = distinct(np.append(breaks, offsets))
    first_words = np.searchsorted(tokens.offsets, breaks)
    has_words = np.diff(first_words) > 0
    first_words = first_words[:-1][has_words]
    text_indices = np.searchsorted(tokens.bounds, first_words, "right") - 1

    continuation_offsets = np.flatnonzero(data >> 6 == 2)
    text_starts, starts, ends = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        for byte_offsets in (
            offsets[text_indices],
            tokens.offsets[first_words],
            breaks[1:][has_words],
        )
    )
    features = word_features(tokens.vocabulary)
    feature_ids = (
        pc.index_in(features.ravel(), pa.array(known_features)).fill_null(-1).to_numpy()
    )
    feature_ids = feature_ids.reshape(features.shape)
    has_features = (feature_ids >= 0).any(axis=1)
    has_features[has_features] = ~np.isin(features[has_features, 0], allowlist)
    matched_tokens = np.flatnonzero(has_features[tokens.codes])
    sentence_indices = np.searchsorted(first_words, matched_tokens, "right") - 1
    entries = (
        sentence_indices[:, None] << 32 | feature_ids[tokens.codes[matched_tokens]]
    ).ravel()
    entries = np.divmod(distinct(entries[entries >= 0]), 1 << 32)
    return Sentences(text_indices, starts - text_starts, ends - text_starts, *entries)


def logits_to_hazards(logits: np.ndarray) -> np.ndarray:
    """Convert logits to hazards, ``-log(1 - p)``, which are additive under noisy-OR."""
    return np.logaddexp(0, logits)


def hazards_to_probabilities(total_hazards: np.ndarray) -> np.ndarray:
    return -np.expm1(-total_hazards)


def fit(bags: pa.Table, n_features: int, l1_penalty: float) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias with Adam, maximizing the L1-penalized log-likelihood.

    Each bag has a ``label``, ``n_sentences``, and the ``features`` of each sentence that has any.
    """
    labels = bags["label"].to_numpy()
    bag_features = bags["features"].combine_chunks()
    n_featureless = (
        bags["n_sentences"].to_numpy() - bag_features.value_lengths().to_numpy()
    )
    bag_indices = bag_features.value_parent_indices().to_numpy()
    sentences = bag_features.flatten()
    rows = sentences.value_parent_indices().to_numpy()
    columns = sentences.flatten().to_numpy()
    # Initialize weights to 1: at 0, the L1 penalty would dominate the gradient and keep them there.
    params = np.append(np.ones(n_features), -6.0)
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, _N_STEPS + 1):
        sentence_hazards = logits_to_hazards(
            np.bincount(rows, params[columns], len(sentences)) + params[-1]
        )
        bias_hazard = logits_to_hazards(params[-1])
        bag_hazards = (
            np.bincount(bag_indices, sentence_hazards, len(labels))
            + n_featureless * bias_hazard
        )
        bag_grads = 1 - labels / np.maximum(
            hazards_to_probabilities(bag_hazards), 1e-12
        )
        logit_grads = bag_grads[bag_indices] * hazards_to_probabilities(
            sentence_hazards
        )
        gradient = np.append(
            np.bincount(columns, logit_grads[rows], n_features) + l1_penalty,
            logit_grads.sum()
            + (bag_grads * n_featureless).sum() * hazards_to_probabilities(bias_hazard),
        )
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.95**step)) + l1_penalty + 1e-9
        params -= 0.5 * (1 - step / _N_STEPS) * first_moment / scale
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])
