"""Document- and sentence-level toxicity scoring, trained on document-level labels only.

This is multiple-instance learning: a document is a bag of sentences and is toxic if any of them is.
Its score is the noisy-OR ``1 - prod(1 - p)`` of logistic sentence scores. Fitting this to document
labels attributes toxicity to individual sentences, so the model can also locate the toxic spans.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import map_batches
from tallyworks.llm.columns import normalized_text
from tallyworks.llm.counters import most_frequent
from tallyworks.llm.kernels import noisy_or
from tallyworks.llm.kernels.texts import rebatch_by_size
from tallyworks.llm.labels import bounded_sample, with_sample_hash, with_labels
from tallyworks.storage.scratch import materialize, scratch_scope

# Minimum z-score of a feature's toxic document count for the feature to be significant.
_SIGNIFICANCE = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model in which a sentence's logit is the bias plus its hashed features' weights.

    Features are words and word prefixes. ``harmless`` is an allowlist of hashed non-toxic words,
    which are ignored even if they share a prefix with a toxic word.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    harmless: np.ndarray


def _lexicon(
    examples: DataFrame, n_top_features: int, max_harmless: int
) -> list[np.ndarray]:
    """Select the features associated with toxic documents and the most frequent harmless words."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, 8 << 20):
            yield pa.record_batch(
                noisy_or.feature_presence(batch["text"], batch["label"].to_numpy())
            )

    base_rate = examples.agg(F.sum("label") / (F.count("*") + 1)).first()[0] or 0.0
    schema = "feature bigint, is_word boolean, n_docs bigint, n_toxic bigint"
    counts = materialize(
        map_batches(examples, count_features, schema)
        .groupBy("feature", "is_word")
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_toxic").alias("n_toxic"))
        .filter("n_docs > 1")
    )
    n_docs = F.col("n_docs")
    n_toxic = F.col("n_toxic")
    has_high_odds_ratio = n_toxic * (1 - base_rate) > 2 * base_rate * (n_docs - n_toxic)
    association_score = (n_toxic - base_rate * n_docs) / F.sqrt(n_docs)
    candidates = counts.filter((n_toxic > 1) & has_high_odds_ratio)
    significant = candidates.filter(
        association_score >= _SIGNIFICANCE * math.sqrt(base_rate * (1 - base_rate))
    )
    top_features = candidates.orderBy(association_score.desc(), "feature").limit(
        n_top_features
    )
    harmless = counts.filter(
        F.col("is_word") & (n_docs - n_toxic > 1) & ~has_high_odds_ratio
    )
    selected_dfs = significant.union(top_features), most_frequent(
        harmless, "n_docs", max_harmless
    )
    return [
        np.unique(df.select("feature").toArrow()["feature"].to_numpy())
        for df in selected_dfs
    ]


def _to_list_array(
    parent_indices: np.ndarray, n_lists: int, values: pa.Array | np.ndarray
) -> pa.ListArray:
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def _build_feature_bags(
    examples: DataFrame, features: np.ndarray, harmless: np.ndarray
) -> DataFrame:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            sentences = noisy_or.find_sentences(batch["text"], features, harmless)
            matched_sentences, parent_indices = np.unique(
                sentences.entry_sentences, return_inverse=True
            )
            sentence_features = _to_list_array(
                parent_indices, len(matched_sentences), sentences.entry_features
            )
            yield pa.record_batch(
                {
                    "label": batch["label"],
                    "draw": batch["draw"],
                    "n_sentences": np.bincount(sentences.owners, minlength=len(batch)),
                    "features": _to_list_array(
                        sentences.owners[matched_sentences],
                        len(batch),
                        sentence_features,
                    ),
                }
            )

    schema = "label int, draw bigint, n_sentences bigint, features array<array<bigint>>"
    return map_batches(with_sample_hash(examples), extract_features, schema)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    n_top_features: int = 2000,
    penalty: float = 0.3,
    max_entries: int = 2_000_000,
    max_harmless: int = 100_000,
) -> ToxicityModel:
    """Train a toxicity model on the documents labeled 0 or 1 in ``(doc_id, label)``.

    Feature selection runs in Spark over all labeled documents and keeps every feature significantly
    associated with toxicity, with no upper limit. Small label sets yield few significant features,
    so the best ``n_top_features`` candidates are always included. Spark also selects up to
    ``max_harmless`` harmless words and extracts each document's features.

    The weights are fitted on a deterministic sample of at most ``max_entries`` entries, counting
    one per document and one per sentence feature. Other label values are ignored, and conflicting
    labels resolve to 1. If there are no toxic examples, every text scores below 0.5.
    """
    examples = with_labels(docs.select("doc_id", normalized_text()), labels)
    n_entries = F.size(F.flatten("features")) + 1
    with scratch_scope():
        features, harmless = _lexicon(examples, n_top_features, max_harmless)
        sample = bounded_sample(
            _build_feature_bags(examples, features, harmless), n_entries, max_entries
        )
        bags = sample.toArrow().sort_by("draw")
    if not bags["label"].to_numpy().any():
        return ToxicityModel(features, np.zeros(len(features)), -np.inf, harmless)
    weights, bias = noisy_or.fit(bags, len(features), penalty)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias, harmless)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.5
) -> DataFrame:
    """Return ``(doc_id, score, predicted, offending)`` for each row, based only on its text.

    ``offending`` lists ``(start, end, score)``, with offsets in code points, for sentences scoring
    at least ``min_sentence_score``. If a document is predicted toxic but no sentence reaches that
    threshold, it lists the highest-scoring ones. Null, empty and wordless texts have no sentences
    and score 0. Duplicate rows get the same result.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            sentences = noisy_or.find_sentences(
                batch["text"], model.features, model.harmless
            )
            weights = model.weights[sentences.entry_features]
            logits = (
                np.bincount(sentences.entry_sentences, weights, len(sentences.owners))
                + model.bias
            )
            hazards = noisy_or.logits_to_hazards(logits)
            doc_scores = noisy_or.hazards_to_probabilities(
                np.bincount(sentences.owners, hazards, len(batch)) + 0.0
            )
            sentence_scores = noisy_or.hazards_to_probabilities(hazards)
            max_scores = np.zeros(len(batch))
            np.maximum.at(max_scores, sentences.owners, sentence_scores)
            thresholds = np.where(
                doc_scores >= 0.5,
                np.minimum(max_scores, min_sentence_score),
                min_sentence_score,
            )
            is_flagged = sentence_scores >= thresholds[sentences.owners]
            fields = {
                "start": sentences.starts[is_flagged],
                "end": sentences.ends[is_flagged],
                "score": sentence_scores[is_flagged],
            }
            spans = pa.record_batch(fields).to_struct_array()
            offending = _to_list_array(sentences.owners[is_flagged], len(batch), spans)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": doc_scores, "offending": offending}
            )

    scored = map_batches(
        docs.select(F.col("doc_id").cast("bigint"), normalized_text()),
        score_batches,
        "doc_id bigint, score double,"
        " offending array<struct<start: bigint, end: bigint, score: double>>",
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", "score", predicted, "offending")
