"""Document quality scoring based on text features and the source site.

A logistic regression classifier scores each text. The rate of high-quality documents is then
estimated per host and per path within a host, using beta priors whose strengths are fitted on the
corpus (empirical Bayes). Path rates shrink towards the host rate and host rates towards the corpus
rate, with more shrinkage for smaller groups. A document's posterior combines the evidence from its
text with its path's rate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import map_batches
from tallyworks.llm.columns import normalized_text
from tallyworks.llm.kernels.text_shape import shape_features
from tallyworks.llm.kernels.texts import rebatch_by_size
from tallyworks.llm.labels import bounded_sample, with_sample_hash, with_labels
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.storage.scratch import materialize

_ROWS_PER_TASK = 50_000
# Clip logits and prior strengths so that text and site evidence can each outweigh the other.
_MAX_LOGIT = 9.0
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e6


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression on ``shape_features``. Weights are empty for an intercept-only model."""

    weights: tuple[float, ...]
    intercept: float


def url_host(url: Column) -> Column:
    """Extract the lowercase host without a leading ``www.``, or null if the URL has no host."""
    host = F.regexp_extract(
        url, r"^\s*(?:\w[\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)", 1
    )
    return F.nullif(F.regexp_replace(F.lower(host), r"^www\.|\.$", ""), F.lit(""))


def url_section(url: Column) -> Column:
    """Extract the first directory of the URL path, or an empty string for top-level pages."""
    return F.regexp_extract(url, r"^[^/?#]*//[^/?#]*/([^/?#]*)/", 1)


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = 500_000
) -> QualityClassifier:
    """Fit a classifier on a deterministic sample of at most ``max_rows`` documents labelled 0 or 1.

    If either class is missing, the model predicts the smoothed positive rate for every text.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            features = pa.array(list(shape_features(batch["text"])))
            yield batch.select(["label", "draw"]).append_column("features", features)

    examples = with_labels(docs.select("doc_id", normalized_text()), labels)
    schema = "label int, draw bigint, features array<double>"
    features_df = map_batches(with_sample_hash(examples), extract_features, schema)
    sample = bounded_sample(features_df, F.lit(1), max_rows)
    n_rows, n_positive = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positive in (0, n_rows):
        return QualityClassifier(
            (), math.log((n_positive + 1) / (n_rows - n_positive + 1))
        )
    vectors = sample.select("label", array_to_vector("features").alias("features"))
    estimator = LogisticRegression(regParam=1 / n_rows, maxIter=40)
    model = estimator.fit(vectors.coalesce(math.ceil(n_rows / _ROWS_PER_TASK)))
    return QualityClassifier(
        tuple(model.coefficients.toArray().tolist()), model.intercept
    )


def _logistic(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _logit(rate: Column) -> Column:
    return F.log(rate) - F.log1p(-rate)


def classify(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Score each document and return ``(doc_id, host, path, text_score)``.

    ``text_score`` is the probability that the document is high quality, based on its text alone.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            logits = np.full(len(batch), classifier.intercept)
            if classifier.weights:
                logits += shape_features(batch["text"]) @ classifier.weights
            scores = 1 / (1 + np.exp(-logits.clip(-_MAX_LOGIT, _MAX_LOGIT)))
            yield batch.drop_columns("text").append_column(
                "text_score", pa.array(scores)
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), "host", "path", normalized_text()
    )
    return map_batches(
        texts,
        score_batches,
        "doc_id bigint, host string, path string, text_score double",
    )


def _prior_strength(
    ss_between: float, dof: int, size_factor: float, ms_within: float, rate: float
) -> float:
    """Estimate a prior's strength, as a document pseudo-count, by analysis of variance.

    ``ss_between`` is the between-group sum of squares, with ``dof`` degrees of freedom. Its
    expected value is the sampling noise, ``dof * ms_within``, plus ``size_factor`` times the
    variance of the true rates.
    """
    variance = (
        (ss_between - dof * ms_within) / size_factor if dof and size_factor > 0 else 0.0
    )
    strength = rate * (1 - rate) / variance - 1 if variance > 0 else _MAX_STRENGTH
    return min(max(strength, _MIN_STRENGTH), _MAX_STRENGTH)


def _prior_strengths(host_stats: DataFrame, corpus_rate: float) -> tuple[float, float]:
    """Estimate the strengths of the corpus prior on hosts and of the host prior on paths."""
    n = F.col("host_n").cast("double")
    sums = host_stats.agg(
        F.count("*").alias("n_hosts"),
        *(
            F.sum(name).alias(name)
            for name in ("n_paths", "host_n", "host_sum", "squares", "by_path")
        ),
        F.sum(F.col("host_sum") ** 2 / n).alias("by_host"),
        F.sum(n * n).alias("host_sizes"),
        F.sum(F.col("path_sizes") / n).alias("path_sizes"),
    ).first()
    if not sums.n_hosts or sums.host_n == sums.n_hosts:
        return _MAX_STRENGTH, _MAX_STRENGTH
    ms_within_hosts = (sums.squares - sums.by_host) / (sums.host_n - sums.n_hosts)
    dof_within_paths = sums.host_n - sums.n_paths
    ms_within_paths = (
        (sums.squares - sums.by_path) / dof_within_paths
        if dof_within_paths
        else ms_within_hosts
    )
    host_strength = _prior_strength(
        sums.by_host - sums.host_sum**2 / sums.host_n,
        sums.n_hosts - 1,
        sums.host_n - sums.host_sizes / sums.host_n,
        ms_within_hosts,
        corpus_rate,
    )
    path_strength = _prior_strength(
        sums.by_path - sums.by_host,
        sums.n_paths - sums.n_hosts,
        sums.host_n - sums.path_sizes,
        ms_within_paths,
        corpus_rate,
    )
    return host_strength, path_strength


def with_site_posteriors(scored_docs: DataFrame) -> DataFrame:
    """Add ``host_rate``, ``path_rate``, ``score`` and ``kept`` to the output of ``classify``.

    The rates are leave-one-out estimates, so a document's evidence is not counted twice, although
    duplicate rows contribute to each other's rates. A document with a null host, or the only one on
    its host, gets the corpus rate and a ``score`` equal to its ``text_score``. A null path is
    treated as the host's root. ``kept`` is true for scores of at least 0.5.
    """
    scored_docs = materialize(scored_docs).fillna({"path": ""})
    text_score = F.col("text_score")
    corpus_rate = scored_docs.agg(F.avg(text_score)).first()[0] or 0.5
    path_stats = materialize(
        scored_docs.filter("host IS NOT NULL")
        .groupBy("host", "path")
        .agg(
            F.count("*").alias("n"),
            F.sum(text_score).alias("sum"),
            F.sum(text_score * text_score).alias("squares"),
        )
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.sum("n").alias("host_n"),
            F.sum("sum").alias("host_sum"),
            F.sum("squares").alias("squares"),
            F.count("*").alias("n_paths"),
            F.sum(F.col("sum") ** 2 / F.col("n")).alias("by_path"),
            F.sum(F.col("n") ** 2).alias("path_sizes"),
        )
    )
    host_strength, path_strength = _prior_strengths(host_stats, corpus_rate)
    df = scored_docs.join(
        broadcast_if_small(path_stats), ["host", "path"], "left"
    ).join(broadcast_if_small(host_stats), "host", "left")

    def shrink_to_prior(
        total: Column, n: Column, prior: Column, strength: Column | float
    ) -> Column:
        return F.coalesce((total + strength * prior) / (n + strength), prior)

    host_rate = shrink_to_prior(
        F.col("host_sum") - text_score,
        F.col("host_n") - 1,
        F.lit(corpus_rate),
        host_strength,
    )
    # A path's prior is estimated from the host's other paths, and is weaker if they have less data.
    n_other_docs = F.col("host_n") - F.col("n")
    path_prior = shrink_to_prior(
        F.col("host_sum") - F.col("sum"),
        n_other_docs,
        F.lit(corpus_rate),
        host_strength,
    )
    effective_strength = 1 / (1 / (host_strength + n_other_docs) + 1 / path_strength)
    path_rate = shrink_to_prior(
        F.col("sum") - text_score, F.col("n") - 1, path_prior, effective_strength
    )
    log_likelihood_ratio = _logit(text_score) - math.log(
        corpus_rate / (1 - corpus_rate)
    )
    return (
        df.withColumn("host_rate", host_rate)
        .withColumn("path_rate", path_rate)
        .withColumn(
            "score", _logistic(log_likelihood_ratio + _logit(F.col("path_rate")))
        )
        .withColumn("kept", F.col("score") >= 0.5)
        .select(
            "doc_id",
            "kept",
            "score",
            "text_score",
            "host",
            "path",
            "host_rate",
            "path_rate",
        )
    )
