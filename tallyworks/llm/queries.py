"""Queries that run the corpus operators with typical settings on a directory of standard tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import (
    decontamination,
    jaccard_join,
    language_model,
    mixing,
    quality_rules,
    sanitisation,
    site_quality,
    token_counts,
    toxicity,
    warc,
)
from tallyworks.llm.columns import in_fold
from tallyworks.llm.identifiers import DETECTORS
from tallyworks.llm.positional_index import PositionalIndex
from tallyworks.llm.tables import load_corpus_table
from tallyworks.storage.scratch import scratch_path


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with the quantile and truncated total at each length."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return token_counts.length_histogram(token_counts.count_tokens(docs))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distances from its language reference and whether it is kept."""
    return quality_rules.evaluate_quality(
        load_corpus_table(spark, data_dir, "documents")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document probability under context-mixing and word-count models, holding out 1/7."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return language_model.score_texts(docs, held_out=in_fold(7, 2))


def _training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    labels = load_corpus_table(spark, data_dir, "labels").filter(~_is_label_held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _is_label_held_out() -> Column:
    return in_fold(5, 0).alias("held_out")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is high quality.

    ``source`` is used as the host and ``lang`` as the path.
    """
    docs = load_corpus_table(spark, data_dir, "documents")
    classifier = site_quality.train_quality_classifier(
        docs, _training_labels(spark, data_dir, "quality")
    )
    site_docs = docs.selectExpr("doc_id", "text", "source AS host", "lang AS path")
    posteriors = site_quality.with_site_posteriors(
        site_quality.classify(site_docs, classifier)
    )
    return posteriors.select("*", _is_label_held_out())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document, cycling source weights through 5, 2 and 1."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs)).drop("budget")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count.

    Documents are linked if their three-word shingles have a Jaccard similarity of at least 90%.
    """
    docs = load_corpus_table(spark, data_dir, "documents")
    return jaccard_join.find_groups_with_link_counts(
        docs, shingle_words=3, min_percent=90
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and read the records back."""
    path = scratch_path(spark, "archive")
    warc.write_archive(load_corpus_table(spark, data_dir, "pages"), path)
    return warc.read_archive(spark, path).drop("url", "payload", "file")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and offending sentences, holding out 1/5 of the labels."""
    docs = load_corpus_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(docs, _training_labels(spark, data_dir, "toxic"))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select(
        "doc_id", _is_label_held_out(), "score", "predicted", "offending"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item IDs."""
    docs = load_corpus_table(spark, data_dir, "documents")
    index = PositionalIndex.build(docs, scratch_path(spark, "index"))
    report = decontamination.measure_contamination(
        index, load_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.concat_ws(
        ",", F.sort_array(F.col("item_ids").cast("array<string>"))
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def _format_spans(spans: Column) -> Column:
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.concat_ws(",", entries)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, and identifier and revealing-term spans."""
    detections = sanitisation.find_personal_data(
        load_corpus_table(spark, data_dir, "documents")
    )
    kinds = [detector.kind for detector in DETECTORS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*selected_kinds))

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )
