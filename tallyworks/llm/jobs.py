"""Job entry points that run the corpus operators on input and output paths."""

from pyspark.sql import DataFrame, SparkSession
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
from tallyworks.llm.positional_index import PositionalIndex
from tallyworks.sources.tables import read_table
from tallyworks.storage.table import StoredTable


def _overwrite_table(df: DataFrame, table_path: str) -> DataFrame:
    return StoredTable(df.sparkSession, table_path).replace(df)


def token_lengths(
    spark: SparkSession, docs_path: str, vocabulary_path: str, table_path: str
) -> DataFrame:
    """Write the histogram of document lengths in tokens, with its suffix sums."""
    lengths = token_counts.count_tokens(read_table(spark, docs_path), vocabulary_path)
    return _overwrite_table(token_counts.length_histogram(lengths), table_path)


def filter_quality(
    spark: SparkSession,
    docs_path: str,
    table_path: str,
    *,
    limits: quality_rules.QualityThresholds = quality_rules.QualityThresholds(),
) -> DataFrame:
    """Write the documents that pass the length, repetition and language checks."""
    filtered = quality_rules.drop_low_quality(
        read_table(spark, docs_path), limits=limits
    )
    return _overwrite_table(filtered, table_path)


def score_language(
    spark: SparkSession, docs_path: str, table_path: str, *, held_out: str = "false"
) -> DataFrame:
    """Write each document's bits per byte. Rows matching the SQL predicate are held out of training."""
    scores = language_model.score_texts(read_table(spark, docs_path), F.expr(held_out))
    return _overwrite_table(scores, table_path)


def score_sites(
    spark: SparkSession, docs_path: str, labels_path: str, table_path: str
) -> DataFrame:
    """Write quality scores for documents with a URL, based on their text, host and path."""
    docs = read_table(spark, docs_path)
    url = F.col("url")
    labels = read_table(spark, labels_path).selectExpr("doc_id", "quality AS label")
    site_columns = {
        "host": site_quality.url_host(url),
        "path": site_quality.url_section(url),
    }
    classifier = site_quality.train_quality_classifier(docs, labels)
    scored = site_quality.classify(docs.withColumns(site_columns), classifier)
    return _overwrite_table(site_quality.with_site_posteriors(scored), table_path)


def score_toxicity(
    spark: SparkSession, docs_path: str, labels_path: str, table_path: str
) -> DataFrame:
    """Train on document labels, then write each document's toxicity and flagged sentences."""
    docs = read_table(spark, docs_path)
    labels = read_table(spark, labels_path).selectExpr("doc_id", "toxic AS label")
    return _overwrite_table(
        toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)), table_path
    )


def deduplicate(
    spark: SparkSession,
    docs_path: str,
    table_path: str,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    sketch_bits: int = 22,
) -> DataFrame:
    """Write the document with the smallest id in each group of duplicates and near-duplicates."""
    docs = read_table(spark, docs_path)
    deduplicated = jaccard_join.drop_near_duplicates(
        docs, shingle_words, min_percent, sketch_bits
    )
    return _overwrite_table(deduplicated, table_path)


def find_similar(
    spark: SparkSession,
    docs_path: str,
    pairs_path: str,
    table_path: str,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    sketch_bits: int = 22,
) -> DataFrame:
    """Write all similar pairs of distinct texts, and each document's set id and link count."""
    docs = read_table(spark, docs_path)
    pairs, members = jaccard_join.find_similar_pairs(
        docs, shingle_words, min_percent, sketch_bits
    )
    return _overwrite_table(
        jaccard_join.count_links(_overwrite_table(pairs, pairs_path), members),
        table_path,
    )


def build_index(spark: SparkSession, docs_path: str, index_path: str) -> DataFrame:
    """Build a positional word index of a corpus in a new directory."""
    return PositionalIndex.build(read_table(spark, docs_path), index_path).documents()


def find_contamination(
    spark: SparkSession,
    index_path: str,
    benchmark_path: str,
    table_path: str,
    *,
    window: int = 13,
    slop: int = 0,
) -> DataFrame:
    """Write each document's overlap with a benchmark, using only the index."""
    index = PositionalIndex(spark, index_path)
    benchmark = read_table(spark, benchmark_path)
    return _overwrite_table(
        decontamination.measure_contamination(index, benchmark, window, slop=slop),
        table_path,
    )


def decontaminate(
    spark: SparkSession, docs_path: str, benchmark_path: str, table_path: str
) -> DataFrame:
    """Write the documents in which less than 5 percent of the text overlaps a benchmark."""
    docs = read_table(spark, docs_path)
    benchmark = read_table(spark, benchmark_path)
    return _overwrite_table(
        decontamination.drop_contaminated(docs, benchmark), table_path
    )


def sanitise(
    spark: SparkSession,
    docs_path: str,
    table_path: str,
    *,
    max_disclosure: float = sanitisation.SanitisationPolicy.max_disclosure,
) -> DataFrame:
    """Write the documents after redacting identifiers and the terms that reveal them."""
    policy = sanitisation.SanitisationPolicy(max_disclosure=max_disclosure)
    return _overwrite_table(
        sanitisation.sanitise(read_table(spark, docs_path), policy), table_path
    )


def mix_sources(
    spark: SparkSession,
    docs_path: str,
    weights_path: str,
    table_path: str,
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    """Write a mixture of the documents, weighted by a (source, weight) table."""
    docs = read_table(spark, docs_path)
    weights = read_table(spark, weights_path)
    return _overwrite_table(
        mixing.mix_documents(docs, weights, budget, max_epochs), table_path
    )


def write_warc(
    spark: SparkSession,
    pages_path: str,
    archive_path: str,
    *,
    shard_mb: int = 64,
    file_mb: int = 16,
) -> DataFrame:
    """Write pages as a new WARC archive with a manifest."""
    size_options = {"shard_bytes": shard_mb << 20, "max_file_bytes": file_mb << 20}
    return warc.write_archive(
        read_table(spark, pages_path), archive_path, **size_options
    )


def read_warc(spark: SparkSession, archive_path: str, table_path: str) -> DataFrame:
    """Validate an archive against its manifest and digests, and write its records to a table."""
    return _overwrite_table(warc.read_archive(spark, archive_path), table_path)


JOBS = (
    token_lengths,
    filter_quality,
    score_language,
    score_sites,
    score_toxicity,
    deduplicate,
    find_similar,
    build_index,
    find_contamination,
    decontaminate,
    sanitise,
    mix_sources,
    write_warc,
    read_warc,
)
