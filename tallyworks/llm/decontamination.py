"""Detect benchmark contamination in training documents using the corpus's positional index."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.columns import document_key, row_struct
from tallyworks.llm.positional_index import PositionalIndex
from tallyworks.operators.joins import broadcast_if_small, estimate_fixed_width_bytes
from tallyworks.storage.scratch import materialize, scratch_path, scratch_scope

# A document with no words has the same offset as the next one, so the key includes the length.
_POSITION_COLUMNS = ["segment", "first_word", "n_words"]


def _aggregate_hits(matches: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy(_POSITION_COLUMNS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = F.col("end") - F.greatest("start", F.max("end").over(preceding_window))
    return (
        matches.withColumn("new_words", F.greatest(new_words, F.lit(0)))
        .groupBy(*_POSITION_COLUMNS, "doc_id", "text_hash")
        .agg(
            F.sum("new_words").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def _is_contaminated(min_percent: int) -> Column:
    return (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )


def measure_contamination(
    index: PositionalIndex,
    benchmark_items: DataFrame,
    ngram_size: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, contaminated)`` for each indexed row.

    A word is a hit if it falls within a match of ``ngram_size`` consecutive words of a benchmark
    item, or of the whole item if it is shorter. ``slop`` allows up to that many inserted words.
    A document is contaminated if at least ``min_percent`` percent of its words are hits. Texts that
    are null or have no words are never flagged, and an empty benchmark flags nothing. Items with a
    null ID count toward ``n_hit`` but are omitted from ``item_ids``.
    """
    hits = _aggregate_hits(index.search(benchmark_items, ngram_size, slop)).drop(
        "doc_id", "text_hash"
    )
    report = (
        index.documents().join(hits, _POSITION_COLUMNS, "left").fillna({"n_hit": 0})
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        _is_contaminated(min_percent).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark_items: DataFrame,
    ngram_size: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` would flag, preserving all columns."""
    spark = docs.sparkSession
    result_path = scratch_path(spark, "contaminated")
    with scratch_scope():
        index = PositionalIndex.build(docs, scratch_path(spark, "index"))
        contaminated_docs = _aggregate_hits(
            index.search(benchmark_items, ngram_size, slop)
        ).filter(_is_contaminated(min_percent))
        keys = materialize(
            contaminated_docs.select(F.struct("doc_id", "text_hash").alias("key")),
            result_path,
        )
    lookup = broadcast_if_small(keys, estimate_fixed_width_bytes(keys.count(), 3))
    return (
        docs.select(row_struct(), document_key())
        .join(lookup, "key", "left_anti")
        .select("row.*")
    )
