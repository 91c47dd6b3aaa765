"""Text scoring by compressibility under a context-mixing model trained on the corpus.

The bit predictors use counts from all training texts. Mixing and refinement are learned online
within each scored text (see ``kernels.context_mixing``), so scores do not depend on partitioning.
An exact unigram model with add-one smoothing is reported as a baseline.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import map_batches
from tallyworks.llm.columns import normalized_text
from tallyworks.llm.context_counts import map_code_lengths
from tallyworks.llm.counters import most_frequent
from tallyworks.llm.kernels import context_mixing
from tallyworks.llm.kernels.texts import (
    LOWERCASE_ALPHABET,
    SPACE,
    rebatch_by_size,
    tokenize_texts,
    text_bytes,
)
from tallyworks.storage.scratch import materialize, scratch_path, scratch_scope

_WORDS_TO_RANK_BYTES = 10_000
# Longer words are never broadcast, which bounds the size of the frequent-word table.
_MAX_FREQUENT_BYTES = 32


def word_counts(texts: DataFrame) -> DataFrame:
    """Return ``(word, n)`` counts over all texts, with ASCII letters lowercased."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, 16 << 20):
            tokens = tokenize_texts(chunk["text"], LOWERCASE_ALPHABET)
            yield pa.record_batch(
                {"word": tokens.vocabulary, "n": np.bincount(tokens.codes)}
            )

    partial_counts = map_batches(
        texts.select("text"), count_words, "word string, n bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _byte_counts(frequent_words: pa.Table) -> np.ndarray:
    data, offsets = text_bytes(frequent_words["word"].combine_chunks())
    n = frequent_words["n"].to_numpy()
    counts = np.bincount(data, np.repeat(n, np.diff(offsets)), 256)
    counts[SPACE] = n.sum()
    return counts


def _frequent_word_scores(
    texts: pa.Array, frequent_words: pa.Table
) -> dict[str, np.ndarray | pa.Array]:
    """Return each text's word count, sum of frequent-word log counts, and list of rare words."""
    tokens = tokenize_texts(texts, LOWERCASE_ALPHABET)
    # Build the hash table on the batch vocabulary, which is far smaller than the frequent-word list.
    vocab_indices = pc.index_in(frequent_words["word"], tokens.vocabulary)
    counts = np.zeros(len(tokens.vocabulary), np.int64)
    counts[vocab_indices.drop_null().to_numpy()] = (
        frequent_words["n"].filter(vocab_indices.is_valid()).to_numpy()
    )
    rare_positions = np.flatnonzero((counts == 0)[tokens.codes])
    rare_bounds = np.searchsorted(rare_positions, tokens.bounds).astype(np.int32)
    log_counts = np.bincount(
        tokens.owners(), np.log10(counts + 1)[tokens.codes], len(texts)
    )
    return {
        "n_words": np.diff(tokens.bounds),
        "log_counts": log_counts.astype(float),
        "rare_words": pa.ListArray.from_arrays(
            rare_bounds, tokens.vocabulary.take(tokens.codes[rare_positions])
        ),
    }


def _score_with_context_model(
    texts: DataFrame, frequent_words: pa.Table, codes: np.ndarray, shard_bits: int
) -> DataFrame:
    broadcast_words = texts.sparkSession.sparkContext.broadcast(frequent_words)

    def build_score_table(batch: pa.RecordBatch, nats: np.ndarray) -> pa.Table:
        columns = {name: batch[name] for name in ("doc_id", "held_out", "n_bytes")} | {
            "nats": nats
        }
        return pa.table(
            columns | _frequent_word_scores(batch["text"], broadcast_words.value)
        )

    path = scratch_path(texts.sparkSession, "scored")
    with scratch_scope():
        scored = map_code_lengths(
            texts.withColumn("n_bytes", F.octet_length("text") + 1),
            codes,
            shard_bits,
            build_score_table,
            "doc_id bigint, held_out boolean, n_bytes int, nats double,"
            " n_words bigint, log_counts double, rare_words array<string>",
        )
        extra_columns = {
            "row": F.monotonically_increasing_id(),
            "n_rare": F.size("rare_words"),
        }
        return materialize(scored.withColumns(extra_columns), path)


def score_texts(
    docs: DataFrame,
    held_out: Column | None = None,
    max_slot_bits: int = 20,
    n_frequent: int = 500_000,
) -> DataFrame:
    """Score every row using models trained on the rows where ``held_out`` is not true.

    ``score`` is the log10 probability of the ASCII-lowercased text plus an end-of-text marker, and
    ``bits_per_byte`` is the code length per byte, counting the marker. ``base_score`` is the log10
    probability under an add-one unigram model of words and one marker per text. The text has
    ``n_tokens`` such tokens, of which ``n_known`` occur among the ``train_tokens``.

    Every context has its own counts, regardless of corpus size. Counts are aggregated in shards
    sized for ``2 ** max_slot_bits`` slots, and the shard size does not affect the result. The top
    ``n_frequent`` words are broadcast. All other words are joined to their counts, so there is no
    limit on vocabulary size either.

    A null or empty text consists of the marker alone. Duplicate rows are trained on and scored
    once per occurrence. Without training rows, every bit has probability 0.5 and ``base_score``
    is 0.
    """
    is_held_out = F.lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = docs.select(
        F.col("doc_id").cast("bigint"), is_held_out.alias("held_out"), normalized_text()
    )
    train_texts = texts.filter("NOT held_out")
    counts = materialize(word_counts(train_texts))
    n_end_tokens = train_texts.count()
    n, word_bytes = F.col("n"), F.octet_length("word")
    n_words, n_distinct = counts.agg(F.sum(n), F.count(n)).fillna(0).first()
    short_words = counts.filter(word_bytes <= _MAX_FREQUENT_BYTES)
    frequent_words, byte_ranking_words = (
        most_frequent(short_words, "n", limit).toArrow().combine_chunks()
        for limit in (n_frequent, _WORDS_TO_RANK_BYTES)
    )
    codes = context_mixing.nibble_codes(_byte_counts(byte_ranking_words))
    scored = _score_with_context_model(texts, frequent_words, codes, max_slot_bits)

    rare_word_scores = (
        scored.select("row", F.explode("rare_words").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare_known"),
            F.sum(F.log10(n + 1)).alias("rare_log_counts"),
        )
    )
    n_tokens = F.col("n_words") + 1
    has_end_token = int(n_end_tokens > 0)
    n_known = (
        F.col("n_words")
        - F.col("n_rare")
        + F.zeroifnull("n_rare_known")
        + has_end_token
    )
    log_counts = (
        F.col("log_counts")
        + F.zeroifnull("rare_log_counts")
        + math.log10(n_end_tokens + 1)
    )
    log_total = math.log10(n_words + n_end_tokens + n_distinct + has_end_token + 1)
    return scored.join(rare_word_scores, "row", "left").select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        F.lit(n_words + n_end_tokens).cast("bigint").alias("train_tokens"),
        (log_counts - n_tokens * log_total).alias("base_score"),
        (-F.col("nats") / math.log(10)).alias("score"),
        (F.col("nats") / math.log(2) / F.col("n_bytes")).alias("bits_per_byte"),
    )
