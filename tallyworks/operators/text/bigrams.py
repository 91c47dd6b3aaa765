"""Word bigram statistics. Bigrams span punctuation but never line boundaries."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import tokens
from tallyworks.operators.joins import prepare_for_skew_join
from tallyworks.operators.ranking import top_per_group
from tallyworks.storage.scratch import materialize

_SKETCHES_PER_MERGE = 512


def explode_bigrams(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one ``(*keep_cols, w1, w2)`` row per word, where ``w2`` is the next word or null."""
    tokenized = lines.select(*keep_cols, tokens.words(F.col("line")).alias("words"))
    return tokenized.select(*keep_cols, F.inline(tokens.token_bigrams(F.col("words"))))


def bigram_count(lines: DataFrame, *group_by: str) -> DataFrame:
    """Count the occurrences of each bigram, returning ``(*group_by, w1, w2, n)``."""
    bigrams = explode_bigrams(lines, *group_by).filter(F.col("w2").isNotNull())
    return bigrams.groupBy(*group_by, "w1", "w2").agg(F.count("*").alias("n"))


def top_bigrams(lines: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` bigrams as ``(w1, w2, n)``, by descending count, then alphabetically."""
    return bigram_count(lines).orderBy(F.desc("n"), "w1", "w2").limit(k)


def top_bigrams_per_book(book_lines: DataFrame, k: int = 20) -> DataFrame:
    """Return each book's ``k`` most frequent bigrams as ``(book_id, position, w1, w2, n)``."""
    counts = bigram_count(book_lines, "book_id")
    ranked = top_per_group(counts, ["book_id"], [F.desc("n"), "w1", "w2"], k)
    return ranked.select("book_id", "position", "w1", "w2", "n")


def collocations(lines: DataFrame, min_count: int = 5) -> DataFrame:
    """Score collocations by lift, for bigrams that occur at least ``min_count`` times.

    Returns ``(w1, w2, n, n_first, n_second, lift)``. ``n_first`` counts all bigrams that start with
    ``w1``, and ``n_second`` all that end with ``w2``. ``lift`` is the ratio of the observed count
    to the count expected if the two words were independent.
    """
    counts = materialize(bigram_count(lines))
    w1_counts = counts.groupBy("w1").agg(F.sum("n").alias("n_first"))
    w2_counts = counts.groupBy("w2").agg(F.sum("n").alias("n_second"))
    total = counts.agg(F.sum("n")).scalar()
    lift = (
        F.col("n").cast("double")
        * total
        / (F.col("n_first").cast("double") * F.col("n_second"))
    )
    return (
        counts.filter(F.col("n") >= min_count)
        .join(prepare_for_skew_join(w1_counts), "w1")
        .join(prepare_for_skew_join(w2_counts), "w2")
        .select("w1", "w2", "n", "n_first", "n_second", lift.alias("lift"))
    )


def approx_frequent_bigrams(
    lines: DataFrame, support: float = 0.0005, error: float = 0.0001
) -> DataFrame:
    """Estimate the counts of frequent bigrams in a single pass with bounded memory.

    Returns ``(w1, w2, n_estimate, n_total)``, where ``n_total`` counts all bigram occurrences.

    Every bigram with a relative frequency of at least ``support`` is reported, and none below
    ``support - error``. Estimates never undercount, and overcount by at most ``error * n_total``.
    Only frequent-items sketches are shuffled, and they are merged in two levels so that no single
    task receives all of them.
    """
    if not 0 < error < support:
        raise ValueError("the error must be positive and below the support")
    # A sketch that tracks m items has an error below 3.5 / m of the total count.
    max_items_tracked = F.lit(math.ceil(3.5 / error))
    max_frequent_items = F.lit(math.ceil(1 / (support - error)))
    bigram = F.concat_ws(" ", "w1", "w2")
    merged_sketch = (
        explode_bigrams(lines)
        .filter(F.col("w2").isNotNull())
        .withColumn("merger", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("merger")
        .agg(
            F.call_function("approx_top_k_accumulate", bigram, max_items_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("n"),
        )
        # Group by a constant so that a corpus without bigrams produces no group to combine.
        .groupBy(F.lit(True))
        .agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
            F.sum("n").alias("n_total"),
        )
    )
    top_estimates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), max_frequent_items
    )
    return (
        merged_sketch.select(F.inline(top_estimates), "n_total")
        .filter(F.col("count") / F.col("n_total") >= support)
        .select(
            F.substring_index("item", " ", 1).alias("w1"),
            F.substring_index("item", " ", -1).alias("w2"),
            F.col("count").alias("n_estimate"),
            "n_total",
        )
    )
