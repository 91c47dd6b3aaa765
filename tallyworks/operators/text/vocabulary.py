"""Vocabulary statistics per book and corpus: size, frequency ranks and TF-IDF scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import tokens
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.ranking import top_per_group, with_running_totals
from tallyworks.operators.text.counts import word_count_ignore_case
from tallyworks.storage.scratch import materialize

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _explode_book_words(book_lines: DataFrame) -> DataFrame:
    return book_lines.select(
        "book_id", F.explode(tokens.words(F.col("line"))).alias("word")
    )


def word_frequency_ranks(lines: DataFrame) -> DataFrame:
    """Rank all words by frequency, returning ``(word, n, position, cumulative_share)``."""
    counts = word_count_ignore_case(lines)
    ranked = with_running_totals(
        counts, [F.desc("n"), "word"], position=F.lit(1), covered=F.col("n")
    )
    share = F.col("covered") / ranked.agg(F.sum("n")).scalar()
    return ranked.select("word", "n", "position", share.alias("cumulative_share"))


def book_profile(book_lines: DataFrame) -> DataFrame:
    """Count each book's lines, blank lines, characters, tokens and distinct words.

    Tokens are counted with all three tokenizers. Character counts exclude whitespace, and
    empty or whitespace-only lines count as blank.
    """
    line = F.col("line")
    line_metrics = {
        "n_lines": F.lit(1),
        "n_blank": line.rlike(rf"\A{tokens.WHITESPACE_PATTERN}*+\z").cast("int"),
        "n_chars": F.length(F.regexp_replace(line, tokens.WHITESPACE_PATTERN, "")),
        "n_tokens": F.size(tokens.space_tokens(line)),
        "n_letter_tokens": F.size(tokens.initial_letters(line)),
    }
    # Append a null sentinel to each line's words and sum the line metrics only on that row, so a
    # single scan produces both line-level and word-level counts.
    word = F.explode(F.array_append(tokens.words(line), F.lit(None).cast("string")))
    line_aggs = (
        F.sum(F.when(F.isnull("word"), F.col(name))).alias(name)
        for name in line_metrics
    )
    return (
        book_lines.withColumns(line_metrics)
        .withColumn("word", word)
        .groupBy("book_id", "word")
        .agg(*line_aggs, F.count("word").alias("n_words"))
        .groupBy("book_id")
        .agg(
            *(F.sum(name).alias(name) for name in (*line_metrics, "n_words")),
            F.count("word").alias("n_distinct_words"),
        )
    )


def distinctive_words(book_lines: DataFrame, k: int = 10) -> DataFrame:
    """Return each book's top ``k`` words by TF-IDF as ``(book_id, word, n, n_books, score)``.

    The score is ``n * ln(total_books / n_books)``. Words that appear in every book are excluded.
    """
    counts = materialize(
        _explode_book_words(book_lines)
        .groupBy("book_id", "word")
        .agg(F.count("*").alias("n"))
    )
    total_books = book_lines.agg(F.count_distinct("book_id")).scalar()
    idf_weights = materialize(
        counts.groupBy("word")
        .agg(F.count("*").alias("n_books"))
        .withColumn("rarity", F.log(total_books / F.col("n_books")))
        .filter(F.col("rarity") > 0)
    )
    scored = counts.join(broadcast_if_small(idf_weights), "word").withColumn(
        "score", F.col("n") * F.col("rarity")
    )
    top_words = top_per_group(scored, ["book_id"], [F.desc("score"), "word"], k)
    return top_words.select("book_id", "word", "n", "n_books", "score")


def approx_vocabulary_size(book_lines: DataFrame) -> DataFrame:
    """Count words exactly and estimate distinct words and bigrams, per book and overall.

    ``scope`` is ``book`` or ``corpus``. The text is read once and only HyperLogLog sketches are
    shuffled; the corpus sketches are the union of the per-book sketches.
    """

    def estimate_cardinality(sketch: Column) -> Column:
        return F.zeroifnull(F.hll_sketch_estimate(sketch))

    tokenized = book_lines.select("book_id", tokens.words(F.col("line")).alias("words"))
    bigrams = tokenized.select(
        "book_id", F.inline_outer(tokens.token_bigrams(F.col("words")))
    )
    book_sketches = bigrams.groupBy("book_id").agg(
        F.count("w1").alias("n_words"),
        F.hll_sketch_agg("w1", _HLL_LG_CONFIG_K).alias("words"),
        F.hll_sketch_agg(F.concat("w1", F.lit(" "), "w2"), _HLL_LG_CONFIG_K).alias(
            "bigrams"
        ),
    )
    corpus_sketches = book_sketches.agg(
        F.zeroifnull(F.sum("n_words")).alias("n_words"),
        F.hll_union_agg("words").alias("words"),
        F.hll_union_agg("bigrams").alias("bigrams"),
    )
    all_sketches = book_sketches.withColumn("scope", F.lit("book")).unionByName(
        corpus_sketches.withColumn("scope", F.lit("corpus")), allowMissingColumns=True
    )
    return all_sketches.select(
        "scope",
        "book_id",
        "n_words",
        estimate_cardinality(F.col("words")).alias("distinct_words"),
        estimate_cardinality(F.col("bigrams")).alias("distinct_bigrams"),
    )
