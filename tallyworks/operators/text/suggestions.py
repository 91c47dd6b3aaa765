"""Next-word prediction from bigram frequencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.ranking import top_per_group, with_global_row_number
from tallyworks.operators.text.bigrams import explode_bigrams
from tallyworks.storage.scratch import materialize


def split_books(book_lines: DataFrame, train_percent: int) -> DataFrame:
    """Mark the first ``train_percent`` percent of each book's lines, rounded down, for training.

    Returns ``(line, is_train)``. Row numbers are assigned across range partitions to avoid
    processing a large book in a single task.
    """
    numbered = with_global_row_number(
        book_lines.select("book_id", "line_no", "line"), ["book_id", "line_no"]
    )
    test_start = F.expr(f"min(position) + count(*) * {train_percent} DIV 100").alias(
        "test_from"
    )
    cutoffs = materialize(numbered.groupBy("book_id").agg(test_start))
    lines_with_cutoff = numbered.join(broadcast_if_small(cutoffs), "book_id")
    return lines_with_cutoff.selectExpr("line", "position < test_from AS is_train")


def suggest_next_words(
    book_lines: DataFrame, k: int = 3, train_percent: int = 70
) -> tuple[DataFrame, float | None]:
    """Build next-word suggestions from the training split and evaluate them on the test split.

    Returns ``(word, position, next_word, n_train, n_hits, n_test)`` and the hit rate over all test
    bigrams, which is ``None`` if there are none.

    A word's suggestions are its ``k`` most frequent successors in the training split, with ties
    broken alphabetically. ``n_hits`` counts the suggested bigram in the test split, and ``n_test``
    counts all test bigrams that start with the word.
    """
    is_train = F.col("is_train")
    bigram_counts = materialize(
        explode_bigrams(split_books(book_lines, train_percent), "is_train")
        .filter(F.isnotnull("w2"))
        .groupBy(F.col("w1").alias("word"), F.col("w2").alias("next_word"))
        .agg(
            F.count_if(is_train).alias("n_train"), F.count_if(~is_train).alias("n_hits")
        )
    )
    suggestions = top_per_group(
        bigram_counts.filter("n_train > 0"),
        ["word"],
        [F.desc("n_train"), "next_word"],
        k,
    )
    evaluated = materialize(
        suggestions.join(
            bigram_counts.groupBy("word").agg(F.sum("n_hits").alias("n_test")), "word"
        ).select("word", "position", "next_word", "n_train", "n_hits", "n_test")
    )
    n_hits, n_test_bigrams = (
        df.agg(F.sum("n_hits")).first()[0] or 0 for df in (evaluated, bigram_counts)
    )
    return evaluated, n_hits / n_test_bigrams if n_test_bigrams else None
