"""BM25 relevance ranking of books for search queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import tokens
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.ranking import top_per_group
from tallyworks.storage.scratch import materialize


def _count_terms_by_book(book_lines: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Count query term occurrences per book, returning ``(book_id, word, n)``.

    All other words are counted under a null ``word``. A book without words still gets that row,
    with a count of 0.
    """
    words = book_lines.select(
        "book_id", F.explode_outer(tokens.words(F.col("line"))).alias("any")
    )
    return materialize(
        words.join(
            broadcast_if_small(query_terms), F.col("any") == F.col("word"), "left"
        )
        .groupBy("book_id", "word")
        .agg(F.count("any").alias("n"))
    )


def rank_books(
    book_lines: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Find the top ``k`` books for each query by BM25 score.

    Returns ``(search_id, position, book_id, n_matched, score)``.

    A query consists of the distinct words in ``terms``, and a book must contain at least one. Ties
    are broken by lowest id. Each task scores a partition of the books against all queries and emits
    only its top ``k`` per query.
    """
    words = F.explode(F.array_distinct(tokens.words(F.col("terms")))).alias("word")
    query_terms = materialize(queries.select("search_id", words))
    term_counts = _count_terms_by_book(
        book_lines, query_terms.select("word").distinct()
    )
    book_lengths = term_counts.groupBy("book_id").agg(F.sum("n").alias("length"))
    n_books, mean_length = book_lengths.agg(F.count("*"), F.avg("length")).first()

    idf = F.log1p((n_books - F.count("*") + 0.5) / (F.count("*") + 0.5)).alias("rarity")
    weighted_terms = materialize(
        query_terms.join(term_counts.groupBy("word").agg(idf), "word")
    )
    tf = F.col("n")
    relative_length = F.col("length") / (mean_length or 1)
    term_score = (
        F.col("rarity") * (k1 + 1) * tf / (tf + k1 * (1 - b + b * relative_length))
    )
    scores = (
        term_counts.repartition("book_id")
        .join(book_lengths, "book_id")
        .join(broadcast_if_small(weighted_terms), "word")
        .groupBy("book_id", "search_id")
        .agg(
            F.count("*").cast("int").alias("n_matched"),
            F.sum(term_score).alias("score"),
        )
    )
    # Round the sort key so that floating-point summation order does not break ties.
    top_books = top_per_group(
        scores, ["search_id"], [F.rint(F.col("score") * -1e12), "book_id"], k
    )
    return top_books.select("search_id", "position", "book_id", "n_matched", "score")
