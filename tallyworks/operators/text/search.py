"""Full-text search over books: inverted index and concordance (keyword in context)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.defaults import CASE_INSENSITIVE_KEYWORDS
from tallyworks.functions import tokens
from tallyworks.operators.joins import broadcast_if_small, estimate_fixed_width_bytes
from tallyworks.operators.postings import (
    BLOCK_LINES,
    line_block_start,
    build_posting_blocks,
)
from tallyworks.operators.ranking import with_global_row_number
from tallyworks.storage.scratch import materialize


def build_inverted_index(
    book_lines: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Build an inverted index of words, with posting lists per block of lines.

    Returns ``(word, book_id, block, n, line_nos)``.
    """
    # Repartition before exploding lines into words to shuffle a tenth as many rows.
    blocks = book_lines.withColumn("block", line_block_start(block_lines)).repartition(
        "book_id", "block"
    )
    occurrences = blocks.withColumn("word", F.explode(tokens.words(F.col("line"))))
    return build_posting_blocks(occurrences, "word", "book_id")


def find_lines_with_all_words(index: DataFrame, words: Sequence[str]) -> DataFrame:
    """Return ``(book_id, line_no)`` for lines with all ``words``, using only the inverted index."""
    query_terms = sorted({word.lower() for word in words})
    return (
        index.filter(F.col("word").isin(query_terms))
        .select("book_id", F.explode("line_nos").alias("line_no"))
        .groupBy("book_id", "line_no")
        .agg(F.count("*").alias("n_words"))
        .filter(F.col("n_words") == len(query_terms))
        .drop("n_words")
    )


def _to_padded_text(words: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def run_searches(
    index: DataFrame, book_lines: DataFrame, queries: DataFrame
) -> DataFrame:
    """Return ``(search_id, book_id, line_no)`` for every line that matches a query.

    Lines containing all words in ``terms`` are looked up in the inverted index. If ``mode`` is
    ``phrase`` (case-insensitive), the words must also appear consecutively and in order. Any other
    mode, including null, only requires all words to be present. A query without words matches
    nothing.
    """
    words = tokens.words(F.col("terms"))
    query_terms = queries.select(
        "search_id",
        F.size(F.array_distinct(words)).alias("n_wanted"),
        F.lower(F.trim("mode")).eqNullSafe("phrase").alias("is_phrase"),
        F.explode(F.array_distinct(words)).alias("word"),
    )
    posting_lists = F.col("lists")
    intersection = F.aggregate(
        posting_lists, posting_lists[0], lambda acc, x: F.array_intersect(acc, x)
    )
    matches = materialize(
        index.join(broadcast_if_small(query_terms), "word")
        .groupBy("search_id", "n_wanted", "is_phrase", "book_id", "block")
        .agg(F.collect_list("line_nos").alias("lists"))
        .filter(F.size(posting_lists) == F.col("n_wanted"))
        .select(
            "search_id",
            "is_phrase",
            "book_id",
            F.explode(intersection).alias("line_no"),
        )
    )
    phrases = queries.select("search_id", _to_padded_text(words).alias("phrase"))
    padded_line = _to_padded_text(tokens.words(F.col("line"))).alias("own")
    phrase_matches = (
        matches.filter("is_phrase")
        .join(
            book_lines.select("book_id", "line_no", padded_line), ["book_id", "line_no"]
        )
        .join(broadcast_if_small(phrases), "search_id")
        .filter(F.col("own").contains(F.col("phrase")))
    )
    columns = ["search_id", "book_id", "line_no"]
    return (
        matches.filter("NOT is_phrase")
        .select(columns)
        .union(phrase_matches.select(columns))
    )


def _with_context_lines(lines: DataFrame, is_match: Column, width: int) -> DataFrame:
    """Return matching lines with up to ``width`` preceding and following lines of the same book.

    Lines get consecutive row numbers across range partitions, and context is joined by row number.
    This tolerates gaps in ``line_no`` and avoids processing a whole book in one task.
    """

    def concat_lines(condition: Column) -> Column:
        parts = F.collect_list(F.when(condition, F.struct("step", "line")))
        return F.concat_ws(" ", F.sort_array(parts)["line"])

    numbered = with_global_row_number(lines, ["book_id", "line_no"])
    offset = F.col("step")
    matches = materialize(
        numbered.filter(is_match).select("book_id", "line_no", "position")
    )
    context_keys = matches.withColumn(
        "step", F.explode(F.sequence(F.lit(-width), F.lit(width)))
    )
    context_keys = context_keys.withColumn("position", F.col("position") + offset)
    n_bytes = estimate_fixed_width_bytes(
        matches.count() * (2 * width + 1), len(context_keys.columns)
    )
    return (
        numbered.drop("line_no")
        .join(broadcast_if_small(context_keys, n_bytes), ["book_id", "position"])
        .groupBy("book_id", "line_no")
        .agg(
            concat_lines(offset < 0).alias("text_before"),
            concat_lines(offset == 0).alias("line"),
            concat_lines(offset > 0).alias("text_after"),
        )
    )


def concordance(
    book_lines: DataFrame,
    words: Sequence[str] = CASE_INSENSITIVE_KEYWORDS,
    width: int = 5,
) -> DataFrame:
    """Find every keyword occurrence, with up to ``width`` words of context on either side.

    Returns ``(book_id, line_no, word_no, word, words_before, words_after)``. Context spans lines,
    including empty ones, but never crosses book boundaries.
    """
    keywords = [word.lower() for word in words]
    line = F.col("line")
    # Drop lines without words so that ``width`` context lines contain at least ``width`` words.
    lines_with_words = book_lines.select("book_id", "line_no", "line").filter(
        tokens.has_words(line)
    )
    candidates = (
        _with_context_lines(
            lines_with_words, tokens.may_contain_keywords(line, keywords), width
        )
        .select(
            "book_id",
            "line_no",
            tokens.words(F.col("text_before")).alias("before"),
            tokens.words(line).alias("own"),
            tokens.words(F.col("text_after")).alias("after"),
        )
        .withColumn("passage", F.concat("before", "own", "after"))
    )
    candidate_words = candidates.select("*", F.posexplode("own").alias("index", "word"))
    word_offset = F.size("before") + F.col("index")
    n_words_before = F.least(word_offset, F.lit(width))
    return candidate_words.filter(F.col("word").isin(keywords)).select(
        "book_id",
        "line_no",
        (F.col("index") + 1).alias("word_no"),
        "word",
        F.array_join(
            F.slice("passage", word_offset - n_words_before + 1, n_words_before), " "
        ).alias("words_before"),
        F.array_join(F.slice("passage", word_offset + 2, width), " ").alias(
            "words_after"
        ),
    )
