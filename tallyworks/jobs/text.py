"""Jobs over a corpus of UTF-8 text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.defaults import EXACT_KEYWORDS, CASE_INSENSITIVE_KEYWORDS
from tallyworks.operators.text import bigrams, characters, counts, search, suggestions
from tallyworks.sources.lines import read_lines
from tallyworks.sources.tables import read_table
from tallyworks.storage.table import StoredTable
from tallyworks.storage.text_output import materialize_and_write_lines, write_lines


def word_count(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count space-separated tokens and write sorted (word, n) lines to a new directory."""
    return materialize_and_write_lines(
        counts.word_count(read_lines(spark, input_path)), output_path, ["word"]
    )


def keyword_count(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    keywords: Sequence[str] = EXACT_KEYWORDS,
) -> DataFrame:
    """Write sorted, case-sensitive keyword counts to a new directory, ignoring punctuation."""
    keyword_counts = counts.keyword_count_exact(read_lines(spark, input_path), keywords)
    return materialize_and_write_lines(keyword_counts, output_path, ["word"])


def initial_letters(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Count words by first letter and write sorted (letter, n) lines to a new directory."""
    letter_counts = counts.initial_letter_count(read_lines(spark, input_path))
    return materialize_and_write_lines(letter_counts, output_path, ["letter"])


def text_statistics(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    keywords: Sequence[str] = CASE_INSENSITIVE_KEYWORDS,
    k: int = 20,
) -> DataFrame:
    """Write character, case-insensitive keyword and top bigram counts to a new directory.

    Output lines are (report, term, n), sorted by descending count within each report. The three
    aggregations each scan the input files, which is cheaper than caching a large corpus.
    """
    lines = read_lines(spark, input_path)
    bigram_counts = bigrams.top_bigrams(lines, k).select(
        F.concat_ws(" ", "w1", "w2"), "n"
    )
    reports = (
        characters.char_count(lines)
        .select(F.lit("char"), "*")
        .union(
            counts.keyword_count_ignore_case(lines, keywords).select(
                F.lit("keyword"), "*"
            )
        )
        .union(bigram_counts.select(F.lit("bigram"), "*"))
        .toDF("report", "term", "n")
    )
    sort_order = ["report", F.desc("n"), "term"]
    return materialize_and_write_lines(reports, output_path, sort_order).orderBy(
        sort_order
    )


def word_index(spark: SparkSession, book_lines_path: str, index_path: str) -> DataFrame:
    """Build and overwrite the inverted index for a (book_id, line_no, line) table.

    Postings are stored in blocks of lines; use ``postings.merge_posting_blocks`` to merge them.
    """
    posting_blocks = search.build_inverted_index(read_table(spark, book_lines_path))
    # Sorting by word lets lookups skip most of the index using Parquet min/max statistics.
    return StoredTable(spark, index_path).replace(
        posting_blocks.sortWithinPartitions("word")
    )


def search_index(
    spark: SparkSession,
    index_path: str,
    table_path: str,
    *,
    words: Sequence[str] = ("whale", "ocean"),
) -> DataFrame:
    """Overwrite a table with the lines containing all given words, using only the stored index."""
    matching_lines = search.find_lines_with_all_words(
        read_table(spark, index_path), words
    )
    return StoredTable(spark, table_path).replace(matching_lines)


def next_word(
    spark: SparkSession,
    book_lines_path: str,
    output_root: str,
    *,
    k: int = 3,
    train_percent: int = 70,
) -> DataFrame:
    """Train next-word suggestions on the first part of each book and evaluate on the rest.

    Overwrites the ``suggestions`` table and the one-line ``hit_rate`` report.
    """
    evaluated_df, hit_rate = suggestions.suggest_next_words(
        read_table(spark, book_lines_path), k, train_percent
    )
    hit_rate_col = F.lit(hit_rate).cast("double").alias("hit_rate")
    stored_df = StoredTable(spark, f"{output_root}/suggestions").replace(
        evaluated_df.select("*", hit_rate_col)
    )
    report = spark.range(1).select(
        F.format_string("Hit rate: %s", hit_rate_col).alias("line")
    )
    write_lines(report, f"{output_root}/hit_rate", replace=True)
    return stored_df
