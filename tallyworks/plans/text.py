"""Queries over ``book_lines``, ``searches`` and ``documents``."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs import text as jobs
from tallyworks.operators.postings import merge_posting_blocks
from tallyworks.operators.text import (
    bigrams,
    characters,
    counts,
    relevance,
    search,
    vocabulary,
)
from tallyworks.plans.running import (
    stage_as_files,
    new_output_path,
    run_streaming_job,
    run_batch_job,
)
from tallyworks.sources import lines
from tallyworks.sources.tables import load_table, table_path
from tallyworks.streaming import counts as streams


def _load_book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "book_lines")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the books as text files and read back every line."""
    return lines.read_lines(spark, stage_as_files(_load_book_lines(spark, data_dir)))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each space-separated token."""
    return counts.word_count(_load_book_lines(spark, data_dir))


def keyword_count_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count case-sensitive matches of the default keywords, ignoring punctuation."""
    return counts.keyword_count_exact(_load_book_lines(spark, data_dir))


def keyword_count_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count case-insensitive matches of the default keywords."""
    return counts.keyword_count_ignore_case(_load_book_lines(spark, data_dir))


def initial_letter_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words by initial letter."""
    return counts.initial_letter_count(_load_book_lines(spark, data_dir))


def char_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each non-whitespace character."""
    return characters.char_count(_load_book_lines(spark, data_dir))


def char_shares_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each character's relative frequency per document language."""
    return characters.char_shares(load_table(spark, data_dir, "documents"), "lang")


def top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent bigrams."""
    return bigrams.top_bigrams(_load_book_lines(spark, data_dir))


def top_bigrams_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent bigrams in each book."""
    return bigrams.top_bigrams_per_book(_load_book_lines(spark, data_dir))


def bigram_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift (observed over expected frequency) of each frequent bigram."""
    return bigrams.collocations(_load_book_lines(spark, data_dir))


def approx_frequent_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find bigrams with a relative frequency of at least 0.05%."""
    return bigrams.approx_frequent_bigrams(_load_book_lines(spark, data_dir))


def word_frequency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency and compute their cumulative share of the text."""
    return vocabulary.word_frequency_ranks(_load_book_lines(spark, data_dir))


def book_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines, characters, words and distinct words in each book."""
    return vocabulary.book_profile(_load_book_lines(spark, data_dir))


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 words in each book by TF-IDF."""
    return vocabulary.distinctive_words(_load_book_lines(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word and bigram counts per book and for the whole corpus."""
    return vocabulary.approx_vocabulary_size(_load_book_lines(spark, data_dir))


def keyword_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each occurrence of the default keywords with five context words on either side."""
    return search.concordance(_load_book_lines(spark, data_dir))


def word_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the inverted index, then return the line numbers per word and book."""
    blocks = jobs.word_index(
        spark, table_path(data_dir, "book_lines"), new_output_path(spark)
    )
    return merge_posting_blocks(blocks, "word", "book_id")


def word_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lines matching each saved search using the stored inverted index."""
    index = jobs.word_index(
        spark, table_path(data_dir, "book_lines"), new_output_path(spark)
    )
    searches = load_table(spark, data_dir, "searches")
    return search.run_searches(index, _load_book_lines(spark, data_dir), searches)


def rank_books_by_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 books for each saved search by BM25 score."""
    return relevance.rank_books(
        _load_book_lines(spark, data_dir), load_table(spark, data_dir, "searches")
    )


def next_word_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train next-word suggestions on the first 70% of each book and evaluate on the rest."""
    return jobs.next_word(
        spark, table_path(data_dir, "book_lines"), new_output_path(spark)
    )


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word count job on text files, writing sorted output."""
    return run_batch_job(jobs.word_count, _load_book_lines(spark, data_dir))


def keyword_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the case-sensitive keyword count job on text files, writing sorted output."""
    return run_batch_job(jobs.keyword_count, _load_book_lines(spark, data_dir))


def initial_letter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial letter count job on text files, writing sorted output."""
    return run_batch_job(jobs.initial_letters, _load_book_lines(spark, data_dir))


def text_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the character, keyword and bigram reports from text files in one run."""
    return run_batch_job(jobs.text_statistics, _load_book_lines(spark, data_dir))


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the books in micro-batches and return the cumulative word counts."""
    lines_df = _load_book_lines(spark, data_dir).select("line")
    return run_streaming_job(streams.stream_word_count, lines_df, file_format="text")
