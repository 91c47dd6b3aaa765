"""Token, keyword and initial letter counts.

Each takes one scan and one shuffle, with map-side aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.defaults import EXACT_KEYWORDS, CASE_INSENSITIVE_KEYWORDS
from tallyworks.functions import tokens


def _count_words(lines: DataFrame, words: Column) -> DataFrame:
    return (
        lines.select(F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )


def word_count(lines: DataFrame) -> DataFrame:
    """Count raw space-separated tokens, including empty ones, returning ``(word, n)``."""
    return _count_words(lines, tokens.space_tokens(F.col("line")))


def word_count_ignore_case(lines: DataFrame) -> DataFrame:
    """Count lowercased words (runs of letters), returning ``(word, n)``."""
    return _count_words(lines, tokens.words(F.col("line")))


def keyword_count_exact(
    lines: DataFrame, words: Sequence[str] = EXACT_KEYWORDS
) -> DataFrame:
    """Count case-sensitive keyword matches, ignoring punctuation. Returns ``(word, n)``."""
    counts = _count_words(lines, tokens.letter_tokens(F.col("line")))
    return counts.filter(F.col("word").isin(list(words)))


def keyword_count_ignore_case(
    lines: DataFrame, words: Sequence[str] = CASE_INSENSITIVE_KEYWORDS
) -> DataFrame:
    """Count case-insensitive keyword matches on whole runs of letters. Returns ``(word, n)``."""
    keywords = [word.lower() for word in words]
    candidates = lines.filter(tokens.may_contain_keywords(F.col("line"), keywords))
    return word_count_ignore_case(candidates).filter(F.col("word").isin(keywords))


def initial_letter_count(lines: DataFrame) -> DataFrame:
    """Count tokens by their lowercased first ASCII letter, returning ``(letter, n)``."""
    initials = lines.select(
        F.explode(tokens.initial_letters(F.col("line"))).alias("initial")
    )
    return initials.groupBy(F.lower("initial").alias("letter")).agg(
        F.count("*").alias("n")
    )
