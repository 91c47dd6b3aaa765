"""Character frequencies by code point, case-sensitive and without Unicode normalization."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.kernels.characters import count_characters
from tallyworks.functions.tokens import WHITESPACE_PATTERN


def _count_chars_by_group(df: DataFrame, group: Column, text: Column) -> DataFrame:
    """Count non-whitespace characters per group.

    Vectorized counting over Arrow batches is several times faster than one row per character.
    """
    return (
        df.filter(text.isNotNull())
        .select(group.cast("string").alias("group"), text.cast("binary").alias("text"))
        .mapInArrow(count_characters, "group string, ch string, n bigint")
        .groupBy("group", "ch")
        .agg(F.sum("n").alias("n"))
        .filter(~F.col("ch").rlike(WHITESPACE_PATTERN))
    )


def char_count(lines: DataFrame) -> DataFrame:
    """Count each non-whitespace character, returning ``(ch, n)``."""
    return _count_chars_by_group(lines, F.lit(""), F.col("line")).drop("group")


def char_shares(documents: DataFrame, by: str = "lang") -> DataFrame:
    """Compute each character's relative frequency in ``text`` for each group of documents.

    Returns ``(by, ch, n, share)``.
    """
    counts = _count_chars_by_group(
        documents, F.col(by), F.col("text")
    ).withColumnRenamed("group", by)
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy(by))
    )
