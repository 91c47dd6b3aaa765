"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def normalized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def document_key() -> Column:
    """Return a join key that distinguishes documents even when IDs are null or duplicated."""
    return F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), text_hash()).alias(
        "key"
    )


def row_struct() -> Column:
    """Pack all input columns into a struct to avoid name collisions with added columns."""
    return F.struct("*").alias("row")


def regex_matches(text: Column | str, pattern: str) -> Column:
    """Return all leftmost, non-overlapping matches of ``pattern``."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_words(text: Column) -> Column:
    """Return the tokens matching ``WORD_PATTERN``, using a single-character split for speed."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string maps to ``fold``. Null IDs are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def array_sum(values: Column, data_type: str = "bigint") -> Column:
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row.

    The optimizer inlines plain projections into downstream filters and lambdas, which would
    repeat a text split for every word. Generator expressions are never inlined.
    """
    computed_df = df.withColumns(
        {f"_{name}": column for name, column in columns.items()}
    )
    fields = (F.col(f"_{name}").alias(name) for name in columns)
    return computed_df.select(*df.columns, F.inline(F.array(F.struct(*fields))))
