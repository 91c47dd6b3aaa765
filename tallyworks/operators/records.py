"""Field value frequencies in delimited records.

Each ``line`` is split on every separator, with no quote or header handling, and trailing empty
fields are dropped. So ``a,b,c,`` has three fields, while ``a,b,c,,e`` has an empty fourth field.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.defaults import STATE_FIELD_INDEX
from tallyworks.functions.delimited import split_plain, with_parsed_column
from tallyworks.functions.strings import trim
from tallyworks.operators.postings import (
    BLOCK_LINES,
    line_block_start,
    build_posting_blocks,
)


def _with_field_as_key(records: DataFrame, index: int, sep: str) -> DataFrame:
    field = F.get(split_plain(F.col("line"), sep, limit=index + 2), index)
    keyed_records = with_parsed_column(records, "key", field).filter(
        F.col("key").isNotNull()
    )
    return keyed_records.withColumn("key", trim(F.col("key")))


def extract_field(
    records: DataFrame, index: int = STATE_FIELD_INDEX, sep: str = ","
) -> DataFrame:
    """Extract the trimmed field at a zero-based index as ``key``, skipping records without it."""
    return _with_field_as_key(records, index, sep).select("key")


def count_by_field(
    records: DataFrame, index: int = STATE_FIELD_INDEX, sep: str = ","
) -> DataFrame:
    """Count the records for each value of a field, returning ``(key, n)``."""
    return (
        extract_field(records, index, sep).groupBy("key").agg(F.count("*").alias("n"))
    )


def most_frequent_field(
    records: DataFrame, index: int = STATE_FIELD_INDEX, sep: str = ","
) -> DataFrame:
    """Return ``(key, n)`` for the most frequent value of a field, including ties."""
    counts = count_by_field(records, index, sep)
    return counts.filter(F.col("n") == counts.agg(F.max("n")).scalar())


def field_index(
    records: DataFrame,
    index: int = STATE_FIELD_INDEX,
    sep: str = ",",
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Build an inverted index of a field's values, with posting lists per block of lines.

    Returns ``(key, file_id, block, n, line_nos)``.
    """
    occurrences = _with_field_as_key(records, index, sep).withColumn(
        "block", line_block_start(block_lines)
    )
    return build_posting_blocks(occurrences, "key", "file_id")


def field_profile(records: DataFrame, sep: str = ",") -> DataFrame:
    """Compute completeness and value statistics for each field position.

    Returns ``(field_index, n, n_empty, n_distinct, max_length, top_value, top_n)``. Ties for
    ``top_value`` are broken by ascending byte order.
    """
    value, n = F.col("value"), F.col("occurrences")
    counts = (
        records.select(
            F.posexplode(split_plain(F.col("line"), sep)).alias("field_index", "field")
        )
        .groupBy("field_index", trim(F.col("field")).alias("value"))
        .agg(F.count("*").alias("occurrences"))
    )
    return counts.groupBy("field_index").agg(
        F.sum(n).alias("n"),
        F.sum(F.when(value == "", n).otherwise(0)).alias("n_empty"),
        F.count("*").alias("n_distinct"),
        F.max(F.length(value)).alias("max_length"),
        F.min_by(value, F.struct(-n, value)).alias("top_value"),
        F.max(n).alias("top_n"),
    )
