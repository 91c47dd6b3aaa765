"""Inverted indexes that map each term and file to the line numbers containing the term.

Posting lists are built and stored in blocks of consecutive lines. A frequent term in a large file
therefore produces many small rows distributed across tasks, rather than one unbounded array.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_LINES = 8192


def line_block_start(block_lines: int = BLOCK_LINES) -> Column:
    """Return the first line number of the block containing ``line_no``."""
    return F.col("line_no") - F.pmod("line_no", block_lines)


def build_posting_blocks(
    occurrences: DataFrame, term_col: str, file_col: str
) -> DataFrame:
    """Group ``(term, file, block, line_no)`` rows into ``(term, file, block, n, line_nos)``.

    ``n`` is the occurrence count, and ``line_nos`` holds distinct line numbers in ascending order.
    """
    line_nos = F.array_distinct(F.sort_array(F.collect_list("line_no")))
    return occurrences.groupBy(term_col, file_col, "block").agg(
        F.count("*").alias("n"), line_nos.alias("line_nos")
    )


def merge_posting_blocks(blocks: DataFrame, term_col: str, file_col: str) -> DataFrame:
    """Concatenate posting blocks in order into ``(term, file, n, line_nos)``.

    Each full posting list must fit in one row. For files with hundreds of millions of lines, filter
    the terms first or use the blocks directly.
    """
    sorted_blocks = F.sort_array(F.collect_list(F.struct("block", "line_nos")))
    return blocks.groupBy(term_col, file_col).agg(
        F.sum("n").alias("n"), F.flatten(sorted_blocks["line_nos"]).alias("line_nos")
    )
