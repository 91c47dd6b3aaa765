"""Expressions that split delimited lines into fields, with or without quote handling.

Spark's CSV reader cannot distinguish missing fields from empty ones, and it drops blank lines.
The audit jobs need to detect both cases, so lines are split with column expressions instead.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.strings import TRIM_CHARS, trim

# Matches a comma, zero or more quoted segments (the last may be unterminated), then unquoted text.
_CSV_FIELD = r',((?:"[^"]*+"?)*+[^,]*+)'
# Group 1 captures the quoted content; group 2 captures any text after the closing quote.
_QUOTED_FIELD = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)'


def split_csv(line: Column, n_fields: int) -> Column:
    """Split a CSV line, keeping quotes. Only the first ``n_fields`` are guaranteed to be split.

    A field that starts with a quote extends to its closing quote, or else to the end of the line.
    """
    quote_aware = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.when(line.contains('"'), quote_aware).otherwise(
        F.split(line, ",", n_fields + 1)
    )


def get_csv_field(fields: Column, index: int) -> Column:
    """Return a ``split_csv`` field, unquoted then trimmed, or null if the index is out of range."""
    field = F.get(fields, index)
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    unquoted = F.concat(unescaped, F.regexp_extract(field, _QUOTED_FIELD, 2))
    return F.when(
        field.startswith('"'), F.btrim(unquoted, F.lit(TRIM_CHARS))
    ).otherwise(trim(field))


def split_plain(line: Column, sep: str = ",", limit: int = -1) -> Column:
    """Split on ``sep`` without quote handling, dropping trailing empty fields."""
    if len(sep) != 1:
        raise ValueError(f"the separator must be one character, not {sep!r}")
    content = F.rtrim(line, F.lit(sep))
    return F.when(content != "", F.split(content, re.escape(sep), limit)).otherwise(
        F.array()
    )


def with_parsed_column(df: DataFrame, name: str, parse_expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters.

    Catalyst inlines a column's expression into every pushed-down filter, which would parse each
    line several times. Exploding a single-element array blocks that predicate pushdown.
    """
    return df.withColumn(name, parse_expr).withColumn(name, F.explode(F.array(name)))
