"""Three line tokenizers that intentionally produce different results.

=================  =============================
``space_tokens``   ``Don't café``: Don't, café
``letter_tokens``  ``Don't café``: Dont, caf
``words``          ``Don't café``: don, t, caf
=================  =============================
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.delimited import split_plain

# Matches one whitespace character: Unicode White_Space or a separator from U+001C to U+001F.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1C-\x1F]"


def space_tokens(line: Column) -> Column:
    """Split on single spaces, preserving case, punctuation and non-trailing empty tokens.

    An empty line yields one empty token, while a line of only spaces yields none.
    """
    return F.when(line == "", F.array(line)).otherwise(split_plain(line, " "))


def letter_tokens(line: Column) -> Column:
    """Split on spaces, keeping only ASCII letters and dropping empty tokens."""
    return F.array_remove(F.split(F.regexp_replace(line, "[^a-zA-Z ]+", ""), " "), "")


def initial_letters(line: Column) -> Column:
    """Extract the first character of each ``letter_tokens`` token in a single pass."""
    return F.regexp_extract_all(line, F.lit("([a-zA-Z])[^ ]*"), 1)


def words(line: Column) -> Column:
    """Lowercase the line and extract all maximal runs of a-z."""
    return F.regexp_extract_all(F.lower(line), F.lit("[a-z]+"), 0)


def has_words(line: Column) -> Column:
    """Check whether ``words`` would return at least one token."""
    return F.lower(line).rlike("[a-z]")


def may_contain_keywords(line: Column, keywords: Iterable[str]) -> Column:
    """Cheaply prefilter for ``keywords`` in ``words``; may give false positives but never misses."""
    return F.lower(line).rlike("|".join(map(re.escape, keywords)))


def token_bigrams(tokens: Column) -> Column:
    """Return ``(w1, w2)`` bigrams of adjacent tokens, with a null ``w2`` for the last token."""
    pairs = F.arrays_zip(tokens, F.slice(tokens, 2, F.array_size(tokens)))
    return pairs.cast("array<struct<w1: string, w2: string>>")
