"""String trimming and place name normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trim all characters from U+0000 through U+0020 (space). U+00A0 and U+200B are not trimmed.
TRIM_CHARS = "".join(chr(code) for code in range(ord(" ") + 1))

# Names may contain any printable ASCII character except the double quote.
_INVALID_NAME_CHAR_PATTERN = "[^ !#-~]"


def trim(text: Column) -> Column:
    """Strip leading and trailing ``TRIM_CHARS``."""
    # Trimming by character set is slow and rarely needed, so check the first and last characters.
    is_trimmed = (text >= "!") & (F.substring(text, -1, 1) >= "!")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(TRIM_CHARS)))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only ``TRIM_CHARS``."""
    return ~text.rlike(r"[^\x00-\x20]")


def clean_name(name: Column) -> Column:
    """Trim a name, then remove double quotes and all characters outside printable ASCII.

    This is lossy and does not trim again afterwards: ``Bogotá`` becomes ``Bogot``, and a
    space after an opening quote is preserved. Returns null for null input.
    """
    return F.regexp_replace(trim(name), _INVALID_NAME_CHAR_PATTERN, "")


def name_key(name: Column) -> Column:
    """Return the cleaned, lowercased name as a key for matching spelling variants."""
    return F.lower(clean_name(name))


def spelling_key(name: Column) -> Column:
    """Normalize a name's case and whitespace, and remove double quotes and invisible characters.

    Unlike ``name_key``, this preserves all letters and accents, so distinct names never collide.
    """
    normalized = F.regexp_replace(name, r"[\t\n\r\p{Z}]+", " ")
    return F.lower(F.trim(F.regexp_replace(normalized, r'["\p{Cc}\p{Cf}]', "")))
