"""Parsing for raw rating lines.

The format is ``user::item::rating``, optionally followed by ``::epoch_seconds`` and extra fields.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.delimited import with_parsed_column
from tallyworks.functions.numbers import parse_decimal, parse_integer
from tallyworks.functions.strings import is_blank, trim
from tallyworks.sources.lines import read_lines


def parse_rating_lines(lines: DataFrame, sep: str = "::") -> DataFrame:
    """Add ``user_id``, ``item_id``, ``rating``, ``epoch_seconds`` and ``reason`` to every line.

    ``reason`` is null for a well-formed line. Otherwise it is the first failed check: ``blank``,
    ``short``, ``bad_user``, ``bad_item`` or ``bad_rating``. A missing or unparseable timestamp
    becomes null and does not invalidate the line.
    """
    fields = F.col("_fields")
    user, item, rating, timestamp = (trim(F.get(fields, index)) for index in range(4))
    parsed_df = lines.withColumn(
        "_fields", F.split("line", re.escape(sep), 5)
    ).withColumns(
        {
            "user_id": parse_integer(user),
            "item_id": parse_integer(item),
            "rating": parse_decimal(rating),
            "epoch_seconds": parse_integer(timestamp),
        }
    )
    reason = (
        F.when(
            F.size(fields) < 3,
            F.when(is_blank(F.col("line")), "blank").otherwise("short"),
        )
        .when(F.col("user_id").isNull(), "bad_user")
        .when(F.col("item_id").isNull(), "bad_item")
        .when(F.col("rating").isNull(), "bad_rating")
    )
    return with_parsed_column(parsed_df, "reason", reason).drop("_fields")


def read_ratings(spark: SparkSession, path: str, sep: str = "::") -> DataFrame:
    """Read ``(user_id, item_id, rating)`` rows. A malformed line raises when an action runs."""
    error_message = F.format_string(
        "malformed rating line (%s): '%s'", "reason", "line"
    )
    # Validate in a filter so that column pruning cannot remove the check.
    is_well_formed = F.when(F.col("reason").isNull(), True).otherwise(
        F.raise_error(error_message)
    )
    parsed_df = parse_rating_lines(read_lines(spark, path), sep)
    return parsed_df.filter(is_well_formed).select("user_id", "item_id", "rating")
