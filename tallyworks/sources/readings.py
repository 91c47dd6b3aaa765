"""Parsing for raw temperature CSV files.

Records have eight positional fields and may be mixed with headers and malformed lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.delimited import get_csv_field, split_csv, with_parsed_column
from tallyworks.functions.numbers import parse_decimal, parse_integer
from tallyworks.functions.strings import is_blank
from tallyworks.operators.climate.cleaning import MISSING_TEMP_THRESHOLD
from tallyworks.sources.lines import read_lines

READING_FIELDS = ("region", "country", "state", "city", "month", "day", "year", "temp")


def parse_reading_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into the eight fields and add a ``verdict`` column. No rows are dropped.

    ``temp`` is a double, null unless the field is a finite decimal; other fields remain strings.
    ``verdict`` is the first matching validation status: ``blank``, ``header``, ``short``,
    ``bad_temp``, ``missing`` (a sentinel temperature) or ``valid``.
    """
    fields = F.col("_fields")
    n_fields = len(READING_FIELDS)
    split_df = with_parsed_column(lines, "_fields", split_csv(F.col("line"), n_fields))
    fields_df = split_df.withColumns(
        {name: get_csv_field(fields, i) for i, name in enumerate(READING_FIELDS)}
    )
    parsed_df = with_parsed_column(fields_df, "temp", parse_decimal(F.col("temp")))
    validation_status = (
        F.when(is_blank(F.col("line")), "blank")
        .when(F.col("region") == "Region", "header")
        .when(F.size(fields) < n_fields, "short")
        .when(F.col("temp").isNull(), "bad_temp")
        .when(F.col("temp") <= MISSING_TEMP_THRESHOLD, "missing")
        .otherwise("valid")
    )
    return parsed_df.withColumn("verdict", validation_status).drop("_fields")


def with_numeric_dates(parsed_df: DataFrame) -> DataFrame:
    """Parse month, day and year as integers (null if unparseable), without validating the date."""
    return parsed_df.withColumns(
        {name: parse_integer(F.col(name), "int") for name in ("month", "day", "year")}
    )


def read_readings(
    spark: SparkSession, path: str, *, numeric_dates: bool = True
) -> DataFrame:
    """Read the eight fields of each line with a numeric temperature, including sentinel values.

    Headers and blank, short or malformed lines are skipped, and extra fields are ignored. If
    ``numeric_dates`` is false, month, day and year keep their original string values.
    """
    readings = parse_reading_lines(read_lines(spark, path)).filter(
        F.col("temp").isNotNull()
    )
    return (with_numeric_dates(readings) if numeric_dates else readings).select(
        *READING_FIELDS
    )
