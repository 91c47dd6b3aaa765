"""Readers for the raw capitals list: CSV lines that start with a country and its capital."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.delimited import get_csv_field, split_csv, with_parsed_column
from tallyworks.operators.ranking import with_global_row_number
from tallyworks.sources.lines import read_lines_with_location


def read_capital_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(seq, country, capital)`` rows, skipping headers and single-field lines.

    ``seq`` is a non-numeric sort key that follows file order. This is sufficient for joins and
    avoids the cost of assigning row numbers.
    """
    fields = F.col("fields")
    entry = F.struct(
        get_csv_field(fields, 0).alias("country"),
        get_csv_field(fields, 1).alias("capital"),
    )
    lines = read_lines_with_location(spark, path).withColumn(
        "fields", split_csv(F.col("line"), 2)
    )
    return (
        with_parsed_column(lines, "entry", entry)
        .select(F.col("location").alias("seq"), "entry.*")
        .filter(F.col("capital").isNotNull() & (F.col("country") != "country"))
    )


def read_capitals(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(seq, country, capital)`` rows, with ``seq`` numbered from 1 in file order."""
    numbered_df = with_global_row_number(read_capital_entries(spark, path), ["seq"])
    return numbered_df.select(F.col("position").alias("seq"), "country", "capital")
