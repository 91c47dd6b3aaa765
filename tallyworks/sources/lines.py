"""Line-based readers for UTF-8 text files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.storage.scratch import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line into a ``line`` column, including blank lines."""
    return spark.read.text(path).toDF("line")


def read_lines_with_location(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(location, line)`` rows, where ``location`` sorts by file path, then line order.

    Row IDs only follow line order within a file split, so the split offset is compared first.
    """
    location = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    return spark.read.text(path).select(
        location.alias("location"), F.col("value").alias("line")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file, line_no, line)`` rows, numbered from 1 in each file.

    Large files are read in parallel.
    """
    lines = materialize(
        read_lines_with_location(spark, path).select("location.*", "line")
    )
    preceding_splits_window = (
        Window.partitionBy("file")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_line_no = F.zeroifnull(F.sum("n").over(preceding_splits_window)) + 1
    line_offsets = (
        lines.groupBy("file", "split_start")
        .agg(F.count("*").alias("n"), F.min("row_id").alias("first_row_id"))
        .select(
            "file",
            "split_start",
            (first_line_no - F.col("first_row_id")).alias("shift"),
        )
    )
    return lines.join(line_offsets, ["file", "split_start"]).select(
        "file", (F.col("row_id") + F.col("shift")).alias("line_no"), "line"
    )
