"""Jobs that ingest raw files into typed tables, audit data quality and upsert changes.

Table writes are atomic. If a job fails or is interrupted, the previous contents remain intact and
the job is safe to rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import year_month_key
from tallyworks.operators.climate.daily import newest_versions, to_change_records
from tallyworks.sources.capitals import read_capitals
from tallyworks.sources.inferred_csv import describe_columns, read_csv_inferred
from tallyworks.sources.lines import read_numbered_lines
from tallyworks.sources.ratings import parse_rating_lines, read_ratings
from tallyworks.sources.readings import parse_reading_lines, read_readings
from tallyworks.sources.tables import read_table
from tallyworks.storage.scratch import materialize
from tallyworks.storage.table import MergedTable, StoredTable

_VERSIONS_SCHEMA = (
    "country string, state string, city string, year int, month int, day int, temp double,"
    " received_at timestamp_ntz"
)


def ingest_readings(spark: SparkSession, input_path: str, table_path: str) -> DataFrame:
    """Overwrite a typed readings table from raw CSV files, skipping malformed lines."""
    return StoredTable(spark, table_path).replace(read_readings(spark, input_path))


def ingest_capitals(spark: SparkSession, input_path: str, table_path: str) -> DataFrame:
    """Overwrite the typed capitals table from a raw CSV file, preserving input order."""
    return StoredTable(spark, table_path).replace(read_capitals(spark, input_path))


def ingest_ratings(
    spark: SparkSession, input_path: str, table_path: str, *, sep: str = "::"
) -> DataFrame:
    """Overwrite a typed ratings table from raw files. Any malformed line fails the whole load."""
    return StoredTable(spark, table_path).replace(read_ratings(spark, input_path, sep))


def ingest_lines(
    spark: SparkSession, input_path: str, table_path: str, *, id_column: str = "file_id"
) -> DataFrame:
    """Overwrite a table with numbered lines from text files, for the index and audit jobs.

    The id is a 64-bit hash of the file path. The path is also stored in its own column.
    """
    lines = read_numbered_lines(spark, input_path)
    lines_with_id = lines.select(F.xxhash64("file").alias(id_column), "*")
    return StoredTable(spark, table_path).replace(lines_with_id)


def load_csv(
    spark: SparkSession, input_path: str, table_path: str, *, multi_line: bool = False
) -> DataFrame:
    """Overwrite a table from CSV files using schema inference, and return a column summary."""
    df = read_csv_inferred(spark, input_path, multi_line=multi_line)
    return describe_columns(StoredTable(spark, table_path).replace(df))


def audit_readings(
    spark: SparkSession, lines_path: str, quarantine_path: str
) -> DataFrame:
    """Count a table's raw temperature lines by file and verdict, and quarantine malformed lines."""
    is_malformed = F.col("verdict").isin("short", "bad_temp")
    # Compute both outputs in one pass: each malformed line gets its own group, while the other
    # lines are only counted.
    line_counts = materialize(
        parse_reading_lines(read_table(spark, lines_path))
        .withColumn("damaged", F.when(is_malformed, F.struct("line_no", "line")))
        .groupBy("file_id", "verdict", "damaged")
        .agg(F.count("*").alias("n"))
    )
    malformed = line_counts.filter(is_malformed).select(
        "file_id", "damaged.*", "verdict"
    )
    StoredTable(spark, quarantine_path).replace(malformed)
    return line_counts.groupBy("file_id", "verdict").agg(F.sum("n").alias("n"))


def audit_rating_feed(
    spark: SparkSession, feed_path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite a quarantine table with feed lines that would fail a strict load, with reasons."""
    parsed = parse_rating_lines(read_table(spark, feed_path))
    malformed = parsed.filter(F.col("reason").isNotNull()).select(
        "line_id", "line", "reason"
    )
    return StoredTable(spark, quarantine_path).replace(malformed)


def _reading_versions_table(spark: SparkSession, table_path: str) -> MergedTable:
    month_key = year_month_key(F.col("year"), F.col("month"))
    return MergedTable(
        spark, table_path, _VERSIONS_SCHEMA, newest_versions, zone=month_key
    )


def current_readings(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the ``upsert_readings`` table: one row per location and day, excluding tombstones."""
    return (
        _reading_versions_table(spark, table_path)
        .read()
        .filter(F.col("temp").isNotNull())
    )


def merge_readings(batch: DataFrame, table_path: str) -> None:
    """Merge a batch of readings into the table read by ``current_readings``.

    Deletes are retained as tombstones so that a late-arriving older reading cannot undo them.
    The merge is therefore idempotent and independent of batch order.
    """
    _reading_versions_table(batch.sparkSession, table_path).append(
        to_change_records(batch)
    )


def upsert_readings(spark: SparkSession, batch_path: str, table_path: str) -> DataFrame:
    """Merge a table of late-arriving rows, updates and deletes into the current readings."""
    merge_readings(read_table(spark, batch_path), table_path)
    return current_readings(spark, table_path)
