"""Queries that load, clean, audit and export ``reading_lines`` and ``readings``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import start_of_day
from tallyworks.jobs import ingest, temperature
from tallyworks.operators.climate import cleaning, completeness, estimates
from tallyworks.plans.running import (
    stage_as_files,
    new_output_path,
    run_streaming_job,
    run_batch_job,
)
from tallyworks.sources import inferred_csv, readings, replay
from tallyworks.sources.tables import load_table, table_path
from tallyworks.storage.scratch import temporary_path
from tallyworks.streaming import readings as streams


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "readings")


def _load_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "reading_lines")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw temperature files into typed rows."""
    return readings.read_readings(
        spark, stage_as_files(_load_reading_lines(spark, data_dir))
    )


def read_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings from CSV files with headers, inferring the schema."""
    input_path = stage_as_files(
        _load_readings(spark, data_dir).drop("received_at"), replay.write_csv_files
    )
    return inferred_csv.read_csv_inferred(spark, input_path, multi_line=True)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop readings with missing-value placeholders."""
    return cleaning.drop_missing(_load_readings(spark, data_dir))


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the readings to the Asia region, ignoring case."""
    return cleaning.filter_equals(
        _load_readings(spark, data_dir), "region", "Asia", ignore_case=True
    )


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the readings' country and city names and add normalized join keys."""
    return cleaning.normalize_keys(_load_readings(spark, data_dir), ["country", "city"])


def normalize_place_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every country and city spelling with its cleaned name and join key."""
    return cleaning.count_location_spellings(_load_readings(spark, data_dir))


def unify_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the readings' region, country and city names to their most common spelling."""
    return cleaning.standardize_spellings(
        _load_readings(spark, data_dir), ["region", "country", "city"]
    )


def reading_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count covered days and missing, invalid-date or conflicting readings by location and year."""
    return completeness.reading_coverage(_load_readings(spark, data_dir))


def sample_readings_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted sample of 200 readings per country."""
    return estimates.sample_by_country(_load_readings(spark, data_dir))


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw temperature files into a typed table."""
    return run_batch_job(ingest.ingest_readings, _load_reading_lines(spark, data_dir))


def load_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings from CSV files and report the columns of the inferred schema."""
    readings_df = _load_readings(spark, data_dir).drop("received_at")
    return run_batch_job(
        ingest.load_csv, readings_df, write=replay.write_csv_files, multi_line=True
    )


def reading_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw file's lines by validation status and quarantine malformed lines."""
    return ingest.audit_readings(
        spark, table_path(data_dir, "reading_lines"), new_output_path(spark)
    )


def export_region_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Asia's readings as sorted text."""
    return temperature.export_region(
        spark, table_path(data_dir, "readings"), new_output_path(spark)
    )


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows received before 2012, upsert two later batches and return the current readings."""
    readings_df = _load_readings(spark, data_dir)
    output_path = new_output_path(spark)
    received_at = F.col("received_at")
    in_first_batch = received_at < start_of_day("2012-01-01")
    in_last_batch = received_at >= start_of_day("2016-01-01")
    for batch_filter in (
        in_first_batch,
        ~in_first_batch & ~in_last_batch,
        in_last_batch,
    ):
        ingest.merge_readings(readings_df.filter(batch_filter), output_path)
    return ingest.current_readings(spark, output_path)


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monthly summary twice, redelivering a third of the files in the second run."""
    lines = _load_reading_lines(spark, data_dir)
    output_path = new_output_path(spark)
    file_bucket = F.pmod("file_id", F.lit(3))
    with temporary_path(spark, "landing") as landing_path:
        for batch_filter in (file_bucket <= 1, file_bucket >= 1):
            replay.land_source_files(lines.filter(batch_filter), landing_path)
            streams.refresh_monthly_summary(spark, landing_path, output_path)
    return streams.monthly_summary(spark, output_path)


def stream_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw temperature files as a stream and return the accepted lines."""
    return run_streaming_job(
        streams.stream_ingest_readings, _load_reading_lines(spark, data_dir)
    )


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream that contains repeated and redelivered readings."""
    return run_streaming_job(
        streams.stream_dedup_readings, _load_readings(spark, data_dir)
    )
