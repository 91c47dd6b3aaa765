"""Queries that join temperature readings to the capitals lookup table."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs import ingest, temperature
from tallyworks.operators.climate import capitals, correlations
from tallyworks.plans.running import (
    stage_as_files,
    stage_capitals_file,
    new_output_path,
    run_streaming_job,
    run_batch_job,
)
from tallyworks.sources import replay
from tallyworks.sources.tables import load_table, table_path
from tallyworks.streaming import readings as streams


def _load_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "readings"), load_table(
        spark, data_dir, "capitals"
    )


def _load_raw_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    return load_table(spark, data_dir, "reading_lines"), stage_capitals_file(
        spark, data_dir
    )


def ingest_capitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw capitals file into a typed table, preserving file order."""
    return ingest.ingest_capitals(
        spark, stage_capitals_file(spark, data_dir), new_output_path(spark)
    )


def capital_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature of each capital."""
    return capitals.capital_avg(*_load_tables(spark, data_dir))


def capital_avg_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature of each capital, broadcasting the lookup table."""
    return capitals.capital_avg_broadcast(*_load_tables(spark, data_dir))


def capital_avg_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature of each capital from 2012 onward."""
    return capitals.capital_avg_since(*_load_tables(spark, data_dir))


def capital_yearly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sorted mean capital temperatures by country and year, joining on city name only."""
    return capitals.capital_yearly_avg(*_load_tables(spark, data_dir)).orderBy(
        "country", "year"
    )


def capital_max_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum temperature of each country's last listed capital."""
    return capitals.capital_max_lookup(*_load_tables(spark, data_dir))


def capital_max_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum temperature of every listed capital."""
    return capitals.capital_max_shuffle(*_load_tables(spark, data_dir))


def capital_hottest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which each capital reached its yearly maximum temperature."""
    return capitals.capital_hottest_days(*_load_tables(spark, data_dir))


def capital_vs_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the yearly mean temperatures of each country's capitals and its other cities."""
    return capitals.capital_vs_country(*_load_tables(spark, data_dir))


def capital_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that match each capitals row under each join condition."""
    return capitals.capital_match_audit(*_load_tables(spark, data_dir))


def capital_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each city's daily temperature changes with those of its country's capital."""
    return correlations.capital_correlations(*_load_tables(spark, data_dir))


def capital_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each capital's mean temperature from 2012 onward as a sentence."""
    paths = table_path(data_dir, "readings"), table_path(data_dir, "capitals")
    return temperature.capital_sentences(spark, *paths, new_output_path(spark))


def capital_max_last_listed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw CSV files and write sorted maximum temperatures for the last listed capitals."""
    return run_batch_job(
        temperature.capital_max_last_listed, *_load_raw_inputs(spark, data_dir)
    )


def capital_max_all_listed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw CSV files and write sorted maximum temperatures for all listed capitals."""
    return run_batch_job(
        temperature.capital_max_all_listed, *_load_raw_inputs(spark, data_dir)
    )


def capital_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean temperatures by region, year, city and capital from CSV files with headers."""
    readings_df, capitals_df = _load_tables(spark, data_dir)
    csv_writer = replay.write_csv_files
    job = temperature.capital_report
    capitals_path = stage_as_files(capitals_df, csv_writer)
    return run_batch_job(
        job, readings_df, capitals_path, write=csv_writer, multi_line=True
    )


def stream_capital_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each capital's all-time maximum from readings streamed in micro-batches."""
    readings_df = load_table(spark, data_dir, "readings")
    return run_streaming_job(
        streams.stream_capital_max, readings_df, table_path(data_dir, "capitals")
    )
