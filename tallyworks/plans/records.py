"""Queries over ``record_lines``."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs import records as jobs
from tallyworks.operators import records
from tallyworks.operators.postings import merge_posting_blocks
from tallyworks.plans.running import new_output_path, run_streaming_job, run_batch_job
from tallyworks.sources.tables import load_table, table_path
from tallyworks.streaming import counts as streams


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "record_lines")


def extract_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the state from each record, skipping records with too few fields."""
    return records.extract_field(_load_records(spark, data_dir))


def count_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per state."""
    return records.count_by_field(_load_records(spark, data_dir))


def most_frequent_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states tied for the highest record count."""
    return records.most_frequent_field(_load_records(spark, data_dir))


def record_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values at each field position."""
    return records.field_profile(_load_records(spark, data_dir))


def state_record_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the state index, then return the line numbers per state and file."""
    blocks = jobs.state_index(
        spark, table_path(data_dir, "record_lines"), new_output_path(spark)
    )
    return merge_posting_blocks(blocks, "state", "file_id")


def state_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the state count job on text files, writing sorted output."""
    return run_batch_job(jobs.state_count, _load_records(spark, data_dir))


def top_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the top state job on text files, writing the states with the most records."""
    return run_batch_job(jobs.top_state, _load_records(spark, data_dir))


def stream_state_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records in micro-batches and return state counts with the top states flagged."""
    lines_df = _load_records(spark, data_dir).select("line")
    return run_streaming_job(streams.stream_state_leaders, lines_df, file_format="text")


def address_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate addresses by ID and validate each state against its postcode."""
    return jobs.address_table(
        spark, table_path(data_dir, "record_lines"), new_output_path(spark)
    )
