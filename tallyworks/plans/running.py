"""Helpers for running file-based jobs on the tables in a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources import replay
from tallyworks.sources.tables import load_table
from tallyworks.storage.scratch import scratch_path, temporary_path
from tallyworks.streaming.runner import TriggerConfig

Job = Callable[..., DataFrame]
FileWriter = Callable[[DataFrame, str], None]


def new_output_path(spark: SparkSession) -> str:
    """Return a job output path that does not exist yet."""
    return scratch_path(spark, "output")


def stage_as_files(df: DataFrame, write: FileWriter = replay.write_text_files) -> str:
    """Write the DataFrame to a scratch directory for this session and return its path."""
    path = scratch_path(df.sparkSession, "input")
    write(df, path)
    return path


def stage_capitals_file(spark: SparkSession, data_dir: str) -> str:
    """Stage the raw capitals list and return its path. Line order matters, so it is preserved."""
    return stage_as_files(
        load_table(spark, data_dir, "capital_lines").orderBy("line_no")
    )


def run_batch_job(
    job: Job,
    df: DataFrame,
    *paths: str,
    write: FileWriter = replay.write_text_files,
    **options
) -> DataFrame:
    """Stage ``df`` as files and run a batch job on them; ``paths`` are additional inputs."""
    spark = df.sparkSession
    with temporary_path(spark, "input") as input_path:
        write(df, input_path)
        return job(spark, input_path, *paths, new_output_path(spark), **options)


def run_streaming_job(
    job: Job, df: DataFrame, *paths: str, file_format: str = "parquet"
) -> DataFrame:
    """Replay ``df`` through a streaming job in micro-batches; ``paths`` are additional inputs."""
    spark = df.sparkSession
    with temporary_path(spark, "input") as input_path:
        trigger = TriggerConfig(
            files_per_batch=replay.write_stream_input(df, input_path, file_format)
        )
        return job(spark, input_path, *paths, new_output_path(spark), pace=trigger)
