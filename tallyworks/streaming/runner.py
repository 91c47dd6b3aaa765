"""Streaming file sources and a micro-batch query runner."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyworks.sources.tables import SCHEMAS
from tallyworks.storage.filesystem import HadoopPath
from tallyworks.storage.scratch import scratch_scope


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    ``files_per_batch`` caps the files per micro-batch; 0 means no limit. ``poll_seconds`` sets the
    trigger interval; with 0 the job processes the available files and exits, which suits scheduled
    runs.
    """

    files_per_batch: int = 0
    poll_seconds: int = 0


def _create_stream_reader(
    spark: SparkSession, trigger_config: TriggerConfig
) -> DataStreamReader:
    # By default, Spark ignores new files that are over a week older than the newest it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    return reader.option("recursiveFileLookup", True)


def read_text_stream(
    spark: SparkSession, path: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream the text files under ``path``, recursively, into a single ``line`` column."""
    return _create_stream_reader(spark, trigger_config).text(path).toDF("line")


def read_file_path_stream(
    spark: SparkSession, path: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream the file paths under ``path`` into a ``file`` column without opening the files."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return (
        _create_stream_reader(spark, trigger_config)
        .load(path, "binaryFile", schema)
        .selectExpr("path AS file")
    )


def read_table_stream(
    spark: SparkSession, path: str, table_name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream the Parquet files under ``path`` using the standard schema for ``table_name``."""
    return (
        _create_stream_reader(spark, trigger_config)
        .schema(SCHEMAS[table_name])
        .parquet(path)
    )


def run_stream(
    stream_df: DataFrame,
    output_path: str,
    batch_handler: Callable[[DataFrame, int], None],
    trigger_config: TriggerConfig,
) -> None:
    """Call ``batch_handler`` with each micro-batch and its ID until the query ends or fails."""
    # Without the checkpoint, batch IDs would restart at 0 and the tables would skip those batches.
    existing_entries = HadoopPath(stream_df.sparkSession, output_path).names()
    if existing_entries and "checkpoint" not in existing_entries:
        raise FileExistsError(
            f"{output_path} is not empty but has no checkpoint to resume from"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch)
    if trigger_config.poll_seconds:
        writer = writer.trigger(processingTime=f"{trigger_config.poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.start(checkpointLocation=f"{output_path}/checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()
