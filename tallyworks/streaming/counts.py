"""Running counts over a stream of text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.defaults import STATE_FIELD_INDEX
from tallyworks.operators.records import count_by_field
from tallyworks.operators.text.counts import word_count
from tallyworks.storage.table import MergedTable, StoredTable
from tallyworks.streaming.runner import TriggerConfig, run_stream, read_text_stream


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(counts.columns[0]).agg(F.sum("n").alias("n"))


def word_counts_table(spark: SparkSession, output_path: str) -> MergedTable:
    """Return the (word, n) table maintained by ``stream_word_count``."""
    return MergedTable(
        spark, f"{output_path}/counts", "word string, n bigint", _sum_counts
    )


def stream_word_count(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain running counts of the space-separated tokens in incoming text files."""
    table = word_counts_table(spark, output_path)

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        table.append(word_count(lines_df), batch_id)

    run_stream(
        read_text_stream(spark, input_path, pace), output_path, process_batch, pace
    )
    return table.read()


def stream_state_leaders(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    field: int = STATE_FIELD_INDEX,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update address counts per state after each batch and flag the states with the highest count.

    A new leader also changes other states' rows, so the ``standings`` table is fully overwritten.
    """
    schema = "state string, n bigint, is_leader boolean"
    table = StoredTable(spark, f"{output_path}/standings", schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = _sum_counts(
            table.read().drop("is_leader").union(count_by_field(batch_df, field))
        )
        is_leader = F.col("n") == counts.agg(F.max("n")).scalar()
        table.replace(counts.withColumn("is_leader", is_leader), batch_id)

    run_stream(
        read_text_stream(spark, input_path, pace), output_path, process_batch, pace
    )
    return table.read()
