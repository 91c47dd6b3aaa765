"""Jobs over comma-separated address records. ``field`` is the zero-based index of the state."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.defaults import STATE_FIELD_INDEX
from tallyworks.operators import addresses, records
from tallyworks.sources.lines import read_lines
from tallyworks.sources.tables import read_table
from tallyworks.storage.table import StoredTable
from tallyworks.storage.text_output import materialize_and_write_lines


def state_count(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    field: int = STATE_FIELD_INDEX,
) -> DataFrame:
    """Count records per state and write sorted (state, n) lines to a new directory."""
    counts = records.count_by_field(read_lines(spark, input_path), field)
    return materialize_and_write_lines(
        counts.withColumnRenamed("key", "state"), output_path, ["state"]
    )


def top_state(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    field: int = STATE_FIELD_INDEX,
) -> DataFrame:
    """Write the most frequent state, including ties, as (state, n) lines to a new directory."""
    top_states = records.most_frequent_field(read_lines(spark, input_path), field)
    return materialize_and_write_lines(
        top_states.withColumnRenamed("key", "state"), output_path
    )


def state_index(
    spark: SparkSession,
    record_lines_path: str,
    index_path: str,
    *,
    field: int = STATE_FIELD_INDEX,
) -> DataFrame:
    """Rebuild the state-to-lines inverted index from a table of (file_id, line_no, line).

    The index is stored as posting blocks, which ``postings.merge_posting_blocks`` combines.
    """
    blocks = records.field_index(read_table(spark, record_lines_path), field)
    sorted_blocks = blocks.withColumnRenamed("key", "state").sortWithinPartitions(
        "state"
    )
    return StoredTable(spark, index_path).replace(sorted_blocks)


def address_table(
    spark: SparkSession, record_lines_path: str, output_root: str
) -> DataFrame:
    """Deduplicate addresses by id, validate states against postcodes and fill in missing states.

    The input is a table of (file_id, line_no, line). Overwrites the ``addresses`` and
    ``quarantine`` tables. Lines without an id are quarantined.
    """
    lines = read_table(spark, record_lines_path).select("file_id", "line_no", "line")
    rejected = addresses.with_id(lines).filter("id IS NULL").drop("id")
    StoredTable(spark, f"{output_root}/quarantine").replace(rejected)
    validated = addresses.validate_states(addresses.get_latest_addresses(lines))
    return StoredTable(spark, f"{output_root}/addresses").replace(validated)
