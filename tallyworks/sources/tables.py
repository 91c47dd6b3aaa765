"""Schemas and Parquet readers for the standard tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.storage.table import MergedTable, StoredTable

_FILE_LINES = "file_id bigint, line_no bigint, line string"

# Timestamps are timezone-naive and represent UTC. Temperatures are in degrees Fahrenheit.
SCHEMAS = {
    "book_lines": "book_id bigint, line_no bigint, line string",
    "documents": "doc_id bigint, text string, lang string",
    "searches": "search_id bigint, mode string, terms string",
    "record_lines": _FILE_LINES,
    "readings": (
        "region string, country string, state string, city string,"
        " month int, day int, year int, temp double, received_at timestamp_ntz"
    ),
    "reading_lines": _FILE_LINES,
    "capitals": "seq bigint, country string, capital string, kind string",
    "capital_lines": "line_no bigint, line string",
    "ratings": "user_id bigint, item_id bigint, rating double, rated_at timestamp_ntz",
    "rating_lines": _FILE_LINES,
    "rating_feed": "line_id bigint, received_at timestamp_ntz, line string",
    "score_requests": (
        "request_id bigint, user_id bigint, item_id bigint, requested_at timestamp_ntz"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a standard table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``StoredTable`` written by a job, falling back to plain Parquet."""
    if MergedTable.is_at(spark, path):
        raise ValueError(
            f"{path} is kept by merging; use the reader beside the job that keeps it"
        )
    if StoredTable.is_at(spark, path):
        return StoredTable(spark, path).read()
    return spark.read.parquet(path)
