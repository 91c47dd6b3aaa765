"""Writers that replay archived tables as source files.

File-based and streaming jobs read from a landing directory. To run them on historical data stored
in a table, the rows are written unchanged as input files. Each task writes its own partition, so
there is no shuffle and a large source file is never handled by a single task.
"""

import math

from pyspark.sql import DataFrame, DataFrameWriter

_BATCHES = 3
_MIN_ROWS_PER_FILE = 40_000

# Values must round-trip unchanged, so preserve whitespace and escape quotes by doubling them.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_text_files(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as text. Sort order is preserved if files are read in name order."""
    lines.select("line").write.text(path)


def land_source_files(lines: DataFrame, path: str) -> None:
    """Append lines to a landing directory, partitioned by ``file_id``."""
    lines.select("file_id", "line").write.mode("append").partitionBy("file_id").text(
        path
    )


def _repartitioned_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that limits the number of records per file.

    The limit yields at least one file per batch, or one per batch per core for large inputs.
    """
    rows_per_batch = rows.count() / _BATCHES
    rows_per_core = rows_per_batch / rows.sparkSession.sparkContext.defaultParallelism
    max_rows_per_file = math.ceil(
        min(rows_per_batch, max(rows_per_core, _MIN_ROWS_PER_FILE))
    )
    return rows.write.option("maxRecordsPerFile", max_rows_per_file)


def write_csv_files(rows: DataFrame, path: str) -> None:
    """Write the rows as multiple CSV files, each with a header."""
    _repartitioned_writer(rows).csv(path, **_CSV_OPTIONS)


def write_stream_input(rows: DataFrame, path: str, file_format: str = "parquet") -> int:
    """Write stream input files and return the files per trigger for three or more micro-batches."""
    _repartitioned_writer(rows).save(path, file_format)
    n_files = len(
        rows.sparkSession.read.load(path, file_format, rows.schema).inputFiles()
    )
    return max(1, min(math.ceil(n_files / _BATCHES), (n_files - 1) // (_BATCHES - 1)))
