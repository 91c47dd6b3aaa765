"""Writers for tab-separated output.

Both writers use Spark's commit protocol, so a directory contains a ``_SUCCESS`` file only once the
write is complete.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.storage.filesystem import HadoopPath
from tallyworks.storage.scratch import materialize

# Name prefixes of the entries that Spark's writers and committers create in an output directory.
_OUTPUT_ENTRIES = ("part-", "_SUCCESS", "_temporary", "__magic", ".spark-staging-")


def require_new_folder(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output directory exists, so that a job can fail fast."""
    if HadoopPath(spark, path).exists():
        raise FileExistsError(f"the output folder {path} already exists")


def _save_mode(spark: SparkSession, path: str, replace: bool) -> str:
    """Return the save mode. Only job output may be overwritten, to guard against mistyped paths."""
    if not replace:
        require_new_folder(spark, path)
        return "errorifexists"
    for name in HadoopPath(spark, path).names():
        if not name.startswith(_OUTPUT_ENTRIES):
            raise FileExistsError(
                f"{path} is not replaced, as {name} is not a job's output"
            )
    return "overwrite"


def write_lines(
    rows: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    *,
    replace: bool = False,
) -> None:
    """Write each row as a tab-separated line, with nulls as empty strings.

    Values are not quoted, trimmed or escaped. With ``order_by``, the output is globally sorted
    across files in filename order; the files are still written in parallel.
    """
    mode = _save_mode(rows.sparkSession, path, replace)
    if order_by:
        rows = rows.orderBy(*order_by)
    column_names = [f"c{index}" for index in range(len(rows.columns))]
    values = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in column_names
    )
    rows.toDF(*column_names).select(F.concat_ws("\t", *values)).write.mode(mode).text(
        path
    )


def write_tsv(rows: DataFrame, path: str, *, single_file: bool = True) -> None:
    """Overwrite a directory with headerless TSV, quoting values where needed.

    ``single_file`` is intended for final reports. Upstream stages still run in parallel.
    """
    mode = _save_mode(rows.sparkSession, path, replace=True)
    (rows.repartition(1) if single_file else rows).write.mode(mode).csv(path, sep="\t")


def materialize_and_write_lines(
    rows: DataFrame, path: str, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Materialize ``rows``, write them to a new directory and return exactly the rows written."""
    require_new_folder(rows.sparkSession, path)
    materialized_df = materialize(rows)
    write_lines(materialized_df, path, order_by)
    return materialized_df
