"""Schemas and a Parquet loader for the standard corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.tables import table_path
from tallyworks.storage.filesystem import HadoopPath

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
_ROW_GROUP_BYTES = 128 << 20
_BYTES_PER_TASK = 1 << 20


def load_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a corpus table, which is expected to have at least the columns in ``SCHEMAS``.

    Spark cannot split a Parquet row group, so a table that may consist of a single row group is
    repartitioned across the available cores.
    """
    path = table_path(data_dir, table_name)
    df = spark.read.parquet(path)
    if (
        len(df.inputFiles()) != 1
        or (size_bytes := HadoopPath(spark, path).size()) > _ROW_GROUP_BYTES
    ):
        return df
    n_partitions = min(
        size_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return df.repartition(n_partitions) if n_partitions > 1 else df
