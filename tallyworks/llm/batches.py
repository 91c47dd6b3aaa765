"""Pass rows with long texts to Python workers in size-limited Arrow batches."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 12 << 20

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_batches(
    rows: DataFrame, function: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow``, first lowering the session's batch size unless it is already set.

    Each task holds several off-heap copies of a batch. At Spark's default limit, which only
    long texts reach, these add up to hundreds of megabytes.
    """
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    return rows.mapInArrow(function, schema)
