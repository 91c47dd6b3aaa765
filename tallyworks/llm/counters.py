"""Bounded-size corpus statistics suitable for broadcasting."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import map_batches
from tallyworks.llm.kernels.texts import rebatch_by_size

_SHARD_CELLS = 1 << 17
_MERGE_FAN_IN = 1000
_SCHEMA = "shard bigint, dtype string, counts binary"


def most_frequent(counts: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Return at most ``limit`` of the most frequent rows, using a threshold to avoid a sort."""
    bucket_expr = F.floor(4 * F.log2(count_col))
    min_bucket = math.inf
    n_rows = 0
    for bucket, bucket_size in sorted(
        counts.groupBy(bucket_expr).count().collect(), reverse=True
    ):
        if (n_rows := n_rows + bucket_size) <= limit:
            min_bucket = bucket
    return counts.filter(bucket_expr >= min_bucket)


def _compress_counts(shard: int, counts: np.ndarray) -> dict[str, list]:
    downcast_counts = counts.astype(np.min_scalar_type(counts.max()))
    compressed = pa.compress(downcast_counts.data, "zstd", asbytes=True)
    return {
        "shard": [shard],
        "dtype": [downcast_counts.dtype.str],
        "counts": [compressed],
    }


def _decompress_counts(row: dict) -> np.ndarray:
    dtype = np.dtype(row["dtype"])
    return np.frombuffer(
        pa.decompress(row["counts"], _SHARD_CELLS * dtype.itemsize, "zstd"), dtype
    )


def _merge_counts(parts: pa.Table) -> pa.Table:
    total = sum(_decompress_counts(row).astype(np.uint64) for row in parts.to_pylist())
    return pa.table(_compress_counts(parts["shard"][0].as_py(), total))


def count_cells(
    texts: DataFrame,
    find_cells: Callable[[pa.Array], Iterable[np.ndarray]],
    n_cells: int,
) -> np.ndarray:
    """Count occurrences of each cell index returned by ``find_cells`` over the ``text`` column.

    Each task counts in memory, and the partial counts are summed by shard in a two-level tree
    aggregation, so the driver collects only ``n_cells`` values regardless of corpus size.
    """
    n_shards = -(-n_cells // _SHARD_CELLS)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_shards, _SHARD_CELLS), np.uint32)
        for batch in rebatch_by_size(batches):
            for cells in find_cells(batch["text"]):
                np.add.at(counts.ravel(), cells.ravel(), np.uint32(1))
        for shard in np.flatnonzero(counts.any(axis=1)).tolist():
            yield pa.record_batch(_compress_counts(shard, counts[shard]))

    merge_group = (F.spark_partition_id() / _MERGE_FAN_IN).cast("int")
    partial_counts = map_batches(
        texts.select("text"), count_partition, _SCHEMA
    ).withColumn("team", merge_group)
    for group_keys in (["shard", "team"], ["shard"]):
        partial_counts = partial_counts.groupBy(group_keys).applyInArrow(
            _merge_counts, _SCHEMA
        )
    totals = np.zeros((n_shards, _SHARD_CELLS), np.float32)
    for row in partial_counts.toArrow().to_pylist():
        totals[row["shard"]] = _decompress_counts(row)
    return totals.ravel()[:n_cells]
