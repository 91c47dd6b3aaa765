"""Cross-batch deduplication whose cost scales with the batch size rather than the history size."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.operators.joins import broadcast_if_small, estimate_fixed_width_bytes
from tallyworks.storage.table import StoredTable

_MAX_RANGES = 32


class DistinctTable(StoredTable):
    """An append-only table of distinct rows that serves as a stream's deduplication state.

    Files are sorted by ``zone``, which must be a non-null, low-cardinality column such as a month.
    Parquet statistics let scans skip the zones absent from a batch. In the remaining zones, only
    rows whose hash matches a batch row are shuffled.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, zone: str
    ):
        super().__init__(spark, path, schema)
        self._zone = zone

    def unseen(self, batch_df: DataFrame) -> DataFrame:
        """Return the distinct rows of ``batch_df`` that are not already in the table."""
        zone_counts = dict(batch_df.groupBy(self._zone).count().collect())
        row_hash = F.xxhash64(*batch_df.columns)
        n_bytes = estimate_fixed_width_bytes(sum(zone_counts.values()), 1)
        hashes_df = broadcast_if_small(
            batch_df.select(row_hash.alias("batch_hash")), n_bytes
        )
        stored_df = (
            self.read()
            .filter(F.col(self._zone).isin(list(zone_counts)))
            .join(hashes_df, row_hash == F.col("batch_hash"), "left_semi")
        )
        # Unlike an anti-join, grouping treats nulls as equal and combines duplicates map-side.
        return (
            batch_df.withColumn("is_stored", F.lit(False))
            .unionByName(stored_df.withColumn("is_stored", F.lit(True)))
            .groupBy(batch_df.columns)
            .agg(F.max("is_stored").alias("is_stored"))
            .filter(~F.col("is_stored"))
            .drop("is_stored")
        )

    def append_unseen(self, unseen_df: DataFrame, batch_id: int | None = None) -> None:
        """Append the output of ``unseen`` without deduplicating it again."""
        super().append(unseen_df, batch_id)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        self.append_unseen(self.unseen(rows), batch_id)

    def _fold(self, rows: DataFrame, segments: list) -> DataFrame:
        return super()._fold(rows, segments).sortWithinPartitions(self._zone)


def _build_key_range_filter(
    df: DataFrame, key: str, min_key: int, max_key: int
) -> Column:
    """Build a pushdown filter from a few narrow ranges that cover every key in ``df``."""
    bucket = F.width_bucket(key, F.lit(min_key), F.lit(max_key), _MAX_RANGES)
    ranges = df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return reduce(
        or_, (F.col(key).between(low, high) for _, low, high in ranges), F.lit(False)
    )


def deduplicate_against_history(
    batch_df: DataFrame, history_df: DataFrame, key: str
) -> DataFrame:
    """Return one batch row for each integer ``key`` that is not already in ``history_df``.

    IDs mostly increase, so filtering by key range skips most of the history, even if a few are old.
    """
    n_rows, min_key, max_key = batch_df.agg(
        F.count("*"), F.min(key), F.max(key)
    ).first()
    n_bytes = estimate_fixed_width_bytes(n_rows, 1)
    existing_keys_df = (
        history_df.select(key)
        .filter(_build_key_range_filter(batch_df, key, min_key, max_key))
        .join(broadcast_if_small(batch_df.select(key), n_bytes), key, "left_semi")
    )
    return batch_df.dropDuplicates([key]).join(existing_keys_df, key, "left_anti")
