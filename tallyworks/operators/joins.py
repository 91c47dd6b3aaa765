"""Prepare the lookup side of a many-to-one join to avoid skew from hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructType,
)

BROADCAST_LIMIT_CONF_KEY = "spark.tallyworks.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 << 20
_ROW_OVERHEAD_BYTES = 32


def estimate_fixed_width_bytes(n_rows: int, n_columns: int) -> int:
    """Estimate the join hash table size for rows with only numeric columns."""
    return n_rows * (_ROW_OVERHEAD_BYTES + 8 * n_columns)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the join hash table size for numbers, strings and numeric arrays. Triggers a job."""
    row_bytes = F.lit(estimate_fixed_width_bytes(1, len(df.columns))).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += F.zeroifnull(F.array_size(field.name)) * 8
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _is_exact_type(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_exact_type(field.dataType) for field in data_type)
    return isinstance(data_type, (IntegralType, StringType, DateType))


def prepare_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Repartition a lookup so adaptive query execution (AQE) can split skewed join partitions.

    AQE splits a skewed partition only if both sides come directly from the join's own shuffle. A
    lookup just aggregated by the join key skips that shuffle, which silently disables skew
    handling. Repartitioning the lookup (the smaller side) by a different expression forces the
    join to shuffle it again.
    """
    # Floating-point sums can change on task retry, so partition only by columns with exact types.
    exact_cols = [
        field.name for field in lookup.schema if _is_exact_type(field.dataType)
    ]
    return lookup.repartition(F.xxhash64(*exact_cols))


def is_broadcastable(lookup: DataFrame, n_bytes: int | None = None) -> bool:
    """Return whether a lookup fits within the session's broadcast size limit.

    Runs a job to estimate the size unless the caller passes a known upper bound as ``n_bytes``.
    """
    limit = lookup.sparkSession.conf.get(
        BROADCAST_LIMIT_CONF_KEY, str(_DEFAULT_BROADCAST_LIMIT)
    )
    return (estimate_size_bytes(lookup) if n_bytes is None else n_bytes) <= int(limit)


def broadcast_if_small(lookup: DataFrame, n_bytes: int | None = None) -> DataFrame:
    """Broadcast the lookup if it ``is_broadcastable``, else apply ``prepare_for_skew_join``."""
    return (
        F.broadcast(lookup)
        if is_broadcastable(lookup, n_bytes)
        else prepare_for_skew_join(lookup)
    )
