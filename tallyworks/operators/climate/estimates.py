"""Approximate percentiles and weighted stratified sampling by country."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.defaults import SEED
from tallyworks.functions.numbers import hash_bucket, hash_uniform
from tallyworks.operators.climate.cleaning import has_valid_temp
from tallyworks.operators.climate.daily import READING_KEY
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.ranking import top_per_group
from tallyworks.storage.scratch import materialize

# Prefiltering keeps about one in this many readings for a large country.
_BUCKETS_PER_SAMPLE = 16


def approx_percentiles(
    readings: DataFrame, percents: tuple[int, ...] = (5, 50, 95), accuracy: int = 1000
) -> DataFrame:
    """Return ``(country, n, p05, p50, p95)``: observed values, rank error <= ``n / accuracy``."""
    quantiles = F.percentile_approx(
        "temp", [percent / 100 for percent in percents], accuracy
    )
    country_stats = (
        readings.filter(has_valid_temp())
        .groupBy("country")
        .agg(F.count("*").alias("n"), quantiles.alias("quantiles"))
    )
    percentile_cols = (
        F.col("quantiles")[i].alias(f"p{p:02d}") for i, p in enumerate(percents)
    )
    return country_stats.select("country", "n", *percentile_cols)


def _exponential_variate(seed: int, index: Column) -> Column:
    """Return a standard exponential variate derived from a reading's ``identity`` and ``index``."""
    return -F.log(hash_uniform(seed, "identity", index.cast("bigint")))


def _exponential_order_statistic(seed: int) -> Column:
    """Return the ``n``-th smallest of ``copies`` exponential variates without generating them all.

    The spacings between these order statistics are themselves exponential (Rényi, 1953).
    """
    return F.aggregate(
        F.sequence(F.lit(1), "n"),
        F.lit(0.0),
        lambda acc, i: acc + _exponential_variate(seed, i) / (F.col("copies") - i + 1),
    )


def _in_stratum() -> Column:
    return F.col("country").eqNullSafe(F.col("stratum"))


def _prefilter_candidates(readings: DataFrame, size: int, seed: int) -> DataFrame:
    """Prune most readings that cannot be sampled, without dropping any that can.

    Take the minimum first variate in each hash bucket. The ``size``-th smallest of these is an
    upper bound on the sampling key of any selected row. A reading's smallest key is its first
    variate divided by its duplicate count, which cannot exceed its bucket's row count.
    """
    bucketed = readings.withColumns(
        {
            "bucket": hash_bucket(_BUCKETS_PER_SAMPLE * size, "identity"),
            "draw": _exponential_variate(seed, F.lit(1)),
        }
    )
    rank_window = Window.partitionBy("stratum").orderBy("best")
    stratum_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    threshold = F.coalesce(
        F.nth_value("best", size).over(stratum_window), F.lit(math.inf)
    )
    limits = materialize(
        bucketed.groupBy(
            F.col("country").alias("stratum"), F.col("bucket").alias("of_bucket")
        )
        .agg(F.count("*").alias("n"), F.min("draw").alias("best"))
        .select("stratum", "of_bucket", (threshold * F.col("n")).alias("limit"))
    )
    join_condition = _in_stratum() & (F.col("bucket") == F.col("of_bucket"))
    joined = bucketed.join(broadcast_if_small(limits), join_condition)
    return joined.filter(F.col("draw") <= F.col("limit")).select(readings.columns)


def sample_by_country(
    readings: DataFrame, size: int = 200, seed: int = SEED
) -> DataFrame:
    """Sample ``size`` valid readings per country, uniformly and without replacement.

    ``weight`` is the number of readings each sampled row represents. Each reading gets a random
    sampling key (``ticket``), and the smallest keys are selected. Keys are derived from row values,
    so the sample is independent of order and partitioning. Duplicates still get separate keys.

    Counting duplicates requires a shuffle, so the readings are first pruned to a few candidates.
    """
    columns = [*READING_KEY, "temp"]
    # xxhash64 skips nulls, so include null flags to keep distinct rows from colliding.
    row_hash = F.xxhash64(*columns, *(F.isnull(name) for name in columns))
    valid = readings.filter(has_valid_temp()).select(
        *columns, row_hash.alias("identity")
    )
    candidates = (
        _prefilter_candidates(valid, size, seed)
        .groupBy(valid.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "n", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(size))))
        )
        .withColumn("ticket", _exponential_order_statistic(seed))
    )
    sampled = top_per_group(candidates, ["country"], ["ticket"], size)
    weights = valid.groupBy(F.col("country").alias("stratum")).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(size))).alias("weight")
    )
    return sampled.join(weights, _in_stratum()).select(*columns, "weight")
