"""Rank rows without shuffling an entire table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.storage.scratch import materialize


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based rank in ``position``.

    For ``k`` up to 1000, Spark applies the limit before the shuffle, so even the largest group
    shuffles at most ``k`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **measures: Column
) -> DataFrame:
    """Add a global running total for each integer measure, ordered by ``order_by``.

    Range partitions are summed in parallel, then offset by the totals of preceding partitions.
    The partitioned data is materialized first because range boundaries are sampled and both steps
    must see the same ones.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    ).withColumns(measures)
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shuffle partition keeps both the unpartitioned window and the broadcast small.
    offsets = (
        partitioned.groupBy("_range")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "_range",
            *(F.sum(name).over(offset_window).alias(f"_{name}") for name in measures),
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.zeroifnull(f"_{name}") + F.sum(name).over(running_window)
        for name in measures
    }
    with_totals = partitioned.join(F.broadcast(offsets), "_range").withColumns(totals)
    return with_totals.select(*df.columns, *measures)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a consecutive, 1-based global row number as ``position``.

    Rows are numbered within each sorted range partition on write, so they are shuffled only once.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    # One row per shuffle partition keeps both the unpartitioned window and the broadcast small.
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("n"), F.max("_id").alias("last"))
        .select(
            "_range",
            (F.sum("n").over(Window.orderBy("_range")) - F.col("last")).alias("_shift"),
        )
    )
    position = (F.col("_id") + F.col("_shift")).alias("position")
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, position
    )
