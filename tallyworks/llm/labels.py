"""Label joins and sampling for classifier training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import broadcast_if_small, estimate_fixed_width_bytes
from tallyworks.operators.ranking import with_running_totals
from tallyworks.storage.scratch import materialize


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join to the 0 or 1 labels on ``doc_id``, resolving conflicting labels to 1."""
    valid_labels = labels.filter(F.col("label").isin(0, 1))
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    return df.join(
        broadcast_if_small(
            deduped_labels, estimate_fixed_width_bytes(valid_labels.count(), 2)
        ),
        "doc_id",
    )


def with_sample_hash(examples: DataFrame) -> DataFrame:
    return examples.withColumn("draw", F.xxhash64("doc_id", "text"))


def bounded_sample(df: DataFrame, size: Column, limit: int) -> DataFrame:
    """Sample rows by ascending ``draw`` hash while their cumulative size is within ``limit``."""
    cumulative = with_running_totals(materialize(df), ["draw"], size_so_far=size)
    return cumulative.filter(F.col("size_so_far") <= limit).drop("size_so_far")
