"""Queries that load and analyze ``ratings``, ``rating_lines`` and ``rating_feed``."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs import ingest
from tallyworks.operators.ratings import (
    activity,
    associations,
    baselines,
    graph,
    selection,
    similarity,
)
from tallyworks.plans.running import (
    stage_as_files,
    new_output_path,
    run_streaming_job,
    run_batch_job,
)
from tallyworks.sources import ratings
from tallyworks.sources.tables import load_table, table_path
from tallyworks.streaming import ratings as streams


def _load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "ratings")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw rating files into typed rows."""
    return ratings.read_ratings(
        spark, stage_as_files(load_table(spark, data_dir, "rating_lines"))
    )


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically ingest the raw rating files into a typed table."""
    return run_batch_job(
        ingest.ingest_ratings, load_table(spark, data_dir, "rating_lines")
    )


def rating_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the feed's malformed lines with their rejection reasons."""
    return ingest.audit_rating_feed(
        spark, table_path(data_dir, "rating_feed"), new_output_path(spark)
    )


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a deterministic 70/30 train/test split of the ratings."""
    return selection.split_ratings(_load_ratings(spark, data_dir))


def item_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items by their damped mean rating."""
    return baselines.item_ranking(_load_ratings(spark, data_dir))


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's ratings and compare them with peer ratings of the same items."""
    return baselines.user_profile(_load_ratings(spark, data_dir))


def rating_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline model with a global mean and per-user and per-item biases."""
    return baselines.fit_bias_baseline(_load_ratings(spark, data_dir))


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's ten nearest neighbours by cosine similarity of user ratings."""
    return similarity.item_similarity(_load_ratings(spark, data_dir))


def item_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from frequent itemsets of liked items."""
    return associations.association_rules(_load_ratings(spark, data_dir))


def rating_dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core (k = 10) of the user-item graph."""
    return graph.k_core(_load_ratings(spark, data_dir))


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-item graph."""
    return graph.connected_components(_load_ratings(spark, data_dir))


def approx_active_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active users and items over a trailing 30-day window for each date."""
    return activity.approx_active_raters(_load_ratings(spark, data_dir))


def stream_rating_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in micro-batches and return the current ratings."""
    return run_streaming_job(
        streams.stream_rating_upsert, load_table(spark, data_dir, "rating_feed")
    )


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's sessions from ratings streamed in micro-batches."""
    return run_streaming_job(
        streams.stream_rating_sessions, _load_ratings(spark, data_dir)
    )


def stream_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's most-rated items from ratings streamed in micro-batches."""
    return run_streaming_job(
        streams.stream_trending_items, _load_ratings(spark, data_dir)
    )
