"""Streaming jobs that maintain current ratings, user sessions and weekly item rankings."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import epoch_seconds
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.ratings import activity
from tallyworks.operators.ratings.selection import USER_ITEM_KEY
from tallyworks.sources.ratings import parse_rating_lines
from tallyworks.sources.tables import SCHEMAS
from tallyworks.storage.scratch import materialize
from tallyworks.storage.table import MergedTable, StoredTable
from tallyworks.streaming.memory import DistinctTable
from tallyworks.streaming.runner import TriggerConfig, run_stream, read_table_stream


def current_ratings_table(spark: SparkSession, output_path: str) -> MergedTable:
    """Return the table of latest ratings per user and item, by event time and then ``line_id``."""

    def get_latest_ratings(df: DataFrame) -> DataFrame:
        latest_rating = F.max(F.struct("epoch_seconds", "line_id", "rating")).alias(
            "newest"
        )
        latest_df = df.groupBy(USER_ITEM_KEY).agg(latest_rating)
        return latest_df.select(
            *USER_ITEM_KEY, "newest.rating", "newest.epoch_seconds", "newest.line_id"
        )

    schema = "user_id bigint, item_id bigint, rating double, epoch_seconds bigint, line_id bigint"
    return MergedTable(spark, f"{output_path}/ratings", schema, get_latest_ratings)


def upsert_feed_batch(
    spark: SparkSession,
    output_path: str,
    feed: DataFrame,
    batch_id: int,
    max_rating: float = math.inf,
) -> None:
    """Quarantine a batch's malformed and out-of-range ratings, and upsert the valid ones.

    Lines without a parseable event time fall back to ``received_at``.
    """
    reason = F.coalesce(
        "reason", F.when(F.abs("rating") > max_rating, "rating_too_large")
    )
    parsed_df = parse_rating_lines(feed).withColumn("reason", reason)
    is_valid = F.isnull("reason")
    invalid_df = parsed_df.filter(~is_valid).select(*feed.columns, "reason")
    StoredTable(spark, f"{output_path}/quarantine").append(invalid_df, batch_id)
    event_time = F.coalesce("epoch_seconds", epoch_seconds(F.col("received_at"))).alias(
        "epoch_seconds"
    )
    valid_df = parsed_df.filter(is_valid).select(
        *USER_ITEM_KEY, "rating", event_time, "line_id"
    )
    current_ratings_table(spark, output_path).append(valid_df, batch_id)


def stream_rating_upsert(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the latest rating per user and item from an unvalidated feed of raw lines."""
    feed = read_table_stream(spark, input_path, "rating_feed", pace)
    run_stream(feed, output_path, partial(upsert_feed_batch, spark, output_path), pace)
    return current_ratings_table(spark, output_path).read()


def _sessions_table(
    spark: SparkSession, output_path: str, gap_minutes: int
) -> MergedTable:
    schema = (
        "user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, n_ratings bigint,"
        " total double"
    )
    merge_sessions = partial(activity.merge_sessions, gap_minutes=gap_minutes)
    return MergedTable(spark, f"{output_path}/sessions", schema, merge_sessions)


def rating_sessions(
    spark: SparkSession, output_path: str, gap_minutes: int = 30
) -> DataFrame:
    """Return the sessions maintained by ``stream_rating_sessions``, including open ones."""
    sessions_df = _sessions_table(spark, output_path, gap_minutes).read()
    return sessions_df.withColumn(
        "avg_rating", F.col("total") / F.col("n_ratings")
    ).drop("total")


def stream_rating_sessions(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    gap_minutes: int = 30,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Sessionize incoming ratings by user. A late-arriving rating may merge two sessions."""
    ratings_df = read_table_stream(spark, input_path, "ratings", pace)
    table = _sessions_table(spark, output_path, gap_minutes)
    run_stream(activity.to_sessions(ratings_df), output_path, table.append, pace)
    return rating_sessions(spark, output_path, gap_minutes)


def stream_trending_items(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    k: int = 10,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each week's top ``k`` items by rating count, ignoring duplicate deliveries.

    Each batch adds its new ratings to the stored totals per week and item. Counts only increase, so
    the new ranking can be computed from the previous one and the totals that have just changed.
    """
    history_schema = f"{SCHEMAS['ratings']}, week_start date"
    history_table = DistinctTable(
        spark, f"{output_path}/ratings", history_schema, zone="week_start"
    )
    ranking_schema = "week_start date, position int, item_id bigint, n_ratings bigint, avg_rating double"
    ranking_table = StoredTable(spark, f"{output_path}/chart", ranking_schema)

    def sum_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(key_columns).agg(
            *(F.sum(name).alias(name) for name in ("n_ratings", "total"))
        )

    key_columns = ["week_start", "item_id"]
    totals_schema = "week_start date, item_id bigint, n_ratings bigint, total double"
    totals_table = MergedTable(
        spark, f"{output_path}/totals", totals_schema, sum_totals
    )
    if totals_table.version() is None and history_table.version() is not None:
        raise FileExistsError(
            f"{output_path} has ratings but not their totals; use a new folder"
        )

    def update_ranking(batch_df: DataFrame, batch_id: int) -> None:
        new_ratings_df = materialize(history_table.unseen(batch_df))
        totals_table.append(
            new_ratings_df.selectExpr(
                *key_columns, "1L AS n_ratings", "rating AS total"
            ),
            batch_id,
        )
        updated_keys_df = broadcast_if_small(new_ratings_df.select(key_columns))
        updated_totals_df = totals_table.read().join(
            updated_keys_df, key_columns, "left_semi"
        )
        candidates_df = updated_totals_df.selectExpr(
            *key_columns, "n_ratings", "total / n_ratings AS avg_rating"
        )
        unchanged_df = (
            ranking_table.read()
            .drop("position")
            .join(updated_keys_df, key_columns, "left_anti")
        )
        ranking_table.replace(
            activity.top_items_per_week(candidates_df.unionByName(unchanged_df), k),
            batch_id,
        )
        # Commit the history last: if the job stops earlier, the replay finds the same new ratings.
        history_table.append_unseen(new_ratings_df, batch_id)

    ratings_df = activity.with_week(
        read_table_stream(spark, input_path, "ratings", pace)
    )
    run_stream(ratings_df, output_path, update_ranking, pace)
    return ranking_table.read()
