"""Rating activity over time: sessionization, weekly top items and rolling active counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.dates import epoch_seconds, week_start
from tallyworks.operators.ranking import top_per_group
from tallyworks.operators.ratings.selection import ENTITY_TYPES, filter_finite_ratings

# 2^14 retained hashes give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def filter_dated_ratings(ratings: DataFrame) -> DataFrame:
    """Return the finite ratings with a non-null ``rated_at`` timestamp."""
    return filter_finite_ratings(ratings).filter(F.col("rated_at").isNotNull())


def to_sessions(ratings: DataFrame) -> DataFrame:
    """Convert each dated rating to a single-rating session.

    Returns ``(user_id, started_at, ended_at, n_ratings, total)``.
    """
    return filter_dated_ratings(ratings).select(
        "user_id",
        F.col("rated_at").alias("started_at"),
        F.col("rated_at").alias("ended_at"),
        F.lit(1).cast("bigint").alias("n_ratings"),
        F.col("rating").alias("total"),
    )


def merge_sessions(sessions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Merge each user's sessions that are less than ``gap_minutes`` apart.

    Sessions that start in the same time bucket of ``gap_minutes`` always merge, so they are
    pre-aggregated before the shuffle. This bounds the row count by elapsed time, even for the most
    active user.
    """

    def aggregate_sessions(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id", "part").agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("total").alias("total"),
        )

    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    time_bucket = F.floor(epoch_seconds(F.col("started_at")) / (60 * gap_minutes))
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    prev_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = (
        aggregate_sessions(sessions.withColumn("part", time_bucket))
        .withColumn("follows_pause", F.col("started_at") - prev_end >= gap)
        .withColumn("part", F.count_if("follows_pause").over(user_window))
    )
    return aggregate_sessions(sessionized).drop("part")


def with_week(ratings: DataFrame) -> DataFrame:
    """Filter to dated ratings and add ``week_start``, the Monday of each rating's week."""
    return filter_dated_ratings(ratings).withColumn(
        "week_start", week_start(F.col("rated_at"))
    )


def top_items_per_week(weekly_totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` items per week by ``n_ratings``, breaking ties by lowest id."""
    ranked = top_per_group(
        weekly_totals, ["week_start"], [F.desc("n_ratings"), "item_id"], k
    )
    return ranked.select("week_start", "position", "item_id", "n_ratings", "avg_rating")


def approx_active_raters(ratings: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct users and items over a rolling window of ``days`` ending on each date.

    Returns ``(rated_on, n_ratings, active_users, active_items)``.

    Sketches are built once per day and unioned for each window. Theta sketches are used because
    their estimate depends only on the set of ids, not on row order or duplicates.
    """
    daily_sketches = (
        filter_dated_ratings(ratings)
        .groupBy(F.col("rated_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("n"),
            *(
                F.theta_sketch_agg(f"{entity_type}_id", _HLL_LG_CONFIG_K).alias(
                    entity_type
                )
                for entity_type in ENTITY_TYPES
            ),
        )
    )
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(entity_type, _HLL_LG_CONFIG_K)).alias(
            f"active_{entity_type}s"
        )
        for entity_type in ENTITY_TYPES
    )
    rolling_counts = (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("rated_on"))
        .agg(F.min("age").alias("age"), F.sum("n").alias("n_ratings"), *estimates)
    )
    return rolling_counts.filter(F.col("age") == 0).drop("age")
