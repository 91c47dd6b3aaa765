"""Mean-based baselines: item rankings, user profiles and a bias model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import (
    broadcast_if_small,
    estimate_fixed_width_bytes,
    prepare_for_skew_join,
)
from tallyworks.operators.ranking import with_global_row_number
from tallyworks.operators.ratings.selection import (
    USER_ITEM_KEY,
    ENTITY_TYPES,
    get_latest_ratings,
    filter_finite_ratings,
)
from tallyworks.storage.scratch import materialize, scratch_path, scratch_scope

_ITERATIONS_PER_CHECKPOINT = 3


def _item_totals(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("item_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )


def item_ranking(ratings: DataFrame, damping: float = 10) -> DataFrame:
    """Rank items by damped mean rating, for use as cold-start recommendations.

    Returns ``(item_id, n_ratings, avg_rating, score, position)``.

    The score averages an item's latest ratings with ``damping`` pseudo-ratings at the global mean,
    so that an item cannot rank first on just a few high ratings.
    """
    item_totals = materialize(_item_totals(get_latest_ratings(ratings)))
    global_mean = item_totals.agg(F.sum("total") / F.sum("n")).scalar()
    scored = item_totals.select(
        "item_id",
        F.col("n").alias("n_ratings"),
        (F.col("total") / F.col("n")).alias("avg_rating"),
        ((F.col("total") + damping * global_mean) / (F.col("n") + damping)).alias(
            "score"
        ),
    )
    return with_global_row_number(scored, [F.desc("score"), "item_id"])


def user_profile(ratings: DataFrame) -> DataFrame:
    """Summarize each user's latest ratings and compare them with those of other users.

    ``n_shared`` counts the user's items that others have also rated. ``peer_avg_rating`` is the
    average of those items' leave-one-out mean ratings.
    """
    latest_ratings = get_latest_ratings(ratings)
    # Derive the leave-one-out mean from the item totals to avoid a pairwise self-join.
    peer_mean = F.try_divide(F.col("total") - F.col("rating"), F.col("n") - 1)
    return (
        latest_ratings.join(
            prepare_for_skew_join(_item_totals(latest_ratings)), "item_id"
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.avg("rating").alias("avg_rating"),
            F.stddev_samp("rating").alias("stddev_rating"),
            F.count(peer_mean).alias("n_shared"),
            F.avg(peer_mean).alias("peer_avg_rating"),
        )
    )


def fit_bias_baseline(
    ratings: DataFrame, n_iterations: int = 10, damping: float = 10
) -> DataFrame:
    """Fit ``rating = global_mean + user bias + item bias`` as a baseline for model evaluation.

    Returns ``(side, id, n_ratings, bias, global_mean)``. Biases are initialized to 0. Each
    iteration sets the item biases and then the user biases to their damped mean residual.
    """
    if n_iterations < 1:
        raise ValueError("at least one sweep is needed")
    result_path = scratch_path(ratings.sparkSession, "biases")
    with scratch_scope():
        pair_totals = materialize(
            filter_finite_ratings(ratings)
            .groupBy(USER_ITEM_KEY)
            .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
        )
        global_stats = pair_totals.agg(
            (F.sum("total") / F.sum("n")).alias("mean"),
            *(
                F.count_distinct(f"{entity_type}_id").alias(entity_type)
                for entity_type in ENTITY_TYPES
            ),
        ).first()
        global_mean = F.lit(global_stats["mean"]).cast("double")
        residual_sum = F.sum(
            F.col("total") - F.col("n") * (global_mean + F.col("bias"))
        )
        bias_aggs = F.sum("n").alias("n_ratings"), (
            residual_sum / (F.sum("n") + damping)
        ).alias("bias")

        def join_biases(biases: DataFrame, entity_type: str) -> DataFrame:
            n_bytes = estimate_fixed_width_bytes(global_stats[entity_type], 2)
            return pair_totals.join(
                broadcast_if_small(biases.drop("n_ratings"), n_bytes),
                f"{entity_type}_id",
            )

        pairs_with_user_bias = pair_totals.withColumn("bias", F.lit(0.0))
        for iteration in range(1, n_iterations + 1):
            item_biases = pairs_with_user_bias.groupBy("item_id").agg(*bias_aggs)
            if (n_iterations - iteration) % _ITERATIONS_PER_CHECKPOINT == 0:
                item_biases = materialize(item_biases)
            user_biases = (
                join_biases(item_biases, "item").groupBy("user_id").agg(*bias_aggs)
            )
            pairs_with_user_bias = join_biases(user_biases, "user")

        user_biases, item_biases = (
            biases.selectExpr(
                f"'{entity_type}' AS side",
                f"{entity_type}_id AS id",
                "n_ratings",
                "bias",
            )
            for entity_type, biases in zip(ENTITY_TYPES, (user_biases, item_biases))
        )
        return materialize(
            user_biases.union(item_biases).withColumn("global_mean", global_mean),
            result_path,
        )
