"""Exact item-to-item cosine similarity computed from user ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import hash_bucket
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.ranking import top_per_group
from tallyworks.operators.ratings.selection import USER_ITEM_KEY, get_latest_ratings
from tallyworks.storage.scratch import materialize


def _with_item_norms(latest_ratings: DataFrame, min_common: int) -> DataFrame:
    """Add each item's L2 norm to its ratings as ``length``.

    Items with a zero norm or fewer than ``min_common`` ratings have no neighbours and are dropped.
    """
    item_norms = materialize(
        latest_ratings.groupBy("item_id")
        .agg(
            F.count("*").alias("n"),
            F.sqrt(F.sum(F.expr("rating * rating"))).alias("length"),
        )
        .filter((F.col("n") >= min_common) & (F.col("length") > 0))
    )
    return latest_ratings.join(broadcast_if_small(item_norms), "item_id").select(
        *USER_ITEM_KEY, "rating", "length"
    )


def item_similarity(
    ratings: DataFrame, k: int = 10, min_common: int = 5, ratings_per_chunk: int = 500
) -> DataFrame:
    """Find each item's ``k`` nearest neighbours by cosine similarity of the latest ratings.

    Returns ``(item_id, other_id, n_common, cosine)``. Neighbours must share at least ``min_common``
    users, and ties are broken by lowest id. All users are included, regardless of rating count.

    Each pair of a user's ratings is multiplied once, and the products are summed per item pair
    before the shuffle. To limit skew, the join key is salted so that users with more than
    ``ratings_per_chunk`` ratings are split across tasks.
    """
    latest_ratings = materialize(get_latest_ratings(ratings).drop("rated_at"))
    n_chunks = F.ceil(F.count("*") / ratings_per_chunk).cast("int").alias("n_chunks")
    skewed_users = materialize(
        latest_ratings.groupBy("user_id").agg(n_chunks).filter("n_chunks > 1")
    )
    eligible_ratings = (
        _with_item_norms(latest_ratings, min_common)
        .join(broadcast_if_small(skewed_users), "user_id", "left")
        .fillna({"n_chunks": 1})
    )
    replicated_ratings = eligible_ratings.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1))
    )
    salted_ratings = eligible_ratings.select(
        "user_id",
        hash_bucket(F.col("n_chunks"), "item_id").alias("chunk"),
        F.col("item_id").alias("other_id"),
        F.col("rating").alias("other_rating"),
        F.col("length").alias("other_length"),
    )
    cosine = F.expr("sum(rating * other_rating) / max(length * other_length)").alias(
        "cosine"
    )
    symmetric_pairs = F.expr(
        "stack(2, item_id, other_id, other_id, item_id) AS (item_id, other_id)"
    )
    similarities = (
        replicated_ratings.join(salted_ratings.hint("merge"), ["user_id", "chunk"])
        .filter("item_id < other_id")
        .groupBy("item_id", "other_id")
        .agg(F.count("*").alias("n_common"), cosine)
        .filter(F.col("n_common") >= min_common)
        .select(symmetric_pairs, "n_common", "cosine")
    )
    return top_per_group(
        similarities, ["item_id"], [F.desc("cosine"), "other_id"], k
    ).drop("position")
