"""Frequent itemset and association rule mining over the items that users like."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.kernels.itemsets import count_sets, item_bitmaps
from tallyworks.functions.numbers import hash_bucket
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.ratings.selection import USER_ITEM_KEY, get_latest_ratings
from tallyworks.storage.scratch import materialize

_USERS_PER_BLOCK = 16_384
_ITEMSETS_PER_BATCH = 20_000


def _generate_candidate_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the union of each pair of sorted itemsets that differ only in their last item."""
    split_itemsets = itemsets.selectExpr(
        "slice(items, 1, size(items) - 1)", "element_at(items, -1)"
    )
    pairs = (
        split_itemsets.toDF("stem", "a")
        .join(split_itemsets.toDF("stem", "b"), "stem")
        .filter("a < b")
    )
    return pairs.select(F.concat("stem", F.array("a", "b")).alias("items"))


def _find_frequent_itemsets(
    singletons: DataFrame, bitmap_blocks: DataFrame, min_support_count: int
) -> DataFrame:
    """Find frequent itemsets level by level (Apriori) and return ``(items, freq)``.

    Support is counted by cross joining the user blocks with batches of candidates.
    """
    levels = [singletons]
    n_tasks = singletons.sparkSession.sparkContext.defaultParallelism
    while n_candidates := (
        candidates := _generate_candidate_itemsets(levels[-1])
    ).count():
        n_batches = -(-n_candidates // _ITEMSETS_PER_BATCH)
        batches = candidates.groupBy(
            hash_bucket(n_batches, "items").alias("batch")
        ).agg(F.collect_list("items").alias("candidates"))
        block_batch_pairs = bitmap_blocks.hint("shuffle_replicate_nl").crossJoin(
            batches.repartition(min(n_batches, n_tasks), "batch")
        )
        partial_counts = block_batch_pairs.mapInArrow(
            count_sets, singletons.schema.toNullable()
        )
        support_counts = partial_counts.groupBy("items").agg(
            F.sum("freq").alias("freq")
        )
        levels.append(
            materialize(support_counts.filter(F.col("freq") >= min_support_count))
        )
    return reduce(DataFrame.union, levels)


def association_rules(
    ratings: DataFrame,
    min_rating: float = 4.0,
    min_users: int = 10,
    min_percent: int = 1,
) -> DataFrame:
    """Mine rules of the form "users who liked ``given_ids`` also liked ``item_id``".

    Returns ``(given_ids, item_id, n_users, confidence, lift)``.

    A user likes an item if their latest rating is at least ``min_rating``. An itemset of any size
    is frequent if its support reaches both ``min_users`` and ``min_percent`` percent of the users
    with any likes. Each item of a frequent itemset is the consequent of one rule.

    Support is counted in blocks of users, each holding one bitmap per frequent item. The number of
    frequent items is at most 100 times the mean likes per user, divided by ``min_percent``.
    """
    likes = materialize(
        get_latest_ratings(ratings)
        .filter(F.col("rating") >= min_rating)
        .select(USER_ITEM_KEY)
    )
    n_users_with_likes = likes.agg(F.count_distinct("user_id")).first()[0]
    min_support_count = max(min_users, -(-n_users_with_likes * min_percent // 100), 1)
    item_counts = likes.groupBy("item_id").agg(F.count("*").alias("n_item"))
    frequent_items = materialize(
        item_counts.filter(F.col("n_item") >= min_support_count)
    )
    frequent_item_lookup = broadcast_if_small(frequent_items)
    block_id = hash_bucket(n_users_with_likes // _USERS_PER_BLOCK + 1, "user_id")
    item_type = likes.schema["item_id"].dataType.simpleString()
    bitmap_blocks = materialize(
        likes.join(frequent_item_lookup, "item_id")
        .select(*USER_ITEM_KEY, block_id.alias("block"))
        .groupBy("block")
        .applyInArrow(item_bitmaps, f"item_ids array<{item_type}>, bitmaps binary")
    )
    singletons = frequent_items.select(
        F.array("item_id").alias("items"), F.col("n_item").alias("freq")
    )
    itemsets = _find_frequent_itemsets(singletons, bitmap_blocks, min_support_count)
    confidence = F.col("n_users") / F.col("n_given")
    return (
        itemsets.select(
            "items", F.col("freq").alias("n_users"), F.explode("items").alias("item_id")
        )
        .withColumn("given_ids", F.array_remove("items", F.col("item_id")))
        .join(itemsets.toDF("given_ids", "n_given"), "given_ids")
        .join(frequent_item_lookup, "item_id")
        .select(
            "given_ids",
            "item_id",
            "n_users",
            confidence.alias("confidence"),
            (confidence * n_users_with_likes / F.col("n_item")).alias("lift"),
        )
    )
