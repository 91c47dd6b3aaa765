"""Recommendations and similar items from a factor model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.vectors import with_unit_vector
from tallyworks.operators.nearest import approx_top_k_by_cosine, top_k_by_dot_product
from tallyworks.operators.ranking import top_per_group
from tallyworks.operators.ratings.model import FactorModel
from tallyworks.operators.ratings.selection import (
    USER_ITEM_KEY,
    filter_finite_ratings,
    select_entity_type,
)
from tallyworks.storage.scratch import materialize

# Vectors are single precision, so unit vectors closer than this differ only by rounding.
_PRECISION = 1e-6


def recommend_top_items(
    model: FactorModel, ratings: DataFrame, k: int = 10, min_raters: int = 20
) -> DataFrame:
    """Recommend the ``k`` highest-scoring items that each user has not rated.

    Returns ``(user_id, position, item_id, score)``.

    Items rated by fewer than ``min_raters`` distinct users are excluded, because their factors are
    fitted on too little data and tend to give extreme scores.
    """
    rated_pairs = filter_finite_ratings(ratings).select(USER_ITEM_KEY)
    eligible_items = (
        rated_pairs.groupBy("item_id")
        .agg(F.count_distinct("user_id").alias("n_raters"))
        .filter(F.col("n_raters") >= min_raters)
    )
    candidates = select_entity_type(model.vectors, "item", "factors").join(
        eligible_items, "item_id", "left_semi"
    )
    matches = top_k_by_dot_product(
        select_entity_type(model.vectors, "user", "factors").toDF("query_id", "vector"),
        materialize(candidates.toDF("target_id", "vector")),
        rated_pairs.toDF("query_id", "target_id"),
        k,
    )
    return matches.selectExpr(
        "query_id AS user_id", "position", "target_id AS item_id", "score"
    )


def similar_items(model: FactorModel, k: int = 10) -> DataFrame:
    """Find each item's ``k`` nearest neighbours by cosine similarity.

    Returns ``(item_id, factors, neighbour_ids, cosines)``, with the nearest neighbour first.

    The search is approximate, but the similarities are exact. Items rated only by the same single
    user have the same unit vector, and there can be very many of them. They are interchangeable as
    neighbours, so only ``k + 1`` of them are kept as candidates.
    """
    items = select_entity_type(model.vectors, "item", "factors")
    unit_vectors = with_unit_vector(items, "vector", "factors", model.rank).drop(
        "factors"
    )
    quantized_vector = F.transform(
        "vector", lambda value: F.rint(value / _PRECISION).cast("int")
    )
    quantized_items = unit_vectors.withColumn("heading", quantized_vector)
    candidates = top_per_group(quantized_items, ["heading"], ["item_id"], k + 1)
    matches = approx_top_k_by_cosine(
        unit_vectors.toDF("query_id", "vector"),
        materialize(candidates.selectExpr("item_id AS target_id", "vector")),
        items.selectExpr("item_id AS query_id", "item_id AS target_id"),
        k,
    )
    neighbours = matches.groupBy(F.col("query_id").alias("item_id")).agg(
        F.sort_array(F.collect_list(F.struct("position", "target_id", "score"))).alias(
            "nearest"
        )
    )
    return items.join(neighbours, "item_id", "left").select(
        "item_id",
        "factors",
        F.coalesce("nearest.target_id", F.array()).alias("neighbour_ids"),
        F.coalesce("nearest.score", F.array()).alias("cosines"),
    )
