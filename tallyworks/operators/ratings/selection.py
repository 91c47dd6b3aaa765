"""Filtering, deduplication and train/test splitting of ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.defaults import SEED, TRAIN_FRACTION
from tallyworks.functions.numbers import hash_uniform, is_finite

USER_ITEM_KEY = ["user_id", "item_id"]
ENTITY_TYPES = ("user", "item")

_DUPLICATES_PER_BATCH = 100_000


def filter_finite_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows whose rating is a finite number, keeping duplicates."""
    return ratings.filter(is_finite(F.col("rating")))


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest finite rating for each user-item pair.

    Null timestamps sort as oldest, and ties are broken by highest rating.
    """
    latest = F.max(F.struct("rated_at", "rating")).alias("latest")
    deduplicated = filter_finite_ratings(ratings).groupBy(USER_ITEM_KEY).agg(latest)
    return deduplicated.select(*USER_ITEM_KEY, "latest.rating", "latest.rated_at")


def unpivot_entities(ratings: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot each rating into a user row and an item row, as ``(side, id, *keep_cols)``."""
    entity_structs = (
        F.struct(
            F.lit(entity_type).alias("side"), F.col(f"{entity_type}_id").alias("id")
        )
        for entity_type in ENTITY_TYPES
    )
    return ratings.select(F.inline(F.array(*entity_structs)), *keep_cols)


def select_entity_type(
    entities: DataFrame, entity_type: str, *columns: Column | str
) -> DataFrame:
    """Filter a ``(side, id)`` table to one type, renaming ``id`` to ``user_id`` or ``item_id``."""
    return entities.filter(F.col("side") == entity_type).select(
        F.col("id").alias(f"{entity_type}_id"), *columns
    )


def entity_count_aggs() -> list[Column]:
    """Return ``user`` and ``item`` row count aggregates for a ``(side, id)`` table."""
    return [
        F.count_if(F.col("side") == entity_type).alias(entity_type)
        for entity_type in ENTITY_TYPES
    ]


def _hash_pair_to_uniform(seed: int) -> Column:
    return hash_uniform(seed, *(F.col(name).cast("bigint") for name in USER_ITEM_KEY))


def _with_split(ratings: DataFrame, is_train: Column) -> DataFrame:
    return ratings.withColumn("split", F.when(is_train, "train").otherwise("test"))


def split_ratings(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column that assigns each user-item pair to ``train`` or ``test``.

    About ``train_fraction`` of the pairs go to ``train``. All rows of a pair get the same split, so
    duplicates cannot leak test ratings into training. The split needs no shuffle and is independent
    of row order and partitioning.
    """
    return _with_split(ratings, _hash_pair_to_uniform(seed) < train_fraction)


def split_rows(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Assign ``split`` per row, so that ``train_fraction`` holds even with many duplicate pairs.

    The split hashes each row's values and its index among identical rows, so it is independent of
    row order and file layout.
    """
    n_copies = F.col("copies")
    batch_start = F.col("first_copy")
    numbered = (
        ratings.groupBy(ratings.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "first_copy",
            F.explode(F.sequence(F.lit(1), n_copies, F.lit(_DUPLICATES_PER_BATCH))),
        )
        .withColumn(
            "copy",
            F.explode(
                F.sequence(
                    batch_start,
                    F.least(batch_start + _DUPLICATES_PER_BATCH - 1, n_copies),
                )
            ),
        )
    )
    is_train = hash_uniform(seed, *ratings.columns, "copy") < train_fraction
    return _with_split(numbered, is_train).select(*ratings.columns, "split")


def with_fold(ratings: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add a 1-based ``fold`` column, assigning user-item pairs uniformly and deterministically."""
    return ratings.withColumn(
        "fold", F.floor(_hash_pair_to_uniform(seed) * n_folds).cast("int") + 1
    )
