"""Streaming inference with the factor model, and retraining from the rating feed."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.ratings.evaluation import compare_models
from tallyworks.operators.ratings.model import FactorModel
from tallyworks.operators.ratings.selection import USER_ITEM_KEY, split_ratings
from tallyworks.operators.ratings.training import AlsSettings, als_train
from tallyworks.storage.table import StoredTable
from tallyworks.streaming.memory import deduplicate_against_history
from tallyworks.streaming.ratings import current_ratings_table, upsert_feed_batch
from tallyworks.streaming.runner import TriggerConfig, run_stream, read_table_stream

_DECISION_SCHEMA = (
    "batch_id bigint, n_held_out bigint, candidate_mse double, published_mse double,"
    " is_published boolean"
)


def stream_score_requests(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score each request once with a saved model, using means for unknown users and items.

    Each batch uses the latest published version, so ``stream_model_refresh`` can run concurrently.
    """
    schema = "request_id bigint, user_id bigint, item_id bigint, source string, prediction double"
    predictions_table = StoredTable(spark, f"{output_path}/answers", schema)

    @lru_cache(maxsize=1)
    def load_model(version: int | None) -> FactorModel:
        return FactorModel.load(spark, model_path)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_requests_df = deduplicate_against_history(
            batch_df, predictions_table.read(), "request_id"
        )
        model = load_model(StoredTable(spark, model_path).version())
        predictions_table.append(
            model.predict_with_fallback(new_requests_df).sortWithinPartitions(
                "request_id"
            ),
            batch_id,
        )

    requests_df = read_table_stream(spark, input_path, "score_requests", pace).select(
        "request_id", *USER_ITEM_KEY
    )
    run_stream(requests_df, output_path, score_batch, pace)
    return predictions_table.read()


def stream_model_refresh(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    train: float = 0.8,
    max_rating: float = 10_000.0,
    settings: AlsSettings = AlsSettings(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Retrain after each rating batch and publish the model only if its holdout MSE is no worse.

    The holdout split is hash-based, so no model version is ever trained on the held-out pairs. The
    model is published under ``model`` in the output directory, with the batch ID as its version.
    Returns the decision log, one row per batch.

    Ratings whose absolute value exceeds ``max_rating`` are quarantined because they could overflow
    every factor vector.
    """
    ratings_table = current_ratings_table(spark, output_path)
    model_table = StoredTable(spark, f"{output_path}/model")
    decisions_table = StoredTable(spark, f"{output_path}/decisions", _DECISION_SCHEMA)

    def refresh_model(batch_df: DataFrame, batch_id: int) -> None:
        upsert_feed_batch(spark, output_path, batch_df, batch_id, max_rating)
        valid_df = ratings_table.read().filter(F.abs("rating") <= max_rating)
        split_df = split_ratings(valid_df, train, settings.seed)
        candidate_model = als_train(
            split_df.filter(F.col("split") == "train"), settings
        )
        published_model = (
            None if model_table.version() is None else FactorModel(model_table.read())
        )
        comparison_df = compare_models(
            candidate_model, published_model, split_df.filter(F.col("split") == "test")
        )
        # Log before publishing: if the job stops in between, the replay retrains and publishes.
        decisions_table.append(
            comparison_df.selectExpr(f"bigint({batch_id}) AS batch_id", "*"), batch_id
        )
        if (
            decisions_table.read()
            .filter(F.col("batch_id") == batch_id)
            .first()["is_published"]
        ):
            model_table.replace(candidate_model.vectors, batch_id)

    run_stream(
        read_table_stream(spark, input_path, "rating_feed", pace),
        output_path,
        refresh_model,
        pace,
    )
    return decisions_table.read()
