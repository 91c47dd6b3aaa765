"""Jobs that train, evaluate and apply the matrix factorization model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.defaults import TRAIN_FRACTION
from tallyworks.operators.ratings import evaluation, recommend
from tallyworks.operators.ratings.model import FactorModel
from tallyworks.operators.ratings.selection import (
    USER_ITEM_KEY,
    filter_finite_ratings,
    split_rows,
)
from tallyworks.operators.ratings.training import AlsSettings, als_train, fold_in_users
from tallyworks.sources.ratings import read_ratings
from tallyworks.sources.tables import read_table
from tallyworks.storage.scratch import materialize
from tallyworks.storage.table import StoredTable
from tallyworks.storage.text_output import write_lines

# Format of the single-line MSE report.
MSE_LINE_FORMAT = "Mean Squared Error: %s"


def write_mse_report(
    actual: DataFrame, predicted: DataFrame, output_path: str
) -> DataFrame:
    """Overwrite the output directory with the MSE report and return (n_pairs, mse)."""
    metrics = materialize(
        evaluation.prediction_mse(filter_finite_ratings(actual), predicted)
    )
    line = F.format_string(MSE_LINE_FORMAT, "mse").alias("line")
    write_lines(metrics.select(line), output_path, replace=True)
    return metrics


def evaluate_recommender(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    train: float = TRAIN_FRACTION,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Split raw rating files into train and test sets, train a model and report the test MSE.

    Returns every rating with its split, its prediction (test rows only) and the overall MSE. A
    malformed line fails the job before the report is modified.
    """
    ratings = materialize(
        split_rows(read_ratings(spark, input_path), train, settings.seed)
    )
    train_df = ratings.filter(F.col("split") == "train")
    test_df = ratings.filter(F.col("split") == "test")
    scored = materialize(
        als_train(train_df, settings).predict(test_df, keep_unknown=True)
    )
    metrics = write_mse_report(
        test_df, scored.filter(F.col("prediction").isNotNull()), output_path
    )
    result = train_df.unionByName(scored, allowMissingColumns=True)
    return result.withColumn("mse", F.lit(metrics.first()["mse"]).cast("double"))


def train_model(
    spark: SparkSession,
    ratings_path: str,
    model_path: str,
    *,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train on a ratings table and publish the factor vectors as a new model version."""
    return als_train(read_table(spark, ratings_path), settings).save(model_path).vectors


def fold_in(
    spark: SparkSession,
    ratings_path: str,
    model_path: str,
    *,
    reg: float = AlsSettings.reg,
) -> DataFrame:
    """Fold new users into a saved model and publish a new version without retraining."""
    model = FactorModel.load(spark, model_path)
    return (
        fold_in_users(model, read_table(spark, ratings_path), reg)
        .save(model_path)
        .vectors
    )


def score_requests(
    spark: SparkSession, requests_path: str, model_path: str, table_path: str
) -> DataFrame:
    """Overwrite a table with requests scored by a saved model, skipping unknown users and items."""
    requests = (
        read_table(spark, requests_path).select("request_id", *USER_ITEM_KEY).distinct()
    )
    scored = FactorModel.load(spark, model_path).predict(requests)
    return StoredTable(spark, table_path).replace(scored)


def measure_error(
    spark: SparkSession, ratings_path: str, predictions_path: str, output_path: str
) -> DataFrame:
    """Report the mean squared error of a table of (user_id, item_id, prediction)."""
    actual = read_table(spark, ratings_path)
    predicted = read_table(spark, predictions_path)
    return write_mse_report(actual, predicted, output_path)


def recommend_items(
    spark: SparkSession,
    ratings_path: str,
    model_path: str,
    table_path: str,
    *,
    k: int = 10,
    min_raters: int = 20,
) -> DataFrame:
    """Overwrite a table with each user's top k unrated items, ranked by a saved model."""
    model = FactorModel.load(spark, model_path)
    ratings = read_table(spark, ratings_path)
    recommendations = recommend.recommend_top_items(model, ratings, k, min_raters)
    return StoredTable(spark, table_path).replace(recommendations)
