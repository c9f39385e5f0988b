"""Jobs that score requests or generate recommendations, and publish the results."""

from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from tasteloom.functions.scalars import to_utc_date
from tasteloom.operators.factor_model import FactorModel
from tasteloom.operators.factorization import AlsSettings
from tasteloom.operators.features import ITEM_DIMS, USER_DIMS, build_unit_vectors
from tasteloom.operators.neighborhood import NeighborPredictor
from tasteloom.operators.recommend import recommend_by_factors
from tasteloom.plans.loading import read_inputs
from tasteloom.plans.training import train_and_store
from tasteloom.session import checkpoint, run_concurrently, scratch_folder
from tasteloom.sources.model_store import load_model
from tasteloom.sources.versioned import VersionedTable, publish


def predict_all_methods(
    spark: SparkSession,
    requests: DataFrame,
    input_folder: str,
    model_folder: str,
    output_folder: str,
    overwrite_model: bool = False,
    strict: bool = False,
    user_dims: int = USER_DIMS,
    item_dims: int = ITEM_DIMS,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Read the raw text inputs and score every request with `user_cf`, `item_cf` and a newly trained `als` model.

    Saves the model to `model_folder`, and writes the tables `predictions` (returned), `training_error` and
    `quarantine/KIND` to `output_folder`.
    """
    ratings, user_features, item_features = read_inputs(
        spark, input_folder, output_folder, strict
    )

    def predict_by_neighbors() -> DataFrame:
        user_vectors = build_unit_vectors(user_features, "user_id", user_dims)
        item_vectors = build_unit_vectors(item_features, "item_id", item_dims)
        return checkpoint(
            NeighborPredictor.of(
                requests, ratings, user_vectors, item_vectors
            ).predict_each(requests)
        )

    train = partial(train_and_store, ratings, model_folder, overwrite_model, settings)
    training_result, neighbor_predictions = run_concurrently(
        spark, train, predict_by_neighbors
    )
    mse_df = spark.createDataFrame(
        pa.table({"training_mse": pa.array([training_result.mse], pa.float64())})
    )
    publish(mse_df, f"{output_folder}/training_error")
    return publish(
        training_result.model.score(neighbor_predictions, "als"),
        f"{output_folder}/predictions",
    )


def score_with_model(
    requests: DataFrame,
    model_folder: str,
    output_folder: str,
    model: FactorModel | None = None,
) -> DataFrame:
    """Publish each request's `prediction` (null for unknown ids). `model` defaults to the one in `model_folder`."""
    model = model or load_model(requests.sparkSession, model_folder)
    return publish(model.score(requests), output_folder)


def publish_recommendations(
    ratings: DataFrame, model: FactorModel, output_folder: str, k: int = 10
) -> DataFrame:
    """Overwrite the recommendations table with each user's top `k` unrated items."""
    return publish(recommend_by_factors(ratings, model, k), output_folder)


def score_by_day(
    requests: DataFrame,
    predictor: NeighborPredictor,
    output_folder: str,
    max_days: int | None = None,
) -> list[date | None]:
    """Backfill predictions into one `request_day` partition per UTC day, plus one for null timestamps.

    Each run processes the oldest `max_days` pending days, or all of them by default. The days are scored together,
    so the predictor's tables are read only once, and then committed individually. A rerun skips committed days and
    reprocesses the rest. Returns the days committed by this run.
    """
    spark = requests.sparkSession
    table = VersionedTable(
        spark, output_folder, partition_by=["request_day"], max_changes=None
    )
    dated_requests = requests.select(
        "request_id",
        to_utc_date("requested_at").alias("request_day"),
        "user_id",
        "item_id",
    )
    days = sorted(
        (day for (day,) in dated_requests.select("request_day").distinct().collect()),
        key=lambda day: day or date.max,
    )
    days = [day for day in days if not table.has(f"day {day}")][:max_days]
    if not days and not table.newest():
        table.merge(predictor.predict(dated_requests).limit(0))
    if days:
        is_selected_day = when(isnull("request_day"), None in days).otherwise(
            col("request_day").isin(*filter(None, days))
        )
        predictions = predictor.predict(dated_requests.filter(is_selected_day))
        staging_path = scratch_folder(spark, "days")
        predictions.hint("rebalance", "request_day").write.partitionBy(
            "request_day"
        ).parquet(staging_path)
        staged = (
            spark.read.schema(predictions.schema)
            .parquet(staging_path)
            .select(predictions.columns)
        )
        for day in days:
            table.merge(staged.filter(col("request_day").eqNullSafe(day)), f"day {day}")
    return days
