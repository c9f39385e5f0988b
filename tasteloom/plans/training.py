"""Jobs that train and save a matrix factorization model."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tasteloom.operators.evaluation import mean_squared_error, compute_pair_errors
from tasteloom.operators.factor_model import FactorModel
from tasteloom.operators.factorization import AlsSettings, alternate, train_als
from tasteloom.operators.ratings import (
    PAIR_KEYS,
    deduplicate_ratings,
    get_holdout_ratings,
)
from tasteloom.operators.recommend import recommend_by_factors
from tasteloom.plans.loading import read_good_lines
from tasteloom.primitives.vectors import Vectors
from tasteloom.session import checkpoint, run_concurrently
from tasteloom.sources.model_store import (
    load_model,
    model_table,
    require_no_existing_model,
    save_model,
)
from tasteloom.sources.text_formats import RATINGS
from tasteloom.sources.versioned import publish

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """The reloaded model, its training errors from `compute_pair_errors`, and their `joined_mse`."""

    model: FactorModel
    errors: DataFrame
    mse: float | None


def train_and_store(
    ratings: DataFrame,
    model_folder: str,
    overwrite: bool = False,
    settings: AlsSettings = AlsSettings(),
) -> TrainingResult:
    """Train, save and reload a model, verifying that its factors (and therefore its predictions) are unchanged."""
    spark = ratings.sparkSession
    if not overwrite:
        require_no_existing_model(spark, model_folder)
    trained = train_als(ratings, settings)
    save_model(trained, model_folder, overwrite)
    loaded = load_model(spark, model_folder)

    mismatches = (
        trained.to_rows()
        .union(loaded.to_rows())
        .groupBy("side", "id", "factors")
        .count()
        .filter("count != 2")
    )
    errors, is_valid = run_concurrently(
        spark,
        partial(checkpoint, compute_pair_errors(ratings, loaded)),
        mismatches.isEmpty,
    )
    if not is_valid:
        raise RuntimeError(
            f"The model in {model_folder} differs from the one that was trained."
        )
    mse = mean_squared_error(errors).first().joined_mse
    logger.info(
        "Stored a model in %s with a training mean squared error of %s.",
        model_folder,
        mse,
    )
    return TrainingResult(loaded, errors, mse)


def train_from_files(
    spark: SparkSession,
    ratings_path: str,
    model_folder: str,
    output_folder: str,
    overwrite: bool = False,
    strict: bool = False,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Run `train_and_store` on rating text files.

    Returns the line count, mean rating and prediction for each user-item pair, along with the overall training MSE.
    """
    ratings = read_good_lines(spark, RATINGS, ratings_path, output_folder, strict)
    result = train_and_store(ratings, model_folder, overwrite, settings)
    return result.errors.select(
        "user_id",
        "item_id",
        col("n_rows").alias("n_lines"),
        "mean_rating",
        "prediction",
        lit(result.mse).cast("double").alias("training_mse"),
    )


def warm_start(
    ratings: DataFrame,
    item_factors: Vectors,
    model_folder: str,
    iterations: int = 5,
    regularization: float = 0.01,
) -> FactorModel:
    """Retrain from existing item factors and save to `model_folder`, which must not already contain a model."""
    require_no_existing_model(ratings.sparkSession, model_folder)
    save_model(
        alternate(ratings, item_factors, iterations, regularization), model_folder
    )
    return load_model(ratings.sparkSession, model_folder)


def retrain_and_recommend(
    ratings: DataFrame,
    run_id: str,
    model_folder: str,
    output_folder: str,
    k: int = 10,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train and save the nightly model, then publish each user's top `k` unrated items with user and item factors.

    Rerunning with the same `run_id` reuses the model already saved for that run.
    """
    spark = ratings.sparkSession
    models = model_table(spark, model_folder)
    label = f"run {run_id}"
    if not models.has(label):
        save_model(
            train_als(ratings, settings), model_folder, overwrite=True, label=label
        )
    model = load_model(spark, model_folder, models.version_of(label))
    top_items = recommend_by_factors(ratings, model, k)
    # Join item factors before user factors: a few items dominate the results, so they compress well in a shuffle.
    with_factors = model.users.attach(
        model.items.attach(top_items, "item_factors"), "user_factors"
    )
    return publish(
        with_factors.select(*top_items.columns, "user_factors", "item_factors"),
        output_folder,
    )


def promote_if_better(
    history: DataFrame,
    new_ratings: DataFrame,
    serving_folder: str,
    output_folder: str,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train a candidate on `history` and promote it only if its holdout MSE is lower than the current model's.

    Both models are evaluated on the pairs first rated in `new_ratings` that both can score. Under `output_folder`,
    the new model is written to `candidate`, and both MSEs and the outcome to `decision`. A promoted model becomes
    the latest version in `serving_folder`; the previous version can still be loaded.

    Returns every rated pair with its current `rating`, `old_score`, `new_score`, and `held_out` and `promoted` flags.
    """
    spark = history.sparkSession
    candidate_folder = f"{output_folder}/candidate"
    current = load_model(spark, serving_folder)
    candidate = train_als(history, settings)
    save_model(candidate, candidate_folder, overwrite=True)

    train_pairs = deduplicate_ratings(history).select(
        *PAIR_KEYS, lit(False).alias("held_out"), "rating"
    )
    pairs = train_pairs.union(
        get_holdout_ratings(new_ratings, history).select(
            *PAIR_KEYS, lit(True), "rating"
        )
    )
    scored = checkpoint(candidate.score(current.score(pairs, "old_score"), "new_score"))
    metrics = (
        scored.filter("held_out")
        .dropna()
        .selectExpr(
            "count(*) AS n_pairs",
            *(
                f"avg(pow(rating - {prefix}_score, 2)) AS {prefix}_mse"
                for prefix in ("old", "new")
            ),
        )
    )
    decision = metrics.withColumn("promoted", expr("(new_mse < old_mse) IS TRUE"))
    if promoted := publish(decision, f"{output_folder}/decision").first().promoted:
        save_model(candidate, serving_folder, overwrite=True)
    return scored.withColumn("promoted", lit(promoted))
