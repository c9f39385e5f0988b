"""Ridge regression models for cold-start item factors, feature-based rating prediction and blend weights."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, lit

from tasteloom.functions.arrow import to_list_array, to_matrix, append_bias_column
from tasteloom.operators.evaluation import predict_holdout
from tasteloom.operators.factor_model import FactorModel
from tasteloom.operators.ratings import PAIR_KEYS, checkpoint_inputs
from tasteloom.operators.recommend import METHODS
from tasteloom.primitives.least_squares import fit_ridge
from tasteloom.primitives.vectors import Vectors
from tasteloom.session import checkpoint


def predict_cold_start_item_factors(
    item_vectors: Vectors, item_factors: Vectors, penalty: float = 1.0
) -> DataFrame:
    """Predict `factors` for items with a vector but no factors, using ridge regression fitted on items with both."""
    dims, rank = item_vectors.dims, item_factors.dims

    def to_features_and_targets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return _to_design_matrix(batch["vector"], dims), to_matrix(
            batch["factors"], rank
        )

    training_df = item_factors.attach(item_vectors.frame, "factors", "inner")
    coefficients = fit_ridge(
        training_df, to_features_and_targets, dims + 1, rank, penalty
    )

    @arrow_udf("array<double>")
    def predict_factors(vectors: pa.Array) -> pa.Array:
        return to_list_array(_to_design_matrix(vectors, dims) @ coefficients)

    return item_vectors.without(item_factors.frame).frame.select(
        "item_id", predict_factors("vector").alias("factors")
    )


@dataclass(frozen=True)
class FeatureRatingModel:
    """Bilinear model that predicts a rating from image features alone: `level + [user, 1] . weights . [item, 1]`.

    The user-item interaction terms capture individual preferences as well as overall item appeal.
    """

    user_vectors: Vectors
    item_vectors: Vectors
    level: float
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        user_vectors: Vectors,
        item_vectors: Vectors,
        penalty: float = 3.0,
    ) -> FeatureRatingModel:
        """Fit a ridge regression on the latest rating of every pair that has both vectors."""
        user_dims = user_vectors.dims
        item_dims = item_vectors.dims
        latest_ratings, user_vectors, item_vectors = checkpoint_inputs(
            ratings, user_vectors, item_vectors
        )
        training_df = _with_vectors(latest_ratings, user_vectors, item_vectors).drop(
            *PAIR_KEYS
        )
        global_mean = training_df.agg(avg("rating")).first()[0] or 0.0

        def to_features_and_targets(
            batch: pa.RecordBatch,
        ) -> tuple[np.ndarray, np.ndarray]:
            users = _to_design_matrix(batch["user_vector"], user_dims)
            items = _to_design_matrix(batch["item_vector"], item_dims)
            interactions = users[:, :, None] * items[:, None, :]
            return (
                interactions.reshape(len(batch), -1),
                batch["rating"].to_numpy()[:, None] - global_mean,
            )

        weights = fit_ridge(
            training_df,
            to_features_and_targets,
            (user_dims + 1) * (item_dims + 1),
            1,
            penalty,
        )
        return cls(
            user_vectors,
            item_vectors,
            global_mean,
            weights.reshape(user_dims + 1, item_dims + 1),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a `prediction` to the pairs that have both vectors, and drop the others."""
        global_mean = self.level
        weights = self.weights
        user_dims = self.user_vectors.dims
        item_dims = self.item_vectors.dims

        @arrow_udf("double")
        def predict_ratings(user_vectors: pa.Array, item_vectors: pa.Array) -> pa.Array:
            users = _to_design_matrix(user_vectors, user_dims)
            items = _to_design_matrix(item_vectors, item_dims)
            # Unlike matmul, einsum sums every row in the same order, so equal inputs give bit-identical results.
            return pa.array(
                global_mean + np.einsum("nu,ui,ni->n", users, weights, items)
            )

        with_vectors = _with_vectors(pairs, self.user_vectors, self.item_vectors)
        return with_vectors.select(
            *pairs.columns,
            predict_ratings("user_vector", "item_vector").alias("prediction"),
        )


def learn_blend_weights(
    history: DataFrame,
    new_ratings: DataFrame,
    user_vectors: Vectors,
    item_vectors: Vectors,
    model: FactorModel,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge `weight` per `term` (the three methods and an intercept) on the holdout pairs in `new_ratings`."""
    predictions = predict_holdout(
        history, new_ratings, user_vectors, item_vectors, model
    )
    terms = [*METHODS, "intercept"]
    training_df = checkpoint(
        predictions.select(*METHODS, lit(1.0).alias("intercept"), "rating")
    ).dropna()

    def to_features_and_targets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.column_stack([batch[term].to_numpy() for term in terms]),
            batch["rating"].to_numpy()[:, None],
        )

    weights = fit_ridge(training_df, to_features_and_targets, len(terms), 1, penalty)
    return history.sparkSession.createDataFrame(
        pa.table({"term": terms, "weight": weights[:, 0]})
    )


def _with_vectors(
    pairs: DataFrame, user_vectors: Vectors, item_vectors: Vectors
) -> DataFrame:
    return item_vectors.attach(
        user_vectors.attach(pairs, "user_vector", "inner"), "item_vector", "inner"
    )


def _to_design_matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    return append_bias_column(to_matrix(vectors, dims))
