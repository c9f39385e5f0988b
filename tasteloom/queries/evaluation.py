"""Queries that evaluate predictions against observed ratings."""

from pyspark.sql import DataFrame, SparkSession

from tasteloom.operators import evaluation
from tasteloom.operators.ratings import rating_pairs
from tasteloom.queries.sql_terms import (
    COMMON_CTES,
    all_estimates,
    neighbor_means,
    place,
    model_scores,
)
from tasteloom.sources.dataset import Dataset

JOIN_PREDICTIONS_SQL = f"""WITH {COMMON_CTES}
SELECT r.seq, user_id, item_id, r.rating, p.score AS prediction
FROM usable r JOIN {model_scores("usable")} p USING (user_id, item_id) WHERE p.score IS NOT NULL
"""


def join_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Score every rating row with the stored model, and join actual and predicted ratings on the user-item pair."""
    dataset = Dataset(spark, folder)
    predictions = dataset.model.score(rating_pairs(dataset.ratings), drop_unknown=True)
    return evaluation.join_predictions(dataset.ratings.drop("rated_at"), predictions)


MEAN_SQUARED_ERROR_SQL = f"""WITH {COMMON_CTES},
predicted AS {model_scores("usable")},
joined AS (SELECT r.rating, p.score FROM usable r JOIN predicted p USING (user_id, item_id))
SELECT count(score) AS n_scored, count(*) - count(score) AS n_unscored, avg((rating - score) ** 2) AS row_mse,
       (SELECT count(score) FROM joined) AS n_joined, (SELECT avg((rating - score) ** 2) FROM joined) AS joined_mse
FROM predicted
"""


def mean_squared_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stored model's mean squared error on the rating log, over rating rows and over joined rows."""
    dataset = Dataset(spark, folder)
    return evaluation.mean_squared_error(
        evaluation.compute_pair_errors(dataset.ratings, dataset.model)
    )


HOLDOUT_ERROR_BY_METHOD_SQL = f"""WITH {COMMON_CTES},
methods AS (SELECT unnest(['user_cf', 'item_cf', 'item_mean', 'stored_model']) AS method),
errors AS (
    SELECT method, rating - CASE method
        WHEN 'user_cf' THEN coalesce(user_cf, mean_rating, 0) WHEN 'item_cf' THEN coalesce(item_cf, mean_rating, 0)
        WHEN 'item_mean' THEN coalesce(mean_rating, 0) ELSE score END AS error
    FROM {all_estimates("holdout")} LEFT JOIN means USING (item_id), methods)
SELECT method, count(error) AS n_pairs, avg(error ** 2) AS mse, avg(abs(error)) AS mae
FROM methods LEFT JOIN errors USING (method) GROUP BY method
"""


def holdout_error_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Compare both neighborhood predictors, the item-mean fallback and the stored model on a temporal holdout."""
    dataset = Dataset(spark, folder)
    return evaluation.evaluate_holdout(
        dataset.ratings,
        dataset.new_ratings,
        dataset.user_vectors,
        dataset.item_vectors,
        dataset.model,
    )


LEAVE_ONE_OUT_ERROR_SQL = f"""WITH {COMMON_CTES},
other_means AS (
    SELECT DISTINCT user_id, item_id, avg(rating) OVER (
        PARTITION BY item_id ORDER BY user_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    ) AS other_mean FROM usable),
hidden AS (
    SELECT 'user_cf' AS method, * FROM latest LEFT JOIN {neighbor_means("latest", "user")} USING (user_id, item_id)
    UNION ALL SELECT 'item_cf', * FROM latest LEFT JOIN {neighbor_means("latest", "item")} USING (user_id, item_id))
SELECT method,
       CASE WHEN estimate IS NOT NULL THEN 'neighbors'
            WHEN other_mean IS NOT NULL THEN 'item_mean' ELSE 'default' END AS source,
       count(*) AS n_pairs, avg((rating - coalesce(estimate, other_mean, 0)) ** 2) AS mse
FROM hidden JOIN other_means USING (user_id, item_id) GROUP BY ALL
"""


def leave_one_out_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute both neighborhood predictors' error on observed ratings, holding out one user-item pair at a time."""
    dataset = Dataset(spark, folder)
    return evaluation.evaluate_leave_one_out(
        dataset.ratings, dataset.user_vectors, dataset.item_vectors
    )


HOLDOUT_RANKING_QUALITY_SQL = f"""WITH {COMMON_CTES},
liked AS (FROM holdout SEMI JOIN user_factors USING (user_id) WHERE rating >= 4),
lists AS (
    SELECT user_id, item_id, {place("user_id", "score", "item_id")} AS place
    FROM (SELECT user_id, item_id, list_dot_product(u.factors, i.factors) AS score
          FROM (FROM user_factors SEMI JOIN liked USING (user_id)) u, item_factors i)
    ANTI JOIN latest USING (user_id, item_id) QUALIFY place <= 10),
users AS (
    SELECT count(*) AS n_liked, count(place) AS n_hits, coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM liked LEFT JOIN lists USING (user_id, item_id) GROUP BY user_id)
SELECT count(*) AS n_users, avg(n_hits / 10) AS precision_at_10, avg(n_hits / n_liked) AS recall_at_10,
       avg(gain / list_sum(list_transform(generate_series(1, least(n_liked, 10)), lambda p: 1 / log2(p + 1))))
           AS ndcg_at_10
FROM users
"""


def holdout_ranking_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and NDCG for the stored model's top 10 recommendations on the holdout set."""
    dataset = Dataset(spark, folder)
    return evaluation.evaluate_ranking(
        dataset.ratings, dataset.new_ratings, dataset.model
    )


BACKTEST_ITEM_MEAN_SQL = f"""WITH {COMMON_CTES}
SELECT request_id, count(rating) AS n_prior, coalesce(avg(rating), 0) AS prediction
FROM rating_requests q LEFT JOIN usable r ON r.item_id = q.item_id AND rated_at < requested_at GROUP BY request_id
"""


def backtest_item_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the point-in-time item-mean prediction for each request, using only earlier ratings."""
    dataset = Dataset(spark, folder)
    return evaluation.backtest_item_mean(dataset.timed_requests, dataset.ratings)
