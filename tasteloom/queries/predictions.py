"""Queries that score requests with collaborative filtering (CF) and the item-mean fallback. Null ids never match."""

from pyspark.sql import DataFrame, SparkSession

from tasteloom.operators import mixed_lengths, nearest, neighborhood
from tasteloom.operators.ratings import PAIR_KEYS
from tasteloom.plans.scoring import score_by_day
from tasteloom.queries.sql_terms import (
    COMMON_CTES,
    predictions_with_fallback,
    neighbor_means,
    place,
    similarity,
    valid_vector_predicate,
    utc_date,
)
from tasteloom.session import scratch_folder
from tasteloom.sources.dataset import Dataset
from tasteloom.sources.versioned import read_table

PREDICT_USER_CF_SQL = f"""WITH {COMMON_CTES}
SELECT * EXCLUDE (requested_at) FROM {predictions_with_fallback("rating_requests", neighbor_means("rating_requests", "user"))}
"""


def predict_user_cf(spark: SparkSession, folder: str) -> DataFrame:
    """Score each request from other users' ratings of the item, weighted by user similarity."""
    dataset = Dataset(spark, folder)
    return neighborhood.predict_from_neighbors(
        dataset.requests, dataset.ratings, dataset.user_vectors
    )


PREDICT_ITEM_CF_SQL = f"""WITH {COMMON_CTES}
SELECT * EXCLUDE (requested_at) FROM {predictions_with_fallback("rating_requests", neighbor_means("rating_requests", "item"))}
"""


def predict_item_cf(spark: SparkSession, folder: str) -> DataFrame:
    """Score each request from the user's ratings of other items, weighted by item similarity."""
    dataset = Dataset(spark, folder)
    return neighborhood.predict_from_neighbors(
        dataset.requests, dataset.ratings, dataset.item_vectors
    )


def _any_length_predictions_sql(side: str) -> str:
    return predictions_with_fallback(
        "rating_requests",
        neighbor_means("rating_requests", side, vectors=f"any_{side}_vectors"),
    )


_ANY_LENGTH_VECTOR_CTES = ", ".join(
    f"""any_{side}_vectors AS MATERIALIZED (
        SELECT {side}_id, features, CAST(len(features) AS INT) AS {side}_length
        FROM last_{side}_features WHERE {valid_vector_predicate("features", "len(features)")})"""
    for side in ("user", "item")
)

PREDICT_ANY_VECTOR_LENGTH_SQL = f"""WITH {COMMON_CTES}, {_ANY_LENGTH_VECTOR_CTES}
SELECT request_id, user_length, item_length, u.prediction AS user_cf, i.prediction AS item_cf
FROM {_any_length_predictions_sql("user")} u
LEFT JOIN any_user_vectors USING (user_id) LEFT JOIN any_item_vectors USING (item_id)
JOIN {_any_length_predictions_sql("item")} i USING (request_id)
"""


def predict_any_vector_length(spark: SparkSession, folder: str) -> DataFrame:
    """Score each request with user- and item-based CF on mixed-length vectors, comparing only equal-length ones."""
    dataset = Dataset(spark, folder)
    features = dataset.table("user_features"), dataset.table("item_features")
    return mixed_lengths.predict_with_any_lengths(
        dataset.requests, dataset.ratings, *features
    ).drop(*PAIR_KEYS)


PREDICT_ITEM_MEAN_SQL = f"""WITH {COMMON_CTES}
SELECT request_id, user_id, item_id, coalesce(mean_rating, 0) AS prediction,
       if(mean_rating IS NULL, 'default', 'item_mean') AS source
FROM rating_requests LEFT JOIN means USING (item_id)
"""


def predict_item_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Score each request with its item's mean rating, defaulting to 0 for unrated items."""
    dataset = Dataset(spark, folder)
    return neighborhood.predict_item_mean(dataset.requests, dataset.ratings)


PREDICT_USER_CF_CENTERED_SQL = f"""WITH {COMMON_CTES},
levels AS (SELECT user_id, avg(rating) AS level FROM latest GROUP BY user_id),
centered AS (SELECT user_id, item_id, rating - level AS rating FROM latest JOIN levels USING (user_id)),
estimates AS (
    SELECT user_id, item_id, estimate + coalesce(level, (SELECT avg(rating) FROM latest)) AS estimate
    FROM {neighbor_means("rating_requests", "user", "centered")} LEFT JOIN levels USING (user_id))
SELECT request_id, prediction, source FROM {predictions_with_fallback("rating_requests", "estimates")}
"""


def predict_user_cf_centered(spark: SparkSession, folder: str) -> DataFrame:
    """Score each request with user-based CF, mean-centering ratings to correct for user bias."""
    dataset = Dataset(spark, folder)
    return neighborhood.predict_from_centered_users(
        dataset.requests, dataset.ratings, dataset.user_vectors
    ).drop(*PAIR_KEYS)


PREDICT_USER_CF_NEAREST_SQL = f"""WITH {COMMON_CTES},
kept AS (
    SELECT p.user_id, p.item_id, r.rating, {similarity("own", "theirs")} AS weight
    FROM (SELECT DISTINCT user_id, item_id FROM rating_requests ANTI JOIN latest USING (user_id, item_id)) p
    JOIN latest r ON r.item_id = p.item_id
    JOIN user_vectors own ON own.user_id = p.user_id
    JOIN user_vectors theirs ON theirs.user_id = r.user_id
    QUALIFY {place("p.user_id, p.item_id", "weight", "r.user_id")} <= 20),
estimates AS (
    SELECT user_id, item_id, sum(weight * rating) / sum(weight) AS estimate, CAST(count(*) AS INT) AS n_neighbors
    FROM kept GROUP BY ALL HAVING avg(weight) > 1e-12)
SELECT request_id, prediction, source, coalesce(n_neighbors, 0) AS n_neighbors
FROM {predictions_with_fallback("rating_requests", "estimates")} LEFT JOIN estimates USING (user_id, item_id)
"""


def predict_user_cf_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Score each request using only the user's 20 nearest neighbors among the item's raters."""
    dataset = Dataset(spark, folder)
    return nearest.predict_from_nearest_users(
        dataset.requests, dataset.ratings, dataset.user_vectors
    ).drop(*PAIR_KEYS)


EXPLAIN_ITEM_CF_SQL = f"""WITH {COMMON_CTES},
terms AS (
    SELECT request_id, r.item_id AS neighbor_id, r.rating, {similarity("own", "theirs")} AS similarity
    FROM (FROM rating_requests ANTI JOIN latest USING (user_id, item_id)) q
    JOIN latest r ON r.user_id = q.user_id
    JOIN item_vectors own ON own.item_id = q.item_id
    JOIN item_vectors theirs ON theirs.item_id = r.item_id),
shares AS (
    SELECT *, similarity * rating / sum(similarity) OVER (PARTITION BY request_id) AS contribution
    FROM terms QUALIFY avg(similarity) OVER (PARTITION BY request_id) > 1e-12)
SELECT request_id, {place("request_id", "contribution", "neighbor_id")} AS place, * EXCLUDE (request_id)
FROM shares QUALIFY place <= 3
"""


def explain_item_cf(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three ratings that contribute most to each item-based CF prediction."""
    dataset = Dataset(spark, folder)
    return nearest.explain_item_predictions(
        dataset.requests, dataset.ratings, dataset.item_vectors
    ).drop(*PAIR_KEYS)


RESUME_DAILY_SCORING_SQL = f"""WITH {COMMON_CTES}
SELECT request_id, {utc_date("requested_at")} AS request_day, user_id, item_id, prediction, source
FROM {predictions_with_fallback("rating_requests", neighbor_means("rating_requests", "item"))}
"""


def resume_daily_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill item-based CF predictions into daily partitions in two runs: 10 days, then the remainder."""
    dataset = Dataset(spark, folder)
    output_path = scratch_folder(spark, "daily-predictions")
    predictor = neighborhood.NeighborPredictor.prepared(
        dataset.ratings, dataset.item_vectors
    )
    score_by_day(dataset.timed_requests, predictor, output_path, max_days=10)
    score_by_day(dataset.timed_requests, predictor, output_path)
    predictor.unpersist()
    return read_table(spark, output_path)
