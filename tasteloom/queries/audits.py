"""Data quality checks to run on the inputs before relying on downstream results."""

from pyspark.sql import DataFrame, SparkSession

from tasteloom.operators import audits, manipulation
from tasteloom.operators.features import ITEM_DIMS, USER_DIMS
from tasteloom.queries.sql_terms import (
    COMMON_CTES,
    finite_vector_predicate,
    valid_vector_predicate,
)
from tasteloom.sources.dataset import Dataset

RATING_LOG_AUDIT_SQL = f"""WITH {COMMON_CTES}
SELECT (SELECT count(*) FROM ratings) AS n_rows,
       (SELECT count(*) - count(DISTINCT seq) FROM ratings) AS n_copies,
       (SELECT count(*) FROM ratings) - count(*) AS n_invalid,
       count(*) FILTER (rating < 1 OR rating > 5) AS n_off_scale,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items,
       count(DISTINCT (user_id, item_id)) AS n_pairs,
       (SELECT count(*) FROM (SELECT 1 FROM usable GROUP BY user_id, item_id HAVING count(DISTINCT rating) > 1))
           AS n_conflicting,
       n_pairs / nullif(n_users * n_items, 0) AS density,
       (SELECT max(n_ratings) / sum(n_ratings) FROM means) AS top_item_share
FROM usable
"""


def rating_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the rating log in one row: invalid rows, duplicates, conflicting pairs, sparsity and skew."""
    return audits.audit_rating_log(Dataset(spark, folder).ratings)


def _feature_statuses_sql(side: str, dims: int) -> str:
    return f"""
    SELECT '{side}' AS side,
           CASE WHEN n_rows IS NULL THEN 'no_row' WHEN features IS NULL THEN 'null_vector'
                WHEN len(features) <> {dims} THEN 'wrong_length'
                WHEN NOT {finite_vector_predicate("features", dims)} THEN 'not_finite'
                WHEN NOT {valid_vector_predicate("features", dims)} THEN 'all_zero' ELSE 'usable' END AS status,
           count(*) AS n_ids, CAST(coalesce(sum(n_rows), 0) AS BIGINT) AS n_feature_rows,
           count(n_rated) AS n_rated_ids, CAST(coalesce(sum(n_rated), 0) AS BIGINT) AS n_ratings
    FROM last_{side}_features
    JOIN (SELECT {side}_id, count(*) AS n_rows FROM {side}_features GROUP BY ALL) USING ({side}_id)
    FULL JOIN (SELECT {side}_id, count(*) AS n_rated FROM usable GROUP BY ALL) USING ({side}_id)
    GROUP BY side, status"""


FEATURE_COVERAGE_AUDIT_SQL = f"""WITH {COMMON_CTES}
{_feature_statuses_sql("user", USER_DIMS)} UNION ALL {_feature_statuses_sql("item", ITEM_DIMS)}
"""


def feature_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count users, items and their ratings by vector status: valid, or the reason it is missing or invalid."""
    dataset = Dataset(spark, folder)
    user_audit = audits.audit_features(
        dataset.ratings, dataset.table("user_features"), "user_id", dataset.user_dims
    )
    return user_audit.union(
        audits.audit_features(
            dataset.ratings,
            dataset.table("item_features"),
            "item_id",
            dataset.item_dims,
        )
    )


def _request_statuses_sql(side: str, other_side: str) -> str:
    return f"""
    SELECT '{side}_cf' AS method,
           CASE WHEN user_id IS NULL OR item_id IS NULL THEN 'null_id' WHEN rating IS NOT NULL THEN 'observed'
                WHEN {side}_id NOT IN (SELECT {side}_id FROM {side}_vectors) THEN 'no_vector'
                WHEN {other_side}_id NOT IN (SELECT {other_side}_id FROM latest) THEN 'no_ratings'
                WHEN {other_side}_id NOT IN (SELECT {other_side}_id FROM latest JOIN {side}_vectors USING ({side}_id))
                    THEN 'no_neighbors'
                ELSE 'covered' END AS status
    FROM rating_requests LEFT JOIN latest USING (user_id, item_id)"""


PREDICTION_SOURCE_COVERAGE_SQL = f"""WITH {COMMON_CTES}
SELECT method, status, count(*) AS n_requests, count(*) / (SELECT count(*) FROM rating_requests) AS share
FROM ({_request_statuses_sql("user", "item")} UNION ALL {_request_statuses_sql("item", "user")}) GROUP BY method, status
"""


def prediction_source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the requests each neighborhood predictor can personalize, and break down the rest by reason."""
    dataset = Dataset(spark, folder)
    return audits.audit_prediction_coverage(
        dataset.requests, dataset.ratings, dataset.user_vectors, dataset.item_vectors
    )


def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct rater count per item and overall, across historical ratings and the new batch."""
    return audits.approximate_rater_counts(Dataset(spark, folder).all_ratings)


def detect_rating_manipulation(spark: SparkSession, folder: str) -> DataFrame:
    """Flag accounts suspected of inflating or deflating ratings, alone or in a one-day campaign, with evidence."""
    return manipulation.find_suspect_accounts(Dataset(spark, folder).all_ratings)


def trusted_item_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each item's mean rating with and without suspect accounts to measure their impact."""
    ratings = Dataset(spark, folder).all_ratings
    return manipulation.compute_trusted_item_means(
        ratings, manipulation.find_suspect_accounts(ratings)
    )
