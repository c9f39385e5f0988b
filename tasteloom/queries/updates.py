"""Queries that build a table from the rating history, then update it incrementally with the new batch."""

from pyspark.sql import DataFrame, SparkSession

from tasteloom.plans import updates
from tasteloom.queries.sql_terms import (
    COMMON_CTES,
    predictions_with_fallback,
    neighbor_means,
)
from tasteloom.session import scratch_folder
from tasteloom.sources.dataset import Dataset

UPSERT_LATEST_RATINGS_SQL = f"""WITH {COMMON_CTES}
SELECT user_id, item_id, if(held.seq IS NULL OR offer.seq > held.seq, offer.rating, held.rating) AS rating,
       greatest(held.seq, offer.seq) AS seq,
       CASE WHEN held.seq IS NULL THEN 'inserted' WHEN offer.seq IS NULL THEN 'untouched'
            WHEN offer.seq > held.seq THEN 'updated' ELSE 'stale' END AS action
FROM latest held FULL JOIN new_latest offer USING (user_id, item_id)
"""


def upsert_latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest ratings after upserting the new batch. Late-arriving rows never overwrite newer ones."""
    dataset = Dataset(spark, folder)
    table_path = scratch_folder(spark, "latest-ratings")
    updates.store_latest_ratings(dataset.ratings, table_path)
    return updates.merge_latest_ratings(dataset.new_ratings, table_path)


REFRESH_ITEM_MEANS_SQL = f"""WITH {COMMON_CTES}
SELECT item_id, avg(rating) FILTER (NOT added) AS previous_mean, count(*) FILTER (added) AS n_added,
       count(*) AS n_ratings, avg(rating) AS mean_rating
FROM (SELECT *, false AS added FROM usable UNION ALL SELECT *, true FROM new_usable) GROUP BY item_id
"""


def refresh_item_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return the item means after adding the new batch to the stored sums, without rescanning the history."""
    dataset = Dataset(spark, folder)
    table_path = scratch_folder(spark, "item-means")
    updates.store_item_means(dataset.ratings, table_path)
    return updates.refresh_item_means(dataset.new_ratings, "new_ratings", table_path)


RESCORE_CHANGED_REQUESTS_SQL = f"""WITH {COMMON_CTES},
asked AS (SELECT DISTINCT user_id, item_id FROM rating_requests WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
merged AS (SELECT *, 1 AS precedence FROM usable UNION ALL SELECT *, 0 FROM new_usable),
merged_latest AS (SELECT user_id, item_id, first(rating ORDER BY seq DESC, precedence DESC) AS rating
    FROM merged GROUP BY ALL),
merged_means AS (SELECT item_id, avg(rating) AS mean_rating FROM merged GROUP BY ALL)
SELECT user_id, item_id, served.prediction AS old_prediction, served.source AS old_source,
       fresh.prediction AS new_prediction, fresh.source AS new_source
FROM {predictions_with_fallback("asked", neighbor_means("asked", "user"))} served
JOIN {predictions_with_fallback("asked", neighbor_means("asked", "user", "merged_latest"), "merged_latest", "merged_means")} fresh
    USING (user_id, item_id)
WHERE served.source <> fresh.source OR round(abs(served.prediction - fresh.prediction), 9) > 0.01
"""


def rescore_changed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user-based CF predictions that the new batch changes. Only these are republished."""
    dataset = Dataset(spark, folder)
    table_path = scratch_folder(spark, "predictions")
    user_vectors = dataset.user_vectors.checkpoint()
    updates.store_predictions(
        dataset.requests, dataset.ratings, user_vectors, table_path
    )
    return updates.rescore_predictions(
        dataset.ratings, dataset.new_ratings, user_vectors, table_path
    )
