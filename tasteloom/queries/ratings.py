"""Queries over the rating log. All of them exclude ratings with a null id or a null or non-finite value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, size

from tasteloom.operators import bundles, rating_graph, ratings
from tasteloom.queries.sql_terms import COMMON_CTES, place
from tasteloom.session import scratch_folder
from tasteloom.sources import text_formats
from tasteloom.sources.dataset import Dataset

LATEST_RATINGS_SQL = f"""WITH {COMMON_CTES}
SELECT user_id, item_id, arg_max(rating, seq) AS rating, max(seq) AS seq, count(*) AS n_rows FROM usable GROUP BY ALL
"""


def latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest rating and the number of log rows for each user-item pair."""
    return ratings.aggregate_latest_ratings(Dataset(spark, folder).ratings).drop(
        "rating_sum"
    )


RATING_PAIRS_SQL = f"WITH {COMMON_CTES} SELECT user_id, item_id FROM usable"


def rating_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return one user-item request per log row, for scoring a model on its training data."""
    return ratings.rating_pairs(Dataset(spark, folder).ratings)


USER_RATING_MAP_SQL = f"""WITH {COMMON_CTES}
SELECT user_id, map_from_entries(list((item_id, rating))) AS ratings, count(*) AS n_items FROM latest GROUP BY user_id
"""


def user_rating_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return a map from item id to latest rating for each user."""
    rating_maps = ratings.build_rating_maps(Dataset(spark, folder).ratings, "user_id")
    return rating_maps.withColumn("n_items", size("ratings").cast("bigint"))


ITEM_RATING_MAP_SQL = f"""WITH {COMMON_CTES}
SELECT item_id, map_from_entries(list((user_id, rating))) AS ratings, count(*) AS n_users FROM latest GROUP BY item_id
"""


def item_rating_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return a map from user id to latest rating for each item."""
    rating_maps = ratings.build_rating_maps(Dataset(spark, folder).ratings, "item_id")
    return rating_maps.withColumn("n_users", size("ratings").cast("bigint"))


def item_rating_map_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's rating map in pages of bounded size, for items with too many ratings to fit in one row."""
    return ratings.build_rating_map_pages(Dataset(spark, folder).ratings, "item_id")


ITEM_MEAN_RATING_SQL = f"WITH {COMMON_CTES} FROM means"


def item_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's mean rating over all its log rows, the fallback for both neighbourhood predictors."""
    return ratings.compute_item_means(Dataset(spark, folder).ratings).drop("rating_sum")


LOOKUP_OBSERVED_SQL = f"""WITH {COMMON_CTES}
SELECT request_id, user_id, item_id, rating AS observed_rating
FROM rating_requests LEFT JOIN latest USING (user_id, item_id)
"""


def lookup_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request with the latest observed rating for its user-item pair, if any."""
    dataset = Dataset(spark, folder)
    return ratings.lookup_observed(
        dataset.requests, ratings.deduplicate_ratings(dataset.ratings)
    )


TOP_RATED_ITEMS_SQL = f"""WITH {COMMON_CTES}
SELECT {place("true", "score", "item_id")} AS place, *
FROM (SELECT *, (n_ratings * mean_rating + 10 * (SELECT avg(rating) FROM usable)) / (n_ratings + 10) AS score
    FROM means)
QUALIFY place <= 100
"""


def top_rated_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 items for cold-start users, ranked by mean rating shrunk towards the global mean."""
    return ratings.top_rated_items(Dataset(spark, folder).ratings)


def rating_core(spark: SparkSession, folder: str) -> DataFrame:
    """Return the k-core of the rating graph, in which every user and every item has at least five ratings."""
    return rating_graph.rating_core(Dataset(spark, folder).ratings)


WRITE_RATINGS_SQL = f"""WITH {COMMON_CTES}
SELECT if(user_id < 0, '-', '') || printf('%06d', abs(user_id)) || ',' ||
       if(item_id < 0, '-', '') || printf('%08d', abs(item_id)) || ',' ||
       rtrim(rtrim(CAST(CAST(rating AS DECIMAL(38, 6)) AS VARCHAR), '0'), '.') AS line,
       count(*) AS n_copies
FROM usable GROUP BY ALL
"""


def write_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Export the log in the loader's text format and count the occurrences of each written line."""
    lines = text_formats.write_ratings(
        Dataset(spark, folder).ratings, scratch_folder(spark, "exported-ratings")
    )
    return lines.groupBy("line").agg(count("*").alias("n_copies"))


def liked_together_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine association rules with single-item consequents from itemsets liked by at least 20 users."""
    return bundles.mine_association_rules(Dataset(spark, folder).ratings)
