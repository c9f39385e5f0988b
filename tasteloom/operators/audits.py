"""Data quality reports on invalid and missing inputs and their effect on prediction coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from tasteloom.functions.vectors import vector_status
from tasteloom.operators.features import get_latest_features
from tasteloom.operators.ratings import (
    OTHER_KEY,
    PAIR_KEYS,
    deduplicate_ratings,
    is_valid_rating,
    lookup_observed,
    rating_pairs,
    filter_valid_ratings,
)
from tasteloom.primitives.joins import lookup_join, cross_join_summaries
from tasteloom.primitives.vectors import Vectors

MIN_RATING = 1.0
MAX_RATING = 5.0

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def audit_rating_log(ratings: DataFrame) -> DataFrame:
    """Return one row with duplicate and invalid row counts, and conflict, density and skew metrics for valid rows."""
    log_stats = ratings.agg(
        count("*").alias("n_rows"),
        (count("*") - count_distinct("seq")).alias("n_copies"),
        count_if(~is_valid_rating()).alias("n_invalid"),
    )
    pair_stats = (
        filter_valid_ratings(ratings)
        .groupBy(PAIR_KEYS)
        .agg(
            count("*").alias("n_usable"),
            count_if(~col("rating").between(MIN_RATING, MAX_RATING)).alias(
                "n_off_scale"
            ),
            lit(1).alias("n_pairs"),
            (F.min("rating") != F.max("rating")).cast("int").alias("n_conflicting"),
        )
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in pair_stats.columns if name not in PAIR_KEYS
    ]
    item_stats = pair_stats.groupBy("item_id").agg(*sum_exprs)
    item_summary = item_stats.agg(
        *sum_exprs, count("*").alias("n_items"), F.max("n_usable").alias("n_top")
    )
    user_summary = rating_pairs(ratings).agg(count_distinct("user_id").alias("n_users"))
    counts = cross_join_summaries(log_stats, item_summary, user_summary).fillna(0)
    return counts.selectExpr(
        "n_rows",
        "n_copies",
        "n_invalid",
        "n_off_scale",
        "n_users",
        "n_items",
        "n_pairs",
        "n_conflicting",
        "try_divide(n_pairs, double(n_users) * n_items) AS density",
        "try_divide(n_top, n_usable) AS top_item_share",
    )


def audit_features(
    ratings: DataFrame, features: DataFrame, key: str, dims: int
) -> DataFrame:
    """Count ids, feature rows and ratings, grouped by the `status` of each id's latest vector."""
    statuses = get_latest_features(features, key).withColumn(
        "status", vector_status("features", dims)
    )
    rating_counts = (
        filter_valid_ratings(ratings).groupBy(key).agg(count("*").alias("n_ratings"))
    )
    return (
        statuses.join(rating_counts, key, "full")
        .fillna({"status": "no_row", "n_feature_rows": 0, "n_ratings": 0})
        .groupBy(lit(key.removesuffix("_id")).alias("side"), "status")
        .agg(
            count("*").alias("n_ids"),
            F.sum("n_feature_rows").alias("n_feature_rows"),
            count_if(col("n_ratings") > 0).alias("n_rated_ids"),
            F.sum("n_ratings").alias("n_ratings"),
        )
    )


def audit_prediction_coverage(
    requests: DataFrame,
    ratings: DataFrame,
    user_vectors: Vectors,
    item_vectors: Vectors,
) -> DataFrame:
    """Return `n_requests` and `share` per `method` and `status`: covered by neighbors, or the first reason why not."""
    request_statuses = lookup_observed(
        requests.select(PAIR_KEYS), deduplicate_ratings(ratings)
    )
    for method, vectors in (("user_cf", user_vectors), ("item_cf", item_vectors)):
        ids_with_vector = vectors.frame.select(
            vectors.key, lit(True).alias("has_vector")
        )
        neighbor_counts = (
            lookup_join(rating_pairs(ratings), ids_with_vector, vectors.key)
            .groupBy(OTHER_KEY[vectors.key])
            .agg(count("has_vector").alias("n_neighbors"))
        )
        status = (
            when(isnull("user_id") | isnull("item_id"), "null_id")
            .when(isnotnull("observed_rating"), "observed")
            .when(isnull("has_vector"), "no_vector")
            .when(isnull("n_neighbors"), "no_ratings")
            .when(col("n_neighbors") == 0, "no_neighbors")
            .otherwise("covered")
        )
        joined = lookup_join(
            lookup_join(request_statuses, ids_with_vector, vectors.key),
            neighbor_counts,
            OTHER_KEY[vectors.key],
        )
        request_statuses = joined.select(
            *request_statuses.columns, status.alias(method)
        )
    return (
        request_statuses.unpivot([], ["user_cf", "item_cf"], "method", "status")
        .groupBy("method", "status")
        .agg(count("*").alias("n_requests"))
        .withColumn(
            "share",
            col("n_requests") / F.sum("n_requests").over(Window.partitionBy("method")),
        )
    )


def approximate_rater_counts(ratings: DataFrame) -> DataFrame:
    """Return exact `n_ratings` and HyperLogLog-estimated `n_raters` per item, plus totals under a null `item_id`."""
    approx_raters = hll_sketch_estimate(hll_sketch_agg("user_id", _HLL_PRECISION_BITS))
    count_exprs = count("*").alias("n_ratings"), least(approx_raters, count("*")).alias(
        "n_raters"
    )
    pairs = rating_pairs(ratings)
    return (
        pairs.groupBy("item_id")
        .agg(*count_exprs)
        .unionByName(pairs.agg(*count_exprs), allowMissingColumns=True)
    )
