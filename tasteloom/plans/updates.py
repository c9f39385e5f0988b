"""Jobs that incrementally update a stored table from a new batch, writing only changed rows.

Each table has one function for the initial load and one for merging later batches. Merges are atomic and
idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull, lit, struct, when, zeroifnull

from tasteloom.functions.vectors import similarity, l2_normalize, vector_status
from tasteloom.operators.features import ITEM_DIMS, get_usable_features
from tasteloom.operators.neighborhood import predict_from_neighbors
from tasteloom.operators.ratings import (
    PAIR_KEYS,
    compute_item_means,
    aggregate_latest_ratings,
)
from tasteloom.operators.similarity import without_noise
from tasteloom.plans.loading import read_good_lines
from tasteloom.primitives.bitmaps import split_by_bloom_filter
from tasteloom.primitives.joins import lookup_join
from tasteloom.primitives.ordering import top_per_group
from tasteloom.primitives.vectors import Vectors
from tasteloom.session import checkpoint, run_concurrently
from tasteloom.sources.text_formats import ITEM_FEATURES
from tasteloom.sources.versioned import VersionedTable, publish


def latest_ratings_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of the latest `rating` and `seq` per user-item pair. Only a higher `seq` overwrites a row."""
    return VersionedTable(spark, folder, keys=PAIR_KEYS, newest_by="seq")


def store_latest_ratings(history: DataFrame, folder: str) -> DataFrame:
    """Write the latest rating for each user-item pair."""
    latest = aggregate_latest_ratings(history).select(*PAIR_KEYS, "rating", "seq")
    return latest_ratings_table(history.sparkSession, folder).replace(latest)


def merge_latest_ratings(batch: DataFrame, folder: str) -> DataFrame:
    """Upsert the latest rating per user-item pair in `batch` and return the table with an `action` column.

    The action is `inserted`, `updated`, `stale` (the incoming row is not newer and was skipped) or `untouched`.
    """
    table = latest_ratings_table(batch.sparkSession, folder)
    existing = table.read().select(*PAIR_KEYS, col("seq").alias("old_seq"))
    action = expr(
        "CASE WHEN old_seq IS NULL THEN 'inserted' WHEN seq > old_seq THEN 'updated' ELSE 'stale' END"
    )
    joined = aggregate_latest_ratings(batch).join(existing, PAIR_KEYS, "left")
    updates = checkpoint(
        joined.select(*PAIR_KEYS, "rating", "seq", action.alias("action"))
    )
    table.merge(updates.filter(col("action") != "stale").drop("action"))
    return (
        table.read()
        .join(updates.select(*PAIR_KEYS, "action"), PAIR_KEYS, "left")
        .fillna({"action": "untouched"})
    )


def store_item_means(history: DataFrame, folder: str) -> DataFrame:
    """Write each item's mean rating with its count and sum, so that updates do not need to reread the history."""
    return _item_table(history.sparkSession, folder).replace(
        compute_item_means(history)
    )


def refresh_item_means(batch: DataFrame, batch_id: str, folder: str) -> DataFrame:
    """Update the stored means with a batch of ratings. Each `batch_id` is applied only once, even if resubmitted.

    Returns every item's `previous_mean`, `n_added`, `n_ratings` and `mean_rating` as of that batch.
    """
    table = _item_table(batch.sparkSession, folder)
    label = f"delivery {batch_id}"
    batch_stats = compute_item_means(batch)
    totals = (
        table.read()
        .join(batch_stats, "item_id", "left_semi")
        .unionByName(batch_stats)
        .groupBy("item_id")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )
    table.merge(
        totals.withColumn("mean_rating", col("rating_sum") / col("n_ratings")), label
    )

    version = table.version_of(label)
    previous = table.read(version - 1).selectExpr(
        "item_id", "mean_rating AS previous_mean", "n_ratings AS n_before"
    )
    joined = table.read(version).join(previous, "item_id", "left")
    n_added = (col("n_ratings") - zeroifnull("n_before")).alias("n_added")
    return joined.select(
        "item_id", "previous_mean", n_added, "n_ratings", "mean_rating"
    )


def store_item_features(
    features: DataFrame, folder: str, dims: int = ITEM_DIMS
) -> DataFrame:
    """Write each item's latest unscaled `features` to the feature store, skipping items where they are unusable."""
    return _item_table(features.sparkSession, folder).replace(
        get_usable_features(features, "item_id", dims)
    )


def merge_item_features(
    spark: SparkSession,
    path: str,
    folder: str,
    report_folder: str,
    dims: int = ITEM_DIMS,
) -> DataFrame:
    """Upsert each item's last well-formed record from the text files at `path` into the feature store.

    Malformed lines and unusable vectors go to the `quarantine` tables in `report_folder`. Returns the store with
    each row's `action` (`inserted`, `updated`, `refused` or `untouched`) and, for updated rows, the `similarity`
    between the old and new vectors.
    """
    table = _item_table(spark, folder)
    records = read_good_lines(spark, ITEM_FEATURES, path, report_folder)
    latest_records = top_per_group(
        records, ["item_id"], [desc("file_name"), desc("line_no")], 1
    )
    existing = table.read().withColumnRenamed("features", "old_features")
    with_status = latest_records.withColumn("status", vector_status("features", dims))
    updates = checkpoint(with_status.join(existing, "item_id", "left"))

    is_usable = col("status") == "usable"
    rejected = updates.filter(~is_usable).select(
        "file_name", "line_no", "item_id", "status", "features"
    )
    run_concurrently(
        spark,
        partial(
            publish, rejected, f"{report_folder}/quarantine/unusable_item_features"
        ),
        partial(table.merge, updates.filter(is_usable).select("item_id", "features")),
    )

    action = (
        when(~is_usable, "refused")
        .when(isnull("old_features"), "inserted")
        .otherwise("updated")
    )
    unit_vectors = {
        "old_unit": l2_normalize("old_features"),
        "new_unit": when(is_usable, l2_normalize("features")),
    }
    outcomes = updates.withColumns(unit_vectors).select(
        "item_id",
        action.alias("action"),
        similarity("old_unit", "new_unit", dims).alias("similarity"),
    )
    return (
        table.read()
        .join(without_noise(outcomes), "item_id", "left")
        .fillna({"action": "untouched"})
    )


def store_predictions(
    requests: DataFrame, ratings: DataFrame, user_vectors: Vectors, folder: str
) -> DataFrame:
    """Write the user-based neighborhood `prediction` and its `source` for each distinct requested pair."""
    pairs = requests.select(PAIR_KEYS).dropna().distinct()
    return _pair_table(requests.sparkSession, folder).replace(
        predict_from_neighbors(pairs, ratings, user_vectors)
    )


def rescore_predictions(
    history: DataFrame,
    batch: DataFrame,
    user_vectors: Vectors,
    folder: str,
    tolerance: float = 0.01,
) -> DataFrame:
    """Update stored predictions whose source changes or whose value changes by more than `tolerance`.

    A user-based prediction depends only on the ratings of its item, so only items in `batch` are rescored.
    Ties on `seq` are resolved in favor of `history`. Returns the changed pairs with their old and new
    predictions and sources.
    """
    table = _pair_table(history.sparkSession, folder)
    affected_items = checkpoint(compute_item_means(batch).select("item_id"))
    existing = table.read().toDF(*PAIR_KEYS, "old_prediction", "old_source")
    affected_predictions = checkpoint(
        lookup_join(existing, affected_items, "item_id", "left_semi")
    )
    filtered_history, _ = split_by_bloom_filter(history, affected_items, ["item_id"])

    def add_tiebreaker(ratings: DataFrame, precedence: int) -> DataFrame:
        return ratings.select(
            *PAIR_KEYS,
            "rating",
            struct("seq", lit(precedence).alias("precedence")).alias("seq"),
        )

    ratings = add_tiebreaker(filtered_history, 1).union(add_tiebreaker(batch, 0))
    rescored = checkpoint(
        predict_from_neighbors(affected_predictions, ratings, user_vectors)
    )
    exceeds_tolerance = (
        F.round(F.abs(col("prediction") - col("old_prediction")), 9) > tolerance
    )
    changed = rescored.filter(exceeds_tolerance | (col("source") != col("old_source")))
    table.merge(changed.select(*PAIR_KEYS, "prediction", "source"))
    return changed.withColumnsRenamed(
        {"prediction": "new_prediction", "source": "new_source"}
    )


def _item_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, folder, keys=["item_id"])


def _pair_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, folder, keys=PAIR_KEYS)
