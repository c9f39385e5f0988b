"""Deduplication and aggregation of the rating log: latest ratings, item means and rating maps.

A log has `user_id`, `item_id`, `rating` and an orderable `seq` for input order. A user-item pair may be rated
many times. Lookups and neighbor methods use only its latest rating, while means and training use every row.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    max_by,
    pmod,
    row_number,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from tasteloom.functions.scalars import ranking_order, is_finite
from tasteloom.primitives.bitmaps import split_by_bloom_filter
from tasteloom.primitives.joins import fits_broadcast, rebalance_by_key, lookup_join
from tasteloom.primitives.vectors import Vectors
from tasteloom.session import checkpoint, run_concurrently, scratch_table

PAIR_KEYS = ["user_id", "item_id"]
OTHER_KEY = {"user_id": "item_id", "item_id": "user_id"}


def is_valid_rating() -> Column:
    """Return a predicate for rows with both ids and a finite rating, even one outside the usual 1 to 5 scale."""
    return (
        isnotnull("user_id")
        & isnotnull("item_id")
        & isnotnull("rating")
        & is_finite("rating")
    )


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with both ids and a finite rating."""
    return ratings.filter(is_valid_rating())


def rating_pairs(ratings: DataFrame) -> DataFrame:
    """Return the user-item pair of each valid rating, including duplicates."""
    return filter_valid_ratings(ratings).select(PAIR_KEYS)


def aggregate_latest_ratings(ratings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per pair with its latest `rating` and `seq`, plus `n_rows` and `rating_sum` over all its rows.

    `extra_cols` names additional columns to retain, which must be constant within each pair.
    """
    return (
        filter_valid_ratings(ratings)
        .groupBy(*PAIR_KEYS, *extra_cols)
        .agg(
            max_by("rating", "seq").alias("rating"),
            F.max("seq").alias("seq"),
            count("*").alias("n_rows"),
            F.sum("rating").alias("rating_sum"),
        )
    )


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest `rating` for each user-item pair."""
    return aggregate_latest_ratings(ratings).select(*PAIR_KEYS, "rating")


def get_holdout_ratings(new_ratings: DataFrame, history: DataFrame) -> DataFrame:
    """Return a holdout set: the latest ratings of the pairs in `new_ratings` that are not rated in `history`."""
    return deduplicate_ratings(new_ratings).join(
        rating_pairs(history).distinct(), PAIR_KEYS, "left_anti"
    )


def filter_unrated_pairs(pairs: DataFrame, latest_ratings: DataFrame) -> DataFrame:
    """Return the rows of `pairs` with no match in `latest_ratings`, checkpointed for reuse."""
    pairs = checkpoint(pairs)
    rated, _ = split_by_bloom_filter(latest_ratings, pairs, PAIR_KEYS)
    return checkpoint(pairs.join(rated, PAIR_KEYS, "left_anti"))


def compute_item_means(ratings: DataFrame) -> DataFrame:
    """Compute each item's `n_ratings`, `rating_sum` and `mean_rating` over all its rows. Supports streaming input."""
    return (
        filter_valid_ratings(ratings)
        .groupBy("item_id")
        .agg(count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum"))
        .withColumn("mean_rating", col("rating_sum") / col("n_ratings"))
    )


def broadcast_pairs_if_small(df: DataFrame) -> DataFrame | None:
    """Return the user-item pairs with a broadcast hint, or None if there are too many. Triggers a count."""
    pairs = df.select(PAIR_KEYS)
    return (
        broadcast(pairs) if fits_broadcast(pairs, pairs.count(), row_bytes=48) else None
    )


def lookup_observed(requests: DataFrame, latest_ratings: DataFrame) -> DataFrame:
    """Add each request's `observed_rating` from `latest_ratings`, or null if the pair is unrated.

    A Bloom filter on the requested pairs is applied before the join to avoid shuffling most of the ratings.
    """
    candidates, _ = split_by_bloom_filter(latest_ratings, requests, PAIR_KEYS)
    return lookup_join(
        requests,
        candidates.select(*PAIR_KEYS, col("rating").alias("observed_rating")),
        PAIR_KEYS,
    )


def build_rating_map_pages(
    ratings: DataFrame, key: str, page_entries: int = 10_000
) -> DataFrame:
    """Collect each user's or item's latest ratings into paginated maps: `page`, `n_pages` and `ratings`.

    A page holds up to roughly `page_entries` entries. The entry for id `x` is on page `pmod(xxhash64(x), n_pages)`.
    """
    other_key = OTHER_KEY[key]
    multi_page_ids = (
        filter_valid_ratings(ratings)
        .groupBy(key)
        .agg(ceil(count("*") / page_entries).alias("n_pages"))
        .filter(col("n_pages") > 1)
    )
    return (
        lookup_join(deduplicate_ratings(ratings), multi_page_ids, key)
        .fillna({"n_pages": 1})
        .groupBy(key, pmod(xxhash64(other_key), "n_pages").alias("page"), "n_pages")
        .agg(
            map_from_entries(
                sort_array(collect_list(struct(other_key, "rating")))
            ).alias("ratings")
        )
    )


def build_rating_maps(
    ratings: DataFrame, key: str, page_entries: int = 10_000
) -> DataFrame:
    """Collect each user's or item's latest ratings into a single map column, `ratings`.

    Pages are aggregated in parallel, but all of an id's entries end up in one row, and Spark limits a row
    to 2 GB. Use `build_rating_map_pages` if an id has tens of millions of ratings.
    """
    entries = flatten(collect_list(map_entries("ratings")))
    return (
        build_rating_map_pages(ratings, key, page_entries)
        .groupBy(key)
        .agg(map_from_entries(entries).alias("ratings"))
    )


def top_rated_items(
    ratings: DataFrame, k: int = 100, damping: float = 10.0
) -> DataFrame:
    """Return the top `k` items by Bayesian average, with a prior of `damping` ratings at the global mean."""
    means = compute_item_means(ratings)
    global_mean = means.agg(
        try_divide(F.sum("rating_sum"), F.sum("n_ratings"))
    ).scalar()
    score = (col("rating_sum") + damping * global_mean) / (col("n_ratings") + damping)
    order = ranking_order("score", "item_id")
    top_k = means.withColumn("score", score).orderBy(*order).limit(k)
    rank = row_number().over(Window.orderBy(*order))
    return top_k.select(
        rank.alias("place"), "item_id", "n_ratings", "mean_rating", "score"
    )


def checkpoint_inputs(ratings: DataFrame, *vectors: Vectors) -> list:
    """Checkpoint the deduplicated ratings and each of `vectors` concurrently, and return them in that order."""
    checkpoint_ratings = partial(checkpoint, deduplicate_ratings(ratings))
    return run_concurrently(
        ratings.sparkSession, checkpoint_ratings, *(side.checkpoint for side in vectors)
    )


def partition_by_user_and_item(df: DataFrame) -> dict[str, DataFrame]:
    """Materialize two copies for iterative scans, one partitioned by `user_id` and one by `item_id`."""
    write_tasks = (
        partial(scratch_table, rebalance_by_key(df, key).sortWithinPartitions(key))
        for key in PAIR_KEYS
    )
    return dict(zip(PAIR_KEYS, run_concurrently(df.sparkSession, *write_tasks)))


def union_sides(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union per-user and per-item tables with matching value columns, keyed by `side` (user or item) and `id`."""

    def add_side_label(df: DataFrame, side: str) -> DataFrame:
        key = f"{side}_id"
        return df.select(
            lit(side).alias("side"),
            col(key).alias("id"),
            *(c for c in df.columns if c != key),
        )

    return add_side_label(users, "user").unionByName(add_side_label(items, "item"))
