"""Iterative algorithms on the bipartite user-item rating graph.

Each step joins the ratings with one value per user or item and aggregates by the opposite key. The ratings
are materialized once; only the per-id values are rewritten.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from tasteloom.functions.vectors import divide_vector
from tasteloom.operators.ratings import (
    OTHER_KEY,
    PAIR_KEYS,
    deduplicate_ratings,
    partition_by_user_and_item,
    union_sides,
    filter_valid_ratings,
)
from tasteloom.primitives.blocks import Blocks
from tasteloom.primitives.joins import broadcast_if_small, lookup_join
from tasteloom.primitives.vectors import Vectors, sum_vectors
from tasteloom.session import checkpoint, run_concurrently, scratch_table


def rating_core(ratings: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Return the k-core of the latest ratings by repeatedly removing users and items with under `min_ratings`."""
    spark = ratings.sparkSession
    edges = checkpoint(deduplicate_ratings(ratings))
    counts = run_concurrently(
        spark, *(partial(checkpoint, edges.groupBy(key).count()) for key in PAIR_KEYS)
    )
    degrees = dict(zip(PAIR_KEYS, counts))
    is_low_degree = col("count") < min_ratings

    key, converged_sides = "user_id", 0
    while converged_sides < 2:
        other_key = OTHER_KEY[key]
        pruned_nodes = degrees[key].filter(is_low_degree)
        n_pruned = pruned_nodes.count()
        if n_pruned:
            pruned_edges = lookup_join(
                edges,
                broadcast_if_small(pruned_nodes, n_pruned, row_bytes=16),
                key,
                "left_semi",
            )
            changes = degrees[other_key].union(pruned_edges.select(other_key, lit(-1)))
            # Previously pruned ids have no degree row, so their sum is negative and they are filtered out.
            degrees[other_key] = checkpoint(
                changes.groupBy(other_key)
                .agg(F.sum("count").alias("count"))
                .filter("count > 0")
            )
            degrees[key] = degrees[key].filter(~is_low_degree)
        key, converged_sides = other_key, 1 if n_pruned else converged_sides + 1

    for key in PAIR_KEYS:
        edges = lookup_join(edges, degrees[key], key, "left_semi")
    return edges


def fit_baseline_biases(
    ratings: DataFrame, iterations: int = 10, damping: float = 10.0
) -> DataFrame:
    """Fit user and item biases relative to the global mean, returning `side`, `id`, `n_ratings` and `bias`.

    Items and users are fitted alternately, starting from user biases of 0. `damping` is added to each rating
    count to shrink the biases toward 0.
    """
    ratings_by_key = partition_by_user_and_item(
        filter_valid_ratings(ratings).select(*PAIR_KEYS, "rating")
    )
    global_mean = ratings_by_key["user_id"].agg(avg("rating")).first()[0] or 0.0
    initial_aggs = count("*").alias("n_ratings"), lit(0.0).alias("bias")
    users, items = (
        ratings_by_key[key].groupBy(key).agg(*initial_aggs) for key in PAIR_KEYS
    )
    n_ids = dict(
        zip(PAIR_KEYS, run_concurrently(ratings.sparkSession, users.count, items.count))
    )

    def fit_biases(key: str, other_biases: DataFrame) -> DataFrame:
        other_key = OTHER_KEY[key]
        joined = lookup_join(
            ratings_by_key[key],
            broadcast_if_small(
                other_biases.select(other_key, "bias"), n_ids[other_key], row_bytes=48
            ),
            other_key,
        )
        bias = F.sum(col("rating") - global_mean - col("bias")) / (count("*") + damping)
        return joined.groupBy(key).agg(
            count("*").alias("n_ratings"), bias.alias("bias")
        )

    for _ in range(iterations):
        items = checkpoint(fit_biases("item_id", users))
        users = fit_biases("user_id", items)
    return union_sides(users, items)


def propagate_user_vectors(
    ratings: DataFrame,
    user_vectors: Vectors,
    iterations: int = 3,
    like_threshold: float = 4.0,
) -> DataFrame:
    """Impute `features` for users without a vector from the users who like the same items.

    Each iteration assigns items the mean vector of the users who like them, then assigns users without a known
    vector the mean of the items they like. Known vectors are fixed, so they are summed only once.
    """
    spark = ratings.sparkSession
    dims = user_vectors.dims
    liked_pairs = (
        deduplicate_ratings(ratings)
        .filter(col("rating") >= like_threshold)
        .select(PAIR_KEYS)
    )
    likes, known_vectors = run_concurrently(
        spark, partial(scratch_table, liked_pairs), user_vectors.checkpoint
    )
    unmatched_likes = scratch_table(
        lookup_join(likes, known_vectors.frame, "user_id", "left_anti")
    )

    def compute_sums(blocks: Blocks, vectors: Vectors) -> DataFrame:
        aggregate = partial(
            sum_vectors, dims=dims, weights={"vector": "1"}, n=count("*")
        )
        return blocks.summarize(vectors.checkpoint(), aggregate).frame

    def compute_means(sums: DataFrame, key: str) -> Vectors:
        return Vectors(
            sums.select(key, divide_vector("vector", "n").alias("vector")), key, dims
        )

    known_sums, user_blocks, item_blocks = run_concurrently(
        spark,
        lambda: checkpoint(
            compute_sums(
                Blocks.of(known_vectors.known(likes), "item_id", known_vectors),
                known_vectors,
            )
        ),
        partial(
            Blocks.of, unmatched_likes, "user_id", known_vectors.keyed_by("item_id")
        ),
        partial(Blocks.of, unmatched_likes, "item_id", known_vectors),
    )
    with user_blocks.held() as user_blocks, item_blocks.held() as item_blocks:
        users = compute_means(
            compute_sums(user_blocks, compute_means(known_sums, "item_id")), "user_id"
        )
        for _ in range(iterations - 1):
            combined_sums = known_sums.unionByName(compute_sums(item_blocks, users))
            items = compute_means(
                sum_vectors(
                    combined_sums, "item_id", dims, {"vector": "1"}, n=F.sum("n")
                ),
                "item_id",
            )
            users = compute_means(compute_sums(user_blocks, items), "user_id")
    return users.frame.withColumnRenamed("vector", "features")
