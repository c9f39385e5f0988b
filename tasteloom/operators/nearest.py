"""Predictions and explanations based on each request's top-k neighbors.

Top-k selection cannot be pre-aggregated, so each item's (or user's) requests are compared with its
neighbors in tiles, and each tile emits only its local top k per request.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, zeroifnull

from tasteloom.functions.scalars import ranking_order, clamp
from tasteloom.functions.vectors import NEGLIGIBLE_WEIGHT, dot
from tasteloom.operators.neighborhood import (
    NeighborAggregates,
    coalesce_prediction,
    with_item_mean,
)
from tasteloom.operators.ratings import (
    OTHER_KEY,
    PAIR_KEYS,
    checkpoint_inputs,
    compute_item_means,
    lookup_observed,
)
from tasteloom.operators.similarity import without_noise
from tasteloom.primitives.bitmaps import split_by_bloom_filter
from tasteloom.primitives.joins import lookup_join
from tasteloom.primitives.ordering import top_per_group
from tasteloom.primitives.scorers import SIMILARITY
from tasteloom.primitives.search import search_tile
from tasteloom.primitives.selection import pick_best
from tasteloom.primitives.tiles import (
    Block,
    Tile,
    TileShape,
    find_large_groups,
    map_tiles,
    tile_groups,
    tile_small_groups,
)
from tasteloom.primitives.vectors import Vectors
from tasteloom.session import checkpoint, scratch_table

_SHAPE = TileShape(rows=4_096)
_EXPLANATION_SCHEMA = (
    "user_id bigint, item_id bigint, place int, "
    "neighbor_id bigint, rating double, similarity double, contribution double"
)


def predict_from_nearest_users(
    requests: DataFrame,
    ratings: DataFrame,
    user_vectors: Vectors,
    k: int = 20,
    shape: TileShape = _SHAPE,
) -> DataFrame:
    """Add `prediction`, `source` and `n_neighbors`, using only the item's `k` raters most similar to the user.

    Raters of a popular item are partitioned into cells, and cells that cannot contain a top-k neighbor are pruned.
    """
    latest, vectors, unrated = _prepare_inputs(requests, ratings, user_vectors)

    def process_tile(tile: Tile) -> Iterator[tuple]:
        users, raters = tile.left, tile.right
        for rows, columns, scores, _ in search_tile(tile, SIMILARITY, k):
            yield users.ids[rows], np.full(len(rows), tile.group), raters.ids[
                columns
            ], raters.values[columns], scores

    candidates = map_tiles(
        _build_neighbor_tiles(
            vectors.known(unrated), vectors.known(latest), vectors.key, shape
        ),
        process_tile,
        "user_id bigint, item_id bigint, rater_id bigint, rating double, weight double",
        vectors,
    )
    mean = clamp(
        expr("try_divide(sum(weight * rating), sum(weight))"),
        F.min("rating"),
        F.max("rating"),
    )
    estimates = (
        top_per_group(candidates, PAIR_KEYS, ranking_order("weight", "rater_id"), k)
        .groupBy(PAIR_KEYS)
        .agg(
            mean.alias("estimate"),
            count("*").alias("n_neighbors"),
            avg("weight").alias("mean_weight"),
        )
        .filter(col("mean_weight") > NEGLIGIBLE_WEIGHT)
    )
    joined = lookup_join(
        with_item_mean(lookup_observed(requests, latest), compute_item_means(ratings)),
        estimates,
        PAIR_KEYS,
    )
    n_neighbors = zeroifnull("n_neighbors").cast("int").alias("n_neighbors")
    return joined.select(
        *requests.columns, *coalesce_prediction(col("estimate")), n_neighbors
    )


def explain_item_predictions(
    requests: DataFrame,
    ratings: DataFrame,
    item_vectors: Vectors,
    k: int = 3,
    shape: TileShape = _SHAPE,
) -> DataFrame:
    """Return the user's `k` highest-contributing ratings for each request predicted from similar items.

    Adds `place`, `neighbor_id`, `rating`, `similarity` and `contribution`. The contributions of all of a
    request's neighbors, including those outside the top `k`, sum to its prediction.
    """
    requester_ratings, _ = split_by_bloom_filter(ratings, requests, ["user_id"])
    latest, vectors, unrated = _prepare_inputs(
        requests, requester_ratings, item_vectors
    )
    queries = scratch_table(vectors.known(unrated))
    relevant_ratings, _ = split_by_bloom_filter(latest, queries, ["user_id"])
    rated = scratch_table(vectors.known(relevant_ratings))
    skewed_users = find_large_groups(queries, rated, "user_id", shape)
    regular = (
        lookup_join(df, skewed_users, "user_id", "left_anti") for df in (queries, rated)
    )
    skewed = (
        lookup_join(df, skewed_users, "user_id", "left_semi") for df in (queries, rated)
    )
    explanations = _explain_in_one_tile(*regular, vectors, k).unionByName(
        _explain_across_tiles(*skewed, vectors, k, shape)
    )
    joined = lookup_join(requests, without_noise(explanations), PAIR_KEYS, "inner")
    return joined.select(
        *requests.columns,
        "place",
        "neighbor_id",
        "rating",
        "similarity",
        "contribution",
    )


def _explain_in_one_tile(
    queries: DataFrame, rated: DataFrame, vectors: Vectors, k: int
) -> DataFrame:
    """Explain predictions for single-tile users. The tile has all their neighbors, so weights and ranks are final."""

    def process_tile(tile: Tile) -> Iterator[tuple]:
        n_neighbors = len(tile.right.ids)
        total_weights = (
            tile.left.vectors @ tile.right.vectors.sum(axis=0) + n_neighbors
        ) / 2
        has_weight = total_weights > n_neighbors * NEGLIGIBLE_WEIGHT
        weighted = Block(
            *(field[has_weight] for field in tile.left._replace(values=total_weights))
        )
        return _get_top_explanations(tile._replace(left=weighted), k)

    renames = {"user_id": "group", "item_id": "id", "rating": "value"}
    tiled = tile_small_groups(
        queries.withColumnsRenamed(renames), rated.withColumnsRenamed(renames)
    )
    return map_tiles(tiled, process_tile, _EXPLANATION_SCHEMA, vectors)


def _explain_across_tiles(
    queries: DataFrame, rated: DataFrame, vectors: Vectors, k: int, shape: TileShape
) -> DataFrame:
    """Explain predictions for multi-tile users by precomputing total weights, then merging each tile's top `k`."""
    neighborhoods = NeighborAggregates.of(rated, vectors, queries)
    total_weight = (dot("vector", "vector_sum", vectors.dims) + col("n_neighbors")) / 2
    weighted = checkpoint(
        neighborhoods.attach(queries).select(
            *PAIR_KEYS, "n_neighbors", total_weight.alias("value")
        )
    )
    scorable = weighted.filter(col("value") > col("n_neighbors") * NEGLIGIBLE_WEIGHT)
    tiled = _build_neighbor_tiles(
        scorable, neighborhoods.blocks.rows, vectors.key, shape
    )
    candidates = map_tiles(
        tiled, partial(_get_top_explanations, k=k), _EXPLANATION_SCHEMA, vectors
    )
    return top_per_group(
        candidates.drop("place"),
        PAIR_KEYS,
        ranking_order("contribution", "neighbor_id"),
        k,
    )


def _get_top_explanations(tile: Tile, k: int) -> Iterator[tuple]:
    """Yield each request's top `k` explanations in a tile. A request's `value` is its total weight across all tiles."""
    queries, rated = tile.left, tile.right

    def compute_contributions(rows: slice, columns: slice) -> np.ndarray:
        weights = SIMILARITY.scores(queries.vectors[rows], rated.vectors[columns])
        return weights * rated.values[columns] / queries.values[rows, None]

    for rows, columns, contributions, ranks in pick_best(
        compute_contributions, tile.shape, k
    ):
        weights = (np.vecdot(queries.vectors[rows], rated.vectors[columns]) + 1) / 2
        pairs = np.full(len(rows), tile.group), queries.ids[rows]
        yield *pairs, ranks, rated.ids[columns], rated.values[
            columns
        ], weights, contributions


def _prepare_inputs(
    requests: DataFrame, ratings: DataFrame, vectors: Vectors
) -> tuple[DataFrame, Vectors, DataFrame]:
    """Return the latest ratings, the vectors, and the distinct requested pairs that have no rating."""
    latest, vectors = checkpoint_inputs(ratings, vectors)
    return (
        latest,
        vectors,
        requests.select(PAIR_KEYS)
        .dropna()
        .distinct()
        .join(latest, PAIR_KEYS, "left_anti"),
    )


def _build_neighbor_tiles(
    queries: DataFrame, rated: DataFrame, key: str, shape: TileShape
) -> DataFrame:
    """Build tiles without vectors: requests on the left, and neighbors with their rating as `value` on the right."""
    renames = {OTHER_KEY[key]: "group", key: "id"}
    return tile_groups(
        queries.withColumnsRenamed(renames),
        rated.withColumnsRenamed({**renames, "rating": "value"}),
        shape,
    )
