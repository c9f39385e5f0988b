"""Tests for the neighborhood predictors, using a small hand-computed example and forcing the hot-key code paths."""

import numpy as np
import pytest

from tasteloom.operators import nearest
from tasteloom.operators.evaluation import join_predictions
from tasteloom.operators.features import build_unit_vectors
from tasteloom.operators.neighborhood import (
    NeighborPredictor,
    predict_from_neighbors,
    predict_item_mean,
)
from tasteloom.operators.ratings import PAIR_KEYS, compute_item_means, rating_pairs
from tasteloom.primitives.tiles import TileShape
from tasteloom.queries import predictions
from tasteloom.session import task_count
from tasteloom.sources.dataset import Dataset
from tests.support import (
    LOG_SCHEMA,
    assert_same_rows,
    database,
    frame,
    l2_normalize,
    vectors,
)

PAIR_SCHEMA = "user_id bigint, item_id bigint"
RATING_LOG = [
    (1, 10, 5),
    (2, 10, 3),
    (2, 20, 1),
    (4, 20, 2),
    (3, 30, 4),
    (5, 30, 1),
    (5, 50, 2),
    (4, 40, 5),
    (2, 20, 4),
]
USER_FEATURES = {1: [1, 0], 2: [0, 1], 3: [-1, 0], 4: [3, 4], 6: [4, 3]}
ITEM_FEATURES = {
    10: [1, 0, 0],
    20: [0, 1, 0],
    30: [-1, 0, 0],
    40: [3, 4, 0],
    60: [0, 0, 2],
}

# Expected user-based and item-based predictions for each (user_id, item_id) request.
EXPECTED_PREDICTIONS = {
    (2, 20): ((4.0, "observed"), (4.0, "observed")),
    (1, 20): (((0.5 * 4 + 0.8 * 2) / 1.3, "neighbors"), (5.0, "neighbors")),
    (2, 40): ((5.0, "neighbors"), ((0.8 * 3 + 0.9 * 4) / 1.7, "neighbors")),
    (1, 30): ((2.5, "item_mean"), (2.5, "item_mean")),
    (5, 20): ((7 / 3, "item_mean"), (1.0, "neighbors")),
    (1, 50): ((2.0, "item_mean"), (2.0, "item_mean")),
    (6, 10): (((0.9 * 5 + 0.8 * 3) / 1.7, "neighbors"), (4.0, "item_mean")),
    (4, 60): ((0.0, "default"), (3.5, "neighbors")),
    (99, 99): ((0.0, "default"), (0.0, "default")),
    (None, 10): ((4.0, "item_mean"), (4.0, "item_mean")),
    (1, None): ((0.0, "default"), (0.0, "default")),
}


@pytest.fixture(scope="module")
def ratings(spark):
    return frame(spark, LOG_SCHEMA, [(seq, *row) for seq, row in enumerate(RATING_LOG)])


@pytest.fixture(scope="module")
def sides(spark):
    def make_vectors(key, features, dims):
        rows = [(id_, id_, vector) for id_, vector in features.items()]
        return build_unit_vectors(
            frame(spark, f"seq bigint, {key} bigint, features array<double>", rows),
            key,
            dims,
        )

    return make_vectors("user_id", USER_FEATURES, 2), make_vectors(
        "item_id", ITEM_FEATURES, 3
    )


@pytest.mark.parametrize("side", [0, 1], ids=["users", "items"])
def test_predictions_follow_fallback_order(spark, ratings, sides, side):
    actual = predict_from_neighbors(
        frame(spark, PAIR_SCHEMA, EXPECTED_PREDICTIONS),
        ratings.repartition(4),
        sides[side],
    )
    assert_same_rows(
        actual,
        [(*pair, *expected[side]) for pair, expected in EXPECTED_PREDICTIONS.items()],
    )


def test_neighbor_prediction_is_skipped_for_observed_pair(spark, ratings, sides):
    requests = frame(spark, PAIR_SCHEMA, [(2, 20), (2, 40)])
    evidence = NeighborPredictor.of(requests, ratings, sides[0]).evidence(requests)
    assert_same_rows(
        evidence.select("item_id", "observed_rating", "user_cf"),
        [(20, 4.0, None), (40, None, 5.0)],
    )


def test_prepared_predictor_returns_both_predictions_for_duplicate_requests(
    spark, ratings, sides
):
    actual = NeighborPredictor.prepared(ratings, *sides).predict_each(
        frame(spark, PAIR_SCHEMA, [*EXPECTED_PREDICTIONS] * 2)
    )
    assert_same_rows(
        actual,
        [
            (*pair, user_cf[0], item_cf[0])
            for pair, (user_cf, item_cf) in EXPECTED_PREDICTIONS.items()
        ]
        * 2,
    )


def test_item_means_include_superseded_ratings(ratings):
    actual = compute_item_means(ratings).select("item_id", "mean_rating")
    assert_same_rows(actual, [(10, 4.0), (20, 7 / 3), (30, 2.5), (40, 5.0), (50, 2.0)])


def test_pair_rated_twice_fans_out_to_four_joined_rows(ratings):
    joined_df = join_predictions(
        ratings, predict_item_mean(rating_pairs(ratings), ratings)
    )
    assert sorted(row.seq for row in joined_df.collect()) == [
        0,
        1,
        2,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        8,
    ]


def test_single_neighbor_with_near_zero_similarity_yields_exact_rating(spark):
    users = vectors(
        spark, "user_id", [1, 2], l2_normalize(np.array([[1, 3], [-1.00003, -3]]))
    )
    actual = predict_from_neighbors(
        frame(spark, PAIR_SCHEMA, [(1, 7)]),
        frame(spark, LOG_SCHEMA, [(1, 2, 7, 3.3)]),
        users,
    )
    assert actual.collect() == [(1, 7, 3.3, "neighbors")]


def test_nearest_raters_are_merged_across_tiles(spark, folder):
    data = Dataset(spark, folder)
    actual = nearest.predict_from_nearest_users(
        data.requests, data.ratings, data.user_vectors, shape=TileShape(4, 16)
    )
    assert_same_rows(
        actual.drop(*PAIR_KEYS),
        database(folder).sql(predictions.PREDICT_USER_CF_NEAREST_SQL).fetchall(),
    )


def test_explanations_are_merged_across_tiles(spark, folder):
    data = Dataset(spark, folder)
    actual = nearest.explain_item_predictions(
        data.requests, data.ratings, data.item_vectors, shape=TileShape(3, 8)
    )
    assert_same_rows(
        actual.drop(*PAIR_KEYS),
        database(folder).sql(predictions.EXPLAIN_ITEM_CF_SQL).fetchall(),
    )


@pytest.mark.parametrize(
    "shape", [TileShape(), TileShape(1, 1)], ids=["one tile", "many tiles"]
)
def test_explanations_cover_only_neighbor_predictions_and_keep_duplicates(
    spark, ratings, sides, shape
):
    edge_case_ratings = frame(
        spark,
        LOG_SCHEMA,
        [(20, None, 10, 5), (21, 2, None, 5), (22, 2, 40, None), (1, 2, 10, 3)],
    )
    requests = frame(spark, PAIR_SCHEMA, [*EXPECTED_PREDICTIONS] * 2)
    actual = nearest.explain_item_predictions(
        requests, ratings.union(edge_case_ratings), sides[1], shape=shape
    )
    expected = [
        (1, 20, 1, 10, 5.0, 0.5, 5.0),
        (2, 40, 1, 20, 4.0, 0.9, 0.9 * 4 / 1.7),
        (2, 40, 2, 10, 3.0, 0.8, 0.8 * 3 / 1.7),
        (5, 20, 1, 30, 1.0, 0.5, 1.0),
        (4, 60, 1, 40, 5.0, 0.5, 2.5),
        (4, 60, 2, 20, 2.0, 0.5, 1.0),
    ]
    assert_same_rows(actual, expected * 2)


def test_hot_pair_join_is_balanced_across_tasks(spark):
    log = frame(spark, LOG_SCHEMA, [(1, 1, 1, 3.0)] * 1_000)
    joined_df = join_predictions(log, log.selectExpr(*PAIR_KEYS, "2.5d AS prediction"))
    partition_sizes = [
        n_rows
        for _, n_rows in joined_df.selectExpr("spark_partition_id()")
        .groupBy(1)
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 1_000**2 and max(partition_sizes) <= 1.1 * sum(
        partition_sizes
    ) / task_count(spark)


def test_observed_request_skips_dot_products(spark, ratings, sides):
    requests = frame(spark, PAIR_SCHEMA, [(2, 20)])
    evidence = (
        NeighborPredictor.of(requests, ratings, *sides).evidence(requests).first()
    )
    assert (evidence.observed_rating, evidence.user_cf, evidence.item_cf) == (
        4.0,
        None,
        None,
    )
