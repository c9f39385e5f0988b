"""Tests for jobs that route vectors to row blocks: correctness and shuffle size with auto-broadcast joins disabled."""

from functools import partial

import numpy as np
import pytest

from tasteloom.operators import (
    factor_model,
    factorization,
    mixed_lengths,
    nearest,
    neighborhood,
    rating_graph,
)
from tasteloom.primitives.blocks import Blocks
from tasteloom.primitives.vectors import sum_vectors
from tasteloom.session import session_settings
from tests.support import (
    LOG_SCHEMA,
    assert_same_rows,
    frame,
    shuffled_bytes,
    l2_normalize,
    vectors,
)

N_USERS, N_ITEMS, N_RATED, DIMS = 3_000, 40, 2, 96

# Lower bound on the shuffle size of any plan that shuffles one vector per user.
USER_VECTOR_BYTES = N_USERS * DIMS * 8


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def ratings(spark):
    rng = np.random.default_rng(1)
    pairs = [
        (user, int(item))
        for user in range(N_USERS)
        for item in rng.choice(N_ITEMS, N_RATED, replace=False)
    ]
    return frame(
        spark,
        LOG_SCHEMA,
        [(seq, *pair, rng.uniform(4, 5)) for seq, pair in enumerate(pairs)],
    )


@pytest.fixture
def requests(spark):
    return spark.range(N_USERS).selectExpr(
        "id AS request_id", "id AS user_id", f"id % {N_ITEMS} AS item_id"
    )


def random_unit_vectors(spark, key, count, dims=DIMS):
    return vectors(
        spark,
        key,
        range(count),
        l2_normalize(np.random.default_rng(2).normal(size=(count, dims))),
    )


def test_hot_key_is_split_across_blocks_and_summed_correctly(spark):
    items = vectors(spark, "item_id", range(200), np.arange(200.0)[:, None])
    pairs_df = frame(
        spark,
        "user_id bigint, item_id bigint",
        [(1, item) for item in range(210)] + [(2, 3), (2, 4)],
    )
    blocks = Blocks.of(pairs_df, "user_id", items)
    partition_counts = (
        blocks.deal(pairs_df)
        .selectExpr("user_id", "spark_partition_id()")
        .distinct()
        .groupBy("user_id")
        .count()
    )
    assert_same_rows(partition_counts, [(1, blocks.count), (2, 1)])
    sums = blocks.summarize(items, partial(sum_vectors, dims=1, weights={"total": "1"}))
    assert_same_rows(sums.frame, [(1, [19_900.0]), (2, [7.0])])


def test_prediction_does_not_shuffle_vector_sums(spark, ratings, requests):
    predict = partial(
        neighborhood.predict_from_neighbors,
        requests,
        ratings,
        random_unit_vectors(spark, "item_id", N_ITEMS),
    )
    assert 0 < shuffled_bytes(spark, lambda: predict().collect()) < USER_VECTOR_BYTES


def test_als_does_not_shuffle_normal_equations(spark, ratings):
    items = random_unit_vectors(spark, "item_id", N_ITEMS, dims=12)
    equation_bytes = 8 * (12 * 13 // 2 + 12)
    augmented_df = ratings.union(
        ratings.selectExpr("seq", "user_id", f"pmod(hash(seq), {N_ITEMS})", "rating")
    )
    assert (
        shuffled_bytes(spark, lambda: factorization.alternate(augmented_df, items, 1))
        < N_USERS * equation_bytes
    )


def test_propagation_does_not_shuffle_per_user_sums(spark, ratings):
    propagate = partial(
        rating_graph.propagate_user_vectors,
        ratings,
        random_unit_vectors(spark, "user_id", 100),
        1,
    )
    assert shuffled_bytes(spark, lambda: propagate().collect()) < USER_VECTOR_BYTES


def test_mixed_length_prediction_does_not_shuffle_vector_sums(spark, ratings, requests):
    users, items = (
        random_unit_vectors(spark, key, N_ITEMS).frame.selectExpr(
            "0L AS seq", key, "vector AS features"
        )
        for key in ("user_id", "item_id")
    )
    predict = partial(
        mixed_lengths.predict_with_any_lengths, requests, ratings, users, items
    )
    assert shuffled_bytes(spark, lambda: predict().collect()) < USER_VECTOR_BYTES


def test_request_batch_does_not_shuffle_precomputed_sums(spark, ratings, requests):
    predictor = neighborhood.NeighborPredictor.prepared(
        ratings, random_unit_vectors(spark, "item_id", N_ITEMS)
    )
    assert (
        shuffled_bytes(spark, lambda: predictor.predict(requests).collect())
        < USER_VECTOR_BYTES
    )
    expected = predictor.predict(requests).collect()
    predictor.unpersist()
    assert not any(
        df.storageLevel.useDisk for df in predictor.neighborhoods[0].summaries
    )
    assert_same_rows(predictor.predict(requests), expected)


def test_explanations_do_not_shuffle_a_vector_per_rating(spark, ratings, requests):
    explain = partial(
        nearest.explain_item_predictions,
        requests,
        ratings,
        random_unit_vectors(spark, "item_id", N_ITEMS),
    )
    assert shuffled_bytes(spark, lambda: explain().collect()) < USER_VECTOR_BYTES


def test_scoring_does_not_shuffle_factors_per_row(spark):
    n_ids, n_rows = 200, 10 * N_USERS
    model = factor_model.FactorModel(
        random_unit_vectors(spark, "user_id", n_ids),
        random_unit_vectors(spark, "item_id", n_ids),
    )
    pairs_df = spark.range(n_rows).selectExpr(
        f"id % {n_ids} AS user_id", f"id DIV {n_ids} AS item_id"
    )
    scored_df = model.score(pairs_df)
    assert len(scored_df.collect()) == n_rows
    plan = scored_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(_by_item_id" not in plan
