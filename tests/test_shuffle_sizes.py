"""Shuffle size tests for jobs whose tables exceed Spark's auto-broadcast threshold."""

import re

import numpy as np
import pytest

from tasteloom.operators import evaluation, nearest
from tasteloom.operators.factor_model import FactorModel
from tasteloom.operators.neighborhood import NeighborPredictor
from tasteloom.operators.ratings import deduplicate_ratings, get_holdout_ratings
from tasteloom.plans import updates
from tasteloom.primitives.bitmaps import filter_by_ids, split_by_bloom_filter
from tasteloom.session import session_settings
from tasteloom.sources.versioned import read_table
from tasteloom.streaming.ratings import maintain_user_tastes
from tasteloom.streaming.runner import rating_stream
from tests.support import assert_same_rows, shuffled_bytes, l2_normalize, vectors

N_RATINGS = 200_000
N_USERS = 2_000
N_ITEMS = 1_000


@pytest.fixture(autouse=True)
def only_counted_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


@pytest.fixture
def log(spark):
    id_exprs = (
        f"pmod(xxhash64(id, 1), {N_USERS}) AS user_id",
        f"pmod(xxhash64(id, 2), {N_ITEMS}) AS item_id",
    )
    return spark.range(N_RATINGS).selectExpr(
        "id AS seq", *id_exprs, "1d + pmod(hash(id), 5) AS rating"
    )


@pytest.fixture
def log_bytes(spark, log):
    """Return the baseline shuffle size in bytes: the one deduplication shuffle that every job needs."""
    return shuffled_bytes(
        spark, deduplicate_ratings(log).write.format("noop").mode("append").save
    )


@pytest.fixture
def delivery(spark):
    return spark.range(20).selectExpr(
        f"id + {N_RATINGS} AS seq", "id AS user_id", "id AS item_id", "9d AS rating"
    )


@pytest.fixture
def few_vectors(spark):
    return [
        vectors(spark, key, range(20), random_unit_vectors(20, 2))
        for key in ("user_id", "item_id")
    ]


@pytest.fixture
def all_vectors(spark):
    sizes = {"user_id": N_USERS, "item_id": N_ITEMS}
    return [
        vectors(spark, key, range(count), random_unit_vectors(count, 2))
        for key, count in sizes.items()
    ]


def random_unit_vectors(count, dims):
    return l2_normalize(np.random.default_rng(count).normal(size=(count, dims)))


def collect_with_shuffle_bytes(spark, build_df):
    """Collect the DataFrame returned by `build_df` and return its rows and the bytes shuffled."""
    rows = []
    return rows, shuffled_bytes(spark, lambda: rows.extend(build_df().collect()))


def test_reading_tastes_does_not_shuffle_profiles(spark, tmp_path):
    n_users = 1_500
    dims = 40
    input_path = f"{tmp_path}/in"
    output_path = f"{tmp_path}/out"
    matrix = random_unit_vectors(n_users, dims)
    items = vectors(spark, "item_id", range(n_users), matrix)
    for step in (1, 2):
        columns = (
            f"{step}L AS seq",
            "id AS user_id",
            "id AS item_id",
            f"{step}d AS rating",
        )
        spark.range(0, n_users, step).selectExpr(*columns).write.mode("append").parquet(
            input_path
        )
        maintain_user_tastes(
            rating_stream(spark, input_path), items, output_path
        ).awaitTermination()
    rows, shuffle_size = collect_with_shuffle_bytes(
        spark, lambda: read_table(spark, output_path)
    )
    latest = [2.0 - user % 2 for user in range(n_users)]
    assert_same_rows(
        rows,
        [
            (user, 1, rating, (rating * matrix[user]).tolist())
            for user, rating in enumerate(latest)
        ],
    )
    assert shuffle_size < matrix.nbytes / 4


@pytest.mark.parametrize("threshold", ["1", "-1"])
def test_bloom_filter_split_has_no_false_negatives_and_preserves_rows(spark, threshold):
    df = spark.range(10_000).selectExpr("id AS seq", "nullif(id - 5000, 1) AS id")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        splits = split_by_bloom_filter(
            df, spark.range(-5_000, 5_000, 10).selectExpr("int(id) AS id"), ["id"]
        )
        candidates, unmatched = (
            [row.seq for row in split.collect()] for split in splits
        )
    assert set(range(0, 10_000, 10)) <= set(candidates) and len(candidates) < 2_500
    assert sorted(candidates + unmatched) == list(range(10_000))


def test_filter_by_ids_is_exact_with_too_many_ids_to_broadcast(spark):
    df = spark.range(10_000).selectExpr("id AS seq", "nullif(id DIV 2, 1) AS id")
    matched_df = filter_by_ids(df, spark.range(0, 5_000, 10), "id", n_ids=10**9)
    assert_same_rows(
        matched_df, [(seq, seq // 2) for seq in range(10_000) if seq // 2 % 10 == 0]
    )


def test_leave_one_out_does_not_reshuffle_pairs_without_vectors(
    spark, log, log_bytes, few_vectors
):
    rows, shuffle_size = collect_with_shuffle_bytes(
        spark, lambda: evaluation.evaluate_leave_one_out(log, *few_vectors)
    )
    assert sum(row.n_pairs for row in rows) == 2 * deduplicate_ratings(log).count()
    assert shuffle_size < 2 * log_bytes


def test_storing_and_rescoring_predictions_shuffles_the_history_once(
    spark, tmp_path, log, log_bytes, delivery, few_vectors
):
    def store_and_rescore():
        updates.store_predictions(delivery, log, few_vectors[0], str(tmp_path))
        return updates.rescore_predictions(log, delivery, few_vectors[0], str(tmp_path))

    rows, shuffle_size = collect_with_shuffle_bytes(spark, store_and_rescore)
    assert [(row.new_prediction, row.new_source) for row in rows] == [
        (9.0, "observed")
    ] * 20
    assert shuffle_size < 1.3 * log_bytes


def test_both_predictors_select_neighbors_without_extra_shuffle(
    spark, log, log_bytes, delivery, all_vectors
):
    requests = delivery.select("user_id", "item_id")
    rows, shuffle_size = collect_with_shuffle_bytes(
        spark,
        lambda: NeighborPredictor.of(requests, log, *all_vectors).predict_each(
            requests
        ),
    )
    assert len(rows) == 20 and all(
        1 <= row.user_cf <= 5 and 1 <= row.item_cf <= 5 for row in rows
    )
    assert shuffle_size < 1.4 * log_bytes


def test_join_predictions_scales_partitions_with_rating_count(log):
    predictions = log.selectExpr("user_id", "item_id", "2.5d AS prediction")
    joined_df = evaluation.join_predictions(
        log, predictions, rows_per_task=N_RATINGS // 10
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", plan) == ["10", "10"]
    assert (
        joined_df.count()
        == log.groupBy("user_id", "item_id")
        .count()
        .selectExpr("sum(count * count)")
        .first()[0]
    )


def test_holdout_evaluation_computes_holdout_pairs_once(
    spark, log, log_bytes, delivery, all_vectors
):
    model = FactorModel(*all_vectors)
    rows, shuffle_size = collect_with_shuffle_bytes(
        spark, lambda: evaluation.evaluate_holdout(log, delivery, *all_vectors, model)
    )
    assert [row.n_pairs for row in rows] == [
        get_holdout_ratings(delivery, log).count()
    ] * 4
    assert shuffle_size < 1.4 * log_bytes


def test_explanations_shuffle_only_ratings_of_requested_users(
    spark, log, log_bytes, delivery, all_vectors
):
    requests = delivery.select("user_id", "item_id")
    rows, shuffle_size = collect_with_shuffle_bytes(
        spark, lambda: nearest.explain_item_predictions(requests, log, all_vectors[1])
    )
    assert len(rows) == 3 * get_holdout_ratings(delivery, log).count()
    assert shuffle_size < 0.5 * log_bytes
