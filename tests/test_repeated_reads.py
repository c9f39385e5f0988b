"""Tests for how many times streaming jobs scan their micro-batches and backing tables."""

import numpy as np
import pytest

from tasteloom.operators.neighborhood import NeighborPredictor
from tasteloom.session import session_settings
from tasteloom.sources.dataset import REQUEST_SCHEMA
from tasteloom.sources.versioned import read_table
from tasteloom.streaming.ratings import maintain_user_tastes
from tasteloom.streaming.runner import rating_stream, request_stream
from tasteloom.streaming.serving import serve_predictions
from tests.support import (
    LOG_SCHEMA,
    assert_same_rows,
    frame,
    rows_read,
    l2_normalize,
    vectors,
)

N_USERS, N_ITEMS = 2_000, 100
N_RATINGS = 5 * N_USERS


@pytest.fixture
def log(spark):
    """Return a rating log with five distinct items per user, with every hundredth user's ratings reassigned to user 0."""
    id_exprs = (
        "if(id DIV 5 % 100 = 0, 0, id DIV 5) AS user_id",
        f"(id + id DIV 500 * 5) % {N_ITEMS} AS item_id",
    )
    return spark.range(N_RATINGS).selectExpr(
        "id AS seq", *id_exprs, "1d + pmod(hash(id), 5) AS rating"
    )


@pytest.fixture
def items(spark):
    return vectors(
        spark,
        "item_id",
        range(N_ITEMS),
        l2_normalize(np.random.default_rng(1).normal(size=(N_ITEMS, 2))),
    )


def get_persisted_rdd_ids(spark):
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def test_preparing_predictor_scans_stored_ratings_twice(spark, log, items):
    n_rows_read = rows_read(
        spark, lambda: NeighborPredictor.prepared(log, items).unpersist()
    )
    # The log itself is scanned once for the latest ratings and once for the item means.
    assert 2 * N_RATINGS < n_rows_read < (2 + 2.5) * N_RATINGS


@pytest.mark.parametrize("threshold", ["1", "-1"], ids=["small batch", "large batch"])
def test_request_batch_is_scanned_once_and_unpersisted(
    spark, tmp_path, log, items, threshold
):
    pairs = [(user, user % N_ITEMS) for user in range(N_USERS)] + [
        (0, 1),
        (0, 1),
        (None, 1),
        (1, None),
        (-1, -1),
    ]
    requests = frame(
        spark,
        REQUEST_SCHEMA,
        [(index // 2, *pair, None) for index, pair in enumerate(pairs)],
    )
    requests.write.parquet(f"{tmp_path}/in")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        predictor = NeighborPredictor.prepared(log, items)
        stream = request_stream(spark, f"{tmp_path}/in")
        initial_rdd_ids = get_persisted_rdd_ids(spark)
        n_rows_read = rows_read(
            spark,
            lambda: serve_predictions(
                stream, predictor, f"{tmp_path}/out"
            ).awaitTermination(),
        )
    assert len(pairs) <= n_rows_read < 1.5 * len(pairs)
    assert get_persisted_rdd_ids(spark) <= initial_rdd_ids
    predictor.unpersist()
    expected = NeighborPredictor.of(requests, log, items).predict_each(requests)
    assert_same_rows(read_table(spark, tmp_path / "out"), expected)


def test_user_tastes_rating_batch_is_scanned_once_and_unpersisted(
    spark, tmp_path, log, items
):
    invalid_df = frame(
        spark,
        LOG_SCHEMA,
        [(-1, None, 1, 3.0), (-2, 1, None, 3.0), (-3, 1, 1, None), (-4, -1, -1, 3.0)],
    )
    log.union(log.filter("seq < 10")).union(invalid_df).write.parquet(f"{tmp_path}/in")
    stream = rating_stream(spark, f"{tmp_path}/in")
    initial_rdd_ids = get_persisted_rdd_ids(spark)
    n_rows_read = rows_read(
        spark,
        lambda: maintain_user_tastes(
            stream, items, f"{tmp_path}/out"
        ).awaitTermination(),
    )
    # The batch and stored ratings are scanned once each, and the latest ratings twice: to count and to partition them.
    assert N_RATINGS < n_rows_read < 5 * N_RATINGS
    assert get_persisted_rdd_ids(spark) <= initial_rdd_ids
    matrix = np.array([row.vector for row in items.frame.orderBy("item_id").collect()])
    ratings_by_user = {}
    for row in log.orderBy("seq").collect():
        ratings_by_user.setdefault(row.user_id, {})[row.item_id] = row.rating
    expected = [
        (
            user,
            len(ratings),
            sum(ratings.values()) / len(ratings),
            ([*ratings.values()] @ matrix[[*ratings]] / len(ratings)).tolist(),
        )
        for user, ratings in ratings_by_user.items()
    ]
    assert_same_rows(read_table(spark, tmp_path / "out"), expected)
