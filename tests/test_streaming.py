"""Tests for streaming jobs across a restart that replays the last micro-batch."""

from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tasteloom.operators.evaluation import mean_squared_error, compute_pair_errors
from tasteloom.operators.factor_model import FactorModel
from tasteloom.operators.neighborhood import NeighborPredictor
from tasteloom.sources.dataset import RATING_SCHEMA, REQUEST_SCHEMA, Dataset
from tasteloom.sources.lines import stream_lines
from tasteloom.sources.model_store import load_model, diff_model_versions, save_model
from tasteloom.sources.versioned import read_table
from tasteloom.streaming import ratings, serving
from tasteloom.streaming.runner import rating_stream, request_stream
from tests.support import assert_same_rows, frame, vectors

MONDAY = datetime(2025, 3, 3, 23, 30, tzinfo=UTC)
WEEK = timedelta(hours=168)

# The second batch contains a duplicate of seq 5, a late-arriving row, an updated rating and an invalid row.
BATCHES = [
    [
        (5, 1, 10, 4.0, MONDAY + WEEK),
        (6, 1, 20, 1e18, None),
        (7, 2, 10, 2.0, MONDAY + WEEK),
    ],
    [
        (5, 1, 10, 4.0, MONDAY + WEEK),
        (1, 1, 10, 2.0, MONDAY),
        (8, 1, 20, 3.0, MONDAY),
        (9, 2, 10, None, MONDAY),
    ],
]


@pytest.fixture
def model(spark):
    return FactorModel(
        vectors(spark, "user_id", [1], np.array([[1.0, 2.0]])),
        vectors(spark, "item_id", [10], np.ones((1, 2))),
    )


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that runs `job(stream, output_path)` over `BATCHES` and returns the output table."""

    def run(job, before_batch=lambda batch_id: None):
        for batch_id, batch in enumerate(BATCHES):
            before_batch(batch_id)
            frame(spark, RATING_SCHEMA, batch).write.mode("append").parquet(
                f"{tmp_path}/in"
            )
            job(
                rating_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/out"
            ).awaitTermination()
            if batch_id == 0:
                simulate_crash_before_commit(tmp_path / "out")
                job(
                    rating_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/out"
                ).awaitTermination()
        return read_table(spark, tmp_path / "out")

    return run


def simulate_crash_before_commit(table_path):
    """Delete the checkpoint's commit files, as if the job had crashed just after writing its first batch."""
    for commit_file in (table_path / "_checkpoint/commits").iterdir():
        commit_file.unlink()


def test_files_are_ingested_exactly_once(spark, tmp_path):
    (tmp_path / "in").mkdir()
    # The malformed lines are synthetic test data.
    for name, text in {
        "a b.csv": "1,2,3\n\n1,2,3\n",
        "c.csv": "user,item,rating\n",
        "d.csv": "4,5,0.5",
    }.items():
        (tmp_path / "in" / name).write_text(text)
        ratings.ingest_rating_files(
            stream_lines(spark, f"{tmp_path}/in"), f"{tmp_path}/out"
        ).awaitTermination()
        if name == "a b.csv":
            simulate_crash_before_commit(tmp_path / "out/ratings")
    expected = [("a b.csv", 2, 1, 6.0), ("c.csv", 0, 1, 0.0), ("d.csv", 1, 0, 0.5)]
    assert_same_rows(
        ratings.summarize_ingested_files(spark, f"{tmp_path}/out"), expected
    )


def test_latest_ratings_use_seq_not_arrival_order(feed):
    assert_same_rows(
        feed(ratings.maintain_latest_ratings),
        [(1, 10, 4.0, 5), (1, 20, 3.0, 8), (2, 10, 2.0, 7)],
    )


def test_item_means_include_all_valid_rows(feed):
    assert_same_rows(
        feed(ratings.maintain_item_means).drop("rating_sum"),
        [(10, 4, 3.0), (20, 2, 5e17)],
    )


def test_daily_ratings_deduplicate_and_group_late_rows_by_event_date(feed):
    expected = [
        (10, date(2025, 3, 10), 2, 3.0),
        (10, date(2025, 3, 3), 1, 2.0),
        (20, date(2025, 3, 3), 1, 3.0),
    ]
    assert_same_rows(feed(ratings.maintain_daily_item_ratings), expected)


def test_user_tastes_exclude_superseded_ratings(spark, feed):
    items = vectors(spark, "item_id", [10, 20], np.array([[1.0, 0.0], [0.6, 0.8]]))
    tastes = feed(
        lambda stream, path: ratings.maintain_user_tastes(stream, items, path)
    )
    assert_same_rows(tastes, [(1, 2, 3.5, [2.9, 1.2]), (2, 1, 2.0, [2.0, 0.0])])


def test_user_tastes_read_only_buckets_of_users_in_batch(spark, tmp_path, feed):
    items = vectors(spark, "item_id", [10, 20], np.eye(2))
    [(user_2_bucket,)] = spark.sql("SELECT pmod(hash(2L), 16)").collect()

    def corrupt_bucket(_):
        # Deliberately corrupt user 2's bucket. The second batch has valid ratings only for user 1.
        for file in tmp_path.glob(
            f"out/current_ratings/*/bucket={user_2_bucket}/*.parquet"
        ):
            corrupted.append(file.write_text("not Parquet"))

    corrupted = []
    tastes = feed(
        lambda stream, path: ratings.maintain_user_tastes(stream, items, path),
        corrupt_bucket,
    )
    assert corrupted and tastes.count() == 2


def test_model_error_accumulates_across_batches(feed, model):
    errors = feed(lambda stream, path: serving.monitor_model_error(stream, model, path))
    assert_same_rows(
        errors.drop("squared_error"),
        [(date(2025, 3, 3), 1, 1, 1.0), (date(2025, 3, 10), 2, 1, 1.0)],
    )


def test_feedback_join_includes_both_window_bounds_in_either_arrival_order(
    spark, tmp_path, feed, model
):
    epsilon = timedelta(microseconds=1)
    requests = [
        [(1, 1, 10, MONDAY), (2, 1, 10, MONDAY - epsilon), (3, 1, 10, None)],
        [(4, 1, 10, MONDAY + epsilon), (5, 2, 10, MONDAY), (6, None, 10, MONDAY)],
    ]
    requests_path = f"{tmp_path}/asked"
    matches = feed(
        lambda stream, path: serving.match_feedback(
            request_stream(spark, requests_path), stream, model, path
        ),
        lambda batch_id: frame(spark, REQUEST_SCHEMA, requests[batch_id])
        .write.mode("append")
        .parquet(requests_path),
    )
    assert_same_rows(
        matches,
        [
            (1, 1, 2.0, 3.0),
            (1, 5, 4.0, 3.0),
            (2, 1, 2.0, 3.0),
            (4, 5, 4.0, 3.0),
            (5, 7, 2.0, None),
        ],
    )


def test_feedback_without_max_delay_has_no_stream_state_and_recovers_from_mid_batch_failure(
    spark, tmp_path, model, monkeypatch
):
    frame(spark, REQUEST_SCHEMA, [(1, 1, 10, MONDAY)]).write.parquet(
        f"{tmp_path}/asked"
    )
    frame(spark, RATING_SCHEMA, [(1, 1, 10, 4.0, MONDAY)] * 2).write.parquet(
        f"{tmp_path}/in"
    )
    requests_df = request_stream(spark, f"{tmp_path}/asked")
    ratings_df = rating_stream(spark, f"{tmp_path}/in")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(type(model), "score")
        serving.match_feedback(
            requests_df, ratings_df, model, f"{tmp_path}/matches"
        ).awaitTermination()
    query = serving.match_feedback(
        requests_df, ratings_df, model, f"{tmp_path}/matches"
    )
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    assert_same_rows(read_table(spark, tmp_path / "matches"), [(1, 1, 4.0, 3.0)])


def test_watermark_evicts_expired_state(spark, tmp_path, model):
    times = [MONDAY + week * WEEK for week in range(20)]
    frame(
        spark, REQUEST_SCHEMA, [(i, 1, 10, time) for i, time in enumerate(times)]
    ).write.parquet(f"{tmp_path}/asked")
    frame(
        spark, RATING_SCHEMA, [(i, 1, 10, 4.0, time) for i, time in enumerate(times)]
    ).write.parquet(f"{tmp_path}/in")
    requests_df = request_stream(spark, f"{tmp_path}/asked")
    ratings_df = rating_stream(spark, f"{tmp_path}/in")
    feedback_query = serving.match_feedback(
        requests_df, ratings_df, model, f"{tmp_path}/matches", max_delay="1 day"
    )
    daily_query = ratings.maintain_daily_item_ratings(
        ratings_df, f"{tmp_path}/days", max_delay="1 day"
    )
    for query, table, n_rows in (
        (feedback_query, "matches", 39),
        (daily_query, "days", 20),
    ):
        query.awaitTermination()
        assert read_table(spark, tmp_path / table).count() == n_rows
        assert all(
            state.numRowsRemoved >= 15 for state in query.lastProgress.stateOperators
        )


def test_streaming_predictions_match_batch_predictions(spark, odd_folder, tmp_path):
    data = Dataset(spark, odd_folder)
    predictor = NeighborPredictor.prepared(
        data.ratings, data.user_vectors, data.item_vectors
    )
    data.timed_requests.repartition(3).write.parquet(f"{tmp_path}/in")
    requests_df = request_stream(spark, f"{tmp_path}/in", files_per_batch=1)
    query = serving.serve_predictions(
        requests_df, predictor, f"{tmp_path}/out", every="50 milliseconds"
    )
    query.processAllAvailable()
    query.stop()
    assert_same_rows(
        read_table(spark, tmp_path / "out"), predictor.predict_each(data.timed_requests)
    )


def test_online_learning_applies_each_batch_exactly_once(spark, tmp_path, feed, model):
    save_model(model, f"{tmp_path}/out")
    feed(serving.learn_online)
    changes = diff_model_versions(spark, f"{tmp_path}/out", since=1).select(
        "side", "id", "model_version", "status"
    )
    assert_same_rows(
        changes,
        [
            ("user", 1, 3, "moved"),
            ("user", 2, 3, "new"),
            ("item", 10, 3, "moved"),
            ("item", 20, 3, "new"),
        ],
    )


def test_each_online_model_version_reduces_holdout_error(
    spark, sample_folder, tmp_path
):
    data = Dataset(spark, sample_folder)
    is_holdout = "pmod(hash(user_id, item_id), 4) = 0"
    data.new_ratings.filter(f"NOT {is_holdout}").repartition(2).write.parquet(
        f"{tmp_path}/in"
    )
    save_model(data.model, f"{tmp_path}/model")
    stream = rating_stream(spark, f"{tmp_path}/in", files_per_batch=1)
    serving.learn_online(stream, f"{tmp_path}/model").awaitTermination()
    models = (load_model(spark, f"{tmp_path}/model", version) for version in (1, 2, 3))
    errors = [
        mean_squared_error(
            compute_pair_errors(data.new_ratings.filter(is_holdout), model)
        )
        .first()
        .row_mse
        for model in models
    ]
    assert errors[0] > errors[1] > errors[2]
