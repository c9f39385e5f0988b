"""End-to-end batch job tests, covering interruptions and reruns. All input files, including invalid lines, are synthetic."""

from datetime import date
from shutil import copytree

import pytest
from pyspark.mllib.recommendation import ALS

from tasteloom.cli import main
from tasteloom.operators.neighborhood import NeighborPredictor
from tasteloom.plans import updates
from tasteloom.plans.scoring import score_by_day
from tasteloom.queries import predictions
from tasteloom.queries import updates as update_queries
from tasteloom.sources.dataset import Dataset
from tasteloom.sources.text_formats import RATINGS, filter_valid_lines
from tasteloom.sources.versioned import VersionedTable, read_table
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, database, frame, select
from tests.test_neighborhood import (
    EXPECTED_PREDICTIONS,
    ITEM_FEATURES,
    RATING_LOG,
    PAIR_SCHEMA,
    USER_FEATURES,
)


@pytest.fixture
def inputs(spark, tmp_path):
    files = {
        "ratings": [
            "user,item,rating",
            *(f"{user:06},{item:08},{rating}" for user, item, rating in RATING_LOG),
        ],
        "user_features": [
            ",".join([*map(str, vector), f"{id_:06}.jpg"])
            for id_, vector in USER_FEATURES.items()
        ],
        "item_features": [
            ",".join([f"img_{id_:08}.jpg", *map(str, vector)])
            for id_, vector in ITEM_FEATURES.items()
        ],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    frame(spark, PAIR_SCHEMA, EXPECTED_PREDICTIONS).write.parquet(
        f"{tmp_path}/requests"
    )
    return tmp_path


def run_cli(command, **options):
    flags = (
        f"--{name.replace('_', '-')}" + ("" if value is True else f"={value}")
        for name, value in options.items()
    )
    return main([command, *flags])


def test_predict_from_text_files_then_score_with_saved_model(spark, inputs):
    common_options = {"requests": inputs / "requests", "model": inputs / "model"}
    assert run_cli("score", output=inputs / "scored", **common_options) == 1
    assert (
        run_cli(
            "predict",
            input=inputs,
            output=inputs / "out",
            user_dims=2,
            item_dims=3,
            **common_options,
        )
        == 0
    )

    actual = read_table(spark, inputs / "out/predictions")
    assert_same_rows(
        actual.drop("als"),
        [
            (*pair, user_cf[0], item_cf[0])
            for pair, (user_cf, item_cf) in EXPECTED_PREDICTIONS.items()
        ],
    )
    unscored_pairs = {row[:2] for row in actual.filter("als IS NULL").collect()}
    assert unscored_pairs == {(6, 10), (4, 60), (99, 99), (None, 10), (1, None)}
    assert read_table(spark, inputs / "out/quarantine/ratings").collect() == [
        ("ratings", 1, "user,item,rating")
    ]
    # Only the pair rated both 1 and 4 cannot be fitted, and it accounts for 4 of the 11 joined rows.
    assert read_table(spark, inputs / "out/training_error").first()[0] == pytest.approx(
        4 * 1.5**2 / 11, abs=0.01
    )

    assert run_cli("score", output=inputs / "scored", **common_options) == 0
    assert_same_rows(
        read_table(spark, inputs / "scored"), actual.select("user_id", "item_id", "als")
    )


def test_train_rejects_existing_model_and_invalid_lines_in_strict_mode(inputs, capsys):
    options = {"input": inputs, "model": inputs / "model", "output": inputs / "out"}
    exit_codes = [
        run_cli("train", **options, **flags)
        for flags in ({"strict": True}, {}, {}, {"overwrite": True})
    ]
    assert exit_codes == [1, 0, 1, 0]
    assert "is in use" in capsys.readouterr().err


def test_validate_load_and_sample_commands(spark, inputs):
    assert run_cli("validate", input=inputs, output=inputs / "report") == 1
    accepted = {
        row.kind: row.accepted for row in read_table(spark, inputs / "report").collect()
    }
    assert accepted == {"ratings": False, "user_features": True, "item_features": True}

    assert run_cli("load", input=inputs, output=inputs / "out") == 0
    latest_ratings = [
        (*pair, float(rating))
        for pair, rating in {row[:2]: row[2] for row in RATING_LOG}.items()
    ]
    for table_name in ("ratings_by_user", "ratings_by_item"):
        assert_same_rows(read_table(spark, inputs / "out" / table_name), latest_ratings)

    assert run_cli("sample", input=inputs, output=inputs / "starter", draws=200) == 0
    sampled_rows = filter_valid_lines(RATINGS.read(spark, inputs / "starter")).collect()
    assert len(sampled_rows) == 200 and {row.item_id for row in sampled_rows} == set(
        ITEM_FEATURES
    )


def test_query_command_writes_result(spark, odd_folder, tmp_path):
    assert (
        run_cli("query", name="item_mean_rating", data=odd_folder, output=tmp_path) == 0
    )
    assert_same_rows(read_table(spark, tmp_path), select(odd_folder, "FROM means"))


def test_query_command_accepts_vector_dimensions(spark, tmp_path):
    tables = {
        "item_features": [(1, 1, [1, 0]), (2, 2, [3, 4])],
        "item_pairs": [(7, 1, 2)],
    }
    output = tmp_path / "out"
    assert (
        run_cli(
            "query",
            name="pair_similarity",
            data=write_tables(tmp_path, tables),
            output=output,
            item_dims=2,
        )
        == 0
    )
    assert read_table(spark, output).first().similarity == pytest.approx(0.8)


def test_legacy_mllib_model_is_converted_and_served(spark, inputs):
    legacy_model = ALS.train(
        spark.sparkContext.parallelize(RATING_LOG, 1),
        rank=3,
        iterations=1,
        blocks=1,
        seed=1,
    )
    legacy_model.save(spark.sparkContext, f"{inputs}/legacy")
    assert run_cli("convert", legacy=inputs / "requests", model=inputs / "model") == 1
    assert run_cli("convert", legacy=inputs / "legacy", model=inputs / "model") == 0
    assert (
        run_cli(
            "score",
            requests=inputs / "requests",
            model=inputs / "model",
            output=inputs / "out",
        )
        == 0
    )
    scores = {
        row[:2]: row.prediction for row in read_table(spark, inputs / "out").collect()
    }
    assert scores[2, 40] == pytest.approx(legacy_model.predict(2, 40))


def test_daily_scoring_skips_committed_days_and_retries_partial_write(
    spark, odd_folder, tmp_path
):
    data = Dataset(spark, odd_folder)
    predictor = NeighborPredictor.prepared(data.ratings, data.item_vectors)
    assert score_by_day(data.timed_requests, predictor, tmp_path, max_days=2) == [
        date(2025, 3, 3),
        date(2025, 3, 4),
    ]
    committed_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("version=[12]/*/*")
    }
    copytree(
        tmp_path / "version=2/request_day=2025-03-04",
        tmp_path / "version=3/request_day=2025-03-05",
    )

    def failing_merge(table, rows, label, original_merge=VersionedTable.merge):
        if label == "day 2025-03-07":
            raise InterruptedError
        original_merge(table, rows, label)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "merge", failing_merge)
        score_by_day(data.timed_requests, predictor, tmp_path)
    resumed_days = score_by_day(data.timed_requests, predictor, tmp_path)
    assert (resumed_days[0], resumed_days[-1]) == (date(2025, 3, 7), None)
    assert score_by_day(data.timed_requests, predictor, tmp_path) == []
    assert committed_mtimes == {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("version=[12]/*/*")
    }
    assert_same_rows(
        read_table(spark, tmp_path),
        database(odd_folder).sql(predictions.RESUME_DAILY_SCORING_SQL).fetchall(),
    )


def test_rating_upsert_is_idempotent(spark, odd_folder, tmp_path):
    data = Dataset(spark, odd_folder)
    updates.store_latest_ratings(data.ratings, tmp_path)
    first_run, second_run = (
        updates.merge_latest_ratings(data.new_ratings, tmp_path).collect()
        for _ in range(2)
    )
    assert {row.action for row in first_run} == {
        "inserted",
        "updated",
        "stale",
        "untouched",
    }
    assert {row.action for row in second_run} == {"stale", "untouched"}
    assert_same_rows([row[:4] for row in first_run], [row[:4] for row in second_run])


def test_item_mean_refresh_is_idempotent(spark, odd_folder, tmp_path):
    data = Dataset(spark, odd_folder)
    updates.store_item_means(data.ratings, tmp_path)
    expected = (
        database(odd_folder).sql(update_queries.REFRESH_ITEM_MEANS_SQL).fetchall()
    )
    for _ in range(2):
        assert_same_rows(
            updates.refresh_item_means(data.new_ratings, "june", tmp_path), expected
        )
    assert_same_rows(
        read_table(spark, tmp_path).drop("rating_sum"),
        [(row[0], *row[3:]) for row in expected],
    )


def test_rescoring_writes_only_changed_pairs(spark, odd_folder, tmp_path):
    data = Dataset(spark, odd_folder)
    stored_df = updates.store_predictions(
        data.requests, data.ratings, data.user_vectors, tmp_path
    )
    expected = {row[:2]: row[2:] for row in stored_df.collect()}
    changed_rows = updates.rescore_predictions(
        data.ratings, data.new_ratings, data.user_vectors, tmp_path
    ).collect()
    assert (
        0
        < spark.read.parquet(f"{tmp_path}/version=2").count()
        == len(changed_rows)
        < len(expected)
    )
    expected |= {row[:2]: row[4:] for row in changed_rows}
    assert_same_rows(
        read_table(spark, tmp_path),
        [(*pair, *prediction) for pair, prediction in expected.items()],
    )
    assert updates.rescore_predictions(
        data.ratings, data.new_ratings, data.user_vectors, tmp_path
    ).isEmpty()


def test_feature_store_upserts_latest_parsed_vector_only_if_valid(spark, tmp_path):
    stored_df = frame(
        spark,
        "seq bigint, item_id bigint, features array<double>",
        [(id_, id_, [1.0, 0.0]) for id_ in (1, 2, 3)],
    )
    (tmp_path / "delivery").write_text(
        "1.jpg,-2,0\n1.jpg,oops\n2.jpg,5,5\n2.jpg,0,0\n4.jpg,0,3\n5.jpg,1\n"
    )
    updates.store_item_features(stored_df, f"{tmp_path}/store", dims=2)
    first_run, second_run = (
        updates.merge_item_features(
            spark, f"{tmp_path}/delivery", f"{tmp_path}/store", tmp_path, dims=2
        )
        for _ in range(2)
    )
    expected = [(1, [-2.0, 0.0], "updated", 0.0), (2, [1.0, 0.0], "refused", None)]
    assert_same_rows(
        first_run,
        [
            *expected,
            (3, [1.0, 0.0], "untouched", None),
            (4, [0.0, 3.0], "inserted", None),
        ],
    )
    assert_same_rows(
        second_run.select("item_id", "features"),
        first_run.select("item_id", "features"),
    )
    quarantined_df = read_table(
        spark, tmp_path / "quarantine/unusable_item_features"
    ).select("line_no", "status")
    assert_same_rows(quarantined_df, [(4, "all_zero"), (6, "wrong_length")])
