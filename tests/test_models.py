"""Tests for trained models, checked against closed-form solutions where available and simple baselines otherwise."""

from collections import defaultdict

import numpy as np
import pytest

from tasteloom.operators import factorization
from tasteloom.operators.factor_model import FactorModel
from tasteloom.operators.factorization import (
    AlsSettings,
    update_factors_incrementally,
    train_als,
)
from tasteloom.plans.training import promote_if_better
from tasteloom.sources.dataset import Dataset
from tasteloom.sources.model_store import load_model, model_table, save_model
from tasteloom.sources.versioned import read_table
from tests.support import LOG_SCHEMA, assert_same_rows, frame, select, vectors

TRAINING_ROWS_SQL = "SELECT user_id, item_id, rating FROM usable"
ITEM_MEAN_MSE_SQL = (
    "SELECT avg((rating - mean_rating) ** 2) FROM usable JOIN means USING (item_id)"
)


def reference_ridge(features, targets, penalty):
    features = np.array(features)
    return np.linalg.solve(
        features.T @ features + penalty * np.eye(features.shape[1]),
        features.T @ np.array(targets),
    )


def solve_side(rows, fixed_factors):
    """Run one ALS half-step on (id, other_id, rating) rows and return the factors and row counts by id."""
    samples_by_id = defaultdict(list)
    for id_, other_id, rating in rows:
        if other_id in fixed_factors:
            samples_by_id[id_].append((fixed_factors[other_id], rating))
    factors = {
        id_: reference_ridge(*zip(*samples), 0.01 * len(samples))
        for id_, samples in samples_by_id.items()
    }
    return factors, {id_: len(samples) for id_, samples in samples_by_id.items()}


def squared_error(factor_rows, ratings):
    factors = {(row.side, row.id): np.array(row.factors) for row in factor_rows}
    return np.mean(
        [
            (rating - factors["user", user] @ factors["item", item]) ** 2
            for user, item, rating in ratings
        ]
    )


def test_sums_solver_beats_item_mean_baseline(spark, sample_folder):
    model = train_als(Dataset(spark, sample_folder).ratings, AlsSettings(solver="sums"))
    mse = squared_error(
        model.to_rows().collect(), select(sample_folder, TRAINING_ROWS_SQL)
    )
    assert mse <= 0.5 * select(sample_folder, ITEM_MEAN_MSE_SQL)[0][0]


def test_sums_solver_tolerates_extreme_outlier_rating(spark):
    log = frame(
        spark,
        LOG_SCHEMA,
        [(seq, seq % 5, seq % 7, 3.0 if seq else 1e30) for seq in range(20)],
    )
    assert (
        train_als(log, AlsSettings(iterations=2, solver="sums")).to_rows().count() == 12
    )


def test_hot_item_and_large_rating_do_not_change_solver(spark, monkeypatch):
    monkeypatch.setattr(
        factorization,
        "alternate",
        lambda *_: pytest.fail("The data picked the solver."),
    )
    log = frame(
        spark,
        LOG_SCHEMA,
        [(seq, seq, 1, 3.0 if seq else 10_001.0) for seq in range(2_000)],
    )
    assert train_als(log, AlsSettings(iterations=2)).to_rows().count() == 2_001


def error_vs_item_mean_baseline(folder, predict_fn, table="usable"):
    """Return the ratio of the MSE of `predict_fn` to that of the item mean, skipping rows with a NaN prediction."""
    ratings = select(
        folder,
        f"SELECT user_id, item_id, rating, avg(rating) OVER (PARTITION BY item_id) FROM {table}",
    )
    squared_errors = np.square(
        [
            (rating - predict_fn(user, item), rating - mean)
            for user, item, rating, mean in ratings
        ]
    )
    return np.divide(*squared_errors[~np.isnan(squared_errors[:, 0])].sum(axis=0))


def test_model_is_promoted_only_if_strictly_better(spark, tmp_path):
    history = frame(
        spark, LOG_SCHEMA, [(seq, seq // 3, seq % 3, 4.0) for seq in range(8)]
    )
    new_ratings = frame(
        spark,
        LOG_SCHEMA,
        [(10, 2, 2, 1.0), (11, 2, 2, 4.0), (12, 0, 0, 1.0), (13, 7, 0, 2.0)],
    )
    old_model = FactorModel(
        *(
            vectors(spark, key, range(3), np.ones((3, 1)))
            for key in ("user_id", "item_id")
        )
    )
    model_path = f"{tmp_path}/served"
    settings = AlsSettings(rank=1, iterations=3)
    save_model(old_model, model_path)
    for promoted in (True, False):
        rows = promote_if_better(
            history, new_ratings, model_path, str(tmp_path), settings
        ).collect()
        assert len(rows) == 10 and {row.promoted for row in rows} == {promoted}
        assert {row[:2]: row.rating for row in rows if row.held_out} == {
            (2, 2): 4.0,
            (7, 0): 2.0,
        }
        decision = read_table(spark, tmp_path / "decision").first()
        assert (decision.n_pairs, decision.old_mse) == (
            1,
            9.0 if promoted else decision.new_mse,
        )
        assert model_table(spark, model_path).newest().version == 2
    assert_same_rows(
        load_model(spark, model_path, version=1).to_rows(), old_model.to_rows()
    )


def test_incremental_update_matches_hand_computed_factors(spark):
    model = FactorModel(
        vectors(spark, "user_id", [1, 2], np.array([[1.0], [3.0]])),
        vectors(spark, "item_id", [7, 8], np.ones((2, 1))),
    )
    updated = update_factors_incrementally(
        frame(spark, LOG_SCHEMA, [(1, 9, 7, 4.5), (2, None, 8, 1.0)]),
        model,
        inertia=1.0,
    )
    # The new user's factor starts at 2. The item factor increases by 2 * 2.5 / 5, then the user factor by 2 * 0.5 / 5.
    assert_same_rows(updated.to_rows(), [("item", 7, [2.0]), ("user", 9, [2.2])])


def test_incremental_update_clips_outlier_to_max_error(spark):
    model = FactorModel(
        *(vectors(spark, key, [1], np.ones((1, 1))) for key in ("user_id", "item_id"))
    )
    updated = update_factors_incrementally(
        frame(spark, LOG_SCHEMA, [(1, 1, 1, 1e9)]), model, inertia=1.0, max_error=4.0
    )
    # The item factor increases by 4 / 2, then the user factor by 3 * 4 / 10.
    assert_same_rows(updated.to_rows(), [("item", 1, [3.0]), ("user", 1, [2.2])])
