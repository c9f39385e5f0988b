"""Tests for rating maps, co-ratings, k-core filtering, rater counts and rating manipulation detection."""

from collections import Counter
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from tasteloom.operators.co_ratings import find_co_rated_items
from tasteloom.operators.manipulation import (
    find_suspect_accounts,
    compute_trusted_item_means,
)
from tasteloom.operators.rating_graph import rating_core
from tasteloom.operators.ratings import build_rating_map_pages, build_rating_maps
from tasteloom.queries import audits, features, ratings
from tasteloom.session import session_settings
from tasteloom.sources.dataset import RATING_SCHEMA, Dataset
from tests.support import LOG_SCHEMA, assert_same_rows, database, frame, select


def test_rating_map_pages_are_bounded_and_cover_all_entries(spark, sample_folder):
    log = Dataset(spark, sample_folder).ratings
    pages = build_rating_map_pages(log, "item_id", page_entries=100).collect()
    entries = [
        (user, page.item_id, rating)
        for page in pages
        for user, rating in page.ratings.items()
    ]
    assert_same_rows(
        entries, select(sample_folder, "SELECT user_id, item_id, rating FROM latest")
    )
    assert max(len(page.ratings) for page in pages) <= 130
    expected_maps = (
        database(sample_folder)
        .sql(ratings.ITEM_RATING_MAP_SQL)
        .select("item_id, ratings")
        .fetchall()
    )
    assert_same_rows(build_rating_maps(log, "item_id", page_entries=100), expected_maps)


@pytest.mark.parametrize("raters_per_task", [15, 10_000])
def test_co_ratings_are_consistent_across_pages_tasks_and_batches(
    spark, folder, raters_per_task
):
    expected = database(folder).sql(features.CO_RATING_ITEM_SIMILARITY_SQL).fetchall()
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}
    ):
        actual = find_co_rated_items(
            Dataset(spark, folder).ratings,
            stripe_items=6,
            raters_per_task=raters_per_task,
        )
        assert_same_rows(actual, [row[:4] for row in expected])


def test_co_ratings_include_most_active_raters(spark):
    active_user_ratings = [
        (user, item, 3.3 if item == 3 else float(user * item % 5))
        for user in range(1, 5)
        for item in range(1, 30)
    ]
    log = [
        (seq, *row)
        for seq, row in enumerate(
            [*active_user_ratings, (5, 1, 2.0), (5, 2, 5.0), (5, 3, 3.3)]
        )
    ]
    correlation = float(np.corrcoef([1, 2, 3, 4, 2], [2, 4, 1, 3, 5])[0, 1])
    assert_same_rows(
        find_co_rated_items(frame(spark, LOG_SCHEMA, log)),
        [(1, 2, 5, correlation), (1, 3, 5, None), (2, 3, 5, None)],
    )


def test_k_core_matches_iterative_pruning(spark, folder):
    edges, previous_edges = (
        select(folder, "SELECT user_id, item_id, rating FROM latest"),
        None,
    )
    while edges != previous_edges:
        user_degrees, item_degrees = Counter(row[0] for row in edges), Counter(
            row[1] for row in edges
        )
        edges, previous_edges = [
            row
            for row in edges
            if user_degrees[row[0]] >= 5 and item_degrees[row[1]] >= 5
        ], edges
    assert edges
    assert_same_rows(ratings.rating_core(spark, folder), edges)


def test_k_core_prunes_entire_dangling_chain(spark):
    core_edges = [(user, item) for user in (0, 1) for item in (0, 1)]
    chain_edges = [(user, item) for user in range(2, 9) for item in (user - 1, user)]
    log = frame(
        spark,
        LOG_SCHEMA,
        [
            (seq, *pair, 3.0)
            for seq, pair in enumerate(core_edges + chain_edges + chain_edges[-1:])
        ],
    )
    assert_same_rows(
        rating_core(log, min_ratings=2), [(*pair, 3.0) for pair in core_edges]
    )


def test_rater_estimates_are_within_tolerance_and_rating_counts_are_exact(
    spark, folder
):
    all_ratings_sql = "(FROM usable UNION ALL FROM new_usable)"
    exact_counts = select(
        folder,
        f"SELECT item_id, count(*), count(DISTINCT user_id) FROM {all_ratings_sql} GROUP BY ROLLUP (item_id)",
    )
    actual = {
        row.item_id: row[1:]
        for row in audits.approx_distinct_raters(spark, folder).collect()
    }
    assert actual == {
        item: (n_ratings, pytest.approx(n_raters, rel=0.03, abs=1))
        for item, n_ratings, n_raters in exact_counts
    }


@pytest.fixture(scope="module")
def attacked_log(spark):
    """Return a rating log of genuine users (ids below 1000) with varying rating bias, plus synthetic attacks."""
    rng = np.random.default_rng(8)
    item_quality, rows = np.r_[2.0, rng.normal(3.4, 0.6, 59)], []
    for user, user_bias in enumerate(rng.normal(0, 0.35, 1_000)):
        for item in rng.choice(60, rng.integers(1, 30), replace=False).tolist():
            rating = np.clip(
                np.rint(item_quality[item] + user_bias + rng.normal(0, 0.8)), 1, 5
            )
            rows.append((user, item, rating, rng.integers(60)))
    rows += [(1_001, item, 5.0, item) for item in range(20, 50)] + [
        (1_002, item, 1.0, item) for item in range(5, 17)
    ]
    rows += [(user, 0, 5.0, 33) for user in range(2_000, 2_040)]
    rows += [(999, 7, 5.0, 12)] * 200
    start = datetime(2025, 3, 3, tzinfo=UTC)
    log = [
        (seq, *row[:3], start + timedelta(days=int(row[3])))
        for seq, row in enumerate(rows)
    ]
    return frame(
        spark,
        RATING_SCHEMA,
        [*log, (-1, None, 1, 5.0, None), (-2, 1_002, 18, 1.0, None)],
    )


def test_detects_attackers_with_few_false_positives(attacked_log):
    suspects = find_suspect_accounts(attacked_log)
    actual = {row.user_id: (row.direction, row.pattern) for row in suspects.collect()}
    expected = {1_001: ("push", "one_sided"), 1_002: ("sink", "one_sided")}
    expected |= {user: ("push", "campaign") for user in range(2_000, 2_040)}
    assert {
        user: finding for user, finding in actual.items() if user >= 999
    } == expected
    assert len(actual) - len(expected) <= 3

    target_item = (
        compute_trusted_item_means(attacked_log, suspects).filter("item_id = 0").first()
    )
    assert target_item.mean_rating > 2.3 and target_item.trusted_mean == pytest.approx(
        2.0, abs=0.15
    )


def test_flags_accounts_with_only_one_star_ratings(spark, sample_folder):
    all_ratings_sql = "(FROM usable UNION ALL FROM new_usable)"
    users = select(
        sample_folder,
        f"SELECT user_id, max(rating) <= 1 AND count(DISTINCT item_id) >= 8 FROM {all_ratings_sql} GROUP BY 1",
    )
    suspects = {
        row.user_id
        for row in audits.detect_rating_manipulation(spark, sample_folder).collect()
    }
    assert {user for user, only_one_star in users if only_one_star} <= suspects
    assert 0 < len(suspects) < 0.01 * len(users)
