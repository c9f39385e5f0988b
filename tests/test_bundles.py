"""Tests for association rule mining, checked against brute-force itemset counts."""

from collections import Counter
from itertools import combinations

import numpy as np

from tasteloom.operators.bundles import mine_association_rules
from tests.support import LOG_SCHEMA, assert_same_rows, frame


def test_rules_match_brute_force_itemset_counts(spark):
    rng = np.random.default_rng(1)
    log = [
        (int(rng.integers(60)), int(rng.integers(7)) * 2**33, rng.integers(3, 6) / 1)
        for _ in range(500)
    ]
    log.append((99, 5, 5.0))
    latest_ratings = {(user, item): rating for user, item, rating in log}
    liked_pairs = sorted(pair for pair, rating in latest_ratings.items() if rating >= 4)
    baskets = [
        [item for rater, item in liked_pairs if rater == user]
        for user in {user for user, _ in liked_pairs}
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 8)
        for itemset in combinations(basket, size)
    )
    expected = []
    for itemset, n_users in counts.items():
        for consequent in itemset if len(itemset) > 1 and n_users >= 5 else ():
            antecedent = tuple(item for item in itemset if item != consequent)
            confidence = n_users / counts[antecedent]
            expected.append(
                (
                    antecedent,
                    consequent,
                    n_users,
                    confidence,
                    confidence * len(baskets) / counts[consequent,],
                )
            )
    assert max(len(antecedent) for antecedent, *_ in expected) >= 3

    rules = mine_association_rules(
        frame(spark, LOG_SCHEMA, [(seq, *row) for seq, row in enumerate(log)]),
        min_users=5,
    )
    assert_same_rows(
        [(tuple(antecedent), *rest) for antecedent, *rest in rules.collect()], expected
    )


def test_basket_with_thousands_of_frequent_items_is_not_truncated(spark):
    n_items = 2_000
    liked_pairs = [(user, item) for item in range(n_items) for user in (-1, item)] + [
        (0, 1)
    ]
    ratings = frame(
        spark, LOG_SCHEMA, [(seq, *pair, 5.0) for seq, pair in enumerate(liked_pairs)]
    )
    lift = (n_items + 1) / 3
    assert_same_rows(
        mine_association_rules(ratings, min_users=2),
        [([0], 1, 2, 1.0, lift), ([1], 0, 2, 2 / 3, lift)],
    )
