"""Tests for similarity quantiles, style clustering and feature vector compression."""

import numpy as np
import pytest
from tasteloom.operators.styles import cluster_styles
from tasteloom.queries import features
from tests.support import frame, select_vectors, l2_normalize, vectors


def assert_quantiles_within_tolerance(quantiles, matrix):
    similarities = (matrix @ matrix.T + 1)[np.triu_indices(len(matrix), 1)] / 2
    assert [percentile for percentile, _ in quantiles] == [1, 5, 25, 50, 75, 95, 99]
    for percentile, value in quantiles:
        assert 100 * np.mean(similarities < value - 1e-9) <= percentile + 0.5
        assert 100 * np.mean(similarities <= value + 1e-9) >= percentile - 0.5


def test_user_and_item_similarity_quantiles_are_within_tolerance(spark, folder):
    rows = features.approx_similarity_quantiles(spark, folder).collect()
    for side in ("user", "item"):
        matrix = l2_normalize(
            np.array(list(select_vectors(folder, f"{side}_vectors").values()))
        )
        assert_quantiles_within_tolerance(
            [row[1:] for row in rows if row.side == side], matrix
        )


def test_style_clusters_are_compact_and_converged(spark, sample_folder):
    actual = features.cluster_item_styles(spark, sample_folder).toPandas()
    item_vectors = select_vectors(sample_folder, "item_vectors")
    assert sorted(actual.item_id) == sorted(item_vectors) and set(
        actual["style"]
    ) == set(range(12))
    matrix = l2_normalize(np.array([item_vectors[id_] for id_ in actual.item_id]))
    centroids = np.array(
        [matrix[actual["style"] == style].mean(axis=0) for style in range(12)]
    )
    distances = np.linalg.norm(matrix[:, None] - centroids, axis=2)
    assert actual.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(actual)), actual["style"]]
    )
    assert np.mean(distances.argmin(axis=1) == actual["style"]) >= 0.97
    assert (actual.distance**2).sum() <= 0.65 * (
        (matrix - matrix.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    ("n_distinct", "gap"), [(1, 1.0), (3, 1.0), (4, 1e-12), (6, 1e-12)]
)
def test_uses_as_many_clusters_as_distinct_vectors_allow(spark, n_distinct, gap):
    matrix = l2_normalize(
        np.array([[1, 1 + gap * min(row, n_distinct - 1)] * 20 for row in range(40)])
    )
    actual = cluster_styles(
        vectors(spark, "item_id", range(40), matrix), n_styles=4
    ).collect()
    assert len(actual) == 40 and len({row.style for row in actual}) == min(
        n_distinct, 4
    )


def test_compressed_vector_dot_products_match_truncated_svd(spark, folder):
    rows = features.compress_features(spark, folder).collect()
    for side in ("user", "item"):
        originals, actual = select_vectors(folder, f"{side}_vectors"), {
            row.id: row for row in rows if row.side == side
        }
        assert actual.keys() == originals.keys()
        u, singular_values, _ = np.linalg.svd(
            l2_normalize(np.array([*originals.values()])), full_matrices=False
        )
        n_dims = 1 + np.argmax(np.cumsum(singular_values**2) >= 0.95 * len(originals))
        expected = (u * singular_values)[:, :n_dims]
        compressed = np.array([actual[id_].features for id_ in originals])
        assert (
            {row.n_dims for row in actual.values()} == {n_dims} == {compressed.shape[1]}
        )
        assert np.allclose(compressed @ compressed.T, expected @ expected.T)
        assert np.allclose(
            [actual[id_].retained for id_ in originals], np.vecdot(expected, expected)
        )
