import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tasteloom.llm import queries
from tasteloom.llm.arrays import lengths_to_offsets, mix64
from tasteloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_components,
)
from tasteloom.llm.parity_sketch import Threshold, build_pigeonhole_keys
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def reference_duplicate_groups(texts, similarity=0.75, width=5):
    words = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    starts = {
        doc_id: range(max(len(tokens) - width + 1, bool(tokens)))
        for doc_id, tokens in words.items()
    }
    shingles = {
        doc_id: {b" ".join(tokens[i : i + width]) for i in starts[doc_id]}
        for doc_id, tokens in words.items()
    }
    labels = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        sizes = sorted((len(shingles[left]), len(shingles[right])))
        if labels[left] != labels[right] and sizes[0] >= similarity * sizes[1] > 0:
            overlap = len(shingles[left] & shingles[right])
            if overlap >= similarity * (sum(sizes) - overlap):
                low, high = sorted((labels[left], labels[right]))
                labels = {
                    doc_id: low if label == high else label
                    for doc_id, label in labels.items()
                }
    return sorted(
        (doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles
    )


def collect_components(df):
    return sorted(map(tuple, df.collect()))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(1, 12), min_size=1), min_size=2, max_size=12),
    st.integers(1, 30),
    st.booleans(),
)
def test_similar_sets_share_a_key_even_with_skewed_hashes(seeds, scale, skewed):
    sets = [
        {element * scale + offset for element in seed for offset in range(scale)}
        for seed in seeds
    ]
    counts = Counter(element for elements in sets for element in elements)
    threshold = Threshold.of(0.75)
    sets = [
        elements
        for elements in sets
        if threshold.can_link(
            len(elements), sum(counts[element] > 1 for element in elements)
        )
    ]
    shared = [
        [element for element in elements if counts[element] > 1] for elements in sets
    ]
    flat = np.array([element for elements in shared for element in elements], int)
    sizes = (np.array(list(map(len, lists)), int) for lists in (shared, sets))
    frequencies = np.array([counts[element] for element in flat], np.uint16)
    keys, n_keys = build_pigeonhole_keys(
        mix64(flat) << 16 * skewed, frequencies, *sizes, threshold
    )
    sets_with_keys = zip(sets, np.split(keys, lengths_to_offsets(n_keys)[1:-1]))
    for (left, left_keys), (right, right_keys) in combinations(sets_with_keys, 2):
        assert 4 * len(left & right) < 3 * len(left | right) or set(left_keys) & set(
            right_keys
        )


def test_clusters_chains_and_borderline_pairs_match_brute_force(spark):
    base = generate_text(0, 120)
    passage = generate_text(1, 80)
    chain_words = generate_text(2, 400).split()
    texts = [
        *[base] * 60,
        *(replace_random_words(base, seed, seed % 7) for seed in range(150)),
        *(f"{passage} {generate_text(100 + seed, seed)}" for seed in range(5, 60)),
        *(" ".join(chain_words[start : start + 70]) for start in range(0, 300, 8)),
        *(
            " ".join(generate_text(200 + size, 40).split()[: size + extra])
            for size in range(1, 30)
            for extra in (0, 1, 3, 6)
        ),
        *EDGE_CASE_TEXTS * 2,
        base.upper().replace(" ", "\t\n"),
    ]
    random.Random(0).shuffle(texts)
    components = find_near_duplicate_components(
        with_conflicting_columns(make_documents(spark, texts)),
        tile_weight=20_000,
        block_bytes=20_000,
    )
    assert collect_components(components) == reference_duplicate_groups(
        dict(enumerate(texts))
    )


def test_small_overlapping_sets_match_brute_force_at_custom_threshold(spark):
    rng = random.Random(1)
    texts = {
        -i: " ".join(map(str, rng.sample(range(40), rng.randint(3, 9))))
        for i in range(400)
    }
    components = find_near_duplicate_components(
        make_documents(spark, list(texts.items())), 0.5, 1, tile_weight=9000
    )
    assert collect_components(components) == reference_duplicate_groups(texts, 0.5, 1)


def test_keeps_one_row_per_duplicate_group(spark):
    long_text = generate_text(0, 200_000)
    rows = [
        (3, long_text),
        (2, replace_random_words(long_text, 0, 50)),
        (5, "a b"),
        (5, "a b"),
        (6, "x"),
        (6, "y"),
        (None, "a b"),
        (7, None),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        [rows[1], (5, "a b"), (6, "y"), *rows[-2:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("similarity", [0.4, 1.1])
def test_rejects_out_of_range_thresholds(similarity):
    with pytest.raises(ValueError, match="threshold"):
        Threshold.of(similarity)


def test_sample_corpus_matches_brute_force(spark, sample_folder, sample_texts):
    assert collect_components(
        queries.near_duplicate_groups(spark, sample_folder)
    ) == reference_duplicate_groups(sample_texts)
