import random
import re
from hashlib import sha256
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tasteloom.llm import queries
from tasteloom.llm.arrays import lengths_to_offsets
from tasteloom.llm.string_runs import (
    common_prefixes,
    front_code,
    front_decode,
    merge_runs,
)
from tasteloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def reference_substring_dedup(texts, length=50):
    """Return each text's byte size, removed spans and retained bytes, computed by brute force."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        text = (texts[doc_id] or "").encode()
        windows, keep_mask = [
            text[i : i + length] for i in range(len(text) - length + 1)
        ], bytearray(b"\x01" * len(text))
        for start, window in enumerate(windows):
            if window in seen:
                keep_mask[start : start + length] = bytes(length)
        seen.update(windows)
        results[doc_id] = (
            len(text),
            [run.span() for run in re.finditer(b"\x00+", keep_mask)],
            bytes(compress(text, keep_mask)),
        )
    return results


def collect_dedup_results(df):
    return {
        doc_id: (row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for doc_id, row in collect_by_doc_id(df).items()
    }


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(*[st.sampled_from([0, 1, 255])] * 4), max_size=8),
        min_size=1,
        max_size=7,
    )
)
def test_loser_tree_merges_sorted_runs_and_computes_common_prefixes(runs):
    matrices = [np.array(sorted(run), np.uint8).reshape(-1, 4) for run in runs]
    strings = np.concatenate(matrices)
    prefix_lengths = np.concatenate(list(map(common_prefixes, matrices)))
    suffixes = front_code(strings, prefix_lengths)
    assert np.array_equal(front_decode(suffixes, prefix_lengths, 4), strings)
    order, merged_prefix_lengths = merge_runs(
        suffixes.tobytes(),
        prefix_lengths,
        lengths_to_offsets(list(map(len, runs))).tolist(),
        4,
    )
    assert sorted(order) == list(range(len(strings)))
    assert strings[order].tolist() == sorted(strings.tolist())
    assert merged_prefix_lengths == common_prefixes(strings[order]).tolist()


@pytest.mark.parametrize(("length", "hot_anchor"), [(50, 50_000), (50, 6), (16, 20)])
def test_duplicate_overlapping_and_periodic_texts_match_brute_force(
    spark, length, hot_anchor
):
    rng = random.Random(0)
    base = generate_text(0, 150)
    passage = generate_text(1, 30)
    texts = [
        *[base] * 20,
        *(replace_random_words(base, seed, seed) for seed in range(25)),
        *(
            f"{generate_text(size, 5)}#{passage[size % 9 :][:size]}${generate_text(-size, 5)}"
            for size in range(10, 90)
        ),
        *(
            "".join(rng.choices("ab\x00é", [30, 2, 1, 1], k=rng.randrange(200)))
            for _ in range(60)
        ),
        *(
            unit * repeats
            for unit in ("a", "xy", "\x00")
            for repeats in (24, 25, 49, 50, 51, 300)
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    deduplicated = remove_repeated_passages(
        with_conflicting_columns(make_documents(spark, texts)),
        length,
        hot_anchor,
        block_bytes=8000,
    )
    assert collect_dedup_results(deduplicated) == reference_substring_dedup(
        dict(enumerate(texts)), length
    )


def test_handles_long_texts_and_edge_case_ids(spark):
    long_text = generate_text(0, 60_000)
    repeated_text = generate_text(1, 30) * 2
    texts = {
        2**40: long_text,
        -5: replace_random_words(long_text, 0, 900),
        7: repeated_text,
    }
    rows = [*texts.items(), (7, repeated_text), (7, None), (None, long_text)]
    assert collect_dedup_results(
        remove_repeated_passages(make_documents(spark, rows))
    ) == reference_substring_dedup(texts)


@pytest.mark.parametrize("texts", [[], [None], ["too short to repeat"]])
def test_handles_inputs_shorter_than_one_window(spark, texts):
    assert collect_dedup_results(
        remove_repeated_passages(make_documents(spark, texts))
    ) == reference_substring_dedup(dict(enumerate(texts)))


def test_sample_corpus_matches_brute_force(spark, sample_folder, sample_texts):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in reference_substring_dedup(
            sample_texts
        ).items()
    ]
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, sample_folder).collect()))
        == expected
    )
