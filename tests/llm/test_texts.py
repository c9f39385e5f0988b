import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tasteloom.llm.arrays import merge_spans, concat_ranges
from tasteloom.llm.blocks import ROW_BYTES, Blocks
from tasteloom.llm.sampling import select_text_metadata, sample_training_texts
from tasteloom.llm.texts import NOT_SPACE, Texts
from tasteloom.session import scratch_table
from tests.llm.support import make_documents, generate_text

text_lists_strategy = st.lists(
    st.none() | st.text("ab \né\x00", max_size=30), max_size=6
)


@settings(deadline=None)
@given(text_lists_strategy)
def test_shingle_hashes_match_iff_words_match(texts):
    shingles = Texts.of(pa.array(texts, pa.string())).words(NOT_SPACE).shingles(3)
    words = [re.findall(r"[^ \n]+", text or "") for text in texts]
    expected = [
        [tuple(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))]
        for tokens in words
    ]
    flat = [shingle for doc_shingles in expected for shingle in doc_shingles]
    assert shingles.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(flat, shingles.hashes)))
        == len(set(flat))
        == len(set(shingles.hashes))
    )


@settings(deadline=None)
@given(text_lists_strategy, st.integers(1, 7))
def test_byte_grams_do_not_cross_text_boundaries(texts, order):
    padded = [b"\xff" * (order - 1) + (text or "").encode() for text in texts]
    expected = [
        int.from_bytes(text[i : i + order])
        for text in padded
        for i in range(len(text) - order + 1)
    ]
    assert (
        Texts.of(pa.array(["sliced off", *texts])[1:]).byte_grams(order).tolist()
        == expected
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    merged_starts, merged_ends = merge_spans(starts, starts + lengths)
    assert concat_ranges(merged_starts, merged_ends - merged_starts).tolist() == sorted(
        set(concat_ranges(starts, lengths))
    )
    assert all(merged_starts[1:] > merged_ends[:-1])


def test_blocks_receive_corpus_wide_frequencies(spark):
    texts = [generate_text(seed, 30) for seed in range(60)]

    def tokenize_block(block):
        words = block.texts.words(NOT_SPACE)
        return words, words.hashes

    def build_frequency_table(block, words, frequencies):
        frequency_lists = pa.ListArray.from_arrays(
            words.bounds, frequencies.astype(np.int64)
        )
        return pa.table({"doc_id": block.ids, "frequencies": frequency_lists})

    blocks = Blocks.deal(make_documents(spark, texts), block_bytes=1000)
    actual = dict(
        blocks.map_with_frequencies(
            tokenize_block,
            build_frequency_table,
            "doc_id long, frequencies array<long>",
        ).collect()
    )
    counts = Counter(" ".join(texts).split())
    assert actual == {
        doc_id: [counts[word] for word in text.split()]
        for doc_id, text in enumerate(texts)
    }


def test_sampling_fills_each_label_quota_with_distinct_texts(spark):
    rows = [(seed, generate_text(seed % 400, 20), "common") for seed in range(800)] + [
        (900, "a", "rare"),
        (901, "b", None),
    ]
    docs = make_documents(spark, rows)
    sample = sample_training_texts(
        docs,
        select_text_metadata(docs, col("lang").alias("label")),
        10_000,
        scratch_table,
    ).collect()
    common_texts = [row.text for row in sample if row.label == "common"]
    assert 5000 <= sum(len(text) + ROW_BYTES for text in common_texts) < 5300
    assert len(set(common_texts)) == len(common_texts)
    assert [row.text for row in sample if row.label != "common"] == ["a"]
