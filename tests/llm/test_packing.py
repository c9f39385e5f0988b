import os
import tracemalloc
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tasteloom.llm import queries
from tasteloom.llm.packing import (
    assemble_sequences,
    balance_windows,
    pack_windows,
    pack_documents,
)
from tasteloom.llm.texts import Texts
from tasteloom.llm.tokens import encode, read_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def sequence_lengths(chunks):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


@pytest.mark.parametrize(
    "without", [{}, {"ranks": {}}], ids=["with_ranks", "without_ranks"]
)
def test_encoding_by_distinct_words_matches_encoding_whole_texts(ids_of, without):
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        "　",
        "\x85",
        "\x1c",
        "a",
        "é",
        "'s",
        "'",
        "1",
        "…",
        "<|endoftext|>",
    ]
    parts += ["\r", "\x0b", "\x7f", "я", "Ω", "\u0301", "×", "the", "."]
    rng = np.random.default_rng(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choice(parts, rng.integers(12))) for _ in range(5000)),
    ]
    ids, bounds = encode(
        read_vocabulary(queries.get_tokenizer_path())._replace(**without),
        Texts.of(pa.array(texts)),
    )
    assert [ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])] == list(
        map(ids_of, texts)
    )


def test_encoding_peak_memory_is_proportional_to_output_size(ids_of):
    rows = ["", *(f"{number} a b c d e f g" * 100 for number in range(5_000)), None]
    vocabulary = read_vocabulary(queries.get_tokenizer_path())
    texts = Texts.of(pa.array(rows))
    tracemalloc.start()
    try:
        ids, bounds = encode(vocabulary, texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 2.5 * ids.nbytes
    assert all(
        ids[bounds[row] : bounds[row + 1]].tolist() == ids_of(rows[row])
        for row in (0, 1, 2_500, 5_000, 5_001)
    )


def test_rejects_tokenizer_that_merges_across_words():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_differencing_method_matches_textbook_partitions():
    assert [load for load, _ in balance_windows([8, 7, 6, 5, 4], 2)] == [14, 16]
    assert [load for load, _ in balance_windows([8, 7, 6, 5, 4], 3)] == [8, 11, 11]


def test_adds_windows_until_none_exceeds_capacity():
    assert [load for load, _ in pack_windows([6, 6, 6], 10)] == [6, 6, 6]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_assigns_each_chunk_to_one_window_within_capacity(lengths):
    windows = pack_windows(lengths, 20)
    assert sorted(chunk for _, chunks in windows for chunk in chunks) == list(
        range(len(lengths))
    )
    assert all(
        load == sum(lengths[chunk] for chunk in chunks) <= 20
        for load, chunks in windows
    )


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark, ids_of):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 30_000)]),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    packed = [
        pack_documents(df, queries.get_tokenizer_path(), 64, 7, 40_000)
        for df in (docs, docs.repartition(5))
    ]
    chunks = packed[0].collect()
    restored = defaultdict(list)
    expected = defaultdict(list)
    assert sorted(chunks, key=repr) == sorted(packed[1].collect(), key=repr)
    assert max(sequence_lengths(chunks)) == 64

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed[0], 64).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {64}
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        restored[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    for doc_id, text in rows:
        expected[doc_id] += [*ids_of(text), 7]
    assert restored == expected


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_documents(
            make_documents(spark, []), queries.get_tokenizer_path()
        ).collect()
        == []
    )


def test_sample_corpus_is_fully_packed_with_little_padding(
    spark, sample_folder, sample_texts, ids_of
):
    chunks = queries.packed_sequences(spark, sample_folder).collect()
    ids = {
        doc_id: np.array([*ids_of(text), 0], "<u4")
        for doc_id, text in sample_texts.items()
    }
    n_packed = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.doc_tokens) == (
            n_packed[chunk.doc_id],
            len(ids[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == crc32(
            ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        n_packed[chunk.doc_id] += chunk.length
    assert n_packed == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    lengths = sequence_lengths(chunks)
    assert max(lengths) == 1024 and np.mean(lengths) > 0.98 * 1024
