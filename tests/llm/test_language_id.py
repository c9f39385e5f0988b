from collections import Counter
from math import log2
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tasteloom.llm import queries
from tasteloom.llm.language_id import (
    compute_code_lengths,
    build_context_tree,
    identify_language,
    train_language_model,
)
from tasteloom.llm.texts import Texts
from tests.llm.support import (
    FINNISH_SYLLABLES,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

TRAINING = {
    "en": [generate_text(seed, 40) for seed in range(5)],
    "fi": [generate_text(seed, 40, FINNISH_SYLLABLES) for seed in range(5)],
}


def reference_ppm(corpus, text, max_context):
    """Return the code length in bits under prediction by partial matching, with method C escapes and exclusions."""
    pad, bits = b"\xff" * max_context, 0
    corpus, text = [pad + doc.encode() for doc in corpus], pad + text.encode()
    for pos in range(max_context, len(text)):
        excluded = set()
        for depth in range(max_context, -1, -1):
            context = text[pos - depth : pos]
            counts = Counter(
                t[i]
                for t in corpus
                for i in range(max_context, len(t))
                if t[i - depth : i] == context
            )
            total = sum(n for byte, n in counts.items() if byte not in excluded) + len(
                counts
            )
            if text[pos] in counts:
                bits -= log2(counts[text[pos]] / total)
                break
            bits -= log2(len(counts) / total) if counts else 0
            excluded |= set(counts)
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    rows = [(None, text, lang) for lang, texts in TRAINING.items() for text in texts]
    return train_language_model(
        with_conflicting_columns(
            make_documents(
                spark, [*rows, *rows, (1, None, "xx"), (2, "no label", None)]
            )
        )
    )


def test_code_lengths_match_reference_ppm(spark, model):
    texts = {
        "en": generate_text(99, 12) + " zq!",
        "fi": "Ω " + generate_text(99, 12, FINNISH_SYLLABLES),
    }
    for row in identify_language(
        make_documents(spark, [(0, text, lang) for lang, text in texts.items()]), model
    ).collect():
        assert row.lang_pred == row.lang and row.score > 0.99
        assert row.code_bits == pytest.approx(
            reference_ppm(TRAINING[row.lang], row.text, model.max_context)
        )


@pytest.mark.parametrize("context", [b"the", b"zzh", b"\xff\xff\xff", b"???"])
def test_next_byte_probabilities_sum_to_one(context):
    tree = build_context_tree(
        *np.unique(
            Texts.of(pa.array(TRAINING["en"])).byte_grams(4), return_counts=True
        ),
        3,
    )
    assert np.exp2(
        -compute_code_lengths(tree, (int.from_bytes(context) << 8) + np.arange(256))
    ).sum() == pytest.approx(1)


def test_handles_edge_case_documents(spark, model):
    long_text = (
        generate_text(1, 500) + " " + generate_text(2, 250_000, FINNISH_SYLLABLES)
    )
    docs = with_conflicting_columns(
        make_documents(
            spark, [*EDGE_CASE_TEXTS, (None, long_text, None), (0, "the"), (0, "the")]
        )
    )
    rows = identify_language(docs, model).collect()
    assert [row.text for row in rows if row.lang_pred == "und"] == [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "12 34 !?",
    ]
    assert [row.lang_pred for row in rows[-3:]] == ["fi", "en", "en"]
    assert all(0 <= row.score <= 1 and row["a.b"] == "extra" for row in rows)


def test_breaks_language_ties_alphabetically(spark):
    tied_model = train_language_model(
        make_documents(spark, [(0, "same", "b"), (1, "same", "a")])
    )
    assert identify_language(make_documents(spark, ["same"]), tied_model).select(
        "lang_pred", "score"
    ).first() == ("a", 0.5)


def test_handles_empty_tables(spark):
    empty_model = train_language_model(make_documents(spark, []))
    assert (
        identify_language(make_documents(spark, ["text"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_language(make_documents(spark, []), empty_model).collect() == []


def test_held_out_accuracy(spark, sample_folder, sample_docs):
    rows = collect_by_doc_id(queries.document_languages(spark, sample_folder))
    assert {key: row.held_out for key, row in rows.items()} == {
        key: crc32(b"%d" % key) % 3 == 1 for key in sample_docs
    }
    assert (
        np.mean(
            [
                row.lang_pred == sample_docs[key]["lang"]
                for key, row in rows.items()
                if row.held_out
            ]
        )
        > 0.97
    )
