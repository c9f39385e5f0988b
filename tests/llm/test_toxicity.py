import numpy as np
import pyarrow as pa
import pytest

from tasteloom.llm import queries
from tasteloom.llm.toxicity import (
    compute_bigram_probabilities,
    estimate_ngram_levels,
    score_toxicity,
    train_toxicity_model,
    hash_word_bigrams,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed, insult="grumpkin"):
    # The insult is synthetic test data.
    return f" {insult} ".join(generate_text(4 * seed + part, 15) for part in range(4))


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(seed) if seed % 4 == 0 else generate_text(1000 + seed, 60)
        for seed in range(120)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(121)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, None, (None, "no id")])
    )
    return train_toxicity_model(
        docs, with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA))
    )


def test_word_probabilities_sum_to_one_per_class():
    bigrams, bounds = hash_word_bigrams(
        pa.array(
            [
                generate_text(0, 400),
                " ".join(make_toxic_text(seed) for seed in range(9)),
            ]
        )
    )
    keys, counts = np.unique(
        2 * bigrams + np.repeat([0, 1], np.diff(bounds)), return_counts=True
    )
    levels = estimate_ngram_levels(keys >> 1, keys & 1, counts)
    vocabulary = levels[0][0]
    for context in (bigrams[5] >> 31, bigrams[-1] >> 31, 12345):
        probabilities = compute_bigram_probabilities(
            levels, context << 31 | np.append(vocabulary, 7)
        )
        assert probabilities[:-1].sum(axis=0) + probabilities[-1] * (
            2**31 - len(vocabulary)
        ) == pytest.approx([1, 1], abs=1e-5)


def test_flags_insult_variants_but_not_neutral_text(spark, model):
    texts = [
        make_toxic_text(500),
        make_toxic_text(501, "GRUMPKINISH!"),
        generate_text(502, 60),
        "wholly unseen vocabulary here",
    ]
    assert [
        row.score >= 0.5
        for row in score_toxicity(make_documents(spark, texts), model).collect()
    ] == [1, 1, 0, 0]


def test_scores_edge_case_rows(spark, model):
    text_with_toxic_suffix = (
        generate_text(1, 100_000)
        + " "
        + " ".join(make_toxic_text(seed) for seed in range(6000))
    )
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, (None, text_with_toxic_suffix, None)],
        )
    )
    *edge_case_rows, long_row = score_toxicity(docs, model).collect()
    assert len(edge_case_rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= row.score < 0.5 for row in edge_case_rows
    )
    assert (
        0.5 < long_row.score <= 1
        and long_row.toxic_log_likelihood > long_row.ordinary_log_likelihood
    )


def test_untrained_model_predicts_non_toxic(spark):
    untrained = train_toxicity_model(
        make_documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert (
        score_toxicity(make_documents(spark, [make_toxic_text(0)]), untrained)
        .first()
        .score
        < 0.5
    )
    assert score_toxicity(make_documents(spark, []), untrained).collect() == []


def test_held_out_accuracy(spark, sample_folder, sample_docs, sample_labels):
    rows = collect_by_doc_id(queries.document_toxicity(spark, sample_folder))
    assert rows.keys() == sample_docs.keys()
    outcomes = [
        (label["toxic"], rows[doc_id].predicted)
        for doc_id, label in sample_labels.items()
        if rows[doc_id].held_out
    ]
    assert np.mean([predicted for toxic, predicted in outcomes if toxic]) >= 0.75
    assert np.mean([predicted for toxic, predicted in outcomes if not toxic]) <= 0.03
