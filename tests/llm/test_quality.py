import random
import re
import string
from collections import Counter
from math import log

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tasteloom.llm import queries
from tasteloom.llm.kneser_ney import train_models, with_log_likelihood
from tasteloom.llm.quality import assess_quality, drop_low_quality, text_counts
from tasteloom.session import session_settings
from tests.llm.support import (
    FINNISH_SYLLABLES,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    word_pattern, text = re.compile(r"[^\x20\x09-\x0D]+"), text or ""
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text)
    return [
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def reference_kneser_ney(training_texts, text, order):
    """Return the log-likelihood of `text` using the textbook definition of interpolated modified Kneser-Ney."""

    def extract_ngrams(document):
        padded = b"\xff" * (order - 1) + document.encode().lower()
        return [padded[i : i + order] for i in range(len(padded) - order + 1)]

    counts = {
        order: Counter(
            ngram for document in training_texts for ngram in extract_ngrams(document)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def discount(length, count):
        n = Counter(counts[length].values())
        k = min(count, 3)
        estimate = n[1] and k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / (
            n[k] or 1e-9
        )
        return estimate if 0 < estimate < k else k / 2

    def probability(ngram):
        if not ngram:
            return 1 / 256
        context_counts = {
            other: n
            for other, n in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        }
        discounted_count = (
            context_counts[ngram] - discount(len(ngram), context_counts[ngram])
            if ngram in context_counts
            else 0
        )
        backoff_mass = sum(discount(len(ngram), n) for n in context_counts.values())
        return (
            (discounted_count + backoff_mass * probability(ngram[1:]))
            / sum(context_counts.values())
            if context_counts
            else probability(ngram[1:])
        )

    return sum(log(probability(ngram)) for ngram in extract_ngrams(text))


def test_text_counts_match_reference_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "a b\n\n \n \na b\na b\r\n<#>",
        "1 2 3 4 5 x 1 2 3 4 5",
        "a b c d",
    ]
    rows = (
        make_documents(spark, [*texts, *texts, generate_text(0, 250_000)])
        .withColumn("counts", text_counts())
        .collect()
    )
    assert [[row.counts[name] for name in COUNT_COLUMNS] for row in rows] == [
        reference_counts(row.text) for row in rows
    ]


def test_likelihoods_match_reference_with_and_without_broadcast(spark):
    training_texts = {
        0: [generate_text(0, 80), generate_text(1, 30)],
        1: [generate_text(2, 80, FINNISH_SYLLABLES)],
        2: [],
    }
    rows = [
        (model_id, text)
        for model_id, texts in training_texts.items()
        for text in [*texts, None]
    ]
    models = train_models(make_documents(spark, rows), col("doc_id"), 4)
    assert all(row.hashes == sorted(row.hashes) for row in models.arrays.collect())

    scored_with_counts = with_log_likelihood(
        make_documents(spark, rows), col("doc_id"), models
    ).withColumn("counts", text_counts())
    assert (
        scored_with_counts._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )

    cases = [
        (model_id, text)
        for model_id in training_texts
        for text in (generate_text(3, 4).title(), "kä zq", "", None)
    ]
    expected = {
        case: (
            reference_kneser_ney(training_texts[case[0]], case[1], 4)
            if case[1]
            else None
        )
        for case in cases
    }
    for threshold in ("1m", "-1"):
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            scored = with_log_likelihood(
                with_conflicting_columns(make_documents(spark, cases * 2)),
                col("doc_id"),
                models,
            ).collect()
        assert len(scored) == 2 * len(cases)
        assert {
            (row.doc_id, row.text): row.log_likelihood for row in scored
        } == pytest.approx(expected)


def test_partitioned_or_replicated_model_arrays_match_broadcast_likelihoods(spark):
    models = train_models(
        make_documents(spark, [generate_text(0, 20)]), lit(0).cast("long"), 2
    )
    docs = make_documents(
        spark,
        [*EDGE_CASE_TEXTS, *(generate_text(seed % 40, 100) for seed in range(60))],
    )

    def collect_likelihoods(block_bytes):
        scored = with_log_likelihood(docs, lit(0).cast("long"), models, block_bytes)
        return {row.doc_id: row.log_likelihood for row in scored.collect()}

    broadcast_likelihoods = collect_likelihoods(1 << 20)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_likelihoods(256) == pytest.approx(broadcast_likelihoods)


def test_applies_upper_and_lower_perplexity_bounds_per_language(spark):
    rng = random.Random(0)
    clean_rows = [(seed, generate_text(seed, 400), "en") for seed in range(60)] + [
        (70, generate_text(70, 400), "en")
    ] * 90
    clean_rows += [
        (100 + seed, generate_text(seed, 400, FINNISH_SYLLABLES), None)
        for seed in range(60)
    ] + [(None, generate_text(71, 400), "rare")]
    # Synthetic low-quality texts: gibberish, mislabelled language, symbol noise and filler.
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(400)
    )
    filler = " ".join(rng.choices("th e an d ing er ou".split(), k=400))
    low_quality_texts = [
        gibberish,
        generate_text(1, 400, FINNISH_SYLLABLES),
        generate_text(80, 400).replace(" ", " | "),
        filler,
        "spam and eggs " * 50,
    ]
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [*clean_rows, *enumerate([*low_quality_texts, *EDGE_CASE_TEXTS], 200)],
        )
    )

    rows = collect_by_doc_id(assess_quality(docs).filter("doc_id >= 200"))
    assert all(
        rows[doc_id].log_perplexity > rows[doc_id].band_high
        for doc_id in (200, 201, 202)
    )
    assert rows[203].log_perplexity < rows[203].band_low
    assert [doc_id for doc_id in sorted(rows) if not rows[doc_id].base_failed] == [
        200,
        201,
        202,
        203,
    ]
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns and Counter(
        row[:3] for row in filtered.collect()
    ) == Counter(clean_rows)


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(make_documents(spark, [])).collect() == []


def test_keeps_high_quality_and_drops_most_low_quality_sample_documents(
    spark, sample_folder, sample_texts, sample_labels
):
    rows = collect_by_doc_id(queries.document_quality(spark, sample_folder))
    assert rows.keys() == sample_texts.keys()
    for doc_id, row in rows.items():
        assert [row[name] for name in COUNT_COLUMNS] == reference_counts(
            sample_texts[doc_id]
        )
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
    outcomes = [
        (label["quality"], rows[doc_id].kept)
        for doc_id, label in sample_labels.items()
        if not rows[doc_id].base_failed
    ]
    assert (
        np.mean([kept for is_high_quality, kept in outcomes if is_high_quality]) > 0.99
    )
    assert (
        np.mean([kept for is_high_quality, kept in outcomes if not is_high_quality])
        < 0.5
    )
