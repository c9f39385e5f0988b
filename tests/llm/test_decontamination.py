import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tasteloom.llm import queries
from tasteloom.llm.decontamination import drop_contaminated, measure_contamination
from tasteloom.llm.positional_index import build_index, find_phrases
from tasteloom.session import scratch_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_tokenize(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_contamination(rows, items):
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            items_by_ngram[words[start : start + 13]].add(item_id)
    lengths = set(map(len, items_by_ngram))
    for doc_id, text in rows:
        words = reference_tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in items_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= items_by_ngram[ngram]
        yield doc_id, len(words), len(hit_positions), sorted(item_ids - {None}), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_matches_regex_reference(spark, slop):
    rng = random.Random(slop)
    texts = [
        "".join(rng.choices("abcd", [9, 5, 2, 1], k=rng.randrange(40)))
        for _ in range(40)
    ]
    phrases = [
        "",
        "z",
        *("".join(rng.choices("abcd", k=rng.randint(1, 5))) for _ in range(30)),
    ]
    index = scratch_table(
        build_index(
            make_documents(spark, [" ".join(text) for text in texts]), segment_bytes=150
        )
    )
    phrases_df = spark.createDataFrame(
        list(enumerate(map(" ".join, phrases))), "phrase_id long, text string"
    )
    actual = find_phrases(
        index, phrases_df, scratch_table, slop, block_bytes=1500
    ).collect()
    expected = [
        (doc_id, phrase_id, *match.span(1))
        for doc_id, text in enumerate(texts)
        for phrase_id, phrase in enumerate(phrases)
        for match in re.finditer(f"(?=({'.*?'.join(phrase)}))", text)
        if 0 < len(match[1]) <= len(phrase) + slop
    ]
    assert (
        sorted(
            (row.doc_id, row.phrase_id, *span) for row in actual for span in row.spans
        )
        == expected
    )


def test_contamination_matches_reference_on_edge_cases(spark):
    question = generate_text(0, 30).split()
    items = [
        (10, " ".join(question)),
        (9, " ".join(question[5:25])),
        (9, "Short, item"),
        (3, None),
        (4, "?"),
    ]
    items += [(None, "nameless words"), (5, "ÜNÏ 漢字"), items[0]]
    texts = [
        " ".join(question[:12]),
        ", ".join(question[2:20]).upper(),
        f"{generate_text(1, 247)} {' '.join(question[:13])}",
        f"{generate_text(1, 248)} {' '.join(question[:13])}",
        f"{generate_text(2, 200_000)} {' '.join(question)}",
        "short",
        "item nameless-words ÜnÏ 漢字",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (None, "a short item"),
        (1, texts[1]),
        (1, "clean under a shared id"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    benchmark = with_conflicting_columns(spark.createDataFrame(items, ITEM_SCHEMA))
    expected = list(reference_contamination(rows, items))
    assert [is_contaminated for *_, is_contaminated in expected[:5]] == [
        False,
        True,
        True,
        False,
        False,
    ]
    assert sorted(
        map(tuple, measure_contamination(docs, benchmark).collect()), key=repr
    ) == sorted(expected, key=repr)

    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert Counter(row[:2] for row in clean_docs.collect()) == Counter(
        row for row, stats in zip(rows, expected) if not stats[-1]
    )


def test_handles_empty_tables(spark):
    no_items, one_item = (
        spark.createDataFrame(items, ITEM_SCHEMA) for items in ([], [(1, "a")])
    )
    assert measure_contamination(
        make_documents(spark, ["a b"]), no_items
    ).collect() == [(0, 2, 0, [], False)]
    assert measure_contamination(make_documents(spark, []), one_item).collect() == []


def test_contamination_matches_reference_on_sample_data(
    spark, sample_folder, sample_texts
):
    items = zip(
        *pq.read_table(f"{sample_folder}/benchmark.parquet").to_pydict().values()
    )
    expected = [
        (
            *counts,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, item_ids, is_contaminated in reference_contamination(
            sorted(sample_texts.items()), items
        )
    ]
    assert (
        sorted(
            map(tuple, queries.benchmark_contamination(spark, sample_folder).collect())
        )
        == expected
    )
