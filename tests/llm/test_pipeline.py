from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tasteloom.session import scratch_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

QUESTION = generate_text(1000, 20)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def make_corpus(spark, rows):
    return make_documents(spark, rows).withColumns(
        {"source": lit(None).cast("string"), "n_chars": length("text")}
    )


def test_each_stage_processes_previous_stage_output(spark, folder):
    # The email address is synthetic test data.
    texts = [
        generate_text(0, 90),
        replace_random_words(generate_text(0, 90), 0, 1),
        f"{generate_text(2, 50)} {QUESTION}",
        f"{generate_text(3, 50)} jo@example.org",
    ]
    rows = [
        *texts,
        generate_text(4, 20_000),
        *EDGE_CASE_TEXTS,
        (0, texts[0]),
        (None, generate_text(5, 50), None),
    ]
    docs = input_docs = with_conflicting_columns(make_corpus(spark, rows))
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = scratch_table(stage(spark, docs, folder))
        assert docs.dtypes == input_docs.dtypes
        id_counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))
    assert id_counts_by_stage == list(
        map(
            Counter,
            [
                [0, 0, 1, 2, 3, 4, None],
                [0, 2, 3, 4, None],
                [0, 3, 4, None],
                [0, 3, 4, None],
            ],
        )
    )
    assert docs.filter(
        "contains(text, 'jo@example.org') OR n_chars != length(text)"
    ).isEmpty()
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {chunk.doc_id for chunk in chunks} == {0, 3, 4, None}


def test_pipeline_handles_empty_corpus(spark, folder):
    make_corpus(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, folder).collect() == []
