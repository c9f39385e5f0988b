from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tasteloom.llm import queries
from tests.llm.support import EDGE_CASE_TEXTS, replace_random_words, generate_text

SQL_BY_QUERY = {
    queries.near_duplicate_groups: queries.NEAR_DUPLICATE_GROUPS_SQL,
    queries.benchmark_contamination: queries.BENCHMARK_CONTAMINATION_SQL,
}


@pytest.fixture
def odd_corpus(tmp_path):
    items = [generate_text(1, 20), "One", None, "?!", generate_text(1, 20)]
    near_duplicates = [
        replace_random_words(generate_text(0, 100), seed, seed % 5)
        for seed in range(10)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *(f"{generate_text(2, n)}, {items[0].upper()}" for n in (380, 381)),
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": range(7, 12), "text": items}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


@pytest.mark.parametrize("tables", ["sample_folder", "odd_corpus"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, tables):
    folder = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(SQL_BY_QUERY[query])
        actual = query(spark, folder)
        assert actual.columns == expected.columns
        assert Counter(map(tuple, actual.collect())) == Counter(expected.fetchall())
