import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_docs(sample_folder):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def sample_texts(sample_docs):
    return {doc_id: row["text"] for doc_id, row in sample_docs.items()}


@pytest.fixture(scope="session")
def sample_labels(sample_folder):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_folder}/labels.parquet").to_pylist()
    }
