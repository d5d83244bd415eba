import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, dict]:
    """Return the sample documents keyed by doc_id."""
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}
