from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from twinsift.llm.queries import load_byte_vocabulary


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[dict]:
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_labels(sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def vocabulary():
    return load_byte_vocabulary()
