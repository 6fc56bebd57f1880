"""Fixtures for the corpus operator tests."""

import os

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import TextGenerator
from tickloom.llm.queries import TOKENIZER_FILE


@pytest.fixture
def writer() -> TextGenerator:
    return TextGenerator(7)


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str | None]:
    """Return the sample document texts keyed by ``doc_id``."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
