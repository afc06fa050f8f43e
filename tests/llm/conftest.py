import pytest

from tests.llm.support import EDGE_CASE_TEXTS, read_column_by_id, prose, write_corpus


@pytest.fixture(scope="session")
def mixed_texts(sample_dir):
    """Return texts by ID: sample documents, edge cases, duplicates and one longer than a batch."""
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(0, 200_000)]
    return read_column_by_id(sample_dir, "documents", "text") | dict(
        enumerate(texts, start=-100)
    )


@pytest.fixture(scope="session")
def mixed_dir(mixed_texts, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("mixed"), mixed_texts.items())
