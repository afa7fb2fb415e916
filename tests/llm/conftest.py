"""Small corpus fixtures shared by the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from martwright.llm.queries import get_default_tokenizer_path
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
)


@pytest.fixture(scope="session")
def texts(table):
    """Return a factory that creates a documents DataFrame from a list of texts, with IDs starting at 0."""
    return lambda documents: table(
        "doc_id LONG, text STRING", list(enumerate(documents))
    )


@pytest.fixture(scope="session")
def odd_docs(table) -> DataFrame:
    """Return documents with nulls, blanks, a very long text, ties, duplicates and columns named like internal ones."""
    return table(DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture(scope="session")
def no_docs(table) -> DataFrame:
    return table(DOCUMENT_SCHEMA, [])


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_default_tokenizer_path())
