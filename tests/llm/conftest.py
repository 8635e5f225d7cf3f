"""Shared corpus fixtures for the text operator tests."""

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    write_documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [], ", lang string, source string")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """A source folder whose documents table contains the edge-case rows."""
    folder = tmp_path_factory.mktemp("corpus")
    write_documents(
        folder / "documents.parquet",
        EDGE_CASE_ROWS,
        _metadata=["extra"] * len(EDGE_CASE_ROWS),
    )
    return str(folder)
