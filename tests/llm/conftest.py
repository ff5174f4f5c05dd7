from functools import partial

import pytest

from tests.llm import corpus


@pytest.fixture
def documents(spark):
    """Return a factory for ``(doc_id, text)`` DataFrames, with extra columns to expose name collisions."""
    return partial(corpus.table, spark, "doc_id bigint, text string")


@pytest.fixture
def pages(spark):
    return partial(corpus.table, spark, "page_id bigint, url string, html string")


@pytest.fixture
def embeddings(spark):
    return partial(corpus.table, spark, "vec_id bigint, embedding array<double>")
