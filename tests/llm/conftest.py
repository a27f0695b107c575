"""Fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import functions as F

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    return corpora.write_tables(
        tmp_path_factory.mktemp("odd_corpus"), **corpora.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return corpora.write_tables(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def without_python(spark, monkeypatch):
    """Fail the test if the operator uses a Python UDF."""

    def reject_udf(*_, **__):
        raise AssertionError("This operator must use only Spark's own functions.")

    monkeypatch.setattr("pyspark.sql.udf._wrap_function", reject_udf)
    with pytest.raises(AssertionError):
        F.udf(lambda value: value, useArrow=False)("id")
