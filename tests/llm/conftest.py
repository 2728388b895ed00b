from __future__ import annotations

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm import corpora


@pytest.fixture(scope="session")
def sample_corpus(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("odd-corpus")
    return corpora.write_corpus(
        folder,
        corpora.edge_case_rows(),
        corpora.EDGE_CASE_URLS,
        corpora.edge_case_vectors(),
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpora.write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample_corpus", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def docs(spark: SparkSession) -> Callable[[Iterable[tuple]], DataFrame]:
    return lambda rows: spark.createDataFrame(corpora.documents(rows))
