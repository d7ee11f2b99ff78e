"""Shared DataFrame and vocabulary fixtures for the LLM tests."""

from collections.abc import Callable
from functools import partial

import pytest
from pyspark.sql import DataFrame

from labtally.llm.pieces import PieceVocabulary
from tests.llm.corpus import documents, edge_case_rows


@pytest.fixture(scope="session")
def table(spark) -> Callable[[list], DataFrame]:
    return partial(documents, spark)


@pytest.fixture(scope="session")
def odd_documents(spark, table, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    table(edge_case_rows()).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def sample(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def pieces() -> PieceVocabulary:
    return PieceVocabulary.load()
