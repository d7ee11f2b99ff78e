"""Shared fixtures for the Spark session and source table directories."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from labtally.session import build_session
from labtally.sources.store import Store
from tests.messy import generate_messy_tables
from tests.tables import write_tables

pytest.register_assert_rewrite("tests.results")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A Spark session tuned for many small queries, where code generation takes longer than execution.

    Union output partitioning uses Spark's default, to match a caller-provided session.
    """
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.unionOutputPartitioning": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """The directory containing the sample tables in three sizes."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sources(tmp_path_factory) -> Callable[..., str]:
    """A factory that writes source tables to a new directory. Unspecified tables are empty, except for the tabs."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("sources"), **rows_by_table
    )


@pytest.fixture(scope="session")
def run(spark, sources) -> Callable[..., DataFrame]:
    """A helper that runs a report on source tables containing only the given rows."""
    return lambda report, **rows_by_table: report(spark, sources(**rows_by_table))


@pytest.fixture(scope="session")
def messy_sources(sources) -> str:
    return sources(**generate_messy_tables(seed=7))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def without_broadcasts(spark) -> SparkSession:
    """A session with automatic broadcast joins disabled, to simulate large dimension tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
