"""Spark session setup and helpers for running independent actions concurrently."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # In Spark 4.1, a union of reused shuffles can lose the partitioning that its plan relies on.
    "spark.sql.unionOutputPartitioning": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Cluster sizing is left to ``spark-submit`` and ``overrides``."""
    builder = SparkSession.builder.appName("labtally").config(
        map={**SETTINGS, **(overrides or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for SQL settings that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def parallel_map(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, so that their Spark jobs run concurrently.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently using :func:`parallel_map`."""
    parallel_map(spark, lambda step: step(), steps)
