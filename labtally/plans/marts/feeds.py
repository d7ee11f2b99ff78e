"""Pass-throughs of the upstream snapshot feeds: all rows as received, without the location column."""

from pyspark.sql import DataFrame, SparkSession

from labtally.columns import DAY, DAY_UNIT_KEYS, L1, L2
from labtally.sources.schema import Fact, Table
from labtally.sources.warehouse import (
    OTD_FEED,
    REVENUE_FEED,
    SNAPSHOT_REVENUE_FEED,
    TAT_FEED,
    Warehouse,
)


def _define_passthrough_fact(name: str, feed: Table, *columns: str) -> Fact:
    return Fact(
        name, {column: feed.columns[column] for column in columns}, sources=(feed,)
    )


REVENUE_MART = _define_passthrough_fact(
    "daily_revenue_by_bu_l2",
    REVENUE_FEED,
    *DAY_UNIT_KEYS,
    "revenue",
    "invoice_count",
    "line_count",
    "qualifying_units"
)
REVENUE_SNAPSHOT = _define_passthrough_fact(
    SNAPSHOT_REVENUE_FEED.name, SNAPSHOT_REVENUE_FEED, *DAY_UNIT_KEYS, "revenue"
)
OTD_SNAPSHOT = _define_passthrough_fact(
    OTD_FEED.name, OTD_FEED, DAY, L2, "shipped_case_count", "on_time_case_count", L1
)
TAT_SNAPSHOT = _define_passthrough_fact(
    TAT_FEED.name, TAT_FEED, DAY, L2, "case_count", "tat_sum", L1
)


def revenue_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard's revenue feed with its invoice, line and unit counts, unfiltered."""
    return REVENUE_MART.shape(Warehouse(spark, data_dir).revenue_feed)


def revenue_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot profile's revenue feed, unfiltered."""
    return REVENUE_SNAPSHOT.shape(Warehouse(spark, data_dir).snapshot_revenue_feed)


def otd_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upstream counts of shipped and on-time cases, unfiltered."""
    return OTD_SNAPSHOT.shape(Warehouse(spark, data_dir).otd_feed)


def tat_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upstream turnaround sums and case counts, unfiltered."""
    return TAT_SNAPSHOT.shape(Warehouse(spark, data_dir).tat_feed)
