"""Daily marts exposed as SQL views over the live sources, for ad hoc queries."""

from pyspark.sql import DataFrame, SparkSession

from labtally.plans.marts import feeds
from labtally.plans.marts.analog_digital import (
    bu_bookings_l2ad,
    bu_health_l2ad,
    bu_revenue_l2ad,
)
from labtally.plans.marts.bookings import bookings_daily_l2
from labtally.plans.marts.operations import (
    otd_daily_l2_ops,
    remake_daily_all_segments,
    remake_daily_l2_ops,
    tat_daily_l2_ops,
)
from labtally.plans.marts.parents import l1_daily_delivery, l1_daily_money
from labtally.rules import STANDARD_RULES, Rules

_COMPUTED_VIEWS = (
    otd_daily_l2_ops,
    tat_daily_l2_ops,
    remake_daily_l2_ops,
    remake_daily_all_segments,
    bookings_daily_l2,
    bu_health_l2ad,
    bu_revenue_l2ad,
    bu_bookings_l2ad,
    l1_daily_delivery,
    l1_daily_money,
)
_PASSTHROUGH_VIEWS = {
    feeds.REVENUE_MART: feeds.revenue_feed_rows,
    feeds.REVENUE_SNAPSHOT: feeds.revenue_snapshot_rows,
    feeds.OTD_SNAPSHOT: feeds.otd_snapshot_rows,
    feeds.TAT_SNAPSHOT: feeds.tat_snapshot_rows,
}


def register_views(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD_RULES
) -> None:
    """Register each daily mart as a temporary view with the same name.

    Views are evaluated lazily, and filters on day and business unit are pushed down to the scan.
    """
    for build_mart in _COMPUTED_VIEWS:
        build_mart(spark, data_dir, rules=rules).createOrReplaceTempView(
            build_mart.__name__
        )
    for table, read_feed in _PASSTHROUGH_VIEWS.items():
        read_feed(spark, data_dir).createOrReplaceTempView(table.name)


def query_views(
    spark: SparkSession, data_dir: str, *, sql: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Run a Spark SQL query over the daily marts."""
    register_views(spark, data_dir, rules)
    return spark.sql(sql)
