"""Audits of late-arriving, duplicate and missing source data, and its effect on published metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally.columns import DAY, DAY_UNIT_KEYS, L2, LOCATION, MONTH, RECEIVED_DATE
from labtally.functions.calendar import month_start, utc_date
from labtally.functions.numbers import to_money, to_money_or_zero, ratio, sum_if
from labtally.operators.totals import sum_measures, get_measure_columns, union_by_name
from labtally.plans.marts.bookings import read_attributed_booking_lines
from labtally.rules import STANDARD_RULES, Rules
from labtally.sources.warehouse import (
    BOOKING_LINES,
    FEEDS,
    INVOICE_LINES,
    SHIPMENTS,
    Warehouse,
)

_BUSINESS_DATE_COLUMNS = {
    SHIPMENTS: DAY,
    INVOICE_LINES: DAY,
    BOOKING_LINES: RECEIVED_DATE,
}
_LINE_AMOUNT_COLUMNS = {BOOKING_LINES: "price_net", INVOICE_LINES: "line_revenue"}


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fact table's rows by the lag between business date and load date.

    This shows the lookback window a refresh needs, and how long published metrics keep changing.
    """
    warehouse = Warehouse(spark, data_dir)
    lag = F.col("lag")
    lag_counts = [
        warehouse.read(table)
        .groupBy(
            F.col(date_column).alias("day"),
            F.datediff(utc_date("loaded_at"), date_column).alias("lag"),
        )
        .agg(F.lit(table.name).alias("table_name"), F.count("*").alias("rows"))
        for table, date_column in _BUSINESS_DATE_COLUMNS.items()
    ]
    lag_band = (
        F.when(lag.isNull(), "undated")
        .when(lag < 0, "early")
        .when(lag == 0, "same_day")
        .when(lag <= 7, "within_week")
        .when(lag <= 31, "within_month")
        .otherwise("later")
    )
    row_count = F.sum("rows")
    return (
        union_by_name(*lag_counts)
        .groupBy("table_name", lag_band.alias("lag_band"))
        .agg(
            row_count.alias("row_count"),
            ratio(
                row_count, F.sum(row_count).over(Window.partitionBy("table_name"))
            ).alias("row_share"),
            F.count_distinct("day").alias("days_touched"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def repeated_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and amount of exact duplicate booking and invoice lines per month.

    The marts do not deduplicate these lines. Lines that only share an id are not duplicates.
    """
    warehouse = Warehouse(spark, data_dir)
    occurrences = F.col("count")
    monthly_totals = [
        warehouse.read(table)
        .groupBy(*table.columns)
        .count()
        .groupBy(
            F.lit(table.name).alias("table_name"),
            month_start(_BUSINESS_DATE_COLUMNS[table]),
            occurrences,
        )
        .agg(F.count("*").alias("lines"), F.sum(amount_column).alias("value"))
        for table, amount_column in _LINE_AMOUNT_COLUMNS.items()
    ]
    distinct_lines = F.col("lines")
    amount = to_money("value")
    return (
        union_by_name(*monthly_totals)
        .groupBy("table_name", MONTH)
        .agg(
            F.sum(distinct_lines * occurrences).alias("row_count"),
            F.sum(distinct_lines * (occurrences - 1)).alias("surplus_rows"),
            to_money_or_zero(F.sum(amount * occurrences)).alias("amount"),
            to_money_or_zero(F.sum(amount * (occurrences - 1))).alias("surplus_amount"),
        )
    )


def snapshot_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each upstream feed as missing, repeated, incomplete or ok for every date present in any feed."""
    warehouse = Warehouse(spark, data_dir)
    feed_counts = union_by_name(
        *(
            _daily_feed_counts(warehouse.read(feed)).withColumn(
                "sender", F.lit(feed.name)
            )
            for feed in FEEDS
        )
    )
    count_columns = ("row_count", "locations", "surplus_rows", "incomplete_rows")
    is_same_feed = F.col("sender") == F.col("table_name")
    status = (
        F.when(F.col("row_count") == 0, "missing")
        .when(F.col("surplus_rows") > 0, "repeated")
        .when(F.col("incomplete_rows") > 0, "incomplete")
        .otherwise("ok")
    )
    return (
        feed_counts.withColumn(
            "table_name", F.explode(F.lit([feed.name for feed in FEEDS]))
        )
        .groupBy("table_name", DAY)
        .agg(*(sum_if(is_same_feed, column).alias(column) for column in count_columns))
        .withColumn("verdict", status)
    )


def bookings_drift(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the running total of each unit's monthly bookings by load date, including loads after month end."""
    booking_lines = read_attributed_booking_lines(Warehouse(spark, data_dir), rules)
    unit_month_window = Window.partitionBy(MONTH, L2)
    running_total = F.sum("bookings").over(unit_month_window.orderBy("load_date"))
    return sum_measures(
        booking_lines, [month_start(), L2, utc_date("loaded_at").alias("load_date")]
    ).select(
        MONTH,
        L2,
        "load_date",
        to_money("bookings").alias("added"),
        to_money(running_total).alias("bookings_so_far"),
        to_money(F.sum("bookings").over(unit_month_window) - running_total).alias(
            "still_to_come"
        ),
        (F.col("load_date") > F.last_day(MONTH)).alias("after_close"),
    )


def _daily_feed_counts(feed_df: DataFrame) -> DataFrame:
    """Return partial daily counts for the caller to sum. The feed's expected grain is day, location and unit."""
    has_null_measure = F.greatest(
        F.lit(False), *map(F.isnull, get_measure_columns(feed_df))
    )
    key_counts = feed_df.groupBy(*DAY_UNIT_KEYS, LOCATION).agg(
        F.count("*").alias("row_count"),
        (F.count("*") - 1).alias("surplus_rows"),
        F.count_if(has_null_measure).alias("incomplete_rows"),
    )
    return union_by_name(
        sum_measures(key_counts, [DAY]),
        feed_df.groupBy(DAY).agg(F.count_distinct(LOCATION).alias("locations")),
    )
