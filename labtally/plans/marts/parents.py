"""Daily marts per top-level (L1) business unit, covering all accounts regardless of L2 label."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import DAY, L1
from labtally.functions.numbers import MONEY_TYPE, ratio
from labtally.operators.invoices import (
    aggregate_invoices_by_dates,
    unpivot_revenue_and_bookings,
)
from labtally.operators.metrics import BOOKINGS, REVENUE, values
from labtally.operators.totals import sum_measures
from labtally.plans.marts.analog_digital import aggregate_case_health
from labtally.rules import FLOOR_RULES, STANDARD_RULES, Rules
from labtally.sources.schema import Mart
from labtally.sources.warehouse import Warehouse

_KEY_TYPES = {DAY: "date", L1: "string"}
_COUNT_COLUMNS = ("shipped_case_count", "on_time_case_count", "tat_rows", "tat_sum")

PARENT_DELIVERY_MART = Mart(
    "l1_daily_delivery",
    {
        **_KEY_TYPES,
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
        "avg_tat_business_days": "double",
    },
    rules=FLOOR_RULES,
)
PARENT_MONEY_MART = Mart(
    "l1_daily_money",
    {**_KEY_TYPES, "revenue": MONEY_TYPE, "bookings": MONEY_TYPE},
    rules=FLOOR_RULES,
)


def parent_delivery_measures(shipments: DataFrame, rules: Rules) -> DataFrame:
    """Return case-level delivery and turnaround measures with date and L1 unit, for further aggregation."""
    case_health = aggregate_case_health(shipments, rules, L1)
    return case_health.select(DAY, L1, *_COUNT_COLUMNS)


def parent_money_measures(invoice_lines: DataFrame, rules: Rules) -> DataFrame:
    """Return partial ``revenue`` and ``bookings`` totals with date and L1 unit, for further aggregation."""
    return unpivot_revenue_and_bookings(
        aggregate_invoices_by_dates(invoice_lines, rules, L1), rules
    )


def aggregate_daily_parent_deliveries(shipments: DataFrame, rules: Rules) -> DataFrame:
    """Build the L1 delivery mart from shipments."""
    daily_totals = sum_measures(parent_delivery_measures(shipments, rules), [DAY, L1])
    return daily_totals.withColumn(
        "avg_tat_business_days", ratio("tat_sum", "tat_rows")
    )


def aggregate_daily_parent_money(invoice_lines: DataFrame, rules: Rules) -> DataFrame:
    """Build the L1 revenue and bookings mart from invoice lines."""
    return PARENT_MONEY_MART.shape(
        sum_measures(parent_money_measures(invoice_lines, rules), [DAY, L1])
    )


def parent_metric_columns() -> list[Column]:
    """Return the L1 metric expressions, computed from the summed measures of both marts."""
    return [
        *values([REVENUE, BOOKINGS]),
        F.col("shipped_case_count").alias("shipped"),
        ratio("on_time_case_count", "shipped_case_count").alias("otd"),
        ratio("tat_sum", "tat_rows").alias("tat"),
    ]


def l1_daily_delivery(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return shipped and on-time case counts and turnaround per day and L1 unit.

    A case shipped by two L2 units of the same parent is counted once here, so these counts can be lower
    than the sum of the L2 counts.
    """
    return aggregate_daily_parent_deliveries(
        Warehouse(spark, data_dir).shipments, rules
    )


def l1_daily_money(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return each L1 unit's daily invoiced amount by invoice date (revenue) and by received date (bookings)."""
    return aggregate_daily_parent_money(Warehouse(spark, data_dir).invoice_lines, rules)
