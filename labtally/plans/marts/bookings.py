"""The bookings mart: the value of incoming orders by the business unit that owns each product."""

from pyspark.sql import DataFrame, SparkSession

from labtally.columns import DAY_UNIT_KEYS, DAY_UNIT_TYPES
from labtally.functions.numbers import MONEY_TYPE
from labtally.operators.catalog import attribute_booking_lines
from labtally.operators.totals import sum_measures
from labtally.rules import FLOOR_RULES, STANDARD_RULES, Rules
from labtally.sources.schema import Mart
from labtally.sources.warehouse import BOOKING_LINES, PRODUCTS, Warehouse

BOOKINGS_MART = Mart(
    "bookings_daily_l2",
    {**DAY_UNIT_TYPES, "bookings": MONEY_TYPE},
    rules=FLOOR_RULES,
    sources=(BOOKING_LINES, PRODUCTS),
)


def read_attributed_booking_lines(warehouse: Warehouse, rules: Rules) -> DataFrame:
    """Read the booking lines included in the mart, attributed to their products' business units."""
    return attribute_booking_lines(warehouse.booking_lines, warehouse.products, rules)


def aggregate_daily_bookings(booking_lines: DataFrame) -> DataFrame:
    """Build the bookings mart from lines that are already attributed to their units."""
    return BOOKINGS_MART.shape(sum_measures(booking_lines, DAY_UNIT_KEYS))


def bookings_daily_l2(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the booked amount per received date and product unit, from the raw booking lines.

    Invoice lines would give different totals: they are attributed to the billing lab, and they omit orders
    that were cancelled or haven't shipped yet. A null price is treated as 0, and no account is excluded.
    """
    return aggregate_daily_bookings(
        read_attributed_booking_lines(Warehouse(spark, data_dir), rules)
    )
