"""Attribute booking lines to their product's business unit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.columns import DAY, L1, L2, RECEIVED_DATE
from labtally.functions.text import is_not_blank
from labtally.operators.joins import lookup
from labtally.rules import Rules

PRODUCT = "product_id"


def attribute_booking_lines(
    booking_lines: DataFrame, products: DataFrame, rules: Rules
) -> DataFrame:
    """Return one row per booking line and matching catalog row, with its received date and ``bookings``.

    The unit is the product's own (trimmed), not the one that later bills the work. The join key is
    trimmed on the booking line but not in the catalog. Lines whose product has no unit are dropped,
    and duplicate catalog rows produce duplicate bookings. Also supports streaming DataFrames.
    """
    lines = booking_lines.filter(rules.reported(RECEIVED_DATE)).select(
        F.trim("product_number").alias(PRODUCT),
        F.col(RECEIVED_DATE).alias(DAY),
        F.zeroifnull("price_net").alias("bookings"),
        F.lit(1).alias("line_count"),
        "line_id",
        "loaded_at",
    )
    product_units = products.filter(is_not_blank(L2)).select(
        PRODUCT, F.trim(L1).alias(L1), F.trim(L2).alias(L2)
    )
    return lookup(lines, product_units, PRODUCT, "inner", spread_by=("line_id", DAY))
