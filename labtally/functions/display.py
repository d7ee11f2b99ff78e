"""Locale-independent number formatting that matches the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_PLACEHOLDER = "\N{EM DASH}"


def format_dollars(amount: Column) -> Column:
    """Format as whole dollars with thousands separators, such as ``$1,204,500`` or ``-$35``; a dash for null."""
    rounded_amount = F.round(amount)
    prefix = F.when(rounded_amount < 0, "-$").otherwise("$")
    return F.coalesce(
        F.concat(prefix, F.format_number(F.abs(rounded_amount), 0)),
        F.lit(NULL_PLACEHOLDER),
    )


def format_decimal(rounded_value: Column, unit: str = "") -> Column:
    """Format an already rounded decimal at its full scale with a unit suffix; a dash for null."""
    return F.coalesce(
        F.concat(rounded_value.cast("string"), F.lit(unit)), F.lit(NULL_PLACEHOLDER)
    )
