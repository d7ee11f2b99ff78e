"""Aggregate invoice lines as revenue by invoice date and as bookings by received date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.columns import DAY, L1, RECEIVED_DATE
from labtally.functions.text import is_not_blank
from labtally.rules import Rules

AMOUNT = "line_revenue"


def invoiced(invoice_lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``line_revenue`` by ``keys`` for lines with a non-blank top-level unit."""
    return (
        invoice_lines.filter(is_not_blank(L1))
        .groupBy(*keys)
        .agg(F.sum(AMOUNT).alias(AMOUNT))
    )


def aggregate_invoices_by_dates(
    invoice_lines: DataFrame, rules: Rules, *keys: str
) -> DataFrame:
    """Compute :func:`invoiced` by both dates and ``keys``, so revenue and bookings share one scan."""
    return invoiced(
        invoice_lines.filter(rules.reported(DAY) | rules.reported(RECEIVED_DATE)),
        DAY,
        RECEIVED_DATE,
        *keys,
    )


def unpivot_revenue_and_bookings(totals: DataFrame, rules: Rules) -> DataFrame:
    """Unpivot each total into a ``revenue`` row on its invoice date and a ``bookings`` row on its received date."""
    stack_expr = F.expr(
        f"stack(2, {DAY}, {AMOUNT}, NULL, {RECEIVED_DATE}, NULL, {AMOUNT}) AS ({DAY}, revenue, bookings)"
    )
    dimension_cols = [
        column
        for column in totals.columns
        if column not in (DAY, RECEIVED_DATE, AMOUNT)
    ]
    return totals.select(*dimension_cols, stack_expr).filter(rules.reported())
