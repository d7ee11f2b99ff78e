"""Aggregate shipment rows into additive delivery and quality counts.

The marts count distinct cases per day and unit, and longer periods sum those daily counts.
Aggregating shipments to the *case-day* grain (day, L1, L2 and case number, all as stored) turns
each distinct count into a plain sum. All three marts then share one shuffle. Its key includes the case
number, which avoids skew from large units or days, and duplicate rows are combined map-side.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.columns import CASE, CASE_DAY_KEYS, L2
from labtally.functions.numbers import to_indicator
from labtally.functions.text import mentions_lab, is_not_blank
from labtally.operators.segments import with_counted_flag, exclude_segment
from labtally.rules import Rules

OTD_MEASURES = ("otd_shipped", "otd_on_time")
TAT_MEASURES = ("tat_cases", "tat_sum")
REMAKE_MEASURES = ("remake_shipped", "remakes", "lab_faults")
CASE_MEASURES = (*OTD_MEASURES, *TAT_MEASURES, *REMAKE_MEASURES)


def filter_unit_shipments(shipments: DataFrame, rules: Rules) -> DataFrame:
    """Return shipments in the reporting period that have a non-blank unit, for all accounts."""
    return shipments.filter(rules.reported() & is_not_blank(L2))


def filter_scorecard_shipments(
    shipments: DataFrame, accounts: DataFrame, rules: Rules
) -> DataFrame:
    """Return the scorecard's input rows: :func:`filter_unit_shipments` without the excluded segment."""
    return exclude_segment(
        filter_unit_shipments(shipments, rules), accounts, rules.excluded_segment
    )


def is_otd_eligible() -> Column:
    """Return whether a row counts toward on-time delivery: it is not a try-in and has a non-blank case number."""
    return F.col("is_shipped_case") & is_not_blank(CASE)


def is_tat_eligible() -> Column:
    """Return whether a row counts toward turnaround time."""
    return F.isnotnull("tat_business_days")


def case_count_indicators() -> dict[str, Column]:
    """Map each distinct case count to an indicator of whether a shipment row qualifies its case-day.

    An indicator is 1 or 0, or null if the corresponding mart excludes the row. A sum of indicators is
    therefore null exactly where that mart has no row.
    """
    is_delivery = is_otd_eligible()
    has_case_number = F.isnotnull(CASE)
    is_remake = has_case_number & F.col("is_remake")
    return {
        "otd_shipped": F.when(is_delivery, 1),
        "otd_on_time": F.when(is_delivery, to_indicator("is_on_time_delivery")),
        "tat_cases": F.when(is_tat_eligible(), to_indicator(has_case_number)),
        "remake_shipped": to_indicator(has_case_number),
        "remakes": to_indicator(is_remake),
        "lab_faults": to_indicator(is_remake & mentions_lab("remake_fault")),
    }


def case_aggregates(among: Column | None = None, prefix: str = "") -> list[Column]:
    """Build case-day aggregate expressions for :data:`CASE_MEASURES`, optionally filtered by ``among``."""

    def apply_filter(value: Column) -> Column:
        return value if among is None else F.when(among, value)

    count_exprs = [
        F.max(apply_filter(indicator)).alias(f"{prefix}{name}")
        for name, indicator in case_count_indicators().items()
    ]
    return [
        *count_exprs,
        F.sum(apply_filter(F.col("tat_business_days"))).alias(f"{prefix}tat_sum"),
    ]


def aggregate_case_days(shipments: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate :data:`CASE_MEASURES` and ``tat_rows`` by case-day and ``extra_keys``.

    Spark prunes any measures the caller doesn't use, along with their source columns.
    """
    tat_row_count = F.count("tat_business_days").alias("tat_rows")
    return shipments.groupBy(*CASE_DAY_KEYS, *extra_keys).agg(
        *case_aggregates(), tat_row_count
    )


def aggregate_case_days_with_all_segments(
    shipments: DataFrame, accounts: DataFrame, rules: Rules
) -> DataFrame:
    """Aggregate case-days with and without the excluded segment, using one scan and one shuffle.

    :data:`CASE_MEASURES` exclude the segment; the same measures prefixed with ``all_`` include it.
    """
    flagged_df = with_counted_flag(
        filter_unit_shipments(shipments, rules), accounts, rules.excluded_segment
    )
    return flagged_df.groupBy(*CASE_DAY_KEYS).agg(
        *case_aggregates(among=F.col("counted")), *case_aggregates(prefix="all_")
    )
