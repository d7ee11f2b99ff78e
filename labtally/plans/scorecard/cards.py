"""Metric cards for a single date range or for all ranges relative to an as-of date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import L2, MONTH, TAB
from labtally.functions.calendar import RANGES, month_start, resolve_reporting_period
from labtally.functions.display import format_decimal, format_dollars
from labtally.functions.text import is_not_blank
from labtally.operators.metrics import (
    BOOKINGS,
    CARD_METRICS,
    OTD,
    QUALITY,
    REMAKE,
    REVENUE,
    TAT,
    Metric,
    unpivot_to_cards,
    with_target_status,
    values,
)
from labtally.operators.ranges import (
    WINDOW_COLUMNS,
    earliest_window_start,
    aggregate_by_window,
)
from labtally.operators.tabs import aggregate_by_tab, aggregate_with_tab_details
from labtally.operators.totals import filter_sources, merge_source_totals
from labtally.plans.marts.bookings import read_attributed_booking_lines
from labtally.plans.scorecard.profiles import (
    read_case_measures,
    ops_sources,
    get_profile,
)
from labtally.rules import DEFAULT_AS_OF, STANDARD_RULES, Rules
from labtally.sources.warehouse import Warehouse

TAB_COLUMNS = (TAB, "tab_pos", "tab_label")


def bu_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date | None = None,
    last: date | None = None,
    as_of: date = DEFAULT_AS_OF,
    profile: str = "ops",
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return revenue, on-time delivery, quality and turnaround for each of the ten tabs, in tab order.

    The date range is ``first`` through ``last``, defaulting to the full month before ``as_of``, and is
    pushed down to every scan. A tab without data keeps its row with null metrics rather than zeros,
    and never falls back to its parent unit's values.
    """
    source_profile = get_profile(profile)
    warehouse = Warehouse(spark, data_dir)
    sources = source_profile.sources_during(
        warehouse, *resolve_reporting_period(first, last, as_of), rules
    )
    return aggregate_with_tab_details(sources, warehouse.tabs).select(
        *TAB_COLUMNS, *values(source_profile.metrics)
    )


def bu_scorecard_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return the previous month's snapshot-profile scorecard, including bookings, for month-end verification."""
    return bu_scorecard(
        spark, data_dir, as_of=as_of, profile="snapshot", rules=rules
    ).drop("tab_label")


def unit_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    units: Sequence[str] = (),
    first: date | None = None,
    last: date | None = None,
    as_of: date = DEFAULT_AS_OF,
    profile: str = "ops",
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return the scorecard per L2 label for the given ``units``, defaulting to all units with data.

    Use this for units, such as Nightguard, that have no dedicated tab.
    """
    source_profile = get_profile(profile)
    unit_filter = F.col(L2).isin(*units) if units else is_not_blank(L2)
    period = resolve_reporting_period(first, last, as_of)
    sources = filter_sources(
        source_profile.sources_during(Warehouse(spark, data_dir), *period, rules),
        unit_filter,
    )
    return merge_source_totals(sources, [L2]).select(
        L2, OTD.denominator.alias("shipped"), *values(source_profile.metrics)
    )


def tab_bookings_and_remakes(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return bookings and remake rate per tab and month. Neither metric is displayed on the board."""
    warehouse = Warehouse(spark, data_dir)
    sources = [
        read_attributed_booking_lines(warehouse, rules),
        read_case_measures(warehouse, rules),
    ]
    return aggregate_by_tab(sources, warehouse.tabs, [month_start()]).select(
        TAB,
        MONTH,
        BOOKINGS.value(),
        F.col("remake_shipped").alias("shipped"),
        "remakes",
        REMAKE.value().alias("remake_rate"),
    )


def build_board_cards(warehouse: Warehouse, as_of: date, rules: Rules) -> DataFrame:
    """Build one card per tab, range and metric for ``as_of``, with its dates, threshold and status."""
    sources = ops_sources(warehouse.during(earliest_window_start(as_of), as_of), rules)
    return evaluate_window_totals(
        aggregate_by_window(sources, warehouse.tabs, as_of, RANGES, rules.calendar),
        warehouse.targets,
    )


def evaluate_window_totals(
    totals: DataFrame, targets: DataFrame, metrics: Sequence[Metric] = CARD_METRICS
) -> DataFrame:
    """Unpivot totals per tab and window into board cards and evaluate them against their targets."""
    is_ratio = F.col("metric").isin(
        [metric.name for metric in metrics if metric.divisor]
    )
    end_date = F.when(is_ratio, F.col("ratio_end")).otherwise(F.col("revenue_end"))
    return with_target_status(
        unpivot_to_cards(totals, [TAB, *WINDOW_COLUMNS], metrics), targets
    ).select(
        TAB,
        "range_name",
        "metric",
        "start_date",
        end_date.alias("end_date"),
        "metric_value",
        "cut_point",
        "status",
    )


def format_cards(warehouse: Warehouse, rules: Rules) -> DataFrame:
    """Format the scorecard for all dates in ``warehouse`` as text, in tab order. Each value is rounded only once."""
    return aggregate_with_tab_details(
        ops_sources(warehouse, rules), warehouse.tabs
    ).select(
        *TAB_COLUMNS,
        format_dollars(REVENUE.numerator).alias("revenue_text"),
        format_decimal(OTD.percent(1), "%").alias("otd_text"),
        format_decimal(QUALITY.percent(1), "%").alias("quality_text"),
        format_decimal(TAT.rounded(1)).alias("tat_text"),
    )
