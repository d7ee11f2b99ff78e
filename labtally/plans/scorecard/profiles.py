"""Source profiles for the scorecard measures. The two profiles produce different results.

The "ops" profile counts cases from shipments, filtering out the excluded segment. The "snapshot" profile
reads the nightly upstream feeds, which include every segment.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from labtally.columns import DAY, DAY_UNIT_KEYS
from labtally.functions.calendar import in_date_range
from labtally.operators.case_days import (
    REMAKE_MEASURES,
    aggregate_case_days,
    filter_unit_shipments,
)
from labtally.operators.metrics import (
    BOOKINGS,
    CARD_METRICS,
    OTD,
    QUALITY,
    REVENUE,
    TAT,
    Metric,
)
from labtally.operators.totals import filter_sources
from labtally.plans.marts.bookings import read_attributed_booking_lines
from labtally.plans.marts.operations import OTD_MART, TAT_MART, read_scorecard_shipments
from labtally.rules import Rules
from labtally.sources.warehouse import Warehouse


def read_case_measures(warehouse: Warehouse, rules: Rules) -> DataFrame:
    """Return the measures for the three ratio metrics at case-day grain."""
    return aggregate_case_days(read_scorecard_shipments(warehouse, rules))


def select_revenue_measure(feed: DataFrame) -> DataFrame:
    """Select the day, unit and revenue columns. Feeds are not pre-filtered to a minimum date."""
    return feed.select(*DAY_UNIT_KEYS, "revenue")


def ops_sources(warehouse: Warehouse, rules: Rules) -> list[DataFrame]:
    """Return the ops profile's source DataFrames, each with day and unit keys."""
    return [
        read_case_measures(warehouse, rules),
        select_revenue_measure(warehouse.revenue_feed),
    ]


def read_snapshot_feeds(warehouse: Warehouse) -> list[DataFrame]:
    """Read the upstream revenue, delivery and turnaround feeds, mapped to the marts' measure columns."""
    return [
        select_revenue_measure(warehouse.snapshot_revenue_feed),
        OTD_MART.to_totals(warehouse.otd_feed),
        TAT_MART.to_totals(warehouse.tat_feed),
    ]


def snapshot_sources(warehouse: Warehouse, rules: Rules) -> list[DataFrame]:
    """Return the snapshot profile's sources. No feed has remakes or bookings, so these come from the fact tables."""
    remakes = aggregate_case_days(
        filter_unit_shipments(warehouse.shipments, rules)
    ).select(*DAY_UNIT_KEYS, *REMAKE_MEASURES)
    return [
        *read_snapshot_feeds(warehouse),
        remakes,
        read_attributed_booking_lines(warehouse, rules),
    ]


@dataclass(frozen=True)
class Profile:
    """A set of ``sources`` and the ``metrics`` that the scorecard shows for them."""

    sources: Callable[[Warehouse, Rules], list[DataFrame]]
    metrics: Sequence[Metric]

    def sources_during(
        self, warehouse: Warehouse, first: date, last: date, rules: Rules
    ) -> list[DataFrame]:
        """Read sources from ``first`` through ``last``. Bookings derive their day after the scan, so filter again."""
        return filter_sources(
            self.sources(warehouse.during(first, last), rules),
            in_date_range(DAY, first, last),
        )


PROFILES = {
    "ops": Profile(ops_sources, CARD_METRICS),
    "snapshot": Profile(snapshot_sources, (REVENUE, QUALITY, OTD, TAT, BOOKINGS)),
}


def get_profile(name: str) -> Profile:
    """Look up a profile by name ("ops" or "snapshot")."""
    if name not in PROFILES:
        raise ValueError(
            f"unknown profile {name!r}; expected one of {sorted(PROFILES)}"
        )
    return PROFILES[name]
