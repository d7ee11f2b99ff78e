"""The date window of each scorecard range for an as-of date."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.columns import DAY, L2, TAB
from labtally.functions.calendar import WorkCalendar, period_start
from labtally.operators.case_days import CASE_MEASURES
from labtally.operators.tabs import explode_tabs
from labtally.operators.totals import (
    get_measure_columns,
    filter_sources,
    union_by_name,
    union_source_totals,
)

LIVE_RANGES = ("day", "week")
PRIOR_MONTH = "prior_month"
WINDOW_COLUMNS = ("range_name", "start_date", "revenue_end", "ratio_end")


def explode_windows(
    as_of: Column, range_names: Sequence[str], calendar: WorkCalendar
) -> Column:
    """Generator of one row of :data:`WINDOW` columns per range.

    Revenue runs through the as-of date. So do the ratios of the live ranges; those of longer ranges
    stop at the last business day, because a day in progress keeps moving their divisor.
    """
    last_business_day = calendar.previous_working_day(as_of)

    def window(name: str) -> Column:
        if name == PRIOR_MONTH:
            last = F.date_sub(period_start(as_of, "month"), 1)
            bounds = (period_start(last, "month"), last, last)
        else:
            bounds = (
                period_start(as_of, name),
                as_of,
                as_of if name in LIVE_RANGES else last_business_day,
            )
        return F.struct(
            *(
                part.alias(column)
                for part, column in zip(
                    (F.lit(name), *bounds), WINDOW_COLUMNS, strict=True
                )
            )
        )

    return F.inline(F.array(*map(window, range_names)))


def in_any_window(as_of: date, range_names: Sequence[str]) -> Column:
    """A row filter for the days that any of the ranges covers. It folds to literals and is pushed down."""
    starts = F.array(*(period_start(F.lit(as_of), name) for name in range_names))
    return F.col(DAY).between(F.array_min(starts), as_of)


def earliest_window_start(as_of: date) -> date:
    """The earliest day that any range covers. In early January, the week starts before the year."""
    return min(as_of.replace(month=1, day=1), as_of - timedelta(days=as_of.weekday()))


def aggregate_by_window(
    sources: Iterable[DataFrame],
    tabs: DataFrame,
    as_of: date,
    range_names: Sequence[str],
    calendar: WorkCalendar,
) -> DataFrame:
    """Sums for every tab and range, even without data, with each measure cut at its own end date.

    The sources are read once for all ranges; only their daily totals are repeated per range.
    """
    daily = union_source_totals(
        filter_sources(sources, in_any_window(as_of, range_names)), [DAY, L2]
    )
    return aggregate_daily_by_window(
        explode_tabs(daily, tabs), tabs, as_of, range_names, calendar
    )


def aggregate_daily_by_window(
    daily: DataFrame,
    tabs: DataFrame,
    as_of: date,
    range_names: Sequence[str],
    calendar: WorkCalendar,
) -> DataFrame:
    """:func:`window_totals` from totals that carry their tab and day."""
    per_window = union_by_name(daily, tabs.select(TAB)).select(
        "*", explode_windows(F.lit(as_of), range_names, calendar)
    )

    def within_window(measure: str) -> Column:
        end = "ratio_end" if measure in CASE_MEASURES else "revenue_end"
        return F.expr(
            f"sum({measure}) FILTER (WHERE {DAY} BETWEEN start_date AND {end}) AS {measure}"
        )

    return per_window.groupBy(TAB, *WINDOW_COLUMNS).agg(
        *map(within_window, get_measure_columns(daily))
    )
