"""Calendar periods, working days and UTC load times, computed in closed form without a date dimension."""

from calendar import monthrange
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from labtally.columns import DAY, MONTH

RANGES = ("day", "week", "month", "quarter", "year")

_SATURDAY = 5
_REFERENCE_MONDAY = date(1970, 1, 5)
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def validate_range_name(range_name: str) -> None:
    """Raise :class:`ValueError` unless the name is one of :data:`RANGES`."""
    if range_name not in RANGES:
        raise ValueError(f"unknown range {range_name!r}; expected one of {RANGES}")


def period_start(day: Column | str, range_name: str) -> Column:
    """Return the first day of the calendar period containing ``day``. Weeks start on Monday."""
    validate_range_name(range_name)
    return F.to_date(day) if range_name == "day" else F.trunc(day, range_name)


def month_start(day: Column | str = DAY) -> Column:
    """Return the first day of the month containing ``day``, aliased as ``month_start``."""
    return F.trunc(day, "month").alias(MONTH)


def explode_periods(day: Column | str, range_names: tuple[str, ...]) -> Column:
    """Explode ``day`` into one ``range_name, period_start`` row for each of ``range_names``."""
    map_args = [
        arg for name in range_names for arg in (F.lit(name), period_start(day, name))
    ]
    return F.explode(F.create_map(*map_args)).alias("range_name", "period_start")


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Explode an inclusive date range into one row per day. An empty range yields no rows."""
    return F.explode(
        F.when(
            F.lit(start_date <= end_date),
            F.sequence(F.lit(start_date), F.lit(end_date)),
        )
    )


def in_dates(column: str, days: Collection[date]) -> Column:
    """Build an ``IN`` predicate on a date column that is pushed down to the scan."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
    return F.expr(f"{column} IN ({literals})") if days else F.lit(False)


def in_date_range(column: str, start_date: date, end_date: date) -> Column:
    """Like :func:`in_dates`, for an inclusive range. Pass ``date.min`` or ``date.max`` for an unbounded end."""
    return F.expr(
        f"{column} >= DATE '{start_date.isoformat()}' AND {column} <= DATE '{end_date.isoformat()}'"
    )


def get_month_starts(days: Collection[date]) -> list[date]:
    """Return the sorted, distinct month start dates of ``days``."""
    return sorted({day.replace(day=1) for day in days})


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=monthrange(day.year, day.month)[1])


def prior_month(as_of: date) -> tuple[date, date]:
    """Return the first and last day of the calendar month before ``as_of``."""
    end_date = as_of.replace(day=1) - timedelta(days=1)
    return end_date.replace(day=1), end_date


def resolve_reporting_period(
    start_date: date | None, end_date: date | None, as_of: date
) -> tuple[date, date]:
    """Validate and return the date range, defaulting to the month before ``as_of`` if neither bound is given."""
    if start_date is None and end_date is None:
        return prior_month(as_of)
    if start_date is None or end_date is None or end_date < start_date:
        raise ValueError(
            f"a range needs a first and a last day, in that order; got {start_date} and {end_date}"
        )
    return start_date, end_date


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to its UTC hour, regardless of the session time zone."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(_SECONDS_PER_HOUR)))


@dataclass(frozen=True)
class WorkCalendar:
    """Business calendar whose working days are Monday to Friday, excluding ``holidays``."""

    holidays: frozenset[date] = frozenset()

    def is_working_day(self, day: Column) -> Column:
        """Return whether ``day`` is a working day."""
        is_weekday = F.weekday(day) < _SATURDAY
        return is_weekday & ~day.isin(self._closed) if self._closed else is_weekday

    def previous_working_day(self, day: Column) -> Column:
        """Return the latest working day strictly before ``day``."""
        weekday = F.weekday(day)
        candidate = F.date_sub(
            day, F.when(weekday == 0, 3).when(weekday == 6, 2).otherwise(1)
        )
        if not self._closed:
            return candidate
        holiday_fallbacks = [
            F.lit(arg)
            for holiday in self._closed
            for arg in (holiday, self.last_open_day(holiday))
        ]
        return F.coalesce(
            F.try_element_at(F.create_map(*holiday_fallbacks), candidate), candidate
        )

    def working_days(self, start_date: Column, end_date: Column) -> Column:
        """Count the working days in an inclusive date range; 0 if the range is empty."""
        day_count = _count_weekdays_before(
            F.date_add(end_date, 1)
        ) - _count_weekdays_before(start_date)
        if self._closed:
            day_count -= F.size(
                F.filter(
                    F.lit(self._closed),
                    lambda holiday: holiday.between(start_date, end_date),
                )
            )
        return F.when(end_date < start_date, 0).otherwise(day_count).cast("int")

    def last_open_day(self, day: date) -> date:
        """Return the latest working day on or before ``day``."""
        while day in self.holidays or day.weekday() >= _SATURDAY:
            day -= timedelta(days=1)
        return day

    @property
    def _closed(self) -> list[date]:
        return sorted(day for day in self.holidays if day.weekday() < _SATURDAY)


def _count_weekdays_before(day: Column) -> Column:
    """Count weekdays from a reference Monday up to ``day``. Only differences between counts are meaningful."""
    return 5 * F.floor(F.datediff(day, F.lit(_REFERENCE_MONDAY)) / 7) + F.least(
        F.weekday(day), F.lit(5)
    )
