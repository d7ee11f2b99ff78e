"""Tests for column expressions against pure Python reference implementations."""

import math
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from labtally.functions.calendar import (
    WorkCalendar,
    month_end,
    period_start,
    prior_month,
    resolve_reporting_period,
)
from labtally.functions.display import format_decimal, format_dollars
from labtally.functions.numbers import ratio, rounded_ratio
from labtally.functions.text import is_blank, is_lab_fault_tag, mentions_lab

# A Friday and the following Monday, a Saturday, and two midweek days.
HOLIDAYS = frozenset(
    {
        date(2026, 5, 22),
        date(2026, 5, 25),
        date(2026, 5, 30),
        date(2026, 6, 2),
        date(2026, 6, 3),
    }
)
DAYS = [date(2026, 5, 18) + timedelta(days=offset) for offset in range(22)] + [
    date(1969, 12, 28),
    date(1970, 1, 6),
]


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over the given input columns, preserving row order."""
    return lambda expression, **columns: [
        value
        for (value,) in spark.createDataFrame(pa.table(columns))
        .select(expression)
        .collect()
    ]


def is_expected_working_day(day: date, holidays: frozenset[date]) -> bool:
    return day.weekday() < 5 and day not in holidays


@pytest.mark.parametrize("holidays", [frozenset(), HOLIDAYS])
def test_working_days_match_brute_force_count(evaluate, holidays):
    date_ranges = [
        (start, end)
        for start in DAYS
        for end in DAYS
        if start.year // 100 == end.year // 100
    ]
    expected = [
        sum(
            is_expected_working_day(start + timedelta(days=offset), holidays)
            for offset in range((end - start).days + 1)
        )
        for start, end in date_ranges
    ]
    starts, ends = zip(*date_ranges, strict=True)

    assert (
        evaluate(
            WorkCalendar(holidays).working_days(F.col("a"), F.col("b")),
            a=starts,
            b=ends,
        )
        == expected
    )


@pytest.mark.parametrize("holidays", [frozenset(), HOLIDAYS])
def test_previous_working_day_skips_weekends_and_holidays(evaluate, holidays):
    def find_previous_working_day(day: date) -> date:
        return max(
            candidate
            for offset in range(1, 9)
            if is_expected_working_day(
                candidate := day - timedelta(days=offset), holidays
            )
        )

    calendar = WorkCalendar(holidays)

    assert evaluate(calendar.previous_working_day(F.col("day")), day=DAYS) == list(
        map(find_previous_working_day, DAYS)
    )
    assert evaluate(calendar.is_working_day(F.col("day")), day=DAYS) == [
        is_expected_working_day(day, holidays) for day in DAYS
    ]


def test_month_boundaries_handle_leap_year_and_year_rollover():
    assert month_end(date(2024, 2, 1)) == date(2024, 2, 29)
    assert prior_month(date(2026, 1, 31)) == (date(2025, 12, 1), date(2025, 12, 31))


@pytest.mark.parametrize(
    "first, last", [(DAYS[0], None), (None, DAYS[0]), (DAYS[1], DAYS[0])]
)
def test_reporting_period_rejects_missing_or_reversed_bounds(first, last):
    with pytest.raises(ValueError, match="first and a last day"):
        resolve_reporting_period(first, last, DAYS[2])


def test_period_start_rejects_unknown_range():
    with pytest.raises(ValueError, match="fortnight"):
        period_start("day", "fortnight")


@pytest.mark.parametrize("digits", [1, 2])
def test_ratio_rounds_half_away_from_zero_without_double_rounding(evaluate, digits):
    def expected_ratio(numerator: int, denominator: int) -> Decimal:
        magnitude = math.floor(
            abs(Fraction(numerator, denominator)) * 10**digits + Fraction(1, 2)
        )
        return Decimal(
            magnitude if numerator * denominator >= 0 else -magnitude
        ).scaleb(-digits)

    rng = Random(1)
    pairs = [(9285 * 10**14 - 1, 10**16), (1005, 1000), (-1, 20), (1, -8)]
    pairs += [
        (rng.randint(-999, 999), rng.choice([3, 8, 20, 40, 200, 997]))
        for _ in range(300)
    ]
    numerators, denominators = zip(*pairs, strict=True)

    assert evaluate(rounded_ratio("a", "b", digits), a=numerators, b=denominators) == [
        expected_ratio(*pair) for pair in pairs
    ]


def test_ratio_is_null_for_null_input_or_zero_denominator_only(evaluate):
    inputs = {"a": [0, 1, None, 1], "b": [4, 0, 4, None]}

    assert evaluate(ratio("a", "b"), **inputs) == [0, None, None, None]
    assert evaluate(rounded_ratio("a", "b", 1), **inputs) == [0, None, None, None]


def test_formats_dollars_and_decimals(evaluate):
    amounts = [Decimal("1204499.50"), Decimal("-34.50"), Decimal("-0.49"), None]

    assert evaluate(format_dollars(F.col("a")), a=amounts) == [
        "$1,204,500",
        "-$35",
        "$0",
        "—",
    ]
    assert evaluate(
        format_decimal(rounded_ratio("a", "b", 1), "%"),
        a=[90349, -1, 1],
        b=[1000, 100, 0],
    ) == [
        "90.3%",
        "0.0%",
        "—",
    ]


def test_is_blank_trims_spaces_but_not_other_whitespace(evaluate):
    assert (
        evaluate(is_blank("a"), a=[None, "", "  ", "\t", "\xa0", " x "])
        == [True] * 3 + [False] * 3
    )


def test_lab_fault_exact_and_substring_matching(evaluate):
    faults = ["Lab Fault", "Lab Fault ", "misLABeled", "Doctor Fault", None]

    assert evaluate(is_lab_fault_tag("a"), a=faults) == [
        True,
        False,
        False,
        False,
        False,
    ]
    assert evaluate(mentions_lab("a"), a=faults) == [True, True, True, False, False]
