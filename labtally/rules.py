"""Business rules shared by all marts and reports, and the default reporting dates."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from labtally.columns import DAY
from labtally.functions.calendar import WorkCalendar

DATE_FLOOR = date(2024, 4, 1)

# Maps each top-level unit (L1) to its business units (L2).
TAXONOMY = {
    "Full Arch": ("Full Arch",),
    "High Esthetics": ("High Esthetics",),
    "Restorative": ("Crown & Bridge", "Implant"),
    "Removable": ("Analog Denture", "Nightguard", "Printed Product"),
    "Other": ("Hardware", "Samples", "Model", "Other", "Shipping", "Alloy"),
}


@dataclass(frozen=True)
class Rules:
    """Business rules that determine which records count towards the metrics.

    Attributes:
        date_floor: Earliest date included in the marts; ``None`` includes all history.
        excluded_segment: Market segment (case-insensitive) whose accounts are excluded from the
            delivery and quality metrics; ``None`` includes every account.
        calendar: The labs' working-day calendar.
        one_flag_per_case: Whether the analog/digital marts count a case with conflicting flags once,
            as unknown, instead of once under each flag.
    """

    date_floor: date | None = DATE_FLOOR
    excluded_segment: str | None = "university"
    calendar: WorkCalendar = WorkCalendar()
    one_flag_per_case: bool = False

    def reported(self, day: str = DAY) -> Column:
        """Return a filter for rows whose date column ``day`` is non-null and not before the date floor."""
        if self.date_floor is None:
            return F.isnotnull(day)
        return F.col(day) >= self.date_floor

    def settings(self, names: Iterable[str]) -> dict[str, str | None]:
        """Return the named settings as normalized strings, so that equivalent rules compare equal."""
        raw_settings = {name: getattr(self, name) for name in names}
        return {
            name: None if value is None else str(value).strip(" ").lower()
            for name, value in raw_settings.items()
        }


STANDARD_RULES = Rules()

# The settings that each group of stored tables depends on.
FLOOR_RULES = ("date_floor",)
SCORECARD_RULES = (*FLOOR_RULES, "excluded_segment")
FLAG_RULES = (*FLOOR_RULES, "one_flag_per_case")

# Defaults for callers that pass no date. Reports never use the system clock, so runs are reproducible.
DEFAULT_AS_OF = date(2026, 6, 9)
DEFAULT_LOAD_CUTOFF = datetime(2026, 6, 1, tzinfo=UTC)
