"""String predicates and normalization for labels and keys. Trimming strips only spaces, so tabs are significant."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_not_blank(column: Column | str) -> Column:
    """Return whether the value contains a non-space character; never null."""
    return F.isnotnull(column) & (F.trim(column) != "")


def is_blank(column: Column | str) -> Column:
    """Return whether the value is null, empty or only spaces."""
    return ~is_not_blank(column)


def blank_to_null(column: Column | str) -> Column:
    """Trim the value and convert an empty result to null."""
    return F.nullif(F.trim(column), F.lit(""))


def normalize_text(column: Column | str) -> Column:
    """Trim and lowercase the value so that comparisons tolerate inconsistent data entry."""
    return F.lower(F.trim(column))


def mentions_lab(fault: Column | str) -> Column:
    """Return whether the text contains "lab", ignoring case. This is the scorecard's lab-fault rule."""
    return F.isnotnull(fault) & F.lower(fault).contains("lab")


def is_lab_fault_tag(fault: Column | str) -> Column:
    """Return whether the text is exactly "Lab Fault". This is the analog/digital marts' lab-fault rule."""
    return F.equal_null(fault, F.lit("Lab Fault"))
