"""Money and ratio arithmetic that gives the same results with ANSI mode on or off."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_money(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used for all monetary totals."""
    return _to_column(amount).cast(MONEY_TYPE)


def to_money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used for all monetary totals, replacing null with 0."""
    return to_money(F.zeroifnull(amount))


def to_indicator(condition: Column | str) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(_to_column(condition), 1).otherwise(0)


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows that match the condition; 0 if none match."""
    return F.sum(F.when(condition, _to_column(value)).otherwise(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double; null if either operand is null or the denominator is 0."""
    return F.try_divide(_to_column(numerator).cast("double"), denominator)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Divide two integers and round once to ``scale`` decimal places, half away from zero.

    Double and decimal division both round implicitly, so double rounding can turn 92.8499... into 92.85 and
    then 92.9. Integer division only truncates, which keeps the final rounding exact.
    """
    scaled = _to_column(numerator).cast("decimal(30,0)") * 10 ** (scale + 1)
    truncated = F.call_function("div", scaled, F.nullifzero(denominator)).cast(
        "decimal(19,0)"
    )
    return F.round(truncated * Decimal(1).scaleb(-scale - 1), scale).cast(
        f"decimal(18,{scale})"
    )


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate non-null values into a weighted mean, clamped to their range to guard against rounding error."""
    mean = ratio(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))
    return F.least(F.greatest(mean, F.min(value)), F.max(value))
