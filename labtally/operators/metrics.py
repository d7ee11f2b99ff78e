"""Scorecard metric definitions and their evaluation against standards and targets.

A ratio is always a ratio of sums, never a mean of daily ratios. The numerator and denominator are kept
until the final step, so comparisons and rounding use the exact value rather than a double.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.columns import TAB
from labtally.functions.numbers import to_money, ratio, rounded_ratio
from labtally.operators.joins import small
from labtally.operators.totals import get_dimension_columns

_THRESHOLD_TYPE = "decimal(18,4)"


@dataclass(frozen=True)
class Metric:
    """A scorecard metric: ``amount`` or ``amount / divisor``, both SQL expressions over summed measures."""

    name: str
    amount: str
    divisor: str | None = None
    standard: Decimal | None = None
    higher_is_better: bool = True

    @property
    def numerator(self) -> Column:
        """The metric's exact numerator."""
        return F.expr(self.amount)

    @property
    def denominator(self) -> Column:
        """The metric's exact denominator; 1 for monetary metrics."""
        return F.expr(self.divisor or "1L")

    def value(self) -> Column:
        """Return the value aliased to the metric name: a decimal for money, an unrounded double for ratios."""
        metric_value = (
            ratio(self.numerator, self.denominator)
            if self.divisor
            else to_money(self.numerator)
        )
        return metric_value.alias(self.name)

    def rounded(self, digits: int) -> Column:
        """Return the ratio, rounded once to ``digits`` decimal places."""
        return rounded_ratio(self.numerator, self.denominator, digits)

    def percent(self, digits: int) -> Column:
        """Return the ratio as a percentage, rounded once to ``digits`` decimal places."""
        return rounded_ratio(self.numerator * 100, self.denominator, digits)

    def meets_standard(self) -> Column:
        """Return whether the exact value meets the lab-wide standard, or null if there is no value."""
        return meets_threshold(
            self.numerator,
            self.denominator,
            F.lit(self.standard),
            F.lit(self.higher_is_better),
        )


# Standards are the lab-wide default thresholds, used when a tab has no target of its own.
OTD = Metric("otd", "otd_on_time", "otd_shipped", Decimal("0.92"))
QUALITY = Metric(
    "quality", "remake_shipped - lab_faults", "remake_shipped", Decimal("0.95")
)
TAT = Metric("tat", "tat_sum", "tat_cases", Decimal("5"), higher_is_better=False)
REMAKE = Metric(
    "remake", "remakes", "remake_shipped", Decimal("0.05"), higher_is_better=False
)
REVENUE = Metric("revenue", "revenue")
BOOKINGS = Metric("bookings", "bookings")
QUALITY_OF_REMAKES = Metric("quality_remakes", "remakes - lab_faults", "remakes")

RATIO_CARD_METRICS = (OTD, QUALITY, TAT)
CARD_METRICS = (REVENUE, *RATIO_CARD_METRICS)
STATUS_METRICS = (*RATIO_CARD_METRICS, REMAKE)
ALL_CARD_METRICS = (*CARD_METRICS, BOOKINGS, REMAKE)


def values(metrics: Sequence[Metric]) -> list[Column]:
    """Return one value column per metric."""
    return [metric.value() for metric in metrics]


def meets_threshold(
    numerator: Column, denominator: Column, threshold: Column, higher_is_better: Column
) -> Column:
    """Return whether a ratio meets an inclusive threshold, using decimal arithmetic without division."""
    margin_sign = F.signum(numerator - threshold * denominator) * F.signum(
        F.nullifzero(denominator)
    )
    return F.when(higher_is_better, margin_sign >= 0).otherwise(margin_sign <= 0)


def unpivot_to_cards(
    totals: DataFrame, keys: Sequence[str], metrics: Sequence[Metric]
) -> DataFrame:
    """Unpivot to one row per ``keys`` and ``metric``, with ``metric_value`` and the exact value in ``card``."""
    cards = totals.select(*keys, F.explode(_build_card_structs(metrics)).alias("card"))
    return cards.select(
        *keys, "card.metric", card_value("card").alias("metric_value"), "card"
    )


def unpivot_to_card_pairs(
    totals: DataFrame, metrics: Sequence[Metric], prefix: str
) -> DataFrame:
    """Unpivot each row by metric, pairing its ``card`` with an ``other`` card built from the ``prefix`` measures."""
    other_measures = {
        name.removeprefix(prefix): F.col(name)
        for name in totals.columns
        if name.startswith(prefix)
    }
    cards = _build_card_structs(metrics)
    paired_df = (
        totals.withColumn("card", cards)
        .withColumns(other_measures)
        .withColumn("other", cards)
    )
    return paired_df.select(
        *get_dimension_columns(totals), F.inline(F.arrays_zip("card", "other"))
    )


def card_value(card_col: str) -> Column:
    """Return the value of a card column as an unrounded double."""
    return ratio(f"{card_col}.numerator", f"{card_col}.denominator")


def card_status(threshold_col: str) -> Column:
    """Return "good" or "bad" for a row from :func:`unpivot_to_cards`; null if the value or threshold is missing."""
    card = F.col("card")
    is_good = meets_threshold(
        card["numerator"],
        card["denominator"],
        F.col(threshold_col),
        card["higher_is_better"],
    )
    return F.when(is_good, "good").when(~is_good, "bad")


def with_target_status(cards: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``cut_point`` and ``status`` to cards that have a tab and a ``range_name``.

    The threshold is the tab's target for that metric and range, falling back to the lab-wide standard.
    """
    return (
        cards.join(small(targets), [TAB, "range_name", "metric"], "left")
        .withColumn("cut_point", F.coalesce("target_value", "card.standard"))
        .withColumn("status", card_status("cut_point"))
        .drop("target_value")
    )


def _build_card_structs(metrics: Sequence[Metric]) -> Column:
    """Build an array with one struct per metric: its name, numerator, denominator, standard and direction."""
    cards = [
        F.struct(
            F.lit(metric.name).alias("metric"),
            to_money(metric.numerator).alias("numerator"),
            metric.denominator.alias("denominator"),
            F.lit(metric.standard).cast(_THRESHOLD_TYPE).alias("standard"),
            F.lit(metric.higher_is_better).alias("higher_is_better"),
        )
        for metric in metrics
    ]
    return F.array(*cards)
