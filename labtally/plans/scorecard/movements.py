"""Variance analysis for ratio metrics: month-over-month changes and drift after month-end close."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally.columns import CASE_DAY_KEYS, DAY, MONTH, TAB
from labtally.functions.calendar import month_start, utc_date
from labtally.functions.numbers import ratio
from labtally.operators.case_days import case_aggregates
from labtally.operators.metrics import (
    RATIO_CARD_METRICS,
    unpivot_to_cards,
    unpivot_to_card_pairs,
    card_value,
)
from labtally.operators.tabs import ALL, aggregate_by_tab
from labtally.operators.totals import sum_measures
from labtally.plans.marts.operations import read_scorecard_shipments
from labtally.plans.scorecard.profiles import read_case_measures
from labtally.rules import STANDARD_RULES, Rules
from labtally.sources.warehouse import Warehouse


def ratio_mix_shift(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Decompose the month-over-month change in each lab-wide ratio into rate and mix effects per tab.

    The overall ratio can worsen even when every tab improves, if volume shifts towards slower work.
    ``rate_effect`` reflects the change in the tab's own ratio. ``mix_effect`` is the remainder: the change in
    its case share times its prior deviation from the overall ratio. The effects sum to the overall change.
    """
    warehouse = Warehouse(spark, data_dir)
    totals = aggregate_by_tab(
        [read_case_measures(warehouse, rules)], warehouse.tabs, [month_start()]
    ).filter(F.col(TAB) != ALL)
    current_and_prior = F.expr(
        f"""stack(2, {MONTH}, card.numerator, card.denominator, NULL, NULL,
                     add_months({MONTH}, 1), NULL, NULL, card.numerator, card.denominator)
            AS ({MONTH}, amount, cases, prior_amount, prior_cases)"""
    )
    cards = unpivot_to_cards(totals, [TAB, MONTH], RATIO_CARD_METRICS).select(
        TAB, "metric", current_and_prior
    )

    def sum_across_tabs(measure: str) -> Column:
        return F.sum(measure).over(Window.partitionBy(MONTH, "metric"))

    prior_overall_ratio = ratio(
        sum_across_tabs("prior_amount"), sum_across_tabs("prior_cases")
    )

    def compute_contribution(numerator: str, denominator: str) -> Column:
        return ratio(
            F.zeroifnull(numerator) - prior_overall_ratio * F.zeroifnull(denominator),
            sum_across_tabs(denominator),
        )

    rate_change = ratio("amount", "cases") - ratio("prior_amount", "prior_cases")
    rate_effect = F.zeroifnull(rate_change * ratio("cases", sum_across_tabs("cases")))
    mix_effect = (
        compute_contribution("amount", "cases")
        - compute_contribution("prior_amount", "prior_cases")
        - rate_effect
    )
    return (
        sum_measures(cards, [MONTH, "metric", TAB])
        .select(
            MONTH,
            "metric",
            TAB,
            rate_effect.alias("rate_effect"),
            mix_effect.alias("mix_effect"),
        )
        .filter(F.isnotnull("mix_effect"))
    )


def ratio_drift_after_close(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compare each tab's monthly ratios with and without shipments loaded after month end.

    The drift from late-arriving data indicates how reliable a month-end report is.
    """
    warehouse = Warehouse(spark, data_dir)
    loaded_by_close = utc_date("loaded_at") <= F.last_day(DAY)
    grouped_shipments = read_scorecard_shipments(warehouse, rules).groupBy(
        *CASE_DAY_KEYS
    )
    case_days = grouped_shipments.agg(
        *case_aggregates(), *case_aggregates(among=loaded_by_close, prefix="at_close_")
    )
    return unpivot_to_card_pairs(
        aggregate_by_tab([case_days], warehouse.tabs, [month_start()]),
        RATIO_CARD_METRICS,
        "at_close_",
    ).select(
        TAB,
        MONTH,
        "card.metric",
        card_value("other").alias("value_at_close"),
        card_value("card").alias("value_now"),
        (card_value("card") - card_value("other")).alias("drift"),
    )
