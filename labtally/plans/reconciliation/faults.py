"""Sensitivity of the quality metric to its denominator and to fault tagging."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally.columns import CASE, L2, MONTH, TAB
from labtally.functions.calendar import month_start
from labtally.functions.numbers import ratio
from labtally.functions.text import is_lab_fault_tag, mentions_lab
from labtally.operators.case_days import aggregate_case_days
from labtally.operators.metrics import QUALITY, QUALITY_OF_REMAKES
from labtally.operators.tabs import aggregate_by_tab
from labtally.operators.totals import sum_measures
from labtally.plans.marts.operations import read_scorecard_shipments
from labtally.plans.scorecard.profiles import read_case_measures
from labtally.rules import STANDARD_RULES, Rules
from labtally.sources.warehouse import Warehouse


def recon_quality_denominator(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compare quality per tab and month using two denominators: shipped cases and remakes.

    The board uses shipped cases. With remakes as the denominator, a unit that tags nearly every remake
    as a lab fault scores close to 0, however few remakes it has.
    """
    warehouse = Warehouse(spark, data_dir)
    return aggregate_by_tab(
        [read_case_measures(warehouse, rules)], warehouse.tabs, [month_start()]
    ).select(
        TAB,
        MONTH,
        QUALITY.denominator.alias("shipped"),
        "remakes",
        "lab_faults",
        QUALITY.value().alias("quality_shipped"),
        QUALITY_OF_REMAKES.value(),
    )


def recon_fault_share(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compare each unit's monthly lab-fault share of remakes with that of all other units combined."""
    remakes = read_scorecard_shipments(Warehouse(spark, data_dir), rules).filter(
        "is_remake"
    )
    month_window = Window.partitionBy(MONTH)

    def sum_other_units(measure: str) -> Column:
        return F.sum(measure).over(month_window) - F.col(measure)

    lab_share = ratio("lab_faults", "remakes")
    return (
        sum_measures(aggregate_case_days(remakes), [month_start(), L2])
        .filter(F.col("remakes") > 0)
        .select(
            MONTH,
            L2,
            "remakes",
            "lab_faults",
            lab_share.alias("lab_share"),
            ratio(sum_other_units("lab_faults"), sum_other_units("remakes")).alias(
                "rest_share"
            ),
            F.rank().over(month_window.orderBy(lab_share.desc())).alias("share_rank"),
        )
    )


def recon_fault_rules(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Classify each distinct remake fault text under the exact-match and substring-match lab-fault rules."""
    remakes = Warehouse(spark, data_dir).shipments.filter(
        rules.reported() & F.col("is_remake")
    )
    exact_match = is_lab_fault_tag("remake_fault")
    substring_match = mentions_lab("remake_fault")
    return (
        remakes.groupBy("remake_fault")
        .agg(
            F.count("*").alias("row_count"), F.count_distinct(CASE).alias("case_count")
        )
        .withColumns(
            {
                "exact_rule": exact_match,
                "substring_rule": substring_match,
                "rules_differ": exact_match != substring_match,
            }
        )
    )
