"""Good/bad status of ratio metrics: the daily heat map, bad-day streaks and the effect of target overrides."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally.columns import DAY, MONTH, TAB
from labtally.functions.calendar import validate_range_name, month_start
from labtally.operators.metrics import (
    STATUS_METRICS,
    unpivot_to_cards,
    card_status,
    with_target_status,
)
from labtally.operators.tabs import aggregate_by_tab
from labtally.plans.scorecard.profiles import read_case_measures
from labtally.rules import STANDARD_RULES, Rules
from labtally.sources.warehouse import Warehouse


def heat_map(
    spark: SparkSession,
    data_dir: str,
    *,
    active_range: str = "month",
    first: date | None = None,
    last: date | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return one cell per tab, day and ratio metric with cases, evaluated against the active range's targets.

    All days are included unless ``first`` or ``last`` is given. ``cut_point`` is the threshold shown in the
    legend: the tab's target, falling back to the standard.
    """
    warehouse = Warehouse(spark, data_dir).during(first or date.min, last or date.max)
    cells = _evaluate_ratios(warehouse, F.col(DAY), active_range, rules)
    case_count = F.col("card.denominator").alias("case_count")
    return cells.select(
        TAB, DAY, "metric", "metric_value", case_count, "cut_point", "status"
    )


def heat_map_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    active_range: str = "month",
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Find streaks of consecutive bad heat-map cells per tab and metric, skipping days without a cell.

    Uses gaps-and-islands grouping: bad cells with the same number of later good cells form one streak,
    which is ongoing if that number is zero. Each window partition has at most one row per calendar day.
    """
    cells = _evaluate_ratios(
        Warehouse(spark, data_dir), F.col(DAY), active_range, rules
    )
    is_good = F.col("status") == "good"
    latest_first_window = Window.partitionBy(TAB, "metric").orderBy(F.desc(DAY))
    worst_value = F.when(
        F.bool_and("card.higher_is_better"), F.min("metric_value")
    ).otherwise(F.max("metric_value"))
    return (
        cells.withColumn("good_after", F.count_if(is_good).over(latest_first_window))
        .filter(~is_good)
        .groupBy(TAB, "metric", "good_after")
        .agg(
            F.min(DAY).alias("start_date"),
            F.max(DAY).alias("end_date"),
            F.count("*").cast("int").alias("bad_days"),
            worst_value.alias("worst_value"),
        )
        .withColumn("ongoing", F.col("good_after") == 0)
        .drop("good_after")
    )


def target_override_effect(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Evaluate each tab's monthly ratios against the standard and its own target, flagging status differences."""
    monthly_cards = _evaluate_ratios(
        Warehouse(spark, data_dir), month_start(), "month", rules
    )
    standard_status = card_status("card.standard")
    return monthly_cards.select(
        TAB,
        MONTH,
        "metric",
        "metric_value",
        "cut_point",
        standard_status.alias("standard_status"),
        "status",
        (standard_status != F.col("status")).alias("flipped"),
    )


def _evaluate_ratios(
    warehouse: Warehouse, period: Column, range_name: str, rules: Rules
) -> DataFrame:
    validate_range_name(range_name)
    totals = aggregate_by_tab(
        [read_case_measures(warehouse, rules)], warehouse.tabs, [period]
    )
    tab_and_period = totals.columns[:2]
    cards = unpivot_to_cards(totals, tab_and_period, STATUS_METRICS).filter(
        F.col("card.denominator") > 0
    )
    return with_target_status(
        cards.withColumn("range_name", F.lit(range_name)), warehouse.targets
    )
