"""Scorecard metrics by dimensions other than tab: unit, flag, account, segment and lab location."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally.columns import CASE, DAY, FLAG, L1, L2, LOCATION, MONTH, TAB
from labtally.functions.calendar import month_start, period_start
from labtally.functions.numbers import to_indicator, ratio
from labtally.functions.text import blank_to_null, is_not_blank
from labtally.operators.case_days import (
    aggregate_case_days,
    is_otd_eligible,
    filter_unit_shipments,
)
from labtally.operators.case_master import case_flags, with_case_details
from labtally.operators.invoices import (
    aggregate_invoices_by_dates,
    unpivot_revenue_and_bookings,
)
from labtally.operators.metrics import (
    BOOKINGS,
    OTD,
    RATIO_CARD_METRICS,
    REVENUE,
    TAT,
    Metric,
    values,
)
from labtally.operators.segments import with_segment
from labtally.operators.tabs import OTHER, with_tab_key
from labtally.operators.totals import (
    sum_measures,
    get_measure_columns,
    filter_sources,
    merge_source_totals,
    union_source_totals,
    sum_exprs,
)
from labtally.plans.marts.analog_digital import aggregate_case_health
from labtally.plans.marts.operations import OTD_MART, TAT_MART, read_scorecard_shipments
from labtally.plans.marts.parents import (
    parent_metric_columns,
    parent_delivery_measures,
    parent_money_measures,
)
from labtally.plans.scorecard.profiles import ops_sources, select_revenue_measure
from labtally.rules import STANDARD_RULES, Rules
from labtally.sources.warehouse import Warehouse


def hierarchy_rollup(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return monthly metrics for each unit ("l2"), each parent ("l1") and the whole lab ("all").

    A parent is the sum of its units, so a case that ships in two of them counts twice.
    """
    sources = filter_sources(
        ops_sources(Warehouse(spark, data_dir), rules),
        rules.reported() & is_not_blank(L2),
    )
    unit_totals = union_source_totals(sources, [month_start(), L1, L2])
    level = (
        F.when(F.grouping(L1) == 1, "all")
        .when(F.grouping(L2) == 1, "l1")
        .otherwise("l2")
    )
    return (
        unit_totals.groupingSets([[MONTH, L1, L2], [MONTH, L1], [MONTH]], MONTH, L1, L2)
        .agg(level.alias("rollup_level"), *sum_exprs(get_measure_columns(unit_totals)))
        .select(
            MONTH,
            "rollup_level",
            L1,
            L2,
            REVENUE.value(),
            "otd_shipped",
            *values(RATIO_CARD_METRICS),
        )
        .withColumnRenamed("otd_shipped", "shipped")
    )


def l1_scorecard(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return monthly financial, delivery and turnaround metrics per L1 unit, using the L1 mart rules."""
    warehouse = Warehouse(spark, data_dir)
    sources = [
        parent_money_measures(warehouse.invoice_lines, rules),
        parent_delivery_measures(warehouse.shipments, rules),
    ]
    return merge_source_totals(sources, [month_start(), L1]).select(
        MONTH, L1, *parent_metric_columns()
    )


def analog_digital_scorecard(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compare analog and digital cases per unit and month, using the analog/digital mart rules.

    Turnaround is computed from shipments because the health mart's daily averages can't be re-aggregated.
    """
    warehouse = Warehouse(spark, data_dir)
    flags = case_flags(warehouse.cases, rules)
    shipped = F.col("shipped_case_count")
    health = with_case_details(
        aggregate_case_health(warehouse.shipments, rules, L1, L2), flags
    )
    invoices = with_case_details(
        aggregate_invoices_by_dates(warehouse.invoice_lines, rules, L2, CASE), flags
    )
    return merge_source_totals(
        [health, unpivot_revenue_and_bookings(invoices, rules)],
        [month_start(), L2, FLAG],
    ).select(
        MONTH,
        L2,
        FLAG,
        *values([REVENUE, BOOKINGS]),
        shipped.alias("shipped"),
        ratio("on_time_case_count", shipped).alias("otd"),
        ratio("remake_case_count", shipped).alias("remake_rate"),
        ratio(shipped - F.col("lab_fault_remake_count"), shipped).alias("quality"),
        ratio("tat_sum", "tat_rows").alias("tat"),
    )


def other_tab_composition(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Break down the Other tab by unit and month, including misspelt units and units with no shipments."""
    warehouse = Warehouse(spark, data_dir)
    deliveries = aggregate_case_days(
        read_scorecard_shipments(warehouse, rules).filter(is_otd_eligible())
    )
    revenue = select_revenue_measure(warehouse.revenue_feed).filter(rules.reported())
    unit_totals = with_tab_key(
        merge_source_totals([deliveries, revenue], [month_start(), L2]), warehouse.tabs
    )
    return unit_totals.filter(F.col(TAB) == OTHER).select(
        MONTH,
        L2,
        REVENUE.value(),
        ratio("revenue", F.sum("revenue").over(Window.partitionBy(MONTH))).alias(
            "revenue_share"
        ),
        _shipped_count(),
        (F.isnotnull("revenue") & F.isnull("otd_shipped")).alias("revenue_only"),
    )


def account_scorecard(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the three ratio metrics and the number of standards missed per account and quarter.

    Shipments without an account form one group with a null id.
    """
    shipments = read_scorecard_shipments(Warehouse(spark, data_dir), rules)
    case_days = aggregate_case_days(
        shipments.withColumn("account_id", blank_to_null("account_id")), "account_id"
    )
    return sum_measures(
        case_days, [period_start(DAY, "quarter").alias("quarter_start"), "account_id"]
    ).select(
        "quarter_start",
        "account_id",
        _shipped_count(),
        "remakes",
        *values(RATIO_CARD_METRICS),
        _count_standards_missed(RATIO_CARD_METRICS),
    )


def segment_scorecard(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the three ratio metrics per market segment and month, including the segment the board excludes."""
    warehouse = Warehouse(spark, data_dir)
    shipments = with_segment(
        filter_unit_shipments(warehouse.shipments, rules),
        warehouse.accounts,
        rules.excluded_segment,
    )
    monthly_totals = sum_measures(
        aggregate_case_days(shipments, "segment"), [month_start(), "segment"]
    )
    return monthly_totals.select(
        MONTH, "segment", _shipped_count(), *values(RATIO_CARD_METRICS)
    )


def location_scorecard(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return revenue, on-time delivery, turnaround and the number of standards missed per location and month.

    Only the upstream feeds have a location, so all market segments are included and quality is unavailable.
    """
    warehouse = Warehouse(spark, data_dir)
    feeds = [
        warehouse.revenue_feed,
        OTD_MART.to_totals(warehouse.otd_feed),
        TAT_MART.to_totals(warehouse.tat_feed),
    ]
    monthly_totals = merge_source_totals(
        filter_sources(feeds, rules.reported() & is_not_blank(L2)),
        [month_start(), LOCATION],
    )
    return monthly_totals.select(
        MONTH,
        LOCATION,
        _shipped_count(),
        *values([REVENUE, OTD, TAT]),
        _count_standards_missed([OTD, TAT]),
    )


def _count_standards_missed(metrics: Sequence[Metric]) -> Column:
    return sum(to_indicator(~metric.meets_standard()) for metric in metrics).alias(
        "standards_missed"
    )


def _shipped_count() -> Column:
    return F.zeroifnull("otd_shipped").alias("shipped")
