"""Percentile reports for the distributions underlying scorecard averages and totals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally.columns import CASE, DAY, L2, MONTH, TAB
from labtally.functions.calendar import month_start, period_start
from labtally.functions.numbers import ratio, sum_if
from labtally.functions.text import is_not_blank
from labtally.operators.case_days import is_tat_eligible
from labtally.operators.invoices import AMOUNT
from labtally.operators.metrics import TAT
from labtally.operators.tabs import aggregate_by_tab, explode_tabs
from labtally.plans.marts.operations import read_scorecard_shipments
from labtally.rules import STANDARD_RULES, Rules
from labtally.sources.warehouse import Warehouse

PERCENTILES = (50, 90, 99)


def tat_percentiles(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute exact turnaround percentiles per tab and month, and the share of rows within the TAT standard.

    Turnaround is an integer number of days, so a histogram gives exact ranks without sorting the shipment rows.
    """
    warehouse = Warehouse(spark, data_dir)
    tat_days = F.col("tat_business_days")
    row_count = F.col("rows")
    eligible_shipments = (
        read_scorecard_shipments(warehouse, rules)
        .filter(is_tat_eligible())
        .select(DAY, L2, tat_days, F.lit(1).alias("rows"))
    )
    histogram = aggregate_by_tab(
        [eligible_shipments], warehouse.tabs, [month_start(), "tat_business_days"]
    )
    tab_month_window = Window.partitionBy(TAB, MONTH)
    cumulative_counts = histogram.withColumns(
        {
            "at_or_below": F.sum(row_count).over(tab_month_window.orderBy(tat_days)),
            "total": F.sum(row_count).over(tab_month_window),
        }
    )

    def percentile_expr(percent: int) -> Column:
        meets_threshold = F.col("at_or_below") * 100 >= F.col("total") * percent
        return F.min(F.when(meets_threshold, tat_days)).alias(f"p{percent}")

    return cumulative_counts.groupBy(TAB, MONTH).agg(
        F.sum(row_count).alias("row_count"),
        *map(percentile_expr, PERCENTILES),
        F.max(tat_days).alias("max_tat"),
        ratio(sum_if(tat_days <= TAT.standard, row_count), F.sum(row_count)).alias(
            "within_standard"
        ),
    )


def approx_case_value_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    accuracy: int = 1000,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Compute the approximate median and upper quantiles of invoiced value per case, by tab and quarter.

    Each estimate is an actual case value with a relative rank error of at most 1/``accuracy``.
    The quantile sketches are merged across partitions, so no single task processes all the cases of a tab.
    """
    warehouse = Warehouse(spark, data_dir)
    invoice_lines = warehouse.invoice_lines.filter(
        rules.reported() & is_not_blank(CASE) & F.isnotnull(AMOUNT)
    )
    quantiles = F.percentile_approx(
        "value", [percent / 100 for percent in PERCENTILES], accuracy
    )
    return (
        explode_tabs(invoice_lines, warehouse.tabs, spread_by=["invoice_line_id"])
        .groupBy(TAB, period_start(DAY, "quarter").alias("quarter_start"), CASE)
        .agg(F.sum(AMOUNT).alias("value"))
        .groupBy(TAB, "quarter_start")
        .agg(
            F.count("*").alias("case_count"),
            F.max("value").alias("max_value"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(PERCENTILES)
            ),
        )
    )
