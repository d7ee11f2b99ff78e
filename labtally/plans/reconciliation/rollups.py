"""Reconcile detail totals with their rollups. Sums should match; distinct counts may not, so gaps are reported."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally.columns import CASE, CASE_DAY_KEYS, DAY, L1, L2, MONTH
from labtally.functions.calendar import month_start
from labtally.functions.numbers import to_money, to_money_or_zero, to_indicator, sum_if
from labtally.functions.text import is_not_blank
from labtally.operators.case_days import aggregate_case_days, is_otd_eligible
from labtally.operators.case_master import case_flags
from labtally.operators.invoices import AMOUNT, invoiced, unpivot_revenue_and_bookings
from labtally.operators.joins import bucket_count, group_by_bucketed, small
from labtally.operators.metrics import OTD
from labtally.operators.totals import (
    sum_measures,
    filter_sources,
    merge_source_totals,
    union_source_totals,
)
from labtally.plans.marts.analog_digital import (
    aggregate_case_health,
    aggregate_invoices_by_case_and_flag,
    build_split_health,
    aggregate_invoices_by_flag,
)
from labtally.plans.marts.bookings import read_attributed_booking_lines
from labtally.plans.marts.operations import OTD_MART, read_scorecard_shipments
from labtally.plans.marts.parents import parent_delivery_measures, parent_money_measures
from labtally.rules import STANDARD_RULES, Rules
from labtally.sources.warehouse import Warehouse


def reconcile_split_to_units(
    shipments: DataFrame,
    invoice_lines: DataFrame,
    health: DataFrame,
    invoices: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Compute :func:`recon_ad_to_l2` from the health mart and invoice totals by flag."""
    unsplit_invoices = invoiced(invoice_lines, DAY, L2)
    unsplit_health = aggregate_case_health(shipments, rules, L1, L2)
    sources = [
        _select_measures(invoices.filter(rules.reported()), L2, split_revenue=AMOUNT),
        _select_measures(
            unsplit_invoices.filter(rules.reported()), L2, plain_revenue=AMOUNT
        ),
        _select_measures(
            health,
            L2,
            split_shipped="shipped_case_count",
            split_remakes="remake_case_count",
        ),
        _select_measures(
            unsplit_health,
            L2,
            plain_shipped="shipped_case_count",
            plain_remakes="remake_case_count",
        ),
    ]
    count_columns = ("split_shipped", "plain_shipped", "split_remakes", "plain_remakes")
    monthly_totals = merge_source_totals(sources, [month_start(), L2]).select(
        MONTH,
        L2,
        *(
            to_money_or_zero(column).alias(column)
            for column in ("split_revenue", "plain_revenue")
        ),
        *(
            F.zeroifnull(column).cast("bigint").alias(column)
            for column in count_columns
        ),
    )
    totals_match = F.expr(
        "split_revenue = plain_revenue AND split_shipped = plain_shipped AND split_remakes = plain_remakes"
    )
    return monthly_totals.withColumn("ok", totals_match)


def reconcile_split_to_parents(
    shipments: DataFrame,
    invoice_lines: DataFrame,
    health: DataFrame,
    invoices: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Compute :func:`recon_l2_to_l1` from the health mart and invoice totals by flag, day and received date."""
    deliveries = parent_delivery_measures(shipments, rules)
    sources = [
        _select_measures(
            unpivot_revenue_and_bookings(invoices, rules),
            L1,
            detail_revenue="revenue",
            detail_bookings="bookings",
        ),
        _select_measures(
            parent_money_measures(invoice_lines, rules),
            L1,
            l1_revenue="revenue",
            l1_bookings="bookings",
        ),
        _select_measures(
            health,
            L1,
            detail_shipped="shipped_case_count",
            detail_on_time="on_time_case_count",
        ),
        _select_measures(
            deliveries,
            L1,
            l1_shipped="shipped_case_count",
            l1_on_time="on_time_case_count",
        ),
    ]
    measure_structs = [
        F.struct(
            F.lit(name).alias("measure_name"),
            to_money_or_zero(f"detail_{name}").alias("detail_total"),
            to_money_or_zero(f"l1_{name}").alias("l1_total"),
        )
        for name in ("revenue", "bookings", "shipped", "on_time")
    ]
    gap = to_money(F.col("detail_total") - F.col("l1_total"))
    monthly_totals = merge_source_totals(sources, [month_start(), L1])
    return monthly_totals.select(
        MONTH, L1, F.inline(F.array(*measure_structs))
    ).withColumns({"gap": gap, "ok": gap == 0})


def recon_ad_to_l2(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compare the analog/digital marts, summed across flags, with totals computed without the case master.

    They differ exactly where a case has multiple flags and is counted once per flag.
    """
    warehouse = Warehouse(spark, data_dir)
    shipments = warehouse.shipments
    invoice_lines = warehouse.invoice_lines
    flags = case_flags(warehouse.cases, rules)
    health = build_split_health(shipments, flags, rules)
    return reconcile_split_to_units(
        shipments,
        invoice_lines,
        health,
        aggregate_invoices_by_case_and_flag(invoice_lines, flags, DAY),
        rules,
    )


def recon_l2_to_l1(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compare each measure of the analog/digital marts, rolled up to L1, with the L1 marts.

    Cases with multiple flags cause a gap in every measure. Cases that ship in two units on the same
    day cause a gap in the counts.
    """
    warehouse = Warehouse(spark, data_dir)
    shipments = warehouse.shipments
    invoice_lines = warehouse.invoice_lines
    flags = case_flags(warehouse.cases, rules)
    health = build_split_health(shipments, flags, rules)
    return reconcile_split_to_parents(
        shipments,
        invoice_lines,
        health,
        aggregate_invoices_by_flag(invoice_lines, flags, rules),
        rules,
    )


def reconcile_tabs_to_all(
    warehouse: Warehouse, scorecard_shipments: DataFrame, rules: Rules
) -> DataFrame:
    """Compute :func:`recon_tab_partition` using the given scorecard shipments."""
    measures = {
        "revenue": (warehouse.revenue_feed.filter(rules.reported()), "revenue"),
        "bookings": (read_attributed_booking_lines(warehouse, rules), "bookings"),
        "shipped": (
            aggregate_case_days(scorecard_shipments.filter(is_otd_eligible())),
            "otd_shipped",
        ),
    }
    sources = [
        _select_measures(df, L2, total=column).withColumn("measure_name", F.lit(name))
        for name, (df, column) in measures.items()
    ]
    unit_totals = union_source_totals(
        filter_sources(sources, is_not_blank(L2)), [month_start(), "measure_name", L2]
    )
    tab_counts = small(
        warehouse.tabs.groupBy(L2).agg(F.count("*").cast("int").alias("claims"))
    )
    total = to_money("total")
    aggregates = {
        "all_total": F.sum(total),
        "named_total": F.sum(total * F.col("claims")),
        "other_total": sum_if(F.isnull("claims"), total),
    }
    return (
        unit_totals.join(tab_counts, L2, "left")
        .groupBy(MONTH, "measure_name")
        .agg(
            *(
                to_money_or_zero(amount).alias(name)
                for name, amount in aggregates.items()
            )
        )
        .withColumn(
            "ok", F.col("named_total") + F.col("other_total") == F.col("all_total")
        )
    )


def recon_tab_partition(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Check that the named tabs and Other sum to All for monthly revenue, bookings and shipped cases.

    All counts each unit once, so a unit mapped to two tabs is double-counted and fails the check.
    """
    warehouse = Warehouse(spark, data_dir)
    return reconcile_tabs_to_all(
        warehouse, read_scorecard_shipments(warehouse, rules), rules
    )


def recon_parent_rollup(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compare each unit's on-time rate with its parent's pooled rate, using the upstream snapshot.

    ``verdict_differs`` flags months in which substituting the parent's rate would change the unit's
    status colour, which is why the board never falls back to it.
    """
    feed = OTD_MART.to_totals(Warehouse(spark, data_dir).otd_feed).filter(
        rules.reported() & is_not_blank(L2)
    )
    parent_window = Window.partitionBy(MONTH, L1)
    return (
        sum_measures(feed, [month_start(), L1, L2])
        .withColumns(
            {
                "shipped": OTD.denominator,
                "unit_otd": OTD.value(),
                "unit_good": OTD.meets_standard(),
            }
        )
        .withColumns(
            {
                measure: F.sum(measure).over(parent_window)
                for measure in OTD_MART.measures
            }
        )
        .select(
            MONTH,
            L1,
            L2,
            "shipped",
            "unit_otd",
            OTD.value().alias("parent_otd"),
            (F.col("unit_otd") - OTD.value()).alias("gap"),
            (F.col("unit_good") != OTD.meets_standard()).alias("verdict_differs"),
        )
    )


def recon_case_counts(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count each month's cases at several grains, from distinct cases to the sum of daily counts per unit.

    After aggregating to case-days, a case has at most a few rows per day. One shuffle and sort orders them,
    and each coarser count includes only the first row of each case, day or parent unit. The bucket count
    of both shuffles scales with shipment volume to keep the data per task bounded.
    """
    warehouse = Warehouse(spark, data_dir)
    num_buckets = bucket_count(warehouse.shipments)
    has_case_number = F.isnotnull(CASE)
    case_window = Window.partitionBy(CASE, MONTH).orderBy(DAY, L1)

    def flag_first_row(*grain: str) -> Column:
        matches_previous = [
            F.equal_null(column, F.lag(column).over(case_window)) for column in grain
        ]
        return to_indicator(has_case_number & ~reduce(and_, matches_previous))

    counts = (
        group_by_bucketed(
            read_scorecard_shipments(warehouse, rules), CASE_DAY_KEYS, num_buckets
        )
        .agg(
            F.count("*").alias("row_count"),
            F.max(to_indicator(is_otd_eligible())).alias("otd_shipped"),
        )
        .withColumns(
            {MONTH: month_start(), "by_day_unit": to_indicator(has_case_number)}
        )
        .repartition(num_buckets, CASE, MONTH)
        .withColumns(
            {
                "distinct_cases": flag_first_row(MONTH),
                "by_day": flag_first_row(DAY),
                "by_day_l1": flag_first_row(DAY, L1),
            }
        )
    )
    return sum_measures(counts, [MONTH]).select(
        MONTH,
        "row_count",
        "distinct_cases",
        "by_day",
        "by_day_l1",
        "by_day_unit",
        "otd_shipped",
    )


def _select_measures(df: DataFrame, unit_column: str, **columns: str) -> DataFrame:
    """Select the day, the unit and the given columns, aliasing each to its keyword name."""
    return df.select(
        DAY,
        unit_column,
        *(F.col(column).alias(name) for name, column in columns.items()),
    )
