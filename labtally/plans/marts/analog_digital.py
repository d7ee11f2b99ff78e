"""Daily marts split by whether a case was received as an analog impression or as a digital scan.

These marts use the top-level unit rules rather than the scorecard rules: a row requires an L1 instead of an
L2, try-ins and all accounts are included, and a lab fault requires an exact tag match. A case with two
flags in the case master is counted under both, unless the rules require one flag per case;
``recon_case_unique`` reports those cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import (
    CASE,
    DAY,
    DAY_UNIT_KEYS,
    DAY_UNIT_TYPES,
    FLAG,
    L1,
    L2,
    RECEIVED_DATE,
)
from labtally.functions.numbers import MONEY_TYPE, to_indicator, ratio
from labtally.functions.text import is_lab_fault_tag, is_not_blank
from labtally.operators.case_master import case_flags, with_case_details
from labtally.operators.invoices import AMOUNT, invoiced, aggregate_invoices_by_dates
from labtally.operators.totals import sum_measures
from labtally.rules import FLAG_RULES, STANDARD_RULES, Rules
from labtally.sources.schema import Mart
from labtally.sources.warehouse import (
    CASES,
    FLAG_CHANGES,
    INVOICE_LINES,
    SHIPMENTS,
    Warehouse,
)

_COUNT_COLUMNS = (
    "shipped_case_count",
    "on_time_case_count",
    "remake_case_count",
    "lab_fault_remake_count",
)


def _define_split_mart(name: str, **measure_types: str) -> Mart:
    sources = (SHIPMENTS, INVOICE_LINES, CASES, FLAG_CHANGES)
    return Mart(
        name,
        {**DAY_UNIT_TYPES, FLAG: "string", **measure_types},
        rules=FLAG_RULES,
        sources=sources,
    )


SPLIT_HEALTH_MART = _define_split_mart(
    "bu_health_l2ad",
    **dict.fromkeys(_COUNT_COLUMNS, "decimal(18,0)"),
    avg_tat_business_days="double",
)
SPLIT_REVENUE_MART = _define_split_mart("bu_revenue_l2ad", revenue=MONEY_TYPE)
SPLIT_BOOKINGS_MART = _define_split_mart("bu_bookings_l2ad", bookings=MONEY_TYPE)
SPLIT_MARTS = (SPLIT_HEALTH_MART, SPLIT_REVENUE_MART, SPLIT_BOOKINGS_MART)


def aggregate_case_health(
    shipments: DataFrame, rules: Rules, *unit_columns: str
) -> DataFrame:
    """Aggregate shipments by day, case and ``unit_columns`` into 0/1 indicators and a turnaround count and sum."""
    has_case_key = F.isnotnull(CASE)
    is_remake = has_case_key & F.col("is_remake")
    conditions = (
        has_case_key,
        has_case_key & F.col("is_on_time_delivery"),
        is_remake,
        is_remake & is_lab_fault_tag("remake_fault"),
    )
    return (
        shipments.filter(rules.reported() & is_not_blank(L1))
        .groupBy(DAY, *unit_columns, CASE)
        .agg(
            *(
                F.max(to_indicator(condition)).alias(column)
                for condition, column in zip(conditions, _COUNT_COLUMNS, strict=True)
            ),
            F.count("tat_business_days").alias("tat_rows"),
            F.sum("tat_business_days").alias("tat_sum"),
        )
    )


def build_split_health(
    shipments: DataFrame, flags: DataFrame, rules: Rules
) -> DataFrame:
    """Build the health mart from shipments and the case-to-flag mapping in ``flags``."""
    totals = sum_measures(
        with_case_details(aggregate_case_health(shipments, rules, L1, L2), flags),
        [*DAY_UNIT_KEYS, FLAG],
    )
    return SPLIT_HEALTH_MART.shape(
        totals.withColumn("avg_tat_business_days", ratio("tat_sum", "tat_rows"))
    )


def aggregate_invoices_by_flag(
    invoice_lines: DataFrame, flags: DataFrame, rules: Rules
) -> DataFrame:
    """Sum invoices by invoice date, received date, unit and flag, so revenue and bookings share one join."""
    case_totals = aggregate_invoices_by_dates(invoice_lines, rules, L1, L2, CASE)
    return sum_measures(
        with_case_details(case_totals, flags), [DAY, RECEIVED_DATE, L1, L2, FLAG]
    )


def aggregate_invoices_by_case_and_flag(
    invoice_lines: DataFrame, flags: DataFrame, day: str
) -> DataFrame:
    """Sum invoices by the ``day`` column, unit, case and flag, as input to either the revenue or bookings mart."""
    return with_case_details(invoiced(invoice_lines, day, L1, L2, CASE), flags)


def split_revenue(invoice_totals: DataFrame, rules: Rules) -> DataFrame:
    """Build the revenue mart from invoice totals that include the flag column."""
    return _build_amount_mart(SPLIT_REVENUE_MART, invoice_totals, DAY, rules)


def build_split_bookings(invoice_totals: DataFrame, rules: Rules) -> DataFrame:
    """Build the bookings mart from invoice totals that include the flag column."""
    return _build_amount_mart(SPLIT_BOOKINGS_MART, invoice_totals, RECEIVED_DATE, rules)


def build_split_mart_rows(
    health_df: DataFrame, invoice_totals: DataFrame, rules: Rules
) -> dict[Mart, DataFrame]:
    """Build all three marts from the outputs of :func:`build_split_health` and :func:`aggregate_invoices_by_flag`."""
    return {
        SPLIT_HEALTH_MART: health_df,
        SPLIT_REVENUE_MART: split_revenue(invoice_totals, rules),
        SPLIT_BOOKINGS_MART: build_split_bookings(invoice_totals, rules),
    }


def bu_health_l2ad(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return shipped, on-time, remake and lab-fault case counts and mean turnaround per day, unit and flag.

    The mean is computed over shipment rows and is non-additive, so it can't be re-averaged over a longer period.
    """
    warehouse = Warehouse(spark, data_dir)
    return build_split_health(
        warehouse.shipments, case_flags(warehouse.cases, rules), rules
    )


def bu_revenue_l2ad(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return revenue per invoice date, billing unit and flag; null if all line amounts are null."""
    warehouse = Warehouse(spark, data_dir)
    flags = case_flags(warehouse.cases, rules)
    return split_revenue(
        aggregate_invoices_by_case_and_flag(warehouse.invoice_lines, flags, DAY), rules
    )


def bu_bookings_l2ad(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the invoiced amount per received date, billing unit and flag, regardless of invoice date."""
    warehouse = Warehouse(spark, data_dir)
    flags = case_flags(warehouse.cases, rules)
    return build_split_bookings(
        aggregate_invoices_by_case_and_flag(
            warehouse.invoice_lines, flags, RECEIVED_DATE
        ),
        rules,
    )


def _build_amount_mart(
    mart: Mart, invoice_totals: DataFrame, day: str, rules: Rules
) -> DataFrame:
    totals = (
        invoice_totals.filter(rules.reported(day))
        .groupBy(day, L1, L2, FLAG)
        .agg(F.sum(AMOUNT))
    )
    return mart.shape(totals.toDF(*mart.columns))
