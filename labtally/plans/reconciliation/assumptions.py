"""Data quality checks for source constraints that the marts assume but the sources do not enforce."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import CASE, CASE_DAY_KEYS, L1, L2
from labtally.functions.numbers import to_money, to_money_or_zero
from labtally.functions.text import is_blank
from labtally.operators.case_days import is_tat_eligible
from labtally.operators.case_master import find_multi_flag_cases
from labtally.operators.invoices import AMOUNT, invoiced
from labtally.operators.totals import union_by_name
from labtally.plans.marts.operations import read_scorecard_shipments
from labtally.rules import STANDARD_RULES, TAXONOMY, Rules
from labtally.sources.warehouse import INVOICE_LINES, PRODUCTS, SHIPMENTS, Warehouse


def check_case_uniqueness(
    cases: DataFrame, invoice_lines: DataFrame, copies: Column, rules: Rules
) -> DataFrame:
    """Compute :func:`recon_case_unique` from the case master and invoice lines, weighting case rows by ``copies``."""
    case_revenue = invoiced(invoice_lines.filter(rules.reported()), CASE)
    revenue = to_money_or_zero(AMOUNT)
    return (
        find_multi_flag_cases(cases, copies)
        .join(case_revenue.hint("merge"), CASE, "left")
        .withColumns(
            {
                "revenue": revenue,
                "excess_revenue": to_money(revenue * (F.col("flag_count") - 1)),
            }
        )
        .drop(AMOUNT)
    )


def check_tat_uniqueness(scorecard_shipments: DataFrame, copies: Column) -> DataFrame:
    """Compute :func:`recon_tat_unique` from the scorecard shipments, weighting each row by ``copies``."""
    return (
        scorecard_shipments.filter(is_tat_eligible())
        .groupBy(*CASE_DAY_KEYS)
        .agg(
            F.sum(copies).alias("row_count"),
            F.sum(copies * F.col("tat_business_days")).alias("tat_sum"),
            F.min("tat_business_days").alias("tat_min"),
            F.max("tat_business_days").alias("tat_max"),
        )
        .filter((F.col("row_count") > 1) | F.isnull(CASE))
    )


def check_taxonomy_labels(
    shipments: DataFrame, invoice_lines: DataFrame, products: DataFrame, copies: Column
) -> DataFrame:
    """Compute :func:`recon_taxonomy` from the fact tables and product catalog, weighting fact rows by ``copies``."""
    tables = {
        SHIPMENTS: (shipments, copies),
        INVOICE_LINES: (invoice_lines, copies),
        PRODUCTS: (products, F.lit(1)),
    }
    label_counts = [
        df.groupBy(F.lit(table.name).alias("table_name"), L1, L2).agg(
            F.sum(weight).alias("row_count")
        )
        for table, (df, weight) in tables.items()
    ]
    parent_map_entries = [
        F.lit(label)
        for parent, units in TAXONOMY.items()
        for unit in units
        for label in (unit, parent)
    ]
    expected_parent = F.try_element_at(F.create_map(*parent_map_entries), F.trim(L2))
    verdict = (
        F.when(is_blank(L2), "blank_l2")
        .when(expected_parent.isNull(), "unknown_l2")
        .when(is_blank(L1), "blank_l1")
        .when(F.trim(L1) != expected_parent, "wrong_parent")
        .when((F.trim(L1) != F.col(L1)) | (F.trim(L2) != F.col(L2)), "padded")
        .otherwise("ok")
    )
    return union_by_name(*label_counts).withColumn("verdict", verdict)


def recon_case_unique(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return cases with multiple flags and the revenue that the analog/digital mart overcounts for them."""
    warehouse = Warehouse(spark, data_dir)
    return check_case_uniqueness(
        warehouse.cases, warehouse.invoice_lines, F.lit(1), rules
    )


def recon_tat_unique(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return case-days with duplicate rows or a null case number, both of which inflate turnaround time.

    Duplicate rows each add to the numerator while the case counts once in the denominator. Rows with
    a null case number add to the numerator only.
    """
    return check_tat_uniqueness(
        read_scorecard_shipments(Warehouse(spark, data_dir), rules), copies=F.lit(1)
    )


def recon_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each L1/L2 pair in the fact tables and catalog, reporting its most severe taxonomy violation."""
    warehouse = Warehouse(spark, data_dir)
    return check_taxonomy_labels(
        warehouse.shipments,
        warehouse.invoice_lines,
        warehouse.products,
        copies=F.lit(1),
    )
