"""Validate the stored turnaround time (TAT) of shipments against the working-day calendar."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import CASE, DAY, L2, RECEIVED_DATE
from labtally.functions.calendar import month_start
from labtally.functions.numbers import ratio, sum_if
from labtally.operators.case_days import is_tat_eligible, filter_unit_shipments
from labtally.operators.case_master import with_case_details
from labtally.rules import STANDARD_RULES, Rules
from labtally.sources.warehouse import Warehouse


def tat_working_days_audit(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compare stored turnaround with the working days from receipt to shipment, per unit and month.

    The received date is inclusive and the ship date is exclusive. A row is checked only if its case has a
    received date in the case master and the earliest one is on or before the ship date.
    """
    warehouse = Warehouse(spark, data_dir)
    eligible_shipments = filter_unit_shipments(warehouse.shipments, rules).filter(
        is_tat_eligible()
    )
    shipment_counts = eligible_shipments.groupBy(
        DAY, L2, CASE, "tat_business_days"
    ).count()
    earliest_receipts = warehouse.cases.groupBy(CASE).agg(
        F.min(RECEIVED_DATE).alias(RECEIVED_DATE)
    )
    received_date = F.col(RECEIVED_DATE)
    tat_diff = F.col("gap")
    row_count = F.col("count")
    expected_tat = rules.calendar.working_days(received_date, F.date_sub(DAY, 1)).cast(
        "bigint"
    )
    return (
        with_case_details(shipment_counts, earliest_receipts)
        .withColumn(
            "gap",
            F.when(
                received_date <= F.col(DAY), F.col("tat_business_days") - expected_tat
            ),
        )
        .groupBy(month_start(), L2)
        .agg(
            F.sum(row_count).alias("row_count"),
            sum_if(tat_diff.isNotNull(), row_count).alias("checked_rows"),
            sum_if(tat_diff == 0, row_count).alias("equal_rows"),
            sum_if(tat_diff > 0, row_count).alias("higher_rows"),
            sum_if(tat_diff < 0, row_count).alias("lower_rows"),
            ratio(
                F.sum(tat_diff * row_count), sum_if(tat_diff.isNotNull(), row_count)
            ).alias("mean_gap"),
        )
    )
