"""The scorecard's three case marts: on-time delivery (OTD), turnaround time (TAT) and remakes."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import DAY_UNIT_KEYS, DAY_UNIT_TYPES
from labtally.operators.case_days import (
    OTD_MEASURES,
    REMAKE_MEASURES,
    TAT_MEASURES,
    aggregate_case_days,
    filter_scorecard_shipments,
    is_otd_eligible,
    is_tat_eligible,
    filter_unit_shipments,
)
from labtally.operators.totals import sum_measures
from labtally.rules import FLOOR_RULES, SCORECARD_RULES, STANDARD_RULES, Rules
from labtally.sources.schema import Mart
from labtally.sources.warehouse import ACCOUNTS, SHIPMENTS, Warehouse


@dataclass(frozen=True, eq=False)
class CaseMart(Mart):
    """A mart that publishes a subset of case ``measures`` per day and unit under mart-specific column names."""

    measures: Sequence[str]

    def from_totals(self, daily_totals: DataFrame) -> DataFrame:
        """Select this mart's rows and columns from the output of :func:`daily_case_totals`."""
        mart_df = daily_totals.filter(F.isnotnull(self.measures[0])).select(
            *DAY_UNIT_KEYS, *self.measures
        )
        return self.shape(mart_df.toDF(*self.columns))

    def to_totals(self, mart_df: DataFrame) -> DataFrame:
        """Rename the mart's columns to their measure names, which are unique across marts."""
        return mart_df.withColumnsRenamed(
            dict(zip(self.columns, (*DAY_UNIT_KEYS, *self.measures), strict=True))
        )


def _define_case_mart(
    name: str, measures: Sequence[str], **column_types: str
) -> CaseMart:
    return CaseMart(
        name,
        {**DAY_UNIT_TYPES, **column_types},
        measures,
        rules=SCORECARD_RULES,
        sources=(SHIPMENTS, ACCOUNTS),
    )


OTD_MART = _define_case_mart(
    "otd_daily_l2_ops", OTD_MEASURES, shipped_case_count="int", on_time_case_count="int"
)
TAT_MART = _define_case_mart(
    "tat_daily_l2_ops", TAT_MEASURES, case_count="int", tat_sum="decimal(18,0)"
)
REMAKE_MART = _define_case_mart(
    "remake_daily_l2_ops",
    REMAKE_MEASURES,
    shipped_case_count="int",
    remake_case_count="int",
    lab_fault_remake_count="int",
)
CASE_MARTS = (OTD_MART, TAT_MART, REMAKE_MART)
ALL_SEGMENT_REMAKE_MART = replace(
    REMAKE_MART, name="remake_daily_all_segments", rules=FLOOR_RULES, sources=()
)


def read_scorecard_shipments(warehouse: Warehouse, rules: Rules) -> DataFrame:
    """Read the shipments included in the scorecard."""
    return filter_scorecard_shipments(warehouse.shipments, warehouse.accounts, rules)


def daily_case_totals(shipments: DataFrame) -> DataFrame:
    """Aggregate pre-filtered shipments into the measures of all three marts, per day and unit."""
    return sum_measures(aggregate_case_days(shipments), DAY_UNIT_KEYS)


def aggregate_daily_deliveries(shipments: DataFrame) -> DataFrame:
    """Build the OTD mart from pre-filtered shipments."""
    return OTD_MART.from_totals(daily_case_totals(shipments.filter(is_otd_eligible())))


def aggregate_daily_remakes(shipments: DataFrame) -> DataFrame:
    """Build a remake mart from pre-filtered shipments."""
    return REMAKE_MART.from_totals(daily_case_totals(shipments))


def otd_daily_l2_ops(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count shipped and on-time cases per day and unit, omitting the excluded segment.

    Try-ins and rows without a case key are excluded. A case with multiple shipments is counted once, and is
    on time if any of them is. Unit labels are not trimmed, so a whitespace-padded label gets its own row.
    """
    return aggregate_daily_deliveries(
        read_scorecard_shipments(Warehouse(spark, data_dir), rules)
    )


def tat_daily_l2_ops(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Sum turnaround days and count TAT-eligible cases per day and unit, omitting the excluded segment.

    The sum and count are stored separately so that any date range can be averaged. Days are summed over rows
    but cases are counted once; ``recon_tat_unique`` reports the resulting discrepancies.
    """
    eligible_shipments = read_scorecard_shipments(
        Warehouse(spark, data_dir), rules
    ).filter(is_tat_eligible())
    return TAT_MART.from_totals(daily_case_totals(eligible_shipments))


def remake_daily_l2_ops(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count cases, remakes and lab-fault remakes per day and unit, omitting the excluded segment.

    The shipped count is the quality metric's denominator. It includes try-ins, so it is larger than the OTD mart's.
    """
    return aggregate_daily_remakes(
        read_scorecard_shipments(Warehouse(spark, data_dir), rules)
    )


def remake_daily_all_segments(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Build the remake mart over all accounts, for consistency with the upstream snapshots, which exclude none."""
    return aggregate_daily_remakes(
        filter_unit_shipments(Warehouse(spark, data_dir).shipments, rules)
    )
