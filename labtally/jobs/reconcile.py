"""Run all reconciliation checks as a single job after publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import CASE, DAY, FLAG, L1, L2, RECEIVED_DATE
from labtally.operators.case_days import filter_unit_shipments
from labtally.operators.case_master import case_flags
from labtally.operators.invoices import AMOUNT
from labtally.operators.joins import bucket_count, group_by_bucketed
from labtally.operators.segments import with_counted_flag
from labtally.operators.totals import union_by_name
from labtally.plans.marts.analog_digital import (
    build_split_health,
    aggregate_invoices_by_flag,
)
from labtally.plans.reconciliation.assumptions import (
    check_case_uniqueness,
    check_taxonomy_labels,
    check_tat_uniqueness,
)
from labtally.plans.reconciliation.rollups import (
    reconcile_split_to_parents,
    reconcile_split_to_units,
    reconcile_tabs_to_all,
)
from labtally.plans.reconciliation.sources import recon_revenue_sources
from labtally.rules import STANDARD_RULES, Rules
from labtally.session import parallel_map
from labtally.sources.schema import Table
from labtally.sources.scratch import ScratchDir
from labtally.sources.store import Store
from labtally.sources.warehouse import Warehouse

SUMMARY_TABLE = Table(
    "reconciliation_summary",
    {"check_name": "string", "findings": "bigint", "passed": "boolean"},
)

_FAILED_VERDICT_FILTER = "verdict != 'ok'"


def reconciliation_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Run seven checks, write each one's findings to ``NAME_findings``, and return a summary row per check.

    Findings don't raise errors, so a failing check doesn't stop the others. Shipments, invoice lines and cases
    are each read once, pre-aggregated and bucketed by case, so no check shuffles them again. The findings
    and summary atomically replace those of the previous run.
    """
    store = Store(spark, output)
    warehouse = Warehouse(spark, data_dir)
    row_count = F.col("count")
    with store.change() as draft, ScratchDir(spark, "reconcile") as scratch:
        shipments, invoice_lines, cases = _build_rollups(warehouse, rules, scratch)
        flags = case_flags(cases, rules)
        scorecard_shipments = filter_unit_shipments(shipments, rules).filter("counted")
        marts = scratch.hold_together(
            build_split_health(shipments, flags, rules),
            aggregate_invoices_by_flag(invoice_lines, flags, rules),
        )
        checks = {
            "recon_ad_to_l2": lambda: reconcile_split_to_units(
                shipments, invoice_lines, *marts, rules
            ).filter("NOT ok"),
            "recon_l2_to_l1": lambda: reconcile_split_to_parents(
                shipments, invoice_lines, *marts, rules
            ).filter("NOT ok"),
            "recon_tab_partition": lambda: reconcile_tabs_to_all(
                warehouse, scorecard_shipments, rules
            ).filter("NOT ok"),
            "recon_revenue_sources": lambda: recon_revenue_sources(
                spark, data_dir
            ).filter("NOT ok"),
            "recon_case_unique": lambda: check_case_uniqueness(
                cases, invoice_lines, row_count, rules
            ),
            "recon_tat_unique": lambda: check_tat_uniqueness(
                scorecard_shipments, row_count
            ),
            "recon_taxonomy": lambda: check_taxonomy_labels(
                shipments, invoice_lines, warehouse.products, row_count
            ).filter(_FAILED_VERDICT_FILTER),
        }
        summaries = parallel_map(
            spark, lambda name: _write_findings(draft, name, checks[name]()), checks
        )
        draft.write(SUMMARY_TABLE, union_by_name(*summaries))
    return store.read(SUMMARY_TABLE)


def _build_rollups(
    warehouse: Warehouse, rules: Rules, scratch: ScratchDir
) -> list[DataFrame]:
    """Aggregate shipments, invoice lines and cases to the grain the checks need, with a source row ``count``."""
    flagged_shipments = with_counted_flag(
        warehouse.shipments, warehouse.accounts, rules.excluded_segment
    )
    shipments = flagged_shipments.drop("account_id", "loaded_at", "remake_fault")
    null_fault = F.lit(None).cast("string")
    num_buckets = bucket_count(
        warehouse.shipments, warehouse.invoice_lines, warehouse.cases
    )
    grouped_lines = group_by_bucketed(
        warehouse.invoice_lines, [DAY, RECEIVED_DATE, L1, L2, CASE], num_buckets
    )
    rollups = [
        group_by_bucketed(shipments, shipments.columns, num_buckets)
        .count()
        .withColumn("remake_fault", null_fault),
        grouped_lines.agg(F.sum(AMOUNT).alias(AMOUNT), F.count("*").alias("count")),
        group_by_bucketed(warehouse.cases, [CASE, FLAG], num_buckets).count(),
    ]
    return parallel_map(
        warehouse.spark,
        lambda df: scratch.hold_bucketed(df, CASE, num_buckets),
        rollups,
    )


def _write_findings(store: Store, check_name: str, findings: DataFrame) -> DataFrame:
    """Write a check's findings and return its summary row."""
    table = Table.like(f"{check_name}_findings", findings)
    finding_count = F.count("*")
    store.write(table, findings)
    return (
        store.read(table)
        .agg(F.lit(check_name), finding_count, finding_count == 0)
        .toDF(*SUMMARY_TABLE.columns)
    )
