"""Incrementally refresh the analog/digital marts as facts arrive and flags are corrected.

A flag applies to a case's entire history, so a correction affects every day on which the case was shipped,
invoiced or received. Those days are recomputed along with the days that have new rows.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import CASE, DAY, DAY_UNIT_KEYS, FLAG, RECEIVED_DATE
from labtally.functions.calendar import in_dates
from labtally.operators.case_master import apply_flag_corrections
from labtally.operators.joins import prefilter_by_batch_keys, split_by_bloom_filter
from labtally.operators.totals import union_by_name
from labtally.plans.marts.analog_digital import (
    SPLIT_BOOKINGS_MART,
    SPLIT_HEALTH_MART,
    SPLIT_MARTS,
    SPLIT_REVENUE_MART,
    build_split_mart_rows,
    build_split_health,
    aggregate_invoices_by_flag,
)
from labtally.rules import DEFAULT_LOAD_CUTOFF, STANDARD_RULES, Rules
from labtally.session import parallel_map
from labtally.sources.deliveries import StagedDeliveries, loaded_before
from labtally.sources.provenance import (
    SourceFileDiff,
    diff_source_files,
    record_provenance,
    require_matching_rules,
)
from labtally.sources.schema import Mart
from labtally.sources.scratch import ScratchDir
from labtally.sources.store import Store, collect_days
from labtally.sources.updates import overwrite_days
from labtally.sources.warehouse import (
    CASES,
    FLAG_CHANGES,
    INVOICE_LINES,
    SHIPMENTS,
    Warehouse,
)

StaleDays = dict[Mart, list[date] | None]


def refresh_analog_digital(
    store: Store, warehouse: Warehouse, *, rules: Rules = STANDARD_RULES
) -> list[date]:
    """Refresh the analog/digital marts with new shipments, invoice lines, cases and flag corrections.

    Returns the days overwritten in any of the three marts. The marts then match a full rebuild with the
    corrected flags. A correction that doesn't change a case's flags overwrites nothing.
    """
    overwritten_days = []
    with store.change() as txn, ScratchDir(store.spark, "corrections") as scratch:
        require_matching_rules(txn, SPLIT_MARTS, rules)
        stale_days = _find_stale_days(txn, warehouse, rules, scratch)
        if any(days != [] for days in stale_days.values()):
            mart_dfs = _recompute_stale_days(warehouse, stale_days, rules, scratch)
            overwritten_days = parallel_map(
                store.spark,
                lambda mart: overwrite_days(
                    txn, mart, mart_dfs[mart], stale_days[mart]
                ),
                stale_days,
            )
        record_provenance(txn, SPLIT_MARTS, warehouse, rules)
    return sorted(set().union(*overwritten_days))


def refresh_analog_digital_marts(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DEFAULT_LOAD_CUTOFF,
    rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Simulate building the analog/digital marts as of ``cutoff`` in a scratch store and refreshing them twice.

    Returns the refreshed marts' measures in one row per group, marked as inserted, deleted, updated or kept.
    """
    store = Store(spark)
    with ScratchDir(spark, "deliveries") as scratch:
        deliveries = StagedDeliveries(
            Warehouse(spark, data_dir), scratch, SHIPMENTS, INVOICE_LINES, FLAG_CHANGES
        )
        refresh_analog_digital(
            store, deliveries.deliver(loaded_before(cutoff)), rules=rules
        )
        before_df = union_by_name(*map(store.read, SPLIT_MARTS))
        full_warehouse = deliveries.deliver(~loaded_before(cutoff))
        refresh_analog_digital(store, full_warehouse, rules=rules)
        refresh_analog_digital(store, full_warehouse, rules=rules)
    return _diff_snapshots(before_df, union_by_name(*map(store.read, SPLIT_MARTS)))


def _find_stale_days(
    store: Store, warehouse: Warehouse, rules: Rules, scratch: ScratchDir
) -> StaleDays:
    """Return the days affected by new files for each mart; ``None`` means the mart needs a full rebuild."""
    file_diffs = [
        diff_source_files(store, SPLIT_MARTS, warehouse, source)
        for source in (SHIPMENTS, INVOICE_LINES, CASES, FLAG_CHANGES)
    ]
    if not all(file_diffs):
        return dict.fromkeys(SPLIT_MARTS)
    if not any(diff.new_files for diff in file_diffs):
        return {mart: [] for mart in SPLIT_MARTS}
    shipments_diff, invoices_diff, cases_diff, corrections_diff = file_diffs
    changed_cases_df = scratch.hold(
        _find_cases_with_changed_flags(warehouse, cases_diff, corrections_diff, rules)
    )

    def find_affected_dates(fact_diff: SourceFileDiff, *date_cols: str) -> DataFrame:
        candidates_df = (
            split_by_bloom_filter(fact_diff.covered, changed_cases_df, [CASE])[0]
            .select(CASE, *date_cols)
            .distinct()
        )
        return (
            fact_diff.new.select(*date_cols)
            .union(
                candidates_df.join(changed_cases_df, CASE, "left_semi").select(
                    *date_cols
                )
            )
            .distinct()
        )

    invoice_dates_df = scratch.hold(
        find_affected_dates(invoices_diff, DAY, RECEIVED_DATE)
    )
    return {
        SPLIT_HEALTH_MART: collect_days(find_affected_dates(shipments_diff, DAY)),
        SPLIT_REVENUE_MART: collect_days(invoice_dates_df),
        SPLIT_BOOKINGS_MART: collect_days(
            invoice_dates_df.select(F.col(RECEIVED_DATE).alias(DAY))
        ),
    }


def _find_cases_with_changed_flags(
    warehouse: Warehouse,
    cases_diff: SourceFileDiff,
    corrections_diff: SourceFileDiff,
    rules: Rules,
) -> DataFrame:
    """Return the cases whose set of flags changes after applying the new case master rows and corrections."""
    case_keys_df = cases_diff.new.select(CASE).union(corrections_diff.new.select(CASE))
    before_df, after_df = (
        apply_flag_corrections(
            *(split_by_bloom_filter(df, case_keys_df, [CASE])[0] for df in source_dfs),
            rules
        )
        for source_dfs in (
            (cases_diff.covered, corrections_diff.covered),
            (warehouse.cases, warehouse.flag_changes),
        )
    )
    return (
        union_by_name(before_df, after_df)
        .groupBy(CASE, FLAG)
        .count()
        .filter("count = 1")
        .select(CASE)
    )


def _recompute_stale_days(
    warehouse: Warehouse, stale_days: StaleDays, rules: Rules, scratch: ScratchDir
) -> dict[Mart, DataFrame]:
    """Compute each mart's rows, complete for its own stale days. Reads the case master only for those days' cases."""
    shipped_days, invoiced_days, received_days = (
        stale_days[mart] for mart in SPLIT_MARTS
    )
    shipments_df = warehouse.on_days(shipped_days).shipments
    invoice_lines_df = warehouse.invoice_lines
    cases_df = warehouse.cases
    if None not in stale_days.values():
        invoice_lines_df = invoice_lines_df.filter(
            in_dates(DAY, invoiced_days) | in_dates(RECEIVED_DATE, received_days)
        )
        cases_df = prefilter_by_batch_keys(
            cases_df,
            shipments_df.select(CASE).union(invoice_lines_df.select(CASE)),
            CASE,
        )
    flags_df = apply_flag_corrections(cases_df, warehouse.flag_changes, rules)
    health_df, invoice_totals_df = scratch.hold_together(
        build_split_health(shipments_df, flags_df, rules),
        aggregate_invoices_by_flag(invoice_lines_df, flags_df, rules),
    )
    return build_split_mart_rows(health_df, invoice_totals_df, rules)


def _diff_snapshots(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    keys = (*DAY_UNIT_KEYS, FLAG)
    measures = after_df.drop(*keys).columns
    is_new = F.col("is_new")
    old_values, new_values = (
        [F.max(F.when(condition, F.col(name))).alias(name) for name in measures]
        for condition in (~is_new, is_new)
    )
    change_kind = (
        F.when(F.bool_and(is_new), "inserted")
        .when(~F.bool_or(is_new), "deleted")
        .when(F.struct(*old_values) != F.struct(*new_values), "updated")
        .otherwise("kept")
    )
    combined_df = union_by_name(
        before_df.withColumn("is_new", F.lit(False)),
        after_df.withColumn("is_new", F.lit(True)),
    )
    return combined_df.groupBy(*keys).agg(*new_values, change_kind.alias("change_kind"))
