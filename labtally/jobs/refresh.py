"""Incrementally refresh the case marts as shipments and accounts arrive.

Distinct counts aren't additive because a case may span several loads, so each day with a new shipment is
recomputed from all of that day's shipments. Segment exclusion has no effective date, so one new master row
removes an account's entire history from the board; the days on which it shipped are also recomputed.

In a large network, one night's late-arriving rows and newly excluded accounts affect most historical days. In that
situation, only the affected cases are recomputed, and their new counts replace their old ones in each daily row.
"""

from collections.abc import Callable, Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import CASE, DAY, DAY_UNIT_KEYS, DAY_UNIT_TYPES
from labtally.functions.calendar import in_dates, get_month_starts
from labtally.operators.case_days import (
    CASE_MEASURES,
    filter_scorecard_shipments,
    filter_unit_shipments,
)
from labtally.operators.joins import split_by_bloom_filter
from labtally.operators.segments import join_accounts, get_segment_accounts
from labtally.operators.totals import sum_measures, union_by_name
from labtally.plans.marts.operations import (
    CASE_MARTS,
    OTD_MART,
    CaseMart,
    daily_case_totals,
    read_scorecard_shipments,
)
from labtally.rules import DEFAULT_LOAD_CUTOFF, STANDARD_RULES, Rules
from labtally.session import parallel_map
from labtally.sources.deliveries import StagedDeliveries, loaded_before
from labtally.sources.provenance import (
    SourceFileDiff,
    get_input_list_name,
    diff_source_files,
    record_provenance,
    require_matching_rules,
)
from labtally.sources.schema import Table
from labtally.sources.scratch import ScratchDir
from labtally.sources.store import Store, collect_days
from labtally.sources.updates import overwrite_days
from labtally.sources.warehouse import ACCOUNTS, SHIPMENTS, Warehouse

# Up to this many days, recomputing whole days is faster than isolating the affected cases.
MAX_FULL_RECOMPUTE_DAYS = 31

_COUNT_COLUMNS = ("old_shipped", "old_on_time", "new_shipped", "new_on_time")

RESTATEMENTS = Table(
    "otd_restatements",
    {
        **DAY_UNIT_TYPES,
        **dict.fromkeys(_COUNT_COLUMNS, "int"),
        "change_kind": "string",
        "restatement": "string",
    },
    partition="restatement",
)


def refresh(
    store: Store, warehouse: Warehouse, *, rules: Rules = STANDARD_RULES
) -> list[date]:
    """Apply new shipment and account files to the three case marts and return the overwritten days.

    The result matches a full build. No rows are read if there are no new files. If the marts are missing or
    a processed file has changed, recompute everything and overwrite the days that differ.
    """
    with store.change() as draft, ScratchDir(store.spark, "refresh") as scratch:
        require_matching_rules(draft, CASE_MARTS, rules)
        shipments_diff, accounts_diff = (
            diff_source_files(draft, CASE_MARTS, warehouse, source)
            for source in (SHIPMENTS, ACCOUNTS)
        )
        if shipments_diff and accounts_diff:
            refreshed_days = _refresh_affected_days(
                draft, shipments_diff, accounts_diff, rules, scratch
            )
        else:
            refreshed_days = _recompute_days(draft, warehouse, None, rules, scratch)
        record_provenance(draft, CASE_MARTS, warehouse, rules)
        if store.has(OTD_MART) and get_input_list_name(
            store, OTD_MART, ACCOUNTS
        ) != get_input_list_name(draft, OTD_MART, ACCOUNTS):
            _log_restatement(store, draft, get_month_starts(refreshed_days))
    return refreshed_days


def restate(
    store: Store, warehouse: Warehouse, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Refresh the case marts and return the OTD rows that changed with the latest account load.

    A rerun leaves the marts unchanged and returns the same rows. Changes caused by shipments that arrived
    together with those accounts are also included.
    """
    refresh(store, warehouse, rules=rules)
    restatement_log = (
        store.read(RESTATEMENTS)
        if store.has(RESTATEMENTS)
        else RESTATEMENTS.empty(store.spark)
    )
    return restatement_log.filter(
        F.col("restatement") == get_input_list_name(store, OTD_MART, ACCOUNTS)
    ).drop("restatement")


def refresh_case_marts(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DEFAULT_LOAD_CUTOFF,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Simulate a refresh: build the case marts as of ``cutoff`` in a scratch store, then load the rest.

    Returns the marts' measures in one row per day and unit; ``refreshed`` flags days affected by the second load.
    The refresh runs twice to simulate a scheduler retry.
    """
    store = Store(spark)
    with ScratchDir(spark, "deliveries") as scratch:
        deliveries = StagedDeliveries(Warehouse(spark, data_dir), scratch, SHIPMENTS)
        refresh(store, deliveries.deliver(loaded_before(cutoff)), rules=rules)
        full_warehouse = deliveries.deliver(~loaded_before(cutoff))
        refreshed_days = refresh(store, full_warehouse, rules=rules)
        refresh(store, full_warehouse, rules=rules)
    mart_totals = union_by_name(
        *(mart.to_totals(store.read(mart)) for mart in CASE_MARTS)
    )
    combined_totals = mart_totals.groupBy(*DAY_UNIT_KEYS).agg(
        *(F.max(measure).alias(measure) for measure in CASE_MEASURES)
    )
    return combined_totals.withColumn("refreshed", in_dates(DAY, refreshed_days))


def restate_segment_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DEFAULT_LOAD_CUTOFF,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Simulate a restatement and return the OTD history changes caused by accounts loaded at or after ``cutoff``.

    The marts are built in a scratch store using the earlier accounts, then restated twice to simulate a
    scheduler retry.
    """
    store = Store(spark)
    with ScratchDir(spark, "deliveries") as scratch:
        deliveries = StagedDeliveries(Warehouse(spark, data_dir), scratch, ACCOUNTS)
        refresh(store, deliveries.deliver(loaded_before(cutoff)), rules=rules)
        full_warehouse = deliveries.deliver(~loaded_before(cutoff))
        restate(store, full_warehouse, rules=rules)
        return restate(store, full_warehouse, rules=rules)


def _refresh_affected_days(
    store: Store,
    shipments_diff: SourceFileDiff,
    accounts_diff: SourceFileDiff,
    rules: Rules,
    scratch: ScratchDir,
) -> list[date]:
    """Overwrite and return the days affected by new files."""
    if not (
        affected_shipments := _find_affected_shipments(
            shipments_diff, accounts_diff, rules, scratch
        )
    ):
        return []
    affected_keys = union_by_name(
        *(df.select(DAY, CASE) for df in affected_shipments)
    ).persist()
    try:
        days = collect_days(affected_keys)
        # A resumed backfill may have included untracked files, so its previous counts can't be reconstructed.
        if len(days) > MAX_FULL_RECOMPUTE_DAYS and "backfill_runs" not in store.notes(
            OTD_MART
        ):
            return _recompute_cases(
                store,
                shipments_diff,
                accounts_diff,
                scratch.hold(affected_keys),
                days,
                rules,
                scratch,
            )
        return (
            _recompute_days(store, shipments_diff.warehouse, days, rules, scratch)
            if days
            else []
        )
    finally:
        affected_keys.unpersist()


def _find_affected_shipments(
    shipments_diff: SourceFileDiff,
    accounts_diff: SourceFileDiff,
    rules: Rules,
    scratch: ScratchDir,
) -> list[DataFrame]:
    """The shipments of new files and those of newly excluded accounts, where there are any."""
    affected_shipments = [shipments_diff.new] if shipments_diff.new_files else []
    if accounts_diff.new_files:
        incoming_excluded, already_excluded = (
            get_segment_accounts(df, rules.excluded_segment)
            for df in (accounts_diff.new, accounts_diff.covered)
        )
        if not (
            newly_excluded := scratch.hold(incoming_excluded.subtract(already_excluded))
        ).isEmpty():
            affected_shipments.append(
                join_accounts(
                    filter_unit_shipments(shipments_diff.warehouse.shipments, rules),
                    newly_excluded,
                    "left_semi",
                )
            )
    return affected_shipments


def _recompute_days(
    store: Store,
    warehouse: Warehouse,
    days: list[date] | None,
    rules: Rules,
    scratch: ScratchDir,
) -> list[date]:
    daily_totals = scratch.hold(
        daily_case_totals(read_scorecard_shipments(warehouse.on_days(days), rules))
    )
    return _replace(store, lambda mart: mart.from_totals(daily_totals), days)


def _recompute_cases(
    store: Store,
    shipments_diff: SourceFileDiff,
    accounts_diff: SourceFileDiff,
    affected_keys: DataFrame,
    days: list[date],
    rules: Rules,
    scratch: ScratchDir,
) -> list[date]:
    """Like :func:`_recompute_days`, but shuffle only shipments for the (day, case) pairs in ``affected_keys``.

    The Bloom filter matches all of a key's rows or none, so a false positive is subtracted and added back
    unchanged. Rows with a null case number are recomputed for all ``days``. The remainder of a stored row
    therefore covers only non-null cases, and is empty exactly when its case count is zero.
    """
    bloom_matches, _ = split_by_bloom_filter(
        shipments_diff.warehouse.on_days(days).shipments,
        union_by_name(affected_keys, affected_keys.select(DAY)),
        [DAY, CASE],
    )
    candidates = scratch.hold(bloom_matches)
    previous_shipments = filter_scorecard_shipments(
        candidates.exceptAll(shipments_diff.new), accounts_diff.covered, rules
    )
    current_shipments = filter_scorecard_shipments(
        candidates, accounts_diff.warehouse.accounts, rules
    )
    old_totals, new_totals = parallel_map(
        store.spark,
        scratch.hold,
        [daily_case_totals(previous_shipments), daily_case_totals(current_shipments)],
    )

    def build_updated_rows(mart: CaseMart) -> DataFrame:
        stored_totals = mart.to_totals(store.read_months(mart, get_month_starts(days)))
        negated_old_totals = old_totals.select(
            *DAY_UNIT_KEYS,
            *((-F.col(measure)).alias(measure) for measure in mart.measures),
        )
        unaffected_totals = sum_measures(
            union_by_name(stored_totals, negated_old_totals), DAY_UNIT_KEYS
        ).filter(F.col(mart.measures[0]) > 0)
        return mart.from_totals(
            sum_measures(union_by_name(unaffected_totals, new_totals), DAY_UNIT_KEYS)
        )

    return _replace(store, build_updated_rows, days)


def _replace(
    store: Store, build_rows: Callable[[CaseMart], DataFrame], days: list[date] | None
) -> list[date]:
    overwritten_days = parallel_map(
        store.spark,
        lambda mart: overwrite_days(store, mart, build_rows(mart), days),
        CASE_MARTS,
    )
    return sorted(set().union(*overwritten_days))


def _log_restatement(
    old_store: Store, new_store: Store, months: Collection[date]
) -> None:
    old_otd, new_otd = (
        store.read_months(OTD_MART, months) for store in (old_store, new_store)
    )
    combined = sum_measures(
        union_by_name(
            old_otd.toDF(*DAY_UNIT_KEYS, *_COUNT_COLUMNS[:2]),
            new_otd.toDF(*DAY_UNIT_KEYS, *_COUNT_COLUMNS[2:]),
        ),
        DAY_UNIT_KEYS,
    )
    change_kind = (
        F.when(F.isnull("new_shipped"), "deleted")
        .when(F.isnull("old_shipped"), "inserted")
        .otherwise("updated")
    )
    changed_rows = combined.filter(
        "NOT (old_shipped <=> new_shipped AND old_on_time <=> new_on_time)"
    )
    restatement_log = changed_rows.withColumns(
        {
            "change_kind": change_kind,
            "restatement": F.lit(get_input_list_name(new_store, OTD_MART, ACCOUNTS)),
        }
    )
    new_store.write_partitions(RESTATEMENTS, RESTATEMENTS.shape(restatement_log))
