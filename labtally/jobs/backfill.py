"""Backfill the case marts from the date floor in batches, so that a failure loses at most one batch."""

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import MONTH
from labtally.functions.calendar import in_dates, month_end, month_start
from labtally.operators.totals import union_by_name
from labtally.plans.marts.operations import (
    CASE_MARTS,
    OTD_MART,
    REMAKE_MART,
    TAT_MART,
    CaseMart,
    daily_case_totals,
    read_scorecard_shipments,
)
from labtally.rules import STANDARD_RULES, Rules
from labtally.session import parallel_map
from labtally.sources.provenance import record_provenance, require_matching_rules
from labtally.sources.scratch import ScratchDir
from labtally.sources.store import Store, collect_months
from labtally.sources.warehouse import Warehouse


def backfill(
    store: Store,
    warehouse: Warehouse,
    *,
    stop_before: date | None = None,
    months_per_step: int = 12,
    rules: Rules = STANDARD_RULES,
) -> list[date]:
    """Backfill the pending months of the three case marts, oldest first, and return the months written.

    Each batch reads only its own dates, once for all three marts, and commits its partitions together with
    the progress metadata. Pending months are fully overwritten, and completed months are never rewritten.
    Until the last batch commits, a mart created by the backfill only serves date ranges that end before its
    first pending month. Afterwards, ``refresh`` picks up the files that have arrived since the first run
    began.
    """
    require_matching_rules(store, CASE_MARTS, rules)
    progress = store.notes(OTD_MART)
    run_number, completed = progress.get("backfill_runs", 0) + 1, progress.get(
        "backfilled", {}
    )
    pending = [
        month
        for month in collect_months(warehouse.shipments.filter(rules.reported()))
        if str(month) not in completed
    ]
    target_months = [
        month
        for month in pending
        if not stop_before or month < stop_before.replace(day=1)
    ]

    with store.change() as txn:
        new_marts = [mart for mart in CASE_MARTS if not txn.has(mart)]
        incomplete_marts = [
            mart
            for mart in CASE_MARTS
            if mart in new_marts or txn.notes(mart).get("unfinished_from")
        ]
        record_provenance(txn, new_marts, warehouse, rules)
        txn.note(OTD_MART, backfill_runs=run_number)
        _record_backfill_progress(txn, incomplete_marts, pending)
    for months in batched(target_months, months_per_step):
        completed, pending = (
            completed | dict.fromkeys(map(str, months), run_number),
            pending[len(months) :],
        )
        with store.change() as txn:
            _write_month_partitions(
                txn, _compute_daily_totals_for_months(warehouse, months, rules), months
            )
            txn.note(OTD_MART, backfilled=completed)
            _record_backfill_progress(txn, incomplete_marts, pending)
    return target_months


def backfill_status(store: Store) -> DataFrame:
    """Return row and case counts per case mart and month, with the backfill run that completed the month."""
    marts = {"otd": OTD_MART, "tat": TAT_MART, "remake": REMAKE_MART}
    mart_dfs = [
        mart.to_totals(store.read(mart, even_if_unfinished=True)).select(
            F.lit(name).alias("mart"),
            month_start(),
            F.col(mart.measures[0]).alias("cases"),
        )
        for name, mart in marts.items()
    ]
    completed = store.notes(OTD_MART).get("backfilled", {})
    run_by_month = F.create_map(
        *(F.lit(arg) for pair in completed.items() for arg in pair)
    ).cast("map<string,int>")
    return (
        union_by_name(*mart_dfs)
        .groupBy(
            "mart",
            MONTH,
            run_by_month[F.col(MONTH).cast("string")].alias("finished_in_run"),
        )
        .agg(F.count("*").alias("row_count"), F.sum("cases").alias("case_total"))
    )


def backfill_marts_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_in: date = date(2025, 4, 1),
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Simulate a backfill in a scratch store that is interrupted in the month of ``stop_in`` and then resumed.

    At the interruption, that month has only its OTD rows. The second run relies solely on persisted state.
    """
    store = Store(spark)
    warehouse = Warehouse(spark, data_dir)
    backfill(store, warehouse, stop_before=stop_in, rules=rules)
    store.write_partitions(
        OTD_MART,
        OTD_MART.from_totals(
            _compute_daily_totals_for_months(warehouse, [stop_in.replace(day=1)], rules)
        ),
    )
    backfill(Store(spark, store.root), warehouse, rules=rules)
    return backfill_status(store)


def _record_backfill_progress(
    store: Store, marts: Sequence[CaseMart], pending: Sequence[date]
) -> None:
    for mart in marts:
        store.note(mart, unfinished_from=str(pending[0]) if pending else None)


def _compute_daily_totals_for_months(
    warehouse: Warehouse, months: Sequence[date], rules: Rules
) -> DataFrame:
    shipments_df = read_scorecard_shipments(
        warehouse.during(months[0], month_end(months[-1])), rules
    )
    return daily_case_totals(
        shipments_df.withColumn(MONTH, month_start()).filter(in_dates(MONTH, months))
    )


def _write_month_partitions(
    store: Store, totals_df: DataFrame, months: Sequence[date]
) -> None:
    with ScratchDir(store.spark, "backfill") as scratch:
        staged_df = scratch.hold(totals_df)
        parallel_map(
            store.spark,
            lambda mart: store.write_partitions(
                mart, mart.from_totals(staged_df), months
            ),
            CASE_MARTS,
        )
