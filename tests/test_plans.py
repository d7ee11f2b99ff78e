"""Tests for physical plan properties that affect report scalability."""

import re
from datetime import date

import pytest

from labtally.cli import discover_commands
from labtally.jobs.backfill import backfill
from labtally.jobs.load import ingest_shipments
from labtally.jobs.reconcile import reconciliation_run
from labtally.jobs.refresh import refresh, restate
from labtally.operators import joins
from labtally.operators.case_master import deduplicate_flags
from labtally.plans.details.cases import tile_case_drilldown
from labtally.plans.marts.analog_digital import bu_revenue_l2ad
from labtally.plans.marts.operations import otd_daily_l2_ops
from labtally.plans.reconciliation.rollups import recon_case_counts
from labtally.plans.reconciliation.sources import recon_profiles
from labtally.plans.scorecard.cards import build_board_cards, bu_scorecard
from labtally.plans.views import query_views
from labtally.rules import STANDARD_RULES
from labtally.sources.warehouse import Warehouse
from tests.results import assert_rows, get_physical_plan, plans_written, find_scan_nodes
from tests.tables import (
    MAY,
    MAY_4,
    MAY_5,
    account,
    deliver,
    invoice,
    master_case,
    shipment,
)

REPORTS = [
    command
    for command in discover_commands().values()
    if command.__module__.startswith("labtally.plans") and command is not query_views
]


def count_shuffles_by(plan: str, column: str) -> int:
    return len(re.findall(rf"hashpartitioning\(.*\b{column}#", plan))


def shuffle_partition_counts(plan: str, column: str) -> set[int]:
    return set(
        map(int, re.findall(rf"hashpartitioning\(.*\b{column}#.* (\d+)\)", plan))
    )


@pytest.mark.parametrize("report", REPORTS)
def test_reports_avoid_cross_joins_python_udfs_and_collect_aggregates(
    spark, messy_sources, report
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|collect_list|collect_set",
        get_physical_plan(report(spark, messy_sources)),
    )


def test_scorecard_pushes_down_date_filter_and_shuffles_shipments_once(
    spark, messy_sources
):
    plan = get_physical_plan(bu_scorecard(spark, messy_sources))

    for table in ("fact_case_shipped", "daily_revenue_by_bu"):
        (scan,) = find_scan_nodes(plan, table)
        assert (
            "GreaterThanOrEqual(report_date,2026-05-01), LessThanOrEqual(report_date,2026-05-31)"
            in scan
        )
    assert count_shuffles_by(plan, "case_number") == 1
    assert "Expand" not in plan


def test_date_filter_is_pushed_down_through_prefiltered_salted_join(
    without_broadcasts, messy_sources
):
    salted_scan, *hot_key_scans, bypass_scan = find_scan_nodes(
        get_physical_plan(bu_scorecard(without_broadcasts, messy_sources)),
        "fact_case_shipped",
    )

    assert all(
        "GreaterThanOrEqual(report_date,2026-05-01)" in scan
        for scan in (salted_scan, *hot_key_scans, bypass_scan)
    )
    assert "row_index" in salted_scan and "case_number" not in hot_key_scans[0]


def test_reports_and_updates_prune_month_partitions_of_stored_fact(
    spark, store, tmp_path
):
    def ingest_batch(**rows_by_table: list[dict]) -> Warehouse:
        ingest_shipments(
            store, Warehouse(spark, deliver(tmp_path / "sources", **rows_by_table))
        )
        return Warehouse(spark, store.root)

    def get_scanned_months(plan: str) -> set[str]:
        (partition_filters,) = re.findall(
            "PartitionFilters.*", "\n".join(find_scan_nodes(plan, "fact_case_shipped"))
        )
        return set(re.findall(r"2026-\d\d", partition_filters))

    def run_and_get_scanned_months(job, warehouse: Warehouse, **options) -> set[str]:
        with plans_written() as plans:
            job(store, warehouse, **options)
        return get_scanned_months("\n\n".join(plans))

    history = [
        shipment(day=date(2026, month, 4), account_id=f"A{month}")
        for month in (3, 4, 5)
    ]
    warehouse = ingest_batch(shipments=history)
    university_account = account(account_number="A3", market_segment="University")

    assert get_scanned_months(get_physical_plan(bu_scorecard(spark, store.root))) == {
        "2026-05"
    }
    assert run_and_get_scanned_months(
        backfill, warehouse, stop_before=date(2026, 4, 1)
    ) == {"2026-03"}
    assert run_and_get_scanned_months(backfill, warehouse) == {"2026-04", "2026-05"}
    assert run_and_get_scanned_months(
        refresh, ingest_batch(shipments=[shipment(case="C2")])
    ) == {"2026-05"}
    assert run_and_get_scanned_months(
        restate, ingest_batch(accounts=[university_account])
    ) == {"2026-03"}


def test_reconciliation_scans_large_tables_once_and_checks_do_not_shuffle_by_case(
    spark, messy_sources
):
    with plans_written() as plans:
        reconciliation_run(spark, messy_sources)

    for table in ("fact_case_shipped", "fact_invoice_line", "cases", "line_items"):
        assert len(find_scan_nodes("\n\n".join(plans), table)) == 1
    assert not any(count_shuffles_by(plan, "case_number") for plan in plans[3:])


def test_reconciliation_bucket_count_scales_with_row_count_not_file_size(
    spark, sources, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_BUCKET", 4)
    case_numbers = [
        f"C{number}" for number in range(spark.sparkContext.defaultParallelism + 3)
    ]
    source_dir = sources(
        shipments=[shipment(case=number) for number in case_numbers],
        invoices=[invoice(case=number) for number in case_numbers],
        cases=[
            master_case(case=number, flag=flag)
            for number in case_numbers
            for flag in ("Analog", "Digital")
        ],
    )

    with plans_written() as plans:
        failed_checks_df = (
            reconciliation_run(spark, source_dir).filter("NOT passed").drop("passed")
        )

    assert shuffle_partition_counts("\n\n".join(plans), "case_number") == {
        len(case_numbers)
    }
    assert_rows(
        failed_checks_df,
        ("recon_ad_to_l2", 1),
        ("recon_l2_to_l1", 4),
        ("recon_case_unique", len(case_numbers)),
    )


def test_string_min_aggregation_avoids_full_table_sort(spark, messy_sources):
    drilldown_plan = get_physical_plan(tile_case_drilldown(spark, messy_sources)).split(
        "\n\n"
    )[0]

    assert "Sort" not in drilldown_plan.partition("LeftSemi")[2] != ""
    assert "Sort" not in get_physical_plan(
        deduplicate_flags(Warehouse(spark, messy_sources).cases)
    )


def test_board_uses_single_year_to_date_scan_for_all_ranges(spark, messy_sources):
    plan = get_physical_plan(
        build_board_cards(
            Warehouse(spark, messy_sources), date(2026, 6, 9), STANDARD_RULES
        )
    )

    (scan,) = find_scan_nodes(plan, "fact_case_shipped")
    assert (
        "GreaterThanOrEqual(report_date,2026-01-01), LessThanOrEqual(report_date,2026-06-09)"
        in scan
    )


def test_mart_filter_is_pushed_down_and_unused_columns_are_pruned(spark, messy_sources):
    plan = get_physical_plan(
        otd_daily_l2_ops(spark, messy_sources).filter("business_unit_l2 = 'Implant'")
    )

    (scan,) = find_scan_nodes(plan, "fact_case_shipped")
    assert "EqualTo(business_unit_l2,Implant)" in scan
    assert "remake_fault" not in scan


def test_case_master_is_not_broadcast_and_long_text_columns_are_pruned(
    spark, messy_sources
):
    plan = get_physical_plan(bu_revenue_l2ad(spark, messy_sources))

    assert "Broadcast" not in plan
    assert "instructions" not in plan


def test_both_profiles_share_single_shipments_scan(spark, messy_sources):
    assert (
        len(
            find_scan_nodes(
                get_physical_plan(recon_profiles(spark, messy_sources)),
                "fact_case_shipped",
            )
        )
        == 1
    )


def test_four_distinct_case_counts_use_two_shuffles(spark, messy_sources):
    assert (
        count_shuffles_by(
            get_physical_plan(recon_case_counts(spark, messy_sources)), "case_number"
        )
        == 2
    )


def test_case_counts_scale_buckets_with_row_count_and_avoid_per_grain_hash_tables(
    run, spark, monkeypatch
):
    grains = [
        {"day": day, "l1": parent}
        for day in (MAY_4, MAY_5)
        for parent in (None, "Restorative")
    ]
    monkeypatch.setattr(joins, "ROWS_PER_BUCKET", 2 * len(grains))
    num_cases = spark.sparkContext.defaultParallelism + 3
    shipments = [
        shipment(case=f"C{number}", l2=unit, **grain)
        for number in range(num_cases)
        for unit in ("Implant", "Model")
        for grain in grains
    ]

    counts_df = run(recon_case_counts, shipments=shipments)

    assert shuffle_partition_counts(get_physical_plan(counts_df), "case_number") == {
        num_cases
    }
    assert all(
        "business_unit_l2" in keys
        for keys in re.findall(r"Keys.*case_number#.*", get_physical_plan(counts_df))
    )
    assert_rows(
        counts_df,
        (
            MAY,
            8 * num_cases,
            num_cases,
            2 * num_cases,
            4 * num_cases,
            8 * num_cases,
            8 * num_cases,
        ),
    )
