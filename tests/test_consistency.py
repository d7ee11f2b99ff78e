"""Tests that related reports reconcile with each other, even on messy source data."""

from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from labtally.cli import discover_commands
from labtally.sources.warehouse import Warehouse
from tests.results import assert_same_rows, collect_rows


@pytest.fixture
def report(spark, messy_sources):
    return lambda name: discover_commands()[name](spark, messy_sources)


def total(df: DataFrame, expression: str) -> Decimal | float:
    """Sum a SQL expression, asserting the result is neither null nor zero so comparisons can't pass trivially."""
    (value,) = df.selectExpr(f"sum({expression})").first()
    assert value
    return value


def test_cases_with_multiple_flags_account_for_all_excess_revenue(report):
    excess_revenue = total(report("bu_revenue_l2ad"), "revenue") - total(
        report("l1_daily_money"), "revenue"
    )

    assert excess_revenue == total(report("recon_case_unique"), "excess_revenue")
    assert excess_revenue == total(
        report("recon_ad_to_l2"), "split_revenue - plain_revenue"
    )


def test_unmapped_products_reconcile_booking_lines_with_mart(
    spark, messy_sources, report
):
    lines_df = Warehouse(spark, messy_sources).booking_lines.filter(
        "received_date >= '2024-04-01'"
    )

    adjusted_total = total(lines_df, "price_net") + total(
        report("unmapped_bookings"), "amount * (matches - 1)"
    )

    assert (
        adjusted_total
        == total(report("bookings_daily_l2"), "bookings")
        == total(report("bookings_drift"), "added")
    )


def test_drilldown_issue_counts_match_marts(report):
    late_count = total(
        report("otd_daily_l2_ops"), "shipped_case_count - on_time_case_count"
    )
    lab_fault_count = total(report("remake_daily_l2_ops"), "lab_fault_remake_count")

    issue_counts_df = report("tile_case_drilldown").groupBy("issue").count()

    assert collect_rows(issue_counts_df) == [
        ("lab_fault", lab_fault_count),
        ("late", late_count),
    ]


def test_streaks_cover_all_bad_heat_map_cells(report):
    assert (
        total(report("heat_map_streaks"), "bad_days")
        == report("heat_map").filter("status = 'bad'").count()
    )


@pytest.mark.parametrize(
    "name, cut",
    [("scorecard_history", "range_name"), ("hierarchy_rollup", "rollup_level")],
)
def test_total_revenue_matches_across_aggregation_levels(report, name, cut):
    totals = [
        revenue for _, revenue in collect_rows(report(name).groupBy(cut).sum("revenue"))
    ]

    assert len(totals) > 2 and len(set(totals)) == 1


def test_last_replay_day_matches_board_month_metrics(report):
    last_day_df = report("month_to_date_replay").filter("as_of = '2026-06-09'")
    replay_df = last_day_df.unpivot(
        "tab_key", ["revenue", "otd", "quality", "tat"], "metric", "metric_value"
    )

    board_month_df = report("scorecard_board").filter("range_name = 'month'")

    assert_same_rows(
        collect_rows(replay_df), collect_rows(board_month_df, *replay_df.columns)
    )


def test_rate_and_mix_effects_sum_to_overall_change(report):
    overall_df = report("scorecard_history").filter(
        "tab_key = 'all' AND range_name = 'month' AND period_start >= '2026-05-01'"
    )
    (_, may_otd), (_, june_otd) = collect_rows(overall_df, "period_start", "otd")

    effects_df = report("ratio_mix_shift").filter(
        "metric = 'otd' AND month_start = '2026-06-01'"
    )

    assert total(effects_df, "rate_effect + mix_effect") == pytest.approx(
        june_otd - may_otd
    )
