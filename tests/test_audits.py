"""Tests for the key, load and turnaround audits against hand-computed results."""

from datetime import date, timedelta

from labtally.plans.audits.keys import orphan_keys, source_profile
from labtally.plans.audits.loads import (
    late_arrival_profile,
    repeated_lines_audit,
    snapshot_feed_audit,
)
from labtally.plans.audits.turnaround import tat_working_days_audit
from tests.results import assert_rows
from tests.tables import (
    MAY,
    MAY_4,
    MAY_5,
    account,
    booking,
    feed_row,
    invoice,
    master_case,
    shipment,
)


def test_profile_distinguishes_null_empty_and_padded_values(run):
    flags = [
        None,
        None,
        None,
        "",
        "  ",
        "Analog",
        "Analog",
        " Analog",
        "analog",
        "Analog\t",
    ]

    profile_df = run(source_profile, cases=[master_case(flag=flag) for flag in flags])

    assert profile_df.count() == 15
    assert_rows(
        profile_df.filter("column_name IN ('analog_digital', 'market_segment')"),
        ("cases", "analog_digital", 10, 3, 2, 1, 6, 4, 2),
        ("accounts", "market_segment", 0, 0, 0, 0, 0, 0, 0),
    )


def test_padded_join_keys_match_for_accounts_but_not_cases(run):
    keys = [("C1", "A1"), (" C1", " A1"), ("c1", "a1"), ("C2", " "), (None, None)]

    audit_df = run(
        orphan_keys,
        shipments=[
            shipment(case=case, account_id=account_id) for case, account_id in keys
        ],
        cases=[master_case()] * 2,
        accounts=[account()],
    )

    assert_rows(
        audit_df,
        ("shipment_case", MAY, "matched", 1, 1),
        ("shipment_case", MAY, "near", 2, 2),
        ("shipment_case", MAY, "orphan", 1, 1),
        ("shipment_case", MAY, "blank", 1, 0),
        ("shipment_account", MAY, "matched", 2, 2),
        ("shipment_account", MAY, "near", 1, 1),
        ("shipment_account", MAY, "blank", 2, 1),
    )


def test_lag_buckets_end_at_7_and_31_days_inclusive(run):
    lines = [
        booking(received=MAY_4 - timedelta(days=lag))
        for lag in (-1, 0, 1, 7, 7, 8, 31, 32, 400)
    ]

    assert_rows(
        run(late_arrival_profile, bookings=[*lines, booking(received=None)]).drop(
            "table_name"
        ),
        ("undated", 1, 0.1, 0, None),
        ("early", 1, 0.1, 1, -1),
        ("same_day", 1, 0.1, 1, 0),
        ("within_week", 3, 0.3, 2, 7),
        ("within_month", 2, 0.2, 2, 31),
        ("later", 2, 0.2, 2, 400),
    )


def test_duplicates_must_match_on_all_columns(run):
    audit_df = run(
        repeated_lines_audit,
        bookings=[*[booking(case=None)] * 3, booking(case=None, price_net=7)],
        invoices=[invoice(day=None, line_revenue=None)] * 2,
    )

    assert_rows(
        audit_df,
        ("line_items", MAY, 4, 2, 307, 200),
        ("fact_invoice_line", None, 2, 1, 0, 0),
    )


def test_nightly_snapshot_gets_first_matching_status(run):
    audit_df = run(
        snapshot_feed_audit,
        snapshot_revenue_feed=[feed_row(revenue=1), feed_row(revenue=1, location_id=2)],
        otd_feed=[
            feed_row(location_id=None, shipped_case_count=count) for count in (1, 2)
        ],
        tat_feed=[feed_row(case_count=1)],
    )

    assert_rows(
        audit_df,
        ("daily_revenue_by_bu", MAY_4, 0, 0, 0, 0, "missing"),
        ("daily_revenue_l2", MAY_4, 2, 2, 0, 0, "ok"),
        ("otd_daily_l2", MAY_4, 2, 0, 1, 2, "repeated"),
        ("tat_daily_l2", MAY_4, 1, 1, 0, 1, "incomplete"),
    )


def test_friday_to_monday_turnaround_is_one_working_day(run):
    cases = [master_case(received=day) for day in (date(2026, 5, 1), MAY_4, None)]
    shipments = [shipment(tat=days) for days in (0, 1, 1, 6, None)]

    audit_df = run(
        tat_working_days_audit,
        cases=[*cases, master_case(case="C2", received=MAY_5)],
        shipments=[*shipments, shipment(case="C2", l2="Model")],
    )

    assert_rows(
        audit_df,
        (MAY, "Implant", 4, 4, 2, 1, 1, 1),
        (MAY, "Model", 1, 0, 0, 0, 0, None),
    )
