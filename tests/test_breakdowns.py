"""Tests for scorecard variants and breakdowns against hand-computed results."""

from datetime import UTC, date, datetime

from labtally.plans.scorecard.breakdowns import (
    account_scorecard,
    analog_digital_scorecard,
    l1_scorecard,
    location_scorecard,
    other_tab_composition,
    segment_scorecard,
)
from labtally.plans.scorecard.cards import (
    bu_scorecard_snapshot,
    tab_bookings_and_remakes,
)
from labtally.plans.scorecard.movements import ratio_drift_after_close
from labtally.plans.scorecard.status import target_override_effect
from labtally.plans.scorecard.trends import (
    operations_panel,
    range_windows,
    scorecard_board_with_holidays,
    working_day_pace,
)
from tests.results import assert_rows
from tests.tables import (
    BEFORE_FLOOR,
    JUNE,
    MAY,
    MAY_4,
    MAY_5,
    account,
    booking,
    feed_row,
    invoice,
    lab_remake,
    master_case,
    product,
    shipment,
    target,
    university,
)


def test_snapshot_scorecard_sums_columns_independently_and_includes_universities(run):
    scorecard_df = run(
        bu_scorecard_snapshot,
        snapshot_revenue_feed=[
            *[feed_row(revenue=10, day=date(2026, 5, 31))] * 2,
            feed_row(revenue=5, l2="Implant "),
            feed_row(revenue=99, l2=" "),
            feed_row(revenue=99, day=JUNE),
        ],
        otd_feed=[feed_row(shipped_case_count=4), feed_row(on_time_case_count=3)],
        tat_feed=[
            feed_row(case_count=2, tat_sum=9),
            feed_row(case_count=0, tat_sum=1, l2="Alloy"),
        ],
        shipments=[shipment(), lab_remake(case="C2", account_id="U1")],
        accounts=[university()],
        bookings=[booking()],
        products=[product(l2=" Implant")],
    )

    assert_rows(
        scorecard_df.filter("tab_pos IN (1, 3, 9, 10)"),
        ("all", 1, 25, 0.5, 0.75, 5, 100),
        ("implant", 3, 20, 0.5, 0.75, 4.5, 100),
        ("samples", 9, None, None, None, None, None),
        ("other", 10, 5, None, None, None, None),
    )


def test_l1_scorecard_counts_distinct_cases_per_day_and_averages_turnaround_over_rows(
    run,
):
    shipments = [
        shipment(tat=1),
        shipment(l2=None, tat=2),
        shipment(day=MAY_5, on_time=False, tat=9),
    ]

    scorecard_df = run(
        l1_scorecard, shipments=shipments, invoices=[invoice(l1="Other", day=JUNE)]
    )

    assert_rows(
        scorecard_df,
        (MAY, "Restorative", None, None, 2, 0.5, 4),
        (MAY, "Other", None, 100, None, None, None),
        (JUNE, "Other", 100, None, None, None, None),
    )


def test_case_with_two_flags_counts_under_both_and_unmatched_case_under_null(run):
    scorecard_df = run(
        analog_digital_scorecard,
        shipments=[
            lab_remake(tat=2),
            lab_remake(tat=2),
            shipment(day=MAY_5, tat=8),
            shipment(case="C9", tat=None),
        ],
        invoices=[invoice()],
        cases=[master_case(), master_case(flag="Analog")],
    )

    assert_rows(
        scorecard_df,
        (MAY, "Implant", "Analog", 100, 100, 2, 1, 0.5, 0.5, 4),
        (MAY, "Implant", "Digital", 100, 100, 2, 1, 0.5, 0.5, 4),
        (MAY, "Implant", None, None, None, 1, 1, 0, 1, None),
    )


def test_account_scorecard_trims_ids_and_counts_misses_only_beyond_threshold(run):
    shipments = [
        shipment(tat=4),
        shipment(case="C2", account_id=" A1 ", tat=6),
        lab_remake(account_id="a1", on_time=False, tat=6),
        *(
            shipment(account_id=blank, is_shipped_case=False, tat=None)
            for blank in (None, " ")
        ),
        shipment(account_id="U1"),
    ]

    scorecard_df = run(account_scorecard, shipments=shipments, accounts=[university()])

    quarter_start = date(2026, 4, 1)
    assert_rows(
        scorecard_df,
        (quarter_start, "A1", 2, 0, 1, 1, 5, 0),
        (quarter_start, "a1", 1, 1, 0, 0, 6, 3),
        (quarter_start, None, 0, 0, None, 1, None, 0),
    )


def test_each_shipment_maps_to_exactly_one_segment(run):
    segments = {
        "U": ["Clinic", " UNIVERSITY"],
        "M": ["Clinic", "Group"],
        "C": ["Clinic", "clinic ", None],
        "B": [" "],
    }
    accounts = [
        account(account_number=key, market_segment=name)
        for key, names in segments.items()
        for name in names
    ]
    shipments = [
        shipment(case=key, account_id=key, tat=days) for days, key in enumerate("UMCBX")
    ]

    assert_rows(
        run(segment_scorecard, shipments=shipments, accounts=accounts),
        (MAY, "university", 1, 1, 1, 0),
        (MAY, "mixed", 1, 1, 1, 1),
        (MAY, "clinic", 1, 1, 1, 2),
        (MAY, "unknown", 2, 1, 1, 3.5),
    )


def test_location_scorecard_uses_feeds_and_includes_null_location(run):
    scorecard_df = run(
        location_scorecard,
        revenue_feed=[
            feed_row(revenue=7, location_id=None),
            feed_row(revenue=99, l2=""),
        ],
        otd_feed=[feed_row(shipped_case_count=25, on_time_case_count=23)],
        tat_feed=[feed_row(case_count=2, tat_sum=11)],
    )

    assert_rows(
        scorecard_df, (MAY, 1, 25, None, 0.92, 5.5, 1), (MAY, None, 0, 7, None, None, 0)
    )


def test_other_tab_includes_misspelled_units_and_units_without_shipments(run):
    composition_df = run(
        other_tab_composition,
        revenue_feed=[
            feed_row(l2="Alloy", revenue=30),
            feed_row(l2="implant", revenue=10),
            feed_row(revenue=99),
        ],
        shipments=[shipment(l2="implant"), shipment(l2="Model")],
    )

    assert_rows(
        composition_df,
        (MAY, "Alloy", 30, 0.75, 0, True),
        (MAY, "implant", 10, 0.25, 1, False),
        (MAY, "Model", None, None, 1, False),
    )


def test_padded_unit_maps_bookings_to_own_tab_and_remakes_to_other(run):
    scorecard_df = run(
        tab_bookings_and_remakes,
        bookings=[booking()],
        products=[product(l2="Implant ")],
        shipments=[
            shipment(l2="Implant ", is_remake=True),
            shipment(l2="Implant ", case="C2"),
        ],
    )

    assert_rows(
        scorecard_df,
        ("all", MAY, 100, 2, 1, 0.5),
        ("implant", MAY, 100, None, None, None),
        ("other", MAY, None, 2, 1, 0.5),
    )


def test_month_closes_at_midnight_utc(run):
    before_close = shipment(loaded_at=datetime(2026, 5, 31, 23, 59, 59, tzinfo=UTC))
    late_arrival = lab_remake(
        case="C2", on_time=False, tat=7, loaded_at=datetime(2026, 6, 1, tzinfo=UTC)
    )

    drift_df = (
        run(ratio_drift_after_close, shipments=[before_close, late_arrival])
        .filter("tab_key = 'all'")
        .drop("tab_key")
    )

    assert_rows(
        drift_df,
        (MAY, "otd", 1, 0.5, -0.5),
        (MAY, "quality", 1, 0.5, -0.5),
        (MAY, "tat", 3, 5, 2),
    )


def test_only_non_null_monthly_target_can_change_status(run):
    targets = [
        target(metric="tat", target_value=15),
        target(metric="otd", target_value=None),
        target(metric="remake", target_value=1, range_name="year"),
    ]

    scorecard_df = run(
        target_override_effect,
        shipments=[shipment(tat=15, is_remake=True)],
        targets=targets,
    )

    assert_rows(
        scorecard_df.filter("tab_key = 'implant'").drop("tab_key", "month_start"),
        ("tat", 15, 15, "bad", "good", True),
        ("otd", 1, 0.92, "good", "good", False),
        ("quality", 1, 0.95, "good", "good", False),
        ("remake", 1, 0.05, "bad", "bad", False),
    )


def test_operations_panel_ignores_date_floor_and_uses_unweighted_mean(run):
    panel_df = run(
        operations_panel,
        shipments=[shipment(day=BEFORE_FLOOR, tat=days) for days in (2, 2, 8)]
        + [shipment(day=None)],
        revenue_feed=[feed_row(revenue=5)] * 2,
    )

    assert_rows(
        panel_df,
        (BEFORE_FLOOR, None, 1, 1, 1, 1, 4),
        (MAY_4, 10, 0, 0, None, None, None),
    )


def test_range_windows_when_month_starts_on_monday(run):
    friday = date(2026, 5, 29)
    may_31 = date(2026, 5, 31)

    windows_df = run(
        range_windows,
        shipments=[shipment(day=JUNE), shipment(day=JUNE), shipment(day=BEFORE_FLOOR)],
    )

    assert_rows(
        windows_df,
        (JUNE, "day", friday, JUNE, JUNE, JUNE, 1),
        (JUNE, "week", friday, JUNE, JUNE, JUNE, 1),
        (JUNE, "month", friday, JUNE, JUNE, friday, 0),
        (JUNE, "quarter", friday, date(2026, 4, 1), JUNE, friday, 43),
        (JUNE, "year", friday, date(2026, 1, 1), JUNE, friday, 107),
        (JUNE, "prior_month", friday, MAY, may_31, may_31, 21),
    )


def test_pace_includes_weekend_revenue_but_counts_only_working_days(run):
    feed = [feed_row(day=date(2026, 6, day), revenue=35) for day in (7, 9, 10)] + [
        feed_row(revenue=42)
    ]

    pace_df = run(working_day_pace, revenue_feed=feed).filter("tab_key = 'all'")

    assert_rows(
        pace_df, ("all", MAY, 21, 21, 42, 2, 42), ("all", JUNE, 22, 7, 70, 10, 220)
    )


def test_month_quarter_and_year_ranges_end_on_last_working_day_before_holidays(
    spark, sources
):
    april_30 = date(2026, 4, 30)
    data_dir = sources(
        holidays=[
            {"holiday_date": day} for day in (MAY, MAY_4, MAY_4, date(2026, 5, 2), None)
        ],
        shipments=[
            shipment(day=april_30, tat=2),
            shipment(day=MAY_4, tat=10),
            shipment(day=MAY_5, tat=6),
        ],
    )

    board_df = scorecard_board_with_holidays(spark, data_dir, first=MAY, last=MAY_5)

    assert_rows(
        board_df.filter("tab_key = 'all' AND metric = 'tat'").drop(
            "tab_key", "metric", "cut_point"
        ),
        (MAY_5, "day", MAY_5, MAY_5, 6, "bad", april_30, 2, 4),
        (MAY_5, "week", MAY_4, MAY_5, 8, "bad", april_30, None, None),
        (MAY_5, "month", MAY, april_30, None, None, april_30, None, None),
        (MAY_5, "quarter", date(2026, 4, 1), april_30, 2, "good", april_30, None, None),
        (MAY_5, "year", date(2026, 1, 1), april_30, 2, "good", april_30, None, None),
    )
