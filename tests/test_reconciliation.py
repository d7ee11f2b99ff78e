"""Tests for the reconciliation checks against manually calculated results."""

from labtally.plans.reconciliation.assumptions import recon_taxonomy
from labtally.plans.reconciliation.faults import recon_fault_rules, recon_fault_share
from labtally.plans.reconciliation.rollups import (
    recon_case_counts,
    recon_l2_to_l1,
    recon_parent_rollup,
    recon_tab_partition,
)
from labtally.plans.reconciliation.sources import (
    recon_bookings_attribution,
    recon_profiles,
    recon_revenue_snapshot,
    recon_revenue_sources,
    recon_segment_effect,
)
from tests.results import assert_rows
from tests.tables import (
    BEFORE_FLOOR,
    JUNE,
    MAY,
    MAY_4,
    MAY_5,
    booking,
    feed_row,
    invoice,
    lab_remake,
    master_case,
    product,
    shipment,
    university,
)


def test_taxonomy_assigns_first_matching_status(run):
    expected_statuses = {
        (None, " "): "blank_l2",
        (None, "implant"): "unknown_l2",
        ("Restorative", "Implant\t"): "unknown_l2",
        ("", " Implant"): "blank_l1",
        ("Removable ", "Implant"): "wrong_parent",
        ("Restorative ", "Implant"): "padded",
    }

    result_df = run(
        recon_taxonomy,
        products=[product(l1=parent, l2=unit) for parent, unit in expected_statuses],
        shipments=[shipment(day=None)] * 2,
    )

    expected_product_rows = [
        ("dim_product", *labels, 1, status)
        for labels, status in expected_statuses.items()
    ]
    assert_rows(
        result_df,
        *expected_product_rows,
        ("fact_case_shipped", "Restorative", "Implant", 2, "ok")
    )


def test_units_with_equal_fault_shares_have_same_rank(run):
    shipments = [
        lab_remake(),
        lab_remake(l2="Model"),
        lab_remake(l2="Samples", fault=None),
        lab_remake(day=JUNE),
    ]

    assert_rows(
        run(recon_fault_share, shipments=[*shipments, shipment(l2="Hardware")]),
        (MAY, "Implant", 1, 1, 1, 0.5, 1),
        (MAY, "Model", 1, 1, 1, 0.5, 1),
        (MAY, "Samples", 1, 0, 0, 1, 3),
        (JUNE, "Implant", 1, 1, 1, None, 1),
    )


def test_exact_and_substring_fault_rules_differ_on_partial_matches(run):
    other_remakes = [
        lab_remake(fault=fault, case=None) for fault in ("Mislabeled", "", None)
    ]

    assert_rows(
        run(
            recon_fault_rules,
            shipments=[
                lab_remake(),
                lab_remake(l2=None),
                shipment(fault="Lab"),
                *other_remakes,
            ],
        ),
        ("Lab Fault", 2, 1, True, True, False),
        ("Mislabeled", 1, 0, False, True, True),
        ("", 1, 0, False, False, False),
        (None, 1, 0, False, False, False),
    )


def test_case_with_multiple_flags_and_units_causes_l2_to_l1_mismatch(run):
    diff_df = run(
        recon_l2_to_l1,
        shipments=[shipment(), shipment(l2="Crown & Bridge", on_time=False)],
        invoices=[invoice(received=None)],
        cases=[master_case(), master_case(flag=None)],
    )

    assert_rows(
        diff_df,
        (MAY, "Restorative", "revenue", 200, 100, 100, False),
        (MAY, "Restorative", "bookings", 0, 0, 0, True),
        (MAY, "Restorative", "shipped", 4, 1, 3, False),
        (MAY, "Restorative", "on_time", 2, 1, 1, False),
    )


def test_tab_totals_reconcile_unless_unit_maps_to_multiple_tabs(run):
    facts = {
        "revenue_feed": [
            feed_row(revenue=10),
            feed_row(revenue=3, l2="Alloy"),
            feed_row(revenue=99, l2=" "),
        ],
        "shipments": [shipment(l2="Model")],
    }
    overlapping_tabs = [
        {"tab_key": key, "l2": "Implant"} for key in ("implant", "full-arch")
    ]

    assert_rows(
        run(recon_tab_partition, **facts),
        (MAY, "revenue", 13, 10, 3, True),
        (MAY, "shipped", 1, 0, 1, True),
    )
    assert_rows(
        run(recon_tab_partition, **facts, tabs=overlapping_tabs).filter("NOT ok"),
        (MAY, "revenue", 13, 20, 3, False),
    )


def test_parent_rollup_flags_unit_meeting_standard_when_parent_does_not(run):
    def make_otd_row(unit: str, shipped: int, on_time: int) -> dict:
        return feed_row(
            l1=None, l2=unit, shipped_case_count=shipped, on_time_case_count=on_time
        )

    assert_rows(
        run(
            recon_parent_rollup,
            otd_feed=[
                make_otd_row("Implant", 25, 23),
                make_otd_row("Model", 25, 21),
                make_otd_row("Alloy", 0, 0),
            ],
        ),
        (MAY, None, "Implant", 25, 0.92, 0.88, 0.04, True),
        (MAY, None, "Model", 25, 0.84, 0.88, -0.04, False),
        (MAY, None, "Alloy", 0, None, 0.88, None, None),
    )


def test_revenue_feed_comparison_matches_null_dates_and_units(run):
    diff_df = run(
        recon_revenue_sources,
        revenue_feed=[
            feed_row(day=None, l2=None, revenue=5),
            feed_row(revenue="9.99"),
            feed_row(l2="", revenue=None),
        ],
        snapshot_revenue_feed=[
            feed_row(day=None, l2=None, revenue=5),
            *[feed_row(revenue=5)] * 2,
        ],
    )

    assert_rows(
        diff_df,
        (None, None, 5, 5, 0, True),
        (MAY, "Implant", 9.99, 10, 0.01, False),
        (MAY, "", None, None, 0, True),
    )


def test_missing_source_status_takes_precedence_over_mismatch(run):
    daily_diff_df = run(
        recon_revenue_snapshot,
        revenue_feed=[
            feed_row(revenue=None),
            *[feed_row(day=MAY_5, revenue=100)] * 2,
            feed_row(day=MAY, revenue=100),
        ],
        invoices=[
            invoice(),
            invoice(day=MAY, l1=None),
            invoice(day=JUNE),
            invoice(day=BEFORE_FLOOR),
        ],
    )

    assert_rows(
        daily_diff_df.drop("business_unit_l2"),
        (MAY, 100, 100, 0, "ok"),
        (MAY_4, 0, 0, 0, "no_invoices"),
        (MAY_5, 200, 100, 100, "differs"),
        (JUNE, 0, 100, -100, "no_snapshot"),
    )


def test_case_shipped_to_university_and_practice_is_not_counted_as_university(run):
    effect_df = run(
        recon_segment_effect,
        shipments=[
            shipment(on_time=False),
            shipment(account_id="U1"),
            shipment(case="C2", account_id=" U1"),
        ],
        accounts=[university()],
        otd_feed=[
            feed_row(shipped_case_count=5, on_time_case_count=4),
            feed_row(l2="Model"),
        ],
    )

    assert_rows(
        effect_df,
        (MAY, "Implant", 5, 1, 2, 1, 3, 0.8, 0),
        (MAY, "Model", 0, 0, 0, 0, 0, None, None),
    )


def test_bookings_attributions_differ_when_another_unit_invoices(run):
    invoices = [
        invoice(l2=" Implant", line_revenue=75),
        invoice(l2="Model", line_revenue=25),
        invoice(l1=" "),
    ]

    diff_df = run(
        recon_bookings_attribution,
        bookings=[booking()],
        products=[product()],
        invoices=invoices,
    )

    assert_rows(
        diff_df, (MAY, "Implant", 100, 75, -25, -0.25), (MAY, "Model", 0, 25, 25, None)
    )


def test_distinct_case_count_increases_at_finer_grains(run):
    other_group_shipments = [
        shipment(day=MAY_5),
        shipment(l1=None),
        shipment(l2="Model", is_shipped_case=False),
    ]

    counts_df = run(
        recon_case_counts,
        shipments=[shipment(), shipment(), shipment(case=None), *other_group_shipments],
    )

    assert_rows(counts_df, (MAY, 6, 1, 2, 3, 4, 3))


def test_profile_comparison_includes_metrics_present_in_either_profile(run):
    cards_df = run(
        recon_profiles,
        shipments=[shipment(tat=None), lab_remake(case="C2", account_id="U1")],
        accounts=[university()],
        revenue_feed=[feed_row(revenue="0.10"), feed_row(revenue="0.20")],
        snapshot_revenue_feed=[feed_row(revenue="0.30")],
    )

    assert_rows(
        cards_df.filter("tab_key = 'all'").drop("tab_key"),
        (MAY, "revenue", 0.3, 0.3, 0),
        (MAY, "otd", 1, None, None),
        (MAY, "quality", 1, 0.5, -0.5),
    )
