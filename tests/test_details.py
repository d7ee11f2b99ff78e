"""Tests for case-level reports, product-level reports and simple marts against hand-computed results."""

from labtally.jobs.load import case_flag_repair
from labtally.plans.details.cases import (
    case_ledger,
    open_case_backlog,
    tile_case_drilldown,
)
from labtally.plans.details.products import top_products_by_tab
from labtally.plans.details.spread import tat_percentiles
from labtally.plans.marts.feeds import (
    revenue_feed_rows,
    revenue_snapshot_rows,
    tat_snapshot_rows,
)
from labtally.plans.marts.operations import remake_daily_all_segments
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


def test_ledger_trims_case_numbers_and_reports_furthest_stage(run):
    ledger_df = run(
        case_ledger,
        bookings=[
            booking(),
            booking(case=" C1", received=MAY),
            booking(case="C3", price_net=None),
            booking(case=" "),
        ],
        shipments=[
            shipment(case="c1", day=None),
            shipment(case="C3", is_shipped_case=False),
        ],
        invoices=[invoice(line_revenue=150)],
    )

    assert_rows(
        ledger_df,
        ("C1", 200, 150, 50, MAY, None, MAY_5, "invoiced"),
        ("c1", 0, 0, 0, None, None, None, "shipped"),
        ("C3", 0, 0, 0, MAY_4, None, None, "booked"),
    )


def test_backlog_never_counts_case_shipped_before_receipt_as_open(run):
    backlog_df = run(
        open_case_backlog,
        bookings=[
            booking(),
            booking(case="C2", price_net=30),
            booking(case="C3", received=MAY_5),
        ],
        shipments=[
            shipment(day=JUNE),
            shipment(case="C3", day=MAY),
            shipment(case="never booked"),
        ],
    )

    assert_rows(
        backlog_df, (MAY_4, 2, 0, 2, 130), (MAY_5, 1, 1, 2, 130), (JUNE, 0, 1, 1, 30)
    )


def test_drilldown_aggregates_each_issue_over_same_rows_as_its_metric(run):
    shipments = [
        shipment(on_time=None, account_id="B2"),
        lab_remake(on_time=False, account_id=" B1", tat=4),
        shipment(is_shipped_case=False, account_id="A9", tat=9),
        *(
            shipment(case="one box on time", on_time=on_time)
            for on_time in (False, True)
        ),
    ]

    issues_df = run(tile_case_drilldown, shipments=shipments).drop(
        "business_unit_l1", "business_unit_l2"
    )

    assert_rows(
        issues_df,
        (MAY_4, "C1", "late", "implant", 2, "B1", 4),
        (MAY_4, "C1", "lab_fault", "implant", 3, "A9", 9),
    )


def test_top_ten_products_break_ties_by_ascending_id(run):
    prices = {**dict.fromkeys("aBCDEFGHIJ", 8), "Z": 20}
    lines = [
        booking(product_number=product_id, price_net=price)
        for product_id, price in [*prices.items(), ("Z", None)]
    ]

    top_df = run(
        top_products_by_tab,
        bookings=lines,
        products=[product(product_id=product_id) for product_id in prices],
    )

    tied_rows = [
        (MAY, rank, product_id, 8, 1, 0.08)
        for rank, product_id in enumerate("BCDEFGHIJ", 2)
    ]
    assert_rows(
        top_df.filter("tab_key = 'implant'").drop("tab_key"),
        (MAY, 1, "Z", 20, 2, 0.2),
        *tied_rows
    )


def test_percentiles_are_not_interpolated(run):
    percentiles_df = run(
        tat_percentiles,
        shipments=[
            shipment(tat=days) for days in (-1, 2, 2, 2, 5, 6, 7, 8, 20, 90, None)
        ],
    )

    assert_rows(
        percentiles_df,
        ("all", MAY, 10, 5, 20, 90, 90, 0.5),
        ("implant", MAY, 10, 5, 20, 90, 90, 0.5),
    )


def test_flag_repair_prefers_non_null_flag_and_treats_different_spellings_as_conflict(
    run,
):
    flags_by_case = {
        "C1": ["Digital", "Digital", None],
        "C1 ": ["Digital", "digital"],
        "": [None],
        "C2": [""],
        None: ["x"],
    }
    cases = [
        master_case(case=case, flag=flag)
        for case in flags_by_case
        for flag in flags_by_case[case]
    ]

    repaired_df = run(case_flag_repair, cases=cases)

    assert_rows(
        repaired_df,
        ("C1", "Digital", False, 3),
        ("C1 ", None, True, 2),
        ("", None, False, 1),
        ("C2", "", False, 1),
    )


def test_all_segments_remake_mart_counts_blank_but_not_null_case_numbers(run):
    shipments = [
        *[lab_remake(account_id="U1", fault="Mislabeled", is_shipped_case=False)] * 2,
        shipment(case="", fault="Lab Fault"),
        shipment(case="", is_remake=True),
        lab_remake(case=None, l1=None),
        lab_remake(day=BEFORE_FLOOR),
    ]

    mart_df = run(
        remake_daily_all_segments, shipments=shipments, accounts=[university()]
    )

    assert_rows(
        mart_df,
        (MAY_4, "Restorative", "Implant", 2, 2, 1),
        (MAY_4, None, "Implant", 0, 0, 0),
    )


def test_pass_through_marts_keep_duplicates_null_dates_and_blank_labels(run):
    def duplicate_feed_rows(**measures) -> list[dict]:
        return [
            feed_row(day=None, l1=None, l2=" ", location_id=location, **measures)
            for location in (1, 2)
        ]

    revenue_df = run(
        revenue_feed_rows,
        revenue_feed=duplicate_feed_rows(
            revenue=-5, invoice_count=1, line_count=2, qualifying_units=3
        ),
    )

    assert_rows(revenue_df, *[(None, None, " ", -5, 1, 2, 3)] * 2)
    assert_rows(
        run(revenue_snapshot_rows, snapshot_revenue_feed=duplicate_feed_rows()),
        *[(None, None, " ", None)] * 2
    )
    assert_rows(
        run(tat_snapshot_rows, tat_feed=duplicate_feed_rows(case_count=0, tat_sum=9)),
        *[(None, " ", 0, 9, None)] * 2
    )
