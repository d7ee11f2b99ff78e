"""Tests for the daily marts' aggregation rules, using small, manually verifiable datasets."""

from datetime import date

from labtally.plans.marts.analog_digital import (
    bu_bookings_l2ad,
    bu_health_l2ad,
    bu_revenue_l2ad,
)
from labtally.plans.marts.bookings import bookings_daily_l2
from labtally.plans.marts.feeds import otd_snapshot_rows
from labtally.plans.marts.operations import (
    otd_daily_l2_ops,
    remake_daily_l2_ops,
    tat_daily_l2_ops,
)
from labtally.plans.marts.parents import l1_daily_delivery, l1_daily_money
from labtally.plans.views import query_views
from labtally.rules import Rules
from tests.results import collect_rows
from tests.tables import (
    MAY_4,
    MAY_5,
    account,
    booking,
    feed_row,
    invoice,
    master_case,
    product,
    shipment,
)

L1 = "business_unit_l1"
L2 = "business_unit_l2"
FLAG = "analog_digital"
SHIPPED = "shipped_case_count"
ON_TIME = "on_time_case_count"


def test_case_counts_once_per_day_and_is_on_time_if_any_shipment_is(spark, sources):
    source_dir = sources(
        shipments=[
            shipment(on_time=False),
            shipment(on_time=True),
            shipment(day=MAY_5, on_time=False),
            shipment(case="C2", on_time=None),
        ]
    )

    assert collect_rows(
        otd_daily_l2_ops(spark, source_dir), "report_date", SHIPPED, ON_TIME
    ) == [(MAY_4, 2, 1), (MAY_5, 1, 0)]


def test_try_ins_and_blank_cases_count_for_quality_but_not_for_delivery(spark, sources):
    source_dir = sources(
        shipments=[
            shipment(),
            shipment(case="C2", is_shipped_case=False),
            shipment(case=" "),
            shipment(case=None),
        ]
    )

    assert collect_rows(otd_daily_l2_ops(spark, source_dir), SHIPPED) == [(1,)]
    assert collect_rows(remake_daily_l2_ops(spark, source_dir), SHIPPED) == [(3,)]


def test_segment_filter_excludes_only_matching_accounts(spark, sources):
    account_ids = {
        "padded": " U1 ",
        "lower": "u1",
        "tab": "U1\t",
        "hospital": "H1",
        "unknown": "X1",
        "null": None,
    }
    source_dir = sources(
        shipments=[
            shipment(l2=label, account_id=account_id)
            for label, account_id in account_ids.items()
        ],
        accounts=[
            account(account_number="U1"),
            account(account_number="U1  ", market_segment=" UNIVERSITY"),
            account(account_number="H1", market_segment="University Hospital"),
            account(account_number=None, market_segment="University"),
        ],
    )

    def get_excluded_labels(rules: Rules) -> set[str]:
        return account_ids.keys() - {
            label
            for (label,) in collect_rows(
                otd_daily_l2_ops(spark, source_dir, rules=rules), L2
            )
        }

    assert get_excluded_labels(Rules()) == {"padded"}
    assert get_excluded_labels(Rules(excluded_segment="University Hospital")) == {
        "hospital"
    }
    assert get_excluded_labels(Rules(excluded_segment=None)) == set()


def test_date_floor_is_inclusive_and_can_be_disabled(spark, sources):
    days = [date(2024, 3, 31), date(2024, 4, 1)]
    source_dir = sources(shipments=[shipment(day=day) for day in [*days, None]])

    assert collect_rows(otd_daily_l2_ops(spark, source_dir), "report_date") == [
        (days[1],)
    ]
    assert collect_rows(
        otd_daily_l2_ops(spark, source_dir, rules=Rules(date_floor=None)), "report_date"
    ) == list(zip(days))


def test_tat_sums_all_rows_but_counts_distinct_cases(spark, sources):
    source_dir = sources(
        shipments=[
            shipment(tat=4),
            shipment(tat=4),
            shipment(case=None, tat=-1),
            shipment(case="C2", tat=None),
        ]
    )

    assert collect_rows(
        tat_daily_l2_ops(spark, source_dir), "case_count", "tat_sum"
    ) == [(1, 7)]


def test_lab_fault_requires_remake_on_same_row(spark, sources):
    source_dir = sources(
        shipments=[
            shipment(case="exact", is_remake=True, fault="Lab Fault"),
            shipment(case="within a word", is_remake=True, fault="Mislabeled"),
            shipment(case="two rows", is_remake=True),
            shipment(case="two rows", is_remake=False, fault="Lab Fault"),
        ]
    )
    count_columns = ("remake_case_count", "lab_fault_remake_count")

    assert collect_rows(remake_daily_l2_ops(spark, source_dir), *count_columns) == [
        (3, 2)
    ]
    assert collect_rows(bu_health_l2ad(spark, source_dir), *count_columns) == [(3, 1)]


def test_scorecard_marts_require_l2_and_analog_digital_marts_require_l1(spark, sources):
    source_dir = sources(
        shipments=[shipment(l1=None, l2=" Implant"), shipment(l1="Other", l2=" ")]
    )

    assert collect_rows(otd_daily_l2_ops(spark, source_dir), L1, L2) == [
        (None, " Implant")
    ]
    assert collect_rows(bu_health_l2ad(spark, source_dir), L1, L2) == [("Other", " ")]


def test_bookings_are_attributed_by_product_catalog_join(spark, sources):
    source_dir = sources(
        bookings=[
            booking(product_number=" P1 ", price_net=10),
            booking(product_number="listed twice", price_net=100),
            booking(product_number="padded id", price_net=1000),
            booking(product_number="no price", price_net=None),
        ],
        products=[
            product(l2=" Implant "),
            product(product_id="listed twice"),
            product(product_id="listed twice", l2="Hardware"),
            product(product_id="padded id "),
            product(product_id="no price", l2="Samples"),
        ],
    )

    assert collect_rows(bookings_daily_l2(spark, source_dir), L2, "bookings") == [
        ("Hardware", 100),
        ("Implant", 110),
        ("Samples", 0),
    ]


def test_case_counts_once_per_distinct_flag(spark, sources):
    source_dir = sources(
        invoices=[invoice(), invoice(case="not in the master", line_revenue=None)],
        cases=[master_case(), master_case(), master_case(flag="Analog")],
    )

    assert collect_rows(bu_revenue_l2ad(spark, source_dir), FLAG, "revenue") == [
        (None, None),
        ("Analog", 100),
        ("Digital", 100),
    ]


def test_one_flag_per_case_prevents_double_counting_revenue(spark, sources):
    source_dir = sources(
        invoices=[invoice(), invoice(case="C2", line_revenue=7)],
        cases=[
            master_case(),
            master_case(flag="Analog"),
            master_case(case="C2"),
            master_case(case="C2", flag=None),
        ],
    )

    revenue_df = bu_revenue_l2ad(spark, source_dir, rules=Rules(one_flag_per_case=True))

    assert collect_rows(revenue_df, FLAG, "revenue") == [(None, 100), ("Digital", 7)]


def test_revenue_uses_invoice_date_and_bookings_use_received_date(spark, sources):
    source_dir = sources(invoices=[invoice(), invoice(day=None, line_revenue=5)])

    assert collect_rows(
        bu_revenue_l2ad(spark, source_dir), "report_date", "revenue"
    ) == [(MAY_5, 100)]
    assert collect_rows(
        bu_bookings_l2ad(spark, source_dir), "report_date", "bookings"
    ) == [(MAY_4, 105)]
    assert collect_rows(l1_daily_money(spark, source_dir).drop(L1)) == [
        (MAY_4, None, 105),
        (MAY_5, 100, None),
    ]


def test_case_in_two_l2_units_counts_once_at_l1(spark, sources):
    source_dir = sources(
        shipments=[shipment(tat=2), shipment(l2="Crown & Bridge", tat=5)]
    )

    assert collect_rows(
        l1_daily_delivery(spark, source_dir), SHIPPED, "avg_tat_business_days"
    ) == [(1, 3.5)]


def test_pass_through_marts_preserve_all_rows(spark, sources):
    source_dir = sources(
        otd_feed=[feed_row(day=None, l2=None, shipped_case_count=1)] * 2
    )

    assert (
        collect_rows(otd_snapshot_rows(spark, source_dir))
        == [(None, None, 1, None, "Restorative")] * 2
    )


def test_marts_can_be_queried_in_sql(spark, sources):
    source_dir = sources(
        shipments=[
            shipment(),
            shipment(case="C2", on_time=False),
            shipment(l2="Samples"),
        ]
    )
    query = f"SELECT sum({ON_TIME}) / sum({SHIPPED}) AS otd FROM otd_daily_l2_ops WHERE {L2} = 'Implant'"

    assert collect_rows(query_views(spark, source_dir, sql=query)) == [(0.5,)]
