"""Tests for scorecard tabs, date ranges, targets and display formatting."""

from datetime import date

import pytest

from labtally.functions.calendar import WorkCalendar
from labtally.jobs.board import BOARD_TABLE, scorecard_board, scorecard_display
from labtally.plans.reconciliation.faults import recon_quality_denominator
from labtally.plans.scorecard.cards import bu_scorecard, unit_scorecard
from labtally.plans.scorecard.movements import ratio_mix_shift
from labtally.plans.scorecard.status import heat_map, heat_map_streaks
from labtally.plans.scorecard.trends import day_prior_compare, month_to_date_replay
from labtally.rules import Rules
from tests.results import data_file_mtimes, collect_by_key, collect_rows
from tests.tables import MAY_4, MAY_5, TAB_UNITS, feed_row, shipment, target

JUNE_1 = date(2026, 6, 1)
JUNE_8 = date(2026, 6, 8)
JUNE_9 = date(2026, 6, 9)


def cases(count: int, on_time: int, **fields) -> list[dict]:
    return [
        shipment(case=f"C{number}", on_time=number < on_time, **fields)
        for number in range(count)
    ]


def test_each_unit_maps_to_all_tab_and_exactly_one_other_tab(spark, sources):
    revenue_by_unit = {
        "Implant": 1,
        " Implant": 2,
        "implant": 4,
        "Alloy": 8,
        "Nightguard": 16,
        " ": 32,
        None: 64,
    }
    source_dir = sources(
        revenue_feed=[
            feed_row(l2=unit, revenue=amount)
            for unit, amount in revenue_by_unit.items()
        ]
    )

    rows = bu_scorecard(spark, source_dir).collect()

    assert [row.tab_key for row in rows] == list(TAB_UNITS)
    assert {row.tab_key: row.revenue for row in rows if row.revenue} == {
        "all": 31,
        "implant": 1,
        "other": 30,
    }
    assert {row.otd for row in rows} == {None}


def test_range_metrics_use_ratio_of_sums_not_average_of_daily_ratios(spark, sources):
    source_dir = sources(
        shipments=cases(9, on_time=9, tat=1) + cases(1, on_time=0, day=MAY_5, tat=11)
    )

    month_row = collect_by_key(bu_scorecard(spark, source_dir), "tab_key")["implant"]
    day_row = collect_by_key(
        bu_scorecard(spark, source_dir, first=MAY_5, last=MAY_5), "tab_key"
    )["implant"]

    assert (month_row.otd, month_row.tat) == (0.9, 2)
    assert (day_row.otd, day_row.tat) == (0, 11)


def test_unit_without_tab_can_be_queried_with_either_profile(spark, sources):
    source_dir = sources(
        shipments=cases(2, on_time=1, l2="Nightguard") + cases(1, on_time=1),
        otd_feed=[
            feed_row(l2="Nightguard", shipped_case_count=4, on_time_case_count=3)
        ],
    )

    assert collect_rows(
        unit_scorecard(spark, source_dir, units=["Nightguard"]), "otd"
    ) == [(0.5,)]
    assert collect_rows(
        unit_scorecard(spark, source_dir, units=["Nightguard"], profile="snapshot"),
        "otd",
    ) == [(0.75,)]
    with pytest.raises(ValueError, match="unknown profile"):
        bu_scorecard(spark, source_dir, profile="guess")


def test_quality_rate_depends_on_denominator(spark, sources):
    shipments = [
        shipment(
            case=f"C{number}",
            is_remake=number < 56,
            fault="Lab Fault" if number < 53 else None,
        )
        for number in range(766)
    ]

    row = collect_by_key(
        recon_quality_denominator(spark, sources(shipments=shipments)), "tab_key"
    )["implant"]

    assert (
        round(100 * row.quality_shipped, 1),
        round(100 * row.quality_remakes, 1),
    ) == (93.1, 5.4)


def test_month_and_year_ratios_end_at_previous_business_day(spark, sources):
    source_dir = sources(
        shipments=[shipment(day=JUNE_8), shipment(day=JUNE_9, on_time=False)],
        revenue_feed=[feed_row(day=JUNE_8, revenue=1), feed_row(day=JUNE_9, revenue=2)],
    )

    board = collect_by_key(
        scorecard_board(spark, source_dir).filter("tab_key = 'all'"),
        "range_name",
        "metric",
    )

    assert [
        board[name, "otd"].metric_value for name in ("day", "week", "month", "year")
    ] == [0, 0.5, 1, 1]
    assert (board["month", "otd"].end_date, board["month", "revenue"].end_date) == (
        JUNE_8,
        JUNE_9,
    )
    assert board["month", "revenue"].metric_value == 3


def test_month_has_revenue_but_null_ratios_on_first_business_day(spark, sources):
    source_dir = sources(
        shipments=[shipment(day=JUNE_1)], revenue_feed=[feed_row(day=JUNE_1, revenue=5)]
    )

    month_df = scorecard_board(spark, source_dir, as_of=JUNE_1).filter(
        "tab_key = 'all' AND range_name = 'month'"
    )

    assert collect_rows(month_df, "metric", "metric_value", "status") == [
        ("otd", None, None),
        ("quality", None, None),
        ("revenue", 5, None),
        ("tat", None, None),
    ]


def test_board_rerun_overwrites_only_its_as_of_partition(spark, sources, store):
    scorecard_board(spark, sources(), output=store.root, as_of=JUNE_8)
    initial_mtimes = data_file_mtimes(store.root)
    scorecard_board(spark, sources(), output=store.root)
    scorecard_board(spark, sources(shipments=[shipment(day=JUNE_9)]), output=store.root)

    assert initial_mtimes.items() <= data_file_mtimes(store.root).items()
    assert collect_rows(store.read(BOARD_TABLE).groupBy("as_of").count()) == [
        (JUNE_8, 200),
        (JUNE_9, 200),
    ]
    assert collect_rows(
        store.read(BOARD_TABLE).dropna(subset="metric_value").select("as_of").distinct()
    ) == [(JUNE_9,)]


def test_target_overrides_standard_only_for_its_range(spark, sources):
    source_dir = sources(
        shipments=cases(25, on_time=23, tat=12),
        targets=[
            target(metric="tat", target_value=15),
            target(metric="otd", target_value=None),
        ],
    )

    def get_statuses(active_range: str) -> list[tuple]:
        cells_df = heat_map(spark, source_dir, active_range=active_range)
        return collect_rows(
            cells_df.filter("tab_key = 'implant' AND metric IN ('otd', 'tat')"),
            "metric",
            "status",
        )

    assert get_statuses("month") == [("otd", "good"), ("tat", "good")]
    assert get_statuses("week") == [("otd", "good"), ("tat", "bad")]


def test_only_a_good_day_ends_a_streak(spark, sources):
    on_time_by_day = {1: False, 4: False, 5: True, 6: False}
    source_dir = sources(
        shipments=[
            shipment(day=date(2026, 5, day), on_time=on_time)
            for day, on_time in on_time_by_day.items()
        ]
    )

    streaks_df = heat_map_streaks(spark, source_dir).filter("tab_key = 'all'")

    assert collect_rows(
        streaks_df, "start_date", "end_date", "bad_days", "ongoing"
    ) == [
        (date(2026, 5, 1), MAY_4, 2, False),
        (date(2026, 5, 6), date(2026, 5, 6), 1, True),
    ]


def test_prior_day_and_range_end_skip_holidays(spark, sources):
    friday = date(2026, 5, 1)
    rules = Rules(calendar=WorkCalendar(frozenset({MAY_4})))
    source_dir = sources(
        shipments=[
            shipment(day=friday, tat=2),
            shipment(tat=30),
            shipment(day=MAY_5, tat=5),
        ]
    )

    comparison_df = day_prior_compare(
        spark, source_dir, first=friday, as_of=MAY_5, rules=rules
    )
    replay_df = month_to_date_replay(
        spark, source_dir, first=MAY_5, as_of=MAY_5, rules=rules
    )

    assert collect_rows(
        comparison_df.filter("tab_key = 'all' AND metric = 'tat'"),
        "prior_date",
        "delta",
    ) == [(friday, 3)]
    assert collect_rows(replay_df.filter("tab_key = 'all'"), "ratio_end", "tat") == [
        (friday, 2)
    ]


def test_mix_shift_can_increase_overall_tat_while_every_tab_improves(spark, sources):
    april = date(2026, 4, 6)
    source_dir = sources(
        shipments=cases(3, 3, day=april, l2="Hardware", tat=2)
        + cases(1, 1, day=april, tat=10)
        + cases(1, 1, l2="Hardware", tat=1)
        + cases(3, 3, tat=9)
    )

    effects = (
        ratio_mix_shift(spark, source_dir)
        .filter("metric = 'tat'")
        .groupBy()
        .sum()
        .first()
    )

    assert tuple(effects) == pytest.approx((-1, 4))


def test_csv_report_formats_zero_as_number_and_null_as_dash(spark, sources, tmp_path):
    source_dir = sources(
        shipments=[shipment(l2="Samples", on_time=False, tat=None)],
        revenue_feed=[feed_row(l2="Samples", revenue="203399.50")],
    )

    scorecard_display(spark, source_dir, output=str(tmp_path))

    (report_path,) = tmp_path.glob("versions/scorecard_display/*/*.csv")
    header, *lines = report_path.read_text(encoding="utf-8").splitlines()
    assert (
        header
        == "tab_key,tab_pos,tab_label,revenue_text,otd_text,quality_text,tat_text"
    )
    assert [line.split(",")[0] for line in lines] == list(TAB_UNITS)
    assert lines[8] == 'samples,9,Samples,"$203,400",0.0%,100.0%,—'
