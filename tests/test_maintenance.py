"""Tests for refreshing, merging, restating and backfilling stored marts, including recovery from mid-run failures."""

from datetime import date, timedelta

import pytest

from labtally.jobs.backfill import backfill, backfill_status
from labtally.jobs.corrections import refresh_analog_digital
from labtally.jobs.merge import merge_bookings, refresh_bookings
from labtally.jobs.nightly import run_night
from labtally.jobs.publish import (
    publish_analog_digital_marts,
    publish_l2_marts,
    publish_ops_marts,
)
from labtally.jobs.refresh import MAX_FULL_RECOMPUTE_DAYS, refresh, restate
from labtally.jobs.serve import board_from_marts, serve_scorecard
from labtally.plans.marts.analog_digital import SPLIT_BOOKINGS_MART, SPLIT_HEALTH_MART
from labtally.plans.marts.feeds import REVENUE_MART
from labtally.plans.marts.operations import (
    CASE_MARTS,
    OTD_MART,
    TAT_MART,
    daily_case_totals,
    otd_daily_l2_ops,
    read_scorecard_shipments,
)
from labtally.rules import STANDARD_RULES, Rules
from labtally.sources.pointer import Manifest
from labtally.sources.provenance import RulesMismatch
from labtally.sources.store import NotPublished, Store
from labtally.sources.warehouse import (
    BOOKING_LINES,
    LOADED_SHIPMENTS,
    QUARANTINED_SHIPMENTS,
    Warehouse,
)
from tests.crashes import crash_after, crash_at
from tests.results import data_file_mtimes, collect_by_key, collect_rows
from tests.tables import (
    LATE_LOAD_TIME,
    MAY_4,
    MAY_5,
    account,
    booking,
    deliver,
    feed_row,
    flag_change,
    invoice,
    master_case,
    product,
    shipment,
    write_rows,
)

MARCH_2 = date(2026, 3, 2)
APRIL_6 = date(2026, 4, 6)
MANY_DAYS = [
    MARCH_2 + timedelta(days=offset) for offset in range(MAX_FULL_RECOMPUTE_DAYS + 1)
]


@pytest.fixture
def warehouse(spark, sources):
    return lambda **rows: Warehouse(spark, sources(**rows))


@pytest.fixture
def delivered(spark, tmp_path):
    """Return a factory that appends files to the same source directories and returns a fresh Warehouse."""
    return lambda **rows: Warehouse(spark, deliver(tmp_path / "sources", **rows))


def assert_equals_full_build(store: Store, warehouse: Warehouse) -> None:
    daily_totals_df = daily_case_totals(
        read_scorecard_shipments(warehouse, STANDARD_RULES)
    )
    for mart in CASE_MARTS:
        assert collect_rows(store.read(mart)) == collect_rows(
            mart.from_totals(daily_totals_df)
        ), mart.name


def data_files_for_month(store: Store, month: str) -> dict[str, int]:
    files = {
        name: mtime
        for name, mtime in data_file_mtimes(store.root).items()
        if f"report_month={month}" in name
    }
    assert files
    return files


@pytest.mark.parametrize("arrival", ["new file", "rewritten file"])
def test_refresh_overwrites_only_days_with_new_shipments(
    store, warehouse, delivered, arrival
):
    initial_rows = [shipment(on_time=False), shipment(day=MAY_5), shipment(day=APRIL_6)]
    late_rows = [
        shipment(loaded_at=LATE_LOAD_TIME),
        shipment(day=MARCH_2, loaded_at=LATE_LOAD_TIME),
        shipment(day=None, loaded_at=LATE_LOAD_TIME),
    ]
    refresh(store, delivered(shipments=initial_rows))
    updated_tables = (
        delivered(shipments=late_rows)
        if arrival == "new file"
        else warehouse(shipments=initial_rows + late_rows)
    )
    april_files = data_files_for_month(store, "2026-04")

    assert refresh(store, updated_tables) == [MARCH_2, MAY_4]
    assert_equals_full_build(store, updated_tables)
    assert data_files_for_month(store, "2026-04") == april_files

    mtimes_before = data_file_mtimes(store.root)
    assert refresh(store, updated_tables) == []
    assert data_file_mtimes(store.root) == mtimes_before


@pytest.mark.parametrize("built_by", ["publish", "backfill"])
def test_refresh_is_incremental_after_full_build(spark, store, warehouse, built_by):
    initial_tables = warehouse(shipments=[shipment()])
    if built_by == "publish":
        publish_ops_marts(spark, initial_tables.data_dir, output=store.root)
    else:
        backfill(store, initial_tables)

    assert refresh(
        store,
        warehouse(
            shipments=[shipment(), shipment(day=MAY_5, loaded_at=LATE_LOAD_TIME)]
        ),
    ) == [MAY_5]


@pytest.mark.parametrize("update", [refresh, restate])
def test_late_arriving_files_with_older_load_times_are_processed(
    store, delivered, update
):
    refresh(
        store,
        delivered(
            shipments=[shipment(loaded_at=LATE_LOAD_TIME)],
            accounts=[account(loaded_at=LATE_LOAD_TIME)],
        ),
    )
    excluded_account = account(market_segment="University")
    updated_tables = delivered(
        shipments=[shipment(day=APRIL_6, account_id="A2")], accounts=[excluded_account]
    )

    update(store, updated_tables)

    assert collect_rows(store.read(OTD_MART), "report_date") == [(APRIL_6,)]
    assert_equals_full_build(store, updated_tables)


def test_failed_refresh_leaves_all_case_marts_unchanged(store, delivered):
    initial_tables = delivered(shipments=[shipment(), shipment(day=MAY_5)])
    refresh(store, initial_tables)
    updated_tables = delivered(shipments=[shipment(case="C2")])

    with crash_at(
        Store, "write_partitions", lambda store, mart, *args: mart is TAT_MART
    ):
        refresh(store, updated_tables)

    assert_equals_full_build(store, initial_tables)
    assert refresh(store, updated_tables) == [MAY_4]
    assert_equals_full_build(store, updated_tables)


def test_update_jobs_reject_mismatched_rules(spark, store, warehouse):
    tables = warehouse(shipments=[shipment()])
    build_rules = Rules(date_floor=None)
    for publish_job in (
        publish_ops_marts,
        publish_l2_marts,
        publish_analog_digital_marts,
    ):
        publish_job(spark, tables.data_dir, output=store.root, rules=build_rules)
    kwargs_by_job = {
        run_night: {"as_of": MAY_4},
        merge_bookings: {
            "batch": f"{tables.data_dir}/line_items.parquet",
            "batch_id": "1",
        },
    }

    for update_job in (
        refresh,
        restate,
        backfill,
        refresh_bookings,
        refresh_analog_digital,
        *kwargs_by_job,
    ):
        with pytest.raises(RulesMismatch, match="date_floor"):
            update_job(store, tables, **kwargs_by_job.get(update_job, {}))
    with pytest.raises(RulesMismatch, match="excluded_segment"):
        refresh(store, tables, rules=Rules(date_floor=None, excluded_segment=None))
    assert (
        refresh(store, tables, rules=Rules(None, " UNIVERSITY", one_flag_per_case=True))
        == []
    )


def test_flag_correction_reclassifies_case_on_all_days_and_stale_correction_is_ignored(
    spark, store, delivered
):
    initial_tables = delivered(
        shipments=[shipment(), shipment(day=APRIL_6), shipment(case="C2", day=MARCH_2)],
        invoices=[invoice(received=date(2026, 2, 2))],
        cases=[master_case(), master_case(flag=None), master_case(case="C2")],
    )
    publish_analog_digital_marts(spark, initial_tables.data_dir, output=store.root)
    noop_change = flag_change(change_id=9, case="C2", flag="Digital")

    refreshed_days = refresh_analog_digital(
        store, delivered(flag_changes=[flag_change(change_id=5), noop_change])
    )

    assert refreshed_days == [date(2026, 2, 2), APRIL_6, MAY_4, MAY_5]
    flags = collect_rows(store.read(SPLIT_HEALTH_MART), "report_date", "analog_digital")
    assert flags == [(MARCH_2, "Digital"), (APRIL_6, "Analog"), (MAY_4, "Analog")]
    assert collect_rows(
        store.read(SPLIT_BOOKINGS_MART), "analog_digital", "bookings"
    ) == [("Analog", 100)]
    mtimes_before = data_file_mtimes(store.root)
    stale_changes = [flag_change(change_id=5), flag_change(change_id=4, flag=None)]
    assert refresh_analog_digital(store, delivered(flag_changes=stale_changes)) == []
    assert data_file_mtimes(store.root) == mtimes_before


def test_nightly_runs_ingest_each_file_once_and_preserve_earlier_boards(
    store, delivered
):
    def collect_weekly_metrics(board_df) -> dict:
        return dict(
            collect_rows(
                board_df.filter("tab_key = 'all' AND range_name = 'week'"),
                "metric",
                "metric_value",
            )
        )

    monday_tables = delivered(
        shipments=[shipment(on_time=False), shipment(day=None)],
        bookings=[booking()],
        products=[product()],
    )
    monday_metrics = collect_weekly_metrics(
        run_night(store, monday_tables, as_of=MAY_4)
    )
    tuesday_tables = delivered(
        shipments=[shipment(case="C2", account_id="A2", tat=5)],
        bookings=[booking()],
        accounts=[account(market_segment="University")],
        revenue_feed=[feed_row(revenue=7)],
    )
    with crash_at(Manifest, "switch"):
        run_night(store, tuesday_tables, as_of=MAY_5)

    tuesday_metrics = collect_weekly_metrics(
        run_night(store, tuesday_tables, as_of=MAY_5)
    )

    assert monday_metrics == {
        "revenue": None,
        "bookings": 100,
        "otd": 0,
        "tat": 3,
        "quality": 1,
        "remake": 0,
    }
    assert tuesday_metrics == {
        "revenue": 7,
        "bookings": 200,
        "otd": 1,
        "tat": 5,
        "quality": 1,
        "remake": 0,
    }
    assert (
        collect_weekly_metrics(run_night(store, tuesday_tables, as_of=MAY_4))
        == monday_metrics
    )
    assert (
        store.read(LOADED_SHIPMENTS).count(),
        store.read(QUARANTINED_SHIPMENTS).count(),
    ) == (2, 1)
    assert_equals_full_build(store, tuesday_tables)


def test_nightly_run_ingests_only_new_revenue_feed_files(store, delivered):
    run_night(
        store, delivered(revenue_feed=[feed_row(day=APRIL_6, revenue=5)]), as_of=MAY_4
    )
    april_files = data_files_for_month(store, "2026-04")

    run_night(store, delivered(revenue_feed=[feed_row(revenue=7)]), as_of=MAY_5)

    assert data_files_for_month(store, "2026-04") == april_files
    assert collect_rows(store.read(REVENUE_MART), "report_date", "revenue") == [
        (APRIL_6, 5),
        (MAY_4, 7),
    ]


@pytest.mark.parametrize("session", ["spark", "without_broadcasts"])
def test_refresh_spanning_many_days_aggregates_only_affected_cases(
    request, session, tmp_path, monkeypatch
):
    spark = request.getfixturevalue(session)
    store = Store(spark, str(tmp_path / "store"))
    source_dir = tmp_path / "sources"
    input_row_counts = []
    unaffected_rows = [
        shipment(case=f"K{number}", day=day)
        for number in range(10)
        for day in MANY_DAYS
    ]
    affected_rows = [
        shipment(on_time=False),
        shipment(case=None),
        shipment(l2="Model", account_id="A2"),
        shipment(l2="Samples", account_id="A2"),
        shipment(l2="Samples", case=None),
        shipment(l2="Alloy", case=None, account_id="A2"),
        shipment(l2="Hardware", l1=None, day=MARCH_2, account_id="A2"),
        shipment(l2="Hardware", l1=None, day=MARCH_2, case="C2", tat=None),
        shipment(l2="Shipping", day=MARCH_2, case=None),
    ]
    late_rows = [
        *affected_rows[:2],
        shipment(is_remake=True, fault="Lab"),
        *(shipment(day=day) for day in MANY_DAYS),
    ]
    excluded_account = account(account_number="A2", market_segment="University")
    refresh(
        store,
        Warehouse(
            spark, deliver(source_dir, shipments=unaffected_rows + affected_rows)
        ),
    )
    updated_tables = Warehouse(
        spark, deliver(source_dir, shipments=late_rows, accounts=[excluded_account])
    )
    monkeypatch.setattr(
        "labtally.jobs.refresh.daily_case_totals",
        lambda df: input_row_counts.append(df.count()) or daily_case_totals(df),
    )

    assert refresh(store, updated_tables) == [*MANY_DAYS, MAY_4]
    assert max(input_row_counts) <= len(affected_rows + late_rows)
    assert_equals_full_build(store, updated_tables)


def test_refresh_spanning_many_days_does_not_double_count_files_from_resumed_backfill(
    store, delivered
):
    backfill(
        store,
        delivered(shipments=[shipment(day=MARCH_2), shipment()]),
        stop_before=APRIL_6,
    )
    updated_tables = delivered(
        shipments=[shipment(case="C2", day=day) for day in MANY_DAYS]
    )
    backfill(store, updated_tables)

    assert refresh(store, updated_tables) == MANY_DAYS
    assert_equals_full_build(store, updated_tables)


@pytest.mark.parametrize("level_by", ["publish", "refresh"])
def test_merged_batch_is_not_double_counted_after_landing_in_source(
    spark, store, delivered, tmp_path, level_by
):
    publish_l2_marts(
        spark,
        delivered(bookings=[booking()], products=[product()]).data_dir,
        output=store.root,
    )
    batch_path = tmp_path / "batch.parquet"
    booking_rows = [booking(price_net=5, loaded_at=LATE_LOAD_TIME)] * 2
    write_rows(batch_path, BOOKING_LINES, booking_rows)
    merge_bookings(store, delivered(), batch=str(batch_path), batch_id="1")
    tables = delivered(bookings=booking_rows)
    if level_by == "publish":
        publish_l2_marts(spark, tables.data_dir, output=store.root)
    else:
        refresh_bookings(store, tables)

    merged_df = merge_bookings(store, tables, batch=str(batch_path), batch_id="1")

    assert collect_rows(merged_df, "bookings", "change_kind") == [(110, "kept")]


def test_merge_rejects_batch_that_may_duplicate_lines_of_changed_source(
    spark, store, warehouse
):
    publish_l2_marts(
        spark,
        warehouse(bookings=[booking()], products=[product()]).data_dir,
        output=store.root,
    )
    rewritten_tables = warehouse(bookings=[booking()] * 2, products=[product()])

    with pytest.raises(ValueError, match="may repeat lines"):
        merge_bookings(
            store,
            rewritten_tables,
            batch=f"{rewritten_tables.data_dir}/line_items.parquet",
            batch_id="1",
        )


@pytest.mark.parametrize(
    "crash",
    [
        lambda: crash_at(Store, "write_partitions"),
        lambda: crash_at(Store, "note"),
        lambda: crash_at(Manifest, "switch"),
        lambda: crash_after(Manifest, "switch"),
    ],
    ids=[
        "before writing",
        "before the receipt",
        "before publishing",
        "after publishing",
    ],
)
def test_batch_is_merged_exactly_once_regardless_of_failure_point(
    spark, warehouse, store, tmp_path, crash
):
    tables = warehouse(
        bookings=[booking(), booking(received=APRIL_6)], products=[product(l1=None)]
    )
    publish_l2_marts(spark, tables.data_dir, output=store.root)
    batch_path = tmp_path / "batch.parquet"
    write_rows(
        batch_path,
        BOOKING_LINES,
        [booking(price_net=5), booking(price_net=5), booking(received=MAY_5)],
    )
    with crash():
        merge_bookings(store, tables, batch=str(batch_path), batch_id="007")

    merged_df = merge_bookings(store, tables, batch=str(batch_path), batch_id="007")

    assert collect_rows(
        merged_df, "report_date", "bookings", "previous_bookings", "change_kind"
    ) == [
        (APRIL_6, 100, 100, "kept"),
        (MAY_4, 110, 100, "updated"),
        (MAY_5, 100, None, "inserted"),
    ]
    mtimes_before = data_file_mtimes(store.root)
    merge_bookings(store, tables, batch=str(batch_path), batch_id="007")
    assert data_file_mtimes(store.root) == mtimes_before


def test_merge_rejects_path_traversal_in_batch_id(warehouse, store):
    tables = warehouse()

    with pytest.raises(ValueError, match="batch id"):
        merge_bookings(
            store,
            tables,
            batch=f"{tables.data_dir}/line_items.parquet",
            batch_id="../elsewhere",
        )


def test_restate_updates_groups_and_clears_fully_excluded_days_and_months(
    store, warehouse
):
    shipments = [
        shipment(day=MARCH_2),
        shipment(day=MARCH_2, account_id="always excluded"),
        shipment(on_time=False),
        *(
            shipment(case="C2", day=day, account_id="newly excluded")
            for day in (APRIL_6, MAY_4, MAY_5)
        ),
    ]
    initial_accounts = [
        account(account_number="always excluded", market_segment="University")
    ]
    account_updates = [
        account(
            account_number=number, market_segment="university", loaded_at=LATE_LOAD_TIME
        )
        for number in ("always excluded", "newly excluded")
    ]
    initial_tables, updated_tables = (
        warehouse(shipments=shipments, accounts=accounts)
        for accounts in (initial_accounts, initial_accounts + account_updates)
    )
    refresh(store, initial_tables)
    assert collect_rows(restate(store, initial_tables)) == []
    march_files = data_files_for_month(store, "2026-03")
    with crash_at(
        Store, "write_partitions", lambda store, mart, *args: mart is TAT_MART
    ):
        restate(store, updated_tables)

    changes = collect_rows(
        restate(store, updated_tables).drop("business_unit_l1", "business_unit_l2")
    )

    assert changes == [
        (APRIL_6, 1, 1, None, None, "deleted"),
        (MAY_4, 2, 1, 1, 0, "updated"),
        (MAY_5, 1, 1, None, None, "deleted"),
    ]
    assert_equals_full_build(store, updated_tables)
    assert data_files_for_month(store, "2026-03") == march_files

    mtimes_before = data_file_mtimes(store.root)
    restate(store, updated_tables)
    assert data_file_mtimes(store.root) == mtimes_before


def test_restate_covers_all_accounts_when_mart_has_no_account_provenance(
    spark, store, warehouse
):
    store.write(
        OTD_MART, otd_daily_l2_ops(spark, warehouse(shipments=[shipment()]).data_dir)
    )

    changes_df = restate(
        store,
        warehouse(
            shipments=[shipment()], accounts=[account(market_segment="University")]
        ),
    )

    assert collect_rows(changes_df, "change_kind") == [("deleted",)]
    assert store.read(OTD_MART).isEmpty()


def test_backfill_increments_run_number_even_when_no_month_completes(store, warehouse):
    tables = warehouse(shipments=[shipment()])
    assert backfill(store, tables, stop_before=APRIL_6) == []

    backfill(store, tables)

    assert collect_rows(backfill_status(store), "finished_in_run") == [(2,)] * 3


def test_backfill_retries_partially_written_month_and_skips_completed_months(
    store, warehouse
):
    tables = warehouse(
        shipments=[shipment(day=day) for day in (MARCH_2, APRIL_6, MAY_4)]
    )
    with crash_at(
        Store,
        "write_partitions",
        lambda _, mart, df, months: mart is TAT_MART and months[0].month == 4,
    ):
        backfill(store, tables, months_per_step=1)
    march_files = data_files_for_month(store, "2026-03")
    assert (
        collect_rows(backfill_status(store), "month_start") == [(date(2026, 3, 1),)] * 3
    )

    assert backfill(Store(store.spark, store.root), tables) == [
        date(2026, 4, 1),
        date(2026, 5, 1),
    ]

    assert_equals_full_build(store, tables)
    assert data_files_for_month(store, "2026-03") == march_files
    assert collect_rows(
        backfill_status(store).filter("mart = 'tat'"), "finished_in_run"
    ) == [(1,), (2,), (2,)]
    assert backfill(store, tables) == []


def test_partial_backfill_serves_only_completed_date_ranges(store, warehouse):
    def get_otd_metric(end_date: date) -> tuple:
        return collect_by_key(
            serve_scorecard(store, tables, first=MARCH_2, last=end_date),
            "tab_key",
            "metric",
        )["all", "otd"][2:]

    tables = warehouse(
        shipments=[shipment(day=MARCH_2), shipment(day=APRIL_6, on_time=False)]
    )
    backfill(store, tables, stop_before=APRIL_6)

    assert get_otd_metric(date(2026, 3, 31)) == (1, True)
    assert get_otd_metric(MAY_4) == (None, False)
    board_df = board_from_marts(store, tables, as_of=date(2026, 4, 1)).filter(
        "tab_key = 'all' AND metric = 'otd'"
    )
    assert collect_rows(board_df.filter("NOT source_ok"), "range_name") == [
        ("day",),
        ("week",),
    ]
    with pytest.raises(NotPublished, match="2026-04-01"):
        store.read(OTD_MART)

    backfill(store, tables)
    assert get_otd_metric(MAY_4) == (0.5, True)
