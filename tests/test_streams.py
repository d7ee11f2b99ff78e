"""Streaming marts are up to date after each micro-batch, regardless of arrival order or failure point."""

from datetime import UTC, date, datetime
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from labtally.rules import Rules
from labtally.sources.provenance import RulesMismatch
from labtally.sources.schema import SchemaMismatch
from labtally.sources.store import Store
from labtally.sources.warehouse import (
    BOOKING_LINES,
    INVOICE_LINES,
    SHIPMENTS,
    Warehouse,
)
from labtally.streaming import intraday
from labtally.streaming.case_counts import (
    LIVE_CARDS,
    LIVE_OTD,
    follow_cards,
    follow_otd,
)
from labtally.streaming.intraday import FIRST_LOADS, OTD_TRACE, follow_intraday_otd
from labtally.streaming.money import (
    LIVE_BOOKINGS,
    LIVE_REVENUE,
    follow_bookings,
    follow_revenue,
)
from labtally.streaming.runner import StreamSink
from tests.crashes import crash_after, crash_at
from tests.results import plans_written, collect_rows, find_scan_nodes
from tests.tables import (
    MAY_4,
    MAY_5,
    booking,
    invoice,
    master_case,
    product,
    shipment,
    write_rows,
)

HISTORICAL_DATE = date(2024, 4, 2)


@pytest.fixture
def stream(spark, sources, store, tmp_path):
    """Return a factory that sets up a stream's static tables and returns helpers to land a file and start the query."""

    def make_stream(stream_fn, source, **static_tables):
        landing_dir = tmp_path / "landing"
        file_ids = count()

        def land_file(*rows: dict) -> None:
            write_rows(tmp_path / "incoming.parquet", source, list(rows))
            landing_dir.mkdir(exist_ok=True)
            (tmp_path / "incoming.parquet").rename(
                landing_dir / f"{next(file_ids)}.parquet"
            )

        return land_file, partial(
            stream_fn,
            store,
            Warehouse(spark, sources(**static_tables)),
            landing=str(landing_dir),
        )

    return make_stream


def crash_before_checkpoint_commit():
    """Simulate a crash between the mart write and the checkpoint commit, so the batch is replayed on restart."""
    return crash_after(StreamSink, "_store_batch")


def test_running_stream_deduplicates_cases_and_updates_on_time_count(stream, store):
    land_file, start_stream = stream(follow_otd, SHIPMENTS)
    columns = ("report_date", "shipped_case_count", "on_time_case_count")
    land_file(shipment(l1=None, on_time=False), shipment(day=MAY_5))
    query = start_stream(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_rows(store.read(LIVE_OTD), *columns) == [
            (MAY_4, 1, 0),
            (MAY_5, 1, 1),
        ]

        land_file(shipment(l1=None), shipment(day=HISTORICAL_DATE))
        query.processAllAvailable()
        assert collect_rows(store.read(LIVE_OTD), *columns) == [
            (HISTORICAL_DATE, 1, 1),
            (MAY_4, 1, 1),
            (MAY_5, 1, 1),
        ]
    finally:
        query.stop()


def test_stream_fails_to_start_on_schema_mismatch(stream):
    land_file, start_stream = stream(follow_otd, BOOKING_LINES)
    land_file(booking())

    with pytest.raises(SchemaMismatch, match="report_date"):
        start_stream()


def test_running_stream_fails_on_schema_drift_and_resumes_after_file_is_fixed(
    stream, store, tmp_path
):
    land_file, start_stream = stream(follow_otd, SHIPMENTS)
    land_file(shipment())
    query = start_stream(every="100 milliseconds")
    query.processAllAvailable()
    write_rows(tmp_path / "drifted.parquet", BOOKING_LINES, [booking()])
    drifted_path = (tmp_path / "drifted.parquet").rename(
        tmp_path / "landing" / "drifted.parquet"
    )

    with pytest.raises(
        StreamingQueryException, match="drifted.parquet: report_date should be date"
    ):
        query.awaitTermination(120)
    assert collect_rows(store.read(LIVE_OTD), "shipped_case_count") == [(1,)]

    write_rows(drifted_path, SHIPMENTS, [shipment(case="C2")])
    start_stream().awaitTermination()
    assert collect_rows(store.read(LIVE_OTD), "shipped_case_count") == [(2,)]
    with pytest.raises(RulesMismatch):
        start_stream(rules=Rules(excluded_segment=None))


@pytest.mark.parametrize(
    "follow, source, row, mart",
    [
        (follow_otd, SHIPMENTS, shipment, LIVE_OTD),
        (follow_intraday_otd, SHIPMENTS, shipment, OTD_TRACE),
        (follow_revenue, INVOICE_LINES, invoice, LIVE_REVENUE),
    ],
    ids=["daily", "intraday", "revenue"],
)
def test_batch_scans_only_affected_month_partitions_and_skips_case_master(
    stream, follow, source, row, mart
):
    land_file, start_stream = stream(follow, source, cases=[master_case()])
    land_file(row(), row(day=HISTORICAL_DATE))
    query = start_stream(every="100 milliseconds")
    try:
        query.processAllAvailable()
        with plans_written() as plans:
            land_file(row(case="C2"))
            query.processAllAvailable()
    finally:
        query.stop()

    plan = "\n\n".join(plans)
    assert find_scan_nodes(plan, mart.name) and not find_scan_nodes(plan, "cases")
    assert all(
        "report_month=2026-05-01]" in scan
        for scan in find_scan_nodes(plan, mart.name)
        + find_scan_nodes(plan, FIRST_LOADS.name)
    )
    assert ("Bucketed: true" in plan) == (follow is follow_revenue)


def test_live_cards_update_status_as_cases_ship(stream, store):
    land_file, start_stream = stream(follow_cards, SHIPMENTS)

    def ingest_and_collect_turnaround(*shipments: dict) -> list[tuple]:
        land_file(*shipments)
        start_stream(as_of=MAY_5).awaitTermination()
        cards_df = store.read(LIVE_CARDS).filter("tab_key = 'all' AND metric = 'tat'")
        return collect_rows(cards_df, "range_name", "metric_value", "status")

    assert ingest_and_collect_turnaround(shipment(tat=3)) == [
        ("day", None, None),
        ("week", 3, "good"),
    ]
    assert ingest_and_collect_turnaround(
        shipment(tat=3), shipment(day=MAY_5, tat=5)
    ) == [("day", 5, "good"), ("week", 5.5, "bad")]


@pytest.mark.parametrize(
    "follow, source, line, mart, amount",
    [
        (follow_bookings, BOOKING_LINES, booking(), LIVE_BOOKINGS, "bookings"),
        (follow_revenue, INVOICE_LINES, invoice(), LIVE_REVENUE, "revenue"),
    ],
    ids=["bookings", "revenue"],
)
def test_duplicate_lines_are_counted_but_batch_replay_is_idempotent(
    stream, store, follow, source, line, mart, amount
):
    land_file, start_stream = stream(
        follow, source, products=[product()], cases=[master_case()]
    )
    land_file(line, line)
    with crash_before_checkpoint_commit():
        start_stream().awaitTermination()
    assert collect_rows(store.read(mart), amount) == [(200,)]

    land_file(line)
    start_stream().awaitTermination()

    assert collect_rows(store.read(mart), amount) == [(300,)]


def test_late_arriving_load_moves_case_to_earlier_trace_hour(
    stream, store, monkeypatch
):
    def make_timestamp(hour: int) -> datetime:
        return datetime(2026, 5, 4, hour, 30, tzinfo=UTC)

    def collect_trace() -> list[tuple]:
        rows = collect_rows(
            store.read(OTD_TRACE), "load_hour", "shipped_so_far", "on_time_so_far"
        )
        return [
            (load_hour.hour, shipped, on_time) for load_hour, shipped, on_time in rows
        ]

    monkeypatch.setattr(intraday, "APPENDS_PER_FOLD", 2)
    land_file, start_stream = stream(follow_intraday_otd, SHIPMENTS)
    land_file(
        shipment(loaded_at=make_timestamp(15)),
        shipment(case="C2", on_time=False, loaded_at=make_timestamp(12)),
    )
    with crash_at(Store, "append"):
        start_stream().awaitTermination()
    start_stream().awaitTermination()
    assert collect_trace() == [(12, 1, 0), (15, 2, 1)]

    land_file(
        shipment(on_time=False, loaded_at=make_timestamp(9)),
        shipment(loaded_at=make_timestamp(18)),
    )
    with crash_before_checkpoint_commit():
        start_stream().awaitTermination()
    start_stream().awaitTermination()
    assert collect_trace() == [(9, 1, 0), (12, 2, 0), (15, 2, 1), (18, 2, 1)]

    land_file(
        shipment(loaded_at=make_timestamp(10)),
        shipment(case="C2", on_time=False, loaded_at=make_timestamp(18)),
    )
    start_stream().awaitTermination()
    assert sorted(collect_trace()) == [
        (9, 1, 0),
        (10, 1, 1),
        (12, 2, 1),
        (15, 2, 1),
        (18, 2, 1),
    ]
    assert collect_rows(store.read(FIRST_LOADS), "case_number") == [("C1",), ("C2",)]
