"""Tests for publishing, rolling back and serving the marts."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from labtally.jobs.load import load_shipped_fact
from labtally.jobs.publish import (
    FLAG_REPORT,
    RELEASES,
    l1_cards_from_marts,
    month_end_tables,
    publish_analog_digital_marts,
    publish_l1_marts,
    publish_l2_marts,
    publish_ops_marts,
    publish_snapshot_marts,
    published_folders,
    roll_back,
    superseded_folders,
)
from labtally.jobs.reconcile import reconciliation_run
from labtally.jobs.refresh import refresh
from labtally.jobs.serve import (
    board_from_marts,
    heat_map_from_marts,
    serve_daily_rows,
    serve_query,
    serve_scorecard,
)
from labtally.plans.marts.operations import (
    OTD_MART,
    REMAKE_MART,
    TAT_MART,
    otd_daily_l2_ops,
)
from labtally.plans.scorecard.cards import (
    build_board_cards,
    bu_scorecard,
    bu_scorecard_snapshot,
)
from labtally.plans.scorecard.status import heat_map
from labtally.plans.scorecard.trends import operations_panel
from labtally.plans.views import register_views
from labtally.rules import DEFAULT_AS_OF, STANDARD_RULES
from labtally.sources.pointer import ConcurrentModificationError
from labtally.sources.schema import SchemaMismatch, Table
from labtally.sources.store import NotPublished, Store
from labtally.sources.warehouse import (
    BOOKING_LINES,
    LOADED_SHIPMENTS,
    QUARANTINED_SHIPMENTS,
    REVENUE_FEED,
    SHIPMENTS,
    Warehouse,
)
from tests.results import data_file_mtimes, collect_by_key, collect_rows
from tests.tables import (
    MAY_4,
    MAY_5,
    TAB_UNITS,
    account,
    booking,
    deliver,
    feed_row,
    invoice,
    master_case,
    product,
    shipment,
    write_rows,
    write_tables,
)

PUBLISH_RANGE = {"first": date(2025, 4, 1), "last": date(2026, 5, 30)}


@pytest.fixture(scope="module")
def published(spark, messy_sources) -> Store:
    store = Store(spark)
    for publish_job in (
        publish_ops_marts,
        publish_snapshot_marts,
        publish_l1_marts,
        publish_analog_digital_marts,
    ):
        publish_job(spark, messy_sources, output=store.root)
    return store


def corrupt_partition(store: Store, table: Table, month: str, content: bytes) -> None:
    """Overwrite a month partition's Parquet file with `content`, or delete the file if `content` is empty."""
    (file,) = (
        file
        for folder in store.folders(table)
        if month in folder
        for file in Path(folder).glob("*.parquet")
    )
    file.unlink()
    if content:
        file.write_bytes(content)


def count_rows_with_pyarrow(root: str, table: Table) -> int:
    pointer = json.loads(max(Path(root, "published").glob("*.json")).read_text())
    return sum(
        pq.read_table(Path(root, folder)).num_rows
        for folder in pointer[table.name].get("folders", [])
    )


@pytest.fixture(scope="module")
def tabs_and_targets(spark, messy_sources, tmp_path_factory) -> Warehouse:
    """Return a warehouse with only the tab and target tables, so reading any fact or feed fails."""
    settings_dir = tmp_path_factory.mktemp("settings")
    for name in ("bu_tabs.parquet", "bu_targets.parquet"):
        (settings_dir / name).write_bytes(Path(messy_sources, name).read_bytes())
    return Warehouse(spark, str(settings_dir))


def test_published_marts_match_live_views(spark, messy_sources, published):
    register_views(spark, messy_sources)

    for table in (
        table
        for tables in RELEASES.values()
        for table in tables
        if table is not FLAG_REPORT
    ):
        assert collect_rows(published.read(table)) == collect_rows(
            spark.table(table.name)
        ), table.name


def test_all_tab_equals_union_of_individual_tabs(spark, messy_sources, published):
    warehouse = Warehouse(spark, messy_sources)

    all_rows, *rows_per_tab = (
        collect_rows(
            serve_daily_rows(published, warehouse, tab_key=tab, **PUBLISH_RANGE)
        )
        for tab in TAB_UNITS
    )

    assert all_rows
    assert sorted(all_rows, key=str) == sorted(
        (row for tab_rows in rows_per_tab for row in tab_rows), key=str
    )
    with pytest.raises(ValueError, match="unknown tab 'ortho'"):
        serve_daily_rows(published, warehouse, tab_key="ortho", **PUBLISH_RANGE)


@pytest.mark.parametrize("as_of", [DEFAULT_AS_OF, date(2026, 1, 2)])
def test_board_from_marts_matches_board_from_facts(
    spark, messy_sources, published, tabs_and_targets, as_of
):
    board_df = board_from_marts(published, tabs_and_targets, as_of=as_of)

    displayed_df = board_df.filter(
        "source_ok AND metric NOT IN ('bookings', 'remake')"
    ).drop("source_ok")
    assert collect_rows(displayed_df) == collect_rows(
        build_board_cards(Warehouse(spark, messy_sources), as_of, STANDARD_RULES)
    )


def test_heat_map_from_marts_adds_only_empty_cells(
    spark, messy_sources, published, tabs_and_targets
):
    options = {"active_range": "week", **PUBLISH_RANGE}

    cells_df = heat_map_from_marts(published, tabs_and_targets, **options)

    assert collect_rows(cells_df.filter("case_count > 0")) == collect_rows(
        heat_map(spark, messy_sources, **options)
    )
    assert cells_df.filter("cut_point IS NOT NULL").count() == 10 * 425 * 4


def test_month_end_table_from_marts_matches_live_scorecard(
    spark, messy_sources, published, tabs_and_targets
):
    may_df = (
        month_end_tables(published, tabs_and_targets)
        .filter("month_start = '2026-05-01'")
        .drop("month_start")
    )

    assert collect_rows(may_df) == collect_rows(
        bu_scorecard_snapshot(spark, messy_sources)
    )


def test_l1_quality_aggregates_l2_units_over_requested_range(spark, sources, store):
    shipments = [
        shipment(is_remake=True, fault="Lab Fault"),
        *(shipment(case=case, l2="Crown & Bridge") for case in ("C1", "C2", "C3")),
        shipment(case="C4", account_id="U1", on_time=False, tat=8),
        shipment(day=MAY_5),
    ]
    accounts = [account(account_number="U1", market_segment="University")]
    publish_l1_marts(
        spark,
        sources(shipments=shipments, invoices=[invoice()], accounts=accounts),
        output=store.root,
    )

    cards_df = l1_cards_from_marts(store, first=MAY_4, last=MAY_4)

    assert collect_rows(cards_df) == [
        (date(2026, 5, 1), "Restorative", None, 100, 4, 0.75, 4, 4, 1, 0.75)
    ]


@pytest.mark.parametrize("release", RELEASES)
def test_rollback_preserves_other_releases(published, release):
    snapshot = published.snapshot()

    roll_back(snapshot, release=release)

    assert {
        name for name, tables in RELEASES.items() if not all(map(snapshot.has, tables))
    } == {release}
    assert not any(map(snapshot.has, RELEASES[release]))


def test_rerun_rereads_sources_and_replaces_previous_output(spark, sources, store):
    source_dir = sources(
        bookings=[booking(), booking(received=date(2025, 1, 6))], products=[product()]
    )
    publish_l2_marts(spark, source_dir, output=store.root)
    write_tables(source_dir, bookings=[booking(price_net=7)], products=[product()])

    summary_df = publish_l2_marts(spark, source_dir, output=store.root)

    assert collect_rows(summary_df, "month_start", "bookings") == [
        (date(2026, 5, 1), 7)
    ]


def test_rollback_withdraws_release_until_republished(spark, sources, store):
    source_dir = sources(shipments=[shipment()], otd_feed=[feed_row()])
    publish_l2_marts(spark, source_dir, output=store.root)
    l2_mtimes = data_file_mtimes(store.root)
    source_mtimes = data_file_mtimes(source_dir)
    publish_ops_marts(spark, source_dir, output=store.root)
    query = "SELECT shipped_case_count FROM otd_daily_l2_ops"
    assert collect_rows(serve_query(store, sql=query)) == [(1,)]
    assert count_rows_with_pyarrow(store.root, OTD_MART) == 1

    roll_back(store, release="ops")

    assert count_rows_with_pyarrow(store.root, OTD_MART) == 0
    assert not any(map(store.has, RELEASES["ops"])) and all(
        map(store.has, RELEASES["l2"])
    )
    assert (
        l2_mtimes.items() <= data_file_mtimes(store.root).items()
        and data_file_mtimes(source_dir) == source_mtimes
    )
    with pytest.raises(NotPublished):
        store.read(OTD_MART)
    with pytest.raises(PySparkException, match="TABLE_OR_VIEW_NOT_FOUND"):
        serve_query(store, sql=query)
    with pytest.raises(NotPublished, match="withdrawn"):
        store.write_partitions(OTD_MART, OTD_MART.empty(spark))
    with pytest.raises(NotPublished, match="withdrawn"):
        refresh(store, Warehouse(spark, source_dir))
    assert collect_rows(
        publish_ops_marts(spark, source_dir, output=store.root), "shipped"
    ) == [(1,)]


@pytest.mark.parametrize(
    "job, source",
    [
        (publish_ops_marts, SHIPMENTS),
        (publish_ops_marts, REVENUE_FEED),
        (publish_l2_marts, BOOKING_LINES),
        (publish_analog_digital_marts, SHIPMENTS),
        (publish_snapshot_marts, BOOKING_LINES),
        (publish_l1_marts, SHIPMENTS),
        (load_shipped_fact, SHIPMENTS),
    ],
)
def test_schema_mismatch_in_one_file_fails_release_before_writing(
    spark, tmp_path, store, job, source
):
    source_dir = deliver(tmp_path / "sources", shipments=[shipment()])
    write_rows(
        Path(source_dir, f"{source.name}.parquet", "z.parquet"),
        Table("reshaped", {"revenue": "string"}),
        [],
    )

    with pytest.raises(SchemaMismatch, match="z.parquet"):
        job(spark, source_dir, output=store.root)
    assert not Path(store.root).exists()


def test_failed_table_write_leaves_previous_release_intact(spark, store):
    valid_table = Table("sound", {"id": "bigint"})
    failing_table = Table("failing", {"id": "bigint"})
    store.write_all({valid_table: spark.range(1), failing_table: spark.range(1)})
    published_mtimes = data_file_mtimes(store.root)

    with pytest.raises(PySparkException, match="disk full"):
        store.write_all(
            {
                valid_table: spark.range(5),
                failing_table: spark.range(1).filter(
                    F.raise_error("disk full").isNull()
                ),
            }
        )

    reader = Store(spark, store.root)
    assert (
        collect_rows(reader.read(valid_table))
        == collect_rows(reader.read(failing_table))
        == [(0,)]
    )
    assert published_mtimes.items() <= data_file_mtimes(store.root).items()
    assert len(superseded_folders(store)) == 2 and not set(
        superseded_folders(store)
    ) & set(store.folders(valid_table))


def test_concurrent_changes_to_same_table_reject_later_commit(spark, store):
    shared_table = Table("shared", {"id": "bigint"})
    uncontended_table = Table("own", {"id": "bigint"})
    concurrent_store = Store(spark, store.root)
    with store.change() as txn:
        txn.note(uncontended_table, by="first")
        concurrent_store.note(shared_table, by="second")

    with pytest.raises(
        ConcurrentModificationError, match="shared"
    ), store.change() as txn:
        txn.note(shared_table, by="first")
        concurrent_store.note(shared_table, by="second again")

    assert (concurrent_store.notes(uncontended_table), store.notes(shared_table)) == (
        {"by": "first"},
        {"by": "second again"},
    )


def test_write_and_rollback_preserve_unmanaged_directory(spark, store):
    unmanaged_file = Path(store.root, OTD_MART.name, "theirs.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.touch()

    store.write_all({OTD_MART: OTD_MART.empty(spark)})
    roll_back(store, release="ops")

    assert list(unmanaged_file.parent.iterdir()) == [unmanaged_file]


def test_cases_with_multiple_flags_are_reported(spark, sources, store, caplog):
    source_dir = sources(
        cases=[
            master_case(),
            master_case(flag=None),
            master_case(case="C2"),
            master_case(case="C2"),
        ]
    )

    publish_analog_digital_marts(spark, source_dir, output=store.root)

    assert collect_rows(store.read(FLAG_REPORT)) == [(1,)]
    assert "cases with more than one flag: 1" in caplog.text


@pytest.mark.parametrize(
    "content", [b"not Parquet any more", b""], ids=["corrupt", "lost"]
)
def test_unreadable_partition_nulls_only_affected_card_and_months(
    spark, sources, store, caplog, content
):
    source_dir = sources(shipments=[shipment(), shipment(day=date(2025, 1, 6))])
    warehouse = Warehouse(spark, source_dir)
    publish_ops_marts(spark, source_dir, output=store.root)
    corrupt_partition(store, TAT_MART, "2026-05-01", content)
    corrupt_partition(store, OTD_MART, "2025-01-01", content)

    cards_df = serve_scorecard(store, warehouse).filter("tab_key = 'implant'")

    assert collect_rows(cards_df, "metric", "metric_value", "source_ok") == [
        ("otd", 1, True),
        ("quality", 1, True),
        ("revenue", None, True),
        ("tat", None, False),
    ]
    assert "tat_daily_l2_ops can't be read" in caplog.text
    assert (
        len(
            collect_rows(
                serve_daily_rows(
                    store, warehouse, tab_key="all", first=MAY_4, last=MAY_4
                )
            )
        )
        == 1
    )


def test_missing_mart_nulls_only_its_heat_map_cells(
    published, tabs_and_targets, caplog
):
    snapshot = published.snapshot()
    date_range = {"first": date(2026, 5, 1), "last": date(2026, 5, 1)}
    snapshot.withdraw(REMAKE_MART)

    cells = collect_by_key(
        heat_map_from_marts(snapshot, tabs_and_targets, **date_range).filter(
            "tab_key = 'all'"
        ),
        "metric",
    )

    assert {metric for metric, cell in cells.items() if cell.status} == {"otd", "tat"}
    assert (
        cells["quality"].case_count is None and cells["quality"].cut_point is not None
    )
    assert "remake_daily_l2_ops can't be read" in caplog.text


def test_shipment_load_is_lossless_and_idempotent(spark, messy_sources, store):
    load_shipped_fact(spark, messy_sources, output=store.root)
    load_shipped_fact(spark, messy_sources, output=store.root)

    stored_df = store.read(LOADED_SHIPMENTS).union(
        store.read(QUARANTINED_SHIPMENTS).drop("outcome")
    )

    assert collect_rows(stored_df) == collect_rows(
        Warehouse(spark, messy_sources).shipments
    )
    for report in (otd_daily_l2_ops, bu_scorecard, operations_panel):
        assert collect_rows(report(spark, store.root)) == collect_rows(
            report(spark, messy_sources)
        )


def test_reconciliation_findings_persist_until_next_run(spark, sources, store):
    def read_findings() -> list[tuple]:
        folders = published_folders(store, table="recon_tat_unique_findings")
        return collect_rows(spark.read.parquet(*folders), "case_number", "row_count")

    def run_and_get_failed_checks(shipments: list[dict]) -> set[str]:
        results = collect_by_key(
            reconciliation_run(spark, sources(shipments=shipments), output=store.root),
            "check_name",
        )
        assert len(results) == 7
        return {name for name, result in results.items() if not result.passed}

    assert run_and_get_failed_checks([shipment(), shipment()]) == {"recon_tat_unique"}
    assert read_findings() == [("C1", 2)]
    assert run_and_get_failed_checks([shipment()]) == set()
    assert read_findings() == []
