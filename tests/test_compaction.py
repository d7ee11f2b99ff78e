"""Tests that compacting the fact table preserves its rows and the marts' source file provenance."""

from datetime import date

import pytest

from labtally.jobs.compact import compact_shipments
from labtally.jobs.load import ingest_shipments
from labtally.jobs.refresh import refresh
from labtally.plans.marts.operations import CASE_MARTS, OTD_MART
from labtally.sources.pointer import Manifest
from labtally.sources.provenance import diff_source_files
from labtally.sources.store import Store
from labtally.sources.warehouse import (
    LOADED_SHIPMENTS,
    QUARANTINED_SHIPMENTS,
    SHIPMENTS,
    Warehouse,
)
from tests.crashes import crash_at
from tests.results import collect_rows
from tests.tables import MAY_4, MAY_5, deliver, shipment

APRIL_6 = date(2026, 4, 6)


@pytest.fixture
def load(spark, store, tmp_path):
    """Return a function that writes one source shipment per given date and appends them to the fact table."""

    def write_and_ingest(*days: date | None) -> None:
        data_dir = deliver(
            tmp_path / "sources", shipments=[shipment(day=day) for day in days]
        )
        ingest_shipments(store, Warehouse(spark, data_dir))

    return write_and_ingest


def warehouse_from_store(store: Store) -> Warehouse:
    return Warehouse(store.spark, store.root)


def test_compacts_fragmented_partitions_and_keeps_marts_up_to_date(store, load):
    load(APRIL_6, MAY_4, None)
    load(MAY_4, MAY_5, None)
    refresh(store, warehouse_from_store(store))
    rows_before = collect_rows(warehouse_from_store(store).shipments)
    folders_before = store.folders(LOADED_SHIPMENTS)

    assert compact_shipments(store) == []
    with crash_at(Manifest, "switch"):
        compact_shipments(store, most_folders=1)
    assert store.folders(LOADED_SHIPMENTS) == folders_before
    compacted = compact_shipments(store, most_folders=1)

    assert len(compacted) == 2 and compacted[0] == "fact_case_shipped 2026-05-01"
    assert store.partitions(LOADED_SHIPMENTS) == ["2026-04-01", "2026-05-01"]
    assert (
        store.folders(LOADED_SHIPMENTS)[0] == folders_before[0]
        and len(store.folders(QUARANTINED_SHIPMENTS)) == 1
    )
    assert collect_rows(warehouse_from_store(store).shipments) == rows_before
    assert not diff_source_files(
        store, CASE_MARTS, warehouse_from_store(store), SHIPMENTS
    ).new_files
    load(APRIL_6)
    assert warehouse_from_store(store).shipments.count() == 7
    assert refresh(store, warehouse_from_store(store)) == [APRIL_6]


def test_stale_mart_picks_up_compacted_rows(store, load):
    load(MAY_4)
    refresh(store, warehouse_from_store(store))
    load(MAY_5)

    compact_shipments(store, most_folders=1)

    assert refresh(store, warehouse_from_store(store)) == [MAY_5]
    assert collect_rows(store.read(OTD_MART), "report_date") == [(MAY_4,), (MAY_5,)]
