"""Tests for source schema validation and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from labtally.sources import footers
from labtally.sources.schema import SchemaMismatch, Table
from labtally.sources.scratch import ScratchDir, new_scratch_path
from labtally.sources.warehouse import SHIPMENTS, Warehouse
from tests.results import collect_rows
from tests.tables import deliver, shipment, write_rows


@pytest.mark.parametrize(
    "columns, complaint",
    [
        (
            {**SHIPMENTS.columns, "is_remake": "string"},
            "is_remake should be boolean but is string",
        ),
        ({"case_number": "string"}, "report_date should be date but is missing"),
    ],
)
def test_source_with_schema_drift_is_rejected(spark, sources, columns, complaint):
    source_dir = sources()
    Warehouse(spark, source_dir).read(SHIPMENTS)
    write_rows(
        Path(source_dir) / "fact_case_shipped.parquet", Table("reshaped", columns), []
    )

    with pytest.raises(SchemaMismatch, match=complaint):
        Warehouse(spark, source_dir).read(SHIPMENTS)


@pytest.mark.parametrize("name", ["0 first [1]", "z last"])
@pytest.mark.parametrize(
    "files_without_a_job", [0, 32], ids=["on the executors", "directly"]
)
def test_schema_mismatch_error_identifies_drifted_file(
    spark, tmp_path, monkeypatch, name, files_without_a_job
):
    monkeypatch.setattr(footers, "FILES_WITHOUT_A_JOB", files_without_a_job)
    for _ in range(3):
        source_dir = deliver(tmp_path, shipments=[shipment()])
    assert Warehouse(spark, source_dir).shipments.count() == 3
    drifted_table = Table(
        "drifted",
        {
            column: dtype
            for column, dtype in SHIPMENTS.columns.items()
            if column != "is_remake"
        },
    )
    write_rows(
        tmp_path / "fact_case_shipped.parquet" / f"{name}.parquet", drifted_table, []
    )

    with pytest.raises(SchemaMismatch) as exc_info:
        Warehouse(spark, source_dir).read(SHIPMENTS)
    assert str(exc_info.value).endswith(
        f"{name}.parquet: is_remake should be boolean but is missing"
    )


def test_schema_validation_falls_back_to_spark_when_arrow_cannot_open_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(footers, "_footer_test", lambda table: lambda uri: False)

    assert (
        Warehouse(
            spark, deliver(tmp_path / "a b%20", shipments=[shipment()])
        ).shipments.count()
        == 1
    )


def test_reads_source_partitioned_by_date(spark, sources, tmp_path):
    shipments_df = Warehouse(
        spark, sources(shipments=[shipment(), shipment(day=None)])
    ).shipments
    shipments_df.write.partitionBy("report_date").parquet(
        str(tmp_path / "fact_case_shipped.parquet")
    )

    warehouse = Warehouse(spark, str(tmp_path))

    assert collect_rows(warehouse.shipments) == collect_rows(shipments_df)
    assert collect_rows(
        warehouse.read_files(SHIPMENTS, warehouse.files(SHIPMENTS))
    ) == collect_rows(shipments_df)


def test_driver_and_distributed_listings_return_same_file_metadata(
    spark, tmp_path, monkeypatch
):
    for _ in range(2):
        source_dir = deliver(tmp_path / "a b%20", shipments=[shipment()])
    write_rows(
        Path(source_dir) / "fact_case_shipped.parquet" / "late [1].parquet",
        SHIPMENTS,
        [shipment()],
    )
    driver_listing = Warehouse(spark, source_dir).files(SHIPMENTS)

    monkeypatch.setattr("labtally.sources.warehouse.FILES_WITHOUT_A_JOB", 0)

    assert Warehouse(spark, source_dir).files(SHIPMENTS) == driver_listing
    assert (
        Warehouse(spark, source_dir).read_files(SHIPMENTS, driver_listing).count() == 3
    )


def test_scratch_dir_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    other_scratch_df = ScratchDir(spark, "neighbour").hold(spark.range(2))

    with ScratchDir(spark, "own") as scratch:
        assert scratch.hold(spark.range(3)).count() == 3
        assert list(checkpoint_dir.glob("labtally-own-*"))

    assert not list(checkpoint_dir.glob("labtally-own-*"))
    assert other_scratch_df.count() == 2


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "anything")
