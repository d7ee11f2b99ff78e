"""Tests for the command-line interface."""

import pytest

from labtally.cli import discover_commands, main
from tests.results import collect_rows
from tests.tables import LATE_LOAD_TIME, MAY_5, account, shipment


def test_every_command_prints_help(capsys):
    for name in discover_commands():
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert f"usage: labtally {name}" in capsys.readouterr().out


def test_options_are_passed_to_report_and_rules(spark, sources, tmp_path):
    data_dir = sources(
        shipments=[shipment(), shipment(day=MAY_5)],
        accounts=[account(market_segment="University")],
    )
    output_path = str(tmp_path / "saved")
    period_args = ["--first", "2026-05-01", "--last", "2026-05-04"]

    main(
        [
            "unit_scorecard",
            "--data",
            data_dir,
            "--units",
            "Implant",
            *period_args,
            "--excluded-segment",
            "",
            "--save",
            output_path,
        ]
    )

    assert collect_rows(
        spark.read.parquet(output_path), "business_unit_l2", "shipped"
    ) == [("Implant", 1)]


def test_serve_reads_marts_published_by_refresh(spark, sources, store, capsys):
    path_args = ["--data", sources(shipments=[shipment()]), "--output", store.root]

    main(["refresh", *path_args])
    assert capsys.readouterr().out == "2026-05-04\n"

    main(
        [
            "serve_daily_rows",
            *path_args,
            "--tab-key",
            "implant",
            "--first",
            "2026-05-01",
            "--last",
            "2026-05-31",
        ]
    )
    assert "|2026-05-04 |Restorative" in capsys.readouterr().out


def test_cutoff_is_parsed_as_utc(spark, sources, tmp_path):
    data_dir = sources(
        shipments=[shipment(), shipment(day=MAY_5, loaded_at=LATE_LOAD_TIME)]
    )
    output_path = str(tmp_path / "saved")

    main(
        [
            "refresh_case_marts",
            "--data",
            data_dir,
            "--cutoff",
            "2026-06-05T12:00",
            "--save",
            output_path,
        ]
    )

    assert collect_rows(
        spark.read.parquet(output_path).filter("refreshed"), "report_date"
    ) == [(MAY_5,)]


def test_job_that_modifies_store_requires_output_option(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["roll_back", "--release", "ops"])
    assert "--output" in capsys.readouterr().err
