"""Tests that CSV exports round-trip losslessly. The malformed files used here are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from labtally.jobs.ingest import CSV_EXPORTS, ingest
from labtally.sources.warehouse import Warehouse
from tests.messy import EDGE_CASE_TEXTS
from tests.results import data_file_mtimes, collect_by_key, collect_rows
from tests.tables import account, booking, master_case

BOOKING_LINES_EXPORT = CSV_EXPORTS[2]
TEXTS = [text for text in EDGE_CASE_TEXTS if text is not None]


def write_exports(
    export_dir: Path, lines: list[str], line_end: str = "\n", header: str | None = None
) -> str:
    """Write all CSV exports and return their directory. Only the booking lines export has data rows."""
    for export in CSV_EXPORTS:
        default_header = ",".join(export.header)
        rows = (
            [header or default_header, *lines]
            if export is BOOKING_LINES_EXPORT
            else [default_header]
        )
        (export_dir / export.source.name).mkdir(parents=True)
        (export_dir / export.source.name / "part.csv").write_bytes(
            "".join(row + line_end for row in rows).encode()
        )
    return str(export_dir)


def test_csv_round_trip_preserves_all_values(spark, sources, store, tmp_path):
    data_dir = sources(
        cases=[
            master_case(case=text, flag=text, instructions=text)
            for text in EDGE_CASE_TEXTS
        ],
        accounts=[
            account(account_number=None, market_segment=text)
            for text in EDGE_CASE_TEXTS
        ],
        bookings=[
            booking(product_number=text, price_net="-9999999999999999.99")
            for text in EDGE_CASE_TEXTS
        ]
        + [booking(received=None, product_number=None, price_net=None)],
    )
    warehouse = Warehouse(spark, data_dir)
    export_dir = str(tmp_path / "exports")
    for export in CSV_EXPORTS:
        export.write(warehouse.read(export.source), export_dir)

    profile = collect_by_key(ingest(store, exports=export_dir), "column_name")

    for export in CSV_EXPORTS:
        assert collect_rows(store.read(export.table)) == collect_rows(
            warehouse.read(export.source), *export.table.columns
        )
    assert profile["instructions"] == (
        "cases",
        "instructions",
        len(TEXTS) + 1,
        0,
        1,
        len(TEXTS),
        sum(map(len, TEXTS)),
    )


def test_crlf_line_endings_are_distinguished_from_embedded_newlines(store, tmp_path):
    lines = [',"{}",1'.format(text.replace('"', '""')) for text in TEXTS]

    ingest(
        store,
        exports=write_exports(tmp_path / "exports", lines, line_end="\r\n"),
        crlf=True,
    )

    assert collect_rows(store.read(BOOKING_LINES_EXPORT.table)) == [
        (None, text, 1) for text in sorted(TEXTS)
    ]


def test_malformed_rows_are_quarantined_with_raw_text(store, tmp_path):
    malformed_lines = [
        "2026-05-04,P1,bad",
        '2026-02-30,"P\n2",1.00',
        "2026-05-04,P3",
        "2026-05-04,P4,1.00,surplus",
        "2026-05-04,P5,1.005",
        '2026-05-04,P6,"1,50"',
        '"2026-05-04","P7","bad"',
        '"2026-05-04","say ""ah""",bad,',
        "2026-05-04,P8,bad,2026-05-04",
        "bad",
    ]

    profile_df = ingest(
        store,
        exports=write_exports(
            tmp_path / "exports", ["2026-05-04, P0 ,1.5", *malformed_lines]
        ),
    )

    assert collect_rows(store.read(BOOKING_LINES_EXPORT.table)) == [
        (date(2026, 5, 4), " P0 ", Decimal("1.50"))
    ]
    assert collect_rows(store.read(BOOKING_LINES_EXPORT.quarantine)) == sorted(
        zip(malformed_lines)
    )
    assert collect_by_key(profile_df, "column_name")["price_net"] == (
        "line_items",
        "price_net",
        1,
        len(malformed_lines),
        0,
        1,
        0,
    )


def test_header_mismatch_fails_and_leaves_existing_tables_unchanged(store, tmp_path):
    ingest(store, exports=write_exports(tmp_path / "sound", ["2026-05-04,P1,1.00"]))
    mtimes_before = data_file_mtimes(store.root)
    header = "Received Date,Price Net,Product Number"
    swapped_dir = write_exports(
        tmp_path / "swapped", ["2026-05-04,2.00,1"], header=header
    )

    with pytest.raises(Exception, match="CSV header does not conform"):
        ingest(store, exports=swapped_dir)
    assert data_file_mtimes(store.root) == mtimes_before and store.has(
        BOOKING_LINES_EXPORT.table
    )
