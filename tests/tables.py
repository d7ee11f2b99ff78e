"""Factories for synthetic source rows, with defaults so that tests specify only the relevant fields."""

from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from labtally.sources import warehouse
from labtally.sources.schema import Table

BEFORE_FLOOR = date(2024, 3, 31)
MAY = date(2026, 5, 1)
MAY_4 = date(2026, 5, 4)
MAY_5 = date(2026, 5, 5)
JUNE = date(2026, 6, 1)
EARLY_LOAD_TIME = datetime(2026, 5, 4, 12, tzinfo=UTC)
LATE_LOAD_TIME = datetime(2026, 6, 5, 12, tzinfo=UTC)

_COLUMN_ALIASES = {
    "day": "report_date",
    "received": "received_date",
    "case": "case_number",
    "l1": "business_unit_l1",
    "l2": "business_unit_l2",
    "on_time": "is_on_time_delivery",
    "fault": "remake_fault",
    "tat": "tat_business_days",
    "flag": "analog_digital",
}
_TABLES = {
    "shipments": warehouse.SHIPMENTS,
    "invoices": warehouse.INVOICE_LINES,
    "bookings": warehouse.BOOKING_LINES,
    "cases": warehouse.CASES,
    "flag_changes": warehouse.FLAG_CHANGES,
    "accounts": warehouse.ACCOUNTS,
    "products": warehouse.PRODUCTS,
    "tabs": warehouse.TABS,
    "targets": warehouse.TARGETS,
    "holidays": warehouse.HOLIDAYS,
    "revenue_feed": warehouse.REVENUE_FEED,
    "snapshot_revenue_feed": warehouse.SNAPSHOT_REVENUE_FEED,
    "otd_feed": warehouse.OTD_FEED,
    "tat_feed": warehouse.TAT_FEED,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    **{f"decimal(18,{scale})": pa.decimal128(18, scale) for scale in (0, 2, 4)},
}

TAB_UNITS = {
    "all": None,
    "crown-bridge": "Crown & Bridge",
    "implant": "Implant",
    "full-arch": "Full Arch",
    "high-esthetics": "High Esthetics",
    "digital-product": "Printed Product",
    "analog-dentures": "Analog Denture",
    "hardware": "Hardware",
    "samples": "Samples",
    "other": None,
}
_TABS = [
    {"tab_key": key, "tab_pos": position, "tab_label": unit or key.title(), "l2": unit}
    for position, (key, unit) in enumerate(TAB_UNITS.items(), start=1)
]
_IMPLANT = {"l1": "Restorative", "l2": "Implant"}

shipment = partial(
    dict,
    case="C1",
    day=MAY_4,
    account_id="A1",
    **_IMPLANT,
    is_shipped_case=True,
    on_time=True,
    is_remake=False,
    tat=3,
    loaded_at=EARLY_LOAD_TIME,
)
lab_remake = partial(shipment, is_remake=True, fault="Lab Fault")
invoice = partial(
    dict,
    invoice_line_id=1,
    day=MAY_5,
    received=MAY_4,
    case="C1",
    **_IMPLANT,
    line_revenue=100,
    loaded_at=EARLY_LOAD_TIME,
)
booking = partial(
    dict,
    line_id=1,
    case="C1",
    received=MAY_4,
    product_number="P1",
    price_net=100,
    loaded_at=EARLY_LOAD_TIME,
)
master_case = partial(dict, case="C1", flag="Digital", received=MAY_4)
flag_change = partial(
    dict, change_id=1, case="C1", flag="Analog", loaded_at=LATE_LOAD_TIME
)
account = partial(
    dict,
    account_number="A1",
    market_segment="Private Practice",
    loaded_at=EARLY_LOAD_TIME,
)
university = partial(account, account_number="U1", market_segment="University")
product = partial(dict, product_id="P1", **_IMPLANT)
target = partial(dict, tab_key="implant", range_name="month")
feed_row = partial(dict, day=MAY_4, **_IMPLANT, location_id=1)


def write_rows(path: Path, table: Table, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the table's schema."""
    rows = [
        {_COLUMN_ALIASES.get(name, name): value for name, value in row.items()}
        for row in rows
    ]
    assert all(row.keys() <= table.columns.keys() for row in rows)

    def build_column(name: str, dtype: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if dtype.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[dtype])

    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(
            {name: build_column(name, dtype) for name, dtype in table.columns.items()}
        ),
        path,
    )


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write every source table to ``data_dir``. Unspecified tables are empty, except ``tabs``, which has defaults."""
    assert rows.keys() <= _TABLES.keys()
    for short_name, table in _TABLES.items():
        write_rows(
            Path(data_dir) / f"{table.name}.parquet",
            table,
            {"tabs": _TABS, **rows}.get(short_name, []),
        )
    return str(data_dir)


def deliver(data_dir: Path, **rows: list[dict]) -> str:
    """Append a Parquet file to each named table's directory under ``data_dir``, creating any missing tables."""
    assert rows.keys() <= _TABLES.keys()
    for short_name, table in _TABLES.items():
        table_dir = Path(data_dir) / f"{table.name}.parquet"
        if short_name in rows or not table_dir.exists():
            write_rows(
                table_dir / f"{uuid4().hex}.parquet",
                table,
                {"tabs": _TABS, **rows}.get(short_name, []),
            )
    return str(data_dir)
