"""Source table schemas and readers. No key constraints are enforced, so nulls and duplicate rows are possible."""

import copy
from collections.abc import Collection, Mapping
from datetime import date
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import (
    CASE,
    DAY,
    FLAG,
    L1,
    L2,
    LOCATION,
    PARTITION,
    RECEIVED_DATE,
    TAB,
)
from labtally.functions.calendar import (
    WorkCalendar,
    in_dates,
    in_date_range,
    get_month_starts,
)
from labtally.rules import FLOOR_RULES
from labtally.sources.files import is_directory, literal, get_file_fingerprint
from labtally.sources.footers import FILES_WITHOUT_A_JOB, validate_file_schemas
from labtally.sources.schema import Fact, Table
from labtally.sources.store import Store

_AMOUNT_TYPE = "decimal(18,2)"
_UNIT_TYPES = {L1: "string", L2: "string"}


def _define_feed(name: str, **measures: str) -> Table:
    return Table(name, {DAY: "date", **_UNIT_TYPES, **measures, LOCATION: "bigint"})


SHIPMENTS = Table(
    "fact_case_shipped",
    {
        CASE: "string",
        DAY: "date",
        "account_id": "string",
        **_UNIT_TYPES,
        "is_shipped_case": "boolean",
        "is_on_time_delivery": "boolean",
        "is_remake": "boolean",
        "remake_fault": "string",
        "tat_business_days": "int",
        "loaded_at": "timestamp",
    },
)
INVOICE_LINES = Table(
    "fact_invoice_line",
    {
        "invoice_line_id": "bigint",
        DAY: "date",
        RECEIVED_DATE: "date",
        CASE: "string",
        **_UNIT_TYPES,
        "line_revenue": _AMOUNT_TYPE,
        "loaded_at": "timestamp",
    },
)
BOOKING_LINES = Table(
    "line_items",
    {
        "line_id": "bigint",
        CASE: "string",
        RECEIVED_DATE: "date",
        "product_number": "string",
        "price_net": _AMOUNT_TYPE,
        "loaded_at": "timestamp",
    },
)
CASES = Table(
    "cases",
    {
        CASE: "string",
        FLAG: "string",
        "account_number": "string",
        LOCATION: "bigint",
        RECEIVED_DATE: "date",
        "remake_of": "string",
        "instructions": "string",
    },
)
ACCOUNTS = Table(
    "accounts",
    {
        "account_number": "string",
        "market_segment": "string",
        "account_name": "string",
        "loaded_at": "timestamp",
    },
)
PRODUCTS = Table(
    "dim_product", {"product_id": "string", **_UNIT_TYPES, "product_name": "string"}
)
TABS = Table(
    "bu_tabs", {TAB: "string", "tab_pos": "int", "tab_label": "string", L2: "string"}
)
TARGETS = Table(
    "bu_targets",
    {
        TAB: "string",
        "metric": "string",
        "range_name": "string",
        "target_value": "decimal(18,4)",
    },
)
HOLIDAYS = Table("holidays", {"holiday_date": "date", "holiday_name": "string"})
FLAG_CHANGES = Table(
    "case_flag_changes",
    {"change_id": "bigint", CASE: "string", FLAG: "string", "loaded_at": "timestamp"},
)

REVENUE_FEED = _define_feed(
    "daily_revenue_by_bu",
    revenue=_AMOUNT_TYPE,
    invoice_count="bigint",
    line_count="bigint",
    qualifying_units="bigint",
)
SNAPSHOT_REVENUE_FEED = _define_feed("daily_revenue_l2", revenue=_AMOUNT_TYPE)
OTD_FEED = _define_feed(
    "otd_daily_l2", shipped_case_count="int", on_time_case_count="int"
)
TAT_FEED = _define_feed("tat_daily_l2", case_count="int", tat_sum="decimal(18,0)")
FEEDS = (REVENUE_FEED, SNAPSHOT_REVENUE_FEED, OTD_FEED, TAT_FEED)

LOADED_SHIPMENTS = Fact(
    SHIPMENTS.name, SHIPMENTS.columns, rules=FLOOR_RULES, sources=(SHIPMENTS,)
)
QUARANTINED_SHIPMENTS = Fact(
    f"{SHIPMENTS.name}_quarantine",
    {**SHIPMENTS.columns, "outcome": "string"},
    rules=FLOOR_RULES,
    sources=(SHIPMENTS,),
)


class Warehouse:
    """Reader for the source tables in a directory, each a Parquet file or directory named ``NAME.parquet``.

    The directory may also be a store with ingested shipments. In that case, shipments are read from its
    monthly partitions, and the other tables from the original source directory.

    Use one instance per run: each table's files are listed and validated once, so new files need a new instance.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        store = Store(spark, data_dir)
        origin = store.notes(LOADED_SHIPMENTS).get("origin")
        self.spark = spark
        self.data_dir = origin or store.root
        self._places: dict[Table, str | Store | None] = (
            {SHIPMENTS: store} if origin else {}
        )
        self._scans: dict[Table, DataFrame] = {}
        self._stamps: dict[Table, dict[str, str]] = {}
        self._dates: dict[str, Column] = {}

    def reading(self, locations: Mapping[Table, str | Store | None]) -> Self:
        """Return a view with table locations overridden by a path, a store (shipments only) or ``None`` (empty)."""
        view = copy.copy(self)
        view._places, view._scans, view._stamps = {**self._places, **locations}, {}, {}
        return view

    def as_delivered(self) -> Self:
        """Return a view that reads shipments from the raw source, even if this one reads them from a store."""
        in_store = isinstance(self._place(SHIPMENTS), Store)
        return (
            self.reading({SHIPMENTS: self._default_place(SHIPMENTS)})
            if in_store
            else self
        )

    def during(self, start: date, end: date) -> Self:
        """Return a view that filters tables with a ``report_date`` to the range and prunes monthly partitions."""
        return self._dated(
            in_date_range(DAY, start, end),
            in_date_range(PARTITION, start.replace(day=1), end),
        )

    def on_days(self, days: Collection[date] | None) -> Self:
        """Like :meth:`during`, but for individual dates. ``None`` adds no filter."""
        return (
            self
            if days is None
            else self._dated(
                in_dates(DAY, days), in_dates(PARTITION, get_month_starts(days))
            )
        )

    def read(self, table: Table) -> DataFrame:
        """Read a source table with its declared schema. Fails if a file has a missing column or type mismatch."""
        df = self._scan(table)
        for column, condition in self._dates.items():
            df = df.filter(condition) if column in df.columns else df
        return df.select(*table.columns)

    def files(self, table: Table) -> dict[str, str]:
        """Map each input file of :meth:`read` to its size and modification time, without reading its data."""
        if table not in self._stamps:
            paths = [unquote(uri) for uri in self._scan(table).inputFiles()]
            if len(paths) <= FILES_WITHOUT_A_JOB:
                fingerprints = [
                    get_file_fingerprint(self.spark, path) for path in paths
                ]
            else:
                files_df = self.spark.read.format("binaryFile").load(
                    list(map(literal, paths))
                )
                fingerprints = files_df.select(
                    "path",
                    F.concat_ws(" ", "length", F.unix_millis("modificationTime")),
                ).collect()
            self._stamps[table] = dict(fingerprints)
        return self._stamps[table]

    def read_files(self, table: Table, paths: Collection[str]) -> DataFrame:
        """Read a subset of a table's :meth:`files`."""
        reader = self.spark.read.schema(table.ddl)
        location = self._place(table)
        if isinstance(location, str) and is_directory(self.spark, location):
            reader = reader.option("basePath", location)
        return (
            reader.parquet(*map(literal, paths)).select(*table.columns)
            if paths
            else table.empty(self.spark)
        )

    def calendar(self) -> WorkCalendar:
        """Build the business day calendar from the holidays table, collecting at most one row per date."""
        holidays = (
            self.read(HOLIDAYS).select("holiday_date").dropna().distinct().collect()
        )
        return WorkCalendar(frozenset(day for (day,) in holidays))

    @property
    def shipments(self) -> DataFrame:
        """One row per shipment of a case in a business unit."""
        return self.read(SHIPMENTS)

    @property
    def invoice_lines(self) -> DataFrame:
        """One row per invoice line, attributed to the business unit that billed it."""
        return self.read(INVOICE_LINES)

    @property
    def booking_lines(self) -> DataFrame:
        """One row per line booked on receipt of a case."""
        return self.read(BOOKING_LINES)

    @property
    def cases(self) -> DataFrame:
        """The case master, which grows at the same rate as the fact tables."""
        return self.read(CASES)

    @property
    def flag_changes(self) -> DataFrame:
        """Corrections to the analog/digital flag, which are not reflected in the case master."""
        return self.read(FLAG_CHANGES)

    @property
    def accounts(self) -> DataFrame:
        """The account master; each market segment change appends a row."""
        return self.read(ACCOUNTS)

    @property
    def products(self) -> DataFrame:
        """The product catalog, with each product's business unit."""
        return self.read(PRODUCTS)

    @property
    def tabs(self) -> DataFrame:
        """The scorecard's ten tabs."""
        return self.read(TABS)

    @property
    def targets(self) -> DataFrame:
        """At most one target per tab, metric and range."""
        return self.read(TARGETS)

    @property
    def revenue_feed(self) -> DataFrame:
        """The nightly revenue snapshot shown on the scorecard."""
        return self.read(REVENUE_FEED)

    @property
    def snapshot_revenue_feed(self) -> DataFrame:
        """A second nightly revenue snapshot, which attributes some revenue to different business units."""
        return self.read(SNAPSHOT_REVENUE_FEED)

    @property
    def otd_feed(self) -> DataFrame:
        """The nightly snapshot of shipped and on-time cases, including all market segments."""
        return self.read(OTD_FEED)

    @property
    def tat_feed(self) -> DataFrame:
        """The nightly turnaround time snapshot, including all market segments."""
        return self.read(TAT_FEED)

    def _place(self, table: Table) -> str | Store | None:
        return self._places.get(table, self._default_place(table))

    def _default_place(self, table: Table) -> str:
        return f"{self.data_dir}/{table.name}.parquet"

    def _scan(self, table: Table) -> DataFrame:
        if table not in self._scans:
            match self._place(table):
                case Store() as store:
                    df = store.scan(LOADED_SHIPMENTS).unionByName(
                        store.scan(QUARANTINED_SHIPMENTS).drop("outcome")
                    )
                case None:
                    df = table.empty(self.spark)
                case path:
                    df = self.spark.read.schema(table.ddl).parquet(path)
                    validate_file_schemas(self.spark, table, df.inputFiles())
            self._scans.setdefault(table, df)
        return self._scans[table]

    def _dated(self, day_filter: Column, month_filter: Column) -> Self:
        view = copy.copy(self)
        view._dates = {DAY: day_filter, PARTITION: month_filter}
        return view
