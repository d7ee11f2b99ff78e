"""Output table storage: versioned Parquet under a common root, with a manifest of the active versions."""

import copy
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from labtally.columns import DAY, PARTITION
from labtally.functions.calendar import in_dates, in_date_range, month_end, month_start
from labtally.session import parallel_map
from labtally.sources import files
from labtally.sources.pointer import StagedManifest, Manifest
from labtally.sources.schema import Fact, Mart, Table
from labtally.sources.scratch import new_scratch_path

_VERSIONS_DIR = "versions"
_MART_WRITERS = 16


class NotPublished(LookupError):
    """Raised when a table is unpublished, withdrawn, missing files, or incomplete for the requested dates."""


class Store:
    """A versioned table store at ``root``, or in a new scratch directory if no root is given.

    Data files are immutable. Each write creates a new version directory and then updates the manifest, so
    a run that fails at any point leaves the previous version active. Jobs track progress in a table's
    metadata (``notes``), which is committed with its data and cleared by a full overwrite.

    Marts and facts are partitioned by month and sorted by day, so date range reads and updates touch only
    the relevant months. A mart has only a few rows per day, so daily partitions would create many tiny
    files.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "store")
        self._pointer: Manifest | StagedManifest = Manifest(spark, self.root)

    def snapshot(self) -> Self:
        """Return an isolated snapshot that neither sees later commits nor modifies the shared manifest."""
        view = copy.copy(self)
        view._pointer = StagedManifest(self._pointer.entries())
        return view

    @contextmanager
    def change(self) -> Iterator[Self]:
        """Open a transaction: yield a :meth:`snapshot` and commit its changes atomically if the block succeeds."""
        txn = self.snapshot()
        before = txn._pointer.entries()
        yield txn
        after = txn._pointer.entries()
        self._pointer.switch(
            {name: entry for name, entry in after.items() if entry != before.get(name)},
            before,
        )

    def table_names(self) -> list[str]:
        """Return the names of the published tables."""
        return [
            name
            for name, entry in self._pointer.entries().items()
            if "folders" in entry
        ]

    def has(self, table: Table) -> bool:
        """Return whether the table is currently published."""
        return "folders" in self._entry(table)

    def folders(self, table: Table) -> list[str]:
        """Return the table's data directories, usable by any Parquet reader; empty if it is not published."""
        return [
            f"{self.root}/{folder}" for folder in self._entry(table).get("folders", [])
        ]

    def partitions(self, table: Table) -> list[str]:
        """Return the partition value of each of the table's data directories, as a string."""
        return [_parse_partition_value(folder) for folder in self.folders(table)]

    def unfinished_from(self, table: Table) -> date:
        """Return the first unavailable date of a partially loaded table, or ``date.max`` otherwise."""
        return date.fromisoformat(
            self.notes(table).get("unfinished_from") or str(date.max)
        )

    def notes(self, table: Table) -> Mapping[str, Any]:
        """Return the metadata that jobs have recorded for the table."""
        return self._entry(table).get("notes", {})

    def read(self, table: Table, even_if_unfinished: bool = False) -> DataFrame:
        """Read all rows of a table."""
        return self.scan(
            table, through=date.min if even_if_unfinished else date.max
        ).select(*table.columns)

    def read_range(self, table: Mart | Fact, start: date, end: date) -> DataFrame:
        """Read the rows from ``start`` to ``end`` inclusive, without listing or opening other months."""
        df = self.scan(
            table, lambda month: str(start.replace(day=1)) <= month <= str(end), end
        )
        in_range = in_date_range(PARTITION, start.replace(day=1), end) & in_date_range(
            DAY, start, end
        )
        return df.filter(in_range).select(*table.columns)

    def read_months(self, table: Mart | Fact, months: Collection[date]) -> DataFrame:
        """Read the monthly partitions with the given start dates."""
        df = self.scan(
            table,
            lambda month: month in map(str, months),
            month_end(max(months, default=date.min)),
        )
        return df.filter(in_dates(PARTITION, months)).select(*table.columns)

    def scan(
        self,
        table: Table,
        partition_filter: Callable[[str], bool] = bool,
        through: date = date.max,
    ) -> DataFrame:
        """Read matching partitions, including the partition column. The table must be complete up to ``through``."""
        entry = self._entry(table)
        if "folders" not in entry:
            raise NotPublished(f"{table.name} is not published under {self.root}")
        incomplete_from = self.unfinished_from(table)
        if incomplete_from <= through and incomplete_from != date.max:
            raise NotPublished(
                f"{table.name} is still being filled from {incomplete_from} on"
            )
        stored = Table(
            table.name,
            {
                **table.columns,
                **({PARTITION: "date"} if table.partition == PARTITION else {}),
            },
        )
        folders = [
            files.literal(f"{self.root}/{folder}")
            for folder in entry["folders"]
            if partition_filter(_parse_partition_value(folder))
        ]
        if not folders:
            return stored.empty(self.spark)
        df = self.spark.read.load(
            folders,
            "parquet",
            f"{stored.ddl}, version string",
            basePath=self._home(table),
        )
        if len({uri.rpartition("/")[0] for uri in df.inputFiles()}) < len(folders):
            raise NotPublished(f"{table.name} has lost files under {self._home(table)}")
        return df.drop("version")

    def write(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.write_with(table, lambda folder: _write_table_files(table, df, folder))

    def write_with(self, table: Table, write_fn: Callable[[str], None]) -> None:
        """Overwrite the table with the files that ``write_fn`` writes to a new version directory."""
        before = self._pointer.entries()
        self._pointer.switch(
            {table.name: {"folders": self._new_version(table, write_fn), "notes": {}}},
            before,
        )

    def write_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite several tables in a single atomic commit."""
        with self.change() as txn:
            parallel_map(
                self.spark,
                lambda table: txn.write(table, dfs_by_table[table]),
                dfs_by_table,
            )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table, creating it if it doesn't exist."""
        with self._updating(table) as entry:
            entry["folders"] += self._new_version(
                table, lambda folder: _write_table_files(table, df, folder)
            )

    def write_partitions(
        self, table: Table, df: DataFrame, force_partitions: Collection[Any] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, plus ``force_partitions`` even if they receive no rows."""
        with self._updating(table) as entry:
            new_folders = self._new_version(
                table, lambda folder: _write_table_files(table, df, folder)
            )
            replaced = {
                *map(_parse_partition_value, new_folders),
                *map(str, force_partitions),
            }
            entry["folders"] = [
                folder
                for folder in entry["folders"]
                if _parse_partition_value(folder) not in replaced
            ] + new_folders

    def note(self, table: Table, **notes: Any) -> None:
        """Merge JSON-serializable values into the table's metadata, creating an empty table if needed."""
        with self._updating(table) as entry:
            entry["notes"] |= notes

    def withdraw(self, *tables: Table) -> None:
        """Unpublish the tables, making them unavailable to all readers until they are fully republished."""
        before = self._pointer.entries()
        self._pointer.switch(
            {
                table.name: {"withdrawn": True}
                for table in tables
                if table.name in before
            },
            before,
        )

    def refuse_if_withdrawn(self, table: Table) -> None:
        """Raise :class:`NotPublished` for a withdrawn table, so that a scheduled update can't republish it."""
        if "withdrawn" in self._entry(table):
            raise NotPublished(
                f"{table.name} is withdrawn; publish it in full before updating it"
            )

    def superseded(self) -> list[str]:
        """Return the unreferenced version directories: replaced, withdrawn, failed or still being written."""
        entries = self._pointer.entries().values()
        referenced = {
            "/".join(folder.split("/")[:3])
            for entry in entries
            for folder in entry.get("folders", [])
        }
        table_dirs = [
            f"{_VERSIONS_DIR}/{name}"
            for name in files.list_directory(self.spark, f"{self.root}/{_VERSIONS_DIR}")
        ]
        versions = [
            f"{table_dir}/{name}"
            for table_dir in table_dirs
            for name in files.list_directory(self.spark, f"{self.root}/{table_dir}")
        ]
        return [
            f"{self.root}/{version}"
            for version in versions
            if version not in referenced
        ]

    def _entry(self, table: Table) -> Mapping[str, Any]:
        return self._pointer.entries().get(table.name, {})

    def _home(self, table: Table) -> str:
        return f"{self.root}/{_VERSIONS_DIR}/{table.name}"

    def _new_version(self, table: Table, write_fn: Callable[[str], None]) -> list[str]:
        folder = f"{self._home(table)}/version={uuid.uuid4().hex}"
        write_fn(folder)
        version = folder.removeprefix(f"{self.root}/")
        if not table.partition:
            return [version]
        return [
            f"{version}/{name}"
            for name in files.list_directory(self.spark, folder)
            if name.startswith(table.partition)
        ]

    @contextmanager
    def _updating(self, table: Table) -> Iterator[dict]:
        self.refuse_if_withdrawn(table)
        before = self._pointer.entries()
        entry = copy.deepcopy(before.get(table.name, {"folders": [], "notes": {}}))
        yield entry
        if entry != before.get(table.name):
            self._pointer.switch({table.name: entry}, before)


def collect_days(df: DataFrame) -> list[date]:
    """Collect the distinct non-null dates in ``df``, sorted. One value per day keeps this safe for the driver."""
    return sorted(day for (day,) in df.select(DAY).distinct().collect() if day)


def collect_months(df: DataFrame) -> list[date]:
    """Collect the start dates of the distinct months in ``df``, sorted."""
    return collect_days(df.select(month_start().alias(DAY)))


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _write_table_files(table: Table, df: DataFrame, folder: str) -> None:
    """Validate and write ``df`` as Parquet: one file per month for marts, evenly sized files for facts."""
    table.check(df)
    df = df.select(*table.columns)
    if table.partition == PARTITION:
        with_month = df.withColumn(PARTITION, month_start())
        is_fact = isinstance(table, Fact)
        by_month = (
            with_month.hint("rebalance", PARTITION)
            if is_fact
            else with_month.repartition(_MART_WRITERS, PARTITION)
        )
        df = by_month.sortWithinPartitions(PARTITION, DAY)
    df.write.parquet(folder, partitionBy=table.partition)
