"""Replay source loads to simulate incremental updates."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from labtally.session import parallel_map
from labtally.sources.schema import Table
from labtally.sources.scratch import ScratchDir
from labtally.sources.warehouse import Warehouse


class StagedDeliveries:
    """Staging directories that receive unmodified rows from the given warehouse ``tables`` in batches."""

    def __init__(self, warehouse: Warehouse, scratch: ScratchDir, *tables: Table):
        self._warehouse = warehouse
        self.folders = {table: scratch.new_path() for table in tables}

    def deliver(self, condition: Column, *tables: Table) -> Warehouse:
        """Append rows matching ``condition`` for ``tables`` (default: all); return a warehouse over the staged data."""
        source_warehouse = self._warehouse

        def append_batch(table: Table) -> None:
            source_warehouse.read(table).filter(condition).write.parquet(
                self.folders[table], "append"
            )

        parallel_map(source_warehouse.spark, append_batch, tables or self.folders)
        return source_warehouse.reading(self.folders)


def loaded_before(moment: datetime) -> Column:
    """Return a filter for rows loaded before ``moment``."""
    return F.col("loaded_at") < moment


def loaded_by(day: date) -> Column:
    """Return a filter for rows loaded by the end of ``day`` (UTC). Predicate pushdown skips non-matching row groups."""
    return loaded_before(datetime.combine(day + timedelta(days=1), time.min, UTC))
