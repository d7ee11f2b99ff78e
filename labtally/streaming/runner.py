"""Utilities for streaming from a landing directory into a store and for replaying a table's history.

The streams use no watermarks: rows can arrive more than a year late and must still be counted.
"""

import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labtally.rules import Rules
from labtally.session import default_settings, is_local_mode
from labtally.sources.deliveries import StagedDeliveries, loaded_before
from labtally.sources.footers import validate_file_schemas
from labtally.sources.provenance import require_matching_rules
from labtally.sources.schema import Table
from labtally.sources.scratch import ScratchDir
from labtally.sources.store import Store
from labtally.sources.warehouse import Warehouse

REPLAY_CUTOFFS = (
    datetime(2026, 1, 1, tzinfo=UTC),
    datetime(2026, 6, 9, 12, tzinfo=UTC),
)

_FILES_PER_BATCH = 10_000
_MIN_STATE_PARTITIONS = 200
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

BatchWriter = Callable[[Store, DataFrame, ScratchDir], None]


class LandingZone:
    """A directory that receives Parquet files for a ``source`` table."""

    def __init__(self, spark: SparkSession, source: Table, folder: str):
        self._spark = spark
        self._source = source
        self._folder = folder
        self._checked: set[str] = set()
        self.check_new_files()

    def rows(self) -> DataFrame:
        """Read incoming files as a streaming DataFrame with the table's declared schema."""
        reader = self._spark.readStream.schema(self._source.ddl).option(
            "maxFilesPerTrigger", _FILES_PER_BATCH
        )
        return reader.parquet(self._folder)

    def check_new_files(self) -> None:
        """Validate the schemas of files added since the last call, so every file in the current batch is covered."""
        current_files = set(
            self._spark.read.schema(self._source.ddl).parquet(self._folder).inputFiles()
        )
        validate_file_schemas(
            self._spark, self._source, sorted(current_files - self._checked)
        )
        self._checked = current_files


class StreamSink:
    """An idempotent streaming sink for one ``table``. A table can have several sinks, identified by ``name``.

    The table's metadata records its rules, the checkpoint location and the last committed batch ID. A restart
    with different rules is rejected, and a batch that Spark retries after a failure is applied exactly once.
    """

    def __init__(
        self,
        store: Store,
        table: Table,
        landing: LandingZone,
        rules: Rules,
        name: str = "stream",
    ):
        self._store = store
        self._table = table
        self._landing = landing
        self._name = name
        with store.change() as txn:
            require_matching_rules(txn, [table], rules)
            progress = txn.notes(table).get(
                name, {"checkpoint": f"streams/{uuid.uuid4().hex}", "last_batch": -1}
            )
            txn.note(table, rules=rules.settings(table.rules), **{name: progress})
        self._checkpoint = f"{store.root}/{progress['checkpoint']}"

    def start(
        self, df: DataFrame, output_mode: str, write_fn: BatchWriter, every: str | None
    ) -> StreamingQuery:
        """Start or resume the stream with trigger interval ``every`` (e.g. "1 minute"), or else ``availableNow``.

        Unless the session overrides it, state is stored off-heap in RocksDB, with one partition per core.
        The partition count can't be changed later, so a minimum applies on clusters, which may still scale up.
        """
        spark = df.sparkSession
        cores = spark.sparkContext.defaultParallelism
        defaults = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.shuffle.partitions": str(
                cores if is_local_mode(spark) else max(cores, _MIN_STATE_PARTITIONS)
            ),
        }
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = df.writeStream.outputMode(output_mode).trigger(**trigger)
        with default_settings(spark, defaults):
            return writer.foreachBatch(partial(self._store_batch, write_fn)).start(
                checkpointLocation=self._checkpoint
            )

    def _store_batch(
        self, write_fn: BatchWriter, batch_df: DataFrame, batch_id: int
    ) -> None:
        """Commit a batch. An already committed batch gets a no-op write, as it must run for the state to advance."""
        self._landing.check_new_files()
        with self._store.change() as txn, ScratchDir(
            self._store.spark, "batch"
        ) as scratch:
            txn.refuse_if_withdrawn(self._table)
            progress = txn.notes(self._table)[self._name]
            if batch_id > progress["last_batch"]:
                write_fn(txn, batch_df, scratch)
                txn.note(
                    self._table, **{self._name: progress | {"last_batch": batch_id}}
                )
            else:
                batch_df.write.format("noop").save(mode="overwrite")


def replay(
    warehouse: Warehouse,
    source: Table,
    start_stream: Callable[..., StreamingQuery],
    cutoffs: Sequence[datetime] = REPLAY_CUTOFFS,
) -> None:
    """Replay every row of a table through a stream, in deliveries split by load time at ``cutoffs``.

    ``start_stream(landing=...)`` is called after each delivery. The stream resumes from its checkpoint,
    processes the available data and stops.
    """
    with ScratchDir(warehouse.spark, "replay") as scratch:
        deliveries = StagedDeliveries(warehouse, scratch, source)
        for before_start, before_end in pairwise(
            [F.lit(False), *map(loaded_before, sorted(cutoffs)), F.lit(True)]
        ):
            deliveries.deliver(before_end & ~before_start)
            start_stream(landing=deliveries.folders[source]).awaitTermination()
