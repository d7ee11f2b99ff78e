"""Compact the fact table's nightly appends into fewer files.

Each nightly load adds a folder to every month partition it touches, and a report on that month reads them all.
"""

from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import MONTH
from labtally.functions.calendar import month_start
from labtally.jobs.load import ingest_shipments
from labtally.operators.totals import sum_measures, union_by_name
from labtally.rules import DEFAULT_LOAD_CUTOFF, STANDARD_RULES, Rules
from labtally.session import parallel_map
from labtally.sources.deliveries import StagedDeliveries, loaded_before
from labtally.sources.provenance import remap_source_files
from labtally.sources.schema import Fact
from labtally.sources.scratch import ScratchDir
from labtally.sources.store import Store
from labtally.sources.warehouse import (
    LOADED_SHIPMENTS,
    QUARANTINED_SHIPMENTS,
    SHIPMENTS,
    Warehouse,
)


def compact_shipments(store: Store, *, most_folders: int = 8) -> list[str]:
    """Compact the fact table's month partitions with more than ``most_folders`` folders, and return their names.

    Other partitions aren't read. Rows are unchanged, so a mart that had processed the old files has its provenance
    remapped to the new ones and needs no recompute. A stale mart is fully rebuilt at its next refresh, so compact
    after the nightly run. An interrupted run commits nothing.
    """
    with store.change() as txn:

        def list_stored_files() -> dict[str, str]:
            return (
                Warehouse(store.spark, store.root)
                .reading({SHIPMENTS: txn})
                .files(SHIPMENTS)
            )

        def compact_table(table: Fact) -> list[str]:
            fragmented_months = {
                month
                for month, count in Counter(txn.partitions(table)).items()
                if count > most_folders
            }
            if fragmented_months:
                txn.write_partitions(
                    table, txn.scan(table, lambda month: month in fragmented_months)
                )
            return [f"{table.name} {month}" for month in sorted(fragmented_months)]

        old_files = list_stored_files()
        fact_partitions, quarantine_partitions = parallel_map(
            store.spark, compact_table, [LOADED_SHIPMENTS, QUARANTINED_SHIPMENTS]
        )
        remap_source_files(txn, SHIPMENTS, old_files, list_stored_files())
    return [*fact_partitions, *quarantine_partitions]


def compact_stored_fact(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DEFAULT_LOAD_CUTOFF,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Simulate compaction in a scratch store after loading the shipments in two batches split at ``cutoff``.

    Returns the fact table's row and folder counts per month, before and after compaction.
    """
    store = Store(spark)
    with ScratchDir(spark, "deliveries") as scratch:
        deliveries = StagedDeliveries(Warehouse(spark, data_dir), scratch, SHIPMENTS)
        for batch_filter in (loaded_before(cutoff), ~loaded_before(cutoff)):
            ingest_shipments(store, deliveries.deliver(batch_filter), rules=rules)
    before_df = _get_partition_stats(store, "before")
    compact_shipments(store, most_folders=1)
    return sum_measures(
        union_by_name(before_df, _get_partition_stats(store, "after")), [MONTH]
    )


def _get_partition_stats(store: Store, suffix: str) -> DataFrame:
    by_file = (
        store.read(LOADED_SHIPMENTS)
        .withColumn("file", F.input_file_name())
        .groupBy(month_start(), "file")
    )
    folder_count = F.count_distinct(F.regexp_replace("file", "[^/]+$", ""))
    return (
        by_file.count()
        .groupBy(MONTH)
        .agg(
            F.sum("count").alias(f"rows_{suffix}"),
            folder_count.alias(f"folders_{suffix}"),
        )
    )
