"""Incrementally merge new booking lines into the bookings mart.

Bookings are additive, so new lines are added to the stored totals without reprocessing earlier lines.
Each line must therefore be applied exactly once. Lines can arrive in source files, or ahead of those files
as a batch with an ID, and the mart tracks both.
"""

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import DAY_UNIT_KEYS, DAY_UNIT_TYPES
from labtally.functions.numbers import MONEY_TYPE, to_money
from labtally.operators.catalog import attribute_booking_lines
from labtally.operators.totals import sum_measures, union_by_name
from labtally.plans.marts.bookings import (
    BOOKINGS_MART,
    read_attributed_booking_lines,
    aggregate_daily_bookings,
)
from labtally.rules import DEFAULT_LOAD_CUTOFF, STANDARD_RULES, Rules
from labtally.sources.deliveries import StagedDeliveries, loaded_before
from labtally.sources.provenance import (
    diff_source_files,
    record_provenance,
    require_matching_rules,
)
from labtally.sources.schema import Table
from labtally.sources.scratch import ScratchDir
from labtally.sources.store import Store, collect_months
from labtally.sources.updates import upsert_additive, overwrite_days
from labtally.sources.warehouse import BOOKING_LINES, PRODUCTS, Warehouse

MERGE_LOG = Table(
    "bookings_merges",
    {**DAY_UNIT_TYPES, "before": MONEY_TYPE, "added": MONEY_TYPE, "batch_id": "string"},
    partition="batch_id",
)


def refresh_bookings(
    store: Store, warehouse: Warehouse, *, rules: Rules = STANDARD_RULES
) -> None:
    """Incrementally refresh the bookings mart from new source files.

    If the catalog or a processed file has changed, or the new files may duplicate previously merged batches,
    recompute from all lines and overwrite the days that differ.
    """
    with store.change() as draft, ScratchDir(store.spark, "bookings") as scratch:
        require_matching_rules(draft, [BOOKINGS_MART], rules)
        lines_diff, catalog_diff = (
            diff_source_files(draft, [BOOKINGS_MART], warehouse, source)
            for source in (BOOKING_LINES, PRODUCTS)
        )
        if (
            not lines_diff
            or not catalog_diff
            or catalog_diff.new_files
            or (lines_diff.new_files and _get_merged_batch_ids(draft))
        ):
            overwrite_days(
                draft,
                BOOKINGS_MART,
                scratch.hold(
                    aggregate_daily_bookings(
                        read_attributed_booking_lines(warehouse, rules)
                    )
                ),
                None,
            )
            draft.note(BOOKINGS_MART, batches=[])
            record_load_watermark(draft, warehouse.booking_lines)
        elif lines_diff.new_files:
            new_bookings = aggregate_daily_bookings(
                attribute_booking_lines(lines_diff.new, warehouse.products, rules)
            )
            upsert_additive(draft, BOOKINGS_MART, scratch.hold(new_bookings))
            record_load_watermark(draft, lines_diff.new)
        record_provenance(draft, [BOOKINGS_MART], warehouse, rules)


def merge_bookings(
    store: Store,
    warehouse: Warehouse,
    *,
    batch: str,
    batch_id: str,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Merge the Parquet booking lines at ``batch`` and return the mart annotated with the batch's changes.

    The merge is a no-op if ``batch_id`` has already been merged. Exact duplicates of lines already loaded
    from the source are skipped. An interrupted merge is safe to retry.
    """
    merge_booking_lines(
        store,
        warehouse,
        warehouse.reading({BOOKING_LINES: batch}).booking_lines,
        batch_id,
        rules,
    )
    return _read_mart_with_changes(store, batch_id)


def merge_booking_lines(
    store: Store, warehouse: Warehouse, lines: DataFrame, batch_id: str, rules: Rules
) -> None:
    """Merge a DataFrame of lines as in :func:`merge_bookings`, logging each group's previous and added amounts."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", batch_id):
        raise ValueError(
            f"a batch id is letters, digits, '_', '.' and '-'; got {batch_id!r}"
        )
    with store.change() as draft, ScratchDir(store.spark, "merge") as scratch:
        require_matching_rules(draft, [BOOKINGS_MART], rules)
        if batch_id in _get_merged_batch_ids(draft):
            return
        new_lines = _exclude_loaded_lines(draft, warehouse, lines)
        new_bookings = scratch.hold(
            aggregate_daily_bookings(
                attribute_booking_lines(new_lines, warehouse.products, rules)
            )
        )
        existing_bookings = draft.read_months(
            BOOKINGS_MART, collect_months(new_bookings)
        )
        combined = union_by_name(
            existing_bookings.withColumnRenamed("bookings", "before"),
            new_bookings.withColumnRenamed("bookings", "added"),
        )
        merge_log = (
            sum_measures(combined, DAY_UNIT_KEYS)
            .filter(F.isnotnull("added"))
            .withColumn("batch_id", F.lit(batch_id))
        )
        draft.write_partitions(MERGE_LOG, MERGE_LOG.shape(merge_log), [batch_id])
        upsert_additive(draft, BOOKINGS_MART, new_bookings)
        draft.note(BOOKINGS_MART, batches=[*_get_merged_batch_ids(draft), batch_id])


def record_load_watermark(store: Store, lines: DataFrame) -> None:
    """Advance the mart's ``loaded_at`` watermark to cover ``lines``, so later batches can skip deduplication."""
    current_watermark = F.lit(store.notes(BOOKINGS_MART).get("latest_load"))
    store.note(
        BOOKINGS_MART,
        latest_load=lines.agg(
            F.greatest(F.unix_micros(F.max("loaded_at")), current_watermark)
        ).first()[0],
    )


def upsert_bookings_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DEFAULT_LOAD_CUTOFF,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Simulate a retried merge: build the mart as of ``cutoff`` in a scratch store, then merge the rest twice."""
    store = Store(spark)
    full_warehouse = Warehouse(spark, data_dir)
    batch_id = f"since-{cutoff:%Y%m%dT%H%M%S}"
    with ScratchDir(spark, "deliveries") as scratch:
        initial_warehouse = StagedDeliveries(
            full_warehouse, scratch, BOOKING_LINES
        ).deliver(loaded_before(cutoff))
        refresh_bookings(store, initial_warehouse, rules=rules)
        for _ in range(2):
            merge_booking_lines(
                store,
                initial_warehouse,
                full_warehouse.booking_lines.filter(~loaded_before(cutoff)),
                batch_id,
                rules,
            )
    return _read_mart_with_changes(store, batch_id)


def _get_merged_batch_ids(store: Store) -> list[str]:
    return store.notes(BOOKINGS_MART).get("batches", [])


def _exclude_loaded_lines(
    store: Store, warehouse: Warehouse, lines: DataFrame
) -> DataFrame:
    """Remove one occurrence from ``lines`` for each identical line already loaded from the source."""
    watermark = store.notes(BOOKINGS_MART).get("latest_load")
    min_loaded_at, max_loaded_at = lines.agg(
        F.unix_micros(F.min("loaded_at")), F.unix_micros(F.max("loaded_at"))
    ).first()
    if None in (min_loaded_at, watermark) or min_loaded_at > watermark:
        return lines
    if not (
        source_diff := diff_source_files(
            store, [BOOKINGS_MART], warehouse, BOOKING_LINES
        )
    ):
        raise ValueError(
            "the batch may repeat lines of source files that have since changed; run refresh_bookings"
        )
    in_load_range = F.col("loaded_at").between(
        *(
            F.timestamp_micros(F.lit(micros))
            for micros in (min_loaded_at, max_loaded_at)
        )
    )
    return lines.exceptAll(source_diff.covered.filter(in_load_range))


def _read_mart_with_changes(store: Store, batch_id: str) -> DataFrame:
    is_unchanged = F.isnull("added")
    batch_log = store.read(MERGE_LOG).filter(F.col("batch_id") == batch_id)
    return sum_measures(
        union_by_name(store.read(BOOKINGS_MART), batch_log), DAY_UNIT_KEYS
    ).select(
        *DAY_UNIT_KEYS,
        to_money("bookings").alias("bookings"),
        to_money(
            F.when(is_unchanged, F.col("bookings")).otherwise(F.col("before"))
        ).alias("previous_bookings"),
        F.when(is_unchanged, "kept")
        .when(F.isnull("before"), "inserted")
        .otherwise("updated")
        .alias("change_kind"),
    )
