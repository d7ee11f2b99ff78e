"""Streaming jobs that update the daily bookings and analog/digital revenue marts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from labtally.columns import CASE, DAY_UNIT_KEYS
from labtally.operators.case_master import case_flags, with_case_details
from labtally.operators.catalog import attribute_booking_lines
from labtally.operators.invoices import AMOUNT, invoiced
from labtally.operators.joins import bucket_count, prefilter_by_batch_keys
from labtally.operators.totals import sum_measures
from labtally.plans.marts.analog_digital import SPLIT_REVENUE_MART, split_revenue
from labtally.plans.marts.bookings import BOOKINGS_MART
from labtally.rules import FLAG_RULES, FLOOR_RULES, STANDARD_RULES, Rules
from labtally.sources.schema import Mart
from labtally.sources.scratch import ScratchDir
from labtally.sources.store import Store
from labtally.sources.updates import upsert_additive, upsert
from labtally.sources.warehouse import BOOKING_LINES, INVOICE_LINES, Warehouse
from labtally.streaming.runner import StreamSink, LandingZone, replay

LIVE_BOOKINGS = Mart(
    "live_bookings_daily",
    {**BOOKINGS_MART.columns, "line_count": "bigint"},
    rules=FLOOR_RULES,
)
LIVE_REVENUE = Mart("live_revenue_l2ad", SPLIT_REVENUE_MART.columns, rules=FLAG_RULES)


def follow_bookings(
    store: Store,
    warehouse: Warehouse,
    *,
    landing: str,
    every: str | None = None,
    rules: Rules = STANDARD_RULES
) -> StreamingQuery:
    """Start a stream that updates daily bookings from booking lines arriving in ``landing``.

    The state holds one running total per day and business unit, and each batch upserts the changed totals.
    """
    landing_zone = LandingZone(store.spark, BOOKING_LINES, landing)
    daily_totals = sum_measures(
        attribute_booking_lines(landing_zone.rows(), warehouse.products, rules),
        DAY_UNIT_KEYS,
    )

    def upsert_batch(txn: Store, batch_df: DataFrame, scratch: ScratchDir) -> None:
        upsert(txn, LIVE_BOOKINGS, scratch.hold(batch_df))

    return StreamSink(store, LIVE_BOOKINGS, landing_zone, rules).start(
        daily_totals, "update", upsert_batch, every
    )


def follow_revenue(
    store: Store,
    warehouse: Warehouse,
    *,
    landing: str,
    every: str | None = None,
    rules: Rules = STANDARD_RULES
) -> StreamingQuery:
    """Start a stream that updates daily revenue by unit and flag from invoice lines arriving in ``landing``.

    The case master is too large to broadcast, and a streaming join would be skewed, sending all lines of a
    standing case to one task. Instead, the case flags are materialized once at startup, bucketed by case.
    Each batch is pre-aggregated per case, shuffled to match those buckets, and added to the stored totals.
    """
    landing_zone = LandingZone(store.spark, INVOICE_LINES, landing)
    sink = StreamSink(store, LIVE_REVENUE, landing_zone, rules)
    flags = case_flags(warehouse.cases, rules)
    flags = ScratchDir(store.spark, "case-flags").hold_bucketed(
        flags, CASE, bucket_count(warehouse.cases.select(CASE))
    )

    def accumulate_batch(txn: Store, batch_df: DataFrame, scratch: ScratchDir) -> None:
        case_totals = scratch.hold(invoiced(batch_df, *DAY_UNIT_KEYS, CASE))
        enriched = with_case_details(
            case_totals, prefilter_by_batch_keys(flags, case_totals, CASE)
        )
        upsert_additive(txn, LIVE_REVENUE, scratch.hold(split_revenue(enriched, rules)))

    invoice_lines = (
        landing_zone.rows()
        .filter(rules.reported())
        .select(*DAY_UNIT_KEYS, CASE, AMOUNT)
    )
    return sink.start(invoice_lines, "append", accumulate_batch, every)


def stream_bookings_daily(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Replay all booking lines through :func:`follow_bookings`, with restarts, and return the resulting mart."""
    store = Store(spark)
    warehouse = Warehouse(spark, data_dir)
    replay(
        warehouse,
        BOOKING_LINES,
        partial(follow_bookings, store, warehouse, rules=rules),
    )
    return store.read(LIVE_BOOKINGS)


def stream_revenue_l2ad(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Replay all invoice lines through :func:`follow_revenue`, with restarts, and return the resulting mart."""
    store = Store(spark)
    warehouse = Warehouse(spark, data_dir)
    replay(
        warehouse, INVOICE_LINES, partial(follow_revenue, store, warehouse, rules=rules)
    )
    return store.read(LIVE_REVENUE)
