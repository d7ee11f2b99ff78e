"""Streaming distinct case counts for the daily OTD mart and the live cards.

A case's shipments can span any number of micro-batches. Stateful deduplication therefore emits only the
first occurrence of each case-day per count column, so distinct counts reduce to simple sums.
The state key includes the case, which avoids skew from high-volume days or business units.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labtally.columns import CASE_DAY_KEYS, DAY, DAY_UNIT_KEYS, L2, TAB
from labtally.operators.case_days import (
    case_count_indicators,
    filter_scorecard_shipments,
    is_otd_eligible,
    is_tat_eligible,
)
from labtally.operators.metrics import (
    RATIO_CARD_METRICS,
    unpivot_to_cards,
    with_target_status,
)
from labtally.operators.ranges import LIVE_RANGES, in_any_window, aggregate_by_window
from labtally.operators.totals import sum_measures, union_by_name
from labtally.plans.marts.operations import OTD_MART
from labtally.rules import DEFAULT_AS_OF, SCORECARD_RULES, STANDARD_RULES, Rules
from labtally.sources.schema import Mart, Table
from labtally.sources.scratch import ScratchDir
from labtally.sources.store import Store
from labtally.sources.updates import upsert
from labtally.sources.warehouse import SHIPMENTS, Warehouse
from labtally.streaming.runner import StreamSink, LandingZone, replay

LIVE_OTD = Mart("live_otd_daily", OTD_MART.columns, rules=SCORECARD_RULES)
LIVE_CARDS = Table(
    "live_cards",
    {
        TAB: "string",
        "range_name": "string",
        "metric": "string",
        "metric_value": "double",
        "cut_point": "decimal(18,4)",
        "status": "string",
        "as_of": "date",
    },
    partition="as_of",
    rules=SCORECARD_RULES,
)

_CARD_COUNTS = (
    "otd_shipped",
    "otd_on_time",
    "tat_cases",
    "remake_shipped",
    "lab_faults",
)


def emit_first_occurrences(
    shipments: DataFrame, count_columns: Sequence[str]
) -> DataFrame:
    """Emit a row when a case-day first qualifies for a count column, with 1 in that column and 0 in the others."""
    indicators = case_count_indicators()
    exploded = F.posexplode(
        F.array(*(indicators[column] for column in count_columns))
    ).alias("entered", "mark")
    deduplicated = (
        shipments.select(*CASE_DAY_KEYS, exploded)
        .filter("mark = 1")
        .drop("mark")
        .dropDuplicates()
    )
    one_hot = [
        (F.col("entered") == index).cast("int").alias(column)
        for index, column in enumerate(count_columns)
    ]
    return deduplicated.select(*DAY_UNIT_KEYS, *one_hot)


def follow_otd(
    store: Store,
    warehouse: Warehouse,
    *,
    landing: str,
    every: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> StreamingQuery:
    """Start a stream that updates the daily OTD mart from shipments arriving in ``landing``."""
    landing_zone = LandingZone(store.spark, SHIPMENTS, landing)
    shipments = filter_scorecard_shipments(
        landing_zone.rows().filter(is_otd_eligible()), warehouse.accounts, rules
    )
    daily_totals = OTD_MART.from_totals(
        sum_measures(
            emit_first_occurrences(shipments, OTD_MART.measures), DAY_UNIT_KEYS
        )
    )

    def upsert_batch(txn: Store, batch_df: DataFrame, scratch: ScratchDir) -> None:
        upsert(txn, LIVE_OTD, scratch.hold(batch_df))

    return StreamSink(store, LIVE_OTD, landing_zone, rules).start(
        daily_totals, "update", upsert_batch, every
    )


def follow_cards(
    store: Store,
    warehouse: Warehouse,
    *,
    landing: str,
    as_of: date = DEFAULT_AS_OF,
    every: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> StreamingQuery:
    """Start a stream that updates the Day and Week ratio cards for ``as_of`` from shipments in ``landing``.

    State is limited to that week's shipments. Each as-of date has its own output partition and checkpoint.
    """
    landing_zone = LandingZone(store.spark, SHIPMENTS, landing)
    shipments = filter_scorecard_shipments(
        landing_zone.rows().filter(in_any_window(as_of, LIVE_RANGES)),
        warehouse.accounts,
        rules,
    )
    turnaround = shipments.filter(is_tat_eligible()).select(
        *DAY_UNIT_KEYS, F.col("tat_business_days").alias("tat_sum")
    )
    daily_totals = sum_measures(
        union_by_name(emit_first_occurrences(shipments, _CARD_COUNTS), turnaround),
        [DAY, L2],
    )

    def write_cards(txn: Store, batch_df: DataFrame, _scratch: ScratchDir) -> None:
        totals = aggregate_by_window(
            [batch_df], warehouse.tabs, as_of, LIVE_RANGES, rules.calendar
        )
        cards = with_target_status(
            unpivot_to_cards(totals, [TAB, "range_name"], RATIO_CARD_METRICS),
            warehouse.targets,
        )
        txn.write_partitions(LIVE_CARDS, cards.withColumn("as_of", F.lit(as_of)))

    return StreamSink(store, LIVE_CARDS, landing_zone, rules, f"stream-{as_of}").start(
        daily_totals, "complete", write_cards, every
    )


def stream_otd_daily(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Replay all shipments through :func:`follow_otd`, with restarts, and return the resulting mart."""
    store = Store(spark)
    warehouse = Warehouse(spark, data_dir)
    replay(warehouse, SHIPMENTS, partial(follow_otd, store, warehouse, rules=rules))
    return store.read(LIVE_OTD)


def stream_live_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Replay all shipments through :func:`follow_cards`, with restarts, and return the resulting cards."""
    store = Store(spark)
    warehouse = Warehouse(spark, data_dir)
    replay(
        warehouse,
        SHIPMENTS,
        partial(follow_cards, store, warehouse, as_of=as_of, rules=rules),
    )
    return store.read(LIVE_CARDS).drop("as_of")
