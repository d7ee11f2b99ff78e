"""Streaming job that tracks each day's cumulative on-time rate by shipment load hour.

The rate drifts as shipments load, which is why ratios for the longer ranges end at the last business day.

A case-day is counted in the hour of its earliest qualifying load. Batches can arrive out of order, so a later
batch may contain an earlier hour. The stream therefore stores two hours per case-day: its earliest load and
its earliest on-time load. Each batch is converted to deltas, -1 at a case-day's old hour and +1 at its new
one, which are applied to the affected monthly partitions of the trace.
"""

from collections import Counter
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labtally.columns import CASE, CASE_DAY_KEYS, DAY, DAY_UNIT_TYPES
from labtally.functions.calendar import in_dates, get_month_starts, utc_hour
from labtally.functions.numbers import ratio
from labtally.operators.case_days import filter_scorecard_shipments, is_otd_eligible
from labtally.operators.joins import split_by_bloom_filter
from labtally.operators.totals import sum_measures, union_by_name
from labtally.rules import SCORECARD_RULES, STANDARD_RULES, Rules
from labtally.session import run_in_parallel
from labtally.sources.schema import Fact, Mart
from labtally.sources.scratch import ScratchDir
from labtally.sources.store import Store, collect_days
from labtally.sources.warehouse import SHIPMENTS, Warehouse
from labtally.streaming.runner import StreamSink, LandingZone, replay

HOUR = "load_hour"

OTD_TRACE = Mart(
    "live_otd_trace",
    {
        DAY: "date",
        HOUR: "timestamp",
        "shipped_so_far": "bigint",
        "on_time_so_far": "bigint",
        "otd_so_far": "double",
    },
    rules=SCORECARD_RULES,
)
FIRST_LOADS = Fact(
    "live_otd_first_loads",
    {**DAY_UNIT_TYPES, CASE: "string", "shipped": "timestamp", "on_time": "timestamp"},
)
# Each batch appends its changed load hours. Beyond this many appends, a month is compacted to one row per case-day.
APPENDS_PER_FOLD = 16

_COUNT_COLUMNS = ("shipped", "on_time")


def follow_intraday_otd(
    store: Store,
    warehouse: Warehouse,
    *,
    landing: str,
    every: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> StreamingQuery:
    """Start a stream that updates the lab-wide hourly OTD trace from shipments arriving in ``landing``."""
    landing_zone = LandingZone(store.spark, SHIPMENTS, landing)
    sink = StreamSink(store, OTD_TRACE, landing_zone, rules)
    store.note(FIRST_LOADS)
    deliveries = filter_scorecard_shipments(
        landing_zone.rows().filter(is_otd_eligible()), warehouse.accounts, rules
    )
    return sink.start(
        deliveries.select(*CASE_DAY_KEYS, "is_on_time_delivery", "loaded_at"),
        "append",
        _process_batch,
        every,
    )


def stream_intraday_otd(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Replay all shipments through :func:`follow_intraday_otd`, with restarts, and return the resulting trace."""
    store = Store(spark)
    warehouse = Warehouse(spark, data_dir)
    replay(
        warehouse,
        SHIPMENTS,
        partial(follow_intraday_otd, store, warehouse, rules=rules),
    )
    return store.read(OTD_TRACE)


def _process_batch(store: Store, deliveries: DataFrame, scratch: ScratchDir) -> None:
    hour = utc_hour("loaded_at")
    loads = deliveries.select(
        *CASE_DAY_KEYS, hour, F.when(F.col("is_on_time_delivery"), hour)
    ).toDF(*FIRST_LOADS.columns)
    load_hours = scratch.hold(
        loads.select(DAY, F.col("shipped").alias(HOUR)).distinct()
    )
    if not (days := collect_days(load_hours)):
        return
    months = get_month_starts(days)
    existing, _ = split_by_bloom_filter(
        store.read_months(FIRST_LOADS, months).filter(in_dates(DAY, days)),
        loads,
        CASE_DAY_KEYS,
    )
    merged = _get_earliest_loads(
        union_by_name(
            existing.withColumns(
                {f"old_{column}": F.col(column) for column in _COUNT_COLUMNS}
            ),
            loads,
        )
    )
    changed_loads = scratch.hold(
        merged.filter("NOT (shipped <=> old_shipped AND on_time <=> old_on_time)")
    )

    trace = _to_cumulative_trace(
        union_by_name(
            _to_hourly_increments(store.read_months(OTD_TRACE, months)),
            _compute_count_deltas(changed_loads),
            load_hours,
        )
    )
    run_in_parallel(
        store.spark,
        lambda: store.write_partitions(OTD_TRACE, trace),
        lambda: _save_first_loads(store, changed_loads, months),
    )


def _save_first_loads(
    store: Store, changed_loads: DataFrame, months: Collection[date]
) -> None:
    store.append(FIRST_LOADS, changed_loads)
    append_counts = Counter(store.partitions(FIRST_LOADS))
    if months_to_compact := [
        month for month in months if append_counts[str(month)] > APPENDS_PER_FOLD
    ]:
        store.write_partitions(
            FIRST_LOADS,
            _get_earliest_loads(store.read_months(FIRST_LOADS, months_to_compact)),
        )


def _get_earliest_loads(loads: DataFrame) -> DataFrame:
    return loads.groupBy(*CASE_DAY_KEYS).agg(
        *(F.min(column).alias(column) for column in loads.drop(*CASE_DAY_KEYS).columns)
    )


def _compute_count_deltas(changed_loads: DataFrame) -> DataFrame:
    def make_delta(hour_column: str, shipped: int = 0, on_time: int = 0) -> Column:
        return F.struct(
            F.col(hour_column).alias(HOUR),
            F.lit(shipped).alias("shipped"),
            F.lit(on_time).alias("on_time"),
        )

    decrements = make_delta("old_shipped", shipped=-1), make_delta(
        "old_on_time", on_time=-1
    )
    increments = make_delta("shipped", shipped=1), make_delta("on_time", on_time=1)
    return changed_loads.select(
        DAY, F.inline(F.array(*decrements, *increments))
    ).filter(F.isnotnull(HOUR))


def _to_hourly_increments(trace: DataFrame) -> DataFrame:
    """Convert a trace's cumulative counts to hourly increments."""
    window = Window.partitionBy(DAY).orderBy(HOUR)
    increments = [
        F.col(f"{column}_so_far") - F.lag(f"{column}_so_far", default=0).over(window)
        for column in _COUNT_COLUMNS
    ]
    return trace.select(DAY, HOUR, *increments).toDF(DAY, HOUR, *_COUNT_COLUMNS)


def _to_cumulative_trace(increments: DataFrame) -> DataFrame:
    window = Window.partitionBy(DAY).orderBy(HOUR)
    shipped, on_time = (
        F.sum(F.zeroifnull(column)).over(window) for column in _COUNT_COLUMNS
    )
    trace = sum_measures(increments, [DAY, HOUR]).select(
        DAY, HOUR, shipped, on_time, ratio(on_time, shipped)
    )
    return trace.toDF(*OTD_TRACE.columns)
