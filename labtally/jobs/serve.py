"""Serve dashboard requests from the published marts without scanning the fact tables.

Each card's mart is read independently. If a mart is missing, corrupt or incomplete for the date range, a
warning is logged and its cards are null. There is no fallback source, and the other cards are still served.
"""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import DAY, TAB
from labtally.functions.calendar import (
    RANGES,
    validate_range_name,
    explode_date_range,
    resolve_reporting_period,
)
from labtally.jobs.publish import RELEASES, build_case_marts, build_ops_marts
from labtally.operators.metrics import (
    ALL_CARD_METRICS,
    BOOKINGS,
    CARD_METRICS,
    STATUS_METRICS,
    OTD,
    QUALITY,
    REMAKE,
    REVENUE,
    TAT,
    Metric,
    unpivot_to_cards,
    with_target_status,
)
from labtally.operators.ranges import earliest_window_start, aggregate_daily_by_window
from labtally.operators.tabs import tab_filter, aggregate_by_tab
from labtally.operators.totals import sum_measures, union_by_name
from labtally.plans.marts.bookings import (
    BOOKINGS_MART,
    read_attributed_booking_lines,
    aggregate_daily_bookings,
)
from labtally.plans.marts.feeds import REVENUE_MART
from labtally.plans.marts.operations import (
    OTD_MART,
    REMAKE_MART,
    TAT_MART,
    CaseMart,
    aggregate_daily_deliveries,
    read_scorecard_shipments,
)
from labtally.plans.scorecard.cards import evaluate_window_totals
from labtally.plans.scorecard.profiles import select_revenue_measure
from labtally.rules import DEFAULT_AS_OF, STANDARD_RULES, Rules
from labtally.session import parallel_map
from labtally.sources.provenance import publish
from labtally.sources.schema import Fact, Mart
from labtally.sources.scratch import ScratchDir
from labtally.sources.store import NotPublished, Store
from labtally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CARD_MARTS = {
    REVENUE.name: REVENUE_MART,
    OTD.name: OTD_MART,
    QUALITY.name: REMAKE_MART,
    TAT.name: TAT_MART,
    BOOKINGS.name: BOOKINGS_MART,
    REMAKE.name: REMAKE_MART,
}


def serve_daily_rows(
    store: Store,
    warehouse: Warehouse,
    *,
    card: str = OTD.name,
    tab_key: str,
    first: date,
    last: date,
) -> DataFrame:
    """Return a card's daily mart rows for one tab and date range. Partitions for other months are pruned."""
    if card not in CARD_MARTS:
        raise ValueError(f"unknown card {card!r}; expected one of {sorted(CARD_MARTS)}")
    tab_predicate = tab_filter(warehouse.tabs, tab_key)
    return store.read_range(CARD_MARTS[card], first, last).filter(tab_predicate)


def serve_scorecard(
    store: Store,
    warehouse: Warehouse,
    *,
    first: date | None = None,
    last: date | None = None,
    as_of: date = DEFAULT_AS_OF,
    all_cards: bool = False,
) -> DataFrame:
    """Return one row per tab and card from the published marts, for a date range or the month before ``as_of``.

    ``source_ok`` indicates whether the card's mart could be read. ``all_cards`` adds bookings and remake rate.
    """
    metrics = ALL_CARD_METRICS if all_cards else CARD_METRICS
    period = resolve_reporting_period(first, last, as_of)
    daily, served_through = _load_daily_tab_totals(
        store, warehouse.tabs, metrics, *period
    )
    cards = unpivot_to_cards(
        sum_measures(union_by_name(daily, warehouse.tabs.select(TAB)), [TAB]),
        [TAB],
        metrics,
    ).drop("card")
    return _mask_unavailable_values(cards, served_through >= period[1], "metric_value")


def board_from_marts(
    store: Store,
    warehouse: Warehouse,
    *,
    as_of: date,
    rules: Rules = STANDARD_RULES,
    strict: bool = False,
) -> DataFrame:
    """Return every tab, range and card for an as-of date from the published marts, with its target status.

    A card whose mart can't be read through the card's end date keeps its dates and cut point, and has
    ``source_ok`` set to false. With ``strict``, the request fails instead.
    """
    first = earliest_window_start(as_of)
    daily, served_through = _load_daily_tab_totals(
        store, warehouse.tabs, ALL_CARD_METRICS, first, as_of, strict
    )
    totals = aggregate_daily_by_window(
        daily, warehouse.tabs, as_of, RANGES, rules.calendar
    )
    cards = evaluate_window_totals(totals, warehouse.targets, ALL_CARD_METRICS)
    return _mask_unavailable_values(
        cards, served_through >= F.col("end_date"), "metric_value", "status"
    )


def heat_map_from_marts(
    store: Store,
    warehouse: Warehouse,
    *,
    active_range: str = "month",
    first: date,
    last: date,
) -> DataFrame:
    """Return one heat map cell per tab, calendar day and ratio metric, evaluated against the active range's targets.

    A day without cases keeps its cell and its cut point, with a ``case_count`` of 0. If the published mart
    can't be read, ``case_count`` is null as well.
    """
    validate_range_name(active_range)
    period = resolve_reporting_period(first, last, as_of=last)
    daily, served_through = _load_daily_tab_totals(
        store, warehouse.tabs, STATUS_METRICS, *period
    )
    totals = sum_measures(
        union_by_name(
            daily,
            warehouse.tabs.select(TAB, explode_date_range(first, last).alias(DAY)),
        ),
        [TAB, DAY],
    )
    cells = unpivot_to_cards(totals, [TAB, DAY], STATUS_METRICS).withColumn(
        "range_name", F.lit(active_range)
    )
    case_count = F.when(
        served_through >= F.col(DAY), F.zeroifnull("card.denominator")
    ).alias("case_count")
    return with_target_status(cells, warehouse.targets).select(
        TAB, DAY, "metric", "metric_value", case_count, "cut_point", "status"
    )


def serve_query(store: Store, *, sql: str) -> DataFrame:
    """Run a Spark SQL query over the published marts. Temp views of rolled-back marts are dropped."""
    for table in chain.from_iterable(RELEASES.values()):
        try:
            store.read(table).createOrReplaceTempView(table.name)
        except NotPublished:
            store.spark.catalog.dropTempView(table.name)
    return store.spark.sql(sql)


def mart_range_read(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    tab_key: str = "other",
    first: date = date(2025, 6, 1),
    last: date = date(2026, 5, 31),
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Publish the OTD mart and return its daily rows for one tab and date range."""
    store = Store(spark, output)
    warehouse = Warehouse(spark, data_dir)
    publish(
        store,
        {
            OTD_MART: aggregate_daily_deliveries(
                read_scorecard_shipments(warehouse, rules)
            )
        },
        warehouse,
        rules,
    )
    return serve_daily_rows(store, warehouse, tab_key=tab_key, first=first, last=last)


def serve_heat_map(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    active_range: str = "year",
    first: date = date(2026, 1, 1),
    last: date = date(2026, 6, 8),
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Publish the three case marts and serve the heat map from them."""
    store = Store(spark, output)
    warehouse = Warehouse(spark, data_dir)
    with ScratchDir(spark, "publish") as scratch:
        publish(store, build_case_marts(warehouse, rules, scratch), warehouse, rules)
    return heat_map_from_marts(
        store, warehouse, active_range=active_range, first=first, last=last
    )


def serve_board(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Simulate outages in a scratch store: serve the board with all marts, then without the bookings or remake mart."""
    store = Store(spark)
    warehouse = Warehouse(spark, data_dir)
    with ScratchDir(spark, "publish") as scratch:
        bookings = {
            BOOKINGS_MART: aggregate_daily_bookings(
                read_attributed_booking_lines(warehouse, rules)
            )
        }
        store.write_all(build_ops_marts(warehouse, rules, scratch) | bookings)

    def serve_without_mart(missing_mart: str) -> DataFrame:
        snapshot = store.snapshot()
        snapshot.withdraw(
            *(mart for card, mart in CARD_MARTS.items() if card == missing_mart)
        )
        board = board_from_marts(snapshot, warehouse, as_of=as_of, rules=rules)
        return board.select(F.lit(missing_mart).alias("lost_mart"), "*")

    return union_by_name(
        *parallel_map(spark, serve_without_mart, ["none", BOOKINGS.name, REMAKE.name])
    )


def scorecard_source_outage(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Simulate an outage: serve last month's scorecard from a scratch store without the turnaround mart."""
    store = Store(spark)
    warehouse = Warehouse(spark, data_dir)
    with ScratchDir(spark, "publish") as scratch:
        marts = build_ops_marts(warehouse, rules, scratch)
        store.write_all(
            {table: df for table, df in marts.items() if table is not TAT_MART}
        )
    return serve_scorecard(store, warehouse, as_of=as_of)


def _load_daily_tab_totals(
    store: Store,
    tabs: DataFrame,
    metrics: Sequence[Metric],
    first: date,
    last: date,
    strict: bool = False,
) -> tuple[DataFrame, Column]:
    """Return measures per tab and day, and a column mapping ``metric`` to its mart's last available date, if any.

    The totals are collected eagerly so that read failures surface here. Each mart has at most ten rows per day.
    """
    store = store.snapshot()

    def collect_totals(mart: Mart | Fact) -> tuple[DataFrame, date | None]:
        try:
            end = (
                last
                if strict
                else min(last, store.unfinished_from(mart) - timedelta(days=1))
            )
            if end < last:
                log.warning(
                    "%s isn't finished beyond %s, so cards that reach further stay empty",
                    mart.name,
                    end,
                )
            totals = aggregate_by_tab(
                [_select_measures(mart, store.read_range(mart, first, end))],
                tabs,
                [DAY],
            )
            return store.spark.createDataFrame(totals.toArrow()), end
        except (NotPublished, PySparkException, Py4JJavaError) as error:
            if strict:
                raise
            log.warning(
                "%s can't be read, so its cards stay empty: %s", mart.name, error
            )
            return (
                aggregate_by_tab(
                    [_select_measures(mart, mart.empty(store.spark))], tabs, [DAY]
                ),
                None,
            )

    marts = list(dict.fromkeys(CARD_MARTS[metric.name] for metric in metrics))
    totals, end_dates = zip(
        *parallel_map(store.spark, collect_totals, marts), strict=True
    )
    map_args = [
        F.lit(arg)
        for metric in metrics
        for arg in (metric.name, end_dates[marts.index(CARD_MARTS[metric.name])])
    ]
    return union_by_name(*totals), F.create_map(*map_args)[F.col("metric")].cast("date")


def _select_measures(mart: Mart | Fact, df: DataFrame) -> DataFrame:
    if isinstance(mart, CaseMart):
        return mart.to_totals(df)
    return select_revenue_measure(df) if mart is REVENUE_MART else df


def _mask_unavailable_values(
    cards: DataFrame, source_ok: Column, *value_columns: str
) -> DataFrame:
    source_ok = F.coalesce(source_ok, F.lit(False))
    return cards.withColumns(
        {
            **{name: F.when(source_ok, F.col(name)) for name in value_columns},
            "source_ok": source_ok,
        }
    )
