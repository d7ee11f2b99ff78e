"""Publish the daily marts in five releases, each verified by reading back its output.

A release validates all of its source files before writing, and writes only its own tables. The tables are
committed atomically once all are complete, so a failed run leaves the previous release available.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import DAY, L1, L2, MONTH, TAB
from labtally.functions.calendar import month_start
from labtally.functions.numbers import to_money_or_zero, rounded_ratio, weighted_mean
from labtally.functions.text import is_not_blank
from labtally.jobs.merge import record_load_watermark
from labtally.operators.case_days import filter_unit_shipments
from labtally.operators.case_master import case_flags, find_multi_flag_cases
from labtally.operators.metrics import BOOKINGS, OTD, QUALITY, REVENUE, TAT, values
from labtally.operators.tabs import fill_missing_tabs, aggregate_by_tab
from labtally.operators.totals import filter_sources, merge_source_totals, union_by_name
from labtally.plans.marts.analog_digital import (
    SPLIT_BOOKINGS_MART,
    SPLIT_HEALTH_MART,
    SPLIT_MARTS,
    SPLIT_REVENUE_MART,
    build_split_mart_rows,
    build_split_health,
    aggregate_invoices_by_flag,
)
from labtally.plans.marts.bookings import (
    BOOKINGS_MART,
    read_attributed_booking_lines,
    aggregate_daily_bookings,
)
from labtally.plans.marts.feeds import (
    OTD_SNAPSHOT,
    REVENUE_MART,
    REVENUE_SNAPSHOT,
    TAT_SNAPSHOT,
)
from labtally.plans.marts.operations import (
    ALL_SEGMENT_REMAKE_MART,
    CASE_MARTS,
    OTD_MART,
    REMAKE_MART,
    TAT_MART,
    daily_case_totals,
    aggregate_daily_remakes,
    read_scorecard_shipments,
)
from labtally.plans.marts.parents import (
    PARENT_DELIVERY_MART,
    PARENT_MONEY_MART,
    aggregate_daily_parent_deliveries,
    aggregate_daily_parent_money,
    parent_metric_columns,
)
from labtally.plans.scorecard.profiles import PROFILES
from labtally.rules import STANDARD_RULES, Rules
from labtally.sources.provenance import publish, require_matching_rules
from labtally.sources.schema import Table
from labtally.sources.scratch import ScratchDir
from labtally.sources.store import Store
from labtally.sources.warehouse import FLAG_CHANGES, Warehouse

log = logging.getLogger(__name__)

FLAG_REPORT = Table(
    "analog_digital_flag_report", {"cases_with_several_flags": "bigint"}
)

RELEASES = {
    "ops": (*CASE_MARTS, REVENUE_MART),
    "l2": (OTD_SNAPSHOT, TAT_SNAPSHOT, BOOKINGS_MART),
    "analog_digital": (*SPLIT_MARTS, FLAG_REPORT),
    "snapshot": (REVENUE_SNAPSHOT, ALL_SEGMENT_REMAKE_MART),
    "l1": (PARENT_MONEY_MART, PARENT_DELIVERY_MART),
}

_MAIN_MEASURES = ("shipped_case_count", "tat_sum", "revenue", "bookings")


def roll_back(store: Store, *, release: str) -> None:
    """Unpublish only the tables of the given release: "ops", "l2", "analog_digital", "snapshot" or "l1"."""
    store.withdraw(*_get_release_tables(release))


def release_inventory(
    store: Store, *, releases: Sequence[str] = tuple(RELEASES)
) -> DataFrame:
    """Return the row count and main measure total for each mart in the given releases.

    Both are null for a mart that isn't ``readable`` because it is rolled back, incomplete or not yet published.
    """
    store = store.snapshot()

    def summarize_mart(mart: Table) -> DataFrame:
        is_readable = store.has(mart) and store.unfinished_from(mart) == date.max
        measure = next(name for name in _MAIN_MEASURES if name in mart.columns)
        return (store.read(mart) if is_readable else mart.empty(store.spark)).agg(
            F.lit(mart.name).alias("mart"),
            F.lit(is_readable).alias("readable"),
            F.when(F.lit(is_readable), F.count("*")).alias("row_count"),
            F.when(F.lit(is_readable), to_money_or_zero(F.sum(measure))).alias(
                "measure_total"
            ),
        )

    return union_by_name(
        *(
            summarize_mart(table)
            for release in releases
            for table in _get_release_tables(release)
            if table is not FLAG_REPORT
        )
    )


def published_folders(store: Store, *, table: str) -> list[str]:
    """List a table's data folders for non-Spark readers. The list is empty if the table isn't published."""
    return store.folders(Table(table, {}))


def superseded_folders(store: Store) -> list[str]:
    """List folders that no table references. Those older than your longest job or query are safe to delete."""
    return store.superseded()


def build_case_marts(
    warehouse: Warehouse, rules: Rules, scratch: ScratchDir
) -> dict[Table, DataFrame]:
    """Build the three case marts in a single pass over the shipments."""
    daily_totals = scratch.hold(
        daily_case_totals(read_scorecard_shipments(warehouse, rules))
    )
    return {mart: mart.from_totals(daily_totals) for mart in CASE_MARTS}


def build_ops_marts(
    warehouse: Warehouse, rules: Rules, scratch: ScratchDir
) -> dict[Table, DataFrame]:
    """Build the four marts used by the scorecard."""
    return {
        REVENUE_MART: REVENUE_MART.shape(warehouse.revenue_feed)
    } | build_case_marts(warehouse, rules, scratch)


def publish_ops_release(store: Store, warehouse: Warehouse, rules: Rules) -> None:
    """Publish the same marts as :func:`publish_ops_marts`, without the verification query."""
    with ScratchDir(store.spark, "publish") as scratch:
        publish(store, build_ops_marts(warehouse, rules, scratch), warehouse, rules)


def publish_ops_marts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Publish the revenue, OTD, turnaround and remake marts and return lab-wide monthly totals."""
    store = Store(spark, output)
    publish_ops_release(store, Warehouse(spark, data_dir), rules)
    sources = [
        store.read(REVENUE_MART),
        *(mart.to_totals(store.read(mart)) for mart in CASE_MARTS),
    ]
    return _aggregate_monthly(sources).select(
        MONTH,
        REVENUE.value(),
        OTD.denominator.alias("shipped"),
        OTD.percent(2).alias("otd_pct"),
        TAT.rounded(2).alias("tat_days"),
        QUALITY.percent(2).alias("quality_pct"),
    )


def publish_l2_marts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Publish the OTD and turnaround snapshots and the bookings mart, and return monthly metrics per unit."""
    store = Store(spark, output)
    _publish_l2_release(store, Warehouse(spark, data_dir), rules, beside={})
    return _aggregate_monthly(_read_l2_measures(store), L2).select(
        MONTH,
        L2,
        OTD.percent(1).alias("otd_pct"),
        TAT.rounded(2).alias("tat_days"),
        BOOKINGS.value(),
    )


def publish_analog_digital_marts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Publish the three analog/digital marts and return monthly metrics per unit across all flags.

    Flags come from the case master; ``refresh_analog_digital`` applies corrections. The number of
    cases with multiple flags is logged and published with the marts.
    ``tat_days`` weights the daily means by case count, which approximates the row-level mean.
    """
    store = Store(spark, output)
    warehouse = Warehouse(spark, data_dir).reading({FLAG_CHANGES: None})
    flags = case_flags(warehouse.cases, rules)
    with ScratchDir(spark, "publish") as scratch:
        health, invoices, flag_report = scratch.hold_together(
            build_split_health(warehouse.shipments, flags, rules),
            aggregate_invoices_by_flag(warehouse.invoice_lines, flags, rules),
            find_multi_flag_cases(warehouse.cases)
            .groupBy()
            .count()
            .toDF(*FLAG_REPORT.columns),
        )
        table_dfs = build_split_mart_rows(health, invoices, rules) | {
            FLAG_REPORT: flag_report
        }
        publish(store, table_dfs, warehouse, rules)
    (multi_flag_count,) = store.read(FLAG_REPORT).first()
    log.log(
        logging.WARNING if multi_flag_count else logging.INFO,
        "cases with more than one flag: %d",
        multi_flag_count,
    )
    return _build_analog_digital_check(store)


def publish_snapshot_marts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Publish the snapshot profile's five marts and return the month-end table for every month.

    Three belong to the "l2" release. The other two form the "snapshot" release: the second revenue feed
    and the remake mart covering all accounts.
    """
    store = Store(spark, output)
    warehouse = Warehouse(spark, data_dir)
    snapshot_marts = {
        REVENUE_SNAPSHOT: warehouse.snapshot_revenue_feed,
        ALL_SEGMENT_REMAKE_MART: aggregate_daily_remakes(
            filter_unit_shipments(warehouse.shipments, rules)
        ),
    }
    _publish_l2_release(store, warehouse, rules, beside=snapshot_marts)
    return month_end_tables(store, warehouse)


def month_end_tables(store: Store, warehouse: Warehouse) -> DataFrame:
    """Compute snapshot profile metrics from the published marts for all ten tabs in each month with data."""
    store = store.snapshot()
    remakes = REMAKE_MART.to_totals(store.read(ALL_SEGMENT_REMAKE_MART))
    sources = filter_sources(
        [*_read_l2_measures(store), store.read(REVENUE_SNAPSHOT), remakes],
        F.isnotnull(DAY),
    )
    totals = fill_missing_tabs(
        aggregate_by_tab(sources, warehouse.tabs, [month_start()]),
        warehouse.tabs,
        MONTH,
    )
    return totals.select(MONTH, TAB, "tab_pos", *values(PROFILES["snapshot"].metrics))


def publish_l1_marts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Publish the two top-level marts and the remake mart, and return monthly metrics per top-level unit.

    The remake mart belongs to the "ops" release, so ``rules`` must match that release if it is published.
    """
    store = Store(spark, output)
    warehouse = Warehouse(spark, data_dir)
    require_matching_rules(
        store, [mart for mart in (OTD_MART, TAT_MART) if store.has(mart)], rules
    )
    table_dfs = {
        PARENT_MONEY_MART: aggregate_daily_parent_money(warehouse.invoice_lines, rules),
        PARENT_DELIVERY_MART: aggregate_daily_parent_deliveries(
            warehouse.shipments, rules
        ),
        REMAKE_MART: aggregate_daily_remakes(
            read_scorecard_shipments(warehouse, rules)
        ),
    }
    publish(store, table_dfs, warehouse, rules)
    return l1_cards_from_marts(store)


def l1_cards_from_marts(
    store: Store, *, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Compute each top-level unit's monthly metrics, including quality, from the published marts for a date range.

    Quality is aggregated from the unit's rows in the remake mart. Unlike the other metrics, it therefore omits
    the excluded segment and counts a case once for each unit in which it ships.
    """
    store = store.snapshot()
    financials, deliveries, remakes = (
        store.read_range(mart, first, last) for mart in (*RELEASES["l1"], REMAKE_MART)
    )
    sources = filter_sources(
        [financials, deliveries, REMAKE_MART.to_totals(remakes)], is_not_blank(L1)
    )
    return merge_source_totals(sources, [month_start(), L1]).select(
        MONTH,
        L1,
        *parent_metric_columns(),
        QUALITY.denominator.alias("quality_shipped"),
        "lab_faults",
        QUALITY.value(),
    )


def _get_release_tables(release: str) -> Sequence[Table]:
    if release not in RELEASES:
        raise ValueError(
            f"unknown release {release!r}; expected one of {sorted(RELEASES)}"
        )
    return RELEASES[release]


def _publish_l2_release(
    store: Store, warehouse: Warehouse, rules: Rules, beside: dict[Table, DataFrame]
) -> None:
    table_dfs = {
        OTD_SNAPSHOT: warehouse.otd_feed,
        TAT_SNAPSHOT: warehouse.tat_feed,
        BOOKINGS_MART: aggregate_daily_bookings(
            read_attributed_booking_lines(warehouse, rules)
        ),
    }
    with store.change() as draft:
        publish(draft, table_dfs | beside, warehouse, rules)
        record_load_watermark(draft, warehouse.booking_lines)


def _read_l2_measures(store: Store) -> list[DataFrame]:
    otd, tat, bookings = map(store.read, RELEASES["l2"])
    return [OTD_MART.to_totals(otd), TAT_MART.to_totals(tat), bookings]


def _build_analog_digital_check(store: Store) -> DataFrame:
    shipped_count = F.col("shipped_case_count")
    monthly_health = (
        store.read(SPLIT_HEALTH_MART)
        .groupBy(month_start().alias(DAY), L2)
        .agg(
            F.sum(shipped_count).cast("bigint").alias("shipped"),
            F.sum("on_time_case_count").cast("bigint").alias("on_time"),
            F.sum("remake_case_count").cast("bigint").alias("remakes"),
            weighted_mean(
                F.col("avg_tat_business_days"), F.greatest(shipped_count, F.lit(1))
            ).alias("tat_days"),
        )
    )
    return _aggregate_monthly(
        [
            monthly_health,
            store.read(SPLIT_REVENUE_MART),
            store.read(SPLIT_BOOKINGS_MART),
        ],
        L2,
    ).select(
        MONTH,
        L2,
        "shipped",
        rounded_ratio(F.col("on_time") * 100, "shipped", 1).alias("otd_pct"),
        rounded_ratio(F.col("remakes") * 100, "shipped", 1).alias("remake_pct"),
        *values([REVENUE, BOOKINGS]),
        "tat_days",
    )


def _aggregate_monthly(sources: list[DataFrame], *extra_keys: str) -> DataFrame:
    return merge_source_totals(
        filter_sources(sources, F.isnotnull(DAY) & is_not_blank(L2)),
        [month_start(), *extra_keys],
    )
