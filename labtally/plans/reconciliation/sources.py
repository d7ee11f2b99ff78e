"""Reconcile pairs of sources for the same measure to locate and explain discrepancies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import DAY, L2, MONTH, RECEIVED_DATE, TAB
from labtally.functions.calendar import month_start
from labtally.functions.numbers import to_money, to_money_or_zero, ratio
from labtally.functions.text import is_not_blank
from labtally.operators.case_days import (
    CASE_MEASURES,
    REMAKE_MEASURES,
    aggregate_case_days_with_all_segments,
    is_otd_eligible,
)
from labtally.operators.invoices import AMOUNT, invoiced
from labtally.operators.metrics import (
    CARD_METRICS,
    OTD,
    unpivot_to_card_pairs,
    card_value,
)
from labtally.operators.tabs import aggregate_by_tab
from labtally.operators.totals import filter_sources, merge_source_totals
from labtally.plans.marts.bookings import read_attributed_booking_lines
from labtally.plans.marts.operations import OTD_MART
from labtally.plans.scorecard.profiles import (
    select_revenue_measure,
    read_snapshot_feeds,
)
from labtally.rules import STANDARD_RULES, Rules
from labtally.sources.warehouse import Warehouse

_SNAPSHOT_ALIASES = {
    measure: f"snapshot_{measure}" for measure in ("revenue", *CASE_MEASURES)
}


def recon_profiles(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compare each tab's monthly metrics between the ops and snapshot profiles."""
    warehouse = Warehouse(spark, data_dir)
    case_days = aggregate_case_days_with_all_segments(
        warehouse.shipments, warehouse.accounts, rules
    )
    sources = [
        case_days.withColumnsRenamed(
            {
                f"all_{measure}": _SNAPSHOT_ALIASES[measure]
                for measure in REMAKE_MEASURES
            }
        ),
        select_revenue_measure(warehouse.revenue_feed),
        *(
            feed.withColumnsRenamed(_SNAPSHOT_ALIASES)
            for feed in read_snapshot_feeds(warehouse)
        ),
    ]
    monthly_totals = aggregate_by_tab(
        filter_sources(sources, rules.reported()), warehouse.tabs, [month_start()]
    )
    comparison = unpivot_to_card_pairs(
        monthly_totals, CARD_METRICS, "snapshot_"
    ).select(
        TAB,
        MONTH,
        "card.metric",
        card_value("card").alias("ops_value"),
        card_value("other").alias("snapshot_value"),
        (card_value("other") - card_value("card")).alias("gap"),
    )
    return comparison.dropna(how="all", subset=["ops_value", "snapshot_value"])


def recon_revenue_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two revenue feeds per unit and month, including rows with a missing date or unit."""
    warehouse = Warehouse(spark, data_dir)
    feeds = {
        "by_bu_revenue": warehouse.revenue_feed,
        "l2_revenue": warehouse.snapshot_revenue_feed,
    }
    sources = [
        select_revenue_measure(feed).withColumnRenamed("revenue", name)
        for name, feed in feeds.items()
    ]
    gap = to_money(to_money_or_zero("l2_revenue") - to_money_or_zero("by_bu_revenue"))
    return merge_source_totals(sources, [month_start(), L2]).select(
        MONTH,
        L2,
        *(to_money(name).alias(name) for name in feeds),
        gap.alias("gap"),
        (gap == 0).alias("ok"),
    )


def recon_revenue_snapshot(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compare the revenue feed with invoices per day and unit to detect missing, stale or duplicate nightly loads."""
    warehouse = Warehouse(spark, data_dir)
    sources = [
        warehouse.revenue_feed.select(DAY, L2, "revenue", F.lit(1).alias("feed_rows")),
        warehouse.invoice_lines.select(DAY, L2, AMOUNT, F.lit(1).alias("invoice_rows")),
    ]
    snapshot_revenue = to_money_or_zero("revenue")
    invoice_revenue = to_money_or_zero(AMOUNT)
    verdict = (
        F.when(F.isnull("feed_rows"), "no_snapshot")
        .when(F.isnull("invoice_rows"), "no_invoices")
        .when(snapshot_revenue != invoice_revenue, "differs")
        .otherwise("ok")
    )
    return merge_source_totals(
        filter_sources(sources, rules.reported() & is_not_blank(L2)), [DAY, L2]
    ).select(
        DAY,
        L2,
        snapshot_revenue.alias("snapshot_revenue"),
        invoice_revenue.alias("invoice_revenue"),
        to_money(snapshot_revenue - invoice_revenue).alias("gap"),
        verdict.alias("verdict"),
    )


def recon_segment_effect(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Split the gap between snapshot and ops shipped counts into the excluded segment and an unexplained residual."""
    warehouse = Warehouse(spark, data_dir)
    case_days = aggregate_case_days_with_all_segments(
        warehouse.shipments.filter(is_otd_eligible()), warehouse.accounts, rules
    )
    feed = OTD_MART.to_totals(warehouse.otd_feed).filter(
        rules.reported() & is_not_blank(L2)
    )
    snapshot_shipped, ops_shipped, all_segment_shipped = map(
        F.zeroifnull, ("snapshot_otd_shipped", "otd_shipped", "all_otd_shipped")
    )
    return merge_source_totals(
        [case_days, feed.withColumnsRenamed(_SNAPSHOT_ALIASES)], [month_start(), L2]
    ).select(
        MONTH,
        L2,
        snapshot_shipped.alias("snapshot_shipped"),
        ops_shipped.alias("ops_shipped"),
        all_segment_shipped.alias("all_segment_shipped"),
        (all_segment_shipped - ops_shipped).alias("university_cases"),
        (snapshot_shipped - all_segment_shipped).alias("unexplained"),
        ratio("snapshot_otd_on_time", snapshot_shipped).alias("snapshot_otd"),
        OTD.value().alias("ops_otd"),
    )


def recon_bookings_attribution(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compare bookings by product unit with bookings by billing unit, per month received."""
    warehouse = Warehouse(spark, data_dir)
    received_lines = warehouse.invoice_lines.filter(
        rules.reported(RECEIVED_DATE) & is_not_blank(L2)
    )
    invoice_totals = invoiced(
        received_lines, F.col(RECEIVED_DATE).alias(DAY), F.trim(L2).alias(L2)
    )
    product_bookings = to_money_or_zero("bookings")
    invoice_bookings = to_money_or_zero(AMOUNT)
    return merge_source_totals(
        [read_attributed_booking_lines(warehouse, rules), invoice_totals],
        [month_start(), L2],
    ).select(
        MONTH,
        L2,
        product_bookings.alias("product_bookings"),
        invoice_bookings.alias("invoice_bookings"),
        to_money(invoice_bookings - product_bookings).alias("gap"),
        ratio(invoice_bookings - product_bookings, product_bookings).alias("gap_share"),
    )
