"""Approximate distinct case and account counts over long periods using small daily sketches.

Daily distinct counts aren't additive, since a case or an account can appear on multiple days. HyperLogLog
sketches are mergeable: each takes at most about 16 KB regardless of cardinality, and any period can
be estimated from them to within about 1 percent without rescanning the shipments.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import CASE, DAY, L2, MONTH, TAB
from labtally.functions.calendar import explode_periods, month_start
from labtally.functions.text import blank_to_null
from labtally.operators.case_days import is_otd_eligible
from labtally.operators.tabs import explode_tabs
from labtally.operators.totals import Keys
from labtally.plans.marts.operations import read_scorecard_shipments
from labtally.rules import STANDARD_RULES, Rules
from labtally.sources.schema import Mart
from labtally.sources.store import Store
from labtally.sources.warehouse import Warehouse

SKETCH_MART = Mart(
    "delivery_sketches",
    {
        DAY: "date",
        L2: "string",
        "row_count": "bigint",
        "cases": "binary",
        "accounts": "binary",
    },
)

_LOG2_BUCKETS = 14


def build_daily_sketches(deliveries: DataFrame) -> DataFrame:
    """Compute the row count and HLL sketches of cases and accounts per day and unit."""
    return deliveries.groupBy(DAY, L2).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(CASE, _LOG2_BUCKETS).alias("cases"),
        F.hll_sketch_agg(blank_to_null("account_id"), _LOG2_BUCKETS).alias("accounts"),
    )


def estimate_distinct_by_period(sketches: DataFrame, tabs: DataFrame) -> DataFrame:
    """Estimate distinct cases and accounts per tab for each calendar month, quarter and year."""
    monthly_sketches = explode_tabs(
        _merge_sketches(sketches, [month_start(), L2]), tabs
    )
    keys = [TAB, "range_name", "period_start"]
    return _merge_sketches(
        monthly_sketches.select(
            "*", explode_periods(MONTH, ("month", "quarter", "year"))
        ),
        keys,
    ).select(
        *keys,
        "row_count",
        F.hll_sketch_estimate("cases").alias("approx_cases"),
        F.hll_sketch_estimate("accounts").alias("approx_accounts"),
    )


def approx_distinct_cases(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Publish daily sketches of delivered cases and estimate each period's distinct counts from them alone."""
    store = Store(spark, output)
    warehouse = Warehouse(spark, data_dir)
    store.write(
        SKETCH_MART,
        build_daily_sketches(
            read_scorecard_shipments(warehouse, rules).filter(is_otd_eligible())
        ),
    )
    return estimate_distinct_by_period(store.read(SKETCH_MART), warehouse.tabs)


def _merge_sketches(sketches: DataFrame, keys: Keys) -> DataFrame:
    union_aggs = [
        F.hll_union_agg(column).alias(column) for column in ("cases", "accounts")
    ]
    return sketches.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), *union_aggs
    )
